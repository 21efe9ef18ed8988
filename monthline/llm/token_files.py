"""Token ids as Huffman-coded binary files.

Ids are counted over the whole corpus. A canonical code with lengths of at most
MAX_BITS bits is made from the counts and stored as one row per id and length. The
files hold one row per document in ascending id order: its coded ids, and the bit
offset of every STRIDE-th id. From each offset a run of ids can be decoded by itself,
so a reader decodes all runs of many documents side by side with one table lookup a step.

Null and empty texts still have their end id. Rows that repeat an id stand next to each
other. A corpus of one distinct id gets a 1-bit code, and an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline import session
from monthline.llm.text import SpanTranslator, TextBlock, binary_column, ragged_positions, utf8_blocks
from monthline.sources.tables import read_table

MAX_BITS = 18
STRIDE = 512
BLOCK_BYTES = 4 << 20
ROWS_PER_FILE = 20_000


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol in the best prefix code no longer than max_bits (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    row, single, rows = leaves, np.ones(n, bool), []
    for _ in range(max_bits - 1):
        rows.append(single)
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        place = np.argsort(merged, kind="stable")
        row, single = merged[place], place < n
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for single in [single, *reversed(rows)]:
        chosen = int(single[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Code:
    """Canonical code of symbols: shorter codes first, then smaller ids."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols, bits = symbols[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.width = int(bits.max(initial=1))
        span = np.int64(1) << (self.width - bits)  # how many table entries begin with the code
        first = np.cumsum(span) - span
        size = int(self.symbols.max(initial=0)) + 1
        self.bits, self.codes = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.bits[self.symbols] = bits
        self.codes[self.symbols] = first >> (self.width - bits)
        self.table_symbol = np.zeros(1 << self.width, np.uint32)
        self.table_bits = np.ones(1 << self.width, np.uint8)
        self.table_symbol[: span.sum()] = np.repeat(self.symbols, span)
        self.table_bits[: span.sum()] = np.repeat(bits, span)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Coded bytes of all sequences, where each one's bytes end, checkpoints, and where those end.

        Every sequence begins at a whole 8-byte word; bits run from the highest to the lowest.
        """
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        bits = self.bits[ids]
        upto = np.concatenate([[0], np.cumsum(bits.astype(np.int64))])
        words = (upto[ends] - upto[starts] + 63) // 64
        word_ends = np.cumsum(words)
        shift = 64 * (word_ends - words) - upto[starts]
        at = upto[:-1] + np.repeat(shift, ends - starts)
        room = 64 - (at & 63) - bits.astype(np.int64)
        codes = self.codes[ids]
        fits = room >= 0
        high = np.where(fits, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
        out = np.zeros(int(words.sum()) + 1, np.uint64)
        if len(ids):
            word = at >> 6
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.bitwise_or.reduceat(high, first)
            over = np.flatnonzero(~fits)
            out[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        marks = -(-(ends - starts) // STRIDE)
        nth = ragged_positions(np.zeros(len(ends), np.int64), marks)
        marked = np.repeat(starts, marks) + STRIDE * nth
        offsets = upto[marked] - np.repeat(upto[starts], marks)
        return out[:-1].astype(">u8").view(np.uint8), word_ends * 8, offsets, np.cumsum(marks)

    def decode(self, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """All ids of sequences whose bytes begin at `begins`, joined; offsets as `encode` gives them."""
        marks = -(-lengths // STRIDE)
        nth = ragged_positions(np.zeros(len(lengths), np.int64), marks)
        left = np.minimum(STRIDE, np.repeat(lengths, marks) - STRIDE * nth)
        at = np.repeat(begins * 8, marks) + offsets
        target = np.repeat(np.cumsum(lengths) - lengths, marks) + STRIDE * nth
        order = np.argsort(-left, kind="stable")
        at, left, target = at[order], left[order], target[order]
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        out = np.empty(int(lengths.sum()), np.uint32)
        active = np.searchsorted(-left, -np.arange(STRIDE), side="left")
        for step in range(int(left.max(initial=0))):
            n = active[step]
            here = at[:n]
            entry = (window[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[target[:n] + step] = self.table_symbol[entry]
            at[:n] += self.table_bits[entry]
        return out


# The tokenizer never joins a letter with a digit or a mark, nor a digit with anything, so texts
# are cut there and the pieces worked out once each. An apostrophe stays with the letters after it.
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_DIGIT = np.array([chr(b).isdigit() and b < 128 for b in range(256)])
_MARK = np.arange(256) % 128 > 32
_MARK &= (np.arange(256) < 127) & ~_LETTER & ~_DIGIT
_CLOSING = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])
_APOSTROPHE = np.arange(256) == ord("'")
_LATIN = 0xC3  # first byte of the letters from A grave to y diaeresis, but for two signs among them
_LATIN_LETTER = np.isin(np.arange(256), [b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)])
_LOWER_LETTERS = re.compile("[a-zß-öø-ÿ]+")


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions between two bytes at which the tokenizer's pieces never go on."""
    before, after = data[:-1], data[1:]
    latin = (before == _LATIN) & _LATIN_LETTER[after]  # at the letter's first byte
    ends = _LETTER[before]
    ends[1:] |= latin[:-1]
    begins = _LETTER[after]
    begins[:-1] |= latin[1:]
    cut = ends & (_DIGIT[after] | _MARK[after])
    cut |= _DIGIT[before] & (_DIGIT[after] | _MARK[after] | begins)
    cut |= _MARK[before] & (_DIGIT[after] | (begins & ~_APOSTROPHE[before]))
    return 1 + np.flatnonzero(cut)


class WordEncoder:
    """Ids of whole texts by a tokenizer that drops white space, folds case and cuts where letters end."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # A run of lower-case letters is left as it is by normalising and splitting, so both are skipped for it.
        steps = json.loads(definition)
        bytes_only = [p for p in (steps["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "ByteLevel"]
        self._letters = Tokenizer.from_str(json.dumps(steps | {
            "normalizer": None, "added_tokens": [], "pre_tokenizer": bytes_only[0]})) if bytes_only else self._tokenizer
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._spans = SpanTranslator(self._encode_distinct, self.dtype, max_kept=1_000_000)

    def _encode_distinct(self, spans: list[bytes]) -> list[bytes]:
        texts, kind = [s.decode("utf-8") for s in spans], self.dtype.char
        plain = [_LOWER_LETTERS.fullmatch(t) is not None for t in texts]
        found = [iter(tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if p == own], add_special_tokens=False))
                 for tokenizer, own in ((self._tokenizer, False), (self._letters, True))]
        return [array(kind, next(found[p]).ids).tobytes() for p in plain]

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block with an end id after each, joined, and where each text's ids end."""
        starts, ends = block.word_spans
        fold = block.data.tobytes().find(b"<|") < 0  # names of special tokens stay whole and keep their case
        cut = _cuts(block.data) if fold else 1 + np.flatnonzero((_LETTER | _DIGIT)[block.data[:-1]] & _CLOSING[block.data[1:]])
        edge = np.zeros((2, len(block.data) + 1), bool)
        edge[0, starts] = edge[1, ends] = edge[:, cut] = True
        starts, ends = np.flatnonzero(edge[0]), np.flatnonzero(edge[1])
        _, first, which = np.unique(block.span_hashes(starts, ends, fold), return_index=True, return_inverse=True)
        keys = block.spans_as_bytes(starts[first], ends[first])
        ids, lengths = self._spans([k.lower() for k in keys] if fold else keys, which)
        upto = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, block.offsets[1:])]
        return np.insert(ids, upto, end_id), upto + np.arange(1, len(block) + 1)


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, count all ids, and write the code table and the coded ids under `path`.

    `definition` is the tokenizer's JSON text.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for block in utf8_blocks(batch.column(1), BLOCK_BYTES):
                ids, ends = encoder.encode(block, end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), binary_column(ids.astype(encoder.dtype), ends)],
                    ["id", "ids"])

    raw = session.fresh_path(spark, "token_ids")
    (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
     .mapInArrow(encode, f"id {kind}, ids binary").write.option("compression", "zstd").parquet(raw))
    encoded = spark.read.parquet(raw)
    dtype = WordEncoder(definition).dtype

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1, np.int64)
        for batch in batches:
            for block in utf8_blocks(batch.column(0), BLOCK_BYTES):
                found = np.bincount(block.data.view(dtype), minlength=len(seen))
                found[: len(seen)] += seen
                seen = found
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["symbol", "n"])

    # One row per vocabulary entry that occurs: bounded by the tokenizer, not by the corpus.
    counted = encoded.select("ids").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    used = counted.orderBy("symbol").toPandas()
    lengths = code_lengths(used["n"].to_numpy(np.int64))
    spark.createDataFrame(list(zip(used["symbol"].tolist(), lengths.tolist())), "symbol long, bits int").coalesce(1) \
        .write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((used["symbol"].to_numpy(np.int64), lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(*code.value)
        for batch in batches:
            for block in utf8_blocks(batch.column(1), BLOCK_BYTES):
                ends = block.offsets[1:] // dtype.itemsize
                data, data_ends, offsets, mark_ends = own.encode(block.data.view(dtype), ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(ends, prepend=0)),
                     binary_column(data, data_ends), binary_column(offsets.astype("<u4"), mark_ends)],
                    ["id", "n_tokens", "payload", "checkpoints"])

    files = max(1, -(-encoded.count() // ROWS_PER_FILE))
    (encoded.repartitionByRange(files, "id").sortWithinPartitions("id")
     .mapInArrow(pack, f"id {kind}, n_tokens long, payload binary, checkpoints binary")
     .withColumn("part", F.spark_partition_id()).write.option("compression", "none").parquet(f"{path}/ids"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (part, id, n_tokens, ids) of written token files; ids as little-endian unsigned 32-bit integers."""
    table = spark.read.parquet(f"{path}/code").orderBy("symbol").toPandas()
    code = spark.sparkContext.broadcast((table["symbol"].to_numpy(np.int64), table["bits"].to_numpy(np.uint8)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(*code.value)
        for batch in batches:
            for block in utf8_blocks(batch.column(3), BLOCK_BYTES):
                rows = batch.slice(block.first, len(block))
                lengths = rows.column(2).to_numpy()
                marks = next(utf8_blocks(rows.column(4), 1 << 62, len(rows)))
                ids = own.decode(block.data, block.offsets[:-1], lengths, marks.data.view("<u4").astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), rows.column(2), binary_column(ids.astype("<u4"), np.cumsum(lengths))],
                    ["part", "id", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/ids").select("part", "id", "n_tokens", "payload", "checkpoints")
    kind = files.schema["id"].dataType.simpleString()
    return files.mapInArrow(unpack, f"part int, id {kind}, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: its first id's place in the corpus, length and checksum."""
    read = read_token_files(spark, path).select("part", "id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (spark.read.parquet(f"{path}/ids").groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("id")), F.lit(0))
    return (read.withColumn("inside", inside).join(F.broadcast(parts), "part")
            .select(F.col("id").alias("doc_id"), (F.col("part_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files with the case-folding word vocabulary and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = session.fresh_path(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, definition, end_id=2)
    return token_file_digests(spark, path)
