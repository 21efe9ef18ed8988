"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is cut by the tokenizer's split pattern into pieces. Token-position rows of
the pieces a task has not met before join the merge table in a recursive query, which
contracts each piece's minimum-rank pair, leftmost first, until none is left. Decoding
joins ids with the vocabulary and puts their bytes together by an ordered aggregation.
Every distinct piece is worked out once per Python worker, so the queries see the
vocabulary of a partition and not its running text.

Null and empty texts give no ids; ids decode to the exact bytes of the text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.text import SpanTranslator, TextBlock, binary_column, mix, ragged_positions, run_hashes, running_sums, utf8_blocks
from monthline.sources.tables import read_table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
BLOCK_BYTES = 6 << 20
LONG_PIECE = 100

# `place` is the piece's number in the high bits and the byte position in the low ones,
# so that one sort brings neighbouring tokens together.
CONTRACT = """
WITH RECURSIVE state(place, token, done) AS (
  SELECT (piece::BIGINT << 32) + pos, token, false FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT place, token, lead(token) OVER side AS right_token,
            lead(place) OVER side AS right_place, lag(place) OVER side AS left_place
     FROM state WHERE NOT done WINDOW side AS (ORDER BY place)),
   ranked AS (
     SELECT p.place, p.token, p.left_place, m.merged
     FROM pairs p LEFT JOIN merges m
       ON m.left_token = p.token AND m.right_token = p.right_token AND p.place >> 32 = p.right_place >> 32),
   best AS (
     SELECT place >> 32 AS piece, min((merged::BIGINT << 32) + (place & 4294967295)) AS choice
     FROM ranked WHERE merged IS NOT NULL GROUP BY 1),
   chosen AS (
     SELECT r.*, b.choice >> 32 AS lowest, (b.piece << 32) + (b.choice & 4294967295) AS contracted
     FROM ranked r LEFT JOIN best b ON b.piece = r.place >> 32)
   SELECT place, CASE WHEN place = contracted THEN lowest ELSE token END, lowest IS NULL
   FROM chosen WHERE lowest IS NULL OR left_place IS NULL OR left_place <> contracted)
)
SELECT place >> 32 AS piece, list(token::INTEGER ORDER BY place) AS ids
FROM state WHERE done GROUP BY 1 ORDER BY 1
"""

# In long pieces one pair a step takes too many steps. A pair is contracted early where nothing
# can touch its two tokens before its turn: left_reach and right_reach say how far the tokens go
# that rank before it and begin or end with one of the two, and no pair within them ranks before
# it. `whole` marks a merged token that no longer token it begins or ends ranks before; for others
# the reach is the longest token's. Of a whole token's pair that ranks lowest in the piece all
# occurrences are contracted, every second one where they overlap. A query takes $steps steps,
# as its result holds the rows of each.
CONTRACT_LONG = """
WITH RECURSIVE state(piece, pos, token, step, done) AS (
  SELECT piece, pos, token, 0, false FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT piece, pos, token, step, lead(token) OVER side AS right_token
     FROM state WHERE NOT done AND step < $steps WINDOW side AS (PARTITION BY piece ORDER BY pos)),
   ranked AS (
     SELECT p.piece, p.pos, p.token, p.step, m.merged, m.whole, min(m.merged) OVER (PARTITION BY p.piece) AS lowest,
            CASE WHEN m.whole THEN m.left_reach ELSE $longest END AS reach_before, CASE WHEN m.whole THEN m.right_reach ELSE 2 * $longest END AS reach_after
     FROM pairs p LEFT JOIN merges m ON m.left_token = p.token AND m.right_token = p.right_token),
   numbered AS (
     SELECT *, merged IS NOT NULL AND merged = lowest AS hit, row_number() OVER side AS nth,
            min(merged) OVER (PARTITION BY piece ORDER BY pos RANGE BETWEEN coalesce(reach_before, 1) PRECEDING AND 1 PRECEDING) AS before,
            min(merged) OVER (PARTITION BY piece ORDER BY pos RANGE BETWEEN 1 FOLLOWING AND coalesce(reach_after, 1) FOLLOWING) AS after
     FROM ranked WINDOW side AS (PARTITION BY piece ORDER BY pos)),
   runs AS (
     SELECT *, max(CASE WHEN NOT hit THEN nth ELSE 0 END) OVER side AS run_start,
            min(CASE WHEN hit THEN nth END) OVER (PARTITION BY piece) AS leftmost
     FROM numbered WINDOW side AS (PARTITION BY piece ORDER BY pos)),
   chosen AS (
     SELECT *, hit AND (nth = leftmost OR whole AND (nth - run_start) % 2 = 1)
               OR merged IS NOT NULL AND coalesce(before > merged, true) AND coalesce(after >= merged, true) AS contract FROM runs),
   kept AS (
     SELECT *, lag(contract) OVER side AS swallowed
     FROM chosen WINDOW side AS (PARTITION BY piece ORDER BY pos))
   SELECT piece, pos, CASE WHEN contract THEN merged ELSE token END, step + 1, lowest IS NULL
   FROM kept WHERE NOT coalesce(swallowed, false))
)
SELECT piece, pos, token, done FROM state WHERE done OR step = $steps ORDER BY piece, pos
"""
STEP_ROWS = 1_500_000

JOIN_BYTES = """
SELECT run, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM ids JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_rows(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token, with that token's rank and how far earlier ones reach."""
    rows, earliest = [], {}
    before: dict[int, int] = {}  # longest token so far that goes before a token in a pair, and after it
    after: dict[int, int] = {}
    for token, rank in sorted(ranks.items(), key=lambda t: t[1]):
        pairs = [(left, right, cut) for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        for left, right, cut in pairs:
            before[right] = max(before.get(right, 1), cut)
            after[left] = max(after.get(left, 1), len(token) - cut)
            for part in (left, right):
                earliest[part] = min(rank, earliest.get(part, rank))
        rows += [(left, right, rank, before.get(left, 1), len(token) + after.get(right, 1)) for left, right, _ in pairs]
    columns = [pa.array(x, pa.int32()) for x in (zip(*rows) if rows else [[]] * 5)]
    whole = pa.array([earliest.get(row[2], row[2] + 1) > row[2] for row in rows], pa.bool_())
    return pa.table([*columns, whole], ["left_token", "right_token", "merged", "left_reach", "right_reach", "whole"])


class Codec:
    """Encoder and decoder of one rank table, with its own in-process DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "200MB"})
        for name, rows in (("merges", merge_rows(ranks)), ("vocabulary", self._vocabulary())):
            self._db.register("loaded", rows)
            self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self._db.unregister("loaded")
        self._word_begins = np.zeros(max(ranks.values()) + 1, bool)
        self._word_begins[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.encode_spans = SpanTranslator(self._encode_distinct, "<u4", max_kept=1_200_000)
        self.decode_runs = SpanTranslator(self._decode_distinct, np.uint8, max_kept=800_000, max_length=128)

    def _vocabulary(self) -> pa.Table:
        return pa.table({"token": pa.array(list(self._ranks.values()), pa.int32()),
                         "hex": pa.array([t.hex() for t in self._ranks])})

    def _query(self, name: str, rows: pa.Table, sql: str) -> pa.Table:
        self._db.register(name, rows)
        try:
            return self._db.sql(sql).to_arrow_table()
        finally:
            self._db.unregister(name)

    def _encode_distinct(self, spans: list[bytes]) -> list[bytes]:
        cut = [self._pattern.findall(s.decode("utf-8")) for s in spans]
        number: dict[str, int] = {}
        for pieces in cut:
            for piece in pieces:
                number.setdefault(piece, len(number))
        encoded = self._encode_pieces([p.encode("utf-8") for p in number])
        return [b"".join([encoded[number[p]] for p in pieces]) for pieces in cut]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        ids = [self._tokens.get(p, b"") for p in pieces]
        for contract, wanted in ((self._contract, range(2, LONG_PIECE)), (self._contract_long, range(LONG_PIECE, 1 << 32))):
            open_ = [i for i, p in enumerate(pieces) if not ids[i] and len(p) in wanted]
            for i, found in zip(open_, contract([pieces[i] for i in open_]) if open_ else ()):
                ids[i] = found
        return ids

    def _byte_rows(self, pieces: list[bytes]) -> pa.Table:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        pos = ragged_positions(np.zeros(len(pieces), np.int64), lengths)
        return pa.table({"piece": piece, "pos": pos, "token": self._byte_ids[data]})

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        ids = self._query("start", self._byte_rows(pieces), CONTRACT).column("ids").combine_chunks()
        edges = ids.offsets.to_numpy() * 4
        flat = ids.values.to_numpy()[: edges[-1] // 4].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]

    def _contract_long(self, pieces: list[bytes]) -> list[bytes]:
        rows, found = self._byte_rows(pieces), [b""] * len(pieces)
        while len(rows):
            steps = str(max(1, STEP_ROWS // len(rows)))
            rows = self._query("start", rows, CONTRACT_LONG.replace("$steps", steps).replace("$longest", str(max(map(len, self._ranks)))))
            ended = rows.filter(rows["done"])
            piece, token = ended["piece"].to_numpy(), ended["token"].to_numpy().astype("<u4")
            for part in np.split(np.arange(len(piece)), np.flatnonzero(np.diff(piece)) + 1) if len(piece) else ():
                found[piece[part[0]]] = token[part].tobytes()
            rows = rows.filter(pc.invert(rows["done"])).select(["piece", "pos", "token"])
        return found

    def _decode_distinct(self, runs: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        ids = np.frombuffer(b"".join(runs), "<u4").astype(np.int32)
        rows = pa.table({"run": np.repeat(np.arange(len(runs), dtype=np.int32), lengths),
                         "pos": np.arange(len(ids), dtype=np.int64), "token": ids})
        return self._query("ids", rows, JOIN_BYTES).column("bytes").to_pylist()

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, joined, and where each text's ids end."""
        starts, ends = _pattern_spans(block)
        _, first, which = np.unique(block.span_hashes(starts, ends, fold_case=False), return_index=True, return_inverse=True)
        ids, lengths = self.encode_spans(block.spans_as_bytes(starts[first], ends[first]), which)
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return ids, upto[np.searchsorted(starts, block.offsets[1:])]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id sequences, joined, and where each one's bytes end.

        Ids are cut into runs where a token begins with a space, and at the sequence ends.
        """
        begins = self._word_begins[ids]
        begins[0:1] = True
        begins[ends[ends < len(ids)]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(ids)).astype(np.int64)
        _, first, which = np.unique(run_hashes(running_sums(mix(ids + np.uint64(1))), starts, stops), return_index=True, return_inverse=True)
        raw = ids.astype("<u4").tobytes()
        keys = [raw[4 * a : 4 * b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
        data, lengths = self.decode_runs(keys, which)
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return data, upto[np.searchsorted(starts, ends)]


_UNICODE_SPACE = regex.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def _pattern_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Spans that the split pattern treats alike wherever they stand.

    A word takes one blank before it along; any other white-space character right before
    it is a span of its own, as is the white space before that. A text with white space outside ASCII is one single span.
    """
    starts, ends = block.word_spans
    has_blank = np.zeros(len(starts), bool)
    text_start = np.zeros(len(block.data) + 1, bool)
    text_start[block.offsets] = True
    inner = ~text_start[starts]
    has_blank[inner] = block.data[starts[inner] - 1] == 32
    edge = np.zeros(len(block.data) + 1, bool)
    edge[starts - has_blank] = edge[starts - inner] = edge[ends] = edge[block.offsets] = True
    begins = np.flatnonzero(edge[:-1])
    odd = [m.start() for m in _UNICODE_SPACE.finditer(block.data)]
    if odd:
        texts = np.unique(np.searchsorted(block.offsets, odd, side="right") - 1)
        of = np.searchsorted(block.offsets, begins, side="right") - 1
        begins = begins[~np.isin(of, texts) | np.isin(begins, block.offsets)]
    return begins, np.append(begins[1:], len(block.data)).astype(np.int64)


_codecs: dict[int, Codec] = {}


def _codec(ranks: dict[bytes, int]) -> Codec:
    """The worker's codec for these ranks, made once and kept for later tasks."""
    key = hash(frozenset(ranks.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks)
    return _codecs[key]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and `ids`: its text's tokens as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for block in utf8_blocks(batch.column(1), BLOCK_BYTES):
                ids, ends = codec.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), binary_column(ids, ends)], ["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """The rows of `encode_texts` with `decoded`, the bytes their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for block in utf8_blocks(batch.column(1), BLOCK_BYTES):
                data, ends = codec.decode(block.data.view("<u4"), block.offsets[1:] // 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), batch.column(1).slice(block.first, len(block)),
                     binary_column(data, ends)], ["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of `decode_ids` in one pass, so that a task holds one codec and not two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for block in utf8_blocks(batch.column(1), BLOCK_BYTES):
                ids, ends = codec.encode(block)
                data, data_ends = codec.decode(ids, ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), binary_column(ids, ends), binary_column(data, data_ends)],
                    ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in a tokenizer folder, by default TOKENIZER_DIR."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens and digests of the ids and of the text decoded from them."""
    coded = encode_and_decode(docs, ranks)
    return coded.select("doc_id", F.expr("CAST(length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return token_digests(read_table(spark, folder, "documents"), multilingual_ranks())
