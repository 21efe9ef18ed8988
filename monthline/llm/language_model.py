"""Log-probabilities of texts from a log-bilinear language model.

Tokens are words (A-Z folded to a-z) and one end per text. A token is predicted from the
two before it in two steps: its symbol, then the word within the symbol. The most frequent
tokens are symbols of their own. Every other word seen more than once belongs to one of
2**CLASS_BITS classes of words that keep like company: each word has a random sign per bit,
and a word's class says for which bits the texts it stands in lie above the average. Words seen once stand for those never seen and share the last symbol with them.

Each context symbol's vector goes through a matrix of its position, and the sum is compared
with every symbol's output vector. All of it is trained by noise-contrastive estimation on
all training texts, each task on its own part, and the tasks' parameters are averaged.
As contexts are pairs of symbols, one table holds the normaliser of every context, and
the probabilities of all words and of one word never seen sum to one.

What grows with the corpus, the words with their counts and classes, stays in tables and
reaches a chunk of texts by joins; the symbols' parameters have a fixed size.

Null, empty and blank texts have their end alone. Repeated rows are scored each. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.tables import written
from monthline.llm.text import mix, utf8_blocks
from monthline.sources.tables import read_table

FREQUENT_SYMBOLS = 511
CLASS_BITS = 9
RARE = FREQUENT_SYMBOLS + (1 << CLASS_BITS)  # the symbol of words seen once or never
SYMBOLS = RARE + 1
WIDTH = 32
NOISE = 64
BATCH = 2048
RATE = 0.05
ROUNDS = 2
UNSEEN_SHARE = 0.6  # of the last symbol's probability, for words never seen
CHUNK_TOKENS = 3_000_000
END = 0  # the end of a text, in place of a word's hash


def company_bits(stream: np.ndarray, lengths: np.ndarray, learned: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word the bits that say on which side of the average the words of its texts lie.

    A text's place is the mean sign of its words, a word's the mean place of its tokens.
    """
    signs, text, starts = mix(words.astype(np.uint64)), np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), np.cumsum(lengths) - lengths
    own, text_of_own = stream[learned], text[learned]
    seen = np.bincount(own, minlength=len(words))
    bits = np.zeros(len(words), np.int64)
    for bit in range(CLASS_BITS):
        sign = (signs >> np.uint64(bit) & np.uint64(1)).astype(np.int8) * np.int8(2) - np.int8(1)
        places = np.add.reduceat(sign[stream], starts, dtype=np.int64) / lengths
        sums = np.bincount(own, places[text_of_own], len(words))
        bits |= (sums > seen * (sums.sum() / max(len(own), 1))).astype(np.int64) << bit
    return bits


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of texts (id, learn, text) as one row per chunk: vocabulary, counts, company bits and token stream."""
    ids, learn, lengths, words, streams = [], [], [], [], []
    tokens = known = 0

    def chunk() -> pa.RecordBatch:
        vocabulary, which = np.unique(np.concatenate(words), return_inverse=True)
        stream = which.astype(np.int32)[np.concatenate(streams)]
        n = np.concatenate(lengths)
        learned = np.repeat(np.concatenate(learn), n)
        seen = np.bincount(stream[learned], minlength=len(vocabulary))
        arrays = {"ids": np.concatenate(ids), "learned": np.concatenate(learn), "lengths": n, "words": vocabulary.view(np.int64),
                  "counts": seen, "bits": company_bits(stream, n, learned, vocabulary)}
        columns = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v.astype(np.int64))) for k, v in arrays.items()}
        return pa.RecordBatch.from_pydict(columns | {"stream": pa.array([stream.tobytes()])})

    for batch in batches:
        for block in utf8_blocks(batch.column(2)):
            hashes = np.insert(np.maximum(block.word_hashes, np.uint64(1)), block.word_offsets[1:], np.uint64(END))
            own, which = np.unique(hashes, return_inverse=True)
            words.append(own)
            streams.append((which + known).astype(np.int32))
            known += len(own)
            tokens += len(hashes)
            ids.append(batch.column(0).slice(block.first, len(block)).to_numpy(zero_copy_only=False))
            learn.append(batch.column(1).slice(block.first, len(block)).to_numpy(zero_copy_only=False).astype(bool))
            lengths.append(np.diff(block.word_offsets) + 1)
            if tokens >= CHUNK_TOKENS:
                yield chunk()
                for part in (ids, learn, lengths, words, streams):
                    part.clear()
                tokens = known = 0
    if tokens:
        yield chunk()


@dataclass
class Model:
    """Input vectors, position matrices, output vectors and biases of the symbols."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    squares: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, shares: np.ndarray) -> Model:
        rng = np.random.default_rng(16)
        return cls.from_flat(np.concatenate([rng.normal(0, 0.3, SYMBOLS * WIDTH), *[np.eye(WIDTH).ravel() * 0.5] * 2,
                                             rng.normal(0, 0.1, SYMBOLS * WIDTH), np.log(shares)]))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.inputs, self.positions, self.outputs, self.bias)]).astype(float)

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Model:
        shapes = [(SYMBOLS, WIDTH), (2, WIDTH, WIDTH), (SYMBOLS, WIDTH), (SYMBOLS,)]
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        return cls(*(x.reshape(s).astype(np.float32) for x, s in zip(np.split(values, cuts), shapes)))

    def learn(self, contexts: np.ndarray, targets: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> None:
        """One pass of noise-contrastive steps; the noise of a batch is shared by its tokens."""
        log_noise = np.log(NOISE * shares).astype(np.float32)
        for at in range(0, len(targets), BATCH):
            context, target = contexts[:, at : at + BATCH], targets[at : at + BATCH]
            noise = rng.choice(SYMBOLS, NOISE, p=shares)
            read = [self.inputs[c] for c in context]
            guess = sum(r @ m for r, m in zip(read, self.positions))
            true = np.einsum("ij,ij->i", guess, self.outputs[target]) + self.bias[target] - log_noise[target]
            false = guess @ self.outputs[noise].T + (self.bias[noise] - log_noise[noise])
            up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
            down = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
            pull = up[:, None] * self.outputs[target] - down @ self.outputs[noise]
            self._move("outputs", _sum_by_symbol(target, up[:, None] * guess) - _sum_by_symbol(noise, down.T @ guess))
            self._move("bias", np.bincount(target, up, SYMBOLS) - np.bincount(noise, down.sum(axis=0), SYMBOLS))
            self._move("inputs", sum(_sum_by_symbol(c, pull @ m.T) for c, m in zip(context, self.positions)))
            self._move("positions", np.stack([r.T @ pull for r in read]))

    def _move(self, name: str, gradient: np.ndarray) -> None:
        """A step whose size falls with the squares of a parameter's gradients so far."""
        gradient = gradient.astype(np.float32)
        self.squares[name] = self.squares.get(name, np.float32(1e-6)) + gradient ** 2
        setattr(self, name, getattr(self, name) + np.float32(RATE) * gradient / np.sqrt(self.squares[name]))

    def normalisers(self) -> np.ndarray:
        """For each pair (symbol before, symbol before that) the logarithm of the sum over all symbols."""
        near, far = (self.inputs @ m for m in self.positions)
        found = np.empty((SYMBOLS, SYMBOLS), np.float32)
        for symbol, vector in enumerate(near):
            scores = (far + vector) @ self.outputs.T + self.bias
            top = scores.max(axis=1)
            found[symbol] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return found

    def token_scores(self, contexts: np.ndarray, symbols: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Log-probability of each symbol after its context."""
        near, far = (self.inputs @ m for m in self.positions)
        found = np.empty(len(symbols))
        for at in range(0, len(symbols), BATCH):
            (one, two), symbol = contexts[:, at : at + BATCH], symbols[at : at + BATCH]
            guess = near[one] + far[two]
            found[at : at + BATCH] = np.einsum("ij,ij->i", guess, self.outputs[symbol]) + self.bias[symbol] - normalisers[one, two]
        return found


def _sum_by_symbol(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(symbols, column, SYMBOLS) for column in rows.T], axis=1)


def _contexts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The symbols one and two before each token; before a text's first word there are ends, symbol 0."""
    before = np.concatenate([np.zeros(2, symbols.dtype), symbols])
    near, far = before[1:-1], before[:-2].copy()
    far[np.cumsum(lengths) - lengths] = 0
    return np.stack([near, far])


LABELLED = ("ids array<long>, learned array<long>, lengths array<long>, known array<long>, base array<double>, inside array<double>, "
            "symbols binary")


def _label(batches: Iterator[pa.RecordBatch], sizes: np.ndarray, total: int, types: int) -> Iterator[pa.RecordBatch]:
    """Chunks with each token's symbol in place of its word, and per text all that depends on words alone.

    These are the number of known tokens, the base score and the log-probability of the words within their symbols.
    """
    for batch in batches:
        for row in range(len(batch)):
            def values(name: str) -> np.ndarray:
                return batch.column(name)[row].values.to_numpy(zero_copy_only=False)

            stream, lengths = np.frombuffer(batch.column("stream")[row].as_buffer(), np.int32), values("lengths")
            size = batch.column("types")[row].as_py()
            counts, symbols = np.zeros(size, np.int64), np.full(size, RARE, np.int16)
            if batch.column("places")[row].is_valid:
                counts[values("places")], symbols[values("places")] = values("totals"), values("symbols")
            starts = np.cumsum(lengths) - lengths
            by_word = {"known": (counts > 0).astype(np.int64), "base": np.log10((counts + 1) / (total + types + 1)),
                       "inside": np.log10(word_shares(counts, symbols, sizes))}
            by_text = {name: np.add.reduceat(x[stream], starts) for name, x in by_word.items()}
            lists = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for name, x in by_text.items()}
            kept = {name: batch.column(name).slice(row, 1) for name in ("ids", "learned", "lengths")}
            yield pa.RecordBatch.from_pydict(kept | lists | {"symbols": pa.array([symbols[stream].tobytes()])})


def _train(chunks: DataFrame, shares: np.ndarray) -> Model:
    """Parameters averaged over the tasks, weighted by tokens; each round starts from the last average."""
    model = Model.start(shares)
    size = len(model.flat())
    for nth in range(ROUNDS):
        begin = chunks.sparkSession.sparkContext.broadcast(model.flat())

        def learn(batches: Iterator[pa.RecordBatch], begin=begin, nth=nth) -> Iterator[pa.RecordBatch]:
            own, tokens = Model.from_flat(begin.value), 0
            rng = np.random.default_rng(nth)
            for batch in batches:
                for row in range(len(batch)):
                    learned, lengths = (batch.column(name)[row].values.to_numpy() for name in ("learned", "lengths"))
                    symbols = np.frombuffer(batch.column("symbols")[row].as_buffer(), np.int16)
                    take = np.repeat(learned.astype(bool), lengths)
                    take &= np.arange(len(symbols), dtype=np.int32) // BATCH % ROUNDS == nth
                    own.learn(_contexts(symbols, lengths)[:, take], symbols[take], shares, rng)
                    tokens += int(take.sum())
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([(own.flat() * tokens).tobytes()])], ["tokens", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens, sums = 0, np.zeros(size)
            for batch in batches:
                tokens += sum(batch.column(0).to_pylist())
                sums += sum(np.frombuffer(x) for x in batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([sums.tobytes()])], ["tokens", "sums"])

        trained = written(chunks.mapInArrow(learn, "tokens long, sums binary"), "model_parts")
        sums = trained.coalesce(8).mapInArrow(add, "tokens long, sums binary").where("tokens > 0").collect()
        if sums:
            model = Model.from_flat(sum(np.frombuffer(r.sums) for r in sums) / sum(r.tokens for r in sums))
    return model


def _company_class() -> Column:
    """The class whose bits most of a word's occurrences have."""
    return sum(F.when(F.sum(F.when(F.col("w.bits").bitwiseAND(1 << bit) > 0, F.col("w.counts")).otherwise(-F.col("w.counts"))) > 0, 1 << bit)
               .otherwise(0) for bit in range(CLASS_BITS))


def score_texts(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, n_tokens, n_known, train_tokens, base_score, score); ids are integers.

    `learn` is a boolean column: rows where it is true are learned from. base_score is the
    log10 probability under add-one word counts, score that under the model.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    chunks = written(rows.mapInArrow(_chunks, "ids array<long>, learned array<long>, lengths array<long>, words array<long>, "
                                              "counts array<long>, bits array<long>, stream binary")
                     .withColumn("chunk", F.monotonically_increasing_id()), "text_chunks")
    places = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts", "bits")).alias("place", "w"))
    counted = written(places.where("w.counts > 0").groupBy("w.words").agg(F.sum("w.counts").alias("n"), _company_class().alias("class")), "word_counts")
    # The end is a symbol of its own, however few texts there are.
    top = counted.orderBy(F.col("words") != END, F.desc("n"), "words").limit(FREQUENT_SYMBOLS).collect()
    own = spark.createDataFrame([(r.words, i) for i, r in enumerate(top)], "words long, own int")
    symbol = F.coalesce("own", F.when(F.col("n") > 1, F.col("class") + FREQUENT_SYMBOLS).otherwise(RARE))
    counted = counted.join(F.broadcast(own), "words", "left").select("words", "n", symbol.alias("symbol"))
    sizes = np.zeros(SYMBOLS)
    total = types = 0
    for r in counted.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        sizes[r.symbol], total, types = r.n, total + r.n, types + r.types
    shares = (sizes + 1) / (sizes + 1).sum()

    # Both sides are dealt by chunk, about one to a task, so that a task holds few chunks at once.
    parts = max(1, chunks.count())
    known = (places.select("chunk", F.col("place").cast("int"), F.col("w.words").alias("words")).join(counted, "words")
             .repartition(parts, "chunk").groupBy("chunk")
             .agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("totals"), F.collect_list(F.col("symbol").cast("short")).alias("symbols")))
    streams = chunks.select("chunk", "ids", "learned", "lengths", F.size("words").alias("types"), "stream").repartition(parts, "chunk")
    labelled = written(streams.join(known, "chunk", "left").mapInArrow(lambda rows: _label(rows, sizes, total, types), LABELLED), "labelled_chunks")
    model = _train(labelled.select("learned", "lengths", "symbols"), shares)
    shared = spark.sparkContext.broadcast((model.flat(), model.normalisers()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, normalisers = Model.from_flat(shared.value[0]), shared.value[1]
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, known, base, inside = (batch.column(name)[row].values for name in ("ids", "lengths", "known", "base", "inside"))
                symbols, n = np.frombuffer(batch.column("symbols")[row].as_buffer(), np.int16), lengths.to_numpy()
                chance = model.token_scores(_contexts(symbols, n), symbols, normalisers)
                score = np.add.reduceat(chance, np.cumsum(n) - n) / np.log(10) + inside.to_numpy()
                yield pa.RecordBatch.from_arrays([ids, lengths, known, pa.array(np.full(len(n), total)), base, pa.array(score)],
                                                 ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (labelled.drop("learned")
            .mapInArrow(score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_column))


def word_shares(counts: np.ndarray, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word's probability within its symbol, by its count; counts of 0 stand for all words never seen."""
    once = sizes[RARE]
    unseen = UNSEEN_SHARE if once else 1.0
    return np.where(symbols < RARE, counts / np.maximum(sizes[symbols], 1), np.where(counts > 0, (1 - unseen) / max(once, 1), unseen))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, folder, "documents").withColumn("learn", ~held_out)
    scored = score_texts(docs, "learn")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
