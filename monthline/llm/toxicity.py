"""Toxic passages as maximum-scoring segments of token log-odds.

Every word has the log-odds of toxic against clean texts. A word's rate of toxic texts
has a Beta (two-class Dirichlet) prior centred on the rate of its longest known
beginning, so inflected and unseen words lean on words that begin alike; of a rate that rests on few texts only
the part beyond its standard error counts. One linear scan
over a text then finds all its maximal segments of positive total. How high the best
segment of a clean text of some length comes by chance follows an extreme-value law,
whose two parameters are fitted on clean texts; a passage's E-value is the number of
segments as high that such a text would hold. Insults may stand far apart, so a text is
judged by all its segments: for every r, sum statistics tell how rarely a clean text's r
best segments come as high together, and the rarest r counts. A logistic curve over that
value gives the text's probability.

Null, empty and blank texts have no passage and the lowest score. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.tables import written
from monthline.llm.text import TextBlock, utf8_blocks
from monthline.sources.tables import read_table

BEGINNINGS = (4, 5, 6, 7, 8, 10)  # bytes of a word that may stand for it
PRIOR_TEXTS = 6.0
LEAST_TEXTS = 3
ERRORS = 2.0  # standard errors by which a rate is drawn toward the overall one
TOKEN_COST = 0.6
LABELLED_SAMPLE = 30_000
SIGNIFICANT = 0.01
_WHOLE = np.uint64(0x5851F42D4C957F2D)
_NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_features(block: TextBlock) -> list[np.ndarray]:
    """For every word the hashes of its beginnings and, last, of the whole word; 0 where it is shorter.

    Marks and digits after a word's letters are not part of it.
    """
    starts, ends = block.word_spans
    letters = np.concatenate([[0], np.flatnonzero(~_NOT_LETTER[block.data]) + 1])
    last = letters[np.searchsorted(letters, ends, side="right") - 1]
    ends = np.where(last > starts, last, ends)
    found = []
    for n in BEGINNINGS:
        long = ends - starts >= n
        hashes = np.zeros(len(starts), np.uint64)
        hashes[long] = block.span_hashes(starts[long], starts[long] + n)
        found.append(hashes)
    return [*found, block.span_hashes(starts, ends) ^ _WHOLE]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, total), left to right, in one scan."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, earlier lower segment
    for at in np.flatnonzero(scores > 0).tolist():
        begin, low, high = at, sums[at], sums[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((begin, at + 1, low, high, j))
                break
            begin, low = found[j][0], found[j][2]
            del found[j:]
    return [(b, e, float(high - low)) for b, e, low, high, _ in found]


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    odds: np.ndarray
    decay: float = 1.0  # of the extreme-value law
    size: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def token_scores(self, block: TextBlock) -> np.ndarray:
        """Log-odds of each word's longest known form, less the cost of a token."""
        scores = np.zeros(len(block.word_spans[0]))
        if len(self.features):
            for hashes in word_features(block):
                at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                known = self.features[at] == hashes
                scores[known] = self.odds[at[known]]
        return scores - TOKEN_COST

    def passages(self, block: TextBlock) -> Iterator[list[tuple[int, int, float]]]:
        """The maximal segments of each text, as word numbers in the text."""
        scores, first = self.token_scores(block), block.word_offsets
        for i in range(len(block)):
            yield maximal_segments(scores[first[i] : first[i + 1]])

    def log_expected(self, total: float, words: int) -> float:
        """Logarithm of the number of such segments that a clean text of this length holds by chance."""
        return float(np.log(self.size * max(words, 1)) - self.decay * total)

    def log_together(self, totals: list[float], words: int) -> float:
        """Logarithm of the chance that the r best segments of a clean text come as high together, for the rarest r.

        The sum x of r normalised totals is passed with a chance near exp(-x) x^(r-1) / (r! (r-1)!)
        where x is above r. Trying every r is paid for by a factor of 2^r.
        """
        if not totals:
            return self.log_expected(0.0, words)
        r = np.arange(1, len(totals) + 1)
        x = self.decay * np.cumsum(np.sort(totals)[::-1]) - r * np.log(self.size * max(words, 1))
        factorial = np.cumsum(np.log(r))
        chance = r * np.log(2) - x + (r - 1) * np.log(np.maximum(x, 1)) - 2 * factorial + np.log(r)
        return float(np.min(chance, where=(x > r) | (r == 1), initial=np.inf))

    def probability(self, log_together: float) -> float:
        return float(1 / (1 + np.exp(np.clip(self.slope * log_together + self.offset, -30, 30))))


def _decay(values: np.ndarray, weights: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) is one."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        above = np.log(np.sum(weights * np.exp(np.minimum(middle * values, 600))) / weights.sum()) > 0
        low, high = (low, middle) if above else (middle, high)
    return low


def _logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset so that 1 / (1 + exp(slope * x + offset)) fits the labels."""
    # Newton steps with a weak pull to zero, halved until they improve the fit.
    inputs, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = inputs @ w
        return float(np.sum(np.logaddexp(0, np.where(label == 1, z, -z)))) + 0.05 * float(w @ w)

    for _ in range(50):
        p = 1 / (1 + np.exp(np.clip(inputs @ w, -30, 30)))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, inputs.T @ (p - label) - 0.1 * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from about LABELLED_SAMPLE rows, chosen by hash; rows without a 0 or 1 label don't count.

    One half of them gives the words' log-odds, the other the extreme-value law and the
    final curve.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("toxic")).where("toxic IN (0, 1)")
    share = min(1.0, LABELLED_SAMPLE / max(1, rows.count()))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sample = written(rows.where(chosen < share * (1 << 20)).withColumn("half", chosen % 2), "labelled_sample")
    texts = {r.toxic: r.n for r in sample.where("half = 0").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rate = (texts.get(1, 0) + 0.5) / (sum(texts.values()) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for block in utf8_blocks(batch.column(0), lower=True):
                text = np.repeat(np.arange(len(block)), np.diff(block.word_offsets))
                parent = np.zeros(len(text), np.uint64)
                for level, hashes in enumerate(word_features(block)):
                    here = hashes != 0
                    rows = np.unique(np.stack([hashes[here], parent[here], text[here].astype(np.uint64)]), axis=1)
                    toxic = labels[block.first + rows[2].astype(int)]
                    found, at = np.unique(rows[0], return_index=True)
                    groups = np.searchsorted(found, rows[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), level)), pa.array(found.view(np.int64)), pa.array(rows[1][at].view(np.int64)),
                         pa.array(np.bincount(groups, toxic == 1, len(found)).astype(int)), pa.array(np.bincount(groups, minlength=len(found)))],
                        ["level", "feature", "parent", "toxic", "texts"])
                    parent = np.where(here, hashes, parent)

    found = (sample.where("half = 0").select("text", "toxic").mapInArrow(count, "level long, feature long, parent long, toxic long, texts long")
             .groupBy("level", "feature").agg(F.min("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
             .where(F.col("texts") >= LEAST_TEXTS).toArrow())
    level, feature, parent, toxic, n = (found[c].to_numpy() for c in ("level", "feature", "parent", "toxic", "texts"))
    hashes = feature.view(np.uint64)
    order = np.argsort(feature)
    above = order[np.minimum(np.searchsorted(feature, parent, sorter=order), len(order) - 1)]
    known = feature[above] == parent
    p = np.full(len(feature), rate)
    for step in np.unique(level):  # a feature's parent is of an earlier level
        here = level == step
        p[here] = (toxic[here] + PRIOR_TEXTS * np.where(known, p[above], rate)[here]) / (n[here] + PRIOR_TEXTS)
    doubt = ERRORS * np.sqrt(p * (1 - p) / (n + PRIOR_TEXTS + 1))
    p = np.clip(np.where(p > rate, np.maximum(p - doubt, rate), np.minimum(p + doubt, rate)), 0.001, 0.999)
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], (np.log(p / (1 - p)) - np.log(rate / (1 - rate)))[order])
    return _calibrate(model, sample.where("half = 1"))


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in utf8_blocks(batch.column(0), lower=True):
                totals = [[s[2] for s in found] for found in known.passages(block)]
                scores, first = known.token_scores(block), block.word_offsets
                bins = [np.unique(np.round(scores[a:b], 1), return_counts=True) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first, len(block)), pa.array(np.diff(first)), pa.array(totals, pa.list_(pa.float64())),
                     pa.array([b[0].tolist() for b in bins], pa.list_(pa.float64())), pa.array([b[1].tolist() for b in bins], pa.list_(pa.int64()))],
                    ["toxic", "words", "totals", "scores", "counts"])

    rows = written(sample.select(F.col("toxic").cast("long"), "text").select("text", "toxic")
                   .mapInArrow(rate, "toxic long, words long, totals array<double>, scores array<double>, counts array<long>"), "labelled_scores")
    law = (rows.where("toxic = 0").select(F.explode(F.arrays_zip("scores", "counts")).alias("s"))
           .groupBy("s.scores").agg(F.sum("s.counts").alias("n")).toPandas())
    texts = rows.where("words > 0").select("toxic", "words", "totals").toPandas()
    texts["top"] = [max(totals, default=0.0) for totals in texts.totals]
    clean = texts[texts.toxic == 0]
    if law.empty or clean.empty:
        return model
    model.decay = _decay(law["scores"].to_numpy(), law["n"].to_numpy(float))
    model.size = len(clean) / float(np.sum(clean.words * np.exp(-model.decay * clean.top)))
    together = np.array([model.log_together(totals, words) for totals, words in zip(texts.totals, texts.words)])
    model.slope, model.offset = _logistic(together, texts.toxic.to_numpy(float))
    return model


def find_passages(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its probability of being toxic, and all significant passages.

    A passage has its first word's number, the number after its last one, and its E-value.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("expected", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in utf8_blocks(batch.column(1), lower=True):
                probability, passages = [], []
                for segments, words in zip(known.passages(block), np.diff(block.word_offsets).tolist()):
                    rated = [(b, e, known.log_expected(total, words)) for b, e, total in segments]
                    together = known.log_together([s[2] for s in segments], words)
                    probability.append(known.probability(together) if words else 0.0)
                    passages.append([{"begin": b, "end": e, "expected": float(np.exp(x))} for b, e, x in rated if x <= np.log(SIGNIFICANT)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(probability, pa.float64()), pa.array(passages, pa.list_(span))],
                    ["id", "toxicity", "passages"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scan, f"id {kind}, toxicity double, passages array<struct<begin:long,end:long,expected:double>>")
            .withColumnRenamed("id", id_column))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxic label, without the third of ids that is held out for testing."""
    learned = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(learned, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit(labelled_texts(docs, read_table(spark, folder, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return find_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
