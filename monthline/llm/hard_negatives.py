"""Hard negatives for contrastive training: other-label vectors that score close to a positive.

Components are turned into whole numbers floor(scale * x), and scores are exact inner
products. The index holds buckets of vectors of similar length, and in each bucket a list
of its vectors for every coordinate, sorted by the coordinate's share of the length. A
query that needs a score of at least t can pass over a bucket whose longest vector is too
short. In the others, t bounds the angle to the query, and so the range in which the
query's largest coordinates must lie. Vectors inside all these ranges are scored.

Queries meet the index in blocks, so a task holds one block and one bucket. Two searches
are made: the best rows of the anchor's own label, then the best ones of other labels in
the window that each of them sets.

Rows with a null id or label and vectors that are null, empty or hold a null or non-finite
component take no part. A row is never its own partner, by id. Anchors that repeat an id
count once, with the smallest label and vector; other repeated rows are rows of their own.
Vectors of different lengths don't meet. Scores are exact while they fit 53 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.llm.tables import written

BUCKET_ROWS = 1024
SHELF_BUCKETS = 8
QUERY_BLOCK = 256
FOCUS = 3
KNOWN_BOUNDS = 1_000_000
_SLACK = 1e-9


class LengthBucket:
    """Vectors of similar length; order[f] lists them by their share of coordinate f."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, order: np.ndarray | None = None):
        self.ids, self.labels, self.values = ids, labels, values.astype(float)
        lengths = np.linalg.norm(self.values, axis=1)
        self.longest = lengths.max(initial=0)
        self.shares = self.values / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.shares, axis=0, kind="stable").T.astype(np.uint16) if order is None else order

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """Rows whose inner product with the query may reach `least`; no other row does."""
        if least <= 0:
            return np.arange(len(self.ids))
        length = np.linalg.norm(query)
        if length * self.longest * (1 + _SLACK) < least:
            return np.arange(0)
        angle = np.arccos(min(1.0, least / (length * self.longest)))
        focus = np.argsort(-np.abs(query))[:FOCUS]
        own = np.arccos(np.clip(query[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle)) - _SLACK
        high = np.cos(np.maximum(0, own - angle)) + _SLACK
        runs = [self.order[f][slice(*np.searchsorted(self.shares[self.order[f], f], (a, b)))]
                for f, a, b in zip(focus, low, high)]
        rows = min(runs, key=len)
        shares = self.shares[rows[:, None], focus]
        return rows[((shares >= low) & (shares <= high)).all(1)]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            for at in range(0, len(rows), BUCKET_ROWS):
                ids, labels, values = rows.slice(at, BUCKET_ROWS).columns
                bucket = LengthBucket(ids.to_numpy(), labels.to_numpy(), values.flatten().to_numpy().reshape(-1, size))
                yield pa.RecordBatch.from_pylist([{
                    "size": int(size), "ids": bucket.ids.tobytes(), "labels": bucket.labels.tobytes(),
                    "values": values.flatten().to_numpy().tobytes(), "order": bucket.order.tobytes()}])


def build_index(vectors: DataFrame) -> DataFrame:
    """Buckets of the rows (id, label, values) in order of length, on numbered shelves of some buckets each."""
    shelves = max(1, -(-vectors.count() // (BUCKET_ROWS * SHELF_BUCKETS)))
    length = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (vectors.withColumn("length", length).repartitionByRange(shelves, F.desc("length"), "id")
            .sortWithinPartitions(F.desc("length"), "id").select("id", "label", "values"))
    index = rows.mapInArrow(_build, "size long, ids binary, labels binary, values binary, order binary")
    return written(index.withColumn("shelf", F.spark_partition_id()), "length_buckets")


def _search(same_label: bool, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds: dict[tuple[int, int], int] = {}  # scores that a window's k-th best row reaches at least
        for batch in batches:
            for row in range(len(batch)):
                asked, size, *parts = (column[row] for column in batch.columns)
                ids, labels, values = (np.frombuffer(p.as_buffer(), np.int64) for p in parts[:3])
                order = np.frombuffer(parts[3].as_buffer(), np.uint16).reshape(size.as_py(), -1)
                bucket = LengthBucket(ids, labels, values.reshape(len(ids), -1), order)
                found = []
                if len(bounds) > KNOWN_BOUNDS:
                    bounds.clear()
                for query in asked.as_py():
                    own, vector = query["id"], np.array(query["values"], float)
                    windows = [(w["tag"], max(w["low"], bounds.get((own, w["tag"]), w["low"])), w["high"]) for w in query["windows"]]
                    at = bucket.candidates(vector, min(w[1] for w in windows))
                    at = at[((bucket.labels[at] == query["label"]) == same_label) & (bucket.ids[at] != own)]
                    scores = (bucket.values[at] @ vector).astype(np.int64)
                    order_ = np.lexsort((bucket.ids[at], -scores))
                    at, scores = at[order_], scores[order_]
                    for tag, low, high in windows:
                        first, end = np.searchsorted(-scores, (-high, -low + 1))
                        end = min(end, first + k)
                        if end - first == k:
                            bounds[own, tag] = int(scores[end - 1])
                        if end > first:
                            found.append((own, tag, bucket.ids[at[first:end]], scores[first:end]))
                if found:
                    n = [len(f[2]) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[0] for f in found], n)), pa.array(np.repeat([f[1] for f in found], n)),
                         pa.array(np.concatenate([f[2] for f in found])), pa.array(np.concatenate([f[3] for f in found]))],
                        ["query", "tag", "id", "score"])
    return search


def best_in_windows(index: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Rows (query, tag, rank, id, score): the k best index rows in every score window of every query.

    queries: (id, label, values, windows), windows being an array of (tag, low, high), ends included.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shelves = (index.agg(F.max("shelf")).first()[0] or 0) + 1
    asked = (queries.groupBy(F.size("values").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("id", "label", "values", "windows")).alias("asked"))
             .select("size", "asked", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf")))
    met = asked.join(index, ["shelf", "size"]).select("asked", "size", "ids", "labels", index["values"], "order")
    found = met.mapInArrow(_search(same_label, k), "query long, tag long, id long, score long")
    order = Window.partitionBy("query", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
         high_percent: int = 90, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The positives of a row that `anchors` selects are the best rows of its label. Each is
    returned with the best rows of other labels that reach between low_percent and
    high_percent of the positive's score. Equal scores rank by smaller id.
    """
    values = F.transform(vector_column, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector_column) > 0) & usable)
        .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                F.transform(values, lambda x: F.floor(x * scale)).alias("values"),
                F.coalesce(anchors, F.lit(False)).alias("anchor")), "labelled_vectors")
    index = build_index(rows.select("id", "label", "values"))
    asked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "values")).alias("own")).select("id", "own.*")

    def window(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(tag.cast("long").alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62)))
    best = written(best_in_windows(index, asked.withColumn("windows", everything), True, positives), "positives")
    # A negative score has no window below it.
    usable_ones = best.where("score >= 0").select(
        F.col("query").alias("id"), window(F.col("rank"), F.expr(f"(score * {low_percent} + 99) DIV 100"),
                                           F.expr(f"score * {high_percent} DIV 100")).alias("window"))
    windows = usable_ones.groupBy("id").agg(F.collect_list("window").alias("windows"))
    found = best_in_windows(index, asked.join(windows, "id"), False, negatives)
    scores = best.select("query", F.col("rank").alias("tag"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["query", "tag"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
