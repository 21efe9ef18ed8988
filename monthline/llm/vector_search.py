"""Exact top-k inner-product search with a bit-sliced index.

Components are turned into integers floor(scale * x). Each index block holds some
thousand rows, in id order, as bitmaps: one for each bit of each component. A query adds
the bitmaps of its components' multiples with carry-save adders, which gives the bitmaps
of all rows' scores. The best k rows are then read off from the highest score bit
downward, and rows that tie at the boundary are taken by smaller id.

Vectors that are null, empty or hold a null or non-finite component take no part. A query
meets only vectors of its own length, and never a row with its own id. Rows that repeat
an id are rows of their own. Scores are exact while they fit 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.llm.tables import written
from monthline.sources.tables import read_table

BLOCK_ROWS = 8192
QUERY_ROWS = 4096


class SlicedBlock:
    """Bitmaps of one block: slices[component, bit] over its rows, 64 rows a word."""

    def __init__(self, ids: np.ndarray, low: int, slices: np.ndarray):
        self.ids, self.low, self.slices = ids, low, slices
        self.rows = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> SlicedBlock:
        order = np.argsort(ids, kind="stable")
        low = int(values.min(initial=0))
        lifted = (values[order] - low).astype(np.uint64)
        bits = max(1, int(lifted.max(initial=0)).bit_length())
        padded = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), np.uint64)
        padded[: len(ids)] = lifted
        columns = np.ascontiguousarray(padded.T)
        planes = [np.packbits(((columns >> np.uint64(b)) & np.uint64(1)).astype(bool), axis=1, bitorder="little").view(np.uint64)
                  for b in range(bits)]
        return cls(ids[order], low, np.stack(planes, axis=1))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the scores' bits, lowest first, and what to add to every score.

        A negative factor takes the complement of a component's bits, so that only
        non-negative multiples are added.
        """
        bits = self.slices.shape[1]
        factors = np.abs(query)
        negative = query < 0
        add = self.low * int(query.sum()) - ((1 << bits) - 1) * int(factors[negative].sum())
        source = np.where(negative[:, None, None], ~self.slices, self.slices)
        columns: dict[int, list[np.ndarray]] = {}
        for j in range(int(factors.max(initial=0)).bit_length()):
            used = source[(factors >> j) & 1 == 1]
            for b in range(bits):
                columns.setdefault(b + j, []).append(used[:, b])
        out, weight = [], 0
        while weight in columns:
            stack = np.concatenate(columns.pop(weight))
            carries = []
            while len(stack) > 1:
                third = max(1, len(stack) // 3)
                if len(stack) == 2:
                    carries.append(stack[:1] & stack[1:])
                    stack = stack[:1] ^ stack[1:]
                    continue
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                half = a ^ b
                carries.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * third :]])
            if carries:
                columns.setdefault(weight + 1, []).extend(carries)
            out.append(stack[0] if len(stack) else np.zeros_like(self.rows))
            weight += 1
        return out, add

    def best(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, without those of the query's own id."""
        slices, add = self.scores(query)
        open_, sure = self.rows.copy(), np.zeros_like(self.rows)
        for at in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            open_[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
        taken = 0
        for plane in reversed(slices):
            ones = open_ & plane
            n = int(np.bitwise_count(ones).sum())
            if taken + n > k:
                open_ = ones
            else:
                sure |= ones
                taken += n
                open_ &= ~plane
        at = np.concatenate([_places(sure), _places(open_)[: k - taken]])
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        score = np.full(len(at), add, np.int64)
        for weight, plane in enumerate(slices):
            score += ((plane[word] >> bit) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[at], score


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _equal_lengths(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of at most `rows` vectors of one length each, from rows (id, values)."""
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            for at in range(0, len(same), rows):
                part = same.slice(at, rows)
                yield part.column(0).to_numpy(), _matrix(part.column(1))


def build_index(vectors: DataFrame) -> DataFrame:
    """Index rows (size, ids, low, bits, slices, slot) of the rows (id, values), written to the shared folder.

    Blocks are numbered by slot; a slot holds one block, or a few where lengths differ.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _equal_lengths(batches, BLOCK_ROWS):
            block = SlicedBlock.build(ids, values)
            yield pa.RecordBatch.from_pylist([{
                "size": values.shape[1], "ids": block.ids.tobytes(), "low": block.low,
                "bits": block.slices.shape[1], "slices": block.slices.tobytes()}])

    slices = -(-vectors.count() // BLOCK_ROWS)
    blocks = vectors.repartition(max(1, slices)).mapInArrow(index, "size long, ids binary, low long, bits long, slices binary")
    return written(blocks.withColumn("slot", F.spark_partition_id()), "vector_index")


def _query_chunks(queries: DataFrame) -> DataFrame:
    """Rows (query_size, query_ids, queries) of up to QUERY_ROWS queries each, written to the shared folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _equal_lengths(batches, QUERY_ROWS):
            yield pa.RecordBatch.from_pylist([{"query_size": values.shape[1], "query_ids": ids.tobytes(), "queries": values.tobytes()}])

    chunks = -(-queries.count() // QUERY_ROWS)
    return written(queries.repartition(max(1, chunks)).mapInArrow(pack, "query_size long, query_ids binary, queries binary"), "vector_queries")


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of an index block for each query of the chunk beside it."""
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            if row["size"] != row["query_size"]:
                continue
            slices = np.frombuffer(row["slices"], np.uint64).reshape(row["size"], row["bits"], -1)
            block = SlicedBlock(np.frombuffer(row["ids"], np.int64), row["low"], slices)
            asked = np.frombuffer(row["query_ids"], np.int64)
            hits = [block.best(q, i, k) for i, q in zip(asked.tolist(), np.frombuffer(row["queries"], np.int64).reshape(len(asked), -1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(asked, [len(ids) for ids, _ in hits])), pa.array(np.concatenate([ids for ids, _ in hits])),
                 pa.array(np.concatenate([scores for _, scores in hits]))], ["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 64,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k highest-scoring rows of `vectors` for each query row: (query_id, rank, id, score).

    Every chunk of QUERY_ROWS queries is sent to every slot of the index, and a slot holds
    about one block, so a task holds one chunk and one block at a time.
    """

    def whole(rows: DataFrame) -> DataFrame:
        values = F.transform(vector_column, lambda x: x.cast("double"))
        usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & usable)
                .select(F.col(id_column).cast("long").alias("id"),
                        F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("values")))

    index = build_index(whole(vectors))
    slots = (index.agg(F.max("slot")).first()[0] or 0) + 1
    # More tasks than slots, so that few tasks get two.
    blocks = index.repartition(4 * slots, "slot")
    chunks = (_query_chunks(whole(queries)).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
              .repartition(4 * slots, "slot"))
    found = (blocks.join(chunks.hint("merge"), "slot").drop("slot")
             .mapInArrow(lambda batches: _search(batches, k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
