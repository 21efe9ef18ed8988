"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document's set holds its distinct runs of five words (A-Z folded to a-z; with fewer
words the whole sequence is the one run). Two documents are linked when their sets'
Jaccard similarity is at least `similarity`.

Two collections of HALVES half keys each are made from ROWS minhashes a half key. Every
pair of half keys, one from either collection, is the key of one table, so 96 minhashes
serve 256 tables. Documents of similarity 0.75 miss each other in all tables three times
in ten thousand, and more similar ones far less often. A half key that no other document
has cannot be part of a shared table key, so only shared half keys are combined.

Documents with equal sets are one node from the start. In each table a key's documents
are first compared with its most central one only, which joins a large group of copies
in about as many comparisons as it has members. Documents that still share a key with
another component are open. Those with too many runs that no other open document has
cannot reach the similarity and drop out. What is left is compared exactly: documents
outside their group's largest component with the whole group, in blocks of about
GROUP_BLOCK documents a side, so that a task holds two blocks and returns only links
that join components.

Null, empty and blank texts have no set and no link. Rows that share an id are linked;
rows without an id stay alone with a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.components import components
from monthline.llm.tables import written
from monthline.llm.text import TextBlock, binary_column, mix, utf8_blocks
from monthline.sources.tables import read_table

WORDS = 5
HALVES = 16
ROWS = 3
GROUP_BLOCK = 256
COLUMNS = 8192
PAIR_BYTES = 8 << 20
_RNG = np.random.default_rng(75)
_WORD_FACTORS = _RNG.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_HASH_FACTORS = _RNG.integers(1, 1 << 63, (2 * HALVES, ROWS), dtype=np.uint64) | np.uint64(1)
_TEXT_BITS = 12


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit shingle hashes of all texts of a block, joined and sorted, and each text's number."""
    words, first = block.word_hashes, block.word_offsets
    n = np.diff(first)
    text = np.repeat(np.arange(len(block)), n)
    left = np.repeat(first[1:], n) - np.arange(len(words))  # words from here to the text's end
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        sums += np.where(left > k, padded[k : k + len(words)] * factor, np.uint64(k))
    begins = (left >= WORDS) | (left == n[text])
    keys = (text[begins].astype(np.uint64) << np.uint64(64 - _TEXT_BITS)) | (mix(sums[begins]) >> np.uint64(_TEXT_BITS))
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    sizes = np.bincount((keys >> np.uint64(64 - _TEXT_BITS)).astype(np.int64), minlength=len(block))
    return keys & np.uint64((1 << 64 - _TEXT_BITS) - 1), sizes


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in utf8_blocks(batch.column(1)):
            sets, sizes = shingle_sets(block)
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            halves = np.zeros((len(block), 2 * HALVES), np.uint64)
            marks = np.zeros((len(block), 2), np.uint64)
            if len(some):
                spread = mix(sets)
                marks[some, 0] = np.add.reduceat(spread, starts)
                marks[some, 1] = np.add.reduceat(mix(spread), starts)
                for k, factors in enumerate(_HASH_FACTORS):
                    for factor in factors:
                        halves[some, k] = mix(halves[some, k] + np.minimum.reduceat(spread * factor, starts))
            edges = pa.array(np.arange(len(block) + 1, dtype=np.int32) * 2 * HALVES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(sizes), *(pa.array(marks.view(np.int64)[:, k].copy()) for k in (0, 1)),
                 pa.ListArray.from_arrays(edges, pa.array(halves.view(np.int64).ravel()))],
                ["id", "n", "mark", "mark2", "halves"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in utf8_blocks(batch.column(1)):
            sets, sizes = shingle_sets(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), binary_column(sets, np.cumsum(sizes))], ["id", "runs"])


def _confirm(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([a, b])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= round(100 * similarity) * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Each pair carries both sets, so batches are kept small.
    """
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("x")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("y")), "b"))
    return written(joined.select("a", "b", "x", "y").mapInArrow(_confirm(similarity), "a long, b long"), "links", PAIR_BYTES)


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """Rows (key, id, n) of every table key that at least two nodes have."""
    half = nodes.select("id", "n", F.posexplode("halves").alias("place", "half"))
    common = half.groupBy("place", "half").agg(F.count("*").alias("holders")).where("holders > 1").drop("holders")
    shared = (half.join(common, ["place", "half"]).groupBy("id", "n")
              .agg(F.collect_list(F.struct("place", "half")).alias("shared")))
    left = F.filter("shared", lambda h: h["place"] < HALVES)
    right = F.filter("shared", lambda h: h["place"] >= HALVES)
    keys = F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))
    rows = written(shared.select("id", "n", F.explode(keys).alias("key")), "table_keys")
    used = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return written(rows.join(used, "key"), "table_keys")


def _central_pairs(keys: DataFrame) -> DataFrame:
    """Each key's nodes paired with the one of them that meets the most others over all tables."""
    rank = keys.groupBy("id").agg(F.sum("members").alias("met"))
    ranked = keys.join(rank, "id")
    centre = ranked.groupBy("key").agg(F.max_by(F.struct("id", "n"), F.struct("met", -F.col("id"))).alias("centre"))
    return (ranked.join(centre, "key").where("id <> centre.id")
            .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"),
                    F.least("n", "centre.n").alias("small"), F.greatest("n", "centre.n").alias("large")))


def _open_documents(keys: DataFrame, found: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Rows (key, id, component) of documents that may still be linked with another component."""
    placed = keys.join(found.withColumnRenamed("a", "id").hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = written(placed.join(mixed.select("key"), "key").select("key", "id", "n", "component"), "open_keys")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in utf8_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, len(block)).take(pa.array(np.repeat(np.arange(len(block)), np.diff(block.offsets) // 8)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.data.view(np.int64))], ["id", "run"])

    # A run that no other open document has is in no intersection of two of them.
    own = (sets.join(open_.select("id").distinct(), "id", "left_semi").mapInArrow(runs, "id long, run long")
           .groupBy("run").agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    return written(open_.join(own, "id", "left").where(F.col("n") - F.coalesce("own", F.lit(0)) >= similarity * F.col("n"))
                   .select("key", "id", "component"), "open_keys")


def _join_blocks(similarity: float):
    """Links between the left and the right documents of a table that join different components."""
    need = round(100 * similarity)

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, parts = rows["id"].to_numpy(), rows["component"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["runs"]]
        sizes = np.array([len(x) for x in sets])
        _, run, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.cumsum(holders > 1) - 1
        keep = holders[run] > 1
        row, run = row[keep], common[run[keep]]
        left = rows["left"].to_numpy(zero_copy_only=False)
        shared = np.zeros((left.sum(), (~left).sum()), np.float32)
        order = np.argsort(run, kind="stable")
        row, run = row[order], run[order]
        for first in range(0, int(run.max(initial=-1)) + 1, COLUMNS):
            a, b = np.searchsorted(run, [first, first + COLUMNS])
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[row[a:b], run[a:b] - first] = 1
            shared += has[left] @ has[~left].T
        x, y = np.nonzero(100 * shared >= need * (sizes[left][:, None] + sizes[~left][None, :] - shared))
        root: dict[int, int] = {}

        def top(c: int) -> int:
            while root.get(c, c) != c:
                c = root[c]
            return c

        links = []
        for i, j in zip(np.flatnonzero(left)[x].tolist(), np.flatnonzero(~left)[y].tolist()):
            c, d = top(int(parts[i])), top(int(parts[j]))
            if c != d:
                root[max(c, d)] = min(c, d)
                links.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([v[0] for v in links], pa.int64()), "b": pa.array([v[1] for v in links], pa.int64())})

    return join


def _open_links(open_: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join components, between all open documents that hang together by shared keys."""
    first = open_.groupBy("key").agg(F.min("id").alias("b"))
    groups = components(open_.join(first, "key").select(F.col("id").alias("a"), "b"))
    members = open_.select("id", "component").distinct().join(groups.select(F.col("a").alias("id"), F.col("component").alias("group")), "id")
    sizes = members.groupBy("group", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("group").agg(F.max_by("component", "size").alias("main"), F.sum("size").alias("all"), F.max("size").alias("most"))
    placed = (members.join(main, "group").join(sets, "id")
              .withColumn("lefts", F.ceil((F.col("all") - F.col("most")) / GROUP_BLOCK).cast("int"))
              .withColumn("rights", F.ceil(F.col("all") / GROUP_BLOCK).cast("int")).where("lefts > 0"))

    def side(left: bool, own: str, other: str) -> DataFrame:
        rows = placed.where("component <> main") if left else placed
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return rows.select("group", *([mine.alias("x")] if left else [F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("x")]),
                           *([F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("y")] if left else [mine.alias("y")]),
                           F.lit(left).alias("left"), "id", "component", "runs")

    both = side(True, "lefts", "rights").union(side(False, "rights", "lefts"))
    return both.groupBy("group", "x", "y").applyInArrow(_join_blocks(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for every row of docs; ids are integers.

    component_id is the smallest id reachable over links; kept marks the row that has it.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = rows.where("id IS NOT NULL")
    signed = written(rows.mapInArrow(_signatures, "id long, n long, mark long, mark2 long, halves array<long>"), "signatures")
    signed_sets = signed.where("n > 0 AND id IS NOT NULL")
    same = signed_sets.groupBy("n", "mark", "mark2").agg(F.min("id").alias("first"), F.min_by("halves", "id").alias("halves"))
    same = written(same, "distinct_sets")
    copies = (signed_sets.drop("halves").join(same.drop("halves"), ["n", "mark", "mark2"]).where("id <> first")
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    nodes = same.select(F.col("first").alias("id"), "n", "halves")
    keys = _shared_keys(nodes)
    sets = written(texts.join(keys.select("id").distinct(), "id", "left_semi").mapInArrow(_sets, "id long, runs binary"), "shingle_sets")
    star = _central_pairs(keys).where(F.col("small") >= similarity * F.col("large")).select("a", "b").distinct()
    links = _links(star, sets, similarity)
    open_ = _open_documents(keys, components(links), sets, similarity)
    more = written(_open_links(open_, sets, similarity), "links")
    found = components(links.union(more).union(copies))
    return (signed.select("id", "n").join(found.withColumnRenamed("a", "id").hint("merge"), "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents over the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
