"""Similarity join of documents on sets of word runs, by parity sketches; no link is missed.

A document's set holds its distinct runs of `words` words (A-Z folded to a-z; with fewer
words the whole sequence is the one run). Two documents are linked when their sets' Jaccard
similarity is at least `percent` / 100.

A sketch is a row of 64-bit words, and every run is XORed by its hash into one of them. Two
sketches differ in no more words than the sets differ in runs. The similarity bounds that
difference by D for all sets of a size band, so of D + 1 + s words at least s + 1 are equal:
documents are joined on (band, place, word). Words made of fewer than two runs would be
shared by unrelated texts. They serve as keys only for sets that have more than s of them.

Documents with equal sets are one node from the start. Each key's documents are compared
with its most central one, which joins a large group of copies in about as many comparisons
as it has members. Where a key still holds several components, its documents stay open,
unless too many of their runs are in no other open document. Open documents outside their
group's largest component meet the whole group in blocks of bounded size. There each run
flips one bit of a second sketch. Its Hamming distance is never above the sets' difference
and rules most pairs out; full sets decide the rest.

Null, empty and blank texts have no set and no link. Rows that share an id are linked; rows
without an id stay alone with a null component. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.components import components
from monthline.llm.tables import written
from monthline.llm.text import TextBlock, mix, ragged_positions, run_hashes, running_sums, utf8_blocks
from monthline.sources.tables import read_table

BLOCK_DOCUMENTS = 512
BLOCK_RUNS = 1 << 19
_TEXT_BITS = 12
_RUN_MASK = np.uint64((1 << 64 - _TEXT_BITS) - 1)


def run_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit hashes of each text's runs of words, joined and sorted, and their number per text."""
    first = block.word_offsets
    n = np.diff(first)
    starts = ragged_positions(first[:-1], np.where(n > 0, np.maximum(n - words + 1, 1), 0))
    text = np.searchsorted(first, starts, side="right") - 1
    hashes = run_hashes(running_sums(block.word_hashes), starts, np.minimum(starts + words, first[text + 1]))
    keys = np.unique((text.astype(np.uint64) << np.uint64(64 - _TEXT_BITS)) | (hashes >> np.uint64(_TEXT_BITS)))
    return keys & _RUN_MASK, np.bincount((keys >> np.uint64(64 - _TEXT_BITS)).astype(np.int64), minlength=len(block))


def _band_ends() -> np.ndarray:
    """The largest size of each band; a band reaches half as far again as it begins."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append((ends[-1] + 1) * 3 // 2)
    return np.array(ends)


BAND_ENDS = _band_ends()


def sketch_keys(sets: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set, one set after another, and their number per set.

    A set belongs to the bands of the largest partners it can have: its own and, near the band's end, the next.
    """
    own = np.searchsorted(BAND_ENDS, sizes)
    furthest = np.searchsorted(BAND_ENDS, sizes * 100 // percent)
    starts = np.cumsum(sizes) - sizes
    keys, owners = [], []
    for above in (0, 1):
        band = own + above
        most = 2 * BAND_ENDS[band] * (100 - percent) // (100 + percent)
        chosen = np.flatnonzero((band <= furthest) & (most > 0))  # sets that may not differ are equal
        if not len(chosen):
            continue
        spare = 1 + most // 8
        runs = sets[ragged_positions(starts[chosen], sizes[chosen])]
        owner = np.repeat(chosen, sizes[chosen])
        spread = mix(runs + np.uint64(1))
        place = (spread >> np.uint64(32)).astype(np.int64) % (most + 1 + spare)[owner]
        first_word = np.cumsum((most + 1 + spare)[chosen]) - (most + 1 + spare)[chosen]
        slot = place + np.repeat(first_word, sizes[chosen])
        width = (most + 1 + spare)[chosen]
        of = np.repeat(chosen, width)
        order = np.argsort(slot, kind="stable")
        members = np.bincount(slot, minlength=len(of))
        word = np.zeros(len(of), np.uint64)
        filled = members > 0
        word[filled] = np.bitwise_xor.reduceat(mix(spread[order]), (np.cumsum(members) - members)[filled])
        thin = members < 2
        all_thin = np.bincount(of, thin, minlength=len(sizes)) > spare
        keep = ~thin | all_thin[of]
        at = np.arange(len(of)) - np.repeat(first_word, width)
        keys.append(mix(word + mix((band[of] * (1 << 40) + at).astype(np.uint64)))[keep])
        owners.append(of[keep])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    owner = np.concatenate(owners)
    return np.concatenate(keys)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.ascontiguousarray(values).view(np.int64)))


def _sketches(words: int, percent: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in utf8_blocks(batch.column(1)):
                sets, sizes = run_sets(block, words)
                marks = np.zeros((2, len(block)), np.uint64)
                some = np.flatnonzero(sizes)
                if len(some):
                    starts = (np.cumsum(sizes) - sizes)[some]
                    marks[0, some] = np.add.reduceat(mix(sets), starts)
                    marks[1, some] = np.add.reduceat(mix(mix(sets)), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(sizes), *(pa.array(m.view(np.int64)) for m in marks),
                     _lists(*sketch_keys(sets, sizes, percent))], ["id", "n", "mark", "mark2", "keys"])
    return sketches


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in utf8_blocks(batch.column(1)):
                runs, sizes = run_sets(block, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), _lists(runs, sizes)], ["id", "runs"])
    return sets


def _central_links(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between each key's documents and the one of them that meets the most others."""
    met = keys.groupBy("id").agg(F.sum("members").alias("met"))
    ranked = keys.join(met, "id")
    centre = written(ranked.groupBy("key").agg(F.max_by(F.struct("id", "n"), F.struct("met", -F.col("id"))).alias("centre")), "centres")
    small, large = F.least("n", "centre.n"), F.greatest("n", "centre.n")
    pairs = (keys.join(centre, "key").where((F.col("id") != F.col("centre.id")) & (100 * small >= percent * large))
             .select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct())
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("y")), "b"))
    shared = both.withColumn("shared", F.size(F.array_intersect("x", "y")))
    return written(shared.where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b"), "links")


def _open_documents(keys: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (key, id, n, component) of documents that may still be linked with another component."""
    placed = keys.join(found.withColumnRenamed("a", "id").hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = written(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
                    .select("key"), "open_keys")
    open_ = written(placed.join(mixed, "key").select("key", "id", "n", "component"), "open_keys")
    own = (sets.join(open_.select("id").distinct(), "id").select("id", F.explode("runs").alias("run"))
           .groupBy("run").agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    return written(open_.join(own, "id", "left").where(100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= percent * F.col("n"))
                   .drop("own"), "open_keys")


def bit_sketches(sets: list[np.ndarray], words: int) -> np.ndarray:
    """A row of `words` 64-bit words for each set, in which every run flips one bit."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bit = (mix(np.concatenate(sets) + np.uint64(2)) % np.uint64(64 * words)).astype(np.int64)
    odd = np.zeros((len(sets), 64 * words), np.uint8)
    np.add.at(odd, (row, bit), 1)  # counts modulo 256 keep their parity
    return np.packbits(odd & 1, axis=1, bitorder="little").view(np.uint64)


def _block_links(percent: int):
    """Links between the left and the right documents of a table that join different components."""

    def links(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("n")
        ids, sizes, parts = (rows[c].to_numpy() for c in ("id", "n", "component"))
        left = rows["left"].to_numpy(zero_copy_only=False)
        flat = rows["runs"].chunk(0)
        sets = np.split(flat.flatten().to_numpy().view(np.uint64), np.cumsum(flat.value_lengths().to_numpy())[:-1])
        sketches = bit_sketches(sets, 1 << int(np.clip(np.ceil(np.log2(sizes.max() / 64)), 3, 9)))
        right = np.flatnonzero(~left)
        others, other_sizes = sketches[right], sizes[right]
        root: dict[int, int] = {}

        def top(c: int) -> int:
            while root.get(c, c) != c:
                c = root[c]
            return c

        out = []
        for i in np.flatnonzero(left).tolist():
            n = sizes[i]
            low, high = np.searchsorted(other_sizes, [-(-percent * n // 100), 100 * n // percent + 1])
            apart = np.bitwise_count(others[low:high] ^ sketches[i]).sum(1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (n + other_sizes[low:high])
            for j in right[low:high][near].tolist():
                c, d = top(int(parts[i])), top(int(parts[j]))
                if c != d:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (n + sizes[j] - shared):
                        root[max(c, d)] = min(c, d)
                        out.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([v[0] for v in out], pa.int64()), "b": pa.array([v[1] for v in out], pa.int64())})

    return links


def _open_links(open_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join components, between all open documents that hang together by shared keys."""
    first = written(open_.groupBy("key").agg(F.min("id").alias("b")), "open_keys")
    groups = components(open_.join(first, "key").select(F.col("id").alias("a"), "b"))
    members = open_.select("id", "n", "component").distinct().join(groups.select(F.col("a").alias("id"), F.col("component").alias("group")), "id")
    parts = members.groupBy("group", "component").agg(F.count("*").alias("documents"), F.sum("n").alias("runs"))
    main = parts.groupBy("group").agg(F.max_by(F.struct("component", "documents", "runs"), F.struct("documents", "component")).alias("main"),
                                      F.sum("documents").alias("documents"), F.sum("runs").alias("runs"))

    def blocks(documents: str, runs: str):
        return F.ceil(F.greatest(F.expr(documents) / BLOCK_DOCUMENTS, F.expr(runs) / BLOCK_RUNS)).cast("int")

    main = written(main.select("group", F.col("main.component").alias("main"), blocks("documents", "runs").alias("rights"),
                               blocks("documents - main.documents", "runs - main.runs").alias("lefts")).where("lefts > 0"), "open_groups")
    placed = written(members.join(main, "group").join(sets, "id"), "open_members")

    def side(left: bool, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        rows = (placed.where("component <> main") if left else placed).select(
            "group", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("theirs"),
            F.lit(left).alias("left"), "id", "n", "component", "runs")
        return rows.select("group", F.col("mine" if left else "theirs").alias("x"), F.col("theirs" if left else "mine").alias("y"),
                           "left", "id", "n", "component", "runs")

    both = side(True, "lefts", "rights").union(side(False, "rights", "lefts"))
    return written(both.groupBy("group", "x", "y").applyInArrow(_block_links(percent), "a long, b long"), "links")


def similar_components(docs: DataFrame, words: int = 3, percent: int = 90, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id) for every row of docs; ids are integers.

    n_shingles is the size of the row's set, component_id the smallest id reachable over links.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = written(rows.mapInArrow(_sketches(words, percent), "id long, n long, mark long, mark2 long, keys array<long>"), "sketches")
    some = sketched.where("n > 0 AND id IS NOT NULL")
    firsts = written(some.groupBy("n", "mark", "mark2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_sets")
    copies = (some.select("id", "n", "mark", "mark2").join(firsts.where("copies > 1"), ["n", "mark", "mark2"]).where("id <> first")
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    nodes = some.join(firsts.select(F.col("first").alias("id"), "n", "mark", "mark2"), ["id", "n", "mark", "mark2"])
    keys = nodes.select("id", "n", F.explode("keys").alias("key"))
    used = written(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "sketch_keys")
    shared = written(keys.join(used, "key"), "sketch_keys")
    sets = written(rows.where("id IS NOT NULL").join(shared.select("id").distinct(), "id", "left_semi")
                   .mapInArrow(_sets(words), "id long, runs array<long>"), "run_sets")
    links = _central_links(shared, sets, percent)
    open_ = _open_documents(shared, components(links), sets, percent)
    found = components(links.union(_open_links(open_, sets, percent)).union(copies))
    return (sketched.select("id", "n").join(found.withColumnRenamed("a", "id").hint("merge"), "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word runs, over the whole documents table."""
    return similar_components(read_table(spark, folder, "documents"))
