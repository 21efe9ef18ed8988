"""Benchmark items inside training documents, found by BM25 and confirmed word by word.

The items form an inverted index with BM25 impacts. Every document is read in
overlapping passages; each passage is a query. An item is retrieved when the passage
reaches SCORE_SHARE of the score that the item's own words would give it. As in
block-max WAND, each block of items knows the highest impact of every word: the bounds
of all passages of a text block are added up together, and only blocks whose bound
reaches the threshold are searched, with a cursor on each word's postings.

A retrieved item counts as leaked when the document repeats both its question and its
answer: of the words of either part, at least OVERLAP lie in runs of five words (or the
whole item, if shorter) that the document has as well. The question is the first two
thirds of an item's words, the answer the rest.

Case is ignored. Null, empty and blank texts or items match nothing; repeated rows are matched each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm.tables import written
from monthline.llm.text import TextBlock, mix, ragged_positions, utf8_blocks
from monthline.sources.tables import read_table

PASSAGE_WORDS = 128
STEP = PASSAGE_WORDS // 2
RUN = 5
SCORE_SHARE = 0.6
OVERLAP = 0.75
K1, B = 1.2, 0.75
ITEM_BLOCK = 8
COMMON_SHARE = 0.05
INDEX_BYTES = 4 << 20
BOUND_CELLS = 4 << 20
_RUN_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, RUN, dtype=np.uint64) | np.uint64(1)


def word_runs(words: np.ndarray, length: int = RUN) -> np.ndarray:
    """Hash of every run of `length` words."""
    n = len(words) - length + 1
    return mix(sum(words[k : k + n] * _RUN_FACTORS[k] for k in range(length))) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Statistics:
    """Number and mean length of all items, and the number of items that hold each of some words."""

    items: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray

    def holders_of(self, words: np.ndarray) -> np.ndarray:
        return self.holders[np.searchsorted(self.words, words)]


class ItemIndex:
    """Inverted index of benchmark items, addressed by word hashes.

    The items may be a part of the benchmark; its statistics are those of the whole.
    """

    def __init__(self, ids: list[int], texts: list[str | None], whole: Statistics):
        self.ids, self.words = [], []
        for block in utf8_blocks(pa.array(texts, pa.string()), lower=True):
            for i in range(len(block)):
                words = block.word_hashes[block.word_offsets[i] : block.word_offsets[i + 1]]
                if len(words):
                    self.ids.append(ids[block.first + i])
                    self.words.append(words)
        lengths = np.array([len(w) for w in self.words], float)
        counts = [np.unique(w, return_counts=True) for w in self.words]
        term = np.concatenate([c[0] for c in counts] or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(counts)), [len(c[0]) for c in counts])
        tf = np.concatenate([c[1] for c in counts] or [np.zeros(0)])
        order = np.lexsort((item, term))
        self.item, tf = item[order], tf[order]
        self.terms, held = np.unique(term[order], return_counts=True)
        df = whole.holders_of(self.terms)
        idf = np.repeat(np.log1p((whole.items - df + 0.5) / (df + 0.5)), held)
        self.impact = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.item] / max(1.0, whole.mean_length)))
        own = np.bincount(self.item, self.impact, len(counts))
        # Of an item longer than a step only a part is sure to lie in one passage.
        self.needed = SCORE_SHARE * own * np.minimum(1, STEP / np.maximum(lengths, 1))
        # Scores count as shares of what an item needs, so one threshold holds for all items.
        self.share = self.impact / self.needed[self.item]
        self.term = np.repeat(np.arange(len(held)), held)
        self.by_block = np.argsort(self.item // ITEM_BLOCK, kind="stable")
        self.block_start = np.searchsorted(self.item[self.by_block] // ITEM_BLOCK, np.arange(len(self.ids) // ITEM_BLOCK + 2))
        self._postings: dict[int, dict[int, tuple[list[tuple[int, float]], float]]] = {}
        self._bound_blocks(np.repeat(df > max(2, COMMON_SHARE * whole.items), held))

    def _bound_blocks(self, is_common: np.ndarray) -> None:
        """Highest share of each word in each block of items.

        Words that many items have are counted in full for every passage.
        """
        blocks = -(-len(self.ids) // ITEM_BLOCK)
        always = np.bincount(self.item[is_common], self.share[is_common], len(self.ids))
        self.always = np.array([always[b * ITEM_BLOCK : (b + 1) * ITEM_BLOCK].max() for b in range(blocks)])
        term = self.term[~is_common]
        key = term * max(1, blocks) + self.item[~is_common] // ITEM_BLOCK
        keys, first = np.unique(key, return_index=True)
        self.block_share = np.maximum.reduceat(self.share[~is_common], first) if len(keys) else np.zeros(0)
        self.block = keys % max(1, blocks)
        self.block_first = np.searchsorted(keys // max(1, blocks), np.arange(len(self.terms) + 2))

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """Number of each word's term; the number of terms for words that no item has."""
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == words, at, len(self.terms)) if len(self.terms) else at

    def block_postings(self, block: int) -> dict[int, tuple[list[tuple[int, float]], float]]:
        """Each term's postings in a block of items, in item order, and their highest share; kept once made."""
        if block not in self._postings:
            lists: dict[int, list[tuple[int, float]]] = {}
            here = self.by_block[self.block_start[block] : self.block_start[block + 1]]
            for term, item, share in zip(self.term[here].tolist(), self.item[here].tolist(), self.share[here].tolist()):
                lists.setdefault(term, []).append((item, share))
            self._postings[block] = {t: (found, max(share for _, share in found)) for t, found in lists.items()}
        return self._postings[block]

    def search(self, terms: np.ndarray, block: int) -> list[int]:
        """Items of a block whose score for a set of words reaches what they need.

        Cursors stand on the words' postings in item order. The pivot is the first item at
        which the highest shares of the cursors up to it could suffice; items before it are skipped.
        """
        known = self.block_postings(block)
        cursors = [[known[t][0], 0, known[t][1]] for t in terms.tolist() if t in known]
        found = []
        while sum(c[2] for c in cursors) >= 1 - 1e-9:
            cursors.sort(key=lambda c: c[0][c[1]][0])
            reach, pivot = 0.0, None
            for postings, at, highest in cursors:
                reach += highest
                if reach >= 1:
                    pivot = postings[at][0]
                    break
            if pivot is None:
                break
            score = 0.0
            for c in cursors:
                while c[1] < len(c[0]) and c[0][c[1]][0] <= pivot:
                    score += c[0][c[1]][1] if c[0][c[1]][0] == pivot else 0.0
                    c[1] += 1
            if score >= 1:
                found.append(pivot)
            cursors = [c for c in cursors if c[1] < len(c[0])]
        return found

    def overlaps(self, item: int, runs: np.ndarray, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's words inside word runs that a text has too."""
        own = self.words[item]
        length = min(RUN, len(own))
        known = np.isin(word_runs(own, length), runs if length == RUN else word_runs(words, length))
        covered = np.zeros(len(own), bool)
        for k in range(length):
            covered[k : k + len(known)] |= known
        cut = max(1, 2 * len(own) // 3)
        return float(covered[:cut].mean()), float(covered[cut:].mean()) if cut < len(own) else 1.0

    def _promising(self, terms: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, item block) wherever the block's highest shares reach the threshold.

        Passages are taken some at a time, so memory doesn't grow with a text.
        """
        blocks = len(self.always)
        at_once = max(1, BOUND_CELLS // max(1, blocks))
        for low in range(0, len(begins) if blocks else 0, at_once):
            high = min(len(begins), low + at_once)
            passage = np.repeat(np.arange(high - low), ends[low:high] - begins[low:high])
            own = terms[ragged_positions(begins[low:high], ends[low:high] - begins[low:high])]
            spread = self.block_first[own + 1] - self.block_first[own]
            entry = ragged_positions(self.block_first[own], spread)
            cell = np.repeat(passage, spread) * blocks + self.block[entry]
            bounds = np.tile(self.always, high - low) + np.bincount(cell, self.block_share[entry], (high - low) * blocks)
            for found in np.flatnonzero(bounds >= 1 - 1e-9).tolist():
                yield low + found // blocks, found % blocks

    def matches(self, block: TextBlock) -> Iterator[tuple[int, int, float, float]]:
        """(text number, item id, question overlap, answer overlap) of every leak in a block."""
        words, first = block.word_hashes, block.word_offsets
        terms = self.term_numbers(words)
        passages = np.maximum(1, -(-(np.diff(first) - STEP) // STEP))
        text = np.repeat(np.arange(len(passages)), passages)
        begins = first[text] + STEP * ragged_positions(np.zeros(len(passages), np.int64), passages)
        ends = np.minimum(begins + PASSAGE_WORDS, first[text + 1])
        seen: set[tuple[int, int]] = set()
        runs: tuple[int, np.ndarray] = (-1, words[:0])
        for p, item_block in self._promising(terms, begins, ends):
            t = int(text[p])
            own = np.unique(terms[begins[p] : ends[p]])
            for item in self.search(own[own < len(self.terms)], item_block):
                if (t, item) not in seen:
                    seen.add((t, item))
                    whole = words[first[t] : first[t + 1]]
                    if runs[0] != t:
                        runs = (t, word_runs(whole))
                    question, answer = self.overlaps(item, runs[1], whole)
                    if question >= OVERLAP and answer >= OVERLAP:
                        yield t, self.ids[item], question, answer


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of every item that has any, and its distinct words."""
    for batch in batches:
        for block in utf8_blocks(batch.column(1), lower=True):
            first, parts = block.word_offsets, batch.column(0).slice(block.first, len(block)).to_pylist()
            rows = [{"part": part, "length": int(end - begin), "words": np.unique(block.word_hashes[begin:end]).view(np.int64)}
                    for part, begin, end in zip(parts, first[:-1].tolist(), first[1:].tolist()) if end > begin]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int64(), "length": pa.int64(), "words": pa.list_(pa.int64())}))


def leaked_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Rows (id, item_id, question_overlap, answer_overlap) of every item found in a document.

    Items are indexed in parts of about index_bytes of text; each part is sent to all tasks
    and every document is queried against it. Scores use the word counts of all items, so the
    parts don't change what is found.
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    parts = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // index_bytes + 1
    tests = tests.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts)))
    item_words = written(tests.select("part", "text").mapInArrow(_item_words, "part long, length long, words array<long>"), "item_words")
    size = item_words.agg(F.count("*").alias("items"), F.coalesce(F.avg("length"), F.lit(1.0)).alias("mean_length")).first()
    holders = written(item_words.select("part", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("holders"), F.collect_set("part").alias("parts")), "item_word_counts")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = None
    for part in range(parts):
        own = tests.where(F.col("part") == part).orderBy("item").toArrow()
        counts = holders.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "holders").toArrow()
        words = counts.column(0).to_numpy().view(np.uint64)
        order = np.argsort(words)
        whole = Statistics(size["items"], size["mean_length"], words[order], counts.column(1).to_numpy()[order])
        shared = spark.sparkContext.broadcast((own.column(0).to_pylist(), own.column(1).to_pylist(), whole))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in batches:
                for block in utf8_blocks(batch.column(1), lower=True):
                    hits = list(index.matches(block))
                    if hits:
                        text, item, question, answer = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([block.first + t for t in text])), pa.array(item, pa.int64()),
                             pa.array(question), pa.array(answer)], ["id", "item_id", "question_overlap", "answer_overlap"])

        leaks = rows.mapInArrow(search, "id long, item_id long, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.union(leaks)
    return found.withColumnRenamed("id", id_column)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document of the corpus repeats."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
