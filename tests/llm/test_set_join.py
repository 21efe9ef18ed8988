"""Components of similar documents against all pairs, and the sketches' guarantees."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthline.llm import set_join


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs(rows):
    sets = {i: runs(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_components_equal_all_pairs(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    # Made-up texts of 4 to 400 words, each with copies in which up to a tenth of the runs differ, around one shared passage.
    passage, rows = rng.sample(words, 30), []
    for family in range(24):
        base = rng.sample(words, [4, 12, 25, 60, 150, 400][family % 6]) + passage * (family % 2)
        for _ in range(12):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.randrange(1 + len(copy) // 25)):
                copy[at] = f"new{rng.random()}"
            rows.append((100 + len(rows), " ".join(copy)))
    rows += odd_rows
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_components(documents(rows)).collect()}
    assert found == all_pairs(rows)


@pytest.mark.parametrize("seed", range(6))
def test_similar_sets_share_a_key(seed):
    rng = np.random.default_rng(seed)
    for _ in range(200):
        n = int(rng.integers(10, 500))
        a = rng.integers(0, 1 << 52, n, dtype=np.uint64)
        b = np.concatenate([a[rng.integers(0, n // 10 + 1):], rng.integers(0, 1 << 52, int(rng.integers(0, n // 20 + 1)), dtype=np.uint64)])
        a, b = np.unique(a), np.unique(b)
        shared = len(np.intersect1d(a, b))
        if len(a) == len(b) == shared or 100 * shared < 90 * (len(a) + len(b) - shared):
            continue
        keys, counts = set_join.sketch_keys(np.concatenate([a, b]), np.array([len(a), len(b)]), 90)
        assert set(keys[: counts[0]].tolist()) & set(keys[counts[0]:].tolist())
        sketches = set_join.bit_sketches([a, b], 8)
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(a) + len(b) - 2 * shared


def test_missing_ids_and_empty_tables(documents):
    found = set_join.similar_components(documents([(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d")])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 2, 0), (0, 2, 0), (7, 2, 7), (7, 2, 7)]
    assert set_join.similar_components(documents([])).count() == 0


def test_links_are_not_joined_through_the_driver(spark):
    from monthline.llm.components import _with_low

    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    lows = spark.range(1000).select(F.col("id").alias("a"), F.lit(0).alias("low"))
    plan = _with_low(links, lows)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan
