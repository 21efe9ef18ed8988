"""Hard negatives against brute force over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthline.llm import hard_negatives


def brute_force(rows, positives, negatives):
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows}
    want = set()
    for a in (i for i in whole if i % 10 == 0):
        scores = {i: int(whole[a][1] @ v) for i, (_, v) in whole.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:positives]:
            near = [i for i in ranked if whole[i][0] != whole[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want |= {(a, p, r + 1, i, scores[p], scores[i]) for r, i in enumerate(near[:negatives])}
    return want


@pytest.mark.parametrize("kept_bounds", [1_000_000, 0])
def test_equal_brute_force_with_ties_and_odd_rows(spark, monkeypatch, kept_bounds):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 32)
    monkeypatch.setattr(hard_negatives, "SHELF_BUCKETS", 2)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", 8)
    monkeypatch.setattr(hard_negatives, "KNOWN_BOUNDS", kept_bounds)
    rng = np.random.default_rng(3)
    rows = [(i, i % 3, (np.round(rng.normal(0.05, 0.1, 8), 1) * rng.choice([1, 1, 4])).tolist()) for i in range(400)]
    odd = [(1000, None, [0.1] * 8), (1010, 1, None), (1020, 1, []), (1030, 1, [0.1, None] + [0.1] * 6), (1040, 1, [float("nan")] * 8),
           (1050, 1, [0.1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").selectExpr("*", "'x' AS id", "0 AS rank")
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0, 3, 4).collect()]
    want = brute_force(rows, 3, 4)
    assert len(found) == len(want) and set(found) == want
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_ranges_never_lose_a_row_and_rule_most_out():
    rng = np.random.default_rng(5)
    values = np.floor(rng.normal(0, 60, (1000, 6))).astype(np.int64)
    bucket = hard_negatives.LengthBucket(np.arange(1000), np.zeros(1000, int), values)
    for query in values[:50].astype(float):
        scores = values @ query
        least = np.sort(scores)[-10]
        rows = bucket.candidates(query, least)
        assert set(np.flatnonzero(scores >= least)) <= set(rows.tolist())
        assert len(rows) < 700
