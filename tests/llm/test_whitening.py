"""The incremental eigendecomposition against NumPy's, and whitening of odd tables."""

import numpy as np
import pytest

from monthline.llm import whitening


@pytest.mark.parametrize("seed", range(12))
def test_merged_updates_equal_one_decomposition(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 40))
    x = np.floor(rng.normal(0, [8, 1, 300][seed % 3], (90, size))).astype(np.int64) + 10**9
    if seed % 4 == 1:
        x[:, : size // 2] = 7  # directions without variance, and equal eigenvalues
    whole, other = whitening.Spectrum.empty(size), whitening.Spectrum.empty(size)
    whole.add(x[:50])
    for part in (x[50:51], x[51:]):
        other.add(part)
    whole.merge(whitening.Spectrum.from_bytes(other.to_bytes(), size))
    centred = x - 10**9 - (x - 10**9).mean(0)
    scatter = centred.T @ centred
    scale = max(1, np.abs(scatter).max())
    assert (whole.n, whole.sums.tolist()) == (90, x.sum(0).tolist())
    assert np.abs(whole.values - np.linalg.eigvalsh(scatter)).max() < 1e-10 * scale
    assert np.abs((whole.basis * whole.values) @ whole.basis.T - scatter).max() < 1e-10 * scale
    assert np.abs(whole.basis.T @ whole.basis - np.eye(size)).max() < 1e-12


def test_coordinates_are_white_and_odd_rows_take_no_part(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(0, 9, (300, 6)) @ rng.normal(0, 1, (6, 6))).tolist()
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 4), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    repeats = [(1000 + i, x[0]) for i in range(200)]
    rows = spark.createDataFrame([*enumerate(x), *odd, *repeats], "vec_id long, embedding array<double>").selectExpr("*", "1 AS n", "'a' AS id")
    found = whitening.whiten(rows.repartition(5), 4, 1).toPandas().sort_values(["vec_id", "component"])
    distinct = np.unique(np.array(x), axis=0)
    assert len(found) == 4 * 500 and set(found.n) == {len(distinct)} and found.identity_error.max() < 1e-9
    white = found.whitened.to_numpy().reshape(-1, 4)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (np.array(x) - distinct.mean(0)) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.abs(np.abs(white[:300]) - np.abs(want)).max() < 1e-9
    assert np.ptp(white[300:], axis=0).max() == 0
    assert np.allclose(found.explained[:4], values[:1:-1] / values.sum())
    first = len(distinct) * np.array(x[0], int) - distinct.sum(0).astype(int)
    assert found.deviation.iloc[0] == (first**2).sum()


def test_tables_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, [5.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(flat, 4, 1).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in found) == [
        (1, 1, 1, 0, None), (1, 2, 1, 0, None), (2, 1, 1, 0, None), (2, 2, 1, 0, None), (3, 1, 1, 0, None)]
    assert whitening.whiten(flat.limit(0)).count() == 0
