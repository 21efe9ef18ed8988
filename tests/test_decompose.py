import numpy as np

from monthline.operators.decompose import component_strengths, decompose

from helpers import panel_frame

SEASON = [-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11]


def _pattern(n=48):
    return [100 + 2 * t + SEASON[t % 12] for t in range(n)]


def test_exact_additive_pattern(spark):
    comp = decompose(panel_frame(spark, {"s": _pattern()}), ratio=None).orderBy("period").collect()
    assert all(r.trend is None for r in comp[:6] + comp[-6:])
    for t, r in enumerate(comp):
        assert abs(r.seasonal - SEASON[t % 12]) < 1e-9
        if r.trend is not None:
            assert abs(r.trend - (100 + 2 * t)) < 1e-9 and abs(r.resid) < 1e-9
    s = component_strengths(decompose(panel_frame(spark, {"s": _pattern()}), ratio=None)).collect()[0]
    assert abs(s.seasonal_strength - 1) < 1e-9 and abs(s.trend_strength - 1) < 1e-9


def test_multiplicative_falls_back_when_a_value_is_not_positive(spark):
    zero = _pattern()
    zero[20] = 0
    df = panel_frame(spark, {"pos": _pattern(), "zero": zero})
    got = {}
    for r in decompose(df, model="multiplicative", ratio=None).collect():
        got.setdefault(r.series_name, set()).add(r.model_used)
    assert got == {"pos": {"multiplicative"}, "zero": {"additive"}}


def test_multiplicative_matches_numpy(spark):
    rng = np.random.default_rng(7)
    y = np.array(_pattern(60), dtype=float) * (1 + 0.05 * rng.standard_normal(60))
    comp = decompose(panel_frame(spark, {"s": y}), model="multiplicative", ratio=None)
    out = comp.orderBy("period").toPandas()
    w = np.array([0.5] + [1] * 11 + [0.5]) / 12
    trend = np.full(60, np.nan)
    for t in range(6, 54):
        trend[t] = np.dot(w, y[t - 6:t + 7])
    ratio = y / trend
    means = np.array([np.nanmean(ratio[i::12]) for i in range(12)])
    seasonal = np.tile(means / means.mean(), 5)
    np.testing.assert_allclose(out.trend.to_numpy(dtype=float), trend, rtol=1e-9)
    np.testing.assert_allclose(out.seasonal.to_numpy(dtype=float), seasonal, rtol=1e-9)
    np.testing.assert_allclose(out.resid.to_numpy(dtype=float), y / (trend * seasonal), rtol=1e-9)


def test_short_and_flat_series(spark):
    df = panel_frame(spark, {"short": range(30), "flat": [7.0] * 48})
    comp = decompose(df, ratio=0.7)
    status = {r.series_name: r.status for r in comp.collect()}
    assert status == {"short": "too_short", "flat": "ok"}
    s = {r.series_name: r for r in component_strengths(comp).collect()}
    assert s["short"].seasonal_strength is None
    assert (s["flat"].seasonal_strength, s["flat"].trend_strength) == (0.0, 0.0)
