import numpy as np

from monthline.operators.correlation import acf, pacf

from helpers import panel_frame


def _numpy_acf(y, lags):
    e = y - y.mean()
    d = np.dot(e, e)
    return [np.dot(e[k:], e[: len(e) - k]) / d for k in range(lags + 1)]


def _numpy_pacf(y, lags):
    r = _numpy_acf(y, lags)
    out = [1.0]
    for k in range(1, lags + 1):
        m = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(np.linalg.solve(m, np.array(r[1:k + 1]))[-1])
    return out


def test_acf_and_pacf_of_a_line(spark):
    df = panel_frame(spark, {"s": [1, 2, 3, 4, 5]})
    a = [r.value for r in acf(df, lags=36).orderBy("lag").collect()]
    np.testing.assert_allclose(a, [1.0, 0.4, -0.1, -0.4, -0.4], atol=1e-12)
    p = pacf(df, lags=36).orderBy("lag").collect()
    np.testing.assert_allclose([r.value for r in p], [1.0, 0.4, -0.309524], atol=1e-6)
    assert p[0].band is None and abs(p[1].band - 1.959964 / np.sqrt(5)) < 1e-12


def test_acf_pacf_match_numpy_on_random_series(spark):
    rng = np.random.default_rng(11)
    ys = {f"s{i}": rng.gamma(2.0, 10.0, 100) for i in range(3)}
    df = panel_frame(spark, ys)
    a = acf(df, lags=36).toPandas()
    p = pacf(df, lags=36).toPandas()
    for name, y in ys.items():
        got = a[a.series_name == name].sort_values("lag")
        np.testing.assert_allclose(got.value.to_numpy(dtype=float), _numpy_acf(y, 36), rtol=1e-9, atol=1e-12)
        r = _numpy_acf(y, 36)
        band = [1.959964 * np.sqrt((1 + 2 * sum(x * x for x in r[1:k])) / 100) for k in range(1, 37)]
        np.testing.assert_allclose(got.band.to_numpy(dtype=float)[1:], band, rtol=1e-9)
        gp = p[p.series_name == name].sort_values("lag")
        np.testing.assert_allclose(gp.value.to_numpy(dtype=float), _numpy_pacf(y, 36), rtol=1e-7, atol=1e-9)


def test_constant_series_is_flagged_without_failing_others(spark):
    df = panel_frame(spark, {"flat": [3.0] * 20, "ok": list(range(20))})
    rows = acf(df, lags=5).collect()
    flat = [r for r in rows if r.series_name == "flat"]
    assert all(r.status == "constant" and r.value is None and r.band is None for r in flat)
    assert all(r.status == "ok" for r in rows if r.series_name == "ok")
    p = pacf(df, lags=5).collect()
    assert {r.status for r in p if r.series_name == "flat"} == {"constant"}
    assert len([r for r in p if r.series_name == "ok"]) == 6
