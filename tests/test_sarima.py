import math

import numpy as np
import pytest

from monthline.operators.panel import temporal_split
from monthline.operators.sarima import (
    candidate_fits, choose_differencing, difference, difference_polynomial, fit_arma, fit_one,
    forecast, lags, sarima_forecasts,
)

from helpers import panel_frame


def test_difference_polynomial_matches_differencing():
    y = np.random.default_rng(1).normal(size=60).cumsum()
    for d, big_d in ((0, 0), (1, 0), (0, 1), (1, 1), (2, 1)):
        poly = difference_polynomial(d, big_d)
        k = len(poly) - 1
        brute = [sum(poly[j] * y[t - j] for j in range(k + 1)) for t in range(k, len(y))]
        assert np.allclose(difference(y, d, big_d), brute)


def test_lag_sets():
    assert lags(0, 0) == []
    assert lags(2, 0) == [1, 2]
    assert lags(0, 1) == [12]
    assert lags(1, 2) == [1, 12, 13, 24, 25]


def test_ar1_coefficient_and_one_step_forecast():
    rng = np.random.default_rng(7)
    n, phi, c = 3000, 0.6, 2.0
    y = np.empty(n)
    y[0] = c / (1 - phi)
    for t in range(1, n):
        y[t] = c + phi * y[t - 1] + rng.normal()
    fit = fit_arma(y, [1], [], constant=True)
    assert abs(fit["phi"][0] - phi) < 0.05
    assert abs(fit["sigma2"] - 1.0) < 0.1
    pred = forecast(y, 0, 0, fit, [1], [], 2)
    one = fit["c"] + fit["phi"][0] * y[-1]
    assert pred[0] == pytest.approx(one)
    assert pred[1] == pytest.approx(fit["c"] + fit["phi"][0] * one)


def test_ma1_coefficient():
    rng = np.random.default_rng(11)
    e = rng.normal(size=4001)
    w = e[1:] + 0.5 * e[:-1]
    fit = fit_arma(w, [], [1], constant=False)
    assert abs(fit["theta"][0] - 0.5) < 0.08


def test_information_criteria_follow_their_definition():
    rng = np.random.default_rng(3)
    w = rng.normal(size=200)
    fit = fit_arma(w, [1, 12], [], constant=True)
    k, n = fit["n_params"], fit["n_obs"]
    assert (k, n) == (4, 188)
    ll = -0.5 * n * (math.log(2 * math.pi * fit["sigma2"]) + 1)
    assert fit["aic"] == pytest.approx(-2 * ll + 2 * k)
    assert fit["bic"] == pytest.approx(-2 * ll + k * math.log(n))


def test_seasonal_random_walk_forecast_is_exact_recursion():
    rng = np.random.default_rng(5)
    y = 100 + rng.normal(size=50).cumsum()
    res = fit_one(y, 1, 1, 0, 0, 0, 0, horizon=15)
    ext = list(y)
    for _ in range(15):
        t = len(ext)
        ext.append(ext[t - 1] + ext[t - 12] - ext[t - 13])
    assert np.allclose(res["forecast"], ext[len(y):])
    assert res["model"] == "SARIMA(0,1,0)(0,1,0)12"


def test_differencing_choice():
    rng = np.random.default_rng(2)
    assert choose_differencing(rng.normal(size=150)) == (0, 0)
    walk = rng.normal(size=150).cumsum() * 5
    assert choose_differencing(walk)[0] + choose_differencing(walk)[1] >= 1
    assert choose_differencing([4.0] * 40) == (1, 1)


def _seasonal(n, rng, level=1000.0):
    t = np.arange(n)
    return level + 3.0 * t + 200.0 * np.sin(2 * np.pi * t / 12) + rng.normal(scale=10, size=n)


def test_forecasts_cover_every_test_month_and_beat_the_train_mean(spark):
    rng = np.random.default_rng(9)
    seasonal = _seasonal(120, rng)
    series = {
        "seasonal": list(seasonal),
        "flat": [5.0] * 48,
        # made up for the test: too short for any model
        "short": [1.0, 4.0, 2.0, 8.0, 5.0, 7.0, 3.0, 9.0, 6.0, 2.0],
    }
    split = temporal_split(panel_frame(spark, series), "series_name", 0.7)
    out = sarima_forecasts(split).collect()
    got = {}
    for r in out:
        got.setdefault(r["series_name"], []).append(r)
    assert {k: len(v) for k, v in got.items()} == {"seasonal": 36, "flat": 15, "short": 3}
    rows = sorted(got["seasonal"], key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(85, 121))
    assert all(r["actual"] == pytest.approx(seasonal[r["position"] - 1]) for r in rows)
    mae = np.mean([abs(r["forecast"] - r["actual"]) for r in rows])
    baseline = np.mean([abs(seasonal[:84].mean() - r["actual"]) for r in rows])
    assert mae < baseline / 4
    assert all(r["error"] == pytest.approx(r["forecast"] - r["actual"]) for r in rows)
    assert all(r["forecast"] == pytest.approx(5.0) for r in got["flat"])
    assert all(r["forecast"] is None and r["model"] is None for r in got["short"])


def test_chosen_fit_has_the_lowest_aic(spark):
    rng = np.random.default_rng(4)
    split = temporal_split(panel_frame(spark, {"a": list(_seasonal(96, rng))}), "series_name")
    fits = candidate_fits(split, orders=((0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 1))).collect()
    assert len(fits) == 3
    best = min((f for f in fits if f["aic"] is not None), key=lambda f: f["aic"])
    chosen = {r["model"] for r in sarima_forecasts(
        split, orders=((0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 1))).collect()}
    assert chosen == {best["model"]}


def test_post_scores_match_errors_recomputed_from_the_forecasts(spark, data_root):
    import os

    from monthline.operators.series import dimension_series
    from monthline.plans import forecasts, markets
    from monthline.plans.inputs import load_facts

    folder = os.path.join(data_root, "sf0.001")
    scores = {r.frontera: r for r in forecasts.post_arima_scores(spark, folder).collect()}
    posts = {r.frontera for r in markets.post_series_stationarity(spark, folder).collect()}
    assert set(scores) == posts

    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "frontera", facts.lo, facts.hi)
    points = sarima_forecasts(temporal_split(panel, "frontera", 0.7), ("frontera",)).collect()
    by_post = {}
    for p in points:
        by_post.setdefault(p.frontera, []).append(p)
    for post, rows in by_post.items():
        got = scores[post]
        assert got.n_points == len(rows)
        assert {r.model for r in rows} == {got.model}
        if any(r.forecast is None for r in rows):
            assert got.mae is None and got.rmse is None and got.mape is None
            continue
        e = np.array([r.forecast - r.actual for r in rows])
        actual = np.array([r.actual for r in rows])
        assert got.mae == pytest.approx(np.abs(e).mean())
        assert got.rmse == pytest.approx(np.sqrt((e * e).mean()))
        if (actual == 0).any():
            assert got.mape is None
        else:
            assert got.mape == pytest.approx(np.abs(e / actual).mean() * 100)


def test_order_choice_ignores_units_and_scores_equal_rows(spark):
    rng = np.random.default_rng(11)
    series = {}
    for i in range(4):
        y = np.zeros(150)
        for t in range(1, 150):
            y[t] = 0.6 * y[t - 1] + rng.normal()
        series |= {f"{i}": list(y), f"{i} scaled": list(10_000 * y)}
    split = temporal_split(panel_frame(spark, series), "series_name")
    chosen = {r.series_name: r.model for r in sarima_forecasts(split).select("series_name", "model").distinct().collect()}
    assert all(chosen[f"{i}"] == chosen[f"{i} scaled"] for i in range(4))
    fits = candidate_fits(split).where("aic IS NOT NULL").groupBy("series_name").agg({"n_obs": "min", "*": "count"})
    most = candidate_fits(split).where("aic IS NOT NULL").groupBy("series_name").agg({"n_obs": "max"})
    assert {r[0]: r["min(n_obs)"] for r in fits.collect()} == {r[0]: r["max(n_obs)"] for r in most.collect()}
