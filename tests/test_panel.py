import datetime as dt

import numpy as np
import pandas as pd

from monthline.operators import panel as P

from helpers import panel_frame


def test_describe_and_fences(spark):
    df = panel_frame(spark, {"s": [1, 2, 3, 10]})
    d = P.describe(df).collect()[0]
    assert (d.n, d.min, d.q1, d.median, d.q3, d.max) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    out = P.iqr_outliers(df).orderBy("period").collect()
    assert (out[0].lower, out[0].upper) == (-2.75, 9.25)
    assert [r.is_outlier for r in out] == [False, False, False, True]


def test_temporal_split_lengths(spark):
    df = panel_frame(spark, {"a": range(210), "b": range(90), "c": range(80)})
    got = {r.series_name: r.train_n for r in P.split_summary(df).collect()}
    assert got == {"a": 147, "b": 62, "c": 56}
    a = [r for r in P.split_summary(df).collect() if r.series_name == "a"][0]
    assert a.train_end == dt.date(2012, 3, 1) and a.test_start == dt.date(2012, 4, 1) and a.test_n == 63


def test_rolling_stats_warm_up(spark):
    df = panel_frame(spark, {"s": [1, 2, 3, 4]})
    out = P.rolling_stats(df, size=3).orderBy("period").collect()
    assert [r.rolling_mean for r in out] == [None, None, 2.0, 3.0]
    assert [r.rolling_std for r in out] == [None, None, 1.0, 1.0]


def test_rolling_matches_pandas(spark):
    rng = np.random.default_rng(3)
    values = rng.gamma(2.0, 100.0, 60)
    out = P.rolling_stats(panel_frame(spark, {"s": values})).orderBy("period").toPandas()
    ref = pd.Series(values).rolling(12)
    np.testing.assert_allclose(out.rolling_mean.to_numpy(dtype=float), ref.mean().to_numpy(), rtol=1e-9)
    np.testing.assert_allclose(out.rolling_std.to_numpy(dtype=float), ref.std().to_numpy(), rtol=1e-9)


def test_differences(spark):
    values = [float(i * i) for i in range(15)]
    out = P.difference(panel_frame(spark, {"s": values})).orderBy("period").collect()
    assert out[0].d1 is None and out[11].d12 is None and out[12].d1_12 is None
    assert out[1].d1 == 1.0 and out[12].d12 == 144.0 and out[13].d1_12 == (169 - 1) - (144 - 0)


def test_shock_and_recovery(spark):
    values = [100.0] * 12 + [25.0] * 12 + [100.0] * 12
    df = panel_frame(spark, {"s": values})
    s = P.shock_impact(df, base_year=2000, shock_year=2001).collect()[0]
    assert (s.base_total, s.shock_total, s.drop_pct) == (1200.0, 300.0, 75.0)
    r = P.recovery_time(df, base_year=2000, shock_period="2001-01-01").collect()[0]
    assert (r.base_mean, r.recovery_period, r.months_elapsed) == (100.0, dt.date(2002, 1, 1), 12)


def test_shock_with_zero_base_and_no_recovery(spark):
    df = panel_frame(spark, {"z": [0.0] * 24, "n": [10.0] * 12 + [1.0] * 12})
    got = {r.series_name: r for r in P.shock_impact(df, base_year=2000, shock_year=2001).collect()}
    assert got["z"].drop_pct is None
    rec = {r.series_name: r for r in P.recovery_time(df, base_year=2000, shock_period="2001-01-01").collect()}
    assert rec["n"].recovery_period is None and rec["n"].months_elapsed is None


def test_extremes_earliest_month_wins(spark):
    df = panel_frame(spark, {"s": [5, 1, 9, 1, 9, 3, 3, 3, 3, 3]})
    got = {r.part: r for r in P.extremes(df).collect()}
    assert (got["all"].min_value, got["all"].min_period) == (1.0, dt.date(2000, 2, 1))
    assert (got["all"].max_value, got["all"].max_period) == (9.0, dt.date(2000, 3, 1))
    assert got["train"].max_period == dt.date(2000, 3, 1)


def test_stack_transforms_skip_log_forms_of_non_positive_series(spark):
    df = panel_frame(spark, {"pos": [float(i + 1) for i in range(30)], "zero": [0.0] + [1.0] * 29})
    rows = P.stack_transforms(df).collect()
    count = {}
    for r in rows:
        count[(r.series_name, r.transform)] = count.get((r.series_name, r.transform), 0) + 1
    assert count[("pos", "level")] == 30 and count[("pos", "dlog")] == 29
    assert count[("pos", "d12log")] == 18 and count[("pos", "dd12log")] == 17
    assert ("zero", "log") not in count and count[("zero", "level")] == 30


def test_variance_stability_constant_is_null(spark):
    rng = np.random.default_rng(1)
    df = panel_frame(spark, {"c": [5.0] * 40, "r": rng.gamma(2, 50, 40)})
    got = {r.series_name: r for r in P.variance_stability(df).collect()}
    assert got["c"].corr_level is None
    train = pd.Series(rng.gamma(2, 50, 40))
    assert got["r"].corr_level is not None and -1 <= got["r"].corr_level <= 1


def test_label_and_slice(spark):
    df = panel_frame(spark, {"s": range(36)})
    labels = P.label_periods(df, [("a", "2000-03-01", "2000-05-01"), ("b", "2000-05-01", None)])
    got = {r.period: r.label for r in labels.collect()}
    assert got[dt.date(2000, 2, 1)] is None and got[dt.date(2000, 5, 1)] == "a"
    assert got[dt.date(2002, 12, 1)] == "b"
    assert P.slice_periods(df, year=2001).count() == 12
    assert P.slice_periods(df, "2002-06-01", None).count() == 7
