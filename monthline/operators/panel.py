"""Operators over panels `(keys..., period, value)`: one row per series and month.

Every window here is partitioned by the series keys and ordered by period, so a
series is one bounded group (its months) and all series run in one job. Panels
must be calendar-complete (see `series.fill_calendar`) before lags or row frames
are taken; lags additionally check that the earlier row is the expected month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.measure import safe_log


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys):
    return Window.partitionBy(*_keys(keys)).orderBy("period")


def whole_series(keys):
    return Window.partitionBy(*_keys(keys))


def lagged(col: str, k: int, keys) -> Column:
    """Value k months earlier, null when that month is not the row k places back."""
    w = series_window(keys)
    return F.when(
        F.lag("period", k).over(w) == F.add_months(F.col("period"), -k), F.lag(col, k).over(w)
    )


def temporal_split(panel: DataFrame, keys="series_name", ratio: float = 0.7) -> DataFrame:
    """Adds position (1-based, in period order) and split: 'train' for the first
    floor(ratio * n) months of each series (product in floating point), else 'test'."""
    w = series_window(keys)
    n = F.count(F.lit(1)).over(whole_series(keys))
    position = F.row_number().over(w)
    cut = F.floor(n.cast("double") * F.lit(float(ratio)))
    return panel.withColumn("position", position.cast("int")).withColumn(
        "split", F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test"))
    )


def train_part(panel: DataFrame, keys="series_name", ratio: float = 0.7) -> DataFrame:
    """Only the train months of each series (columns of the panel unchanged)."""
    cols = panel.columns
    return temporal_split(panel, keys, ratio).where(F.col("split") == "train").select(*cols)


def split_summary(panel: DataFrame, keys="series_name", ratio: float = 0.7) -> DataFrame:
    """Start, end and length of each series and of its train and test parts."""
    k = _keys(keys)
    s = temporal_split(panel, keys, ratio)
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    return s.groupBy(*k).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.min("period").alias("start"),
        F.max("period").alias("end"),
        F.count_if(train).cast("int").alias("train_n"),
        F.min(F.when(train, F.col("period"))).alias("train_start"),
        F.max(F.when(train, F.col("period"))).alias("train_end"),
        F.count_if(test).cast("int").alias("test_n"),
        F.min(F.when(test, F.col("period"))).alias("test_start"),
        F.max(F.when(test, F.col("period"))).alias("test_end"),
    )


def series_summary(panel: DataFrame, keys="series_name") -> DataFrame:
    """Total, median month (interpolated) and number of zero months per series."""
    return panel.groupBy(*_keys(keys)).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
        F.median("value").alias("median"),
        F.count_if(F.col("value") == 0).alias("zero_months"),
    )


def describe(panel: DataFrame, keys="series_name") -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum."""
    q = F.percentile("value", [0.25, 0.5, 0.75])
    return panel.groupBy(*_keys(keys)).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("q"),
        F.max("value").alias("max"),
    ).select(
        *_keys(keys), "n", "mean", "std", "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "max",
    )


def extremes(panel: DataFrame, keys="series_name", ratio: float = 0.7) -> DataFrame:
    """Minimum and maximum with their months, for the whole series ('all') and its
    train part ('train'); the earliest month wins a tie, nulls are ignored."""
    k = _keys(keys)
    s = temporal_split(panel, keys, ratio).where(F.col("value").isNotNull())
    parts = F.explode(F.array(F.lit("all"), F.when(F.col("split") == "train", F.lit("train"))))
    stacked = s.select(*k, "period", "value", parts.alias("part")).where(F.col("part").isNotNull())
    low = F.min(F.struct(F.col("value"), F.col("period")))
    high = F.min(F.struct((-F.col("value")).alias("neg"), F.col("period")))
    return stacked.groupBy(*k, "part").agg(low.alias("lo"), high.alias("hi")).select(
        *k, "part",
        F.col("lo.value").alias("min_value"), F.col("lo.period").alias("min_period"),
        (-F.col("hi.neg")).alias("max_value"), F.col("hi.period").alias("max_period"),
    )


def yearly_totals(panel: DataFrame, keys="series_name") -> DataFrame:
    """Calendar-year totals with the number of months present in each year."""
    k = _keys(keys)
    return panel.groupBy(*k, F.trunc("period", "year").alias("year_start")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("n_periods"),
    )


def quartile_fences(panel: DataFrame, keys="series_name", k: float = 1.5) -> DataFrame:
    """(keys..., q1, q3, lower, upper): interpolated quartiles and IQR fences per series."""
    q = F.percentile("value", [0.25, 0.75])
    return panel.groupBy(*_keys(keys)).agg(q.alias("q")).select(
        *_keys(keys), F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
    ).withColumns({
        "lower": F.col("q1") - F.lit(float(k)) * (F.col("q3") - F.col("q1")),
        "upper": F.col("q3") + F.lit(float(k)) * (F.col("q3") - F.col("q1")),
    })


def iqr_outliers(panel: DataFrame, keys="series_name", k: float = 1.5) -> DataFrame:
    """Every month with its fences and whether it lies strictly outside them."""
    fences = quartile_fences(panel, keys, k)
    return panel.join(fences, _keys(keys)).select(
        *_keys(keys), "period", "value", "q1", "q3", "lower", "upper",
        ((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("is_outlier"),
    )


def shock_impact(panel: DataFrame, keys="series_name", base_year: int = 2019,
                 shock_year: int = 2020) -> DataFrame:
    """Totals of a base and a shock year and the drop, (1 - shock / base) * 100."""
    y = F.year("period")
    base = F.coalesce(F.sum(F.when(y == base_year, F.col("value"))), F.lit(0.0))
    shock = F.coalesce(F.sum(F.when(y == shock_year, F.col("value"))), F.lit(0.0))
    return panel.groupBy(*_keys(keys)).agg(base.alias("base_total"), shock.alias("shock_total")).withColumn(
        "drop_pct",
        F.when(F.col("base_total") != 0,
               (F.lit(1.0) - F.col("shock_total") / F.col("base_total")) * 100.0),
    )


def recovery_time(panel: DataFrame, keys="series_name", base_year: int = 2019,
                  shock_period="2020-03-01") -> DataFrame:
    """Base-year monthly mean, first month after the shock at or above it, months elapsed."""
    k = _keys(keys)
    shock = F.to_date(F.lit(str(shock_period)))
    base_mean = F.avg(F.when(F.year("period") == base_year, F.col("value"))).over(whole_series(keys))
    with_mean = panel.withColumn("base_mean", base_mean)
    recovered = F.min(F.when(
        (F.col("period") > shock) & (F.col("value") >= F.col("base_mean")), F.col("period")
    ))
    return with_mean.groupBy(*k).agg(
        F.first("base_mean").alias("base_mean"), recovered.alias("recovery_period")
    ).select(
        *k, "base_mean", "recovery_period",
        F.months_between("recovery_period", shock).cast("int").alias("months_elapsed"),
    )


def rolling_stats(panel: DataFrame, keys="series_name", size: int = 12) -> DataFrame:
    """Trailing mean and sample deviation over `size` months; null until the window is full."""
    frame = series_window(keys).rowsBetween(-(size - 1), 0)
    full = F.count("value").over(frame) == size
    return panel.withColumns({
        "rolling_mean": F.when(full, F.avg("value").over(frame)),
        "rolling_std": F.when(full, F.stddev_samp("value").over(frame)),
    })


def pearson(x: str, y: str) -> Column:
    """Correlation over rows where both exist; null with under 2 points or a constant side."""
    den = F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x)))
    return F.when(den > 0, F.regr_sxy(F.col(y), F.col(x)) / den)


def variance_stability(panel: DataFrame, keys="series_name", size: int = 12,
                       ratio: float = 0.7) -> DataFrame:
    """Correlation of rolling mean with rolling deviation on the train part, in levels
    and in logs (logs null when a train value is 0 or less)."""
    k = _keys(keys)
    train = train_part(panel, keys, ratio)
    positive = F.min("value").over(whole_series(keys)) > 0
    logged = train.withColumn("value", F.when(positive, safe_log("value")))
    level = rolling_stats(train, keys, size).groupBy(*k).agg(
        pearson("rolling_mean", "rolling_std").alias("corr_level"))
    logs = rolling_stats(logged, keys, size).groupBy(*k).agg(
        pearson("rolling_mean", "rolling_std").alias("corr_log"))
    return level.join(logs, k, "full")


def difference(panel: DataFrame, keys="series_name") -> DataFrame:
    """Regular (d1), seasonal (d12) and combined (d1_12) differences."""
    v = F.col("value")
    l1, l12, l13 = lagged("value", 1, keys), lagged("value", 12, keys), lagged("value", 13, keys)
    return panel.withColumns({
        "d1": v - l1,
        "d12": v - l12,
        "d1_12": (v - l12) - (l1 - l13),
    })


def log_values(panel: DataFrame) -> DataFrame:
    """Adds log_value: natural log when value > 0, else null (never an infinity)."""
    return panel.withColumn("log_value", safe_log("value"))


def slice_periods(panel: DataFrame, start=None, end=None, year: int | None = None) -> DataFrame:
    """Points with start <= period <= end (inclusive; a null end is open), or one year."""
    if year is not None:
        start, end = f"{year}-01-01", f"{year}-12-01"
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("period") >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("period") <= F.to_date(F.lit(str(end))))
    return panel.where(cond)


DEFAULT_INTERVALS = [
    ("pandemia", "2020-03-01", "2021-12-01"),
    ("cambio_metodo", "2023-01-01", None),
]


def label_periods(panel: DataFrame, intervals=DEFAULT_INTERVALS) -> DataFrame:
    """Adds label: the first listed (label, start, end) interval containing the month."""
    expr = None
    for label, start, end in reversed(list(intervals)):
        cond = F.col("period") >= F.to_date(F.lit(str(start)))
        if end is not None:
            cond = cond & (F.col("period") <= F.to_date(F.lit(str(end))))
        expr = F.when(cond, F.lit(label)).otherwise(expr if expr is not None else F.lit(None))
    return panel.withColumn("label", expr if expr is not None else F.lit(None).cast("string"))


def stack_transforms(panel: DataFrame, keys="series_name", part: str = "all",
                     ratio: float = 0.7) -> DataFrame:
    """Five labelled versions of each series, leading undefined months absent:
    level, log, dlog, d12log and dd12log. The log forms are absent for a series
    with any chosen value of 0 or less."""
    k = _keys(keys)
    chosen = train_part(panel, keys, ratio) if part == "train" else panel
    positive = F.min("value").over(whole_series(keys)) > 0
    logged = chosen.withColumn("lv", F.when(positive, F.ln(F.col("value"))))
    l1, l12, l13 = lagged("lv", 1, keys), lagged("lv", 12, keys), lagged("lv", 13, keys)
    lv = F.col("lv")
    wide = logged.select(
        *k, "period", F.col("value").alias("level"), lv.alias("log"),
        (lv - l1).alias("dlog"), (lv - l12).alias("d12log"), ((lv - l12) - (l1 - l13)).alias("dd12log"),
    )
    names = ["level", "log", "dlog", "d12log", "dd12log"]
    return wide.unpivot(k + ["period"], names, "transform", "value").where(
        F.col("value").isNotNull()
    ).select(*k, "transform", "period", "value")


def drop_missing(panel: DataFrame) -> DataFrame:
    """Points with a value, as left after differencing or decomposition."""
    return panel.where(F.col("value").isNotNull())
