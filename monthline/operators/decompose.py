"""Classical seasonal decomposition of every series in a panel, and component strengths.

The trend is a centred moving average (for an even period m, weights 0.5, 1, ...,
1, 0.5 over m + 1 months, divided by m) taken with window frames; the seasonal
component is the mean detrended value at each position modulo m, centred on the
plain mean of the m position means. All of it is window and group-by work on the
panel; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.operators.panel import _keys, series_window, temporal_split, whole_series


def _trend(m: int, keys):
    w = series_window(keys)
    half = m // 2
    if m % 2 == 0:
        inner = F.sum("value").over(w.rowsBetween(-(half - 1), half - 1))
        edges = F.lag("value", half).over(w) + F.lead("value", half).over(w)
        return (inner + F.lit(0.5) * edges) / F.lit(float(m))
    frame = w.rowsBetween(-half, half)
    return F.when(F.count("value").over(frame) == m, F.avg("value").over(frame))


def decompose(panel: DataFrame, keys="series_name", m: int = 12, model: str = "additive",
              ratio: float | None = 0.7) -> DataFrame:
    """Trend, seasonal and residual for the train part (or all months when ratio is None).

    model 'additive' or 'multiplicative'. The multiplicative form is used only for
    a series whose values are all above 0; otherwise that series falls back to the
    additive form, reported in `model_used`. A series shorter than 2m months gets
    status 'too_short' and null components.
    """
    k = _keys(keys)
    if ratio is None:
        part = temporal_split(panel, keys, 1.0)
    else:
        part = temporal_split(panel, keys, ratio).where(F.col("split") == "train")
    whole = whole_series(keys)
    base = part.select(
        *k, "period", "value", ((F.col("position") - 1) % m).alias("pos"),
        F.count(F.lit(1)).over(whole).alias("n_part"),
        (F.min("value").over(whole) > 0).alias("positive"),
    )
    mult = F.lit(model == "multiplicative") & F.col("positive")
    with_trend = base.withColumn("trend", _trend(m, keys)).withColumn(
        "detrended",
        F.when(mult, F.col("value") / F.col("trend")).otherwise(F.col("value") - F.col("trend")),
    )
    pos_means = with_trend.groupBy(*k, "pos").agg(
        F.avg("detrended").alias("pos_mean"), F.first("positive").alias("pos_positive"),
    )
    centre = F.avg("pos_mean").over(Window.partitionBy(*k))
    mult_pos = F.lit(model == "multiplicative") & F.col("pos_positive")
    seasonal = pos_means.select(
        *k, "pos",
        F.when(mult_pos, F.col("pos_mean") / centre)
        .otherwise(F.col("pos_mean") - centre).alias("seasonal"),
    )
    ok = F.col("n_part") >= 2 * m
    joined = with_trend.join(seasonal, k + ["pos"])
    resid = F.when(mult, F.col("value") / (F.col("trend") * F.col("seasonal"))).otherwise(
        F.col("value") - F.col("trend") - F.col("seasonal")
    )
    return joined.select(
        *k, "period", "value",
        F.when(ok, F.col("trend")).alias("trend"),
        F.when(ok, F.col("seasonal")).alias("seasonal"),
        F.when(ok, resid).alias("resid"),
        F.when(mult, F.lit("multiplicative")).otherwise(F.lit("additive")).alias("model_used"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
    )


def _strength(noise: str, signal: str):
    ratio = F.try_divide(F.var_samp(noise), F.var_samp(signal))
    return F.coalesce(F.greatest(F.lit(0.0), F.lit(1.0) - ratio), F.lit(0.0))


def component_strengths(components: DataFrame, keys="series_name") -> DataFrame:
    """Seasonal and trend strength, max(0, 1 - var(R) / var(R + S)) and
    max(0, 1 - var(R) / var(R + T)), with sample variances over months where R exists.
    An undefined ratio gives 0; a series whose decomposition failed gives nulls."""
    k = _keys(keys)
    rows = components.select(
        *k, "status", "resid",
        (F.col("resid") + F.col("seasonal")).alias("rs"),
        (F.col("resid") + F.col("trend")).alias("rt"),
    )
    ok = F.max(F.col("status") == "ok")
    defined = rows.where(F.col("resid").isNotNull() | (F.col("status") != "ok"))
    return defined.groupBy(*k).agg(
        F.when(ok, _strength("resid", "rs")).alias("seasonal_strength"),
        F.when(ok, _strength("resid", "rt")).alias("trend_strength"),
    )
