"""Forecast scoring: errors per fitted model and rankings of the models of a series.

The caller supplies predictions; actual and predicted values share a row, so
scoring is one aggregation per fit and ranking one window per series key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = 12


def forecast_errors(points: DataFrame, keys, actual: str = "actual",
                    predicted: str = "predicted", present: str | None = None) -> DataFrame:
    """n_points, MAE, RMSE and MAPE (percent) per key.

    Any null prediction makes all three null; any zero actual makes MAPE null;
    a key with no points has all three null. When `present` names a boolean
    column, rows where it is false only make their key appear (with no points).
    """
    point = F.col(present) if present else F.lit(True)
    e = F.col(predicted) - F.col(actual)
    n = F.count_if(point)
    complete = (F.count_if(point & F.col(predicted).isNull()) == 0) & (n > 0)
    no_zero = F.count_if(point & (F.col(actual) == 0)) == 0
    kept = F.when(point, e)
    return points.groupBy(*keys).agg(
        n.alias("n_points"),
        F.when(complete, F.avg(F.abs(kept))).alias("mae"),
        F.when(complete, F.sqrt(F.avg(kept * kept))).alias("rmse"),
        F.when(complete & no_zero,
               F.avg(F.abs(F.when(point, F.try_divide(e, F.col(actual))))) * 100.0).alias("mape"),
    )


def error_diagnosis(points: DataFrame, keys, alpha: float = 0.05) -> DataFrame:
    """Bias and autocorrelation of the errors actual - predicted per key, one row each.

    points: one row per key and month, with nulls where nothing was predicted. lb_stat is the
    portmanteau statistic over 12 lags; lags count months, so a missing month leaves a gap.
    lb_p is its chi-square tail, exact as a finite sum for an even number of lags. Both are
    null for 12 errors or fewer and for equal errors.
    """
    e = F.when(F.col("predicted").isNotNull(), F.col("actual") - F.col("predicted"))
    n = F.col("n_errors")
    found = points.groupBy(*keys).agg(
        F.count(e).alias("n_errors"), F.avg(e).alias("bias"), F.sum(e).alias("total"),
        F.sum(F.when(e.isNotNull(), F.col("actual"))).alias("visitors"), (F.max(e) > F.min(e)).alias("varied"),
        F.map_from_entries(F.collect_list(F.when(e.isNotNull(), F.struct("period", e.alias("e"))))).alias("by_month"))
    months = F.map_keys("by_month")
    calendar = F.sequence(F.array_min(months), F.array_max(months), F.expr("INTERVAL 1 MONTH"))
    found = found.withColumn("d", F.when((n > LAGS) & F.col("varied"), F.transform(
        calendar, lambda m: F.try_element_at("by_month", m) - F.col("bias"))))

    def products(lag: int):
        rest = F.greatest(F.size("d") - lag, F.lit(0))
        pairs = F.zip_with(F.slice("d", F.lit(lag + 1), rest), F.slice("d", F.lit(1), rest), lambda x, y: x * y)
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))

    found = found.withColumn("variation", products(0))
    terms = [F.pow(products(k) / F.col("variation"), 2) / (n - k) for k in range(1, LAGS + 1)]
    half = F.col("lb_stat") / 2
    tail = sum((F.pow(half, i) / math.factorial(i) for i in range(1, LAGS // 2)), F.lit(1.0))
    return found.withColumn("lb_stat", F.when(F.col("d").isNotNull(), n * (n + 2) * sum(terms[1:], terms[0]))).select(
        *keys, "n_errors", "bias", (F.try_divide("total", "visitors") * 100).alias("bias_pct"),
        "lb_stat", (F.exp(-half) * tail).alias("lb_p")).withColumn("uncorrelated", F.col("lb_p") >= alpha)


def rank_models(scores: DataFrame, by, order=("rmse",), tie=("model", "fit_id")) -> DataFrame:
    """Adds rank: 1.. within `by`, ascending on `order` with nulls last, then `tie`."""
    w = Window.partitionBy(*by).orderBy(
        *[F.col(c).asc_nulls_last() for c in order], *[F.col(c).asc() for c in tie]
    )
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def model_wins(scored: DataFrame) -> DataFrame:
    """Per model label: fits, wins (rank 1), mean RMSE and MAE of scored fits."""
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_fits"),
        F.count_if(F.col("rank") == 1).alias("n_best"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg("mae").alias("mean_mae"),
        F.count("rmse").alias("n_scored"),
    )
