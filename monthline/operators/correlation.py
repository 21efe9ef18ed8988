"""Autocorrelation (ACF) and partial autocorrelation (PACF) tables for every series.

ACF: r[k] = sum_{t>=k} e[t] e[t-k] / sum e[t]^2 with e = y - mean(y) (one mean,
full-length denominator), computed with lag windows and one aggregation per
series. Bartlett's 95% band at lag k >= 1 is 1.959964 * sqrt((1 + 2 sum r[1..k-1]^2) / n).

PACF: the last coefficient of the order-k Yule-Walker fit on r, by the
Durbin-Levinson recursion. The recursion is sequential over at most `lags`
numbers per series, so it runs as a grouped pandas function over the ACF rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.operators.panel import _keys, series_window, whole_series

Z95 = 1.959964


def acf(values: DataFrame, keys="series_name", lags: int = 36) -> DataFrame:
    """(keys..., lag, value, band, status, n) for lags 0..min(lags, n - 1).

    status is 'constant' (with null value and band) when every value is equal.
    """
    k = _keys(keys)
    whole = whole_series(keys)
    w = series_window(keys)
    centred = values.select(
        *k, "period", "value", (F.col("value") - F.avg("value").over(whole)).alias("e")
    )
    products = centred.select(
        *k, "value",
        *[(F.col("e") * F.lag("e", j).over(w)).alias(f"p{j}") for j in range(lags + 1)],
    )
    sums = products.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("value") == F.min("value")).alias("constant"),
        F.array(*[
            F.struct(F.lit(j).alias("lag"), F.sum(f"p{j}").alias("s")) for j in range(lags + 1)
        ]).alias("ps"),
    )
    rows = sums.select(*k, "n", "constant", F.explode("ps").alias("p")).where(
        F.col("p.lag") <= F.col("n") - 1
    ).select(
        *k, "n", "constant", F.col("p.lag").cast("int").alias("lag"), F.col("p.s").alias("s"),
    )
    s0 = F.first(F.when(F.col("lag") == 0, F.col("s")), ignorenulls=True).over(
        Window.partitionBy(*k)
    )
    r = rows.withColumn("r", F.when(~F.col("constant"), F.col("s") / s0))
    before = Window.partitionBy(*k).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    squares = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("r") * F.col("r"))).over(before),
                         F.lit(0.0))
    band = F.lit(Z95) * F.sqrt((F.lit(1.0) + F.lit(2.0) * squares) / F.col("n"))
    return r.select(
        *k, "lag", F.col("r").alias("value"),
        F.when((F.col("lag") >= 1) & ~F.col("constant"), band).alias("band"),
        F.when(F.col("constant"), F.lit("constant")).otherwise(F.lit("ok")).alias("status"),
        "n",
    )


def durbin_levinson(r):
    """Partial autocorrelations phi[k][k] for k = 1..len(r) - 1 from r[0..K]."""
    K = len(r) - 1
    out = []
    phi = np.zeros(0)
    for k in range(1, K + 1):
        if k == 1:
            new = r[1] / r[0]
            phi = np.array([new])
        else:
            num = r[k] - np.dot(phi, r[k - 1:0:-1])
            den = r[0] - np.dot(phi, r[1:k])
            new = num / den if den != 0 else math.nan
            phi = np.concatenate([phi - new * phi[::-1], [new]])
        out.append(float(new))
    return out


def _pacf_group(keys, lags):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        top = min(lags, n // 2)
        constant = bool((pdf["status"] == "constant").any())
        head = {c: pdf[c].iloc[0] for c in keys}
        r = pdf["value"].to_numpy(dtype="float64")[: top + 1]
        if constant or len(r) == 0:
            vals = [None] * (top + 1)
            bands = [None] * (top + 1)
            status = "constant"
        else:
            coeffs = durbin_levinson(r)
            vals = [1.0] + [None if not math.isfinite(c) else c for c in coeffs]
            band = Z95 / math.sqrt(n)
            bands = [None] + [band] * top
            status = "ok"
        out = pd.DataFrame({
            **{c: [head[c]] * (top + 1) for c in keys},
            "lag": list(range(top + 1)),
            "value": pd.array(vals, dtype="Float64"),
            "band": pd.array(bands, dtype="Float64"),
            "status": [status] * (top + 1),
        })
        return out
    return run


def pacf(values: DataFrame, keys="series_name", lags: int = 36) -> DataFrame:
    """(keys..., lag, value, band, status) for lags 0..min(lags, n // 2); band 1.959964 / sqrt(n)."""
    k = _keys(keys)
    table = acf(values, keys, lags)
    key_fields = [f for f in table.schema.fields if f.name in k]
    schema = T.StructType(key_fields + [
        T.StructField("lag", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("band", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ])
    return table.groupBy(*k).applyInPandas(_pacf_group(k, lags), schema)
