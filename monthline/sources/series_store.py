"""A folder of named monthly series: one sub-folder per series (Hive-style
`series_name=<name>` partitions), each holding (period, value) rows.

Reading a few series prunes the other partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.functions.dates import months_from


def series_checks(panel: DataFrame, lo, hi, key: str = "series_name") -> DataFrame:
    """Per series: months present against months expected, nulls and negatives.

    `passed` is true when the series has every month from lo to hi once, no
    null value and no negative value.
    """
    expected = months_from(F.lit(lo), F.lit(hi)) + 1
    return panel.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.countDistinct("period").alias("n_distinct"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.col("value") < 0).alias("n_negative"),
    ).select(
        key, "n_months", expected.cast("long").alias("expected_months"), "n_null", "n_negative",
        (
            (F.col("n_months") == expected) & (F.col("n_distinct") == expected)
            & (F.col("first_period") == F.lit(lo)) & (F.col("last_period") == F.lit(hi))
            & (F.col("n_null") == 0) & (F.col("n_negative") == 0)
        ).alias("passed"),
    )


def write_series(panel: DataFrame, path: str, key: str = "series_name") -> None:
    """Write each series to its own folder under `path` (overwriting)."""
    (panel.select(key, "period", "value")
     .repartition(key)
     .sortWithinPartitions(key, "period")
     .write.mode("overwrite").partitionBy(key).parquet(path))


def stored_series(spark: SparkSession, path: str, key: str = "series_name") -> DataFrame:
    """All stored series; names stay text even where they look like numbers."""
    return spark.read.schema(f"period date, value double, {key} string").parquet(path).select(key, "period", "value")


class UnknownSeriesError(KeyError):
    """A requested series name is not in the store."""


def read_series(spark: SparkSession, path: str, names, available=None,
                key: str = "series_name") -> DataFrame:
    """The panel rows of the requested series, each required to be a regular monthly run.

    `available` is a DataFrame whose `key` column holds the valid names (defaults to
    the names in the store). An unknown name raises `UnknownSeriesError` listing the
    available names; a series with a missing or repeated month raises `ValueError`
    naming it.
    """
    stored = stored_series(spark, path, key)
    wanted = sorted(set(names))
    require_known(spark, stored if available is None else available, wanted, key)
    rows = stored.where(F.col(key).isin(wanted)).select(key, "period", "value")
    return require_regular(rows, key)


def require_known(spark: SparkSession, names_df: DataFrame, wanted, key: str = "series_name"):
    """Fail with `UnknownSeriesError` when a wanted name is not among `names_df[key]`.

    The message lists every unknown and every available name; both are names of a catalog.
    """
    if not wanted:
        return
    asked = spark.createDataFrame([(n,) for n in wanted], f"{key} string")
    names = names_df.select(key).distinct()
    unknown = sorted(r[0] for r in asked.join(names, key, "left_anti").collect())
    if unknown:
        available = sorted(r[0] for r in names.where(F.col(key).isNotNull()).collect())
        raise UnknownSeriesError(f"unknown series {unknown}; available: {available}")


def require_regular(panel: DataFrame, key: str = "series_name") -> DataFrame:
    """Fail when any series is not a consecutive run of months; else return it."""
    bad = (
        panel.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("period").alias("d"),
            F.min("period").alias("lo"),
            F.max("period").alias("hi"),
        ).where(
            (F.col("n") != F.col("d"))
            | (F.col("n") != months_from(F.col("lo"), F.col("hi")) + 1)
        ).select(key).orderBy(key).collect()
    )
    if bad:
        raise ValueError(f"series without a regular monthly index: {[r[0] for r in bad]}")
    return panel
