"""The exploration job: one long report table of rankings, shares, audits,
outliers, yearly totals, shock and recovery.

Rows are (section, item, metric, value): `item` names the category, series or
period a number belongs to, so sections with different shapes stack into one
table that is easy to filter or pivot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.columns import DECLARED_KEY, EXTENDED_KEY, SENTINELS
from monthline.operators import panel as P
from monthline.operators import quality
from monthline.operators.series import catalog_series, category_shares, top_categories
from monthline.operators.lookup import stored
from monthline.plans.inputs import load_facts
from monthline.sources.tables import read_specs


def _long(df: DataFrame, section: str, item, metrics) -> DataFrame:
    """Stack metric columns of `df` into (section, item, metric, value) rows."""
    base = df.select(
        F.lit(section).alias("section"), item.cast("string").alias("item"),
        *[F.col(m).cast("double").alias(m) for m in metrics])
    return base.unpivot(["section", "item"], list(metrics), "metric", "value")


def explore_arrivals(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Rankings of markets and posts, shares of modes and regions, audits, catalog
    outliers, yearly totals, and shock and recovery of every catalog series."""
    facts = load_facts(spark, folder)
    rows = facts.rows
    # Every section reads its few columns of the stored facts: a common aggregate would have
    # nearly as many rows. The catalog panel (series x months) is small, so it is kept.
    panel = stored(catalog_series(rows, read_specs(spark, folder), facts.lo, facts.hi))
    parts = [
        _long(top_categories(rows, "pais", k), "top_markets", F.col("category"), ["total", "rank"]),
        _long(top_categories(rows, "frontera", k, exclude=()), "top_posts", F.col("category"),
              ["total", "rank"]),
        _long(category_shares(rows, "via"), "via_shares", F.col("category"),
              ["total", "share_pct", "rank"]),
        _long(category_shares(rows, "region_dos"), "region_shares", F.col("category"),
              ["total", "share_pct", "rank"]),
        _long(quality.null_profile(rows), "nulls", F.col("column_name"), ["n_null"]),
        _long(quality.duplicate_counts(rows, {"declared": DECLARED_KEY, "extended": EXTENDED_KEY}),
              "repeats", F.col("key_set"), ["surplus_rows", "affected_rows", "repeated_keys"]),
        _long(quality.sentinel_audit(rows, SENTINELS), "sentinels",
              F.concat_ws("=", "column_name", "sentinel"), ["n_rows", "travellers"]),
        _long(P.describe(panel).withColumn("n", F.col("n").cast("double")), "describe",
              F.col("series_name"), ["mean", "std", "min", "q1", "median", "q3", "max"]),
        _long(P.iqr_outliers(panel).where("is_outlier"), "outliers",
              F.concat_ws(" ", "series_name", F.date_format("period", "yyyy-MM")), ["value"]),
        _long(P.yearly_totals(panel), "yearly_totals",
              F.concat_ws(" ", "series_name", F.year("year_start").cast("string")),
              ["total", "n_periods"]),
        _long(P.shock_impact(panel), "shock", F.col("series_name"),
              ["base_total", "shock_total", "drop_pct"]),
        _long(P.recovery_time(panel).withColumn(
            "recovery_year", F.year("recovery_period") + (F.month("recovery_period") - 1) / 12.0),
            "recovery", F.col("series_name"), ["base_mean", "months_elapsed", "recovery_year"]),
    ]
    return reduce(DataFrame.unionByName, parts)
