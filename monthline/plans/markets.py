"""Queries over the clean fact rows: filters, audits, rankings and per-category series.

Every function takes the folder of input tables and returns a lazy DataFrame
built on `inputs.load_facts` (distinct, stripped, unified, parsed and dated rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.columns import (
    AREA_COLUMNS, CRUISE_SENTINEL, DECLARED_KEY, HOME_MARKET, SENTINELS, VISITOR_TYPES,
)
from monthline.operators import panel as P
from monthline.operators import quality
from monthline.operators.breaks import structural_breaks
from monthline.operators.decompose import component_strengths, decompose
from monthline.operators.lookup import stored
from monthline.operators.profiles import profile_groups, seasonal_profiles
from monthline.operators.series import (
    category_shares as shares_of, dimension_series, top_categories as top_of, top_series,
    visitor_rows,
)
from monthline.operators.stationarity import unit_root_tests, verdicts
from monthline.plans.inputs import load_facts

DIMENSIONS = ("via", "frontera", "pais", "region_dos", "mceo", "agrupacion_residencia")


def filter_visitor_records(spark: SparkSession, folder: str, types=VISITOR_TYPES) -> DataFrame:
    """Clean rows whose traveller type is one of `types` (default Turista, Excursionista)."""
    return visitor_rows(load_facts(spark, folder).rows, types)


def exclude_sentinel_rows(spark: SparkSession, folder: str, sentinels=SENTINELS) -> DataFrame:
    """Clean rows without a misplaced or placeholder category; nulls never remove a row."""
    rows = load_facts(spark, folder).rows
    for col, value in sentinels:
        rows = rows.where(~F.coalesce(F.col(col) == F.lit(value), F.lit(False)))
    return rows


def visitor_subset_summary(spark: SparkSession, folder: str, types=VISITOR_TYPES) -> DataFrame:
    """Rows and travellers the visitor filter keeps out of all clean rows."""
    rows = load_facts(spark, folder).rows
    keep = F.col("tipo_viajero").isin(list(types))
    return rows.agg(
        F.count_if(keep).alias("kept_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(F.when(keep, F.col("viajero"))), F.lit(0.0)).alias("kept_travellers"),
        F.coalesce(F.sum("viajero"), F.lit(0.0)).alias("total_travellers"),
    ).select(
        "kept_rows", "total_rows",
        F.try_divide(F.col("kept_rows").cast("double"), F.col("total_rows")).alias("kept_share"),
        "kept_travellers", "total_travellers",
    )


def measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Range, zeros, negatives, missing and fractional values of the parsed measure."""
    return quality.measure_profile(load_facts(spark, folder).rows)


def sentinel_audit(spark: SparkSession, folder: str, sentinels=SENTINELS) -> DataFrame:
    """Rows and travellers carried by each misplaced or placeholder category."""
    return quality.sentinel_audit(load_facts(spark, folder).rows, sentinels)


def repeated_key_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing a declared key with another row: count, keys, travellers, years."""
    return quality.duplicate_impact(load_facts(spark, folder).rows, DECLARED_KEY)


def missing_months(spark: SparkSession, folder: str, by: str = "frontera") -> DataFrame:
    """Months absent between each border post's first and last reported month."""
    return quality.missing_periods(load_facts(spark, folder).rows, by).select(
        F.col(by).alias(by), "missing_month")


def period_coverage(spark: SparkSession, folder: str, by: str = "frontera") -> DataFrame:
    """First and last month, distinct and expected months, completeness and rows per post."""
    return quality.period_coverage(load_facts(spark, folder).rows, by)


def yearly_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and traveller type: rows, travellers, distinct countries and posts."""
    rows = load_facts(spark, folder).rows.where(F.col("fecha").isNotNull())
    return rows.groupBy(F.year("fecha").alias("year"), "tipo_viajero").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("viajero"), F.lit(0.0)).alias("travellers"),
        F.countDistinct("pais").alias("n_pais"),
        F.countDistinct("frontera").alias("n_frontera"),
    )


def category_shares(spark: SparkSession, folder: str, column: str = "via") -> DataFrame:
    """Every category's visitor total, its percentage of all visitors, and its rank."""
    if column not in DIMENSIONS:
        raise ValueError(f"column must be one of {DIMENSIONS}")
    return shares_of(load_facts(spark, folder).rows, column)


def top_categories(spark: SparkSession, folder: str, column: str = "pais", k: int = 10,
                   exclude=(HOME_MARKET, CRUISE_SENTINEL)) -> DataFrame:
    """The k largest categories by visitor total, leaving out the home market and sentinels."""
    return top_of(load_facts(spark, folder).rows, column, k, exclude)


def top_market_series(spark: SparkSession, folder: str, k: int = 3,
                      exclude=(HOME_MARKET, CRUISE_SENTINEL)) -> DataFrame:
    """Gap-free monthly visitor series of the k largest source countries."""
    facts = load_facts(spark, folder)
    return top_series(facts.rows, facts.lo, facts.hi, "pais", k, exclude)


def monthly_series_by_dimension(spark: SparkSession, folder: str, column: str = "pais") -> DataFrame:
    """Gap-free monthly visitor series for every value of one category column."""
    if column not in DIMENSIONS:
        raise ValueError(f"column must be one of {DIMENSIONS}")
    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, column, facts.lo, facts.hi)
    return panel.select(F.col(column).alias("dim_value"), "period", "value")


def post_country_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly visitors for every (border post, country) pair over the whole calendar.

    There are nearly as many sums as rows, so rows are shuffled first: summing them before that
    would hold the sums of a whole input split in memory and save nothing.
    """
    facts = load_facts(spark, folder)
    pair = ["frontera", "pais"]
    rows = facts.rows.select(*pair, "fecha", "tipo_viajero", "viajero").repartition(*pair, "fecha")
    return dimension_series(rows, pair, facts.lo, facts.hi)


def zero_months_by_via(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode of entry: calendar months, months without visitors, first zero and
    last non-zero month."""
    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "via", facts.lo, facts.hi)
    zero = F.col("value") == 0
    return panel.groupBy("via").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(zero).alias("zero_months"),
        F.min(F.when(zero, F.col("period"))).alias("first_zero"),
        F.max(F.when(~zero, F.col("period"))).alias("last_nonzero"),
    )


def country_shock_recovery(spark: SparkSession, folder: str, base_year: int = 2019,
                           shock_year: int = 2020, shock_period: str = "2020-03-01") -> DataFrame:
    """Per country: the shock-year drop against the base year and the month visitors
    first returned to the base-year monthly mean."""
    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "pais", facts.lo, facts.hi)
    drop = P.shock_impact(panel, "pais", base_year, shock_year)
    back = P.recovery_time(panel, "pais", base_year, shock_period)
    return drop.join(back, "pais").select(
        "pais", "base_total", "shock_total", "drop_pct", "base_mean", "recovery_period",
        "months_elapsed")


def post_outlier_months(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Months in which a border post's visitor volume lies outside its IQR fences."""
    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "frontera", facts.lo, facts.hi)
    return P.iqr_outliers(panel, "frontera", k).where("is_outlier").select(
        "frontera", "period", "value", "lower", "upper")


def post_series_stationarity(spark: SparkSession, folder: str, alpha: float = 0.05,
                             ratio: float = 0.7) -> DataFrame:
    """ADF and KPSS verdicts on the train part of every border post's visitor series."""
    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "frontera", facts.lo, facts.hi)
    train = P.train_part(panel, "frontera", ratio)
    tests = verdicts(unit_root_tests(train, ["frontera"]), alpha)
    return tests.select("frontera", "adf_stat", "adf_p", "kpss_stat", "kpss_p", "verdict", "status")


def post_structural_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a border post's level, trend or seasonal pattern breaks: one row per run between breaks."""
    facts = load_facts(spark, folder)
    return structural_breaks(dimension_series(facts.rows, "frontera", facts.lo, facts.hi), "frontera")


def seasonality_ranking_posts(spark: SparkSession, folder: str, ratio: float = 0.7) -> DataFrame:
    """Border posts ranked by the seasonal strength of their visitor series."""
    from pyspark.sql import Window

    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "frontera", facts.lo, facts.hi)
    strengths = component_strengths(decompose(panel, "frontera", 12, "additive", ratio), "frontera")
    order = Window.orderBy(F.col("seasonal_strength").desc_nulls_last(), F.asc("frontera"))
    return strengths.select(
        "frontera", "seasonal_strength", "trend_strength",
        F.row_number().over(order).cast("int").alias("rank"))


def seasonal_profile_groups(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Border posts grouped by the shape of their visitor year, to plan together for posts that peak together."""
    facts = load_facts(spark, folder)
    return profile_groups(seasonal_profiles(dimension_series(facts.rows, "frontera", facts.lo, facts.hi), "frontera"), k)


def market_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One reference row per source market: its areas by majority, and how many rows lack or contradict them.

    Rows are counted once by market and areas; everything else works on those counts.
    """
    rows = load_facts(spark, folder).rows.where(F.col("pais") != CRUISE_SENTINEL)
    counts = stored(rows.groupBy("pais", *AREA_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("fecha").alias("first"), F.max("fecha").alias("last")))
    valid = {c: F.when(~F.col(c).isin("", "0", CRUISE_SENTINEL), F.col(c)) for c in AREA_COLUMNS}
    votes = (counts.withColumns(valid).unpivot(["pais", "n"], AREA_COLUMNS, "area", "value").where("value IS NOT NULL")
             .groupBy("pais", "area", "value").agg(F.sum("n").alias("n")))
    chosen = votes.groupBy("pais").agg(*[
        F.min(F.when(F.col("area") == c, F.struct(-F.col("n"), "value")))["value"].alias(f"own_{c}") for c in AREA_COLUMNS])
    lacks = F.exists(F.array(*[v.isNull() for v in valid.values()]), lambda x: x)
    differs = F.exists(F.array(*[F.coalesce(v != F.col(f"own_{c}"), F.lit(False)) for c, v in valid.items()]), lambda x: x)
    return counts.join(chosen, "pais", "left").groupBy("pais").agg(
        *[F.first(f"own_{c}").alias(c) for c in AREA_COLUMNS], F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(lacks, F.col("n"))), F.lit(0)).alias("n_gaps"),
        F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).alias("n_conflicts"),
        F.min("first").alias("first_month"), F.max("last").alias("last_month"))


def late_delivery_profile(spark: SparkSession, folder: str, threshold_days: int = 60) -> DataFrame:
    """Per reporting month: rows, files and how late they arrived."""
    from monthline.sources.tables import read_entry_records

    return quality.late_delivery_profile(read_entry_records(spark, folder), threshold_days)


def approx_measure_quantiles(spark: SparkSession, folder: str,
                             levels=(0.25, 0.5, 0.75, 0.99), accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of the per-row measure per mode and traveller type
    (rank error about 1/accuracy of the group's rows)."""
    rows = load_facts(spark, folder).rows.where(F.col("viajero").isNotNull())
    lv = [float(x) for x in levels]
    agg = rows.groupBy("via", "tipo_viajero").agg(
        F.percentile_approx("viajero", lv, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in lv]).alias("level"), F.col("q").alias("value"))
    return agg.select("via", "tipo_viajero", "n", F.explode(pairs).alias("p")).select(
        "via", "tipo_viajero", F.col("p.level").alias("level"), F.col("p.value").alias("value"),
        F.col("n").cast("long").alias("n"))
