"""The named series catalog: building, checking, writing and analysing it.

`build_catalog_series` is the job that writes one folder per series after its
checks ran; the other functions are queries over the catalog panel
(series_name, period, value), every series in one job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.operators import panel as P
from monthline.operators.cleaning import count_distinct_rows
from monthline.plans.inputs import load_catalog, load_facts
from monthline.session import fresh_path
from monthline.sources.series_store import series_checks, stored_series, write_series
from monthline.sources.tables import read_specs, write_table

log = logging.getLogger(__name__)

KEY = "series_name"


def build_catalog_series(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build every catalog series, check it, and write one folder per series.

    Checks (full length, no null, no negative value) are computed and written to
    `<out>/checks` first; the series are written to `<out>/series` afterwards
    and the written panel is returned.
    """
    out = out or fresh_path(spark, "build_catalog_series")
    facts = load_facts(spark, folder)
    panel = load_catalog(spark, folder, facts)
    checks = series_checks(panel, facts.lo, facts.hi)
    write_table(checks.coalesce(1), f"{out}/checks")
    for r in spark.read.parquet(f"{out}/checks").where(~F.col("passed")).collect():
        log.warning("series %s failed its checks: %s", r[KEY], r.asDict())
    write_series(panel, f"{out}/series")
    return stored_series(spark, f"{out}/series", KEY)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load_catalog(spark, folder)


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, median month and zero months of each catalog series."""
    return P.series_summary(catalog(spark, folder), KEY)


def describe_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each series."""
    return P.describe(catalog(spark, folder), KEY)


def series_extremes(spark: SparkSession, folder: str, ratio: float = 0.7) -> DataFrame:
    """Minimum and maximum with their months, for each series and its train part."""
    return P.extremes(catalog(spark, folder), KEY, ratio)


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year totals of each series with the months present in each year."""
    return P.yearly_totals(catalog(spark, folder), KEY)


def iqr_outliers(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Every month of each series with its IQR fences and an outlier flag."""
    return P.iqr_outliers(catalog(spark, folder), KEY, k)


def shock_impact(spark: SparkSession, folder: str, base_year: int = 2019,
                 shock_year: int = 2020) -> DataFrame:
    """Base- and shock-year totals of each series and the percentage drop."""
    return P.shock_impact(catalog(spark, folder), KEY, base_year, shock_year)


def recovery_time(spark: SparkSession, folder: str, base_year: int = 2019,
                  shock_period: str = "2020-03-01") -> DataFrame:
    """First month after the shock at or above the base-year monthly mean."""
    return P.recovery_time(catalog(spark, folder), KEY, base_year, shock_period)


def temporal_split(spark: SparkSession, folder: str, ratio: float = 0.7) -> DataFrame:
    """Position and train/test label of every month of every series."""
    return P.temporal_split(catalog(spark, folder), KEY, ratio).select(
        KEY, "period", "value", "position", "split")


def split_summary(spark: SparkSession, folder: str, ratio: float = 0.7) -> DataFrame:
    """Start, end and length of each series and of its train and test parts."""
    return P.split_summary(catalog(spark, folder), KEY, ratio)


def rolling_stats(spark: SparkSession, folder: str, size: int = 12) -> DataFrame:
    """Trailing 12-month mean and sample deviation of every series."""
    return P.rolling_stats(catalog(spark, folder), KEY, size)


def variance_stability(spark: SparkSession, folder: str, size: int = 12,
                       ratio: float = 0.7) -> DataFrame:
    """Correlation of rolling mean with rolling deviation on each train part."""
    return P.variance_stability(catalog(spark, folder), KEY, size, ratio)


def difference_series(spark: SparkSession, folder: str) -> DataFrame:
    """Regular, seasonal and combined differences of every series."""
    return P.difference(catalog(spark, folder), KEY)


def log_series_values(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of each positive series value; null otherwise."""
    return P.log_values(catalog(spark, folder))


def slice_series_periods(spark: SparkSession, folder: str, start="2019-01-01",
                         end="2020-12-01", year: int | None = None) -> DataFrame:
    """Series points inside an inclusive month range, one year, or from a month on."""
    return P.slice_periods(catalog(spark, folder), start, end, year)


def label_shock_periods(spark: SparkSession, folder: str, intervals=P.DEFAULT_INTERVALS) -> DataFrame:
    """Each month tagged with the first named interval containing it."""
    return P.label_periods(catalog(spark, folder), intervals)


def stack_transforms(spark: SparkSession, folder: str, part: str = "all",
                     ratio: float = 0.7) -> DataFrame:
    """Level, log, dlog, d12log and dd12log of every series, stacked."""
    return P.stack_transforms(catalog(spark, folder), KEY, part, ratio)


def load_named_series(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """The panel rows of the requested series; an unknown name is an error listing the
    available ones. Without names, every catalog series is returned."""
    from monthline.sources.series_store import require_known, require_regular

    panel = catalog(spark, folder)
    if names is None:
        return require_regular(panel, KEY)
    wanted = sorted(set(names))
    require_known(spark, read_specs(spark, folder), wanted, KEY)
    return require_regular(panel.where(F.col(KEY).isin(wanted)), KEY)


def _total_spec(specs: DataFrame) -> DataFrame:
    return specs.where(F.col("dimension").isNull() & F.col("visitor_only"))


def parts_within_total(spark: SparkSession, folder: str, tol: float = 1e-6) -> DataFrame:
    """Per catalog dimension: the group's total, its share of the visitor total, and
    whether its monthly sum never exceeds the total series."""
    return groups_within_total(catalog(spark, folder), read_specs(spark, folder), tol)


def groups_within_total(panel: DataFrame, specs: DataFrame, tol: float = 1e-6) -> DataFrame:
    """The check of parts_within_total over any panel of catalog series."""
    total_name = _total_spec(specs).select(KEY)
    total = panel.join(total_name, KEY, "left_semi").select(
        "period", F.col("value").alias("total_value"))
    members = specs.where(F.col("visitor_only") & F.col("dimension").isNotNull()).select(
        KEY, "dimension")
    monthly = panel.join(members, KEY).groupBy("dimension", "period").agg(
        F.sum("value").alias("group_value"))
    counts = members.groupBy("dimension").agg(F.count(F.lit(1)).alias("n_series"))
    both = monthly.join(total, "period", "left")
    per_dim = both.groupBy("dimension").agg(
        F.sum("group_value").alias("group_total"),
        F.sum("total_value").alias("total"),
        F.bool_and(F.coalesce(F.col("group_value") <= F.col("total_value") + F.lit(tol),
                              F.lit(False))).alias("never_above"),
    )
    return counts.join(per_dim, "dimension", "left").select(
        "dimension", "n_series", "group_total", "total",
        F.when(F.col("total") != 0, F.col("group_total") / F.col("total")).alias("share"),
        "never_above")


def _fact_totals(clean: DataFrame) -> DataFrame:
    """Visitor and all-type travellers over clean rows with a date (one row)."""
    from monthline.operators.series import is_visitor

    return clean.where(F.col("fecha").isNotNull()).agg(
        F.coalesce(F.sum(F.when(is_visitor(), F.col("viajero"))), F.lit(0.0)).alias("visitor_total"),
        F.coalesce(F.sum("viajero"), F.lit(0.0)).alias("all_total"),
    )


def series_cross_check(spark: SparkSession, folder: str, tol: float = 1e-6) -> DataFrame:
    """Each series' summary, share of the visitor total, whether it stays within the
    total month by month, and whether the total reconciles with the clean facts."""
    facts = load_facts(spark, folder)
    return cross_checks(load_catalog(spark, folder, facts), read_specs(spark, folder), facts.rows, tol)


def cross_checks(panel: DataFrame, specs: DataFrame, clean: DataFrame, tol: float = 1e-6) -> DataFrame:
    """The checks of series_cross_check over any panel of catalog series and its clean rows."""
    total_name = _total_spec(specs).select(KEY)
    total = panel.join(total_name, KEY, "left_semi").select(
        "period", F.col("value").alias("total_value"))
    grand = total.agg(F.sum("total_value").alias("grand"))
    fact = _fact_totals(clean).select("visitor_total")
    flags = specs.select(KEY, "visitor_only")
    joined = panel.join(total, "period", "left").join(flags, KEY, "left")
    per = joined.groupBy(KEY).agg(
        F.sum("value").alias("total"),
        F.median("value").alias("median"),
        F.count_if(F.col("value") == 0).alias("zero_months"),
        F.count(F.lit(1)).alias("n_months"),
        F.bool_and(F.coalesce(F.col("value") <= F.col("total_value") + F.lit(tol),
                              F.lit(False))).alias("within"),
        F.first("visitor_only").alias("visitor_only"),
    )
    scal = grand.withColumn("__one", F.lit(1)).join(fact.withColumn("__one", F.lit(1)), "__one")
    out = per.withColumn("__one", F.lit(1)).join(F.broadcast(scal), "__one", "left").drop("__one")
    return out.select(
        KEY, "total", "median", "zero_months", "n_months",
        F.when(F.col("grand") != 0, F.col("total") / F.col("grand")).alias("share"),
        F.when(F.col("visitor_only"), F.col("within")).alias("within_total"),
        F.col("visitor_total").alias("fact_total"),
        (F.abs(F.col("grand") - F.col("visitor_total")) < 1).alias("reconciled"),
    )


def reconcile_series_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count check of cleaning, and each total series against the clean facts."""
    from monthline.sources.tables import read_entry_records

    facts = load_facts(spark, folder)
    specs = read_specs(spark, folder)
    panel = load_catalog(spark, folder, facts)
    distinct_rows = count_distinct_rows(read_entry_records(spark, folder))
    clean_rows = facts.rows.count()
    rows_check = spark.createDataFrame(
        [("rows_kept", float(distinct_rows), float(clean_rows), distinct_rows == clean_rows)],
        "check string, left_value double, right_value double, passed boolean")
    totals = specs.where(F.col("dimension").isNull()).select(KEY, "visitor_only")
    sums = panel.join(totals, KEY).groupBy(KEY).agg(
        F.sum("value").alias("left_value"), F.first("visitor_only").alias("visitor_only"))
    fact = _fact_totals(facts.rows)
    both = sums.withColumn("__one", F.lit(1)).join(
        F.broadcast(fact.withColumn("__one", F.lit(1))), "__one").drop("__one")
    right = F.when(F.col("visitor_only"), F.col("visitor_total")).otherwise(F.col("all_total"))
    series_checks_df = both.select(
        F.col(KEY).alias("check"), "left_value", right.alias("right_value"),
        (F.abs(F.col("left_value") - right) < 1).alias("passed"))
    return rows_check.unionByName(series_checks_df)
