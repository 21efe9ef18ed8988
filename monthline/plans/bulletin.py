"""Published tables of monthly visitors: the arrivals bulletin and comparable source markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.columns import SENTINELS
from monthline.operators.series import fill_calendar, monthly_sums, visitor_rows
from monthline.plans.inputs import load_facts

NO_AREAS = [value for _, value in SENTINELS]
SWITCH_MONTH = "2023-01-01"


def arrivals_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and year-to-date visitors by mode of entry and area, against a year earlier.

    Rows are summed once by mode, area and month; the subtotals come from those sums. Rows
    without a real area count in the total and in their mode only. A year-to-date figure has
    an earlier one where the calendar holds that whole part of the earlier year.
    """
    facts = load_facts(spark, folder)
    sums = monthly_sums(visitor_rows(facts.rows).where("fecha IS NOT NULL"), ["via", "region_dos"])
    none, area = F.lit(None).cast("string"), ~F.col("region_dos").isin(NO_AREAS)

    def level(name, via, region):
        return F.struct(F.lit(name).alias("level"), via.alias("via"), region.alias("region_dos"))

    via, region = F.col("via"), F.col("region_dos")
    levels = F.array(level("total", none, none), level("via", via, none),
                     F.when(area, level("area", none, region)), F.when(area, level("via_area", via, region)))
    group = ["level", "via", "region_dos"]
    parts = sums.select(F.explode(F.array_compact(levels)).alias("g"), "period", "value").select("g.*", "period", "value")
    panel = fill_calendar(monthly_sums(parts, group, "period", "value"), group, facts.lo, facts.hi)

    months = Window.partitionBy(*group).orderBy("period")
    year = Window.partitionBy(*group, F.year("period")).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    whole_year = F.add_months(F.trunc("period", "year"), -12) >= F.lit(facts.lo)
    shown = panel.withColumn("ytd", F.sum("value").over(year)).select(
        *group, "period", F.col("value").alias("visitors"), "ytd", F.lag("value", 12).over(months).alias("visitors_prev"),
        F.when(whole_year, F.lag("ytd", 12).over(months)).alias("ytd_prev"))
    return shown.withColumns({f"{c}_change_pct": 100 * (F.try_divide(c, f"{c}_prev") - 1) for c in ("visitors", "ytd")})


def comparable_market_series(spark: SparkSession, folder: str, switch: str = SWITCH_MONTH) -> DataFrame:
    """Gap-free monthly visitors per source market that mean the same before and after `switch`.

    From that month on many countries are delivered only as groups. A country seen on both
    sides keeps its own series; every other row joins the rest of its area, so the markets of
    a month always sum to all its visitors.
    """
    facts = load_facts(spark, folder)
    sums = monthly_sums(visitor_rows(facts.rows).where("fecha IS NOT NULL"), ["pais", "region_dos"])
    country = Window.partitionBy("pais")
    since = F.lit(switch).cast("date")
    comparable = F.col("pais").isNotNull() & (F.min("period").over(country) < since) & (F.max("period").over(country) >= since)
    markets = sums.withColumn("own", comparable).select(
        F.when(F.col("own"), "pais").otherwise("resto").alias("market_type"),
        F.when(F.col("own"), F.col("pais")).otherwise(F.col("region_dos")).alias("market"), "period", "value")
    keys = ["market_type", "market"]
    return fill_calendar(monthly_sums(markets, keys, "period", "value"), keys, facts.lo, facts.hi)
