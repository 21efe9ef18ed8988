"""Data-quality audits over fact rows: contracts, rules, nulls, repeats, the
measure, sentinels, calendar gaps and delivery files.

Each audit is a single aggregation (several checks share one pass) whose
result is a small report table; nothing is deleted from the facts. Grouped
audits aggregate on the map side first, so a key carrying a large share of the
rows still costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.dates import month_range, month_start, months_from
from monthline.functions.measure import is_fractional, parse_measure
from monthline.functions.text import is_blank
from monthline.operators.cleaning import distinct_rows
from monthline.operators.lookup import split_repeated, stored


def check_contract(df: DataFrame, expected_columns, expected_rows) -> DataFrame:
    """Two checks: exact column names in order, and the row count (repeats included)."""
    spark = df.sparkSession
    actual_cols = ",".join(df.columns)
    wanted_cols = ",".join(expected_columns)
    n = df.count()
    rows = [
        ("columns", wanted_cols, actual_cols, wanted_cols == actual_cols),
        ("row_count", None if expected_rows is None else str(int(expected_rows)), str(n),
         expected_rows is not None and int(expected_rows) == n),
    ]
    return spark.createDataFrame(
        rows, "check string, expected string, actual string, passed boolean"
    )


def entry_rules(measure: Column | None = None) -> list:
    """The validation rules of delivered rows, in order; a null counts as a break."""
    m = parse_measure("viajero") if measure is None else measure
    keys_present = ~(is_blank("via") | is_blank("frontera") | is_blank("pais") | is_blank("tipo_viajero"))
    return [
        ("month_code_valid", F.col("mes_cod").between(1, 12)),
        ("measure_numeric", m.isNotNull()),
        ("measure_not_negative", m >= 0),
        ("keys_present", keys_present),
    ]


def broken(rule: Column) -> Column:
    """True when a rule is false or null."""
    return ~F.coalesce(rule, F.lit(False))


def rule_violations(df: DataFrame, rules) -> DataFrame:
    """(rule, n_failed, passed) for every rule, in one pass over the rows."""
    counts = df.agg(*[F.count_if(broken(r)).alias(name) for name, r in rules])
    names = [name for name, _ in rules]
    stacked = counts.unpivot([], names, "rule", "n_failed")
    return stacked.select("rule", F.col("n_failed").cast("long"),
                          (F.col("n_failed") == 0).alias("passed"))


def first_broken_rule(rules) -> Column:
    """Name of the first rule a row breaks, or null when it passes them all."""
    expr = F.lit(None).cast("string")
    for name, r in reversed(list(rules)):
        expr = F.when(broken(r), F.lit(name)).otherwise(expr)
    return expr


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, n_null, share_null) per column, plus a 'total' row over all cells."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    per_col = counts.unpivot(["__rows"], cols, "column_name", "n_null")
    total = counts.select(
        "__rows", F.lit("total").alias("column_name"),
        sum((F.col(c) for c in cols), F.lit(0)).alias("n_null"),
    )
    width = float(len(cols))
    out_cols = per_col.select(
        "column_name", F.col("n_null").cast("long").alias("n_null"),
        F.try_divide(F.col("n_null").cast("double"), F.col("__rows")).alias("share_null"))
    out_total = total.select(
        "column_name", F.col("n_null").cast("long").alias("n_null"),
        F.try_divide(F.col("n_null").cast("double"), F.col("__rows") * width).alias("share_null"))
    return out_cols.unionByName(out_total)


def duplicate_counts(df: DataFrame, key_sets: dict) -> DataFrame:
    """Surplus rows, affected rows and repeated keys for each named key set.

    Nulls compare equal. surplus = rows - distinct keys; affected = rows of keys seen twice
    or more; repeated = such keys. Only rows whose key may occur again are grouped by it. A row
    repeated in a wider key set is repeated in every part of it, so it is looked for there.
    """
    again, found = {}, None
    for name, cols in sorted(key_sets.items(), key=lambda item: len(item[1])):
        parts = [again[other] for other in again if set(key_sets[other]) <= set(cols)]
        again[name] = parts[-1] if parts else stored(split_repeated(df.select(*_all_columns(key_sets, cols)), cols)[1])
        repeated = again[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        counted = repeated.agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("affected_rows"),
            F.count(F.lit(1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("key_set"), "surplus_rows", "affected_rows", "repeated_keys")
        found = counted if found is None else found.unionByName(counted)
    return found


def _all_columns(key_sets: dict, cols) -> list[str]:
    """The columns of every key set that holds all of `cols`."""
    return list(dict.fromkeys(c for other in key_sets.values() if set(cols) <= set(other) for c in other))


def duplicate_impact(df: DataFrame, key, measure: str = "viajero", year: str = "anio") -> DataFrame:
    """One row over all rows whose key occurs twice or more: affected rows, repeated
    keys, the measure they carry and the sorted distinct years. Deletes nothing."""
    again = stored(split_repeated(df.select(*dict.fromkeys([*key, measure, year])), key)[1])
    per_key = again.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(measure).alias("m"),
        F.collect_set(year).alias("years"),
    ).where(F.col("n") > 1)
    years = per_key.select(F.explode("years").alias("y"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("affected_rows"),
        F.count(F.lit(1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum("m"), F.lit(0.0)).alias("travellers"),
    )
    year_list = years.agg(F.sort_array(F.collect_set(F.col("y").cast("int"))).alias("years"))
    return _one_row_join(totals, year_list)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place two one-row aggregates side by side (joined on a constant key)."""
    lk = left.withColumn("__one", F.lit(1))
    rk = right.withColumn("__one", F.lit(1))
    return lk.join(rk, "__one").drop("__one")


def measure_profile(df: DataFrame, measure: str = "viajero") -> DataFrame:
    """Rows, missing values, range, zeros, negatives and the fractional share."""
    m = F.col(measure)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(m.isNull()).alias("n_missing"),
        F.min(m).alias("min_value"),
        F.max(m).alias("max_value"),
        F.count_if(m == 0).alias("n_zero"),
        F.count_if(m < 0).alias("n_negative"),
        F.count_if(is_fractional(m)).alias("n_fractional"),
    ).withColumn(
        "share_fractional",
        F.try_divide(F.col("n_fractional").cast("double"), F.col("n_rows") - F.col("n_missing")),
    )


def sentinel_audit(df: DataFrame, sentinels, measure: str = "viajero") -> DataFrame:
    """(column_name, sentinel, n_rows, travellers) for each listed sentinel, always present."""
    aggs = []
    for i, (col, value) in enumerate(sentinels):
        hit = F.col(col) == F.lit(value)
        aggs.append(F.struct(
            F.lit(col).alias("column_name"), F.lit(value).alias("sentinel"),
            F.count_if(hit).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(hit, F.col(measure))), F.lit(0.0)).alias("travellers"),
        ).alias(f"s{i}"))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(sentinels))])).alias("s")).select("s.*")


def missing_periods(df: DataFrame, by: str, period: str = "fecha") -> DataFrame:
    """(by, missing_month): months strictly between a key's first and last month that it lacks.

    The months of one key are bounded by the calendar, so they are gathered as a
    set per key (merged on the map side) and compared with the full range.
    """
    rows = df.where(F.col(period).isNotNull() & F.col(by).isNotNull())
    per_key = rows.groupBy(by).agg(
        F.min(period).alias("lo"), F.max(period).alias("hi"),
        F.collect_set(period).alias("seen"),
    )
    gaps = F.array_except(month_range(F.col("lo"), F.col("hi")), F.col("seen"))
    return per_key.select(by, F.explode(gaps).alias("missing_month"))


def period_coverage(df: DataFrame, by: str, period: str = "fecha") -> DataFrame:
    """First and last month, distinct months, expected months, completeness and rows per
    key, plus one row with a null key over all rows."""
    rows = df.where(F.col(period).isNotNull() & F.col(by).isNotNull())
    agg = rows.rollup(by).agg(
        F.min(period).alias("first_month"), F.max(period).alias("last_month"),
        F.countDistinct(period).alias("n_months"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id().alias("gid"),
    )
    expected = (months_from(F.col("first_month"), F.col("last_month")) + 1).cast("long")
    out = agg.select(
        by, "first_month", "last_month", F.col("n_months").cast("long").alias("n_months"),
        expected.alias("expected_months"),
        (F.col("n_months") == expected).alias("complete"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )
    return out


def late_delivery_profile(raw: DataFrame, threshold_days: int = 60) -> DataFrame:
    """Per reporting month: rows, files, and lateness in whole days from the first day of
    the next month to delivery (distinct rows with a valid month only)."""
    rows = distinct_rows(raw).select(
        month_start("anio", "mes_cod").alias("month"), "source_file", "delivered_at"
    ).where(F.col("month").isNotNull())
    late = F.datediff(F.to_date("delivered_at"), F.add_months(F.col("month"), 1))
    return rows.withColumn("lateness", late.cast("long")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("source_file").alias("n_files"),
        F.min("lateness").alias("min_lateness_days"),
        F.max("lateness").alias("max_lateness_days"),
        F.count_if(F.col("lateness") > threshold_days).alias("n_late"),
    )


def manifest_check(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Announced files against rows received: missing, unannounced, unknown, match, mismatch.

    Rows are first reduced to (file, month) counts on the map side; only that
    small table meets the manifest.
    """
    month = month_start("anio", "mes_cod")
    per_month = raw.groupBy("source_file", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    m = manifest.select("source_file", "declared_rows", "period_from", "period_to")
    joined = per_month.join(m, "source_file", "left")
    outside = F.when(
        F.col("month").isNotNull()
        & ((F.col("month") < F.col("period_from")) | (F.col("month") > F.col("period_to"))),
        F.col("n"),
    ).otherwise(F.lit(0))
    received = joined.groupBy("source_file").agg(
        F.sum("n").alias("received_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum(outside).alias("outside"),
    )
    both = m.join(received, "source_file", "full")
    announced = F.col("period_from").isNotNull()
    rec = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    status = (
        F.when(announced & (rec == 0), "missing")
        .when(~announced, "unannounced")
        .when(F.col("declared_rows").isNull(), "unknown")
        .when(F.col("declared_rows") == rec, "match")
        .otherwise("mismatch")
    )
    return both.select(
        "source_file", F.col("declared_rows").cast("long").alias("declared_rows"),
        rec.alias("received_rows"), "first_month", "last_month",
        F.when(announced, F.coalesce(F.col("outside"), F.lit(0))).cast("long").alias("outside_period"),
        status.alias("status"),
    )


def calendar_gaps(df: DataFrame, period: str = "fecha") -> DataFrame:
    """Months with no row between the smallest and largest month of the table."""
    present = df.where(F.col(period).isNotNull()).select(F.col(period).alias("month")).distinct()
    bounds = present.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(month_range(F.col("lo"), F.col("hi"))).alias("month"))
    return calendar.join(present, "month", "left_anti")


EMPTY_REPORT = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("n_failed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
