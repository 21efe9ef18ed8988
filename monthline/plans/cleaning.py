"""Ingest and cleaning jobs, and the spelling queries behind them.

`ingest_entry_sheets` validates delivered rows and writes the dated table;
`clean_entry_records` strips and unifies spellings, parses the measure, audits
the result and writes the clean table. Both report their checks as tables next
to their output and never stop on a failed check.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.columns import (
    CATEGORICAL, DECLARED_KEY, ENTRY_COLUMNS, EXTENDED_KEY, SENTINELS,
)
from monthline.functions.dates import month_start
from monthline.functions.measure import parse_measure
from monthline.functions.text import strip_text
from monthline.operators import quality
from monthline.operators.cleaning import (
    cardinality_report, count_distinct_rows, distinct_file_spellings, spelling_keys, split_copies, strip_categoricals,
    stripped_spellings, total_spellings, unify_variants, variant_map,
)
from monthline.operators.lookup import stored
from monthline.session import fresh_path
from monthline.sources.tables import (
    read_entry_records, read_manifest, read_table, write_table,
)

log = logging.getLogger(__name__)


def dated_records(raw: DataFrame) -> DataFrame:
    """Every delivered row untouched, with `fecha` (month start, null for a bad month) in front."""
    return raw.select(month_start("anio", "mes_cod").alias("fecha"), *ENTRY_COLUMNS)


def ingest_report(raw: DataFrame, manifest: DataFrame, delivered_columns,
                  expected_columns=ENTRY_COLUMNS) -> DataFrame:
    """(check, n_failed, passed) for the ingest rules.

    columns: 0 when the delivered files' own names and order match; month_code_valid: rows with a null or
    out-of-range month; file_row_counts: announced files whose received rows differ
    from the declared count (null declared is unknown, not a failure); empty_files:
    announced files with no rows; calendar_gaps: months with no row between the
    first and last month; repeated_rows: rows beyond the first of identical rows.
    """
    spark = raw.sparkSession
    dated = dated_records(raw)
    files = quality.manifest_check(raw, manifest)
    file_counts = files.agg(
        F.count_if(F.col("status") == "mismatch").alias("file_row_counts"),
        F.count_if(F.col("status") == "missing").alias("empty_files"),
    )
    row_counts = raw.agg(
        F.count_if(~F.coalesce(F.col("mes_cod").between(1, 12), F.lit(False))).alias("month_code_valid"),
        F.count(F.lit(1)).alias("__rows"),
    )
    distinct_rows = count_distinct_rows(raw)
    gaps = quality.calendar_gaps(dated).count()
    fc = file_counts.collect()[0]
    rc = row_counts.collect()[0]
    cols_ok = list(delivered_columns) == list(expected_columns)
    rows = [
        ("columns", 0 if cols_ok else 1),
        ("month_code_valid", int(rc["month_code_valid"])),
        ("file_row_counts", int(fc["file_row_counts"])),
        ("empty_files", int(fc["empty_files"])),
        ("calendar_gaps", int(gaps)),
        ("repeated_rows", int(rc["__rows"]) - int(distinct_rows)),
    ]
    return spark.createDataFrame(
        [(name, n, n == 0) for name, n in rows], "check string, n_failed long, passed boolean"
    )


def ingest_entry_sheets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read delivered rows with their fixed schema, validate, date and write the dated table.

    Writes `<out>/dated` (the checkpoint later stages read), `<out>/report` and
    `<out>/files` (per-file manifest check). Returns the dated table as written.
    """
    out = out or fresh_path(spark, "ingest_entry_sheets")
    raw = read_entry_records(spark, folder)
    manifest = read_manifest(spark, folder)
    report = ingest_report(raw, manifest, read_table(spark, folder, "entry_records").columns)
    write_table(report.coalesce(1), f"{out}/report")
    write_table(quality.manifest_check(raw, manifest), f"{out}/files")
    for r in report.where(~F.col("passed")).collect():
        log.warning("ingest check %s failed on %s rows or items", r["check"], r["n_failed"])
    write_table(dated_records(raw), f"{out}/dated")
    return spark.read.parquet(f"{out}/dated")


def clean_entry_records(spark: SparkSession, folder: str, out: str | None = None,
                        raw: DataFrame | None = None) -> DataFrame:
    """Strip and unify spellings, parse the measure, audit, and write the clean table.

    Returns the clean table as written, once: one row per distinct delivered row. With `out`
    it is `<out>/rows`, built from `raw` or the delivered rows; otherwise the table that all
    jobs over this folder share. Audits written beside it: null profile, repeats (exact and
    by key), variant map, measure profile, sentinel audit and the row-count check.
    """
    from monthline.plans.inputs import build_clean, load_facts

    raw = read_entry_records(spark, folder) if raw is None else raw
    if out is None:
        out = fresh_path(spark, "clean_entry_records")
        facts = load_facts(spark, folder)
        clean, variants = facts.rows, facts.clean.variants
        write_table(variants, f"{out}/variants")
    else:
        build_clean(raw, out)
        clean, variants = spark.read.parquet(f"{out}/rows"), spark.read.parquet(f"{out}/variants")
    write_table(quality.null_profile(raw).coalesce(1), f"{out}/null_profile")
    write_table(duplicate_counts_of(raw, variants).coalesce(1), f"{out}/duplicates")
    write_table(quality.measure_profile(clean).coalesce(1), f"{out}/measure_profile")
    write_table(quality.sentinel_audit(clean, SENTINELS).coalesce(1), f"{out}/sentinels")
    write_table(
        quality.duplicate_impact(clean, DECLARED_KEY).coalesce(1), f"{out}/repeated_keys")
    surplus = spark.read.parquet(f"{out}/duplicates").where("key_set = 'whole_row'").first()["surplus_rows"]
    distinct_rows, kept = raw.count() - surplus, clean.count()
    write_table(spark.createDataFrame(
        [("rows_kept", float(distinct_rows), float(kept), distinct_rows == kept)],
        "check string, left_value double, right_value double, passed boolean",
    ), f"{out}/row_check")
    if distinct_rows != kept:
        log.warning("cleaning kept %s of %s distinct rows", kept, distinct_rows)
    return clean


# Delivered rows with equal source file and row number are copies of one row, so
# this pair identifies a whole row.
COPY_KEY = ["source_file", "source_row"]


def duplicate_counts_of(raw: DataFrame, variants) -> DataFrame:
    """Repeats for the whole row, the declared key and the extended key, over every
    delivered row with the cleaning applied (repeats kept).

    Only the key columns are cleaned. The whole row is identified by its copy key, which needs no
    cleaning and is searched by runs of row numbers.
    """
    copies = quality.duplicate_counts(split_copies(raw.select(*COPY_KEY))[1], {"whole_row": COPY_KEY})
    keyed = raw.select("anio", "mes_cod", *[c for c in EXTENDED_KEY if c != "fecha"])
    cols = [c for c in EXTENDED_KEY if c != "fecha"]
    rows = unify_variants(strip_categoricals(keyed, cols), variants, cols).withColumn(
        "fecha", month_start("anio", "mes_cod"))
    return copies.unionByName(quality.duplicate_counts(rows, {
        "declared": DECLARED_KEY,
        "extended": EXTENDED_KEY,
    }))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows, affected rows and repeated keys per key set, over every delivered
    row cleaned but with identical rows kept."""
    from monthline.plans.inputs import load_facts

    facts = load_facts(spark, folder)
    return duplicate_counts_of(read_entry_records(spark, folder), facts.clean.variants)


def strip_category_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw categorical spelling with its stripped form and row count."""
    return stripped_spellings(read_entry_records(spark, folder))


def category_text_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison key of every stripped spelling, with its row count over all rows."""
    return spelling_keys(read_entry_records(spark, folder))


def category_variant_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-canonical spelling of each column, its canonical spelling and rows."""
    raw = read_entry_records(spark, folder)
    return variant_map(total_spellings(distinct_file_spellings(raw)))


def category_cardinality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spellings per column before and after unifying, and rows changed."""
    raw = read_entry_records(spark, folder)
    counts = stored(total_spellings(distinct_file_spellings(raw)))
    return cardinality_report(counts, variant_map(counts))


def parse_measure_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw measure text (null included) with its parsed value."""
    raw = read_entry_records(spark, folder)
    counts = raw.groupBy(F.col("viajero").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = parse_measure("raw")
    return counts.select("raw", parsed.alias("parsed"), parsed.isNotNull().alias("numeric"), "n_rows")


def approx_distinct_spellings(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stripped spellings per column.

    A 1% relative standard deviation puts a 5% error five deviations out. Each task
    keeps one sketch per column, so the cost does not grow with the rows.
    """
    raw = read_entry_records(spark, folder)
    one = raw.agg(*[
        F.approx_count_distinct(strip_text(c), rsd).alias(c) for c in CATEGORICAL
    ])
    return one.unpivot([], CATEGORICAL, "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("double"))
