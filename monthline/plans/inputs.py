"""Inputs shared by the jobs: clean facts, calendar bounds and the catalog panel.

Cleaning (distinct rows, stripped and unified spellings, parsed measure, dates)
is the expensive common step of nearly every query. It is written once per input
as a Parquet table in the shared checkpoint folder, keyed by a fingerprint of the
delivered files and of this library's code, and every later query reads that
table: the same hand-over a staged pipeline makes between its cleaning stage and
the stages after it. A changed or added input file gives a new key, so stale
results are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.operators.cleaning import CleanRecords
from monthline.operators.lookup import stored
from monthline.operators.series import calendar_bounds, catalog_series
from monthline.session import code_digest, files_fingerprint, shared_path
from monthline.sources.tables import (
    read_entry_records, read_marker, read_specs, table_path, write_marker,
)


@dataclass
class Facts:
    """Clean fact rows with the calendar bounds of the whole table."""

    clean: CleanRecords
    lo: object
    hi: object

    @property
    def rows(self) -> DataFrame:
        return self.clean.rows


def build_clean(raw: DataFrame, out: str):
    """Clean `raw` and write rows and variant map under `out`.

    Returns the calendar bounds.

    Only distinct spellings are stripped and compared; rows then look up theirs as delivered.
    The rows are read again for the clean table, which costs less than keeping them.
    """
    from monthline.functions.text import strip_text
    from monthline.operators.cleaning import (
        distinct_rows, prepare_records, spelling_counts, total_spellings, unify_variants, variant_map,
    )

    rows = distinct_rows(raw)
    delivered = stored(spelling_counts(rows)).select("column_name", "spelling", strip_text("spelling").alias("variant"), "n_rows")
    counts = total_spellings(delivered.select("column_name", F.col("variant").alias("spelling"), "n_rows"))
    variant_map(counts).write.mode("overwrite").parquet(f"{out}/variants")
    variants = raw.sparkSession.read.parquet(f"{out}/variants").drop("n_rows")
    final = F.coalesce("canonical", "variant")
    changed = stored(delivered.join(variants, ["column_name", "variant"], "left").where(final != F.col("spelling")).select(
        "column_name", F.col("spelling").alias("variant"), final.alias("canonical")))
    columns = [r[0] for r in changed.select("column_name").distinct().collect()]
    unify_variants(prepare_records(rows, cols=()), changed, columns).write.mode("overwrite").parquet(f"{out}/rows")
    rows = raw.sparkSession.read.parquet(f"{out}/rows")
    return calendar_bounds(rows)


def load_facts(spark: SparkSession, folder: str) -> Facts:
    """Clean facts of the entry records in `folder`, built once and then read."""
    source = table_path(folder, "entry_records")
    key = f"{files_fingerprint(spark, source)}-{code_digest()}"
    base = shared_path(spark, "clean_facts", key)
    marker = read_marker(spark, f"{base}/_current")
    if marker is None:
        out = f"{base}/{uuid.uuid4().hex}"
        lo, hi = build_clean(read_entry_records(spark, folder), out)
        marker = {"location": out, "lo": "" if lo is None else lo.isoformat(),
                  "hi": "" if hi is None else hi.isoformat()}
        write_marker(spark, f"{base}/_current", **marker)
    rows = spark.read.parquet(f"{marker['location']}/rows")
    variants = spark.read.parquet(f"{marker['location']}/variants")
    lo = dt.date.fromisoformat(marker["lo"]) if marker["lo"] else None
    hi = dt.date.fromisoformat(marker["hi"]) if marker["hi"] else None
    return Facts(CleanRecords(rows, variants), lo, hi)


def load_catalog(spark: SparkSession, folder: str, facts: Facts | None = None) -> DataFrame:
    """The catalog panel (series_name, period, value) over the full calendar."""
    facts = facts or load_facts(spark, folder)
    return catalog_series(facts.rows, read_specs(spark, folder), facts.lo, facts.hi)
