"""Audits of the delivered rows as they arrive, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.columns import ENTRY_COLUMNS
from monthline.operators import quality
from monthline.sources.tables import read_entry_records, read_manifest, read_table


def schema_contract_check(spark: SparkSession, folder: str, expected_columns=ENTRY_COLUMNS,
                          expected_rows: int | None = None) -> DataFrame:
    """Column names and order, and the row count, against what is expected.

    Without an expected row count, the count announced in the delivery manifest
    (sum of declared rows) is used.
    """
    raw = read_table(spark, folder, "entry_records")
    if expected_rows is None:
        declared = read_manifest(spark, folder).agg(F.sum("declared_rows")).collect()[0][0]
        expected_rows = None if declared is None else int(declared)
    return quality.check_contract(raw, expected_columns, expected_rows)


def rule_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each validation rule (a null in a ruled column is a break)."""
    return quality.rule_violations(read_entry_records(spark, folder), quality.entry_rules())


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per delivered column and in total."""
    return quality.null_profile(read_entry_records(spark, folder))


def delivery_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each announced or received file: declared against received rows, months, status."""
    return quality.manifest_check(read_entry_records(spark, folder), read_manifest(spark, folder))

