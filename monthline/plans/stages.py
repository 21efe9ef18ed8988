"""The staged pipeline (ingest, clean, build, cross-check, publish) with restart.

Each stage writes its output to its own folder and then a completion marker.
A stage whose marker exists is skipped on restart; a stage that stopped midway
left no marker, so it is run again from scratch (its partial folder is
overwritten, never read). Series are published only after the cross-checks
passed.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from monthline.columns import ENTRY_COLUMNS
from monthline.operators.series import calendar_bounds, catalog_series
from monthline.plans.catalog import KEY, cross_checks, groups_within_total
from monthline.plans.cleaning import clean_entry_records, ingest_entry_sheets
from monthline.session import code_digest, files_fingerprint, shared_path
from monthline.sources.series_store import series_checks, stored_series, write_series
from monthline.sources.tables import read_marker, read_specs, table_path, write_marker, write_table

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Cross-checks failed; the series were not published."""


def _run_stage(spark, root: str, name: str, build) -> str:
    """Run `build(path)` unless the stage's marker exists; return the stage folder."""
    path = f"{root}/{name}"
    marker = f"{root}/_done/{name}"
    if read_marker(spark, marker) is not None:
        log.info("stage %s already complete; skipped", name)
        return path
    build(path)
    write_marker(spark, marker, stage=name)
    return path


def default_work_dir(spark: SparkSession, folder: str) -> str:
    """A stable folder for one input, so a restarted run finds its completed stages.

    The name follows the input folder, the delivered files (names, sizes, times)
    and this library's code, so new deliveries or new code start a fresh run.
    """
    files = files_fingerprint(spark, table_path(folder, "entry_records"))
    seed = f"{folder.rstrip('/')}|{files}|{code_digest()}"
    digest = hashlib.sha1(seed.encode("utf-8")).hexdigest()[:16]
    return shared_path(spark, "run_all_stages", digest)


def run_all_stages(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Ingest, clean, build and cross-check, resuming after a stop; returns the published series.

    Each stage reads what the stage before it wrote. Series are published once every series is
    complete, no part or group of parts exceeds the visitor total, and totals match the clean rows.
    """
    root = work_dir or default_work_dir(spark, folder)
    specs = read_specs(spark, folder)

    ingested = _run_stage(spark, root, "ingest", lambda p: ingest_entry_sheets(spark, folder, p))

    def clean(path):
        clean_entry_records(spark, folder, path, spark.read.parquet(f"{ingested}/dated").select(*ENTRY_COLUMNS))

    cleaned = _run_stage(spark, root, "clean", clean)

    def build(path):
        rows = spark.read.parquet(f"{cleaned}/rows")
        lo, hi = calendar_bounds(rows)
        write_series(catalog_series(rows, specs, lo, hi), f"{path}/series")
        write_table(series_checks(stored_series(spark, f"{path}/series", KEY), lo, hi).coalesce(1), f"{path}/checks")

    built = _run_stage(spark, root, "build", build)

    def cross_check(path):
        staged, rows = stored_series(spark, f"{built}/series", KEY), spark.read.parquet(f"{cleaned}/rows")
        write_table(cross_checks(staged, specs, rows), f"{path}/series")
        write_table(groups_within_total(staged, specs), f"{path}/groups")
        series, groups = (spark.read.parquet(f"{path}/{part}") for part in ("series", "groups"))
        failed = {
            "incomplete": spark.read.parquet(f"{built}/checks").where("NOT passed").select(KEY),
            "above the total": series.where("NOT within_total").select(KEY),
            "groups above the total": groups.where("NOT never_above").select("dimension"),
            "not matching the clean rows": series.where("NOT reconciled").select(KEY),
        }
        found = {reason: names for reason, rows in failed.items() if (names := sorted(r[0] for r in rows.collect()))}
        if found:
            raise ChecksFailed(f"series not published: {found}")

    _run_stage(spark, root, "cross_check", cross_check)

    published = _run_stage(spark, root, "publish", lambda p: write_series(stored_series(spark, f"{built}/series", KEY), f"{p}/series"))
    return stored_series(spark, f"{published}/series", KEY)
