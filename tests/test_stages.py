"""The staged pipeline."""

import datetime as dt
import os

import pytest

from monthline.columns import ENTRY_SCHEMA, MANIFEST_SCHEMA, SPECS_SCHEMA
from monthline.plans import stages
from monthline.plans.catalog import build_catalog_series
from monthline.sources.tables import read_marker

from helpers import entry_row


def _tables(spark, folder, specs, extra=()):
    rows = list(extra) + [entry_row(anio=2020, mes_cod=m, frontera=f, viajero=str(v), source_file="a", source_row=i,
                      delivered_at=dt.datetime(2020, 8, 1))
            for i, (m, f, v) in enumerate([(1, "N", 5), (2, "N", 7), (2, "S", 1), (3, "S", 4), (3, "N", 2)])]
    spark.createDataFrame(rows, ENTRY_SCHEMA).write.parquet(os.path.join(folder, "entry_records.parquet"))
    spark.createDataFrame([("a", dt.datetime(2020, 8, 1), dt.date(2020, 1, 1), dt.date(2020, 3, 1), 5)],
                          MANIFEST_SCHEMA).write.parquet(os.path.join(folder, "delivery_manifest.parquet"))
    spark.createDataFrame(specs, SPECS_SCHEMA).write.parquet(os.path.join(folder, "series_specs.parquet"))


GOOD_SPECS = [("total", None, None, True), ("north", "frontera", "N", True)]


def test_run_all_stages_matches_build_and_resumes(spark, scratch):
    folder = os.path.join(scratch, "tables")
    _tables(spark, folder, GOOD_SPECS)
    work = os.path.join(scratch, "work")
    first = sorted(stages.run_all_stages(spark, folder, work).collect())
    expected = sorted(build_catalog_series(spark, folder, os.path.join(scratch, "build")).collect())
    assert first == expected and len(first) == 6
    marker = read_marker(spark, f"{work}/_done/clean")
    assert marker == {"stage": "clean"}
    stamp = os.path.getmtime(os.path.join(work, "_done", "clean"))
    again = sorted(stages.run_all_stages(spark, folder, work).collect())
    assert again == first
    assert os.path.getmtime(os.path.join(work, "_done", "clean")) == stamp


def test_failed_checks_publish_nothing(spark, scratch):
    folder = os.path.join(scratch, "tables")
    # a negative count makes the January total negative, which the series checks reject
    negative = entry_row(anio=2020, mes_cod=1, frontera="S", viajero="-50", source_file="a",
                         source_row=99, delivered_at=dt.datetime(2020, 8, 1))
    _tables(spark, folder, GOOD_SPECS, extra=[negative])
    work = os.path.join(scratch, "work")
    with pytest.raises(stages.ChecksFailed):
        stages.run_all_stages(spark, folder, work)
    assert not os.path.exists(os.path.join(work, "publish"))
    assert read_marker(spark, f"{work}/_done/build") is not None
    assert read_marker(spark, f"{work}/_done/cross_check") is None


def test_a_part_above_the_total_blocks_publishing(spark, scratch):
    folder = os.path.join(scratch, "tables")
    # A correction of -3 leaves the March total at 3, below the 4 of one of its posts.
    correction = entry_row(anio=2020, mes_cod=3, frontera="N", viajero="-3", source_file="a", source_row=98,
                           delivered_at=dt.datetime(2020, 8, 1))
    _tables(spark, folder, [("total", None, None, True), ("south", "frontera", "S", True)], extra=[correction])
    work = os.path.join(scratch, "work")
    with pytest.raises(stages.ChecksFailed, match="south"):
        stages.run_all_stages(spark, folder, work)
    assert not os.path.exists(os.path.join(work, "publish"))
