"""Catalog specs with nulls, names that look like numbers, long name lists and changed columns."""

import datetime as dt

import pytest

from monthline.columns import ENTRY_COLUMNS
from monthline.operators.series import catalog_series
from monthline.plans.cleaning import ingest_report
from monthline.sources.series_store import UnknownSeriesError, read_series, require_regular, write_series
from monthline.sources.tables import read_entry_records, read_manifest

JAN, FEB, MAR = (dt.date(2020, m, 1) for m in (1, 2, 3))


def test_null_dimension_or_value_in_a_spec(spark):
    clean = spark.createDataFrame([(JAN, None, "Turista", 5.0), (JAN, "A", "Turista", 2.0)],
                                  "fecha date, pais string, tipo_viajero string, viajero double")
    specs = spark.createDataFrame([("all", None, None, False), ("all, with value", None, "A", False), ("no value", "pais", None, False),
                                   ("A", "pais", "A", False)], "series_name string, dimension string, dim_value string, visitor_only boolean")
    assert {r.series_name: r.value for r in catalog_series(clean, specs, JAN, JAN).collect()} == {
        "all": 7.0, "all, with value": 7.0, "no value": 0.0, "A": 2.0}


def test_stored_names_stay_text_and_errors_name_all(spark, scratch):
    rows = [(f"{i:03d}", m, 1.0) for i in range(250) for m in (JAN, FEB)]
    write_series(spark.createDataFrame(rows, "series_name string, period date, value double"), f"{scratch}/series")
    assert {r.series_name for r in read_series(spark, f"{scratch}/series", ["007"]).collect()} == {"007"}
    with pytest.raises(UnknownSeriesError) as error:
        read_series(spark, f"{scratch}/series", ["none"])
    assert all(f"'{i:03d}'" in str(error.value) for i in range(250))
    gaps = spark.createDataFrame([(f"s{i}", m, 1.0) for i in range(25) for m in (JAN, MAR)], "series_name string, period date, value double")
    with pytest.raises(ValueError) as error:
        require_regular(gaps)
    assert all(f"'s{i}'" in str(error.value) for i in range(25))


@pytest.mark.parametrize("columns", [ENTRY_COLUMNS[1:], ENTRY_COLUMNS[::-1], ["year", *ENTRY_COLUMNS[1:]]])
def test_changed_columns_fail_the_ingest_check(spark, data_root, columns):
    folder = f"{data_root}/sf0.001"
    raw, manifest = read_entry_records(spark, folder), read_manifest(spark, folder)
    assert not ingest_report(raw, manifest, columns).where("check = 'columns'").first().passed
    assert ingest_report(raw, manifest, list(ENTRY_COLUMNS)).where("check = 'columns'").first().passed
