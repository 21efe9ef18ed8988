"""Round trips through the table and series writers."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from monthline.sources.series_store import UnknownSeriesError, read_series, write_series
from monthline.sources.tables import read_csv, write_table

from helpers import panel_frame


def test_csv_round_trip_keeps_accents_quotes_and_doubles(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("v", T.DoubleType())])
    rows = [('Aeródromo "Norte", pista 2', 1234.5678), ("República De X", 0.1), ("NA", None), ("中国", -3.0)]
    path = os.path.join(scratch, "t.csv")
    write_table(spark.createDataFrame(rows, schema), path, fmt="csv")
    back = sorted(read_csv(spark, path, schema).collect(), key=lambda r: r.name)
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0])


def test_series_store_round_trip_and_unknown_names(spark, scratch):
    panel = panel_frame(spark, {"a": [1.0, 2.0, 3.0], "b": [4.0, 5.0, 6.0]})
    path = os.path.join(scratch, "series")
    write_series(panel, path)
    assert os.path.isdir(os.path.join(path, "series_name=a"))
    got = read_series(spark, path, ["a", "a"]).orderBy("period").collect()
    assert [(r.series_name, r.period, r.value) for r in got] == [
        ("a", dt.date(2000, m, 1), float(m)) for m in (1, 2, 3)]
    with pytest.raises(UnknownSeriesError) as err:
        read_series(spark, path, ["a", "zz"])
    assert "'a'" in str(err.value) and "'b'" in str(err.value)


def test_gapped_series_is_rejected(spark, scratch):
    panel = panel_frame(spark, {"g": [1.0, 2.0, 3.0]}).where("period != DATE'2000-02-01'")
    path = os.path.join(scratch, "series")
    write_series(panel, path)
    with pytest.raises(ValueError, match="g"):
        read_series(spark, path, ["g"])


def test_named_catalog_series_unknown_name_lists_available(spark, data_root):
    from monthline.plans import catalog

    folder = os.path.join(data_root, "sf0.001")
    names = sorted(r[0] for r in spark.read.parquet(
        os.path.join(folder, "series_specs.parquet")).select("series_name").collect())
    got = catalog.load_named_series(spark, folder, [names[0]])
    assert {r[0] for r in got.select("series_name").distinct().collect()} == {names[0]}
    with pytest.raises(UnknownSeriesError) as err:
        catalog.load_named_series(spark, folder, [names[0], "no such series"])
    message = str(err.value)
    assert "'no such series'" in message
    assert all(f"'{n}'" in message for n in names)
