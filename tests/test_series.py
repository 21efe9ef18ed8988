import datetime as dt

from pyspark.sql import functions as F

from monthline.operators.cleaning import clean_records
from monthline.operators.series import (
    catalog_series, category_shares, fill_calendar, top_categories, top_series,
)

from helpers import entry_frame, entry_row


def test_fill_calendar_zero_fills(spark):
    sums = spark.createDataFrame([("s", dt.date(2020, 2, 1), 5.0)], "k string, period date, value double")
    out = fill_calendar(sums, ["k"], dt.date(2020, 1, 1), dt.date(2020, 4, 1)).orderBy("period").collect()
    assert [r.value for r in out] == [0.0, 5.0, 0.0, 0.0]


def _facts(spark):
    rows = [
        entry_row(anio=2020, mes_cod=1, frontera="A", pais="X", tipo="Turista", viajero="10", source_row=1),
        entry_row(anio=2020, mes_cod=3, frontera="A", pais="Y", tipo="Excursionista", viajero="5", source_row=2),
        entry_row(anio=2020, mes_cod=2, frontera="B", pais="X", tipo="Viajero", viajero="7", source_row=3),
        entry_row(anio=2020, mes_cod=4, frontera="B", pais="X", tipo="Turista", viajero="n/d", source_row=4),
        entry_row(anio=2020, mes_cod=13, frontera="B", pais="X", tipo="Turista", viajero="99", source_row=5),
        entry_row(anio=2020, mes_cod=1, frontera="A", pais="X", tipo="Turista", viajero="10", source_row=1),
    ]
    return clean_records(entry_frame(spark, rows)).rows


def test_catalog_series_matches_specs_and_zero_fills(spark):
    clean = _facts(spark)
    specs = spark.createDataFrame([
        ("total", None, None, True), ("all_types", None, None, False),
        ("post_a", "frontera", "A", True), ("nowhere", "pais", "Z", True),
    ], "series_name string, dimension string, dim_value string, visitor_only boolean")
    out = catalog_series(clean, specs, dt.date(2020, 1, 1), dt.date(2020, 4, 1)).collect()
    got = {(r.series_name, r.period.month): r.value for r in out}
    assert len(out) == 16
    assert [got[("total", m)] for m in (1, 2, 3, 4)] == [10.0, 0.0, 5.0, 0.0]
    assert [got[("all_types", m)] for m in (1, 2, 3, 4)] == [10.0, 7.0, 5.0, 0.0]
    assert [got[("post_a", m)] for m in (1, 2, 3, 4)] == [10.0, 0.0, 5.0, 0.0]
    assert all(got[("nowhere", m)] == 0.0 for m in (1, 2, 3, 4))


def test_shares_and_top_categories(spark):
    clean = _facts(spark)
    shares = {r.category: r for r in category_shares(clean, "pais").collect()}
    # the row with month code 13 has no date but still counts towards category totals
    assert shares["X"].total == 109.0 and shares["X"].rank == 1
    assert abs(shares["Y"].share_pct - 100 * 5 / 114) < 1e-9
    top = top_categories(clean, "pais", 1, exclude=()).collect()
    assert [(r.category, r.rank) for r in top] == [("X", 1)]
    series = top_series(clean, dt.date(2020, 1, 1), dt.date(2020, 4, 1), "pais", 5, exclude=("X",))
    rows = series.orderBy("period").collect()
    assert [r.value for r in rows] == [0.0, 0.0, 5.0, 0.0] and {r.pais for r in rows} == {"Y"}


def test_panel_sum_equals_fact_sum(spark):
    clean = _facts(spark)
    from monthline.operators.series import dimension_series

    panel = dimension_series(clean, ["frontera", "pais"], dt.date(2020, 1, 1), dt.date(2020, 4, 1))
    total = panel.agg(F.sum("value")).collect()[0][0]
    # (B, X) has a visitor row whose measure is unparsable: it still forms a zero series
    assert total == 15.0 and panel.count() == 3 * 4
