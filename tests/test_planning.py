"""Forecasts that add up, groups of seasonal profiles, nowcasts and spelling counts."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthline.operators.cleaning import distinct_file_spellings, prepare_records, spelling_counts, total_spellings
from monthline.operators.profiles import profile_groups, seasonal_profiles
from monthline.operators.smoothing import coming_months, forecast_next
from monthline.plans import forecasts, markets
from monthline.plans.inputs import load_facts
from monthline.sources.tables import read_entry_records

from helpers import panel_frame


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_parts_of_a_forecast_add_up(spark, folder):
    rows = forecasts.coherent_visitor_forecasts(spark, folder).collect()
    sums = {}
    for r in rows:
        assert r.predicted >= 0 and np.isfinite(r.predicted)
        sums.setdefault((r.level, r.via if r.level == "via" else None, r.period), []).append(r.predicted)
        if r.level == "post":
            sums.setdefault(("posts", r.via, r.period), []).append(r.predicted)
    months = {r.period for r in rows}
    assert len(months) == 12 and min(months) > load_facts(spark, folder).hi
    for (level, via, month), values in sums.items():
        if level == "via":
            assert values == [pytest.approx(sum(sums["posts", via, month]))]
        if level == "total":
            assert values == [pytest.approx(sum(sum(v) for (name, _, m), v in sums.items() if name == "via" and m == month))]


def test_a_line_with_a_pattern_goes_on(spark):
    month = np.arange(84)
    line = 500 + 3 * month + 40 * np.sin(month * np.pi / 6)
    rows = forecast_next(panel_frame(spark, {"line": line[:72], "none": [0] * 72}), ["series_name"]).orderBy("period").collect()
    assert [r.predicted for r in rows if r.series_name == "line"] == pytest.approx(line[72:].tolist(), rel=1e-6)
    assert {r.predicted for r in rows if r.series_name == "none"} == {0.0}
    assert [r.year_before for r in rows if r.series_name == "line"] == pytest.approx(line[60:72].tolist())
    short = forecast_next(panel_frame(spark, {"short": [4, 6]}), ["series_name"]).orderBy("period").collect()
    assert [(r.predicted, r.year_before) for r in short] == [(5.0, None)] * 10 + [(5.0, 4.0), (5.0, 6.0)]
    assert coming_months(np.arange(12.0)[None]).tolist() == [list(range(12))]


def _grouped(spark, shapes, k):
    panel = panel_frame(spark, shapes)
    return {r.series_name: r for r in profile_groups(seasonal_profiles(panel, "series_name"), k).collect()}


def test_profiles_that_stand_apart_are_groups(spark):
    rng = np.random.default_rng(4)
    shapes = {}
    for peak in (0, 3, 7):
        for i in range(5):
            shapes[f"{peak}-{i}"] = [100 + 900 * (m % 12 == peak) + rng.uniform(0, 5) for m in range(24)]
    shapes |= {"closed": [0] * 24, "same": shapes["3-0"]}
    found = _grouped(spark, shapes, 3)
    assert {(r.peak_month, r.profile_group) for n, r in found.items() if n != "closed"} == {
        (p + 1, found[f"{p}-0"].profile_group) for p in (0, 3, 7)}
    assert {r.profile_group for r in found.values()} == {1, 2, 3, None}
    assert found["closed"].profile is None and found["closed"].distance is None
    assert found["same"].distance == found["3-0"].distance


def test_groups_keep_their_laws(spark):
    rng = np.random.default_rng(8)
    found = _grouped(spark, {f"s{i}": rng.uniform(1, 9, 12).tolist() for i in range(40)}, 6)
    profiles = {n: np.array(r.profile) for n, r in found.items()}
    groups = {g: np.mean([profiles[n] for n, r in found.items() if r.profile_group == g], axis=0) for g in range(1, 7)}
    for name, r in found.items():
        away = {g: np.linalg.norm(profiles[name] - c) for g, c in groups.items()}
        assert away[r.profile_group] == pytest.approx(r.distance, abs=1e-8) and min(away.values()) >= r.distance - 1e-6
    assert {r.profile_group for r in _grouped(spark, {"a": [5] * 12, "b": [7] * 12}, 4).values()} == {1}
    assert _grouped(spark, {"a": [0] * 12}, 4)["a"].profile_group is None


def test_every_clean_row_belongs_to_a_market(spark, folder):
    rows = load_facts(spark, folder).rows
    other = rows.where(F.col("pais").isNull() | (F.col("pais") == "Cruceristas")).count()
    assert markets.market_dimension(spark, folder).agg(F.sum("n_rows")).first()[0] + other == rows.count()


def test_spelling_counts_of_files_add_up(spark, folder):
    raw = read_entry_records(spark, folder)
    whole = {(r.column_name, r.spelling): r.n_rows for r in spelling_counts(prepare_records(raw.distinct())).collect()}
    parts = {}
    for part in (0, 1):
        for r in total_spellings(distinct_file_spellings(raw.where(F.crc32("source_file") % 2 == part))).collect():
            parts[r.column_name, r.spelling] = parts.get((r.column_name, r.spelling), 0) + r.n_rows
    assert parts == whole


def test_rows_of_post_and_country_are_shuffled_before_they_are_summed(spark, folder, capsys):
    markets.post_country_month_panel(spark, folder).explain()
    plan = capsys.readouterr().out
    # The plan is printed from the result down to the tables.
    assert plan.rindex("REPARTITION_BY_COL") > plan.rindex("Aggregate")
