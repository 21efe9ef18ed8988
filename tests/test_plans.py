"""Plan shape: filters and columns reach the scan, Python runs only where the
library says it does, and facts are aggregated before any window."""

import os

import pytest

from monthline.plans import catalog, markets


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_panel_scan_is_pruned_and_filtered(spark, folder):
    plan = _plan(markets.post_country_month_panel(spark, folder))
    assert "PushedFilters: [In(tipo_viajero" in plan
    assert "ReadSchema: struct<fecha:date,frontera:string,pais:string,tipo_viajero:string,viajero:double>" in plan
    assert "partial_sum" in plan
    assert "SortMergeJoin" not in plan


def test_windows_run_on_the_panel_not_on_facts(spark, folder):
    plan = _plan(catalog.rolling_stats(spark, folder))
    window_at = plan.find("Window [")
    assert window_at >= 0
    assert "partial_sum" in plan[window_at:]


def test_post_models_are_fitted_in_arrow_batches_after_aggregation(spark, folder):
    from monthline.plans import forecasts

    plan = _plan(forecasts.post_arima_scores(spark, folder))
    fit_at = plan.find("MapInPandas")
    assert fit_at >= 0
    assert "BatchEvalPython" not in plan
    assert "partial_sum" in plan[fit_at:]
    assert "collect_list" in plan[fit_at:]
