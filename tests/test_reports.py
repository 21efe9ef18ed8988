"""Laws of the published tables and of the revision history, over the small table copy."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from monthline.columns import VISITOR_TYPES
from monthline.operators.evaluate import error_diagnosis
from monthline.plans import bulletin, forecasts
from monthline.plans.inputs import load_facts


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def visitors(spark, folder):
    rows = load_facts(spark, folder).rows.where(F.col("tipo_viajero").isin(VISITOR_TYPES) & F.col("fecha").isNotNull())
    return {r.fecha: r.v or 0.0 for r in rows.groupBy("fecha").agg(F.sum("viajero").alias("v")).collect()}


def _sums(rows, period="period", value="value"):
    out = {}
    for r in rows:
        out[r[period]] = out.get(r[period], 0.0) + r[value]
    return out


def test_markets_and_modes_sum_to_all_visitors(spark, folder, visitors):
    markets = _sums(bulletin.comparable_market_series(spark, folder).collect())
    modes = _sums(bulletin.arrivals_bulletin(spark, folder).where("level = 'via'").collect(), value="visitors")
    assert set(visitors) <= set(markets) == set(modes)
    for month, total in markets.items():
        assert total == pytest.approx(visitors.get(month, 0.0)) == pytest.approx(modes[month])


def test_every_modelled_post_is_published(spark, folder):
    found = forecasts.publish_post_forecasts(spark, folder).select("frontera").distinct().count()
    assert found == spark.read.parquet(f"{folder}/model_fits.parquet").select("frontera").distinct().count()


def test_error_diagnosis_tells_noise_from_a_pattern(spark):
    rng, rows = random.Random(3), []
    for i in range(60):
        month = dt.date(2000 + i // 12, i % 12 + 1, 1)
        for name, error in (("noise", rng.gauss(0, 1)), ("pattern", i % 12 - 5.5), ("same", 2.0), ("gaps", i % 12 - 5.5)):
            rows.append((name, month, 100.0 + error, None if name == "gaps" and i % 5 else 100.0))
    points = spark.createDataFrame(rows, "name string, period date, actual double, predicted double")
    found = {r.name: r for r in error_diagnosis(points, ["name"]).collect()}
    assert found["noise"].uncorrelated and not found["pattern"].uncorrelated and found["pattern"].lb_p < 1e-6
    assert found["same"].bias == 2.0 and found["same"].lb_stat is None and found["same"].uncorrelated is None
    assert (found["gaps"].n_errors, found["gaps"].lb_p) == (12, None)
