"""Seasonal exponential smoothing of many series, forecasting from many origins.

Level, trend and a 12-month pattern are updated month by month with three rates, and the
trend may fade. Every combination of RATES runs over every series at once. At an origin the
combination with the smallest squared one-month-ahead errors up to then gives the forecast,
so all origins of a series cost one pass, and no forecast depends on a later month.

The first two years give the starting state. A series that is a line plus a fixed pattern is
then met without error. Forecasts are never below zero, as counts are not.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.operators.series import value_arrays

SEASON = 12
SERIES_AT_ONCE = 128

# (level, trend, pattern, share of the trend kept from month to month)
RATES = np.array(list(itertools.product((0.05, 0.15, 0.3, 0.5, 0.8), (0.0, 0.05, 0.2), (0.0, 0.1, 0.3, 0.6), (1.0, 0.9))))


def forecasts_from(y: np.ndarray, origins: list[int], horizon: int = SEASON) -> np.ndarray:
    """Forecasts [series, origin, step] of the rows of y after the months numbered `origins` (from 0, in order)."""
    alpha, beta, gamma, keep = RATES.T
    lanes = (len(y), len(RATES))
    first, second = y[:, :SEASON].mean(1), y[:, SEASON : 2 * SEASON].mean(1)
    slope = (second - first) / SEASON
    line = first[:, None] + slope[:, None] * (np.arange(2 * SEASON) - (SEASON - 1) / 2)
    shape = (y[:, : 2 * SEASON] - line).reshape(-1, 2, SEASON).mean(1)
    level, trend = (np.repeat(v[:, None], len(RATES), 1) for v in (line[:, -1], slope))
    pattern = np.repeat(shape.T[:, :, None], len(RATES), 2)
    errors = np.zeros(lanes)
    out = np.zeros((len(y), len(origins), horizon))
    steps, rows = np.arange(1, horizon + 1), np.arange(len(y))
    for at in range(2 * SEASON, origins[-1] + 1 if origins else 0):
        season = pattern[at % SEASON]
        expected = level + keep * trend
        error = y[:, at, None] - expected - season
        errors += error**2
        level = expected + alpha * error
        trend = keep * trend + alpha * beta * error
        pattern[at % SEASON] = season + gamma * (1 - alpha) * error
        if at in origins:
            best = errors.argmin(1)
            fading = np.cumsum(keep[best][:, None] ** steps, axis=1)
            seasons = pattern[(at + steps) % SEASON][:, rows, best].T
            out[:, origins.index(at)] = level[rows, best][:, None] + fading * trend[rows, best][:, None] + seasons
    return np.maximum(out, 0)


def coming_months(y: np.ndarray, horizon: int = SEASON) -> np.ndarray:
    """Forecasts [series, step] after the last month of the rows of y.

    Series of less than two years repeat their last year, and shorter ones their mean.
    """
    n = y.shape[1]
    last_year = y[:, n - SEASON + np.arange(horizon) % SEASON] if n >= SEASON else np.repeat(y.mean(1)[:, None], horizon, 1)
    if n < 2 * SEASON:
        return np.maximum(last_year, 0)
    found = forecasts_from(y, [n - 1], horizon)[:, 0]
    return np.where(np.isfinite(found), found, np.maximum(last_year, 0))


def forecast_next(panel: DataFrame, keys: list[str], horizon: int = SEASON) -> DataFrame:
    """(keys..., period, predicted, year_before) for the months after the calendar of gap-free series."""
    arrays = value_arrays(panel, keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["values"].value_lengths().to_numpy()
            for n in np.unique(lengths):
                same = batch.filter(pa.array(lengths == n))
                for first in range(0, len(same), SERIES_AT_ONCE):
                    part = same.slice(first, SERIES_AT_ONCE)
                    found = coming_months(part["values"].flatten().to_numpy().reshape(len(part), n), horizon)
                    yield part.append_column("predicted", pa.array(list(found), pa.list_(pa.float64())))

    schema = T.StructType(arrays.schema.fields + [T.StructField("predicted", T.ArrayType(T.DoubleType()))])
    at = F.size("values") + F.col("step")
    return arrays.mapInArrow(run, schema).select(*keys, "start", "values", F.posexplode("predicted").alias("step", "predicted")).select(
        *keys, F.add_months("start", at).alias("period"), "predicted",
        F.when(at >= SEASON, F.get("values", F.greatest(at - SEASON, F.lit(0)))).alias("year_before"))


def backtest(panel: DataFrame, key: str, shortest: int = 60, horizon: int = SEASON) -> DataFrame:
    """Forecasts of the months after every December with at least `shortest` months up to it.

    One row (key, origin, period, horizon, actual, naive, predicted, status) per forecast month
    in the calendar; naive is the value twelve months earlier. status is 'ok', or 'not_finite'
    with a null prediction.
    """
    arrays = value_arrays(panel, [key])
    schema = T.StructType(arrays.schema.fields + [
        T.StructField("origin_at", T.IntegerType()), T.StructField("predicted", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, starts = batch["values"].value_lengths().to_numpy(), batch["start"].to_pylist()
            kinds = [(int(n), s.month) for n, s in zip(lengths, starts)]
            for n, month in sorted(set(kinds)):
                origins = [at for at in range(shortest - 1, n - 1) if (month + at) % SEASON == 0]
                same = batch.filter(pa.array([k == (n, month) for k in kinds]))
                for first in range(0, len(same) if origins else 0, SERIES_AT_ONCE):
                    part = same.slice(first, SERIES_AT_ONCE)
                    found = forecasts_from(part["values"].flatten().to_numpy().reshape(len(part), n), origins, horizon)
                    rows = part.take(pa.array(np.repeat(np.arange(len(part)), len(origins))))
                    rows = rows.append_column("origin_at", pa.array(np.tile(origins, len(part)), pa.int32()))
                    yield rows.append_column("predicted", pa.array(list(found.reshape(-1, horizon)), pa.list_(pa.float64())))

    points = arrays.mapInArrow(run, schema).select(
        key, "start", "values", "origin_at", F.posexplode("predicted").alias("step", "predicted"))
    at = F.col("origin_at") + F.col("step") + 1
    finite = F.abs("predicted") < float("inf")
    return points.where(at < F.size("values")).select(
        key, F.add_months("start", F.col("origin_at")).alias("origin"), F.add_months("start", at).alias("period"),
        (F.col("step") + 1).alias("horizon"), F.get("values", at).alias("actual"), F.get("values", at - SEASON).alias("naive"),
        F.when(finite, F.col("predicted")).alias("predicted"), F.when(finite, "ok").otherwise("not_finite").alias("status"))
