"""Structural breaks: the best division of every series into runs with a fit of their own.

Each run of months is fitted by a straight line plus a 12-month pattern. A division into s
runs costs n ln(SSR / n) + (14 s - 1) ln n, where SSR sums the squared residuals of all
runs. The cheapest division is found exactly: the residuals of every possible run come from
least-squares sums that grow month by month, and dynamic programming over run starts finds
the best division for each number of runs. Ties go to fewer runs, then to earlier breaks.

A series is an array of one value per calendar month; tasks take SERIES_AT_ONCE of them
together, since all series of one length share the arithmetic of time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.operators.series import value_arrays

SEASON = 12
SERIES_AT_ONCE = 64
# Share of the variation about the series' own fit that counts as rounding.
EXACT = 1e-13


def run_residuals(y: np.ndarray, shortest: int) -> np.ndarray:
    """Squared residuals [series, first month, month after the last] of each run's own fit.

    Runs shorter than `shortest` (two seasons or more) are infinitely bad.
    """
    series, n = y.shape
    out = np.full((series, n, n + 1), np.inf)
    # For every first month: count and means of time and value in each calendar month, and the
    # sums of squares and products about those means. The pattern takes up the means.
    count, mean_t, mean_y = np.zeros((SEASON, n)), np.zeros((SEASON, n)), np.zeros((SEASON, series, n))
    tt, ty, yy = np.zeros(n), np.zeros((series, n)), np.zeros((series, n))
    for at in range(n):
        month, started = at % SEASON, slice(0, at + 1)
        seen = count[month, started]
        dt, dy = at - mean_t[month, started], y[:, at, None] - mean_y[month][:, started]
        weight = seen / (seen + 1)
        tt[started] += weight * dt * dt
        ty[:, started] += weight * dt * dy
        yy[:, started] += weight * dy * dy
        mean_t[month, started] += dt / (seen + 1)
        mean_y[month][:, started] += dy / (seen + 1)
        count[month, started] += 1
        last = at + 1 - shortest
        if last >= 0:
            out[:, : last + 1, at + 1] = yy[:, : last + 1] - ty[:, : last + 1] ** 2 / tt[: last + 1]
    return out


def best_runs(y: np.ndarray, shortest: int = 2 * SEASON) -> list[list[int]]:
    """For each series (a row of y) the first months of the runs of its best division."""
    series, n = y.shape
    whole = [[0]] * series
    if n < 2 * shortest:
        return whole
    # Runs can't tell a series from its residuals about one common fit, which are free of its level.
    pattern = (np.arange(n)[:, None] % SEASON == np.arange(SEASON)).astype(float)
    design = np.column_stack([np.arange(n) - n / 2, pattern])
    left = y - (design @ np.linalg.lstsq(design, y.T, rcond=None)[0]).T
    size = np.sqrt((left**2).sum(1))
    varied = np.flatnonzero(size > 1e-9 * np.sqrt((y**2).sum(1)))
    if not len(varied):
        return whole
    cost = run_residuals(left[varied] / size[varied, None], shortest)
    cost[cost < EXACT] = 0
    tail = [cost[:, :, n]]  # best residuals from each month to the end, by number of runs
    following = []
    for _ in range(n // shortest - 1):
        rest = np.column_stack([tail[-1], np.full(len(varied), np.inf)])
        total = cost + rest[:, None, :]
        following.append(total.argmin(2))
        tail.append(total.min(2))
    runs = np.arange(1, len(tail) + 1)
    with np.errstate(divide="ignore"):
        price = n * np.log(np.stack([t[:, 0] for t in tail], axis=1) / n) + (14 * runs - 1) * np.log(n)
    out = list(whole)
    for row, (which, more) in enumerate(zip(varied.tolist(), price.argmin(1).tolist())):
        starts = [0]
        for after in reversed(following[:more]):
            starts.append(int(after[row, starts[-1]]))
        out[which] = starts
    return out


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["values"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same = batch.filter(pa.array(lengths == length))
            for at in range(0, len(same), SERIES_AT_ONCE):
                part = same.slice(at, SERIES_AT_ONCE)
                y = part["values"].flatten().to_numpy().reshape(len(part), length)
                yield part.append_column("starts", pa.array(best_runs(y), pa.list_(pa.int32())))


def structural_breaks(panel: DataFrame, key: str) -> DataFrame:
    """One row (key, segment, start_month, end_month, mean_value, change_pct) per run of every series.

    Runs last at least 24 months. change_pct compares a run's monthly mean with that of the
    run before; it is null for the first run and after a mean of 0.
    """
    arrays = value_arrays(panel, [key])
    found = arrays.mapInArrow(_starts, T.StructType(arrays.schema.fields + [T.StructField("starts", T.ArrayType(T.IntegerType()))]))
    size = F.size("values")
    begin = F.col("starts")[F.col("segment") - 1]
    runs = found.select(key, "start", "values", "starts", F.explode(F.sequence(F.lit(1), F.size("starts"))).alias("segment"))
    runs = runs.withColumns({"first": begin, "after": F.coalesce(F.get("starts", F.col("segment")), size),
                             "before": F.get("starts", F.col("segment") - 2)})

    def mean(first, after):
        return F.aggregate(F.slice("values", first + 1, after - first), F.lit(0.0), lambda total, v: total + v) / (after - first)

    # A slice needs a start even where there is no earlier run.
    earlier = F.when(F.col("before").isNotNull(), mean(F.coalesce("before", F.lit(0)), F.greatest("first", F.lit(1))))
    return runs.select(
        key, "segment", F.add_months("start", F.col("first")).alias("start_month"),
        F.add_months("start", F.col("after") - 1).alias("end_month"), mean(F.col("first"), F.col("after")).alias("mean_value"),
        earlier.alias("earlier")).select(
        key, "segment", "start_month", "end_month", "mean_value",
        (100 * (F.try_divide("mean_value", "earlier") - 1)).alias("change_pct"))
