"""Structural breaks against exhaustive search, and the smoothing forecasts' laws."""

import datetime as dt
import itertools

import numpy as np
import pytest

from monthline.operators.breaks import best_runs, structural_breaks
from monthline.operators.smoothing import backtest, forecasts_from

from helpers import panel_frame


def residuals(y, first, after):
    t = np.arange(first, after)
    design = np.column_stack([t, (t[:, None] % 12 == np.arange(12)).astype(float)])
    return ((y[first:after] - design @ np.linalg.lstsq(design, y[first:after], rcond=None)[0]) ** 2).sum()


def exhaustive(y):
    n, best = len(y), (np.inf, None)
    for runs in (1, 2, 3):
        for cuts in itertools.combinations(range(24, n - 23), runs - 1):
            ends = (0, *cuts, n)
            if min(np.diff(ends)) >= 24:
                ssr = sum(residuals(y, a, b) for a, b in zip(ends, ends[1:]))
                price = n * np.log(ssr / n) + (14 * runs - 1) * np.log(n)
                if price < best[0] - 1e-9:
                    best = (price, list(ends[:-1]))
    return best[1]


@pytest.mark.parametrize("seed", range(9))
def test_breaks_equal_exhaustive_search_at_any_scale(seed):
    rng = np.random.default_rng(seed)
    y = 100 + np.arange(84) * rng.normal() + 20 * np.sin(np.arange(84)) + rng.normal(0, 4, 84)
    if seed % 3:
        y[rng.integers(24, 60):] *= 1.8
    if seed % 3 == 2:
        y[55:] = 0
    assert best_runs(y[None]) == [exhaustive(y)] == best_runs(y[None] * 1e-6) == best_runs(y[None] * 12345.6)


def test_runs_of_every_series(spark):
    t = np.arange(96)
    panel = panel_frame(spark, {
        "line": 5 + 2 * t + t % 12, "zero": 0 * t, "short": t[:40] ** 2,
        "closed": np.where(t < 48, 100 + t % 12, 0), "opened": np.where(t < 48, 0, 100 + t % 12)})
    found = sorted(tuple(r) for r in structural_breaks(panel, "series_name").collect())
    whole = dt.date(2000, 1, 1), dt.date(2007, 12, 1)
    halves = [(1, dt.date(2000, 1, 1), dt.date(2003, 12, 1)), (2, dt.date(2004, 1, 1), dt.date(2007, 12, 1))]
    assert found == [
        ("closed", *halves[0], 105.5, None), ("closed", *halves[1], 0.0, -100.0), ("line", 1, *whole, 105.5, None),
        ("opened", *halves[0], 0.0, None), ("opened", *halves[1], 105.5, None),
        ("short", 1, dt.date(2000, 1, 1), dt.date(2003, 4, 1), float(np.mean(t[:40] ** 2)), None), ("zero", 1, *whole, 0.0, None)]


def test_forecasts_see_nothing_after_their_origin_and_meet_a_line_with_a_pattern(spark):
    rng, t = np.random.default_rng(1), np.arange(100)
    noise = rng.gamma(2, 50, 100)
    later = np.where(t > 71, 9e9, noise)
    line = 500 + 3 * t + 40 * np.cos(t * np.pi / 6)
    panel = panel_frame(spark, {"noise": noise, "later": later, "line": line, "zero": 0 * t, "short": line[:60]})
    found = {(r.series_name, r.origin, r.horizon): r for r in backtest(panel, "series_name").collect()}
    assert {k[1] for k in found} == {dt.date(y, 12, 1) for y in (2004, 2005, 2006, 2007)}
    assert len(found) == 4 * (3 * 12 + 4)  # the shortest series has no month after its only origin
    for (name, origin, step), r in found.items():
        at = (r.period.year - 2000) * 12 + r.period.month - 1
        assert r.status == "ok" and r.horizon == step and at == (origin.year - 2000) * 12 + 11 + step
        if name == "line":
            assert (r.actual, r.naive) == (line[at], line[at - 12])
            assert abs(r.predicted - r.actual) < 1e-6
        if name == "later" and origin <= dt.date(2005, 12, 1):
            assert r.predicted == found["noise", origin, step].predicted
        if name == "zero":
            assert r.predicted == 0


def test_forecasts_beat_the_year_before_on_a_noisy_pattern():
    rng, t = np.random.default_rng(2), np.arange(144)
    y = 300 + 50 * np.sin(t * np.pi / 6) + rng.normal(0, 20, (40, 144))
    found = forecasts_from(y, [95, 107, 119])
    errors = [np.abs(found[:, i] - y[:, o + 1:o + 13]).mean() for i, o in enumerate((95, 107, 119))]
    naive = [np.abs(y[:, o - 11:o + 1] - y[:, o + 1:o + 13]).mean() for o in (95, 107, 119)]
    assert np.mean(errors) < 0.9 * np.mean(naive)
