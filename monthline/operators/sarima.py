"""Seasonal ARIMA fits on the train part of every series and forecasts of its test months.

A model SARIMA(p,d,q)(P,D,Q)s is fitted to each series for every order of a
candidate grid; the fit with the lowest AIC forecasts the series' test months.

Distribution: the train months of a series (a few hundred values at most, one
per calendar month, however large the input) are gathered into one array row
per series. The differencing orders are chosen once per series, the candidate
grid is exploded into one row per (series, order), and those rows are spread
over tasks so the fits of one series run in parallel. Only the winning fit of
each series keeps its forecast array, which is exploded back to test months.

Method (NumPy, per fit):
- Differencing (d, D): the first of (0,0), (1,0), (0,1), (1,1) whose
  differenced train values pass both ADF (p < alpha) and KPSS (p >= alpha),
  the rule the stationarity verdict uses; (1,1) when none passes.
- w = (1-B)^d (1-B^s)^D y. A constant is fitted only when d + D = 0.
- AR lags {1..p} and {s, 2s, .., Ps} with their cross lags j s + i, likewise
  for MA, each with a free coefficient (the multiplicative polynomials'
  lag sets without their product constraint).
- Estimation by Hannan-Rissanen (1982): a long autoregression gives
  innovations; w[t] is then regressed on its AR lags and the innovations' MA
  lags by least squares.
- Conditional sum of squares: residuals by recursion with zero pre-sample
  innovations from t0 = largest AR lag; sigma2 = mean square residual over
  the n_obs = len(w) - t0 residuals; log-likelihood -n_obs/2 (ln(2 pi sigma2) + 1);
  k = coefficients + 1; AIC = -2 LL + 2k; BIC = -2 LL + k ln(n_obs).
- Forecast: the ARMA recursion with future innovations 0, then the
  differencing is undone. A fit with zero residual variance has status
  'exact' and null AIC and BIC; a series without any fit has null forecasts.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.operators.stationarity import adf, kpss

SEASON = 12

# Candidate non-seasonal (p, q) and seasonal (P, Q) orders of the default grid.
DEFAULT_ORDERS = tuple(
    (p, q, sp, sq) for p, q, sp, sq in itertools.product((0, 1, 2), (0, 1, 2), (0, 1), (0, 1))
)

DIFFERENCING = ((0, 0), (1, 0), (0, 1), (1, 1))


def difference(y, d: int, big_d: int, s: int = SEASON) -> np.ndarray:
    w = np.asarray(y, dtype="float64")
    for _ in range(big_d):
        w = w[s:] - w[:-s]
    for _ in range(d):
        w = w[1:] - w[:-1]
    return w


def difference_polynomial(d: int, big_d: int, s: int = SEASON) -> np.ndarray:
    """Coefficients of (1-B)^d (1-B^s)^D, lowest power first."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(big_d):
        seasonal = np.zeros(s + 1)
        seasonal[0], seasonal[s] = 1.0, -1.0
        poly = np.convolve(poly, seasonal)
    return poly


def choose_differencing(y, s: int = SEASON, alpha: float = 0.05) -> tuple[int, int]:
    for d, big_d in DIFFERENCING:
        w = difference(y, d, big_d, s)
        if len(w) < 3:
            continue
        a, k = adf(w), kpss(w)
        if a["adf_status"] == "ok" and k["kpss_status"] == "ok" \
                and a["adf_p"] < alpha and k["kpss_p"] >= alpha:
            return d, big_d
    return 1, 1


def lags(order: int, seasonal_order: int, s: int = SEASON) -> list[int]:
    """Lag set of a multiplicative polynomial of the given orders, without constraints."""
    out = set(range(1, order + 1))
    for j in range(1, seasonal_order + 1):
        out.add(j * s)
        out.update(j * s + i for i in range(1, order + 1))
    return sorted(out)


def _lagged(x: np.ndarray, lag_list, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([x[rows - lag] for lag in lag_list]) if lag_list else \
        np.empty((len(rows), 0))


def fit_arma(w, ar: list[int], ma: list[int], constant: bool, score_from: int = 0) -> dict | None:
    """Hannan-Rissanen fit of an ARMA with the given lag sets; None if it cannot be fitted.

    The likelihood and the criteria count the errors from row `score_from` on (at least
    from the first row that has all lags). Criteria of models compare only over equal rows.
    """
    w = np.asarray(w, dtype="float64")
    n = len(w)
    max_ar = max(ar, default=0)
    max_ma = max(ma, default=0)
    innov = np.zeros(n)
    start = max_ar
    if ma:
        m = max_ar + max_ma + SEASON
        if n - m < 2 * m:
            m = n // 3
        if m < max(max_ma, 1):
            return None
        rows = np.arange(m, n)
        x = np.column_stack([np.ones(len(rows)), _lagged(w, range(1, m + 1), rows)])
        beta = np.linalg.lstsq(x, w[rows], rcond=None)[0]
        innov[rows] = w[rows] - x @ beta
        start = max(max_ar, m + max_ma)
    rows = np.arange(start, n)
    parts = [np.ones((len(rows), 1))] if constant else []
    parts += [_lagged(w, ar, rows), _lagged(innov, ma, rows)]
    x = np.column_stack(parts) if parts else np.empty((len(rows), 0))
    n_coef = x.shape[1]
    if len(rows) <= n_coef + 1:
        return None
    beta = np.linalg.lstsq(x, w[rows], rcond=None)[0] if n_coef else np.empty(0)
    c = float(beta[0]) if constant else 0.0
    phi = beta[int(constant): int(constant) + len(ar)]
    theta = beta[int(constant) + len(ar):]
    resid = css_residuals(w, c, ar, phi, ma, theta)
    t0 = max(max_ar, score_from)
    used = resid[t0:]
    n_obs = len(used)
    if n_obs == 0 or not np.all(np.isfinite(used)):
        return None
    sigma2 = float(np.mean(used ** 2))
    k = n_coef + 1
    scale = float(np.mean(w ** 2)) + 1.0
    if sigma2 <= 1e-18 * scale:
        ll = aic = bic = None
        status = "exact"
    else:
        ll = -0.5 * n_obs * (math.log(2.0 * math.pi * sigma2) + 1.0)
        aic = -2.0 * ll + 2.0 * k
        bic = -2.0 * ll + k * math.log(n_obs)
        status = "ok"
    return {"c": c, "phi": phi, "theta": theta, "resid": resid, "sigma2": sigma2,
            "loglik": ll, "aic": aic, "bic": bic, "n_obs": n_obs, "n_params": k,
            "status": status}


def css_residuals(w, c, ar, phi, ma, theta) -> np.ndarray:
    n = len(w)
    a = np.zeros(n)
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(max(ar, default=0), n):
            v = w[t] - c
            for lag, f in zip(ar, phi):
                v -= f * w[t - lag]
            for lag, g in zip(ma, theta):
                if t - lag >= 0:
                    v -= g * a[t - lag]
            a[t] = v
    return a


def forecast(y, d: int, big_d: int, fit: dict, ar, ma, horizon: int,
             s: int = SEASON) -> np.ndarray:
    """Forecasts of the next `horizon` values of y on its own scale."""
    y = np.asarray(y, dtype="float64")
    w = list(difference(y, d, big_d, s))
    a = list(fit["resid"]) + [0.0] * horizon
    n = len(w)
    for h in range(horizon):
        t = n + h
        v = fit["c"]
        for lag, f in zip(ar, fit["phi"]):
            v += f * w[t - lag]
        for lag, g in zip(ma, fit["theta"]):
            if t - lag >= 0:
                v += g * a[t - lag]
        w.append(v)
    poly = difference_polynomial(d, big_d, s)
    out = list(y)
    for h in range(horizon):
        t = len(out)
        v = w[n + h]
        for k in range(1, len(poly)):
            v -= poly[k] * out[t - k]
        out.append(v)
    return np.array(out[len(y):])


def model_label(p, d, q, sp, sd, sq, s=SEASON) -> str:
    return f"SARIMA({p},{d},{q})({sp},{sd},{sq}){s}"


def fit_one(y, d, big_d, p, q, sp, sq, horizon, s: int = SEASON, score_from: int = 0) -> dict:
    """One candidate fit and its forecast, as the fields of a result row."""
    row = {"model": model_label(p, d, q, sp, big_d, sq, s), "n_params": None, "n_obs": None,
           "sigma2": None, "loglik": None, "aic": None, "bic": None, "forecast": None}
    y = np.asarray(y, dtype="float64")
    w = difference(y, d, big_d, s)
    ar, ma = lags(p, sp, s), lags(q, sq, s)
    fit = None
    if len(w) > 0:
        with np.errstate(all="ignore"):
            try:
                fit = fit_arma(w, ar, ma, constant=(d + big_d == 0), score_from=score_from)
            except np.linalg.LinAlgError:
                fit = None
    if fit is None:
        return {**row, "status": "not_fitted"}
    with np.errstate(all="ignore"):
        pred = forecast(y, d, big_d, fit, ar, ma, horizon, s)
    if not np.all(np.isfinite(pred)):
        return {**row, "status": "diverged"}
    return {**row, "n_params": fit["n_params"], "n_obs": fit["n_obs"], "sigma2": fit["sigma2"],
            "loglik": fit["loglik"], "aic": fit["aic"], "bic": fit["bic"],
            "forecast": [float(v) for v in pred], "status": fit["status"]}


FIT_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField("n_params", T.IntegerType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
]


def _train_arrays(split: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series: its train values in period order and its number of test months."""
    train = F.col("split") == "train"
    return split.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(train, F.struct("position", "value")))).alias("pts"),
        F.sum(F.when(~train, 1).otherwise(0)).cast("int").alias("horizon"),
    ).select(*keys, F.col("pts.value").alias("train"), "horizon")


def _with_differencing(series: DataFrame, s: int, alpha: float) -> DataFrame:
    schema = T.StructType(series.schema.fields + [
        T.StructField("d", T.IntegerType()), T.StructField("sd", T.IntegerType())])

    def run(batches):
        for pdf in batches:
            chosen = [choose_differencing(np.asarray(v, dtype="float64"), s, alpha)
                      for v in pdf["train"]]
            pdf = pdf.copy()
            pdf["d"] = pd.array([c[0] for c in chosen], dtype="Int32")
            pdf["sd"] = pd.array([c[1] for c in chosen], dtype="Int32")
            yield pdf
    return series.mapInPandas(run, schema)


def candidate_fits(split: DataFrame, keys=("series_name",), orders=DEFAULT_ORDERS,
                   s: int = SEASON, alpha: float = 0.05) -> DataFrame:
    """One row per series and candidate order with the fit's statistics and forecast array.

    `split` holds (keys..., period, value, position, split) as temporal_split gives.
    """
    k = list(keys)
    longest = max(p + s * sp for p, _, sp, _ in orders)
    series = _with_differencing(_train_arrays(split, k), s, alpha)
    grid = F.array(*[
        F.struct(F.lit(p).alias("p"), F.lit(q).alias("q"), F.lit(sp).alias("sp"),
                 F.lit(sq).alias("sq")) for p, q, sp, sq in orders])
    jobs = series.withColumn("o", F.explode(grid)).select(
        *k, "train", F.size("train").cast("int").alias("n_train"), "horizon", "d", "sd",
        "o.p", "o.q", "o.sp", "o.sq")
    jobs = jobs.repartition(*[F.col(c) for c in k], "p", "q", "sp", "sq")
    key_fields = [f for f in jobs.schema.fields if f.name in k]
    order_fields = [T.StructField(c, T.IntegerType()) for c in ("p", "d", "q", "sp", "sd", "sq")]
    schema = T.StructType(key_fields + [T.StructField("n_train", T.IntegerType())]
                          + order_fields + FIT_FIELDS)
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                # All orders of a series are scored on the same last rows; an order whose
                # lags reach further than a short series allows is left out.
                skipped = min(longest, max(0, len(r.train) - r.d - s * r.sd) // 3)
                if r.p + s * r.sp > skipped:
                    res = {f.name: None for f in FIT_FIELDS} | {
                        "model": model_label(r.p, r.d, r.q, r.sp, r.sd, r.sq, s), "status": "not_fitted"}
                else:
                    res = fit_one(np.asarray(r.train, dtype="float64"), int(r.d), int(r.sd), int(r.p),
                                  int(r.q), int(r.sp), int(r.sq), int(r.horizon), s, skipped)
                row = {c: getattr(r, c) for c in k}
                row["n_train"] = r.n_train
                row.update({"p": r.p, "d": r.d, "q": r.q, "sp": r.sp, "sd": r.sd, "sq": r.sq})
                row.update(res)
                rows.append(row)
            out = pd.DataFrame(rows, columns=names)
            for c in ("n_train", "p", "d", "q", "sp", "sd", "sq", "n_params", "n_obs"):
                out[c] = out[c].astype("Int32")
            for c in ("sigma2", "loglik", "aic", "bic"):
                out[c] = out[c].astype("Float64")
            yield out
    return jobs.mapInPandas(run, schema)


def best_fits(fits: DataFrame, keys=("series_name",)) -> DataFrame:
    """The chosen fit of each series: lowest AIC (nulls last), then fewer parameters, then label.

    Fits without a forecast are never chosen.
    """
    k = list(keys)
    w = Window.partitionBy(*k).orderBy(F.col("aic").asc_nulls_last(), F.col("n_params"),
                                       F.col("model"))
    return fits.where(F.col("forecast").isNotNull()).withColumn(
        "rank", F.row_number().over(w)).where(F.col("rank") == 1).drop("rank")


def sarima_forecasts(split: DataFrame, keys=("series_name",), orders=DEFAULT_ORDERS,
                     s: int = SEASON, alpha: float = 0.05) -> DataFrame:
    """Every test month of every series with its actual value and the chosen model's forecast.

    Series without any fitted model keep their test months with null forecasts.
    """
    k = list(keys)
    best = best_fits(candidate_fits(split, k, orders, s, alpha), k)
    points = best.select(*k, "n_train", "model", "aic", "bic", "n_obs",
                         F.posexplode("forecast").alias("step", "forecast")).select(
        *k, (F.col("n_train") + F.col("step") + 1).cast("int").alias("position"),
        "model", "aic", "bic", "n_obs", "forecast")
    test = split.where(F.col("split") == "test").select(*k, "period", "position", "value")
    return test.join(points, k + ["position"], "left").select(
        *k, "period", "position", F.col("value").alias("actual"), "forecast",
        (F.col("forecast") - F.col("value")).alias("error"), "model", "aic", "bic",
        "n_obs")
