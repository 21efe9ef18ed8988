"""Seasonal ARIMA forecasts of the catalog series and of every border post, and
scoring of fitted models against the actual monthly visitors of their post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.operators import panel as P
from monthline.operators.evaluate import error_diagnosis, forecast_errors, model_wins, rank_models
from monthline.operators.lookup import stored
from monthline.operators.sarima import sarima_forecasts
from monthline.operators.series import dimension_series, monthly_sums, visitor_rows
from monthline.operators.smoothing import backtest, forecast_next
from monthline.plans.inputs import Facts, load_catalog, load_facts
from monthline.sources.tables import read_table


def forecast_points(spark: SparkSession, folder: str, facts: Facts) -> DataFrame:
    """Every fit's forecasts of calendar months beside the actual visitors of its post.

    Identical forecast rows count once, and a month without visitors is 0. A fit without such
    forecasts has one row, with `present` false. Actual sums are built only for posts that have fits.
    """
    fits = read_table(spark, folder, "model_fits").select(
        "fit_id", "frontera", "model", "aic", "bic")
    forecasts = read_table(spark, folder, "model_forecasts").distinct().where(
        F.col("period").between(F.lit(facts.lo), F.lit(facts.hi)))
    actual = fitted_post_months(facts, fits).withColumnRenamed("value", "actual")
    return (
        fits.join(forecasts, "fit_id", "left")
        .join(actual, ["frontera", "period"], "left")
        .select("fit_id", "frontera", "model", "aic", "bic", "period", "predicted",
                F.coalesce(F.col("actual"), F.lit(0.0)).alias("actual"),
                F.col("period").isNotNull().alias("present"))
    )


def fitted_post_months(facts: Facts, fits: DataFrame) -> DataFrame:
    """Monthly visitors (frontera, period, value) of the posts that have fits."""
    rows = visitor_rows(facts.rows).where(F.col("fecha").isNotNull()).join(
        fits.select("frontera").distinct(), "frontera", "left_semi")
    return monthly_sums(rows, ["frontera"])


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fit: points scored, MAE, RMSE, MAPE and its rank within its post."""
    points = forecast_points(spark, folder, load_facts(spark, folder))
    scores = forecast_errors(points, ["fit_id", "frontera", "model", "aic", "bic"],
                             present="present")
    ranked = rank_models(scores, ["frontera"], ("rmse",), ("model", "fit_id"))
    return ranked.select("fit_id", "frontera", "model", "aic", "bic", "n_points", "mae",
                         "rmse", "mape", "rank")


def forecast_error_diagnosis(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Bias and leftover autocorrelation of every fit's forecast errors."""
    points = forecast_points(spark, folder, load_facts(spark, folder))
    return error_diagnosis(points, ["fit_id", "frontera", "model"], alpha)


def publish_post_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Each modelled post's coming months, as its best-ranked fit that has any predicts them.

    Beside each month stand the post's visitors of a year before. A post without a usable
    fit keeps one row with nulls, so that its absence is seen.
    """
    facts = load_facts(spark, folder)
    fits = read_table(spark, folder, "model_fits")
    coming = stored(read_table(spark, folder, "model_forecasts").where(
        (F.col("period") > F.lit(facts.hi)) & F.col("predicted").isNotNull()).distinct())
    chosen = (score_forecasts(spark, folder).join(coming.select("fit_id").distinct(), "fit_id", "left_semi")
              .groupBy("frontera").agg(F.min_by(F.struct("fit_id", "model", "rmse"), "rank").alias("best"))
              .select("frontera", "best.*"))
    before = fitted_post_months(facts, fits).select(
        "frontera", F.add_months("period", 12).alias("period"), F.col("value").alias("year_before"))
    known = F.add_months("period", -12).between(F.lit(facts.lo), F.lit(facts.hi))
    return (fits.select("frontera").distinct().join(chosen.join(coming, "fit_id"), "frontera", "left")
            .join(before, ["frontera", "period"], "left")
            .select("frontera", "period", "fit_id", "model", "rmse", "predicted",
                    F.when(known, F.coalesce("year_before", F.lit(0.0))).alias("year_before")))


def rolling_origin_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal forecasts of every border post from each December on, beside last year's values.

    One train/test split falls inside the pandemic; many origins show how a model does in
    ordinary years too.
    """
    facts = load_facts(spark, folder)
    return backtest(dimension_series(facts.rows, "frontera", facts.lo, facts.hi), "frontera")


def coherent_visitor_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The coming twelve months' visitors by border post, mode of entry and in total.

    Posts are forecast one by one and summed, so every mode and the country are exactly the sum
    of their parts.
    """
    facts = load_facts(spark, folder)
    posts = forecast_next(dimension_series(facts.rows, ["via", "frontera"], facts.lo, facts.hi), ["via", "frontera"])
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(name).alias("level"), via.alias("via"), post.alias("frontera")) for name, via, post in (
        ("total", none, none), ("via", F.col("via"), none), ("post", F.col("via"), F.col("frontera")))])
    return (posts.select(F.explode(levels).alias("part"), "period", "predicted", "year_before")
            .groupBy("part.level", "part.via", "part.frontera", "period")
            .agg(F.sum("predicted").alias("predicted"), F.sum("year_before").alias("year_before")))


def best_model_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per model label: fits, posts won on RMSE, and mean errors."""
    return model_wins(score_forecasts(spark, folder))


def arima_forecast(spark: SparkSession, folder: str, ratio: float = 0.7) -> DataFrame:
    """Seasonal ARIMA forecasts of the test months of every catalog series.

    Each series' first `ratio` of months is the train part (as temporal_split);
    a grid of SARIMA orders is fitted to it and the lowest-AIC fit forecasts the
    remaining months, reported beside the actual values.
    """
    split = P.temporal_split(load_catalog(spark, folder), "series_name", ratio)
    return sarima_forecasts(split, ("series_name",))


def post_arima_scores(spark: SparkSession, folder: str, ratio: float = 0.7) -> DataFrame:
    """Seasonal ARIMA fitted to the train part of every border post's visitor series,
    scored on its test months.

    The many-series form of arima_forecast: one row per post with the chosen order,
    its AIC and BIC, and the MAE, RMSE and MAPE of its forecasts against the post's
    actual visitors, on the same scale as score_forecasts. A post no order could be
    fitted to keeps its row, with null model and errors.
    """
    facts = load_facts(spark, folder)
    panel = dimension_series(facts.rows, "frontera", facts.lo, facts.hi)
    split = P.temporal_split(panel, "frontera", ratio)
    points = sarima_forecasts(split, ("frontera",))
    scores = forecast_errors(points, ["frontera", "model", "aic", "bic", "n_obs"],
                             predicted="forecast")
    return scores.select("frontera", "model", "aic", "bic", "n_obs", "n_points", "mae",
                         "rmse", "mape")
