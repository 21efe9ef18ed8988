from monthline.operators.evaluate import forecast_errors, model_wins, rank_models


def test_errors_example(spark):
    pts = spark.createDataFrame([("m", 100.0, 110.0), ("m", 200.0, 180.0), ("m", 400.0, 400.0)],
                                "model string, actual double, predicted double")
    r = forecast_errors(pts, ["model"]).collect()[0]
    assert abs(r.mae - 10) < 1e-12 and abs(r.rmse - 12.909944) < 1e-6 and abs(r.mape - 6.666667) < 1e-6


def test_zero_actual_and_missing_prediction(spark):
    pts = spark.createDataFrame([("a", 0.0, 1.0), ("a", 10.0, 9.0), ("b", 1.0, None), ("b", 2.0, 2.0)],
                                "model string, actual double, predicted double")
    got = {r.model: r for r in forecast_errors(pts, ["model"]).collect()}
    assert (got["a"].mae, got["a"].rmse, got["a"].mape) == (1.0, 1.0, None)
    assert (got["b"].mae, got["b"].rmse, got["b"].mape) == (None, None, None)


def test_no_points(spark):
    pts = spark.createDataFrame([("a", None, None, False)],
                                "model string, actual double, predicted double, present boolean")
    r = forecast_errors(pts, ["model"], present="present").collect()[0]
    assert (r.n_points, r.mae, r.rmse, r.mape) == (0, None, None, None)


def test_ranking_nulls_last(spark):
    scores = spark.createDataFrame([("p", "a", 1, 3.0, 1.0), ("p", "b", 2, None, None), ("p", "c", 3, 1.0, 2.0)],
                                   "frontera string, model string, fit_id long, rmse double, mae double")
    ranked = rank_models(scores, ["frontera"]).orderBy("rank").collect()
    assert [r.model for r in ranked] == ["c", "a", "b"]
    wins = {r.model: r for r in model_wins(ranked and rank_models(scores, ["frontera"])).collect()}
    assert wins["c"].n_best == 1 and wins["b"].n_scored == 0 and wins["b"].mean_rmse is None
