"""Forecast baselines, warning thresholds, warning levels and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.operators import alerts, forecast as fc
from grainlens.operators.features import SERIES
from grainlens.plans import common
from grainlens.plans.series import KEY, warning_inputs

MODEL_NAMES = ("naive", "arima", "boosted")
HORIZON_LABELS = ("7d", "15d", "30d")


def _stand_in_forecasts(rows: DataFrame) -> DataFrame:
    """Use the realised future prices as stand-in forecasts (``forecast_hd = price_target_hd``)."""
    return rows.withColumns({f"forecast_{h}d": F.col(f"price_target_{h}d") for h in (7, 15, 30)})


def thresholds_from(rows: DataFrame, approx: bool = False) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    return alerts.warning_thresholds_approx(train) if approx else alerts.warning_thresholds(train)


def warning_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact spike-score and volatility thresholds from the training split."""
    return thresholds_from(warning_inputs(spark, folder))


def warning_thresholds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds from approximate percentiles, for very large training sets."""
    return thresholds_from(warning_inputs(spark, folder), approx=True)


def warnings_with_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Classified warnings plus the split, the 7-row-ahead price and the arrivals."""
    rows = _stand_in_forecasts(warning_inputs(spark, folder))
    rows = rows.withColumn("future_price", F.col("price_target_7d"))
    return alerts.classify_warnings(rows, thresholds_from(rows), keep=("split", "future_price", "arrival_mt"))


def classify_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """HIGH RISK, WARNING or NORMAL per market row, with reasons (a written stage)."""
    def build():
        rows = _stand_in_forecasts(warning_inputs(spark, folder))
        return alerts.classify_warnings(rows, thresholds_from(rows))
    return common.stage(spark, folder, "warnings", build)


def warning_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Warning precision and recall against real 7-row-ahead rises on the test split."""
    w = warnings_with_inputs(spark, folder).where(F.col("split") == "test")
    return alerts.warning_metrics(w)


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The current price predicted at each horizon."""
    return fc.naive_forecast(common.market(spark, folder))


def arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA(1,1,0) per series on training prices, steps 1 to 30 with 95% bounds."""
    from grainlens.operators.features import chronological_split
    m = chronological_split(common.market(spark, folder))
    return fc.arima_forecast(m, 30, fit_rows=F.col("split") == "train")


def arima_111_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA(1,1,1) per series on training prices by conditional sum of squares, 30 steps with 95% bounds."""
    from grainlens.operators.features import chronological_split
    m = chronological_split(common.market(spark, folder))
    return fc.arima111_forecast(m, 30, fit_rows=F.col("split") == "train")


def arima_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA fitted on each series' first 70% of rows; later rows share the step-h forecast."""
    return fc.arima_holdout(common.market(spark, folder))


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the baseline forecasts as made on the first day of every month, and how often the 95% bounds held."""
    return fc.backtest(common.market(spark, folder))


def _test_targets(spark: SparkSession, folder: str) -> DataFrame:
    rows = warning_inputs(spark, folder).where(F.col("split") == "test")
    return fc.targets_long(rows.select(*KEY, "split", "price_target_7d", "price_target_15d", "price_target_30d"))


def _model_predictions(spark: SparkSession, folder: str, models=("naive", "arima")) -> DataFrame:
    parts = []
    if "naive" in models:
        parts.append(naive_forecast(spark, folder).withColumn("model", F.lit("naive")))
    if "arima" in models:
        parts.append(arima_holdout(spark, folder).select(*KEY, "forecast_horizon", F.col("forecast").alias("predicted_price")).withColumn("model", F.lit("arima")))
    if "boosted" in models:
        from grainlens.plans import models as boosted_plans
        parts.append(boosted_plans.score_boosted(spark, folder).withColumn("model", F.lit("boosted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _groups(spark: SparkSession, models) -> DataFrame:
    return spark.createDataFrame(
        [(m, h, i * 10 + j) for i, m in enumerate(models) for j, h in enumerate(HORIZON_LABELS)],
        "model string, forecast_horizon string, _o int",
    )


def _compare(spark: SparkSession, folder: str, models) -> DataFrame:
    pairs = _test_targets(spark, folder).join(_model_predictions(spark, folder, models), [*KEY, "forecast_horizon"])
    m = fc.forecast_metrics(pairs, ["model", "forecast_horizon"], "actual", "predicted_price")
    return fc.keep_all_groups(m, _groups(spark, models), ["model", "forecast_horizon"]).orderBy("_o").drop("_o")


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Naive-forecast error metrics per horizon on the test split."""
    return _compare(spark, folder, ("naive",)).drop("model")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of naive, ARIMA and boosted forecasts at each horizon on the test split."""
    return _compare(spark, folder, MODEL_NAMES)


def metric_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """MAE as a horizon x model matrix for the baseline models."""
    m = _compare(spark, folder, ("naive", "arima"))
    p = m.groupBy("forecast_horizon").pivot("model", ["naive", "arima"]).agg(F.first("mae"))
    order = F.when(F.col("forecast_horizon") == "7d", 0).when(F.col("forecast_horizon") == "15d", 1).otherwise(2)
    return p.select("forecast_horizon", F.col("naive").alias("naive_mae"), F.col("arima").alias("arima_mae")).orderBy(order)


def forecast_table(spark: SparkSession, folder: str, models=("naive", "arima")) -> DataFrame:
    """Test rows x horizon x model with location label, actual, prediction and error."""
    t = _test_targets(spark, folder)
    preds = _model_predictions(spark, folder, models)
    j = t.join(preds, [*KEY, "forecast_horizon"], "left")
    return j.select(
        F.col("date").alias("forecast_date"),
        F.concat_ws("|", *SERIES).alias("location"),
        "forecast_horizon", "model",
        F.col("actual").alias("actual_price"),
        "predicted_price",
        (F.col("predicted_price") - F.col("actual")).alias("error"),
    )


def report_series(spark: SparkSession, folder: str, model: str = "arima", horizon: str = "7d") -> DataFrame:
    """Chart data for one model and horizon: actual, predicted and error by date, nulls dropped."""
    t = forecast_table(spark, folder, (model,))
    return t.where(
        (F.col("model") == model) & (F.col("forecast_horizon") == horizon)
        & F.col("actual_price").isNotNull() & F.col("predicted_price").isNotNull()
    ).select("forecast_date", "location", "actual_price", "predicted_price", "error").orderBy("forecast_date", "location")
