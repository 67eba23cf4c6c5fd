"""Queries over the market series: lags, rolling statistics, targets, calendar and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.operators import features as feat
from grainlens.plans import common

KEY = ["date", "state", "district", "market"]


def _market(spark: SparkSession, folder: str) -> DataFrame:
    return common.market(spark, folder)


def price_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Price 1, 7, 14 and 30 rows earlier in each market series."""
    out = feat.price_lags(_market(spark, folder))
    return out.select(*KEY, "price_lag_1", "price_lag_7", "price_lag_14", "price_lag_30")


def price_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the previous 7, 14 and 30 prices, excluding the current row."""
    out = feat.price_rolling(_market(spark, folder), stds=())
    return out.select(*KEY, "price_rolling_mean_7", "price_rolling_mean_14", "price_rolling_mean_30")


def price_rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of the previous 7 and 30 prices."""
    out = feat.price_rolling(_market(spark, folder), means=())
    return out.select(*KEY, "price_rolling_std_7", "price_rolling_std_30")


def price_rolling_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of variation of the previous 7 and 30 prices (0 when undefined)."""
    out = feat.price_rolling(_market(spark, folder), means=(7, 30))
    return out.select(*KEY, "price_rolling_cv_7", "price_rolling_cv_30")


def arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals 1 and 7 rows earlier and the mean of the previous 7."""
    out = feat.arrival_history(_market(spark, folder))
    return out.select(*KEY, "arrival_lag_1", "arrival_lag_7", "arrival_rolling_mean_7")


def arrival_change(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional change of arrivals over 7 and 30 rows, lagged by one row."""
    out = feat.arrival_history(_market(spark, folder))
    return out.select(*KEY, "arrival_change_7d", "arrival_change_30d")


def forecast_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Price 7, 15 and 30 rows ahead, the forecasting labels."""
    out = feat.forecast_targets(_market(spark, folder))
    return out.select(*KEY, "price_target_7d", "price_target_15d", "price_target_30d")


def return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return and the volatility of the last 30 returns including the current row."""
    out = feat.return_volatility(_market(spark, folder))
    return out.select(*KEY, "daily_return", "rolling_volatility", "return_count", "volatility_score")


def spike_score(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score of the price against the previous 30 prices."""
    out = feat.spike_score(_market(spark, folder))
    return out.select(*KEY, "z_raw", "spike_score")


def marketing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing year (from 1 October), calendar year and month of each market row."""
    return feat.marketing_year(_market(spark, folder)).select(*KEY, "marketing_year", "year", "month")


def season_features(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter, crop season and harvest-period flag of each market row."""
    return feat.season_features(_market(spark, folder)).select(*KEY, "quarter", "season", "harvest_period")


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train (2024), validation (2025) or test (2026) per market row."""
    return feat.chronological_split(_market(spark, folder)).select(*KEY, "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and bounds per split plus the total."""
    return feat.split_summary(feat.chronological_split(_market(spark, folder)))


def warning_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows with split, targets, rolling statistics, returns and spike score.

    All window columns share one series window, so Spark plans a single
    exchange and sort for them. A written stage: thresholds, warnings and their
    evaluation read the same columns.
    """
    def build():
        m = feat.chronological_split(_market(spark, folder))
        m = feat.forecast_targets(m)
        m = feat.price_rolling(m, means=(30,), stds=(30,))
        m = feat.return_volatility(m)
        return feat.spike_score(m)
    return common.stage(spark, folder, "warning_inputs", build)
