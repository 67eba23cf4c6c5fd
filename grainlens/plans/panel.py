"""Market and state panels, government joins and the 61-column feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainlens.operators import features as feat, panel as pn
from grainlens.plans import common
from grainlens.plans.ingest import clean_msp, clean_procurement, clean_stock, resolve_coordinates
from grainlens.plans.series import KEY
from grainlens.sources.tables import MARKET_COLUMNS

PANEL_COLUMNS = [
    "date", "state", "district", "market", "price_rs_per_qtl", "arrival_mt", "latitude", "longitude",
    "rainfall_mm", "rainfall_deviation_percent", "temperature_mean_c", "soil_moisture", "evapotranspiration",
]


def panel_full(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows with every weather measure and coordinates."""
    return pn.market_panel(common.market(spark, folder), common.weather(spark, folder), resolve_coordinates(spark, folder))


def market_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows joined to district coordinates and daily weather."""
    return panel_full(spark, folder).select(*PANEL_COLUMNS)


def state_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean market price and total arrivals per date and state."""
    return pn.state_daily(common.market(spark, folder))


def state_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily weather per date and state."""
    return pn.state_weather(common.weather(spark, folder))


def state_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily state prices joined to state weather."""
    return pn.state_panel(state_daily(spark, folder), state_weather(spark, folder))


def _with_year(spark: SparkSession, folder: str) -> DataFrame:
    return feat.marketing_year(common.market(spark, folder))


def join_support_price(spark: SparkSession, folder: str) -> DataFrame:
    """Common-grade support price of each row's marketing year."""
    out = pn.join_support_price(_with_year(spark, folder), clean_msp(spark, folder))
    return out.select(*KEY, "marketing_year", "msp")


def join_procurement(spark: SparkSession, folder: str) -> DataFrame:
    """The state's paddy procurement for the row's marketing year."""
    out = pn.join_procurement(_with_year(spark, folder), clean_procurement(spark, folder))
    return out.select(*KEY, "procurement_quantity")


def join_monthly_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Central rice stock from the row dated the first of the row's month."""
    out = pn.join_monthly_stock(common.market(spark, folder), clean_stock(spark, folder))
    return out.select(*KEY, "government_stock", "stock_vs_buffer_percent")


def _district_weather(spark: SparkSession, folder: str) -> DataFrame:
    return feat.district_day_weather(panel_full(spark, folder))


def rainfall_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rain over the previous 7, 30 and 90 district-days."""
    return _district_weather(spark, folder).select(*KEY, "rainfall_7d", "rainfall_30d", "rainfall_90d")


def weather_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means of temperature, soil moisture and evapotranspiration over the previous 7 and 30 district-days."""
    return _district_weather(spark, folder).select(
        *KEY, "temperature_mean_7d", "temperature_mean_30d", "soil_moisture_7d", "soil_moisture_30d",
        "evapotranspiration_7d", "evapotranspiration_30d",
    )


def rainfall_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rainfall deviation over the previous 30 district-days."""
    return _district_weather(spark, folder).select(*KEY, "rainfall_deviation_30d")


def production_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year production, area and yield changes per state and season (rice)."""
    from grainlens.plans.ingest import clean_production_workbook
    return feat.production_yoy(clean_production_workbook(spark, folder))


FEATURE_COLUMNS = (
    [c for c, _ in MARKET_COLUMNS]
    + ["latitude", "longitude", *pn.PANEL_WEATHER]
    + ["price_lag_1", "price_lag_7", "price_lag_14", "price_lag_30",
       "price_rolling_mean_7", "price_rolling_mean_14", "price_rolling_mean_30",
       "price_rolling_std_7", "price_rolling_std_30", "price_rolling_cv_7", "price_rolling_cv_30",
       "arrival_lag_1", "arrival_lag_7", "arrival_rolling_mean_7", "arrival_change_7d", "arrival_change_30d"]
    + feat.WEATHER_FEATURES
    + ["year", "month", "marketing_year", "msp", "procurement_quantity", "government_stock",
       "stock_vs_buffer_percent", "quarter", "season", "harvest_period"]
)


def with_windows(panel: DataFrame) -> DataFrame:
    """Panel rows with their weather, price and arrival windows.

    The weather of district-days is joined first, while rows are narrow. Everything
    by series comes after it, so that targets added later need no other shuffle.
    """
    df = feat.district_day_weather(panel)
    df = feat.price_lags(df)
    df = feat.price_rolling(df)
    return feat.arrival_history(df)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 61-column modelling table: market panel, series windows, weather windows,
    government joins and calendar features, one row per market row.
    """
    df = with_windows(panel_full(spark, folder))
    df = feat.marketing_year(df)
    df = pn.join_support_price(df, clean_msp(spark, folder))
    df = pn.join_procurement(df, clean_procurement(spark, folder))
    df = pn.join_monthly_stock(df, clean_stock(spark, folder))
    df = feat.season_features(df)
    return df.select(*FEATURE_COLUMNS)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Whole dataset build (clean, merge, features); returns the feature table."""
    return feature_table(spark, folder)


def run_build_feature_table(spark: SparkSession, folder: str, output: str) -> int:
    """Write the feature table partitioned by year so later reads prune by date."""
    feature_table(spark, folder).write.mode("overwrite").partitionBy("year").parquet(output)
    return spark.read.parquet(output).count()


