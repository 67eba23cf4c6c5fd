"""Market and state panels, and the government-feed joins of the feature table.

Dimension-sized sides (support prices per year, procurement per year and
state, stock per month, coordinates per district) are broadcast after a size
check; the fact-to-fact weather join is left to the planner and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from grainlens.functions.sizing import broadcast_if_small
from grainlens.functions.text import fold_key

NATIONAL_CENTRE = (22.5937, 78.9629)
PANEL_WEATHER = [
    "rainfall_mm", "rainfall_deviation_percent", "temperature_mean_c", "temperature_max_c", "temperature_min_c",
    "soil_moisture", "evapotranspiration",
]


def resolve_coordinates(locations: DataFrame, location_cache: DataFrame, state_profile: DataFrame) -> DataFrame:
    """Coordinates per (state, district): latest cached district fix, else state centre, else national centre."""
    cache = location_cache.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        fold_key(F.col("state")).alias("_sk"), fold_key(F.col("district")).alias("_dk"),
        "cached_at", "latitude", "longitude",
    )
    latest = cache.groupBy("_sk", "_dk").agg(
        F.max(F.struct("cached_at", "latitude", "longitude")).alias("_c")  # a row without a time counts as the earliest
    )
    centres = state_profile.where(F.col("centre_latitude").isNotNull() & F.col("centre_longitude").isNotNull()).select(
        F.col("state").alias("_cs"), "centre_latitude", "centre_longitude"
    )
    loc = locations.select("state", "district").distinct()
    j = loc.withColumns({"_sk": fold_key(F.col("state")), "_dk": fold_key(F.col("district"))})
    j = j.join(broadcast_if_small(latest), ["_sk", "_dk"], "left")
    j = j.join(broadcast_if_small(centres), j["state"] == centres["_cs"], "left")
    has_d = F.col("_c").isNotNull()
    has_s = F.col("centre_latitude").isNotNull()
    return j.select(
        "state", "district",
        F.when(has_d, F.col("_c.latitude")).when(has_s, F.col("centre_latitude")).otherwise(F.lit(NATIONAL_CENTRE[0])).alias("latitude"),
        F.when(has_d, F.col("_c.longitude")).when(has_s, F.col("centre_longitude")).otherwise(F.lit(NATIONAL_CENTRE[1])).alias("longitude"),
        F.when(has_d, "district").when(has_s, "state").otherwise("national").alias("level"),
    )


def market_panel(market: DataFrame, weather: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left join of market rows to weather on (date, state, district ignoring case and padding).

    Coordinates come from the weather row, else from ``coordinates``. Weather is
    unique per join key, so the join never adds rows. An empty market table is an error.
    """
    if market.isEmpty():
        raise ValueError("the market table is empty: there is nothing to build a panel from")
    w = weather.select(
        "date", "state", fold_key(F.col("district")).alias("_dk"),
        F.col("latitude").alias("_wlat"), F.col("longitude").alias("_wlon"), *PANEL_WEATHER,
    )
    m = market.withColumn("_dk", fold_key(F.col("district")))
    j = m.join(w, ["date", "state", "_dk"], "left")
    coords = coordinates.select("state", "district", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"))
    j = j.join(broadcast_if_small(coords), ["state", "district"], "left")
    from_weather = F.col("_wlat").isNotNull() & F.col("_wlon").isNotNull()
    return j.withColumns({
        "latitude": F.when(from_weather, F.col("_wlat")).otherwise(F.col("_clat")),
        "longitude": F.when(from_weather, F.col("_wlon")).otherwise(F.col("_clon")),
    }).drop("_dk", "_wlat", "_wlon", "_clat", "_clon")


def state_daily(market: DataFrame) -> DataFrame:
    """Per (date, state): unweighted mean price, total arrivals (0 when all null) and row count."""
    return market.groupBy("date", "state").agg(
        F.avg("price_rs_per_qtl").alias("price_rs_per_qtl"),
        F.coalesce(F.sum("arrival_mt"), F.lit(0.0)).alias("arrival_mt"),
        F.count(F.lit(1)).alias("market_count"),
    )


STATE_WEATHER = ["rainfall_mm", "rainfall_deviation_percent", "temperature_mean_c", "soil_moisture", "evapotranspiration"]


def state_weather(weather: DataFrame) -> DataFrame:
    """Per (date, state): mean weather measures over districts, nulls skipped."""
    return weather.groupBy("date", "state").agg(*[F.avg(c).alias(c) for c in STATE_WEATHER])


def state_panel(daily: DataFrame, wx: DataFrame) -> DataFrame:
    """State prices joined to state weather, with fixed district and market labels."""
    j = daily.join(wx, ["date", "state"], "left")
    return j.select(
        "date", "state", F.lit("State-Average").alias("district"), F.lit("State-Aggregate").alias("market"),
        "price_rs_per_qtl", "arrival_mt", *STATE_WEATHER,
    )


def join_support_price(rows: DataFrame, msp: DataFrame, grade: str = "Common") -> DataFrame:
    """``msp`` of the Common grade for the row's marketing year (maximum over revisions)."""
    per_year = msp.where(F.lower(F.col("paddy_type")) == grade.lower()).groupBy("marketing_year").agg(
        F.max("msp_rs_per_qtl").alias("msp")
    )
    return rows.join(broadcast_if_small(per_year), "marketing_year", "left")


def join_procurement(rows: DataFrame, procurement: DataFrame) -> DataFrame:
    """``procurement_quantity``: the state's paddy procurement in the row's marketing year (maximum over revisions)."""
    per_key = procurement.groupBy("marketing_year", "state").agg(F.max("paddy_procured_mt").alias("procurement_quantity"))
    return rows.join(broadcast_if_small(per_key), ["marketing_year", "state"], "left")


def join_monthly_stock(rows: DataFrame, stock: DataFrame, stock_type: str = "Central Pool Rice") -> DataFrame:
    """Central stock from the row dated exactly the first of the row's month; no nearest-date fallback."""
    firsts = stock.where(
        (F.col("stock_type") == stock_type) & (F.col("date") == F.trunc(F.col("date"), "month"))
    ).groupBy(F.col("date").alias("_month")).agg(
        F.max_by(F.struct(F.col("rice_stock_mt").alias("government_stock"), "stock_vs_buffer_percent"), F.col("rice_stock_mt")).alias("_s")
    ).select("_month", "_s.government_stock", "_s.stock_vs_buffer_percent")
    keyed = rows.withColumn("_month", F.trunc(F.col("date"), "month"))
    return keyed.join(broadcast_if_small(firsts), "_month", "left").drop("_month")


def fill_down(df: DataFrame, cols, partition: str, order: str) -> DataFrame:
    """Carry the last non-null value of each column down, per partition in order."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
