"""Calendar and window features of market series.

A series is the rows sharing (state, district, market), ordered by date.
Offsets count rows, not days, and gaps are not filled. Every frame ends before
the current row unless stated, so a feature never sees the future. After the
market dedup each series holds at most one row per date, so a series window
partition is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SERIES = ["state", "district", "market"]
PRICE = "price_rs_per_qtl"
HORIZONS = (7, 15, 30)


def series_window(keys=SERIES, order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def _past(w, n: int):
    return w.rowsBetween(-n, -1)


# ---------------------------------------------------------------- price features

def price_lags(df: DataFrame, lags=(1, 7, 14, 30), price: str = PRICE, keys=SERIES) -> DataFrame:
    """``price_lag_k``: the price k rows earlier in the series."""
    w = series_window(keys)
    return df.withColumns({f"price_lag_{k}": F.lag(price, k).over(w) for k in lags})


def rolling_mean_expr(col: str, n: int, keys=SERIES) -> Column:
    return F.avg(col).over(_past(series_window(keys), n))


def rolling_std_expr(col: str, n: int, keys=SERIES) -> Column:
    return F.stddev_samp(col).over(_past(series_window(keys), n))


def price_rolling(df: DataFrame, price: str = PRICE, keys=SERIES, means=(7, 14, 30), stds=(7, 30)) -> DataFrame:
    """Rolling mean, sample std and coefficient of variation of the previous n prices."""
    out = df.withColumns({f"price_rolling_mean_{n}": rolling_mean_expr(price, n, keys) for n in means})
    out = out.withColumns({f"price_rolling_std_{n}": rolling_std_expr(price, n, keys) for n in stds})
    return out.withColumns({
        f"price_rolling_cv_{n}": F.coalesce(
            F.try_divide(F.col(f"price_rolling_std_{n}"), F.col(f"price_rolling_mean_{n}")), F.lit(0.0)
        )
        for n in stds if n in means
    })


def _ratio_change(new: Column, base: Column) -> Column:
    """(new - base) / base; a null operand or a zero base gives 0."""
    return F.coalesce(F.try_divide(new - base, F.when(base != 0, base)), F.lit(0.0))


def arrival_history(df: DataFrame, arrival: str = "arrival_mt", keys=SERIES) -> DataFrame:
    """Arrival lags 1 and 7, mean of the previous 7, and fractional 7/30-row changes lagged by one row."""
    w = series_window(keys)
    return df.withColumns({
        "arrival_lag_1": F.lag(arrival, 1).over(w),
        "arrival_lag_7": F.lag(arrival, 7).over(w),
        "arrival_rolling_mean_7": F.avg(arrival).over(_past(w, 7)),
        "arrival_change_7d": _ratio_change(F.lag(arrival, 1).over(w), F.lag(arrival, 8).over(w)),
        "arrival_change_30d": _ratio_change(F.lag(arrival, 1).over(w), F.lag(arrival, 31).over(w)),
    })


def forecast_targets(df: DataFrame, horizons=HORIZONS, price: str = PRICE, keys=SERIES) -> DataFrame:
    """``price_target_hd``: the price h rows later (the forecasting label)."""
    w = series_window(keys)
    return df.withColumns({f"price_target_{h}d": F.lead(price, h).over(w) for h in horizons})


def return_volatility(df: DataFrame, price: str = PRICE, keys=SERIES, window: int = 30) -> DataFrame:
    """Daily return, and the sample std and count of the last ``window`` returns including this row."""
    w = series_window(keys)
    prev = F.lag(price, 1).over(w)
    ret = F.try_divide(F.col(price), F.when(prev != 0, prev)) - 1
    out = df.withColumn("daily_return", ret)
    frame = w.rowsBetween(-(window - 1), 0)
    out = out.withColumns({
        "rolling_volatility": F.stddev_samp("daily_return").over(frame),
        "return_count": F.count("daily_return").over(frame).cast("int"),
    })
    return out.withColumn("volatility_score", F.coalesce(F.col("rolling_volatility"), F.lit(0.0)))


def spike_score(df: DataFrame, price: str = PRICE, keys=SERIES, n: int = 30) -> DataFrame:
    """z of the price against the previous n prices; ``spike_score`` is z with null as 0.

    Reuses ``price_rolling_mean_n``/``price_rolling_std_n`` when already present.
    """
    mean_c, std_c = f"price_rolling_mean_{n}", f"price_rolling_std_{n}"
    out = df
    if mean_c not in df.columns:
        out = out.withColumn(mean_c, rolling_mean_expr(price, n, keys))
    if std_c not in df.columns:
        out = out.withColumn(std_c, rolling_std_expr(price, n, keys))
    std = F.col(std_c)
    z = F.try_divide(F.col(price) - F.col(mean_c), F.when(std != 0, std))
    return out.withColumn("z_raw", z).withColumn("spike_score", F.coalesce(F.col("z_raw"), F.lit(0.0)))


# ---------------------------------------------------------------- calendar

def marketing_year(df: DataFrame, date: str = "date") -> DataFrame:
    """Marketing year label (starts 1 October, e.g. ``2024-25``), calendar year and month."""
    y = F.year(F.add_months(F.col(date), -9))
    return df.withColumns({
        "marketing_year": F.format_string("%d-%02d", y, (y + 1) % 100),
        "year": F.year(date),
        "month": F.month(date),
    })


def season_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Quarter; Kharif (Jun-Nov), Rabi (Dec-Apr) or Summer (May); harvest flag for months 10-12, 1, 4, 5."""
    m = F.month(date)
    season = F.when(m.between(6, 11), "Kharif").when(m == 5, "Summer").otherwise("Rabi")
    return df.withColumns({
        "quarter": F.quarter(date),
        "season": season,
        "harvest_period": F.when(m.isin(10, 11, 12, 1, 4, 5), 1).otherwise(0),
    })


DEFAULT_SPLITS = {
    "train": ("2024-01-01", "2024-12-31"),
    "validation": ("2025-01-01", "2025-12-31"),
    "test": ("2026-01-01", "2026-12-31"),
}


def chronological_split(df: DataFrame, bounds: dict | None = None, date: str = "date") -> DataFrame:
    """``split`` from inclusive date bounds; rows outside every bound get null."""
    bounds = bounds or DEFAULT_SPLITS
    expr = None
    for name, (start, end) in bounds.items():
        cond = F.col(date).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr)


def split_summary(df: DataFrame, bounds: dict | None = None, date: str = "date") -> DataFrame:
    """Rows and configured bounds per split, plus a total row with the dates present."""
    bounds = bounds or DEFAULT_SPLITS
    spark = df.sparkSession
    conf = spark.createDataFrame(
        [(k, i, s, e) for i, (k, (s, e)) in enumerate(bounds.items())], "split string, ord int, s string, e string"
    )
    counts = df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    per_split = conf.join(counts, "split", "left").select(
        "split", "ord", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("s").cast("date").alias("start_date"), F.col("e").cast("date").alias("end_date"),
    )
    total = df.agg(
        F.count(F.lit(1)).alias("rows"), F.min(date).alias("start_date"), F.max(date).alias("end_date")
    ).select(F.lit("total").alias("split"), F.lit(len(bounds)).alias("ord"), "rows", "start_date", "end_date")
    return per_split.unionByName(total).orderBy("ord").drop("ord")


# ---------------------------------------------------------------- weather windows

DISTRICT_KEYS = ["state", "district"]


def district_day_weather(panel: DataFrame) -> DataFrame:
    """Rain, temperature, soil and evapotranspiration windows over distinct district-days.

    A district-day counts once however many markets the district has, so days
    are not double counted and one market's same-day weather cannot leak in.
    Values are joined back to every panel row of that district-day.
    """
    measures = ["rainfall_mm", "rainfall_deviation_percent", "temperature_mean_c", "soil_moisture", "evapotranspiration"]
    days = panel.groupBy("state", "district", "date").agg(*[F.max(m).alias(m) for m in measures])
    w = series_window(DISTRICT_KEYS)
    feats = {f"rainfall_{n}d": F.sum("rainfall_mm").over(_past(w, n)) for n in (7, 30, 90)}
    for src, name in (("temperature_mean_c", "temperature_mean"), ("soil_moisture", "soil_moisture"), ("evapotranspiration", "evapotranspiration")):
        for n in (7, 30):
            feats[f"{name}_{n}d"] = F.avg(src).over(_past(w, n))
    feats["rainfall_deviation_30d"] = F.coalesce(F.avg("rainfall_deviation_percent").over(_past(w, 30)), F.lit(0.0))
    windowed = days.select("state", "district", "date", *[v.alias(k) for k, v in feats.items()])
    return panel.join(windowed, ["state", "district", "date"], "left")


WEATHER_FEATURES = [
    "rainfall_7d", "rainfall_30d", "rainfall_90d", "temperature_mean_7d", "temperature_mean_30d",
    "soil_moisture_7d", "soil_moisture_30d", "evapotranspiration_7d", "evapotranspiration_30d",
    "rainfall_deviation_30d",
]


# ---------------------------------------------------------------- production

def production_yoy(production: DataFrame, crop: str = "Rice") -> DataFrame:
    """Year-on-year production, area and yield per (state, season) of one crop.

    Rows sharing a key are ordered by production, then area, so the order is total.
    """
    df = production.where(F.lower(F.col("crop")) == crop.lower())
    w = Window.partitionBy("state", "season").orderBy("financial_year", "production_mt", "area_ha", "yield_kg_ha")
    cols = {}
    for name, src in (("production", "production_mt"), ("area", "area_ha"), ("yield", "yield_kg_ha")):
        lag = F.lag(src, 1).over(w)
        cols[f"{name}_lag_1yr"] = lag
        cols[f"{name}_yoy_change"] = _ratio_change(F.col(src), lag)
    return df.select("state", "season", "financial_year", *[v.alias(k) for k, v in cols.items()])
