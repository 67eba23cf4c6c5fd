import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from grainlens.operators import features as feat

SCHEMA = "date date, state string, district string, market string, price_rs_per_qtl double, arrival_mt double"


def _series(spark, prices, arrivals=None, start="2024-01-01", place=("Punjab", "Ludhiana", "Ludhiana Mandi")):
    d0 = dt.date.fromisoformat(start)
    arrivals = arrivals if arrivals is not None else [100.0] * len(prices)
    rows = [(d0 + dt.timedelta(days=i), *place, p, a) for i, (p, a) in enumerate(zip(prices, arrivals))]
    return spark.createDataFrame(rows, SCHEMA)


def _all_features(df):
    out = feat.price_lags(df)
    out = feat.price_rolling(out)
    out = feat.arrival_history(out)
    out = feat.return_volatility(out)
    return feat.spike_score(out)


def _rows(df):
    return {r["date"]: r.asDict() for r in df.collect()}


def test_price_ramp_lags_and_means(spark):
    df = _series(spark, [3000.0 + 10 * i for i in range(20)])
    rows = sorted(feat.price_rolling(feat.price_lags(df)).collect(), key=lambda r: r["date"])
    assert rows[1]["price_lag_1"] == 3000.0
    assert rows[7]["price_lag_7"] == 3000.0
    assert rows[7]["price_rolling_mean_7"] == 3030.0
    assert rows[0]["price_rolling_mean_7"] is None


def test_flat_arrivals(spark):
    rows = sorted(feat.arrival_history(_series(spark, [3000.0] * 15)).collect(), key=lambda r: r["date"])
    assert rows[5]["arrival_lag_1"] == 100.0
    assert rows[7]["arrival_rolling_mean_7"] == 100.0
    assert rows[10]["arrival_change_7d"] == 0.0


def test_targets_of_ramp(spark):
    rows = sorted(feat.forecast_targets(_series(spark, [3000.0 + 10 * i for i in range(46)])).collect(), key=lambda r: r["date"])
    assert (rows[0]["price_target_7d"], rows[0]["price_target_15d"], rows[0]["price_target_30d"]) == (3070.0, 3150.0, 3300.0)
    assert rows[-1]["price_target_7d"] is None


def test_future_changes_never_move_past_features(spark):
    base = [3000.0 + 10 * i for i in range(20)]
    changed = list(base)
    changed[11] = 99999.0
    arr = [100.0] * 20
    arr2 = list(arr)
    arr2[11] = 55555.0
    a = _rows(_all_features(_series(spark, base, arr, "2025-06-01")))
    b = _rows(_all_features(_series(spark, changed, arr2, "2025-06-01")))
    t = dt.date(2025, 6, 11)
    assert a[t] == b[t]


def test_several_series_with_gaps_nulls_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for place in (("A", "D1", "M1"), ("A", "D1", "M2"), ("B", "D2", "M1")):
        days = sorted(rng.choice(120, size=60, replace=False))
        for d in days:
            p = None if rng.random() < 0.15 else float(rng.integers(2000, 4000))
            rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=int(d)), *place, p, float(rng.integers(0, 50))))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = feat.price_rolling(feat.price_lags(df)).toPandas()
    pdf = pd.DataFrame(rows, columns=["date", "state", "district", "market", "price_rs_per_qtl", "arrival_mt"])
    pdf = pdf.sort_values(["state", "district", "market", "date"])
    g = pdf.groupby(["state", "district", "market"])["price_rs_per_qtl"]
    pdf["lag7"] = g.shift(7)
    pdf["mean7"] = g.transform(lambda s: s.shift(1).rolling(7, min_periods=1).mean())
    pdf["std30"] = g.transform(lambda s: s.shift(1).rolling(30, min_periods=2).std())
    m = got.merge(pdf, on=["date", "state", "district", "market"])
    assert len(m) == len(rows)
    for ours, theirs in (("price_lag_7", "lag7"), ("price_rolling_mean_7", "mean7"), ("price_rolling_std_30", "std30")):
        np.testing.assert_allclose(m[ours].astype(float).to_numpy(), m[theirs].astype(float).to_numpy(), rtol=1e-9, equal_nan=True)


def test_returns_skip_zero_base_and_count(spark):
    rows = sorted(feat.return_volatility(_series(spark, [100.0, 0.0, 50.0, 55.0, None, 60.0])).collect(), key=lambda r: r["date"])
    assert rows[1]["daily_return"] == -1.0
    assert rows[2]["daily_return"] is None
    assert abs(rows[3]["daily_return"] - 0.1) < 1e-12
    assert rows[4]["daily_return"] is None and rows[5]["daily_return"] is None
    assert rows[3]["return_count"] == 2


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 1),), (dt.date(2024, 9, 30),), (dt.date(2025, 5, 2),)], "date date")
    out = {r["date"]: r for r in feat.season_features(feat.marketing_year(df)).collect()}
    assert out[dt.date(2024, 10, 1)]["marketing_year"] == "2024-25"
    assert out[dt.date(2024, 9, 30)]["marketing_year"] == "2023-24"
    assert out[dt.date(2025, 5, 2)]["season"] == "Summer"
    assert out[dt.date(2024, 10, 1)]["harvest_period"] == 1
    assert out[dt.date(2024, 9, 30)]["harvest_period"] == 0


def test_district_days_count_once(spark):
    panel = spark.createDataFrame([
        (dt.date(2024, 1, d), "S", "D", m, 10.0, 5.0, 20.0, 0.2, 3.0)
        for d in range(1, 11) for m in ("M1", "M2")
    ], "date date, state string, district string, market string, rainfall_mm double, rainfall_deviation_percent double, "
       "temperature_mean_c double, soil_moisture double, evapotranspiration double")
    rows = feat.district_day_weather(panel).where(F.col("date") == dt.date(2024, 1, 8)).collect()
    assert {r["rainfall_7d"] for r in rows} == {70.0}
    first = feat.district_day_weather(panel).where(F.col("date") == dt.date(2024, 1, 1)).collect()
    assert all(r["rainfall_7d"] is None and r["rainfall_deviation_30d"] == 0.0 for r in first)
