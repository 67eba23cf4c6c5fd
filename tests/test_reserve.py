import pytest
from pyspark.sql import functions as F

from grainlens.operators import scenarios as sc

PRESSURE = "state string, price_pressure_score double, forecast_7d double, forecast_15d double, forecast_30d double, " \
           "warning_level string, stock_available_mt double, estimated_need_mt double"
PROFILE = "state string, aliases array<string>, centre_latitude double, centre_longitude double, distance_km double, cost_per_mt_km double"


def _pressure(spark, rows):
    return spark.createDataFrame([(s, sc_, None, None, None, "WARNING", 15000.0, need) for s, sc_, need in rows], PRESSURE)


def _profile(spark, rows):
    return spark.createDataFrame([(s, [], None, None, d, r) for s, d, r in rows], PROFILE)


def _scenarios(spark, stock, norm):
    return spark.createDataFrame([("s", stock, norm, 1.0, 1.0)], "scenario string, stock double, norm double, freight_mult double, score_mult double")


def _latest(spark, price, f7=None, f15=None, f30=None):
    return spark.createDataFrame([("S", "D", "M", price, f7, f15, f30)],
                                 "state string, district string, market string, current_price double, forecast_7d double, forecast_15d double, forecast_30d double")


def test_shock_trajectories_defaults(spark):
    t = sc.shock_trajectories(_latest(spark, 3000.0), shocks=(0.20,)).collect()
    base = {r["step"]: r["price"] for r in t if r["trajectory"] == "baseline"}
    worst = {r["step"]: r["price"] for r in t if r["trajectory"] == "worst case"}
    assert base == {0: 3000.0, 7: 3120.0, 15: 3240.0, 30: 3360.0}
    assert worst == {0: 3060.0, 7: 3556.8, 15: 3823.2, 30: 4099.2}


def test_release_range_mitigation_and_split(spark):
    cols = sc.release_range_expr(F.lit(3650.0))
    r = spark.range(1).select(*[v.alias(k) for k, v in cols.items()]).collect()[0]
    assert (r["minimum_release_mt"], r["optimal_release_mt"], r["maximum_release_mt"], r["remaining_reserve_mt"]) == (10000.0, 14714.0, 101250.0, 120286.0)
    assert r["alert"] and r["excess_price"] == pytest.approx(350.0)
    worst = spark.createDataFrame([(s, p) for s, p in ((0, 3060.0), (7, 3556.8), (15, 3823.2), (30, 4099.2))], "step int, price double")
    got = {x["step"]: x["m"] for x in worst.select("step", sc.mitigate_expr(F.col("price"), F.lit(10000.0), F.col("step")).alias("m")).collect()}
    assert got == {0: 2990.0, 7: 3311.8, 15: 3508.2, 30: 3749.2}
    ranges = spark.createDataFrame([("S", "D", "M", 0.2, 10000.0)], "state string, district string, market string, shock double, optimal_release_mt double")
    parts = sorted(sc.split_release(ranges).collect(), key=lambda x: x["section"])
    assert [x["tonnes"] for x in parts] == [3500.0, 2800.0, 2200.0, 1500.0]
    assert sum(x["share_percent"] for x in parts) == pytest.approx(100.0)
