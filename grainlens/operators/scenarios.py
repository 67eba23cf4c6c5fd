"""Supply-shock stress tests of every series' latest forecast.

Each series' latest warning row is crossed with a small broadcast table of
shock scenarios; trajectories, release ranges, mitigated prices and release
sections are column expressions on those rows, all in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from grainlens.functions.numbers import round_even
from grainlens.operators.features import SERIES

STEPS = (0, 7, 15, 30)
WORST_FACTORS = {7: 0.7, 15: 0.9, 30: 1.1}
WORST_START = 1.02
CEILING = 3300.0
STOCK = 135_000.0
RESERVE_SHARE = 0.25
RS_PER_1000_MT = 35.0
MAX_RELEASE_SHARE = 0.75
STEP_EFFECT = {0: 0.2, 7: 0.7, 15: 0.9, 30: 1.0}
PRICE_FLOOR = 1800.0
SECTION_SHARES = (0.35, 0.28, 0.22, 0.15)
TRAJECTORY_DEFAULTS = (1.04, 1.08, 1.12)
STRESS_DEFAULTS = (1.05, 1.10, 1.15)


def latest_per_series(warnings: DataFrame) -> DataFrame:
    """Each series' latest row (by date), as a partial aggregation."""
    cols = [c for c in warnings.columns if c not in (*SERIES, "date")]
    agg = warnings.groupBy(*SERIES).agg(F.max_by(F.struct("date", *cols), F.col("date")).alias("_r"))
    return agg.select(*SERIES, "_r.*")


def with_shocks(latest: DataFrame, shocks) -> DataFrame:
    spark = latest.sparkSession
    s = spark.createDataFrame([(float(x),) for x in shocks], "shock double")
    return latest.crossJoin(F.broadcast(s))


def _baseline(price: Column, defaults) -> dict[int, Column]:
    return {
        0: price,
        7: F.coalesce(F.col("forecast_7d"), price * defaults[0]),
        15: F.coalesce(F.col("forecast_15d"), price * defaults[1]),
        30: F.coalesce(F.col("forecast_30d"), price * defaults[2]),
    }


def _worst(base: dict[int, Column]) -> dict[int, Column]:
    out = {0: base[0] * WORST_START}
    for h, f in WORST_FACTORS.items():
        out[h] = base[h] * (1 + F.col("shock") * f)
    return out


def shock_trajectories(latest: DataFrame, shocks=(0.18,), defaults=TRAJECTORY_DEFAULTS,
                       price: str = "current_price") -> DataFrame:
    """Baseline and worst-case prices at steps 0, 7, 15, 30 (2 dp); series with null price give no rows."""
    df = with_shocks(latest.where(F.col(price).isNotNull()), shocks)
    base = _baseline(F.col(price), defaults)
    worst = _worst(base)
    pts = [F.struct(F.lit("baseline").alias("trajectory"), F.lit(h).alias("step"), base[h].alias("price")) for h in STEPS]
    pts += [F.struct(F.lit("worst case").alias("trajectory"), F.lit(h).alias("step"), worst[h].alias("price")) for h in STEPS]
    out = df.select(*SERIES, "shock", F.inline(F.array(*pts)))
    return out.select(*SERIES, "shock", "trajectory", "step", round_even(F.col("price"), 2).alias("price"))


def release_range_expr(p: Column, ceiling: float = CEILING, stock: float = STOCK) -> dict[str, Column]:
    """Release bounds that bring price ``p`` under the ceiling (35 Rs per 1000 MT released)."""
    maximum = F.lit(stock * MAX_RELEASE_SHARE)
    excess = F.greatest(F.lit(0.0), p - ceiling)
    minimum = F.least(maximum, F.greatest(F.lit(0.0), excess / RS_PER_1000_MT * 1000))
    optimal = F.least(maximum, F.greatest(F.lit(0.0), (p - 0.95 * ceiling) / RS_PER_1000_MT * 1000))
    optimal_r = round_even(optimal, 0)
    return {
        "unmitigated_price": p,
        "excess_price": excess,
        "minimum_release_mt": round_even(minimum, 0),
        "optimal_release_mt": optimal_r,
        "maximum_release_mt": round_even(maximum, 0),
        "remaining_reserve_mt": F.lit(stock) - optimal_r,
        "alert": p > ceiling,
    }


def release_range(trajectories: DataFrame, ceiling: float = CEILING, stock: float = STOCK) -> DataFrame:
    """Per worst-case step-30 price: excess, minimum, optimal and maximum release, remaining reserve, alert."""
    p30 = trajectories.where((F.col("trajectory") == "worst case") & (F.col("step") == 30))
    cols = release_range_expr(F.col("price"), ceiling, stock)
    return p30.select(*SERIES, "shock", *[v.alias(k) for k, v in cols.items()])


def mitigate_expr(price: Column, release: Column, step: Column) -> Column:
    w = F.when(step == 0, STEP_EFFECT[0]).when(step == 7, STEP_EFFECT[7]).when(step == 15, STEP_EFFECT[15]).otherwise(STEP_EFFECT[30])
    return round_even(F.greatest(F.lit(PRICE_FLOOR), price - release / 1000 * RS_PER_1000_MT * w), 2)


def mitigated_prices(trajectories: DataFrame, ranges: DataFrame) -> DataFrame:
    """Worst-case prices after the optimal release, with step-dependent effect and a floor of 1800."""
    worst = trajectories.where(F.col("trajectory") == "worst case")
    j = worst.join(ranges.select(*SERIES, "shock", "optimal_release_mt"), [*SERIES, "shock"])
    return j.select(*SERIES, "shock", "step", mitigate_expr(F.col("price"), F.col("optimal_release_mt"), F.col("step")).alias("mitigated_price"))


def split_release(ranges: DataFrame, release_col: str = "optimal_release_mt") -> DataFrame:
    """Four sections of 35/28/22/15% in whole tonnes; the last takes the remainder."""
    t = F.col(release_col)
    s1, s2, s3 = (round_even(t * share, 0) for share in SECTION_SHARES[:3])
    parts = [s1, s2, s3, t - s1 - s2 - s3]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("section"), parts[i].alias("tonnes")) for i in range(4)])
    out = ranges.select(*SERIES, "shock", t.alias("_t"), F.inline(rows))
    return out.select(
        *SERIES, "shock", "section", "tonnes",
        (F.col("tonnes") / F.greatest(F.lit(1.0), F.col("_t")) * 100).alias("share_percent"),
        (F.col("tonnes") * 1000 / 100000).alias("freight_lakh"),
    )


def stress_test(latest: DataFrame, shocks=(0.20,), defaults=STRESS_DEFAULTS, ceiling: float = CEILING,
                stock: float = STOCK, price: str = "current_price") -> DataFrame:
    """Shock -> release range on the worst 30-step price -> mitigation -> cooling, per series and shock."""
    df = with_shocks(latest.where(F.col(price).isNotNull()), shocks)
    worst30 = round_even(_worst(_baseline(F.col(price), defaults))[30], 2)
    rr = release_range_expr(F.col("worst_30d"), ceiling, stock)
    out = df.select(*SERIES, "shock", worst30.alias("worst_30d"))
    out = out.withColumns({"optimal_release_mt": rr["optimal_release_mt"], "alert": rr["alert"]})
    out = out.withColumn("mitigated_30d", mitigate_expr(F.col("worst_30d"), F.col("optimal_release_mt"), F.lit(30)))
    return out.select(
        *SERIES, "shock", "worst_30d", "optimal_release_mt", "mitigated_30d",
        (F.col("worst_30d") - F.col("mitigated_30d")).alias("cooling"), "alert",
    )
