"""State price pressure, reserve allocation and supply-shock scenario queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.functions.numbers import round_even
from grainlens.functions.text import fold_key
from grainlens.operators import allocate as al, scenarios as sc
from grainlens.plans import ingest
from grainlens.plans.warnings import classify_warnings
from grainlens.sources.tables import Tables


def price_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: price pressure score, mean forecasts, level and estimated need."""
    return al.price_pressure(classify_warnings(spark, folder))


def priority_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by price pressure score, highest first."""
    return al.priority_ranking(price_pressure(spark, folder)).select("priority_rank", "state", "price_pressure_score")


def _allocation(spark: SparkSession, folder: str) -> DataFrame:
    return al.allocate(price_pressure(spark, folder), Tables(spark, folder).state_profile)


def allocate_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Optimal release per state of the releasable central reserve."""
    return _allocation(spark, folder).select("state", "unit_cost", "gain", "recommended_release_mt")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return al.release_ledger(_allocation(spark, folder))


def release_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state release ledger with freight, running stock balance and explanation."""
    return _ledger(spark, folder).select(*al.LEDGER_COLUMNS)


def release_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-scenario totals of the release ledger."""
    return al.ledger_totals(_ledger(spark, folder))


def compare_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """No, half and full release of the optimal allocation."""
    return al.compare_scenarios(_ledger(spark, folder))


def sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Allocation totals under five stock, freight and pressure variations."""
    return al.sensitivity(price_pressure(spark, folder), Tables(spark, folder).state_profile)


def recommendations(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Ledger rows, optionally for one state (ignoring case), rounded to 2 decimals (half even)."""
    led = _ledger(spark, folder)
    if state is not None:
        led = led.where(fold_key(F.col("destination_state")) == state.strip().lower())
    return led.select(
        "destination_state", "warning_level",
        *[round_even(F.col(c), 2).alias(c) for c in (
            "recommended_release_mt", "available_stock_mt", "remaining_stock_mt", "transportation_cost_rs", "price_pressure_score")],
    )


def monthly_release_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Release per month and state from that month's central stock, beside what the state was allocated and drew."""
    return al.monthly_plan(classify_warnings(spark, folder), ingest.clean_stock(spark, folder), ingest.clean_allocation(spark, folder), Tables(spark, folder).state_profile)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return sc.latest_per_series(classify_warnings(spark, folder))


def shock_trajectories(spark: SparkSession, folder: str, shocks=(0.18,)) -> DataFrame:
    """Baseline and worst-case price paths per series and shock."""
    return sc.shock_trajectories(_latest(spark, folder), shocks)


def release_range(spark: SparkSession, folder: str, shocks=(0.18,)) -> DataFrame:
    """Minimum, optimal and maximum release for each worst-case 30-step price."""
    return sc.release_range(shock_trajectories(spark, folder, shocks))


def mitigated_prices(spark: SparkSession, folder: str, shocks=(0.18,)) -> DataFrame:
    """Worst-case prices after the optimal release."""
    t = shock_trajectories(spark, folder, shocks)
    return sc.mitigated_prices(t, sc.release_range(t))


def split_release(spark: SparkSession, folder: str, shocks=(0.18,)) -> DataFrame:
    """Each optimal release split into four sections."""
    return sc.split_release(release_range(spark, folder, shocks))


def stress_test(spark: SparkSession, folder: str, shocks=(0.20,)) -> DataFrame:
    """Shock, release range, mitigation and cooling per series and shock."""
    return sc.stress_test(_latest(spark, folder), shocks)
