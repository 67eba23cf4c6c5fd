"""Queries that compare feeds with one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.operators import balance, cleaning
from grainlens.plans import common, ingest
from grainlens.sources.tables import Tables


def market_daily(spark: SparkSession, folder: str) -> DataFrame:
    """What did rice cost per kg on each market day, and how much arrived?"""
    return balance.market_daily(common.market(spark, folder))


def reconcile_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Do the price export and the market feed agree?"""
    return balance.reconcile_prices(ingest.clean_price_export_job(spark, folder), common.market(spark, folder), common.lookup(spark, folder))


def state_supply_balance(spark: SparkSession, folder: str) -> DataFrame:
    """How much rice did each state grow, sell, deliver to the reserve and get from it in a marketing year?"""
    return balance.supply_balance(
        common.market(spark, folder), ingest.clean_production_workbook(spark, folder), ingest.clean_procurement(spark, folder),
        ingest.clean_allocation(spark, folder), common.lookup(spark, folder),
    )


def paddy_market(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned market table of paddy, all kinds as one commodity (a written stage)."""
    t = Tables(spark, folder)
    is_paddy = F.coalesce(F.lower("commodity").startswith("paddy"), F.lit(False))
    rows = cleaning.market_candidates(t.mandi_records, common.verdicts(spark, folder), common.lookup(spark, folder), is_paddy, fetch_log=t.fetch_log)
    return common.stage(spark, folder, "paddy_market", lambda: cleaning.clean_market(rows, "Paddy"))


def paddy_support_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Where do farmers get less for paddy than the support price promises?"""
    return balance.support_gap(paddy_market(spark, folder), ingest.clean_msp(spark, folder))
