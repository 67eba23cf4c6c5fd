"""Comparisons across feeds: price sources side by side, supply per state and year, and paddy against its support price."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from grainlens.functions.text import blank_to_null
from grainlens.operators.cleaning import canonicalize_state
from grainlens.operators.features import marketing_year
from grainlens.operators.panel import join_support_price

PLACE = ["date", "state", "district", "market"]
YEAR = ["marketing_year", "state"]


def market_daily(market: DataFrame) -> DataFrame:
    """Price per kg and arrivals of each market day; the cleaned table holds one row per market day already."""
    return market.select(*PLACE, (F.col("price_rs_per_qtl") / 100).alias("price_per_kg"), F.coalesce("arrival_mt", F.lit(0.0)).alias("arrivals_tonnes"))


def reconcile_prices(export: DataFrame, market: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily prices of the export and of the market feed, matched by day and place, with their difference.

    Export places get the feed's names first: canonical states, and Unknown for a
    missing place. Export rows that then are one place count with their mean price.
    """
    named = canonicalize_state(export, "state", lookup).withColumns({c: F.coalesce(blank_to_null(F.col(c)), F.lit("Unknown")) for c in ("district", "market")})
    exported = named.groupBy(*PLACE).agg(F.avg("price_per_kg").alias("export_price_per_kg"), F.lit(True).alias("in_export"))
    fed = market.select(*PLACE, (F.col("price_rs_per_qtl") / 100).alias("feed_price_per_kg"), F.lit(True).alias("in_feed"))
    ours, theirs = F.col("feed_price_per_kg"), F.col("export_price_per_kg")
    return exported.join(fed, PLACE, "full").select(
        *PLACE,
        F.when(F.col("in_export") & F.col("in_feed"), "both").when(F.col("in_export"), "export_only").otherwise("feed_only").alias("presence"),
        theirs,
        ours,
        F.when(ours != 0, (theirs - ours) / F.when(ours != 0, ours) * 100).alias("difference_percent"),
    )


def supply_balance(market: DataFrame, production: DataFrame, procurement: DataFrame, allocation: DataFrame, lookup: DataFrame) -> DataFrame:
    """Arrivals, production, procurement, allocation and offtake per state and marketing year, from the cleaned feeds.

    Each feed is summed by itself, so only one row per state and year of each is
    brought together. A feed without a value for a state and year leaves null. Rows
    without a date are summed under a null year. Repeated procurement rows are revisions: the largest counts.
    """
    rice = canonicalize_state(production.where("crop = 'Rice'").withColumn("marketing_year", F.col("financial_year")), "state", lookup)
    feeds = [
        _by_year(market, F.sum("arrival_mt").alias("arrival_mt")),
        rice.groupBy(*YEAR).agg(F.sum("production_mt").alias("production_mt")),
        procurement.groupBy(*YEAR).agg(*[F.max(c).alias(c) for c in ("paddy_procured_mt", "rice_equivalent_mt")]),
        _by_year(allocation, *[F.sum(c).alias(c) for c in ("rice_allocated_mt", "rice_offtake_mt")]),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return every.groupBy(*YEAR).agg(*[F.max(c).alias(c) for c in every.columns if c not in YEAR])


def _by_year(rows: DataFrame, *sums: Column) -> DataFrame:
    dated = marketing_year(rows).withColumn("marketing_year", F.when(F.col("date").isNotNull(), F.col("marketing_year")))
    return dated.groupBy(*YEAR).agg(*sums)


def support_gap(paddy: DataFrame, msp: DataFrame) -> DataFrame:
    """Per state and marketing year: on how many market days paddy sold below the support price, and by how much.

    ``paddy`` is a cleaned market table; days without a price or with suspicious
    values don't count. Without a support price for the year, the comparison is null.
    """
    days = marketing_year(paddy.where("price_rs_per_qtl is not null and not is_suspicious"))
    price, support = F.col("price_rs_per_qtl"), F.col("msp")
    return join_support_price(days, msp).groupBy(*YEAR).agg(
        F.count("*").alias("market_days"),
        F.avg(price).alias("mean_price"),
        F.max(support).alias("support_price"),
        F.sum((price < support).cast("long")).alias("days_below"),
        F.avg(F.when(price < support, support - price)).alias("mean_shortfall"),
    )
