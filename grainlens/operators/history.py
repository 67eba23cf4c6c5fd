"""Prices over time: corrections by later reports, and days without trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from grainlens.operators.features import SERIES


def price_revisions(candidates: DataFrame) -> DataFrame:
    """Market days for which a later fetch brought another price than the one that the first report set.

    ``candidates`` are typed market rows before one is kept per day. A price counts once, at the first record that
    brought it, so a record that is delivered again changes nothing. ``revised_price`` is the revision that came last.
    """
    rows = candidates.where("_drop is null")
    came = F.struct("fetched_at", "fetch_id", "position")
    prices = rows.groupBy("date", *SERIES, F.col("price_rs_per_qtl").alias("price")).agg(F.min(came).alias("first"))
    # Only the different prices of one market day meet here.
    days = prices.groupBy("date", *SERIES).agg(F.array_sort(F.collect_list(F.struct("first", "price"))).alias("prices"))
    days = days.withColumn("kept", F.get("prices", F.lit(0)))
    later = F.filter("prices", lambda p: p.price.isNotNull() & (p["first"]["fetch_id"] != F.col("kept.first.fetch_id")))
    days = days.select("date", *SERIES, F.col("kept.price").alias("kept_price"), later.alias("later")).where(F.size("later") > 0)
    last = F.element_at("later", -1)
    change = F.try_divide(last.price - F.col("kept_price"), F.when(F.col("kept_price") != 0, F.col("kept_price"))) * 100
    return days.select("date", *SERIES, "kept_price", last.price.alias("revised_price"), last["first"]["fetched_at"].alias("revised_at"), F.size("later").cast("long").alias("revisions"), change.alias("change_percent"))


def fill_trading_days(daily: DataFrame) -> DataFrame:
    """One row per market and calendar day from its first to its last: days without trade keep the last price and have no arrivals.

    ``daily`` has one row per date and market. Each row is repeated up to the day before the next one, so nothing is joined.
    """
    following = F.lead("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    days = daily.withColumn("until", F.coalesce(F.date_sub(following, 1), "date")).withColumn("day", F.explode(F.sequence("date", "until")))
    since = F.datediff("day", "date")
    return days.select(
        F.col("day").alias("date"), *SERIES, "price_per_kg", F.when(since == 0, F.col("arrivals_tonnes")).otherwise(0.0).alias("arrivals_tonnes"),
        (since > 0).alias("is_filled"), since.alias("days_since_trade"),
    )
