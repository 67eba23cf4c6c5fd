"""Data quality, lineage and summary audits over cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from grainlens.functions.numbers import round_even
from grainlens.functions.stats import exact_percentiles, percentile_column

_TYPE_NAMES = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


def sql_type(dtype) -> str:
    name = dtype.typeName()
    return _TYPE_NAMES.get(name, name)


def quality_row(name: str, df: DataFrame) -> DataFrame:
    """One quality row: size, period, distinct places, null share, duplicates, suspicious rows.

    Everything except the duplicate count comes from one aggregation; duplicates
    are rows minus the distinct rows over all columns.
    """
    cols = df.columns
    n_cols = len(cols)
    if "date" in cols:
        lo, hi = F.date_format(F.min("date"), "yyyy-MM-dd"), F.date_format(F.max("date"), "yyyy-MM-dd")
    elif "financial_year" in cols:
        lo, hi = F.min("financial_year"), F.max("financial_year")
    elif "marketing_year" in cols:
        lo, hi = F.min("marketing_year"), F.max("marketing_year")
    else:
        lo = hi = F.lit(None).cast("string")
    nulls = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    distinct = {
        c: (F.count_distinct(F.col(c)) if c in cols else F.lit(0)).cast("bigint") for c in ("state", "district", "market")
    }
    suspicious = F.count_if(F.col("is_suspicious")) if "is_suspicious" in cols else F.lit(0)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(lo, F.lit("N/A")).alias("period_start"),
        F.coalesce(hi, F.lit("N/A")).alias("period_end"),
        *[v.alias(f"distinct_{k}s") for k, v in distinct.items()],
        nulls.alias("_nulls"),
        suspicious.cast("bigint").alias("suspicious_rows"),
    )
    uniq = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    j = agg.crossJoin(uniq)
    cells = F.col("rows") * n_cols
    return j.select(
        F.lit(name).alias("table_name"), "rows", F.lit(n_cols).alias("columns"), "period_start", "period_end",
        "distinct_states", "distinct_districts", "distinct_markets",
        F.coalesce(round_even(F.try_divide(F.col("_nulls").cast("double"), F.when(cells > 0, cells)) * 100, 2), F.lit(0.0)).alias("null_percent"),
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        "suspicious_rows",
    )


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        row = quality_row(name, df)
        out = row if out is None else out.unionByName(row)
    return out


def lineage_rows(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Every column's SQL type with the provenance tags of the table's first row in key order; of rows that share it, the least tags."""
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(name, f.name, sql_type(f.dataType), i) for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, data_type string, _o int",
    )
    tags = [c for c in ("primary_source", "data_status") if c in df.columns]
    if tags:
        first = df.agg(F.min_by(F.struct(*tags), F.struct(*key, *tags)).alias("_t")).select(
            *[F.coalesce(F.col(f"_t.{c}"), F.lit("Unknown")).alias(c) for c in tags]
        )
    else:
        first = spark.range(1).select()
    for c in ("primary_source", "data_status"):
        if c not in tags:
            first = first.withColumn(c, F.lit("Unknown"))
    first = first.select(F.coalesce("primary_source", F.lit("Unknown")).alias("primary_source"),
                         F.coalesce("data_status", F.lit("Unknown")).alias("data_status"))
    return types.crossJoin(first)


def lineage_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    out = None
    for i, (name, (df, key)) in enumerate(tables.items()):
        rows = lineage_rows(name, df, key).withColumn("_t", F.lit(i))
        out = rows if out is None else out.unionByName(rows)
    return out.orderBy("_t", "_o").drop("_t", "_o")


def describe_measures(df: DataFrame, measures) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles (linear interpolation) and max per measure."""
    spark = df.sparkSession
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])))
    basic = long.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["measure"]).select(
        "measure", *[F.col(percentile_column(p)).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    names = spark.createDataFrame([(m, i) for i, m in enumerate(measures)], "measure string, _o int")
    out = names.join(basic, "measure", "left").join(q, "measure", "left")
    return out.select(
        "measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max", "_o"
    ).orderBy("_o").drop("_o")


def _judged(fetch_log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The fetch log with what each fetch delivered, and whether it is good: anything delivered counts, even payloads without usable content."""
    good = F.col("valid") | ((F.col("reason") == "no_records") & (F.col("delivered") > 0))
    return fetch_log.join(verdicts.select("fetch_id", good.alias("valid"), "delivered"), "fetch_id", "left")


def latest_good_fetches(fetch_log: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``fetch_id`` of the latest good fetch of each feed."""
    good = _judged(fetch_log, verdicts).where("valid")
    return good.groupBy("feed").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_n")).select("_n.fetch_id")


def feed_status(fetch_log: DataFrame, verdicts: DataFrame, market_dates: DataFrame, weather_dates: DataFrame) -> DataFrame:
    """Per feed: LIVE, FALLBACK or NOT_FETCHED from its fetch history, with counts and latest data date.

    ``verdicts`` are validate_payloads rows; ``market_dates`` and ``weather_dates``
    give the maximum data date per fetch id; only those of ``latest_good_fetches`` are read.
    """
    log = _judged(fetch_log, verdicts)
    order = F.struct("fetched_at", "fetch_id")
    per_feed = log.groupBy("feed").agg(
        F.max_by(F.struct("fetch_id", "valid", "error_reason"), order).alias("_latest"),
        F.max_by(F.struct("fetch_id", "fetched_at", "delivered"), F.when(F.col("valid"), order)).alias("_ok"),
    )
    dates = market_dates.select("fetch_id", F.lit("market").alias("_feed"), "max_date").unionByName(
        weather_dates.select("fetch_id", F.lit("weather").alias("_feed"), "max_date")
    )
    j = per_feed.join(dates, (F.col("_ok.fetch_id") == dates["fetch_id"]) & (F.lower(F.col("feed")) == dates["_feed"]), "left")
    status = F.when(F.coalesce(F.col("_latest.valid"), F.lit(False)), "LIVE").when(F.col("_ok").isNotNull(), "FALLBACK").otherwise("NOT_FETCHED")
    out = j.select(
        "feed", status.alias("status"),
        F.coalesce(F.col("_ok.delivered"), F.lit(0)).cast("bigint").alias("record_count"),
        F.col("_ok.fetched_at").alias("last_fetch"),
        F.col("_latest.error_reason").alias("error"),
        F.col("max_date").alias("latest_data_date"),
    )
    any_down = out.agg(F.bool_or(F.col("status") != "LIVE").alias("fallback_used"))
    return out.crossJoin(any_down).orderBy("feed")
