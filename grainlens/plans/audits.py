"""Audit queries and report jobs: quality, lineage, geocoding, summaries, feed status, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.functions.dates import parse_iso_date, parse_market_date
from grainlens.operators import cleaning, quality
from grainlens.plans import common, ingest
from grainlens.session import new_scratch
from grainlens.sources.tables import Tables

TABLE_KEYS = {
    "market": ["date", "state", "district", "market", "commodity"],
    "weather": ["date", "state", "district"],
    "production": ["state", "crop", "season", "financial_year"],
    "procurement": ["marketing_year", "state"],
    "msp": ["marketing_year", "paddy_type"],
    "stock": ["date", "stock_type"],
    "allocation": ["date", "state", "scheme"],
}


def cleaned_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "market": ingest.clean_market_job(spark, folder),
        "weather": ingest.clean_weather_job(spark, folder),
        "production": ingest.clean_production_workbook(spark, folder),
        "procurement": ingest.clean_procurement(spark, folder),
        "msp": ingest.clean_msp(spark, folder),
        "stock": ingest.clean_stock(spark, folder),
        "allocation": ingest.clean_allocation(spark, folder),
    }


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned table: size, period, distinct places, null share, duplicates and suspicious rows."""
    return quality.quality_report(cleaned_tables(spark, folder))


def lineage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned table and column: SQL type and the table's provenance tags."""
    tables = cleaned_tables(spark, folder)
    return quality.lineage_report({k: (v, TABLE_KEYS[k]) for k, v in tables.items()})


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with exact quartiles of the market measures."""
    return quality.describe_measures(common.market(spark, folder), ["price_rs_per_qtl", "min_price", "max_price", "arrival_mt"])


def production_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total production per financial year."""
    return ingest.clean_production_workbook(spark, folder).groupBy("financial_year").agg(
        F.sum("production_mt").alias("production_mt")
    ).orderBy("financial_year")


def feed_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: live, fallback or not fetched, with counts, last fetch, error and latest data date."""
    t = Tables(spark, folder)
    verdicts = common.verdicts(spark, folder)
    latest = F.broadcast(quality.latest_good_fetches(t.fetch_log, verdicts))  # one row per feed: dates of other fetches aren't parsed
    fields = cleaning.market_fields(t.mandi_records.select("fetch_id", "record").join(latest, "fetch_id", "left_semi"))
    market_dates = fields.groupBy("fetch_id").agg(F.max(parse_market_date(F.col("arrival_date"))).alias("max_date"))
    weather_dates = t.weather_payloads.join(latest, "fetch_id", "left_semi").select("fetch_id", F.explode("daily.time").alias("t")).groupBy("fetch_id").agg(
        F.max(parse_iso_date(F.col("t"))).alias("max_date")
    )
    return quality.feed_status(t.fetch_log, verdicts, market_dates, weather_dates)


def _written(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "output string, format string, path string, rows bigint")


def export_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the forecast table as headed CSV and the metric reports as JSON lines; list what was written."""
    from grainlens.plans import warnings

    out = (output or new_scratch(spark, "exports")).rstrip("/")
    written = []
    table = warnings.forecast_table(spark, folder)
    table.write.mode("overwrite").option("header", True).csv(f"{out}/forecasts_csv")
    written.append(("forecasts", "csv", f"{out}/forecasts_csv", spark.read.option("header", True).csv(f"{out}/forecasts_csv").count()))
    for name, df in (("forecast_metrics", warnings.forecast_metrics(spark, folder)), ("warning_metrics", warnings.warning_metrics(spark, folder))):
        df.coalesce(1).write.mode("overwrite").json(f"{out}/{name}_json")
        written.append((name, "json", f"{out}/{name}_json", spark.read.json(f"{out}/{name}_json").count()))
    return _written(spark, written)


def audit_datasets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the quality, lineage and geocoding audits and write each as headed CSV and JSON lines."""
    out = (output or new_scratch(spark, "audits")).rstrip("/")
    written = []
    for name, df in (("quality_report", quality_report(spark, folder)), ("lineage_report", lineage_report(spark, folder)),
                     ("geocode_audit", ingest.geocode_audit(spark, folder))):
        df.coalesce(1).write.mode("overwrite").json(f"{out}/{name}_json")
        report = spark.read.schema(df.schema).json(f"{out}/{name}_json")
        report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/{name}_csv")
        written.append((name, "csv+json", f"{out}/{name}", report.count()))
    return _written(spark, written)
