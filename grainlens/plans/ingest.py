"""Cleaning jobs: landed feeds -> cleaned tables.

The query functions return the cleaned DataFrame; the ``run_*`` jobs write it
(overwriting) and report what they dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from grainlens.functions.sizing import spread
from grainlens.operators import cleaning, history
from grainlens.operators.features import SERIES
from grainlens.operators.panel import resolve_coordinates as resolve_coordinates_op
from grainlens.plans import common
from grainlens.sources.files import read_csv_normalized, read_records, read_workbooks
from grainlens.sources.tables import MARKET_COLUMNS, Tables

MARKET_KEY = ["date", "state", "district", "market", "commodity"]


def clean_market_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, deduplicated rice market table."""
    return common.market(spark, folder).select(*[c for c, _ in MARKET_COLUMNS])


def run_clean_market_job(spark: SparkSession, folder: str, output: str) -> dict:
    """Write the market table to ``output`` (overwrite) and return the drop counts.

    Drop counts are gathered with an ``Observation`` during the same scan that
    produces the table, so no second pass over the records is needed.
    """
    obs = Observation("market_drops")
    cand = common.market_candidates(spark, folder)
    observed = cand.observe(obs, *cleaning.market_drop_counts(cand))
    table = cleaning.clean_market(observed).select(*[c for c, _ in MARKET_COLUMNS])
    table.sortWithinPartitions(*SERIES, "date").write.mode("overwrite").parquet(output)
    return dict(obs.get)


LANDED_COLUMNS = ["date", "state", "district", "market", "commodity", "arrival_mt", "arrival_unit", "min_price", "max_price", "price_rs_per_qtl", "is_suspicious"]


def landed_market(spark: SparkSession, root: str, fetch_log: DataFrame, state_profile: DataFrame) -> DataFrame:
    """The cleaned market table from the JSON documents below ``root``, which ``fetch_log`` lists by ``file_path``.

    Documents without records give no rows; ``rejected_documents`` lists them.
    """
    fetches = fetch_log.where(F.lower("feed") == "market").select("fetch_id", "feed", "fetched_at", "file_path")
    documents = read_records(spark, root).where("problem is null").join(fetches, "file_path")
    records = documents.select("fetch_id", F.posexplode("records").alias("position", "record"))
    candidates = cleaning.market_candidates(records, fetches.withColumn("valid", F.lit(True)), cleaning.state_lookup(state_profile), fetch_log=fetch_log)
    return cleaning.clean_market(candidates).select(*LANDED_COLUMNS)


def rejected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that have no records, each with the reason."""
    return read_records(spark, root).where("problem is not null").select("file_path", "problem")


def run_landed_market(spark: SparkSession, root: str, folder: str, output: str) -> int:
    """Write the market table of the documents below ``root`` to ``output``, overwriting; returns how many documents were rejected."""
    t = Tables(spark, folder)
    landed_market(spark, root, t.fetch_log, t.state_profile).write.mode("overwrite").parquet(output)
    return rejected_documents(spark, root).count()


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Market days whose price a later fetch reported differently."""
    return history.price_revisions(common.market_candidates(spark, folder))


def canonical_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw state spelling of the market records with its canonical name."""
    t = Tables(spark, folder)
    fields = cleaning.market_fields(t.mandi_records.select("fetch_id", "record"), keep_spelling=True)
    raw = fields.select(F.col("state").alias("raw_state"))
    return cleaning.canonical_state_map(raw, common.lookup(spark, folder))


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One validity verdict per landed fetch."""
    return common.verdicts(spark, folder).drop("fetched_at")


def clean_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned weather row per date and district."""
    return common.weather(spark, folder).select(*cleaning.WEATHER_COLUMNS)


def run_clean_weather_job(spark: SparkSession, folder: str, output: str) -> int:
    """Write the weather table (with the ``values_defaulted`` flag) to ``output``, overwriting."""
    common.weather(spark, folder).sortWithinPartitions("state", "district", "date").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).count()


def clean_price_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean price per kg and total arrivals per market from the CSV price export."""
    return cleaning.clean_price_export(Tables(spark, folder).price_export)


def run_clean_price_export_job(spark: SparkSession, csv_path: str, output: str) -> int:
    """Read a CSV export (every column as text, headers normalised), write the daily table sorted by key."""
    daily = cleaning.clean_price_export(read_csv_normalized(spark, csv_path))
    daily.orderBy("date", "state", "district", "market").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).count()


def fill_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken daily prices per market from the price export."""
    return history.fill_trading_days(clean_price_export_job(spark, folder))


def run_fill_trading_days(spark: SparkSession, folder: str, output: str) -> None:
    """Write the unbroken daily prices to ``output``, overwriting, sorted by market and date."""
    fill_trading_days(spark, folder).orderBy(*SERIES, "date").write.mode("overwrite").parquet(output)


def clean_production_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """The production table from the workbook rows."""
    return cleaning.clean_production_sheet(Tables(spark, folder).production_sheet)


def run_clean_production_workbook(spark: SparkSession, folder: str, output: str) -> int:
    """Write the production table; fails when a data row has no state."""
    clean_production_workbook(spark, folder).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).count()


def _workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    return common.stage(spark, folder, "workbook_rows", lambda: read_workbooks(spread(Tables(spark, folder).production_workbooks)))


def load_production_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The production table from all landed workbook files; fails when a data row has no state."""
    rows = _workbook_rows(spark, folder).where("problem is null").withColumn("file", F.col("workbook_id").cast("string"))
    table = cleaning.clean_production_sheet(rows, carried=("file", "row_no"))
    return table.select(F.col("file").cast("long").alias("workbook_id"), *[c for c in table.columns if c != "file"])


def rejected_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files that were set aside, each with the reason."""
    files = Tables(spark, folder).production_workbooks.select("workbook_id", "file")
    return _workbook_rows(spark, folder).where("problem is not null").select("workbook_id", "problem").join(files, "workbook_id")


def run_load_production_workbooks(spark: SparkSession, folder: str, output: str) -> int:
    """Write the production table of all workbooks to ``output``, overwriting; returns how many files were set aside."""
    load_production_workbooks(spark, folder).write.mode("overwrite").parquet(output)
    return rejected_workbooks(spark, folder).count()


def fill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the workbooks with the crop and state its merged cells stand for."""
    return cleaning.sheet_labels(Tables(spark, folder).production_sheet)


def clean_procurement(spark: SparkSession, folder: str) -> DataFrame:
    """Procurement records with canonical state, recomputed value and flags."""
    return cleaning.clean_procurement(Tables(spark, folder).procurement_records, common.lookup(spark, folder))


def clean_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly stock with stock as a percent of the buffer norm."""
    return cleaning.clean_stock(Tables(spark, folder).stock_records)


def clean_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly state allocations with the offtake ratio."""
    return cleaning.clean_allocation(Tables(spark, folder).allocation_records, common.lookup(spark, folder))


def clean_msp(spark: SparkSession, folder: str) -> DataFrame:
    """Support prices per marketing year and grade."""
    return cleaning.clean_msp(Tables(spark, folder).msp_records)


def market_locations(spark: SparkSession, folder: str) -> DataFrame:
    return common.market(spark, folder).select("state", "district").distinct()


def geocode_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Market districts resolved from the coordinate cache, else from geocoder replies."""
    t = Tables(spark, folder)
    return cleaning.geocode_locations(market_locations(spark, folder), t.location_cache, t.geocoder_responses)


def unresolved_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Market districts without coordinates, which someone has to look up."""
    return geocode_locations_job(spark, folder).where("geocoding_status <> 'Success'").select("state", "district", "source").orderBy("state", "district")


def update_location_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Cache rows that geocoder replies give for market districts the cache lacks."""
    t = Tables(spark, folder)
    return cleaning.new_cache_rows(market_locations(spark, folder), t.location_cache, t.geocoder_responses)


def run_update_location_cache(spark: SparkSession, folder: str, cache_output: str) -> None:
    """Append the new rows to the cache table at ``cache_output``."""
    update_location_cache(spark, folder).withColumn("cached_at", F.current_timestamp()).write.mode("append").parquet(cache_output)


def resolve_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every market location: cache, else state centre, else national centre."""
    t = Tables(spark, folder)
    return resolve_coordinates_op(market_locations(spark, folder), t.location_cache, t.state_profile)


def geocode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of cached, successfully geocoded and not-found locations."""
    return cleaning.geocode_audit(Tables(spark, folder).location_cache)

