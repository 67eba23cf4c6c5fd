"""Shared plan fragments: the cleaned tables every downstream query starts from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grainlens.operators import cleaning
from grainlens.session import new_scratch
from grainlens.sources.tables import SCHEMAS, Tables

_STAGES: dict[tuple, str] = {}


def input_version(spark: SparkSession, folder: str) -> tuple:
    """Size, file count and time of change of every landed table, so that a changed input is noticed."""
    found, conf = [], spark.sparkContext._jsc.hadoopConfiguration()
    for name in SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(conf)
        if files.exists(path):
            summary = files.getContentSummary(path)
            found.append((name, summary.getLength(), summary.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)


def stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write a pipeline stage once per session and state of the input folder, then read it back.

    The stage is a Parquet table in the shared scratch folder, so later queries
    read it with column pruning and filter pushdown, its lineage is cut, and a
    lost executor never forces the upstream cleaning to run again.
    """
    key = (spark.sparkContext.applicationId, folder, name, input_version(spark, folder))
    path = _STAGES.get(key)
    if path is None:
        path = new_scratch(spark, f"stage-{name}")
        build().write.mode("overwrite").parquet(path)
        _STAGES[key] = path
    return spark.read.parquet(path)


def forget_stages() -> None:
    """Drop the memo of written stages (the files stay until the scratch folder is cleared)."""
    _STAGES.clear()


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Folded state name or alias -> canonical state."""
    return cleaning.state_lookup(Tables(spark, folder).state_profile)


def verdicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cleaning.validate_payloads(t.fetch_log, t.mandi_records, t.weather_payloads)


def market_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cleaning.market_candidates(t.mandi_records, verdicts(spark, folder), lookup(spark, folder), fetch_log=t.fetch_log)


def market(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, deduplicated rice market table (a written stage)."""
    return stage(spark, folder, "market", lambda: cleaning.clean_market(market_candidates(spark, folder)))


def weather(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned weather table with the ``values_defaulted`` flag (a written stage)."""
    t = Tables(spark, folder)
    return stage(spark, folder, "weather", lambda: cleaning.clean_weather(t.weather_payloads, t.fetch_log))
