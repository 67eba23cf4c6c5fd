"""Landed feed tables.

Every table is read with an explicit ``StructType`` so that a missing optional
field becomes a null column instead of a schema drift, and so that Parquet
column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, MapType, StringType, StructField,
    StructType, TimestampType,
)

S, D, L, I, TS = StringType(), DoubleType(), LongType(), IntegerType(), TimestampType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DAILY = _struct(
    ("time", ArrayType(S)),
    ("precipitation_sum", ArrayType(D)),
    ("rain_sum", ArrayType(D)),
    ("temperature_2m_mean", ArrayType(D)),
    ("temperature_2m_max", ArrayType(D)),
    ("temperature_2m_min", ArrayType(D)),
    ("soil_moisture_0_to_7cm_mean", ArrayType(D)),
    ("et0_fao_evapotranspiration", ArrayType(D)),
)

GEOCODER_CANDIDATE = _struct(("name", S), ("country", S), ("country_code", S), ("latitude", D), ("longitude", D))

SCHEMAS: dict[str, StructType] = {
    "production_workbooks": _struct(("workbook_id", L), ("file", S), ("content", BinaryType())),
    "mandi_records": _struct(("record_id", L), ("fetch_id", L), ("position", I), ("record", MapType(S, S))),
    "fetch_log": _struct(
        ("fetch_id", L), ("feed", S), ("commodity", S), ("fetched_at", TS), ("outcome", S),
        ("error_reason", S), ("records_reported", I), ("file_path", S),
    ),
    "weather_payloads": _struct(
        ("payload_id", L), ("fetch_id", L), ("location_key", S), ("state", S), ("district", S),
        ("latitude", D), ("longitude", D), ("geocoding_name", S), ("daily", DAILY),
    ),
    "location_cache": _struct(
        ("state", S), ("district", S), ("latitude", D), ("longitude", D), ("geocoding_name", S),
        ("geocoding_status", S), ("source", S), ("cached_at", TS),
    ),
    "geocoder_responses": _struct(
        ("response_id", L), ("state", S), ("district", S), ("requested_at", TS),
        ("results", ArrayType(GEOCODER_CANDIDATE)),
    ),
    "price_export": _struct(
        ("export_line", L), ("arrival_date", S), ("state", S), ("district", S), ("market", S),
        ("commodity", S), ("modal_price", S), ("min_price", S), ("max_price", S), ("arrivals_tonnes", S),
    ),
    "state_profile": _struct(
        ("state", S), ("aliases", ArrayType(S)), ("centre_latitude", D), ("centre_longitude", D),
        ("distance_km", D), ("cost_per_mt_km", D),
    ),
    "msp_records": _struct(
        ("marketing_year", S), ("paddy_type", S), ("msp_rs_per_qtl", D), ("source", S), ("data_status", S),
    ),
    "procurement_records": _struct(
        ("marketing_year", S), ("state", S), ("paddy_procured_mt", L), ("rice_equivalent_mt", L),
        ("msp_rs_per_qtl", L), ("source", S), ("data_status", S), ("procurement_value_rs", L),
    ),
    "stock_records": _struct(
        ("date", S), ("stock_type", S), ("rice_stock_mt", D), ("buffer_norm_mt", D), ("source", S),
        ("data_status", S),
    ),
    "allocation_records": _struct(
        ("date", S), ("state", S), ("scheme", S), ("rice_allocated_mt", D), ("rice_offtake_mt", D),
        ("source", S), ("data_status", S),
    ),
    "production_sheet": _struct(("file", S), ("row_no", I), ("cells", ArrayType(S))),
}

# Output schema of the cleaned market table; also the empty-input schema.
MARKET_COLUMNS = [
    ("date", "date"), ("state", "string"), ("district", "string"), ("market", "string"),
    ("commodity", "string"), ("arrival_mt", "double"), ("arrival_unit", "string"), ("min_price", "double"),
    ("max_price", "double"), ("price_rs_per_qtl", "double"), ("primary_source", "string"),
    ("secondary_source", "string"), ("verification_status", "string"), ("data_status", "string"),
    ("notes", "string"), ("is_suspicious", "boolean"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the landed tables of one folder, e.g. ``Tables(spark, path).fetch_log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


__all__ = ["SCHEMAS", "MARKET_COLUMNS", "Tables", "read_table", "BooleanType"]
