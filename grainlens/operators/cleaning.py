"""Cleaning of the landed feeds into typed, flagged tables.

Rows are flagged (``is_suspicious``) rather than dropped; a rule whose operand
is null never flags a row. Provenance tags are parameters supplied by the caller.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grainlens.functions.dates import parse_iso_date, parse_market_date
from grainlens.functions.numbers import parse_number
from grainlens.functions.sizing import broadcast_if_small, spread
from grainlens.functions.text import WHITESPACE, blank_to_null, fold_key, title_runs, trim_ws
from grainlens.session import ship_package

# Market record fields and their key aliases, in order of preference.
MARKET_FIELDS: dict[str, list[str]] = {
    "state": ["state", "state_name", "state_title"],
    "district": ["district", "district_name", "district_title"],
    "market": ["market", "market_name", "mandi"],
    "commodity": ["commodity", "commodity_name"],
    "variety": ["variety", "variety_name"],
    "arrival_date": ["arrival_date", "date"],
    "min_price": ["min_price", "minprice"],
    "max_price": ["max_price", "maxprice"],
    "modal_price": ["modal_price", "modalprice"],
    "arrivals": ["arrivals", "arrival"],
    "arrival_unit": ["arrival_unit"],
}

MARKET_TAGS = {
    "primary_source": "Market price feed",
    "secondary_source": "Open data portal",
    "verification_status": "Verified",
    "data_status": "Derived",
    "notes": "One rice record per market and day, from the earliest fetch.",
}


def _flag(*rules: Column) -> Column:
    """True when any rule is true; a null rule counts as false."""
    out = F.lit(False)
    for r in rules:
        out = out | F.coalesce(r, F.lit(False))
    return out


# ---------------------------------------------------------------- states

def state_lookup(state_profile: DataFrame) -> DataFrame:
    """Folded name -> canonical state, from each state's own name and its aliases.

    A folded name that is both a canonical name and another state's alias maps to
    the canonical state; remaining ties take the alphabetically first state.
    """
    names = state_profile.select(
        F.col("state"),
        F.explode(F.concat(F.array(F.col("state")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))).alias("name"),
    ).select(
        fold_key(F.col("name")).alias("name_key"),
        F.col("state"),
        (fold_key(F.col("name")) != fold_key(F.col("state"))).alias("is_alias"),
    ).where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return names.groupBy("name_key").agg(
        F.min_by("state", F.struct("is_alias", "state")).alias("canonical_state")
    )


def canonicalize_state(df: DataFrame, raw_col: str, lookup: DataFrame, out_col: str = "state") -> DataFrame:
    """Replace ``raw_col`` by its canonical name in ``out_col``.

    The value is trimmed; a case-insensitive match on a state name or alias gives
    the canonical name, an unmatched value passes trimmed, and blank gives Unknown.
    """
    trimmed = blank_to_null(F.col(raw_col))
    keyed = df.withColumn("_state_key", F.lower(trimmed)).withColumn("_state_trim", trimmed)
    joined = keyed.join(
        broadcast_if_small(lookup).withColumnRenamed("name_key", "_state_key"), on="_state_key", how="left"
    )
    state = F.when(F.col("_state_trim").isNull(), F.lit("Unknown")).otherwise(
        F.coalesce(F.col("canonical_state"), F.col("_state_trim"))
    )
    return joined.withColumn(out_col, state).drop("_state_key", "_state_trim", "canonical_state")


def canonical_state_map(raw_states: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per distinct raw state value with its canonical name."""
    distinct = raw_states.select(F.col("raw_state")).distinct()
    return canonicalize_state(distinct, "raw_state", lookup, "state").select("raw_state", "state")


# ---------------------------------------------------------------- market records

def _market_values(record: pa.MapArray, keep_spelling: bool) -> list[pa.Array]:
    """Values of every market field, in the order of ``MARKET_FIELDS``, for a column of raw records."""
    ends = record.offsets.to_numpy()
    first, n = ends[0], ends[-1] - ends[0]
    keys, values = record.keys.slice(first, n).dictionary_encode(), record.items.slice(first, n)
    trimmed = pc.utf8_trim(values, characters=WHITESPACE)
    filled = pc.greater(pc.binary_length(trimmed), 0).fill_null(False).to_numpy(zero_copy_only=False)
    aliases = [a for names in MARKET_FIELDS.values() for a in names]
    place = {a: i for i, a in enumerate(aliases)}
    known = np.array([place.get(k.strip(WHITESPACE).lower(), -1) for k in keys.dictionary.to_pylist()], dtype=np.int64)
    alias = known[keys.indices.to_numpy()]
    entry = np.flatnonzero(alias >= 0)
    found = np.full((len(record), len(aliases)), -1)
    # Of keys that clash in one record, the last one is written last and stays.
    found[np.repeat(np.arange(len(record)), np.diff(ends))[entry], alias[entry]] = entry
    out = []
    for names in MARKET_FIELDS.values():
        pick = np.full(len(record), -1)
        for a in reversed(names):
            at = found[:, place[a]]
            usable = at >= 0
            usable[usable] = filled[at[usable]]
            pick = np.where(usable, at, pick)
        out.append((values if keep_spelling else trimmed).take(pa.array(pick, mask=pick < 0)))
    return out


def market_fields(records: DataFrame, record_col: str = "record", keep_spelling: bool = False) -> DataFrame:
    """Pull the market fields out of a raw ``map<string,string>`` record.

    Keys are trimmed and lower-cased (on a clash the later key wins); each field
    takes its first non-blank alias. Values stay text; blank is null. They are
    trimmed unless ``keep_spelling`` asks for them as they came.

    Records are read as Arrow batches, a column at a time. Filters on the fields
    stay above this step, so each record is taken apart once.
    """
    others = [c for c in records.columns if c != record_col]
    schema = StructType([records.schema[c] for c in others] + [StructField(f, StringType()) for f in MARKET_FIELDS])

    def run(batches):
        for b in batches:
            fields = _market_values(b.column(record_col), keep_spelling)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), *fields], names=schema.names)

    ship_package(records.sparkSession)
    return records.mapInArrow(run, schema)


def validate_payloads(fetch_log: DataFrame, mandi_records: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """One validity verdict per landed fetch.

    Market fetches need success and at least one record; weather fetches need
    success and at least one payload with a ``daily`` block; other feeds need
    success. ``delivered`` counts records (market) or payloads (weather).
    """
    rec = mandi_records.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_records"))
    wx = weather_payloads.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count_if(F.col("daily").isNotNull()).alias("n_daily"),
    )
    j = fetch_log.join(rec, "fetch_id", "left").join(wx, "fetch_id", "left")
    feed = F.lower(trim_ws(F.col("feed")))
    delivered = (
        F.when(feed == "market", F.coalesce(F.col("n_records"), F.lit(0)))
        .when(feed == "weather", F.coalesce(F.col("n_payloads"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    usable = (
        F.when(feed == "market", F.coalesce(F.col("n_records"), F.lit(0)) > 0)
        .when(feed == "weather", F.coalesce(F.col("n_daily"), F.lit(0)) > 0)
        .otherwise(F.lit(True))
    )
    outcome = F.lower(trim_ws(F.col("outcome")))
    reason = (
        F.when(outcome == "success", F.when(~usable, F.lit("no_records")))
        .when(outcome == "empty", F.lit("empty"))
        .otherwise(F.lit("error"))
    )
    return j.select(
        "fetch_id",
        "feed",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        delivered.alias("delivered"),
        (delivered != F.coalesce(F.col("records_reported").cast("bigint"), F.lit(-1))).alias("count_mismatch"),
        "fetched_at",
    )


def market_candidates(
    mandi_records: DataFrame, verdicts: DataFrame, lookup: DataFrame, commodity: str | Column = "rice",
    fetch_log: DataFrame | None = None,
) -> DataFrame:
    """Typed market rows of valid fetches before deduplication, with drop reasons.

    ``_drop`` is ``other_commodity``, ``bad_date`` or null for rows that are kept.
    ``commodity`` is a name, which records without one count as too, or a condition on the column ``commodity``.
    ``fetch_log`` (one verdict per log row) bounds the verdict table's size for
    the broadcast check, so the verdicts are computed only inside the join.
    """
    valid = verdicts.where(F.col("valid") & (F.lower(F.col("feed")) == "market")).select("fetch_id", "fetched_at")
    rows = market_fields(spread(mandi_records.select("fetch_id", "position", "record"))).join(
        broadcast_if_small(valid, bound=fetch_log), "fetch_id", "inner"
    )
    is_commodity = commodity if isinstance(commodity, Column) else F.coalesce(F.lower(F.col("commodity")) == commodity.lower(), F.lit(True))
    date = parse_market_date(F.col("arrival_date"))
    rows = rows.withColumn("date", date).withColumn(
        "_drop",
        F.when(~is_commodity, F.lit("other_commodity")).when(F.col("date").isNull(), F.lit("bad_date")),
    )
    rows = canonicalize_state(rows, "state", lookup, "state")
    return rows.select(
        "fetch_id",
        "position",
        "fetched_at",
        "_drop",
        "date",
        "state",
        F.coalesce(title_runs(F.col("district")), F.lit("Unknown")).alias("district"),
        F.coalesce(title_runs(F.col("market")), F.lit("Unknown")).alias("market"),
        parse_number(F.col("arrivals")).alias("arrival_mt"),
        F.col("arrival_unit"),
        parse_number(F.col("min_price")).alias("min_price"),
        parse_number(F.col("max_price")).alias("max_price"),
        parse_number(F.col("modal_price")).alias("price_rs_per_qtl"),
    )


def clean_market(candidates: DataFrame, commodity_label: str = "Rice", tags: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicate typed market rows and add flags and tags.

    Per (date, state, district, market) the row of the earliest fetch wins,
    ordered by (fetched_at, fetch_id, position); those named in ``keep`` are passed on.
    The dedup is an aggregation, so Spark combines duplicates map-side before the shuffle.
    """
    tags = {**MARKET_TAGS, **(tags or {})}
    kept = candidates.where(F.col("_drop").isNull())
    payload = ["arrival_mt", "arrival_unit", "min_price", "max_price", "price_rs_per_qtl"]
    first = kept.groupBy("date", "state", "district", "market").agg(
        F.min(F.struct("fetched_at", "fetch_id", "position", *payload)).alias("_w")
    )
    price, lo, hi, arr = (F.col("_w.price_rs_per_qtl"), F.col("_w.min_price"), F.col("_w.max_price"), F.col("_w.arrival_mt"))
    return first.select(
        "date",
        "state",
        "district",
        "market",
        F.lit(commodity_label).alias("commodity"),
        arr.alias("arrival_mt"),
        F.coalesce(F.col("_w.arrival_unit"), F.lit("Tonnes")).alias("arrival_unit"),
        lo.alias("min_price"),
        hi.alias("max_price"),
        price.alias("price_rs_per_qtl"),
        *[F.lit(tags[k]).cast("string").alias(k) for k in ("primary_source", "secondary_source", "verification_status", "data_status", "notes")],
        _flag(price <= 500, price >= 15000, lo > hi, arr < 0).alias("is_suspicious"),
        *[F.col(f"_w.{c}") for c in keep],
    )


def market_drop_counts(candidates: DataFrame) -> list[Column]:
    """Aggregate expressions counting rows dropped per reason, for ``DataFrame.observe``."""
    return [
        F.count_if(F.col("_drop") == "bad_date").alias("dropped_bad_date"),
        F.count_if(F.col("_drop") == "other_commodity").alias("dropped_other_commodity"),
    ]


# ---------------------------------------------------------------- weather

WEATHER_DEFAULTS = {
    "rainfall_mm": 0.0,
    "temperature_mean_c": 25.0,
    "temperature_max_c": 30.0,
    "temperature_min_c": 20.0,
    "soil_moisture": 0.2,
    "evapotranspiration": 3.0,
}
_WEATHER_ARRAYS = {
    "temperature_mean_c": "temperature_2m_mean",
    "temperature_max_c": "temperature_2m_max",
    "temperature_min_c": "temperature_2m_min",
    "soil_moisture": "soil_moisture_0_to_7cm_mean",
    "evapotranspiration": "et0_fao_evapotranspiration",
}


def clean_weather(
    weather_payloads: DataFrame,
    fetch_log: DataFrame,
    primary_source: str = "Weather archive feed",
    data_status: str = "Derived",
) -> DataFrame:
    """One cleaned weather row per (date, state, district).

    Each payload's ``daily.time`` sets the rows; every measure takes the same
    array position, with a default for a missing element. A district-day seen in
    several payloads keeps the latest fetch (fetched_at, then payload_id);
    districts compare ignoring case. ``values_defaulted`` flags imputed rows.
    """
    fetched = fetch_log.select("fetch_id", "fetched_at")
    p = weather_payloads.join(broadcast_if_small(fetched), "fetch_id", "left")
    days = p.select(
        "payload_id", "fetched_at", "state", "district", "latitude", "longitude", "daily",
        F.posexplode(F.col("daily.time")).alias("pos", "day"),
    )
    rain_arr = F.when(F.col("daily.precipitation_sum").isNotNull(), F.col("daily.precipitation_sum")).otherwise(
        F.col("daily.rain_sum")
    )
    raw = {"rainfall_mm": F.get(rain_arr, F.col("pos"))}
    raw.update({k: F.get(F.col(f"daily.{a}"), F.col("pos")) for k, a in _WEATHER_ARRAYS.items()})
    cols = [F.coalesce(v, F.lit(WEATHER_DEFAULTS[k])).alias(k) for k, v in raw.items()]
    defaulted = F.lit(False)
    for v in raw.values():
        defaulted = defaulted | v.isNull()
    flat = days.select(
        parse_iso_date(F.col("day")).alias("date"),
        F.col("state"),
        trim_ws(F.col("district")).alias("district"),
        "latitude", "longitude", "fetched_at", "payload_id",
        *cols,
        defaulted.alias("values_defaulted"),
    ).where(F.col("date").isNotNull())
    measures = ["district", "latitude", "longitude", *WEATHER_DEFAULTS.keys(), "values_defaulted"]
    latest = flat.groupBy("date", "state", F.lower(F.col("district")).alias("_dkey")).agg(
        F.max(F.struct("fetched_at", "payload_id", *measures)).alias("_w")
    )
    m = F.month("date")
    normal = F.when(m.between(6, 9), F.lit(12.0)).otherwise(F.lit(1.5))
    rain = F.col("_w.rainfall_mm")
    tmean = F.col("_w.temperature_mean_c")
    return latest.select(
        "date",
        "state",
        F.col("_w.district").alias("district"),
        F.col("_w.latitude").alias("latitude"),
        F.col("_w.longitude").alias("longitude"),
        rain.alias("rainfall_mm"),
        normal.alias("normal_daily_rainfall_mm"),
        ((rain - normal) / normal * 100).alias("rainfall_deviation_percent"),
        tmean.alias("temperature_mean_c"),
        F.col("_w.temperature_max_c").alias("temperature_max_c"),
        F.col("_w.temperature_min_c").alias("temperature_min_c"),
        F.col("_w.soil_moisture").alias("soil_moisture"),
        F.col("_w.evapotranspiration").alias("evapotranspiration"),
        F.lit(primary_source).alias("primary_source"),
        F.lit(data_status).alias("data_status"),
        _flag(rain < 0, tmean < -10, tmean > 55).alias("is_suspicious"),
        F.col("_w.values_defaulted").alias("values_defaulted"),
    )


WEATHER_COLUMNS = [
    "date", "state", "district", "latitude", "longitude", "rainfall_mm", "normal_daily_rainfall_mm",
    "rainfall_deviation_percent", "temperature_mean_c", "temperature_max_c", "temperature_min_c",
    "soil_moisture", "evapotranspiration", "primary_source", "data_status", "is_suspicious",
]


# ---------------------------------------------------------------- government feeds

def clean_procurement(procurement_records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Canonical state, recomputed procurement value (tonnes x MSP x 10) and flags; repeats kept."""
    df = canonicalize_state(procurement_records, "state", lookup, "state")
    tonnes, msp = F.col("paddy_procured_mt"), F.col("msp_rs_per_qtl")
    return df.select(
        "marketing_year",
        "state",
        "paddy_procured_mt",
        "rice_equivalent_mt",
        "msp_rs_per_qtl",
        F.try_multiply(F.try_multiply(tonnes, msp), F.lit(10).cast("bigint")).alias("procurement_value_rs"),
        F.col("source").alias("primary_source"),
        "data_status",
        _flag(tonnes <= 0, msp <= 0).alias("is_suspicious"),
    )


def clean_stock(stock_records: DataFrame) -> DataFrame:
    """Stock as a percent of the buffer norm; rows with unparseable dates are dropped."""
    stock, norm = F.col("rice_stock_mt"), F.col("buffer_norm_mt")
    return stock_records.select(
        parse_iso_date(F.col("date")).alias("date"),
        "stock_type",
        stock.alias("rice_stock_mt"),
        norm.alias("buffer_norm_mt"),
        F.try_divide(stock * 100, F.when(norm != 0, norm)).alias("stock_vs_buffer_percent"),
        F.col("source").alias("primary_source"),
        "data_status",
        _flag(stock <= 0, norm <= 0).alias("is_suspicious"),
    ).where(F.col("date").isNotNull())


def clean_allocation(allocation_records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly allocations with canonical state and offtake ratio."""
    df = canonicalize_state(allocation_records, "state", lookup, "state")
    alloc, off = F.col("rice_allocated_mt"), F.col("rice_offtake_mt")
    return df.select(
        parse_iso_date(F.col("date")).alias("date"),
        "state",
        "scheme",
        alloc.alias("rice_allocated_mt"),
        off.alias("rice_offtake_mt"),
        F.try_divide(off, F.when(alloc != 0, alloc)).alias("offtake_to_allocation_ratio"),
        F.col("source").alias("primary_source"),
        "data_status",
        _flag(alloc <= 0, off < 0).alias("is_suspicious"),
    )


def clean_msp(msp_records: DataFrame) -> DataFrame:
    """Support prices with the grade title-cased per word; never suspicious; repeats kept."""
    return msp_records.select(
        "marketing_year",
        title_runs(trim_ws(F.col("paddy_type"))).alias("paddy_type"),
        "msp_rs_per_qtl",
        F.col("source").alias("primary_source"),
        "data_status",
        F.lit(False).alias("is_suspicious"),
    )


# ---------------------------------------------------------------- price export

def clean_price_export(lines: DataFrame, low: float = 10.0, high: float = 150.0) -> DataFrame:
    """Daily mean price per kg and total arrivals per market from CSV export lines.

    Dates are day-first; numeric cells give their first number; lines with a
    price per kg (modal / 100) outside [low, high] are dropped. Commodity is ignored.
    """
    from grainlens.functions.dates import parse_export_date
    from grainlens.functions.numbers import first_number

    typed = lines.select(
        parse_export_date(F.col("arrival_date")).alias("date"),
        title_runs(trim_ws(F.col("state"))).alias("state"),
        title_runs(trim_ws(F.col("district"))).alias("district"),
        title_runs(trim_ws(F.col("market"))).alias("market"),
        (first_number(F.col("modal_price")) / 100).alias("price_per_kg"),
        first_number(F.col("arrivals_tonnes")).alias("arrivals_tonnes"),
    ).where(F.col("date").isNotNull() & F.col("price_per_kg").between(low, high))
    return typed.groupBy("date", "state", "district", "market").agg(
        F.avg("price_per_kg").alias("price_per_kg"),
        F.coalesce(F.sum("arrivals_tonnes"), F.lit(0.0)).alias("arrivals_tonnes"),
    )


# ---------------------------------------------------------------- production workbook

FINANCIAL_YEARS = ["2021-22", "2022-23", "2023-24", "2024-25", "2025-26"]
ADVANCE_ESTIMATE_YEAR = "2025-26"
LAKH = 100_000.0


def _sheet_number(c: Column) -> Column:
    """Cell text to double with commas dropped; anything unparseable is 0."""
    from grainlens.functions.numbers import decimal_text

    return F.coalesce(decimal_text(trim_ws(F.translate(c, ",", ""))), F.lit(0.0))


def sheet_labels(rows: DataFrame, header_rows: int = 7) -> DataFrame:
    """Workbook rows below the header as ``file, row_no, crop, state, season, cells``, none dropped.

    Merged crop and state labels are carried down within their file (one file is one workbook, so the
    window is workbook-sized); ``cells`` are those after the three labels.
    """
    from grainlens.functions.text import scrub_label
    from grainlens.operators.panel import fill_down

    cells = F.coalesce("cells", F.array().cast("array<string>"))
    data = rows.where(F.col("row_no") >= header_rows).select(
        "file", "row_no",
        *[scrub_label(F.get(cells, i)).alias(name) for i, name in enumerate(("crop", "state", "season"))],
        F.slice(cells, 4, F.size(cells)).alias("cells"),
    )
    return fill_down(data, ["crop", "state"], "file", "row_no")


def clean_production_sheet(rows: DataFrame, header_rows: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """Production table from workbook rows: fill merged labels, unpivot five years, convert lakh units.

    Rows with ``row_no >= header_rows`` are data. A data row left without a state raises an error.
    ``carried`` names those of ``file`` and ``row_no`` to return too.
    """
    data = sheet_labels(rows, header_rows)
    keep = (
        F.col("season").isNotNull()
        & (F.lower(F.col("season")) != "total")
        & F.coalesce(F.lower(F.col("state")) != "all india", F.lit(True))
    )
    data = data.where(keep).withColumn(
        "state",
        F.when(F.col("state").isNull(), F.raise_error(F.lit("production sheet data row without a state"))).otherwise(F.col("state")),
    )
    years = F.array(*[
        F.struct(
            F.lit(fy).alias("financial_year"),
            _sheet_number(F.get(F.col("cells"), i)).alias("area"),
            _sheet_number(F.get(F.col("cells"), 5 + i)).alias("production"),
            _sheet_number(F.get(F.col("cells"), 10 + i)).alias("yield_kg_ha"),
        )
        for i, fy in enumerate(FINANCIAL_YEARS)
    ])
    long = data.select(
        *carried, title_runs(F.col("state")).alias("state"),
        F.coalesce(title_runs(F.col("crop")), F.lit("Rice")).alias("crop"),
        title_runs(F.col("season")).alias("season"),
        F.inline(years),
    )
    area, prod = F.col("area") * LAKH, F.col("production") * LAKH
    return long.select(
        *carried, "state", "crop", "season", "financial_year",
        area.alias("area_ha"),
        prod.alias("production_mt"),
        "yield_kg_ha",
        F.when(F.col("financial_year") == ADVANCE_ESTIMATE_YEAR, "Advance_Estimate").otherwise("Final").alias("data_status"),
        _flag((area <= 0) & (prod > 0), area < 0, prod < 0).alias("is_suspicious"),
    )


# ---------------------------------------------------------------- geocoding

def geocode_locations(locations: DataFrame, location_cache: DataFrame, geocoder_responses: DataFrame) -> DataFrame:
    """Resolve (state, district) pairs from the cache, else from the latest geocoder reply.

    A cache row with status Success or Not_Found is a hit (earliest ``cached_at``
    wins). Misses take the first home-country candidate of the pair's latest
    reply (Success), else Not_Found with null coordinates; their source is geocoder.
    """
    loc = locations.select("state", "district").distinct().withColumns(
        {"_sk": fold_key(F.col("state")), "_dk": fold_key(F.col("district"))}
    )
    cache = location_cache.where(F.col("geocoding_status").isin("Success", "Not_Found")).select(
        fold_key(F.col("state")).alias("_sk"), fold_key(F.col("district")).alias("_dk"),
        "cached_at", "latitude", "longitude", "geocoding_name", "geocoding_status",
    ).groupBy("_sk", "_dk").agg(
        # A row without a time still is a hit; it counts as the latest. Equal times go to the smallest values.
        F.min(F.struct(F.col("cached_at").isNull().alias("undated"), "cached_at", (F.col("geocoding_status") != "Success").alias("missed"), "latitude", "longitude", "geocoding_name", "geocoding_status")).alias("_c")
    )
    home = F.get(F.filter(F.col("results"), lambda c: (c["country_code"] == "IN") | (c["country"] == "India")), 0)
    replies = geocoder_responses.select(
        fold_key(F.col("state")).alias("_sk"), fold_key(F.col("district")).alias("_dk"),
        "requested_at", "response_id", home.alias("_home"),
    ).groupBy("_sk", "_dk").agg(
        F.max_by(F.col("_home"), F.struct("requested_at", "response_id")).alias("_g")
    )
    j = loc.join(broadcast_if_small(cache), ["_sk", "_dk"], "left").join(broadcast_if_small(replies), ["_sk", "_dk"], "left")
    hit = F.col("_c").isNotNull()
    found = F.col("_g").isNotNull()
    return j.select(
        "state", "district",
        F.when(hit, F.col("_c.latitude")).when(found, F.col("_g.latitude")).alias("latitude"),
        F.when(hit, F.col("_c.longitude")).when(found, F.col("_g.longitude")).alias("longitude"),
        F.when(hit, F.col("_c.geocoding_name")).when(found, F.col("_g.name")).alias("geocoding_name"),
        F.when(hit, F.col("_c.geocoding_status")).when(found, "Success").otherwise("Not_Found").alias("geocoding_status"),
        F.when(hit, "cache").otherwise("geocoder").alias("source"),
    )


def new_cache_rows(locations: DataFrame, location_cache: DataFrame, geocoder_responses: DataFrame) -> DataFrame:
    """Cache rows for places that the cache lacks and the geocoder has answered for.

    The latest reply decides: its first candidate in the home country gives Success,
    and none gives Not_Found without coordinates. Places that differ only in case or
    padding share one row. Places without a reply give none, so they are asked for again.
    """
    keys = [fold_key(F.col("state")).alias("_sk"), fold_key(F.col("district")).alias("_dk")]
    missed = geocode_locations(locations, location_cache, geocoder_responses).where("source = 'geocoder'")
    answered = geocoder_responses.select(*keys).distinct()
    first = missed.groupBy(*keys).agg(F.min(F.struct("state", "district", "latitude", "longitude", "geocoding_name", "geocoding_status")).alias("_r"))
    return first.join(answered, ["_sk", "_dk"], "left_semi").select(
        "_r.state", "_r.district", "_r.latitude", "_r.longitude",
        F.when(F.col("_r.geocoding_status") == "Success", F.col("_r.geocoding_name")).otherwise(F.col("_r.district")).alias("geocoding_name"),
        "_r.geocoding_status", F.lit("geocoder").alias("source"),
    )


def geocode_audit(location_cache: DataFrame) -> DataFrame:
    """Counts of cached locations, those with a Success row and those only Not_Found."""
    per_loc = location_cache.groupBy(fold_key(F.col("state")), fold_key(F.col("district"))).agg(
        F.bool_or(F.col("geocoding_status") == "Success").alias("_s"),
        F.bool_or(F.col("geocoding_status") == "Not_Found").alias("_n"),
    )
    return per_loc.agg(
        F.count(F.lit(1)).alias("cached"),
        F.count_if(F.col("_s")).alias("success"),
        F.count_if(F.col("_n") & ~F.col("_s")).alias("not_found"),
    )
