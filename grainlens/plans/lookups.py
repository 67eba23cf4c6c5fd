"""Lookup and report queries: scopes, live-vs-history, location lists, overviews, outlooks and risk views.

Lookups are answered for a whole table of requests at once, so one plan serves
every request instead of one scan per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from grainlens.functions.sizing import broadcast_if_small
from grainlens.functions.text import fold_key, trim_ws
from grainlens.operators import cleaning, scope
from grainlens.operators.features import SERIES
from grainlens.plans import common
from grainlens.plans.ingest import resolve_coordinates
from grainlens.plans.warnings import classify_warnings, warnings_with_inputs
from grainlens.session import new_scratch
from grainlens.sources.tables import Tables
from grainlens.streaming.arrivals import run_arrival_alerts
from grainlens.streaming.sync import LIVE_COLUMNS, latest_snapshot, normalize_live, run_sync, sync_live as run_sync_live

HORIZON_STEPS = (7, 15, 30)


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return common.market(spark, folder).select(*SERIES).distinct()


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests built from the data: every location, each with an unknown market, and an unknown state."""
    return scope.requests_from_locations(_locations(spark, folder))


def narrow_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Locations each lookup request selects, in lenient and strict mode, with the level matched."""
    locs = _locations(spark, folder)
    reqs = scope.requests_from_locations(locs)
    parts = []
    for mode in ("lenient", "strict"):
        flagged = scope.scope_flags(reqs, locs, mode)
        rows = scope.scope_rows(flagged, locs)
        parts.append(rows.select(
            "request_id", F.lit(mode).alias("mode"),
            F.col("loc_state").alias("state"), F.col("loc_district").alias("district"), F.col("loc_market").alias("market"),
            scope.matched_level().alias("matched_level"),
        ))
    return parts[0].unionByName(parts[1])


def sync_live(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed market fetches; the final live snapshot."""
    return run_sync_live(spark, f"{folder}/mandi_records.parquet", Tables(spark, folder).fetch_log)


def sync_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed market fetches; what each of them did to the live snapshot."""
    root = new_scratch(spark, "live-history")
    return run_sync(spark, f"{folder}/mandi_records.parquet", Tables(spark, folder).fetch_log, root, f"{root}/_checkpoint").history(spark)


def alert_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed market fetches; alerts for prices that were high by what was known when they arrived."""
    t = Tables(spark, folder)
    return run_arrival_alerts(spark, f"{folder}/mandi_records.parquet", t.fetch_log, common.lookup(spark, folder), new_scratch(spark, "arrival-alerts"))


def run_alert_on_arrival(spark: SparkSession, landing: str, folder: str, root: str) -> int:
    """Judge the prices of record files that landed since the last run; tables are kept below ``root``. Returns the number of alerts."""
    return run_arrival_alerts(spark, landing, Tables(spark, folder).fetch_log, common.lookup(spark, folder), root).count()


def run_live_snapshot(spark: SparkSession, landing: str, folder: str, root: str) -> int:
    """Refresh the live snapshot below ``root`` from record files that landed since the last run. Returns its number of rows."""
    return run_sync(spark, landing, Tables(spark, folder).fetch_log, root, f"{root.rstrip('/')}/_checkpoint").snapshot(spark).count()


def live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The live snapshot (same result as the streaming refresh, computed as a batch plan)."""
    t = Tables(spark, folder)
    return latest_snapshot(t.mandi_records, t.fetch_log)


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a valid market fetch in live-snapshot form, defaults applied.

    This is the normalisation each refresh applies to one fetch, run over all
    landed fetches at once; duplicates across fetches are kept.
    """
    t = Tables(spark, folder)
    valid = common.verdicts(spark, folder).where(F.col("valid") & (F.lower(F.col("feed")) == "market"))
    recs = t.mandi_records.join(broadcast_if_small(valid.select("fetch_id", "fetched_at"), bound=t.fetch_log), "fetch_id")
    return normalize_live(recs).select(*LIVE_COLUMNS)


def _live_canonical(spark: SparkSession, folder: str) -> DataFrame:
    live = live_snapshot(spark, folder).withColumnRenamed("state", "raw_state")
    return cleaning.canonicalize_state(live, "raw_state", common.lookup(spark, folder), "state")


def prefer_live(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, live snapshot rows when the state has any, else its history rows."""
    live = _live_canonical(spark, folder).select(
        "state", "district", "market", F.col("arrival_date").alias("date_text"),
        F.col("modal_price").alias("price"), F.lit("live").alias("origin"),
    )
    hist = common.market(spark, folder).select(
        "state", "district", "market", F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        F.col("price_rs_per_qtl").alias("price"), F.lit("history").alias("origin"),
    )
    live_states = live.select(fold_key(F.col("state")).alias("_sk")).distinct()
    hist_only = hist.withColumn("_sk", fold_key(F.col("state"))).join(broadcast_if_small(live_states), "_sk", "left_anti").drop("_sk")
    return live.unionByName(hist_only)


def _places(spark: SparkSession, folder: str) -> DataFrame:
    live = _live_canonical(spark, folder).select("state", "district", "market")
    return live.unionByName(_locations(spark, folder)).select(
        "state", trim_ws(F.col("district")).alias("district"), trim_ws(F.col("market")).alias("market")
    )


def list_states(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct canonical states of the live snapshot, the warnings and the state list."""
    seed = Tables(spark, folder).state_profile.select("state")
    states = _places(spark, folder).select("state").unionByName(seed)
    return states.where(F.col("state") != "Unknown").distinct().orderBy("state")


def list_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed districts of each state from the live snapshot and warnings."""
    return _places(spark, folder).select("state", "district").distinct().orderBy("state", "district")


def list_markets(spark: SparkSession, folder: str, district: str | None = None) -> DataFrame:
    """Distinct trimmed markets of each state and district; an optional exact district filter."""
    p = _places(spark, folder)
    if district is not None:
        p = p.where(F.col("district") == district)
    return p.select("state", "district", "market").distinct().orderBy("state", "district", "market")


def scoped_requests(spark: SparkSession, folder: str, all_label: str = "all", market_needs_district: bool = False) -> DataFrame:
    """Every lookup request with the ``scope`` that it selects leniently, and the level of that."""
    locs = _locations(spark, folder)
    flagged = scope.scope_flags(scope.requests_from_locations(locs), locs, "lenient", market_needs_district=market_needs_district)
    return scope.request_scopes(flagged).select("request_id", "state", "scope", scope.matched_level(all_label).alias("matched_level"))


def latest_by_scope(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``scope, as_of`` and the mean of each column over the scope's rows on its latest date."""
    daily = scope.scope_aggregate(rows, ["date"], *(F.avg(c).alias(c) for c in columns))
    return daily.groupBy("scope").agg(F.max(F.col("date")).alias("as_of"), F.max_by(F.struct(*columns), "date").alias("_latest")).select("scope", "as_of", "_latest.*")


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: mean live price in the lenient scope, else the state's historical mean; method and status."""
    live = scope.scope_aggregate(_live_canonical(spark, folder).select(*SERIES, "modal_price"), [], F.avg("modal_price").alias("_live"))
    hist = common.market(spark, folder).groupBy(fold_key(F.col("state")).alias("_rs")).agg(F.avg("price_rs_per_qtl").alias("_hist"))
    reqs = scoped_requests(spark, folder).withColumn("_rs", fold_key(F.col("state")))
    out = reqs.join(live, "scope", "left").join(broadcast_if_small(hist), "_rs", "left")
    is_live = F.col("_live").isNotNull()
    return out.select(
        "request_id", "matched_level",
        F.when(is_live, F.col("_live")).otherwise(F.col("_hist")).alias("current_price"),
        F.when(is_live, "live").otherwise("historical").alias("price_method"),
        F.when(is_live, "LIVE").otherwise("HISTORICAL").alias("source_status"),
    )


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: current price (live, else historical), method, source status and boosted forecasts
    of the request's re-anchored feature vector.
    """
    from grainlens.plans.models import location_forecast

    fc = location_forecast(spark, folder).drop("anchor_price")
    out = current_prices(spark, folder).join(fc, "request_id", "left")
    return out.select(
        "request_id", "matched_level", "current_price", "price_method", "source_status",
        *[(F.col(f"forecast_{h}d") if f"forecast_{h}d" in fc.columns else F.lit(None).cast("double")).alias(f"forecast_{h}d")
          for h in HORIZON_STEPS],
    )


def price_outlook(spark: SparkSession, folder: str, horizons=HORIZON_STEPS, history_points: int = 60) -> DataFrame:
    """Per request and horizon: the latest 60 mean prices of the lenient scope and one forecast point."""
    bad = [h for h in horizons if h not in HORIZON_STEPS]
    if bad:
        raise ValueError(f"unsupported forecast horizons {bad}; use 7, 15 or 30")
    means = [F.avg("current_price").alias("price"), *(F.avg(f"forecast_{h}d").alias(f"f{h}") for h in horizons)]
    daily = scope.scope_aggregate(classify_warnings(spark, folder), ["date"], *means).where("price is not null")
    recent = daily.withColumn("_rn", F.row_number().over(Window.partitionBy("scope").orderBy(F.col("date").desc()))).where(F.col("_rn") <= history_points)
    points = [F.struct(F.lit(h).alias("horizon"), F.date_add("date", h).alias("date"), F.col(f"f{h}").alias("price"), F.lit("forecast").alias("kind")) for h in horizons]
    points = F.when(F.col("_rn") == 1, F.array(*points)).otherwise(F.slice(F.array(*points), 1, 0))
    shown = F.concat(F.transform(F.array(*map(F.lit, horizons)), lambda h: F.struct(h.alias("horizon"), F.col("date"), F.col("price"), F.lit("history").alias("kind"))), points)
    return scoped_requests(spark, folder).select("request_id", "scope").join(recent, "scope").select("request_id", F.inline(shown))


def scope_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices, arrivals, forecasts and warnings of the nation and every state, district and market (a written stage)."""
    return common.stage(spark, folder, "scope_summary", lambda: scope.scope_summary(warnings_with_inputs(spark, folder)))


def risk_alerts(spark: SparkSession, folder: str, state: str | None = None, level: str | None = None, keep: int = 100) -> DataFrame:
    """Warnings filtered by state and level; the last ``keep`` rows in (state, district, market, date) order."""
    w = classify_warnings(spark, folder)
    if state is not None:
        w = w.where(fold_key(F.col("state")) == state.strip().lower())
    if level is not None:
        w = w.where(fold_key(F.col("warning_level")) == level.strip().lower())
    order = ["state", "district", "market", "date"]
    tail = w.orderBy(*[F.col(c).desc() for c in order]).limit(keep)
    return tail.select("date", "state", "district", "market", "current_price", "warning_level", "spike_score", "expected_change_percent").orderBy(*order)


def risk_points(spark: SparkSession, folder: str, state: str | None = None, district: str | None = None,
                market: str | None = None, keep: int = 150) -> DataFrame:
    """Latest warning per series within a strict scope, with coordinates and price pressure; first 150."""
    w = classify_warnings(spark, folder)
    for col, val in (("state", state), ("district", district), ("market", market)):
        if val is not None:
            w = w.where(fold_key(F.col(col)) == val.strip().lower())
    latest = w.groupBy(*SERIES).agg(F.max_by(F.struct("current_price", "forecast_7d", "warning_level"), F.col("date")).alias("_r"))
    coords = resolve_coordinates(spark, folder)
    j = latest.join(broadcast_if_small(coords), ["state", "district"], "left")
    price = F.col("_r.current_price")
    fc = F.coalesce(F.col("_r.forecast_7d"), price * 1.01)
    out = j.select(
        *SERIES, "latitude", "longitude", price.alias("current_price"), fc.alias("forecast_7d"),
        F.coalesce(F.col("_r.warning_level"), F.lit("NORMAL")).alias("warning_level"),
        (F.abs(fc - price) / F.greatest(price, F.lit(1.0)) * 100).alias("pressure"),
    )
    return out.orderBy(*SERIES).limit(keep)


VECTOR_FEATURES = [
    "price_rs_per_qtl", "arrival_mt", "price_lag_1", "price_lag_7", "price_rolling_mean_7", "price_rolling_mean_30", "price_rolling_std_30",
]


def location_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: the mean feature vector of the matched scope on its latest date, and the true level."""
    from grainlens.operators import features as feat

    m = feat.price_rolling(feat.price_lags(common.market(spark, folder), lags=(1, 7)), means=(7, 30), stds=(30,))
    requests = scoped_requests(spark, folder, "national", market_needs_district=True)
    return requests.join(latest_by_scope(m, VECTOR_FEATURES), "scope").select("request_id", "matched_level", "as_of", *VECTOR_FEATURES)
