"""Results follow the landed tables, and odd rows keep their defined meaning. All rows here are made up for the tests."""

import datetime as dt

import pytest

from grainlens.operators.cleaning import geocode_locations
from grainlens.operators.panel import market_panel, resolve_coordinates
from grainlens.operators.quality import feed_status
from grainlens.plans import common, ingest
from grainlens.sources.tables import SCHEMAS


def test_a_changed_input_gives_new_results(spark, tmp_path):
    folder = str(tmp_path)
    for rows in ([(1,)], [(2,), (3,)]):
        spark.createDataFrame([(n, "market", None, dt.datetime(2026, 1, n), "success", None, 1, "x") for n, in rows], SCHEMAS["fetch_log"]).write.mode("overwrite").parquet(f"{folder}/fetch_log.parquet")
        staged = common.stage(spark, folder, "fetches", lambda: spark.read.parquet(f"{folder}/fetch_log.parquet").select("fetch_id"))
        assert sorted(staged.collect()) == rows


def test_every_spelling_of_a_state_is_kept(spark, tmp_path):
    records = [(i, 1, i, r) for i, r in enumerate([{"State": " Punjab "}, {"state_name": "Punjab", "State": " "}, {"STATE": "pb"}, {"Market": "x"}, {"State": "Else\t"}])]
    spark.createDataFrame(records, SCHEMAS["mandi_records"]).write.parquet(f"{tmp_path}/mandi_records.parquet")
    spark.createDataFrame([("Punjab", ["PB"], None, None, None, None)], SCHEMAS["state_profile"]).write.parquet(f"{tmp_path}/state_profile.parquet")
    found = {r.raw_state: r.state for r in ingest.canonical_state(spark, str(tmp_path)).collect()}
    assert found == {" Punjab ": "Punjab", "Punjab": "Punjab", "pb": "Punjab", None: "Unknown", "Else\t": "Else"}


def test_a_cached_place_without_a_time_is_a_hit(spark):
    places = spark.createDataFrame([("Punjab", "Moga")], "state string, district string")
    cache = spark.createDataFrame([("Punjab", "moga", 30.8, 75.2, "Moga", "Success", "manual", None)], SCHEMAS["location_cache"])
    row = geocode_locations(places, cache, spark.createDataFrame([], SCHEMAS["geocoder_responses"])).first()
    assert (row.geocoding_status, row.source, row.latitude) == ("Success", "cache", 30.8)
    assert resolve_coordinates(places, cache, spark.createDataFrame([], SCHEMAS["state_profile"])).first().level == "district"


def test_a_panel_needs_market_rows(spark):
    nothing = spark.createDataFrame([], "state string, district string")
    with pytest.raises(ValueError, match="empty"):
        market_panel(nothing, nothing, nothing)


def test_a_feed_is_live_if_anything_was_delivered(spark):
    log = spark.createDataFrame([(1, "weather", None, dt.datetime(2026, 1, 1), "success", None, 2, "x")], SCHEMAS["fetch_log"])
    verdicts = spark.createDataFrame([(1, False, "no_records", 2)], "fetch_id long, valid boolean, reason string, delivered long")
    dates = spark.createDataFrame([], "fetch_id long, max_date date")
    row = feed_status(log, verdicts, dates, dates).first()
    assert (row.status, row.record_count) == ("LIVE", 2)
