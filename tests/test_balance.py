"""Comparisons across feeds, with results worked out by hand. All rows here are made up for the tests."""

import datetime as dt

from grainlens.operators import balance, cleaning
from grainlens.sources.tables import SCHEMAS

MARKET = "date date, state string, district string, market string, arrival_mt double, price_rs_per_qtl double, is_suspicious boolean"
LOOKUP = "name_key string, canonical_state string"
OCT, SEP = dt.date(2025, 10, 1), dt.date(2025, 9, 30)


def test_prices_of_both_sources_meet_under_canonical_names(spark):
    market = spark.createDataFrame([(OCT, "Punjab", "Moga", "A", 1.0, 3000.0, False), (OCT, "Punjab", "Moga", "B", 1.0, 0.0, True), (OCT, "Punjab", "Unknown", "C", 1.0, None, False)], MARKET)
    export = spark.createDataFrame(
        [(OCT, "Pb", "Moga", "A", 30.0), (OCT, "Punjab", "Moga", "A", 36.0), (OCT, "Punjab", "Moga", "B", 20.0), (OCT, "Punjab", " ", "C", 20.0), (SEP, None, "Moga", "A", 20.0)],
        "date date, state string, district string, market string, price_per_kg double",
    )
    lookup = spark.createDataFrame([("pb", "Punjab"), ("punjab", "Punjab")], LOOKUP)
    rows = {(r.date, r.state, r.market): tuple(r)[4:] for r in balance.reconcile_prices(export, market, lookup).collect()}
    assert rows == {
        (OCT, "Punjab", "A"): ("both", 33.0, 30.0, 10.0),
        (OCT, "Punjab", "B"): ("both", 20.0, 0.0, None),
        (OCT, "Punjab", "C"): ("both", 20.0, None, None),
        (SEP, "Unknown", "A"): ("export_only", 20.0, None, None),
    }


def test_supply_is_summed_per_state_and_marketing_year(spark):
    market = spark.createDataFrame([(SEP, "Punjab", "Moga", "A", 2.0, 1.0, False), (OCT, "Punjab", "Moga", "A", 3.0, 1.0, True), (OCT, "Punjab", "Moga", "B", None, 1.0, False)], MARKET)
    production = spark.createDataFrame([("Pb", "Rice", "2025-26", 5.0), ("Pb", "Rice", "2025-26", 5.0), ("Pb", "Wheat", "2025-26", 9.0)], "state string, crop string, financial_year string, production_mt double")
    procurement = spark.createDataFrame([("2025-26", "Punjab", 7, None), ("2025-26", "Punjab", 6, 4)], "marketing_year string, state string, paddy_procured_mt long, rice_equivalent_mt long")
    allocation = spark.createDataFrame([(OCT, "Assam", 1.0, None), (OCT, "Assam", 1.0, None), (None, "Assam", 8.0, 1.0)], "date date, state string, rice_allocated_mt double, rice_offtake_mt double")
    found = balance.supply_balance(market, production, procurement, allocation, spark.createDataFrame([("pb", "Punjab")], LOOKUP))
    assert {(r.marketing_year, r.state): tuple(r)[2:] for r in found.collect()} == {
        ("2024-25", "Punjab"): (2.0, None, None, None, None, None),
        ("2025-26", "Punjab"): (3.0, 10.0, 7, 4, None, None),
        ("2025-26", "Assam"): (None, None, None, None, 2.0, None),
        (None, "Assam"): (None, None, None, None, 8.0, 1.0),
    }


def test_paddy_is_compared_with_the_support_price_of_its_year(spark):
    day = lambda n, price, odd=False: (dt.date(2025, 10, n), "Punjab", "Moga", "A", 1.0, price, odd)
    paddy = spark.createDataFrame([day(1, 2000.0), day(2, 2200.0), day(3, 2300.0), day(4, None), day(5, 1.0, True), (SEP, "Punjab", "Moga", "A", 1.0, 900.0, False)], MARKET)
    msp = spark.createDataFrame([("2025-26", "Common", 2300.0), ("2025-26", "Grade A", 2500.0)], "marketing_year string, paddy_type string, msp_rs_per_qtl double")
    rows = {r.marketing_year: tuple(r)[2:] for r in balance.support_gap(paddy, msp).collect()}
    assert rows == {"2025-26": (3, 6500 / 3, 2300.0, 2, 200.0), "2024-25": (1, 900.0, None, None, None)}


def test_the_geocoder_fills_gaps_of_the_cache_once(spark):
    places = spark.createDataFrame([("Punjab", "Moga"), ("Punjab", "MOGA"), ("Punjab", "Abroad"), ("Punjab", "Open"), ("Punjab", "Known")], "state string, district string")
    cache = spark.createDataFrame([("punjab", "known", 1.0, 2.0, "Known", "Success", "manual", None)], SCHEMAS["location_cache"])
    day = lambda n: dt.datetime(2026, 1, n)
    home, abroad = ("Moga City", "India", None, 30.8, 75.2), ("Elsewhere", "Peru", "PE", 1.0, 1.0)
    replies = spark.createDataFrame([(1, "punjab", "moga ", day(1), []), (2, "Punjab", "Moga", day(2), [abroad, home]), (3, "Punjab", "Abroad", day(1), [home]), (4, "Punjab", "Abroad", day(1), [])], SCHEMAS["geocoder_responses"])
    new = cleaning.new_cache_rows(places, cache, replies)
    assert sorted(map(tuple, new.collect())) == [
        ("Punjab", "Abroad", None, None, "Abroad", "Not_Found", "geocoder"),
        ("Punjab", "MOGA", 30.8, 75.2, "Moga City", "Success", "geocoder"),
    ]
    assert cleaning.new_cache_rows(places, cache.unionByName(new, allowMissingColumns=True), replies).count() == 0


def test_merged_labels_stay_within_their_file(spark):
    rows = [("a", 6, ["Title", "Nowhere"]), ("a", 7, ["Ri\tce", " Punjab ", "Kharif", "1", "-"]), ("a", 8, ["", " ", "Rabi"]), ("a", 9, ["Note: see  page"]), ("b", 7, [None, None, "Total", "2"]), ("b", 8, None)]
    found = cleaning.sheet_labels(spark.createDataFrame(rows, SCHEMAS["production_sheet"]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("a", 7, "Rice", "Punjab", "Kharif", ["1", "-"]),
        ("a", 8, "Rice", "Punjab", "Rabi", []),
        ("a", 9, "Note: see page", "Punjab", None, []),
        ("b", 7, None, None, "Total", ["2"]),
        ("b", 8, None, None, None, []),
    ]
