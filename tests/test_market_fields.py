import datetime as dt

from pyspark.sql import functions as F

from grainlens.operators import cleaning

SCHEMA = "fetch_id bigint, position int, record map<string,string>"


def test_fields_take_the_first_filled_alias_and_the_last_of_clashing_keys(spark):
    rows = spark.createDataFrame([
        (1, 0, {"State": " A ", "state_name": "B", "DISTRICT": "x", " district ": " y\t"}),
        (2, 0, {"state": " ", "State_Title": "C", "mandi": "m", "MODALPRICE": None}),
        (3, 0, None),
        (4, 0, {}),
    ], SCHEMA)
    found = {r.fetch_id: r for r in cleaning.market_fields(rows).collect()}
    assert found[1][2:5] == ("A", "y", None) and found[2][2:5] == ("C", None, "m")
    assert set(found[3][2:]) == set(found[4][2:]) == {None} and found[2].modal_price is None
    kept = cleaning.market_fields(rows, keep_spelling=True).where("fetch_id = 1").first()
    assert (kept.state, kept.district) == (" A ", " y\t")


def test_records_are_taken_apart_once(spark):
    """A filter on a field must not search the raw record again."""
    records = spark.createDataFrame([(1, 0, {"state": "A", "date": "1/2/2024"}), (1, 1, {"commodity": "wheat", "date": "1/2/2024"})], SCHEMA)
    verdicts = spark.createDataFrame([(1, "market", True, dt.datetime(2024, 2, 1))], "fetch_id bigint, feed string, valid boolean, fetched_at timestamp")
    lookup = spark.createDataFrame([("a", "A")], "name_key string, canonical_state string")
    market = cleaning.clean_market(cleaning.market_candidates(records, verdicts, lookup))
    plan = market._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "Filter" in line] and not [line for line in plan if "Filter" in line and "map_keys" in line]
    assert market.select("state", F.col("date").cast("string")).collect() == [("A", "2024-02-01")]
