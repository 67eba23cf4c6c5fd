import datetime as dt
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grainlens.plans import common, lookups
from grainlens.streaming.arrivals import run_arrival_alerts

LOG = "fetch_id bigint, feed string, commodity string, fetched_at timestamp, outcome string, error_reason string, records_reported int, file_path string"


def _land(folder, fetch_id, prices):
    """Land one fetch of made-up prices as one file: (day of January, price) for one market."""
    folder.mkdir(exist_ok=True)
    records = [[("State", "Punjab"), ("District", "Moga"), ("Market", "Moga"), ("Arrival_Date", f"{day:02}/01/2026"), ("Modal_Price", str(price))] for day, price in prices]
    pq.write_table(pa.table({
        "record_id": pa.array([fetch_id * 100 + i for i in range(len(records))], pa.int64()),
        "fetch_id": pa.array([fetch_id] * len(records), pa.int64()),
        "position": pa.array(range(len(records)), pa.int32()),
        "record": pa.array(records, pa.map_(pa.string(), pa.string())),
    }), folder / f"fetch{fetch_id}.parquet")


def test_alerts_stay_as_raised_over_batches_and_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    outcomes = ["success"] * 4 + ["error"]
    log = spark.createDataFrame([(n, "market", "Rice", dt.datetime(2026, 2, n), outcome, None, 1, "f") for n, outcome in enumerate(outcomes, 1)], LOG)
    states = spark.createDataFrame([("punjab", "Punjab")], common.cleaning.state_lookup(spark.createDataFrame([("Punjab", [""])], "state string, aliases array<string>")).schema)
    fetches = {
        1: [(1, 3000), (2, 3100), (3, 20000)],  # the last is suspicious: no alert, and no part of a baseline
        2: [(5, 3300), (3, 3050)],  # day 3 is taken
        3: [(4, 9000), (2, 9000), (6, 3200)],  # day 4 comes after day 5, which keeps its alert; day 2 is taken
        4: [(7, "n/a"), (8, 3200)],
        5: [(9, 14000)],  # the fetch failed
    }
    for n in (1, 2, 3):
        _land(landing, n, fetches[n])
    run_arrival_alerts(spark, str(landing), log, states, str(tmp_path / "steps"), max_files_per_trigger=1)
    for n in (4, 5):
        _land(landing, n, fetches[n])
    steps = run_arrival_alerts(spark, str(landing), log, states, str(tmp_path / "steps"), max_files_per_trigger=1).collect()
    whole = run_arrival_alerts(spark, str(landing), log, states, str(tmp_path / "whole")).collect()
    assert sorted(steps) == sorted(whole)
    assert [(r.date.day, r.fetch_id, r.baseline_mean, r.baseline_count, r.warning_level) for r in sorted(steps)] == [(4, 3, 3050.0, 2, "HIGH RISK"), (5, 2, 3050.0, 2, "HIGH RISK")]
    assert round(sorted(steps)[1].spike_score, 6) == round(250 / statistics.stdev([3000, 3100]), 6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_equal_a_plain_search(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rows = common.market_candidates(spark, folder).where("_drop is null").toPandas().sort_values(["fetched_at", "fetch_id", "position"])
    rows = rows.drop_duplicates(["date", "state", "district", "market"])
    rows = rows[rows.price_rs_per_qtl.between(500, 15000, inclusive="neither") & ~(rows.min_price > rows.max_price) & ~(rows.arrival_mt < 0)]
    expected = {}
    for place, own in rows.groupby(["state", "district", "market"]):
        days = list(zip(own.date, own.price_rs_per_qtl, strict=True))
        for i, (day, price) in enumerate(days):
            past = [p for _, p in sorted(d for d in days[:i] if d[0] < day)[-30:]]
            if len(set(past)) > 1 and (score := (price - statistics.mean(past)) / statistics.stdev(past)) >= 1.2:
                expected[(day, *place)] = (len(past), round(score, 6))
    found = lookups.alert_on_arrival(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.date, r.state, r.district, r.market): (r.baseline_count, round(r.spike_score, 6)) for r in found} == expected
