"""Revisions, filled days, backtests, monthly plans and scope tables, with results worked out by hand or by brute force."""

import datetime as dt
import math
import random

import pytest

from grainlens.operators import  history

PLACE = ("Punjab", "Moga", "Moga")
KEY = "date date, state string, district string, market string"


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def test_a_revision_is_another_price_from_a_later_fetch(spark):
    at = lambda n: dt.datetime(2026, 2, n)
    reports = {  # day -> (fetch, position, price)
        0: [(1, 0, 2000.0), (1, 1, 2500.0), (2, 0, 2000.0), (3, 0, 2500.0)],  # 2500 first came with the kept record's fetch
        1: [(2, 0, 2000.0), (3, 0, 2100.0), (4, 0, 2200.0), (5, 0, 2100.0)],
        2: [(1, 0, None), (2, 0, 900.0)],
        3: [(1, 0, 0.0), (2, 0, None), (3, 5, 10.0)],
    }
    rows = [(day(d), *PLACE, at(f), f, p, price, None) for d, own in reports.items() for f, p, price in own] + [(day(4), *PLACE, at(f), f, 0, float(f), "bad_date") for f in (1, 2)]
    found = history.price_revisions(spark.createDataFrame(rows, KEY + ", fetched_at timestamp, fetch_id long, position int, price_rs_per_qtl double, _drop string"))
    assert sorted(tuple(r)[:1] + tuple(r)[4:] for r in found.collect()) == [
        (day(1), 2000.0, 2200.0, at(4), 2, pytest.approx(10.0)), (day(2), None, 900.0, at(2), 1, None), (day(3), 0.0, 10.0, at(3), 1, None),
    ]


def test_days_without_trade_keep_the_last_price(spark):
    daily = spark.createDataFrame([(day(0), *PLACE, 20.0, 5.0), (day(3), *PLACE, 22.0, 6.0), (day(1), "Punjab", None, None, 30.0, 1.0)], KEY + ", price_per_kg double, arrivals_tonnes double")
    found = sorted((r.market or "", r.date, r.price_per_kg, r.arrivals_tonnes, r.is_filled, r.days_since_trade) for r in history.fill_trading_days(daily).collect())
    assert found == [("", day(1), 30.0, 1.0, False, 0), ("Moga", day(0), 20.0, 5.0, False, 0), ("Moga", day(1), 20.0, 0.0, True, 1), ("Moga", day(2), 20.0, 0.0, True, 2), ("Moga", day(3), 22.0, 6.0, False, 0)]


WARNINGS = KEY + ", current_price double, forecast_7d double, forecast_15d double, forecast_30d double, expected_change_percent double, spike_score double, warning_level string, arrival_mt double, future_price double"


def warning(n, place, price, level="NORMAL", arrivals=None, future=None, score=0.0):
    return (day(n), *place, price, price, None, None, 0.0, score, level, arrivals, future)
