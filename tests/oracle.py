"""Compare a Spark query with DuckDB SQL over the same Parquet tables."""

import math
from pathlib import Path

import duckdb

TABLES = [
    "mandi_records", "fetch_log", "weather_payloads", "location_cache", "geocoder_responses", "price_export",
    "state_profile", "msp_records", "procurement_records", "stock_records", "allocation_records", "production_sheet",
]


def duck_rows(folder: Path, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, folder: Path, sql: str, rel: float = 1e-9):
    cols = spark_df.columns
    dcols, drows = duck_rows(folder, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    srows = [tuple(r) for r in spark_df.collect()]
    s = sorted((tuple(_norm(x) for x in r) for r in srows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in drows), key=_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
