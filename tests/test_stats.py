import numpy as np

from grainlens.functions.stats import exact_percentiles, percentile_column


def test_exact_percentiles_match_numpy_per_group(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 257), ("d", 1000)):
        vals = rng.integers(0, 50, size=n).astype(float)
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_percentiles(df, "v", [0.25, 0.5, 0.8, 0.95], ["g"]).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    for g in got:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for p in (0.25, 0.5, 0.8, 0.95):
            assert abs(got[g][percentile_column(p)] - np.percentile(vals, p * 100)) < 1e-9


def test_exact_percentiles_without_groups(spark):
    vals = list(np.linspace(-3, 7, 101))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    row = exact_percentiles(df, "v", [0.8]).collect()[0]
    assert abs(row[percentile_column(0.8)] - np.percentile(vals, 80)) < 1e-12


def test_exact_percentiles_with_one_value_in_a_third_of_rows(spark):
    rng = np.random.default_rng(11)
    vals = [0.0] * 3000 + list(rng.normal(0, 1, size=6000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(7)
    row = exact_percentiles(df, "v", [0.25, 0.5, 0.8]).collect()[0]
    for p in (0.25, 0.5, 0.8):
        assert abs(row[percentile_column(p)] - np.percentile(vals, p * 100)) < 1e-12


def test_global_row_number_matches_a_sort(spark):
    from pyspark.sql import functions as F

    from grainlens.functions.stats import global_row_number

    rng = np.random.default_rng(5)
    rows = [(str(rng.integers(0, 20)) if i % 7 else None, int(rng.integers(0, 1000)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "s string, v int, id int").repartition(6)
    got = global_row_number(df, [F.col("s").asc_nulls_first(), F.col("v"), F.col("id")], "rn").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    by_id = {r["id"]: r["rn"] for r in got}
    assert sorted(by_id.values()) == list(range(1, len(rows) + 1))
    assert [by_id[r[2]] for r in expected] == list(range(1, len(rows) + 1))
