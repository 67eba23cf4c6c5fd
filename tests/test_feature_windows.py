import datetime as dt
import re

import pytest

from grainlens.operators import features as feat
from grainlens.plans import panel

MEASURES = ["price_rs_per_qtl", "arrival_mt", "rainfall_mm", "rainfall_deviation_percent", "temperature_mean_c", "soil_moisture", "evapotranspiration"]


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_windows_and_targets_of_a_series_share_one_shuffle(spark, shuffled_joins):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "S", "D", m, *(float(i + k) for k in range(len(MEASURES)))) for i in range(9) for m in "AB"]
    days = spark.createDataFrame(rows, "date date, state string, district string, market string, " + ", ".join(f"{m} double" for m in MEASURES))
    found = feat.forecast_targets(panel.with_windows(days))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(state#\d+, district#\d+, market#\d+,", plan)) == 1
    row = found.where("market = 'A' and date = '2024-01-02'").first()
    assert (row.price_lag_1, row.price_target_7d, row.rainfall_7d, row.arrival_lag_1) == (0.0, 8.0, 2.0, 1.0)
