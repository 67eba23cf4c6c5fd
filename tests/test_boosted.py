import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from grainlens.operators import boosted, trees

KEY = ["date", "state", "district", "market"]
SMALL = [(1, 0.1, 1), (8, 0.5, 3)]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up series whose price a week later is twice the arrival; no row has a price 30 rows later."""
    data = []
    for i in range(120):
        split = "train" if i < 80 else "validation" if i < 100 else "test"
        arrival = None if i == 3 else float(i * 7 % 10)
        data.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), "S", "D", "M", split, arrival, None, 2.0 * (i * 7 % 10), None))
    return spark.createDataFrame(data, "date date, state string, district string, market string, split string, arrival_mt double, empty double, price_target_7d double, price_target_30d double")


def test_missing_inputs_get_the_training_mean(rows):
    train = rows.where("split = 'train'")
    found = boosted.imputed(train, boosted.candidate_features(rows), KEY)
    assert found.columns == [*KEY, "arrival_mt"]
    known = [r.arrival_mt for r in train.collect() if r.arrival_mt is not None]
    assert found.where(F.col("date") == dt.date(2024, 1, 4)).first().arrival_mt == pytest.approx(sum(known) / len(known))
    assert found.where("arrival_mt is null").count() == 0 and found.count() == 80


def test_best_settings_win_and_saved_models_predict_the_same(rows, tmp_path):
    summary, chosen = boosted.train_horizons(rows, horizons=(7, 30), candidates=SMALL)
    assert [s[0] for s in summary] == ["7d", "30d"]
    assert summary[0][1:4] == SMALL[1] and summary[0][5:] == (80, 20)
    assert summary[1][1:] == (None, None, None, None, 0, 0) and list(chosen) == [7]
    boosted.save_models(chosen, str(tmp_path))
    before = boosted.score(rows, *chosen[7], 7, KEY).orderBy("date").collect()
    after = boosted.score(rows, *boosted.load_model(str(tmp_path), 7), 7, KEY).orderBy("date").collect()
    assert before == after and len(after) == 120


def test_trees_equal_those_of_mllib(spark):
    draw = np.random.default_rng(5)
    x = draw.integers(0, 25, (400, 3)).astype(float)
    y = 30 * x[:, 0] + x[:, 1] * x[:, 2] + draw.normal(size=400)
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y, strict=True)], "a double, b double, c double, y double").repartition(3)
    means = {c: 0.0 for c in "abc"}
    settings = [(6, 0.1, 3), (4, 0.3, 5)]
    fitted = trees.fit_trees(rows, ["y"], [means], [trees.Fit(0, *s) for s in settings])
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="inputs").transform(rows)
    for model, (n, rate, depth) in zip(fitted, settings, strict=True):
        other = GBTRegressor(featuresCol="inputs", labelCol="y", predictionCol="expected", maxIter=n, stepSize=rate, maxDepth=depth, seed=1).fit(data)
        found = model.transform(other.transform(data)).select("prediction", "expected").collect()
        np.testing.assert_allclose([r.prediction for r in found], [r.expected for r in found], rtol=1e-9)


def test_all_fits_grow_in_one_job_per_level(spark, rows):
    """Jobs grow with the depth and number of trees, not with the number of fits."""
    train = rows.where("split = 'train'")
    jobs = []
    for fits in ([trees.Fit(0, 5, 0.1, 2)], [trees.Fit(0, 5, 0.1, 2)] * 6):
        spark.sparkContext.setJobGroup(f"fits-{len(fits)}", "")
        trees.fit_trees(train, ["price_target_7d"], [{"arrival_mt": 1.0}], fits)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fits-{len(fits)}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
