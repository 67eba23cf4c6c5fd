"""Boosted-tree price regressors, one per horizon.

Training follows a fixed protocol: fit on the train split, pick among three
settings by validation RMSE (the first on ties), no refit on validation rows.
Missing inputs are replaced by means of training rows only, saved with each model, so a
reloaded model scores exactly the vector it was trained on. The nine fits grow together
(``trees``), as they read the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import NumericType

from grainlens.operators.attribution import read_trees
from grainlens.operators.trees import BoostedTrees, Fit, fit_trees

# Candidate settings: (trees, learning rate, maximum depth).
CANDIDATES = [(80, 0.05, 4), (120, 0.03, 6), (150, 0.08, 5)]
HORIZONS = (7, 15, 30)

IDENTIFIERS = {"date", "state", "district", "market", "commodity", "arrival_unit", "marketing_year", "season", "split"}
TAGS = {"primary_source", "secondary_source", "verification_status", "data_status", "notes", "is_suspicious"}


def candidate_features(df: DataFrame) -> list[str]:
    """Numeric columns except identifiers, tags, every ``price_target_*`` and ``target_*`` column."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType)
        and f.name not in IDENTIFIERS | TAGS
        and not f.name.startswith(("price_target_", "target_"))
    ]


def training_means(train: DataFrame, features: list[str]) -> dict[str, float]:
    """Mean of each feature; those without any value in the training rows are left out."""
    values = prepare(train, features).select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in features])
    means = values.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    return {c: mean for c, mean in means.items() if mean is not None}


def imputed(train: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Keys and usable features of the training rows as doubles, with missing values replaced by the column's mean."""
    known = training_means(train, features)
    return prepare(train, features).select(*keys, *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in known]).fillna(known)


def prepare(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in features})


def train_horizons(rows: DataFrame, horizons=HORIZONS, candidates=CANDIDATES):
    """Fit every (horizon, candidate) and choose per horizon.

    ``rows`` carries ``split``, ``price_target_hd`` and the feature columns.
    Returns (summary rows, {horizon: (model, feature list)}). A horizon without
    training rows has no model and null settings in its summary row.
    """
    features = candidate_features(rows)
    labels = {h: f"price_target_{h}d" for h in horizons}
    counts = {(r["split"], h): r[label] for r in rows.groupBy("split").agg(*[F.count(c).alias(c) for c in labels.values()]).collect() for h, label in labels.items()}
    trained = [h for h in horizons if counts.get(("train", h))]
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")
    means = [training_means(train.where(F.col(labels[h]).isNotNull()), features) for h in trained]
    fits = [Fit(t, *setting) for t in range(len(trained)) for setting in candidates]
    models = fit_trees(train, [labels[h] for h in trained], means, fits)
    summary, chosen = [], {}
    for h in horizons:
        n_train, n_valid = counts.get(("train", h), 0), counts.get(("validation", h), 0)
        if h not in trained:
            summary.append((f"{h}d", None, None, None, None, n_train, n_valid))
            continue
        own = [m for m, f in zip(models, fits, strict=True) if trained[f.target] == h]
        errors = [validation_rmse(m, valid, labels[h]) for m in own]
        best = min(range(len(own)), key=lambda i: (math.inf if errors[i] is None else errors[i], i))
        summary.append((f"{h}d", *candidates[best], errors[best], n_train, n_valid))
        chosen[h] = (own[best], list(own[best].means))
    return summary, chosen


def validation_rmse(model: BoostedTrees, rows: DataFrame, label: str) -> float | None:
    """Root mean squared error over the rows with a target; None if there are none."""
    scored = model.transform(rows.where(F.col(label).isNotNull())).select((F.col("prediction") - F.col(label)).alias("error"))
    return scored.agg(F.sqrt(F.avg(F.col("error") * F.col("error")))).first()[0]


SUMMARY_SCHEMA = (
    "forecast_horizon string, trees int, learning_rate double, max_depth int, validation_rmse double, "
    "train_rows bigint, validation_rows bigint"
)


def score(rows: DataFrame, model: BoostedTrees, features: list[str], horizon: int, keys) -> DataFrame:
    """Predict with a horizon model; imputation guarantees a value for every row."""
    out = model.transform(prepare(rows, features))
    return out.select(*keys, F.lit(f"{horizon}d").alias("forecast_horizon"), F.col("prediction").alias("predicted_price"))


NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, rawCount: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def save_models(chosen: dict, path: str) -> None:
    """Write each model's inputs, and its trees in the layout of MLlib's saved tree models."""
    spark = SparkSession.active()
    for h, (model, _feats) in chosen.items():
        nodes = [
            (t, (i, value, rows, left, right, (feature, [] if threshold is None else [threshold])))
            for t, tree in model.trees.items() for i, (value, rows, left, right, feature, threshold) in tree.items()
        ]
        for name, data, schema in (
            ("data", nodes, NODE_SCHEMA),
            ("treesMetadata", [(t, "", w) for t, w in enumerate(model.weights)], "_1 int, _2 string, _3 double"),
            ("inputs", [(i, c, mean) for i, (c, mean) in enumerate(model.means.items())], "position int, name string, mean double"),
        ):
            spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/horizon={h}/{name}")


def load_model(path: str, horizon: int) -> tuple[BoostedTrees, list[str]]:
    """Reload a saved horizon model and its feature list."""
    spark = SparkSession.active()
    means = {r["name"]: r["mean"] for r in spark.read.parquet(f"{path}/horizon={horizon}/inputs").orderBy("position").collect()}
    trees, weights = read_trees(spark, f"{path}/horizon={horizon}")
    return BoostedTrees(means, dict(sorted(trees.items())), weights), list(means)
