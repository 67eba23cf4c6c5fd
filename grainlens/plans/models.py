"""Boosted-tree models, their attribution, and the phase jobs that chain forecasting,
warnings, explanation and allocation.

Models are trained once per session and input folder, saved under the shared
scratch folder and reloaded by every query that scores with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from grainlens.functions.text import fold_key
from grainlens.operators import attribution as attr, boosted, features as feat, scope
from grainlens.plans import common
from grainlens.plans.panel import feature_table
from grainlens.session import new_scratch

KEY = ["date", "state", "district", "market"]
_MODELS: dict[tuple, tuple[str, list]] = {}


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table rows with split and forecasting targets, without provenance tags (a written stage)."""
    def build():
        return feat.forecast_targets(feat.chronological_split(feature_table(spark, folder).drop(*boosted.TAGS)))
    return common.stage(spark, folder, "model_rows", build)


def trained(spark: SparkSession, folder: str) -> tuple[str, list]:
    """(model folder, summary rows): fits the candidates once per session and state of the folder and saves the winners."""
    key = (spark.sparkContext.applicationId, folder, common.input_version(spark, folder))
    if key not in _MODELS:
        summary, chosen = boosted.train_horizons(model_rows(spark, folder))
        path = new_scratch(spark, "boosted-models")
        boosted.save_models(chosen, path)
        _MODELS[key] = (path, summary)
    return _MODELS[key]


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen settings, validation RMSE and row counts per horizon."""
    _, summary = trained(spark, folder)
    return spark.createDataFrame(summary, boosted.SUMMARY_SCHEMA)


def _horizons(spark: SparkSession, folder: str) -> list[int]:
    _, summary = trained(spark, folder)
    return [int(s[0][:-1]) for s in summary if s[1] is not None]


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows with every model input column, missing values replaced by the column's training mean."""
    rows = model_rows(spark, folder)
    return boosted.imputed(rows.where(F.col("split") == "train"), boosted.candidate_features(rows), KEY)


def score_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature-table row scored by each reloaded horizon model; no rows for a horizon without a model."""
    path, _ = trained(spark, folder)
    rows = model_rows(spark, folder)
    out = rows.where("false").select(*KEY, F.lit("").alias("forecast_horizon"), F.lit(None).cast("double").alias("predicted_price"))
    for h in _horizons(spark, folder):
        model, feats = boosted.load_model(path, h)
        out = out.unionByName(boosted.score(rows, model, feats, h, KEY))
    return out


def _wide_attribution(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    path, _ = trained(spark, folder)
    rows = model_rows(spark, folder)
    out, names = None, {}
    for h in _horizons(spark, folder):
        model, feats = boosted.load_model(path, h)
        compiled = attr.compile_model(model.trees, model.weights)
        scored = model.transform(boosted.prepare(rows, feats))
        w = attr.attribute(scored, compiled, f"{h}d", len(feats), KEY)
        names[f"{h}d"] = feats
        out = w if out is None else out.unionByName(w)
    return out, names


def attribution_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide attribution rows (base value, prediction, feature and SHAP vectors), a written stage."""
    return common.stage(spark, folder, "attribution", lambda: _wide_attribution(spark, folder)[0])


def _names(spark: SparkSession, folder: str) -> dict:
    path, _ = trained(spark, folder)
    return {f"{h}d": boosted.load_model(path, h)[1] for h in _horizons(spark, folder)}


def _per_horizon(spark: SparkSession, folder: str, fn) -> DataFrame:
    wide = attribution_table(spark, folder)
    out = None
    for h, feats in _names(spark, folder).items():
        part = fn(wide.where(F.col("forecast_horizon") == h), feats)
        out = part if out is None else out.unionByName(part)
    return out


def tree_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per row, horizon and feature: the feature value and its Shapley attribution."""
    return _per_horizon(spark, folder, attr.attribution_long)


def global_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mean absolute attribution per horizon, over every scored row."""
    return attr.global_importance(tree_attribution(spark, folder))


def local_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Top five features per row and horizon, with value, direction and a sentence."""
    return _per_horizon(spark, folder, lambda w, f: attr.top_features(w, f, 5)).drop("abs_total")


def explain_forecast(spark: SparkSession, folder: str, state: str | None = None, district: str | None = None,
                     market: str | None = None, horizon: str = "7d", keep: int = 10) -> DataFrame:
    """Top ten local attributions of a scope and horizon, newest first, with the share of absolute attribution.

    Scope filters are lenient (a filter that matches nothing is skipped).
    """
    top = _per_horizon(spark, folder, lambda w, f: attr.top_features(w, f, 5)).where(F.col("forecast_horizon") == horizon)
    for col, val in (("state", state), ("district", district), ("market", market)):
        if val is None:
            continue
        narrowed = top.where(fold_key(F.col(col)) == val.strip().lower())
        if narrowed.limit(1).count() > 0:
            top = narrowed
    share = F.abs(F.col("shap_value_rs")) / F.when(F.col("abs_total") > 0, F.col("abs_total")) * 100
    return top.withColumn("share_percent", share).drop("abs_total").orderBy(
        F.col("date").desc(), *[F.col(c) for c in ("state", "district", "market")], F.col("rank")
    ).limit(keep)


# Columns measured in rupees per quintal, rescaled when a vector is re-anchored.
PRICE_UNIT_COLUMNS = [
    "price_rs_per_qtl", "price_lag_1", "price_lag_7", "price_lag_14", "price_lag_30",
    "price_rolling_mean_7", "price_rolling_mean_14", "price_rolling_mean_30", "price_rolling_std_7", "price_rolling_std_30",
]
DEFAULT_OLD_PRICE = 3400.0


def location_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup request: the scope's latest mean feature vector re-anchored to the current price, scored at every horizon.

    The anchor is the request's current price (live mean, else historical mean);
    price-unit features scale by new / old, min and max become 0.95x and 1.05x
    the anchor, and coordinates move to the state centre when it is known.
    """
    from grainlens.plans.lookups import current_prices, latest_by_scope, scoped_requests
    from grainlens.sources.tables import Tables

    path, _ = trained(spark, folder)
    rows = model_rows(spark, folder)
    numeric = [c for c in boosted.candidate_features(rows)]
    requests = scoped_requests(spark, folder).select("request_id", "scope", F.col("state").alias("_rs"))
    vec = requests.join(latest_by_scope(rows, numeric), "scope")
    ov = current_prices(spark, folder).select("request_id", F.col("current_price").alias("_anchor"))
    centres = Tables(spark, folder).state_profile.select(F.col("state").alias("_rs"), "centre_latitude", "centre_longitude")
    v = vec.join(ov, "request_id").join(centres, "_rs", "left")
    old = F.when(F.col("price_rs_per_qtl") > 0, F.col("price_rs_per_qtl")).otherwise(F.lit(DEFAULT_OLD_PRICE))
    ratio = F.coalesce(F.col("_anchor") / old, F.lit(1.0))
    changes = {c: F.col(c) * ratio for c in PRICE_UNIT_COLUMNS if c in numeric}
    changes["price_rs_per_qtl"] = F.coalesce(F.col("_anchor"), F.col("price_rs_per_qtl"))
    if "min_price" in numeric:
        changes["min_price"] = F.coalesce(F.col("_anchor") * 0.95, F.col("min_price"))
    if "max_price" in numeric:
        changes["max_price"] = F.coalesce(F.col("_anchor") * 1.05, F.col("max_price"))
    changes["latitude"] = F.coalesce(F.col("centre_latitude"), F.col("latitude"))
    changes["longitude"] = F.coalesce(F.col("centre_longitude"), F.col("longitude"))
    anchored = v.withColumns(changes)
    out = anchored.select("request_id", F.col("_anchor").alias("anchor_price"))
    for h in _horizons(spark, folder):
        model, feats = boosted.load_model(path, h)
        s = model.transform(boosted.prepare(anchored, feats)).select("request_id", F.col("prediction").alias(f"forecast_{h}d"))
        out = out.join(s, "request_id", "left")
    return out


def boosted_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings classified with the boosted forecasts instead of stand-ins."""
    from grainlens.operators import alerts
    from grainlens.plans.series import warning_inputs
    from grainlens.plans.warnings import thresholds_from

    rows = warning_inputs(spark, folder)
    preds = score_boosted(spark, folder).groupBy(*KEY).pivot("forecast_horizon", ["7d", "15d", "30d"]).agg(F.first("predicted_price"))
    preds = preds.select(*KEY, *[F.col(f"{h}d").alias(f"forecast_{h}d") for h in (7, 15, 30)])
    return alerts.classify_warnings(rows.join(preds, KEY, "left"), thresholds_from(rows))


def _write_all(spark: SparkSession, out: str, tables: dict) -> DataFrame:
    written = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written.append((name, "parquet", f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, "output string, format string, path string, rows bigint")


def forecast_and_warn(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Phase two: targets, boosted models, baselines, evaluation, thresholds and warnings written as tables."""
    from grainlens.plans import warnings as wp

    out = (output or new_scratch(spark, "phase-two")).rstrip("/")
    return _write_all(spark, out, {
        "model_selection": train_boosted(spark, folder),
        "forecasts": wp.forecast_table(spark, folder, ("naive", "arima", "boosted")),
        "model_metrics": wp.compare_models(spark, folder),
        "warning_thresholds": wp.warning_thresholds(spark, folder),
        "early_warnings": boosted_warnings(spark, folder),
    })


def explain_and_allocate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Phase three: attribution, state price pressure, allocation, scenarios and sensitivity written as tables."""
    from grainlens.operators import allocate as al
    from grainlens.sources.tables import Tables

    out = (output or new_scratch(spark, "phase-three")).rstrip("/")
    warnings_df = boosted_warnings(spark, folder)
    pressure = al.price_pressure(warnings_df)
    profile = Tables(spark, folder).state_profile
    ledger = al.release_ledger(al.allocate(pressure, profile))
    return _write_all(spark, out, {
        "global_importance": global_importance(spark, folder),
        "local_explanations": local_explanations(spark, folder),
        "state_priority": al.priority_ranking(pressure),
        "recommendations": ledger.select(*al.LEDGER_COLUMNS),
        "release_totals": al.ledger_totals(ledger),
        "scenario_comparison": al.compare_scenarios(ledger),
        "sensitivity": al.sensitivity(pressure, profile),
    })
