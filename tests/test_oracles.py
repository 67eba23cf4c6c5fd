"""Spark queries against DuckDB SQL that states their result, on the small and the odd tables."""

import pytest

from grainlens.plans import audits, ingest, lookups, panel, reserve, series, sql_feeds as fd, sql_forecast as fc, sql_lookups as lk, sql_market as q, sql_panel as pl, sql_reserve as r, warnings
from tests.oracle import assert_same_rows

CASES = {
    "price_lags": (series.price_lags, q.PRICE_LAGS_SQL),
    "price_rolling_mean": (series.price_rolling_mean, q.PRICE_ROLLING_MEAN_SQL),
    "price_rolling_std": (series.price_rolling_std, q.PRICE_ROLLING_STD_SQL),
    "price_rolling_cv": (series.price_rolling_cv, q.PRICE_ROLLING_CV_SQL),
    "arrival_history": (series.arrival_history, q.ARRIVAL_HISTORY_SQL),
    "arrival_change": (series.arrival_change, q.ARRIVAL_CHANGE_SQL),
    "forecast_targets": (series.forecast_targets, q.FORECAST_TARGETS_SQL),
    "return_volatility": (series.return_volatility, q.RETURN_VOLATILITY_SQL),
    "spike_score": (series.spike_score, q.SPIKE_SCORE_SQL),
    "marketing_year": (series.marketing_year, q.MARKETING_YEAR_SQL),
    "season_features": (series.season_features, q.SEASON_FEATURES_SQL),
    "chronological_split": (series.chronological_split, q.CHRONOLOGICAL_SPLIT_SQL),
    "split_summary": (series.split_summary, q.SPLIT_SUMMARY_SQL),
    "naive_forecast": (warnings.naive_forecast, q.NAIVE_FORECAST_SQL),
    "state_daily": (panel.state_daily, q.STATE_DAILY_SQL),
    "warning_thresholds": (warnings.warning_thresholds, q.WARNING_THRESHOLDS_SQL),
    "price_pressure": (reserve.price_pressure, q.PRICE_PRESSURE_SQL),
    "validate_payloads": (ingest.validate_payloads, q.VALIDATE_PAYLOADS_SQL),
    "priority_ranking": (reserve.priority_ranking, r.PRIORITY_RANKING_SQL),
    "allocate_reserve": (reserve.allocate_reserve, r.ALLOCATE_RESERVE_SQL),
    "compare_scenarios": (reserve.compare_scenarios, r.COMPARE_SCENARIOS_SQL),
    "sensitivity": (reserve.sensitivity, r.SENSITIVITY_SQL),
    "shock_trajectories": (reserve.shock_trajectories, r.SHOCK_TRAJECTORIES_SQL),
    "release_range": (reserve.release_range, r.RELEASE_RANGE_SQL),
    "mitigated_prices": (reserve.mitigated_prices, r.MITIGATED_PRICES_SQL),
    "split_release": (reserve.split_release, r.SPLIT_RELEASE_SQL),
    "stress_test": (reserve.stress_test, r.STRESS_TEST_SQL),
    "clean_stock": (ingest.clean_stock, fd.CLEAN_STOCK_SQL),
    "clean_allocation": (ingest.clean_allocation, fd.CLEAN_ALLOCATION_SQL),
    "clean_procurement": (ingest.clean_procurement, fd.CLEAN_PROCUREMENT_SQL),
    "clean_msp": (ingest.clean_msp, fd.CLEAN_MSP_SQL),
    "join_support_price": (panel.join_support_price, fd.JOIN_SUPPORT_PRICE_SQL),
    "join_procurement": (panel.join_procurement, fd.JOIN_PROCUREMENT_SQL),
    "join_monthly_stock": (panel.join_monthly_stock, fd.JOIN_MONTHLY_STOCK_SQL),
    "geocode_audit": (ingest.geocode_audit, fd.GEOCODE_AUDIT_SQL),
    "warning_metrics": (warnings.warning_metrics, fd.WARNING_METRICS_SQL),
    "forecast_metrics": (warnings.forecast_metrics, fd.FORECAST_METRICS_SQL),
    "clean_weather_job": (ingest.clean_weather_job, pl.CLEAN_WEATHER_SQL),
    "resolve_coordinates": (ingest.resolve_coordinates, pl.RESOLVE_COORDINATES_SQL),
    "market_panel": (panel.market_panel, pl.MARKET_PANEL_SQL),
    "state_weather": (panel.state_weather, pl.STATE_WEATHER_SQL),
    "state_panel": (panel.state_panel, pl.STATE_PANEL_SQL),
    "rainfall_totals": (panel.rainfall_totals, pl.RAINFALL_TOTALS_SQL),
    "weather_means": (panel.weather_means, pl.WEATHER_MEANS_SQL),
    "rainfall_deviation": (panel.rainfall_deviation, pl.RAINFALL_DEVIATION_SQL),
    "geocode_locations_job": (ingest.geocode_locations_job, pl.GEOCODE_LOCATIONS_SQL),
    "quality_report": (audits.quality_report, pl.QUALITY_REPORT_SQL),
    "feed_status": (audits.feed_status, fd.FEED_STATUS_SQL),
    "arima_forecast": (warnings.arima_forecast, fc.ARIMA_FORECAST_SQL),
    "arima_holdout": (warnings.arima_holdout, fc.ARIMA_HOLDOUT_SQL),
    "forecast_table": (warnings.forecast_table, fc.FORECAST_TABLE_SQL),
    "report_series": (warnings.report_series, fc.REPORT_SERIES_SQL),
    "metric_pivot": (warnings.metric_pivot, fc.METRIC_PIVOT_SQL),
    "clean_price_export_job": (ingest.clean_price_export_job, fd.CLEAN_PRICE_EXPORT_SQL),
    "clean_production_workbook": (ingest.clean_production_workbook, fd.CLEAN_PRODUCTION_SQL),
    "production_by_year": (audits.production_by_year, fd.PRODUCTION_BY_YEAR_SQL),
    "production_yoy": (panel.production_yoy, fd.PRODUCTION_YOY_SQL),
    "live_snapshot": (lookups.live_snapshot, lk.LIVE_SNAPSHOT_SQL),
    "sync_live": (lookups.sync_live, lk.LIVE_SNAPSHOT_SQL),
    "normalize_records": (lookups.normalize_records, lk.NORMALIZE_RECORDS_SQL),
    "prefer_live": (lookups.prefer_live, lk.PREFER_LIVE_SQL),
    "list_states": (lookups.list_states, lk.LIST_STATES_SQL),
    "list_districts": (lookups.list_districts, lk.LIST_DISTRICTS_SQL),
    "list_markets": (lookups.list_markets, lk.LIST_MARKETS_SQL),
    "risk_alerts": (lookups.risk_alerts, lk.RISK_ALERTS_SQL),
    "risk_points": (lookups.risk_points, lk.RISK_POINTS_SQL),
    "recommendations": (reserve.recommendations, lk.RECOMMENDATIONS_SQL),
    "narrow_scope": (lookups.narrow_scope, lk.NARROW_SCOPE_SQL),
    "location_vectors": (lookups.location_vectors, lk.LOCATION_VECTORS_SQL),
    "price_outlook": (lookups.price_outlook, lk.PRICE_OUTLOOK_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, scale, name):
    fn, sql = CASES[name]
    folder = data_dir / scale
    assert_same_rows(fn(spark, str(folder)), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_warning_levels_match_sql(spark, data_dir, scale):
    folder = data_dir / scale
    df = warnings.classify_warnings(spark, str(folder)).drop("warning_reason")
    assert_same_rows(df, folder, q.CLASSIFY_WARNINGS_LEVELS_SQL)
