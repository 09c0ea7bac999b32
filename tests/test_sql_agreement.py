"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rotorlake.learning import features, registry
from rotorlake.plans import (
    alerts,
    conversion,
    corrections,
    dashboards,
    exploration,
    landing,
    layers,
    monitoring,
    outlook,
    power,
    provisioning,
    quality,
    vibration,
)
from rotorlake.sources import payloads
from rotorlake.streaming import (
    changes,
    declared,
    evolution,
    medallion,
    panels,
    rejects,
    status,
    timelines,
    windows,
)
from tests.support import assert_matches_sql, get_dataset_dir

SQL_BY_JOB = {
    conversion.convert_extracts: conversion.EXTRACT_COLUMNS_SQL,
    conversion.sensor_extract_to_landing: conversion.SENSOR_EXTRACT_SQL,
    provisioning.workspace_setup: provisioning.SETUP_RUNS_SQL,
    provisioning.power_load: payloads.POWER_ROWS_SQL,
    provisioning.automl_table: provisioning.COMPLETE_ROWS_SQL,
    landing.landing_file_inventory: landing.LANDING_FILE_INVENTORY_SQL,
    landing.landing_json_scan: landing.LANDING_COLUMNS_SQL,
    landing.landing_schema_sample: landing.SAMPLED_COLUMNS_SQL,
    medallion.bronze_ingest: medallion.INGESTED_BRONZE_SQL,
    rejects.landing_quarantine: rejects.QUARANTINED_LINES_SQL,
    rejects.quarantine_recovery: rejects.RECOVERED_READINGS_SQL,
    medallion.silver_stream: layers.SILVER_SQL,
    medallion.gold_stream: layers.GOLD_SQL,
    medallion.medallion_run: medallion.INGESTED_GOLD_BRIEF_SQL,
    evolution.bronze_schema_evolution: evolution.ADDED_COLUMNS_SQL,
    evolution.inferred_schema_ingest: evolution.INFERRED_COLUMNS_SQL,
    declared.declared_tables_run: declared.DECLARED_GOLD_SQL,
    declared.declared_quality_metrics: declared.RULE_TOTALS_SQL,
    layers.gold_sensor_view: layers.GOLD_SENSOR_VIEW_SQL,
    layers.gold_count: layers.GOLD_COUNT_SQL,
    layers.gold_status_as_of: layers.GOLD_STATUS_AS_OF_SQL,
    corrections.gold_delete_before_cutoff: corrections.GOLD_FROM_CUTOFF_SQL,
    corrections.gold_restore_version: corrections.RESTORED_GOLD_SQL,
    corrections.gold_update_status: corrections.RESPELLED_GOLD_SQL,
    corrections.gold_merge_corrections: corrections.MERGED_GOLD_SQL,
    corrections.gold_version_diff: corrections.GOLD_VERSION_DIFF_SQL,
    dashboards.daily_speed: dashboards.DAILY_SPEED_SQL,
    dashboards.fleet_status: dashboards.FLEET_STATUS_SQL,
    dashboards.forecast_accuracy: dashboards.FORECAST_ACCURACY_SQL,
    dashboards.power_by_timestamp: dashboards.POWER_BY_TIMESTAMP_SQL,
    dashboards.power_daily: dashboards.POWER_DAILY_SQL,
    dashboards.wind_rose: dashboards.WIND_ROSE_SQL,
    dashboards.wind_rose_16: dashboards.WIND_ROSE_16_SQL,
    dashboards.dashboard_refresh: dashboards.DASHBOARD_HEADLINES_SQL,
    power.power_by_status: power.POWER_BY_STATUS_SQL,
    power.power_curve: power.POWER_CURVE_SQL,
    outlook.power_outlook_accuracy: outlook.OUTLOOK_ERRORS_SQL,
    power.power_shortfall_ranking: power.POWER_SHORTFALL_RANKING_SQL,
    power.downtime_episodes: power.DOWNTIME_EPISODES_SQL,
    power.sensor_power_as_of: power.SENSOR_POWER_AS_OF_SQL,
    power.turbine_daily_summary: power.TURBINE_DAILY_SUMMARY_SQL,
    vibration.vibration_rolling_rms: vibration.VIBRATION_ROLLING_RMS_SQL,
    vibration.feature_drift: vibration.FEATURE_DRIFT_SQL,
    quality.bronze_column_profile: quality.BRONZE_COLUMN_PROFILE_SQL,
    quality.layer_reconciliation: quality.LAYER_RECONCILIATION_SQL,
    quality.status_join_audit: quality.STATUS_JOIN_AUDIT_SQL,
    quality.clock_audit: quality.CLOCK_AUDIT_SQL,
    exploration.feature_histogram: exploration.FEATURE_HISTOGRAM_SQL,
    exploration.feature_regression: exploration.FEATURE_REGRESSION_SQL,
    features.training_sample: features.TRAINING_SAMPLE_SQL,
    features.label_index: features.LABEL_INDEX_SQL,
    features.scaled_features: features.SCALED_FEATURES_SQL,
    registry.best_runs: registry.BEST_RUNS_SQL,
    registry.run_log_summary: registry.RUN_LOG_SUMMARY_SQL,
    registry.promote_best_model: registry.PROMOTED_REGISTRY_SQL,
    monitoring.class_metrics: monitoring.CLASS_METRICS_SQL,
    monitoring.forecast_monitor_daily: monitoring.FORECAST_MONITOR_DAILY_SQL,
    monitoring.forecast_auroc: monitoring.FORECAST_AUROC_SQL,
    monitoring.alarm_thresholds: monitoring.ALARM_THRESHOLDS_SQL,
    monitoring.version_comparison: monitoring.VERSION_COMPARISON_SQL,
    monitoring.maintenance_ranking: monitoring.MAINTENANCE_RANKING_SQL,
    panels.stream_daily_speed: panels.LIVE_DAILY_SPEED_SQL,
    panels.stream_fleet_status: panels.LIVE_FLEET_STATUS_SQL,
    panels.stream_latest_reading: panels.LATEST_READING_SQL,
    panels.stream_quality_alerts: panels.QUALITY_ALERTS_SQL,
    windows.stream_power_hourly: windows.HOURLY_POWER_SQL,
    windows.stream_vibration_windows: windows.VIBRATION_WINDOWS_SQL,
    windows.stream_sensor_power_join: windows.JOINED_SLOTS_SQL,
    timelines.stream_reading_dedup: timelines.DISTINCT_READINGS_SQL,
    timelines.stream_reporting_sessions: timelines.REPORTING_SESSIONS_SQL,
    timelines.stream_damage_alerts: alerts.DAMAGE_ALERTS_SQL,
    alerts.damage_lead_time: alerts.DAMAGE_LEAD_TIME_SQL,
    status.stream_status_upsert: layers.LATEST_STATUS_SQL,
    changes.stream_corrections_merge: changes.CORRECTED_GOLD_BRIEF_SQL,
}


@pytest.fixture(scope="module")
def folders(odd_dir):
    return {"supplied": get_dataset_dir("sf0.01"), "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test. Running queries serially would leave most cores idle.

    The edge-case ("odd") dataset is queried with auto-broadcast disabled to simulate large tables.
    """
    sessions = {"supplied": spark, "odd": spark.newSession()}
    sessions["odd"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(query, tables):
        return query(sessions[tables], folders[tables]).toArrow()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "odd"])
@pytest.mark.parametrize("query", SQL_BY_JOB)
def test_query_matches_reference_sql(results, folders, query, tables):
    assert_matches_sql(
        results[query, tables].result(), SQL_BY_JOB[query], folders[tables]
    )
