"""Analytics commands: reports, dashboards, live tables and SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rotorlake import workflow
from rotorlake.cli.commands import Command, Job, Option
from rotorlake.learning import clusters, diagnostics, features, lifecycle, registry
from rotorlake.learning.sql_scoring import SQL_FUNCTION
from rotorlake.plans import (
    dashboards,
    exploration,
    landing,
    layers,
    monitoring,
    power,
    quality,
    vibration,
)
from rotorlake.streaming import changes, panels, scoring, status, timelines, windows

_REPORTS = (
    landing.landing_file_inventory,
    landing.landing_json_scan,
    landing.landing_schema_sample,
    layers.gold_count,
    layers.gold_sensor_view,
    layers.gold_status_as_of,
    dashboards.daily_speed,
    dashboards.fleet_status,
    dashboards.forecast_accuracy,
    dashboards.power_by_timestamp,
    dashboards.power_daily,
    dashboards.wind_rose,
    dashboards.wind_rose_16,
    power.downtime_episodes,
    power.power_by_status,
    power.power_curve,
    power.power_shortfall_ranking,
    power.sensor_power_as_of,
    vibration.feature_drift,
    vibration.vibration_anomaly_scores,
    vibration.vibration_rolling_rms,
    quality.approx_active_turbines,
    quality.approx_sensor_quantiles,
    quality.bronze_column_profile,
    quality.layer_reconciliation,
    quality.status_join_audit,
    quality.clock_audit,
    exploration.feature_density,
    exploration.feature_density_2d,
    exploration.feature_histogram,
    exploration.feature_regression,
    features.label_index,
    features.scaled_features,
    features.train_test_split,
    features.training_sample,
    diagnostics.boosting_rounds,
    diagnostics.depth_cross_validation,
    diagnostics.feature_importance,
    diagnostics.health_logistic_baseline,
    clusters.vibration_clusters,
    registry.best_runs,
    registry.run_log_summary,
    monitoring.class_metrics,
    monitoring.forecast_auroc,
    monitoring.alarm_thresholds,
    monitoring.version_comparison,
    monitoring.forecast_monitor_daily,
    monitoring.maintenance_ranking,
)
REPORTS = {function.__name__: function for function in _REPORTS}


def _stream_reader(table: str) -> Callable[[Job], DataFrame]:
    return lambda job: job.stream(table, job.options.files_per_batch)


def _bronze(job: Job) -> DataFrame:
    if job.options.ingested:
        return job.workspace.appended(layers.BRONZE_TABLE).stream(
            job.options.files_per_batch
        )
    return _stream_reader("sensor_readings")(job)


def _status(job: Job) -> DataFrame:
    if job.options.ingested:
        return job.workspace.read(status.STATUS_TABLE)
    return job.table("turbine_status")


# Maps each live table to its refresh function and readers for the arguments after the workspace.
LIVE_TABLES = {
    "daily-speed": (panels.track_daily_speed, _bronze, _status),
    "fleet-status": (panels.track_fleet_status, _bronze, _status),
    "latest-reading": (panels.track_latest_reading, _bronze),
    "quality-alerts": (panels.track_quality, _bronze),
    "power-hourly": (windows.track_hourly_power, _stream_reader("power_readings")),
    "vibration-windows": (windows.track_vibration_windows, _bronze),
    "sensor-power": (windows.join_slots, _bronze, _stream_reader("power_readings")),
    "clean-readings": (timelines.drop_redeliveries, _bronze),
    "sessions": (timelines.track_sessions, _bronze),
    "damage-alerts": (
        timelines.track_damage_alerts,
        _stream_reader("status_forecasts"),
    ),
    "current-status": (status.track_current_status, _stream_reader("turbine_status")),
    "corrections": (changes.correct_gold, _stream_reader("reading_corrections")),
    "forecasts": (scoring.score_stream, _bronze, _status),
}


def report(job: Job) -> DataFrame:
    """Run a report on the source tables without modifying any workspace."""
    return REPORTS[job.options.name](job.spark, job.data_dir)


def dashboard(job: Job) -> DataFrame:
    """Recompute the dashboard's five panels and publish them together."""
    if job.options.ingested:
        return workflow.refresh_dashboard(job.workspace)
    source_dfs = map(
        job.table, ["power_readings", "status_forecasts", "turbine_status"]
    )
    panel_dfs = dashboards.build_panels(
        layers.read_silver(job.spark, job.data_dir), *source_dfs
    )
    return dashboards.build_headlines(
        dashboards.publish_panels(job.workspace, panel_dfs)
    )


def daily_summary(job: Job) -> DataFrame:
    """Publish the daily summary table, with one row per turbine and day."""
    silver_df = layers.read_silver(job.spark, job.data_dir)
    source_dfs = job.table("power_readings"), job.table("turbine_status")
    return power.publish_daily_summary(job.workspace, silver_df, *source_dfs)


def live(job: Job) -> DataFrame:
    """Incrementally refresh a live table with the data received since its last run."""
    refresh_table, *readers = LIVE_TABLES[job.options.name]
    return refresh_table(job.workspace, *[read(job) for read in readers])


def sql(job: Job) -> DataFrame:
    """Run SQL in the workspace's database, where get_turbine_status calls the production model."""
    workspace = job.workspace
    store = registry.ModelStore(job.workspace)
    store.runs.expose()
    store.versions.expose()
    dashboards.register_panel_tables(workspace)
    if SQL_FUNCTION in job.options.query.lower():
        lifecycle.serve_production_model(workspace)
    job.spark.catalog.setCurrentDatabase(workspace.database)
    return job.spark.sql(job.options.query)


_INGESTED_OPTION = Option(
    "--ingested",
    action="store_true",
    help="read the workspace's layers, not the bronze history",
)
_BATCH_SIZE_OPTION = Option(
    "--files-per-batch", type=int, help="by default all new files form one batch"
)

COMMANDS = (
    Command(
        report, [Option("name", choices=REPORTS, metavar="name", help="%(choices)s")]
    ),
    Command(dashboard, [_INGESTED_OPTION]),
    Command(daily_summary),
    Command(
        live,
        [Option("name", choices=LIVE_TABLES), _INGESTED_OPTION, _BATCH_SIZE_OPTION],
    ),
    Command(sql, [Option("query")]),
)
