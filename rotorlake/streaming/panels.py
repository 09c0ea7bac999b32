"""Small live dashboard tables, aggregated per day or per turbine and updated after every batch.

No watermark is set, because late readings must be included regardless of their delay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.times import utc_day
from rotorlake.operators import revisions
from rotorlake.operators.rules import CORRECT_SCHEMA, VALID_ID, count_rule_results
from rotorlake.plans.dashboards import daily_speed_rollup, speed_per_turbine
from rotorlake.plans.layers import (
    GOLD_SQL,
    LATEST_STATUS_SQL,
    TIMESTAMPED_SILVER_SQL,
    read_status,
    get_timestamped_silver,
    to_silver,
    with_current_status,
)
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import Batch
from rotorlake.streaming.sinks import (
    empty_batch,
    refresh_derived_table,
    maintain_live_table,
    upsert_updates,
)
from rotorlake.workspace import Workspace

DAILY_SPEED_TABLE = "live_daily_speed"
FLEET_STATUS_TABLE = "live_fleet_status"
LATEST_READING_TABLE = "live_latest_reading"
QUALITY_TABLE = "live_quality_alerts"

ALERT_PERCENT = 5


def track_daily_speed(
    workspace: Workspace, bronze: DataFrame, status: DataFrame
) -> DataFrame:
    """Maintain gold's reading count and mean speed per UTC event date, including late rows.

    Each batch is merged into the stored daily sums. The batch is pre-aggregated to one row per
    turbine and day before the status join, so individual readings are never shuffled.
    """
    speeds = to_silver(bronze).select("id", "ts", "speed")
    rollup = daily_speed_rollup()
    daily_table = workspace.versioned(DAILY_SPEED_TABLE)
    daily_table.create(
        rollup.summarise(speed_per_turbine(empty_batch(speeds), status)).schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_summary = rollup.summarise(speed_per_turbine(batch_df, status))
        revisions.merge_changes(daily_table, batch_summary, rollup.combine, batch)

    maintain_live_table(workspace, DAILY_SPEED_TABLE, speeds, process_batch)
    return daily_table.read().select("reading_day", "readings", "avg_speed")


def track_latest_reading(workspace: Workspace, bronze: DataFrame) -> DataFrame:
    """Maintain each turbine's latest reading by event time, and its reading count."""
    latest_reading = F.max(F.struct("ts", "landed_at", "speed", "an3"))
    latest_per_turbine = (
        get_timestamped_silver(bronze)
        .groupBy("id")
        .agg(latest_reading.alias("newest"), F.count("*").alias("readings"))
        .select("id", "newest.*", "readings")
    )
    return upsert_updates(
        workspace, LATEST_READING_TABLE, latest_per_turbine, ["id"]
    ).read()


def track_quality(
    workspace: Workspace, bronze: DataFrame, alert_percent: float = ALERT_PERCENT
) -> DataFrame:
    """Maintain rule counts per arrival day, alerting on failure rates above `alert_percent`."""
    readings = bronze.withColumn("landed_day", utc_day("landed_at"))
    counts = count_rule_results(readings, [CORRECT_SCHEMA, VALID_ID], ["landed_day"])
    alert = F.col("failed") * 100 > (F.col("passed") + F.col("failed")) * alert_percent
    keys = ["landed_day", "rule_name"]
    return upsert_updates(
        workspace, QUALITY_TABLE, counts.withColumn("alert", alert), keys
    ).read()


def track_fleet_status(
    workspace: Workspace, bronze: DataFrame, status: DataFrame
) -> DataFrame:
    """Maintain the exact distinct count of reporting turbines per day and current status.

    A state table stores the distinct (day, turbine) pairs. Each batch reads and recounts only
    the affected days.
    """
    turbine_days = get_timestamped_silver(bronze).select(
        utc_day("ts").alias("reading_day"), "id"
    )

    def count_turbines(df: DataFrame) -> DataFrame:
        labelled = with_current_status(df, status)
        return labelled.groupBy("reading_day", "status").agg(
            F.count("*").alias("turbines")
        )

    state_table = workspace.state("turbines_seen").create(
        turbine_days.schema, "reading_day"
    )
    counts_table = workspace.versioned(FLEET_STATUS_TABLE)
    counts_table.create(count_turbines(empty_batch(turbine_days)).schema, "reading_day")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        revisions.merge_changes(
            state_table,
            batch_df.distinct(),
            lambda old, new: old.union(new).distinct(),
            batch,
        )
        refresh_derived_table(counts_table, state_table, count_turbines, batch)

    maintain_live_table(workspace, FLEET_STATUS_TABLE, turbine_days, process_batch)
    return counts_table.read()


def stream_daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze history and return the daily speed panel."""
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return track_daily_speed(
        Workspace.scratch(spark), bronze, read_status(spark, data_dir)
    )


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze history and return the count of reporting turbines per day and status."""
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return track_fleet_status(
        Workspace.scratch(spark), bronze, read_status(spark, data_dir)
    )


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze history and return the latest reading for each turbine.

    Ties on event time are broken by the latest arrival time.
    """
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return track_latest_reading(Workspace.scratch(spark), bronze)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze history and return data quality failures and alerts per arrival day.

    An alert is raised when more than 5 percent of a day's rows fail a rule.
    """
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return track_quality(Workspace.scratch(spark), bronze)


# DuckDB reference queries used by the tests to verify the job results.

LIVE_DAILY_SPEED_SQL = f"""
SELECT timezone('UTC', ts)::DATE AS reading_day, count(*) AS readings, avg(speed) AS avg_speed
FROM ({GOLD_SQL}) GROUP BY reading_day
"""

LIVE_FLEET_STATUS_SQL = f"""
SELECT timezone('UTC', ts)::DATE AS reading_day, status, count(DISTINCT id) AS turbines
FROM ({TIMESTAMPED_SILVER_SQL}) LEFT JOIN ({LATEST_STATUS_SQL}) USING (id) GROUP BY reading_day, status
"""

LATEST_READING_SQL = f"""
SELECT id, ts, landed_at, speed, an3, count(*) OVER (PARTITION BY id) AS readings
FROM ({TIMESTAMPED_SILVER_SQL})
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ts DESC, landed_at DESC, speed DESC NULLS LAST, an3 DESC NULLS LAST
) = 1
"""

QUALITY_ALERTS_SQL = """
SELECT timezone('UTC', landed_at)::DATE AS landed_day, rule_name, count(*) FILTER (ok) AS passed,
       count(*) FILTER (NOT ok) AS failed, failed * 20 > count(*) AS alert
FROM (
    SELECT landed_at, 'correct_schema' AS rule_name, rescued_data IS NULL AS ok FROM sensor_readings
    UNION ALL SELECT landed_at, 'valid_id', id IS NOT NULL FROM sensor_readings
) GROUP BY landed_day, rule_name
"""
