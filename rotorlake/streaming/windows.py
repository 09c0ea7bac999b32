"""Streaming aggregates per turbine and time window.

Readings are included however late they arrive, so windows can never be finalised and a state store
would have to hold the fleet's full history. Instead, each batch appends partial aggregates (sums
and maxima) to the result table, which merges them on read. Batches never read stored rows.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import finite_or_null, is_finite, indicator
from rotorlake.functions.times import DAY, HOUR, period_start, shift_timestamp
from rotorlake.operators.rollup import Part, Rollup
from rotorlake.operators.summaries import create_summary_table
from rotorlake.plans.layers import TIMESTAMPED_SILVER_SQL, get_timestamped_silver
from rotorlake.plans.vibration import vibration_rollup
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import Batch, VersionedTable
from rotorlake.streaming.sinks import append_to_versioned, empty_batch, for_each_batch
from rotorlake.workspace import Workspace

HOURLY_POWER_TABLE = "power_hourly"
LATE_POWER_TABLE = "power_late_readings"
VIBRATION_TABLE = "vibration_windows"
SLOTS_TABLE = "sensor_power_slots"

VIBRATION_WINDOW = "30 minutes"
VIBRATION_SLIDE = "10 minutes"
SLOT = timedelta(minutes=10)


def _mean_partial_aggregates(name: str, value: Column) -> dict[str, Part]:
    return {
        f"{name}_sum": (F.sum, value),
        f"{name}_values": (F.sum, indicator(value.isNotNull())),
    }


def _mean_sql(name: str) -> str:
    return f"try_divide({name}_sum, {name}_values) AS avg_{name}"


def _create_rollup_table(
    table: VersionedTable,
    rollup: Rollup,
    stream: DataFrame,
    metric_exprs: Sequence[str],
    condition: str = "true",
) -> VersionedTable:
    schema = rollup.summarise(empty_batch(stream)).schema
    agg_functions = {
        name: agg_func.__name__ for name, (agg_func, _) in rollup.parts.items()
    }
    return create_summary_table(
        table, schema, rollup.keys[-1], agg_functions, metric_exprs, condition
    )


def _filter_valid_power_readings(power: DataFrame) -> DataFrame:
    return power.filter(F.isnotnull("turbine_id") & F.isnotnull("ts"))


def track_hourly_power(
    workspace: Workspace, power: DataFrame, allowed_delay: timedelta = DAY
) -> DataFrame:
    """Maintain and return power metrics per turbine and UTC hour.

    A reading that arrives more than `allowed_delay` after its event time only counts towards
    `late_rows` and goes to a side table. Lateness depends only on the row's `ts` and `landed_at`.
    """
    is_late = F.col("landed_at") > shift_timestamp("ts", allowed_delay)
    on_time_power = F.when(~is_late, finite_or_null("power"))
    rollup = Rollup(
        ["turbine_id", "hour_start"],
        parts={
            "readings": (F.sum, indicator(~is_late)),
            "late_rows": (F.sum, indicator(is_late)),
            "max_power": (F.max, on_time_power),
            **_mean_partial_aggregates("power", on_time_power),
        },
    )
    readings = _filter_valid_power_readings(power).withColumn(
        "hour_start", period_start("ts", HOUR)
    )
    metric_exprs = ["readings", "late_rows", _mean_sql("power"), "max_power"]
    hourly_table = _create_rollup_table(
        workspace.versioned(HOURLY_POWER_TABLE), rollup, readings, metric_exprs
    )
    late_table = workspace.versioned(LATE_POWER_TABLE).create(readings.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        hourly_table.append(rollup.summarise(batch_df), batch)
        late_table.append(batch_df.filter(is_late), batch)

    for_each_batch(
        workspace,
        HOURLY_POWER_TABLE,
        readings,
        process_batch,
        [hourly_table, late_table],
    )
    return workspace.read(HOURLY_POWER_TABLE)


def track_vibration_windows(workspace: Workspace, bronze: DataFrame) -> DataFrame:
    """Maintain and return each turbine's vibration metrics over sliding windows."""
    readings = (
        get_timestamped_silver(bronze)
        .filter(is_finite("an3"))
        .select("id", "ts", "an3")
    )
    windowed = readings.select(
        "id",
        F.window("ts", VIBRATION_WINDOW, VIBRATION_SLIDE).start.alias("window_start"),
        "an3",
    )
    rollup = replace(vibration_rollup(["id", "window_start"]), derived={})
    metric_exprs = ["readings", "sqrt(an3_squares / readings) AS an3_rms", "an3_peak"]
    vibration_table = _create_rollup_table(
        workspace.versioned(VIBRATION_TABLE), rollup, windowed, metric_exprs
    )
    append_to_versioned(
        workspace, VIBRATION_TABLE, windowed, vibration_table, rollup.summarise
    )
    return workspace.read(VIBRATION_TABLE)


def join_slots(workspace: Workspace, bronze: DataFrame, power: DataFrame) -> DataFrame:
    """Maintain and return the 10-minute slots where a turbine has both sensor and power readings.

    The streams are unioned and aggregated per slot rather than joined row by row. This avoids join
    fan-out, uses one checkpoint for both streams, and lets either side of a slot arrive
    arbitrarily late.
    """
    sensor_readings = get_timestamped_silver(bronze).select(
        "id", "ts", "speed", F.lit(True).alias("is_sensor")
    )
    power_readings = _filter_valid_power_readings(power).select(
        F.col("turbine_id").alias("id"), "ts", "power", F.lit(False).alias("is_sensor")
    )
    readings = sensor_readings.unionByName(
        power_readings, allowMissingColumns=True
    ).withColumn("slot_start", period_start("ts", SLOT))
    rollup = Rollup(
        ["id", "slot_start"],
        parts={
            "sensor_rows": (F.sum, indicator(F.col("is_sensor"))),
            "power_rows": (F.sum, indicator(~F.col("is_sensor"))),
            **_mean_partial_aggregates("speed", finite_or_null("speed")),
            **_mean_partial_aggregates("power", finite_or_null("power")),
        },
    )
    metric_exprs = ["sensor_rows", "power_rows", _mean_sql("speed"), _mean_sql("power")]
    has_both_sources = "sensor_rows > 0 AND power_rows > 0"
    slots_table = _create_rollup_table(
        workspace.versioned(SLOTS_TABLE),
        rollup,
        readings,
        metric_exprs,
        has_both_sources,
    )
    append_to_versioned(workspace, SLOTS_TABLE, readings, slots_table, rollup.summarise)
    return workspace.read(SLOTS_TABLE)


def stream_power_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the power stream per turbine and hour, excluding readings over a day late."""
    power = stream_table(spark, data_dir, "power_readings")
    return track_hourly_power(Workspace.scratch(spark), power)


def stream_vibration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each turbine's vibration over 30-minute windows that slide every 10 minutes."""
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return track_vibration_windows(Workspace.scratch(spark), bronze)


def stream_sensor_power_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sensor and power streams on turbine and 10-minute slot."""
    bronze = stream_table(spark, data_dir, "sensor_readings")
    power = stream_table(spark, data_dir, "power_readings")
    return join_slots(Workspace.scratch(spark), bronze, power)


# DuckDB reference queries used by the tests to verify the job results.

HOURLY_POWER_SQL = """
SELECT turbine_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       count(*) FILTER (NOT late) AS readings, count(*) FILTER (late) AS late_rows,
       avg(power) FILTER (isfinite(power) AND NOT late) AS avg_power,
       max(power) FILTER (isfinite(power) AND NOT late) AS max_power
FROM (SELECT *, landed_at > ts + INTERVAL 24 HOURS AS late FROM power_readings)
WHERE turbine_id IS NOT NULL AND ts IS NOT NULL GROUP BY turbine_id, hour_start
"""

VIBRATION_WINDOWS_SQL = f"""
SELECT id, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(earlier) AS window_start,
       count(*) AS readings, sqrt(avg(an3 * an3)) AS an3_rms, max(abs(an3)) AS an3_peak
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM ({TIMESTAMPED_SILVER_SQL}) WHERE isfinite(an3))
GROUP BY id, window_start
"""

JOINED_SLOTS_SQL = f"""
SELECT id, slot_start, sensor_rows, power_rows, avg_speed, avg_power
FROM (
    SELECT id, time_bucket(INTERVAL 10 MINUTES, ts) AS slot_start, count(*) AS sensor_rows,
           avg(speed) FILTER (isfinite(speed)) AS avg_speed
    FROM ({TIMESTAMPED_SILVER_SQL}) GROUP BY ALL
) JOIN (
    SELECT turbine_id AS id, time_bucket(INTERVAL 10 MINUTES, ts) AS slot_start,
           count(*) AS power_rows, avg(power) FILTER (isfinite(power)) AS avg_power
    FROM power_readings GROUP BY ALL
) USING (id, slot_start)
"""
