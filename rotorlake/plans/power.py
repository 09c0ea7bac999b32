"""Fleet power output compared with the manufacturer's theoretical power curve."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, bin_start, finite_or_null, is_finite
from rotorlake.functions.times import utc_day
from rotorlake.operators.as_of import join_dense_series
from rotorlake.operators.median import medians
from rotorlake.operators.runs import find_flagged_runs
from rotorlake.operators.skew import is_hot
from rotorlake.plans.layers import (
    LATEST_STATUS_SQL,
    SILVER_SQL,
    read_silver,
    read_status,
    with_current_status,
)
from rotorlake.schemas import BRIEF_READING
from rotorlake.sources.tables import read_table
from rotorlake.workspace import Workspace

CURVE = "theoretical_power_curve"
WIND_BIN_WIDTH = 0.5
POWER_INTERVAL = timedelta(minutes=10)
SUMMARY_TABLE = "turbine_daily_summary"


def _read_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_readings").withColumnRenamed(
        "turbine_id", "id"
    )


def _read_comparable_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose actual and theoretical power are both finite."""
    return _read_power(spark, data_dir).filter(all_finite(["power", CURVE]))


def power_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual-to-theoretical power ratio per current status to quantify damage losses.

    Only readings with finite actual and theoretical power count, each under exactly one status.
    """
    per_turbine = (
        _read_comparable_power(spark, data_dir)
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.sum("power").alias("power"), F.sum(CURVE).alias(CURVE))
    )
    return (
        with_current_status(per_turbine, read_status(spark, data_dir))
        .groupBy("status")
        .agg(
            F.count("*").alias("turbines"),
            F.sum("power").alias("power_sum"),
            F.sum(CURVE).alias("theoretical_sum"),
        )
        .withColumn("efficiency", F.try_divide("power_sum", "theoretical_sum"))
    )


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power, exact median power and mean theoretical power per wind speed bin.

    Downtime readings are included. They lower the mean, while the median reflects normal operation.
    """
    readings = (
        _read_comparable_power(spark, data_dir)
        .filter(is_finite("wind_speed"))
        .withColumn("wind_bin", bin_start(F.col("wind_speed"), WIND_BIN_WIDTH))
    )
    sum_exprs = {
        "readings": F.lit(1),
        "power_sum": F.col("power"),
        "curve_sum": F.col(CURVE),
    }
    return medians(readings, "wind_bin", "power", "median_power", sum_exprs).select(
        "wind_bin",
        "readings",
        (F.col("power_sum") / F.col("readings")).alias("mean_power"),
        "median_power",
        (F.col("curve_sum") / F.col("readings")).alias("mean_theoretical"),
    )


def power_shortfall_ranking(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` turbines per day by shortfall against theoretical power.

    Spark applies the window group limit within each task before shuffling by day.
    """
    rank_window = Window.partitionBy("reading_day").orderBy(
        F.desc("shortfall"), "turbine_id"
    )
    return (
        _read_comparable_power(spark, data_dir)
        .filter(F.isnotnull("id") & F.isnotnull("ts"))
        .groupBy(utc_day("ts").alias("reading_day"), F.col("id").alias("turbine_id"))
        .agg(
            (F.sum(CURVE) - F.sum("power")).alias("shortfall"),
            F.count("*").alias("readings"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("reading_day", "turbine_id", "place", "shortfall", "readings")
    )


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a turbine produced no power despite sufficient wind.

    A timestamp counts as downtime if all its readings have power <= 0 and theoretical power > 0.
    An episode ends at a non-downtime timestamp or at a gap of more than ten minutes.
    """
    is_down = (F.col("power") <= 0) & (F.col(CURVE) > 0)
    readings = _read_comparable_power(spark, data_dir).filter(
        F.isnotnull("id") & F.isnotnull("ts")
    )
    downtime_flags = readings.groupBy("id", "ts").agg(
        F.bool_and(is_down).alias("flagged")
    )
    episodes = find_flagged_runs(
        downtime_flags, is_hot(readings, ["id"]), POWER_INTERVAL
    )
    return episodes.select(
        F.col("id").alias("turbine_id"), "first_ts", "last_ts", "moments"
    )


def sensor_power_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each silver reading to its turbine's latest finite `power` and its `power_ts`.

    Lookback is unbounded. Both columns are null if there is no match or the reading's `ts` is null.
    """
    readings = read_silver(spark, data_dir).select(*BRIEF_READING)
    power = _read_power(spark, data_dir).filter(is_finite("power"))
    return join_dense_series(readings, power, value="power", value_ts="power_ts")


def publish_daily_summary(
    workspace: Workspace, silver: DataFrame, power: DataFrame, status: DataFrame
) -> DataFrame:
    """Overwrite the summary table with one row per turbine and UTC day, and return its rows.

    Sensor and power readings are unioned rather than joined, so one aggregation covers both.
    """
    sensor_readings = silver.select(
        "id", "ts", "speed", "an3", F.lit(True).alias("is_sensor")
    )
    power_readings = power.select(
        F.col("turbine_id").alias("id"), "ts", "power", F.lit(False).alias("is_sensor")
    )
    daily_summary = (
        sensor_readings.unionByName(power_readings, allowMissingColumns=True)
        .filter(F.isnotnull("id") & F.isnotnull("ts"))
        .groupBy("id", utc_day("ts").alias("reading_day"))
        .agg(
            F.count_if("is_sensor").alias("sensor_rows"),
            F.count_if(~F.col("is_sensor")).alias("power_rows"),
            F.avg(finite_or_null("speed")).alias("avg_speed"),
            F.sqrt(F.avg(finite_or_null("an3") * F.col("an3"))).alias("an3_rms"),
            F.avg(finite_or_null("power")).alias("avg_power"),
        )
    )
    return workspace.overwrite(
        SUMMARY_TABLE, with_current_status(daily_summary, status)
    )


def turbine_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each turbine's daily vibration, speed, power and status.

    Includes every day with a sensor or power reading. Means are over finite values, and the status
    is the turbine's current one.
    """
    return publish_daily_summary(
        Workspace.scratch(spark),
        read_silver(spark, data_dir),
        read_table(spark, data_dir, "power_readings"),
        read_status(spark, data_dir),
    )


# DuckDB reference queries that the tests compare job output against.

_COMPARABLE_SQL = """
SELECT turbine_id, ts, wind_speed, power::DOUBLE AS power, theoretical_power_curve::DOUBLE AS curve
FROM power_readings WHERE isfinite(power) AND isfinite(theoretical_power_curve)
"""

POWER_BY_STATUS_SQL = f"""
SELECT status, count(DISTINCT turbine_id) AS turbines, sum(power) AS power_sum,
       sum(curve) AS theoretical_sum, sum(power) / nullif(sum(curve), 0) AS efficiency
FROM ({_COMPARABLE_SQL}) LEFT JOIN ({LATEST_STATUS_SQL}) ON id = turbine_id
WHERE turbine_id IS NOT NULL GROUP BY status
"""

POWER_CURVE_SQL = f"""
SELECT floor(wind_speed::DOUBLE * 2) / 2 AS wind_bin, count(*) AS readings,
       avg(power) AS mean_power, median(power) AS median_power, avg(curve) AS mean_theoretical
FROM ({_COMPARABLE_SQL}) WHERE isfinite(wind_speed) GROUP BY wind_bin
"""

POWER_SHORTFALL_RANKING_SQL = f"""
SELECT reading_day, turbine_id,
       row_number() OVER (PARTITION BY reading_day ORDER BY shortfall DESC, turbine_id)::INT
           AS place,
       shortfall, readings
FROM (
    SELECT timezone('UTC', ts)::DATE AS reading_day, turbine_id,
           sum(curve) - sum(power) AS shortfall, count(*) AS readings
    FROM ({_COMPARABLE_SQL}) WHERE turbine_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
) QUALIFY place <= 10
"""

DOWNTIME_EPISODES_SQL = f"""
WITH moments AS (
    SELECT turbine_id, ts, bool_and(power <= 0 AND curve > 0) AS down
    FROM ({_COMPARABLE_SQL}) WHERE turbine_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, if(lag(down) OVER w AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 600e6, 0, 1)
              AS starts
    FROM moments WINDOW w AS (PARTITION BY turbine_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY turbine_id ORDER BY ts) AS episode
    FROM marked WHERE down
)
SELECT turbine_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS moments
FROM numbered GROUP BY turbine_id, episode
"""

SENSOR_POWER_AS_OF_SQL = f"""
SELECT r.id, r.ts, r.an3, r.speed, p.ts AS power_ts, p.power
FROM ({SILVER_SQL}) r ASOF LEFT JOIN (
    SELECT turbine_id, ts, max(power) AS power FROM power_readings
    WHERE isfinite(power) AND ts IS NOT NULL GROUP BY ALL
) p ON p.turbine_id = r.id AND p.ts <= r.ts
"""

TURBINE_DAILY_SUMMARY_SQL = f"""
WITH sensor_days AS (
    SELECT id, timezone('UTC', ts)::DATE AS reading_day, count(*) AS sensor_rows,
           avg(speed) FILTER (isfinite(speed)) AS avg_speed,
           sqrt(avg(an3 * an3) FILTER (isfinite(an3))) AS an3_rms
    FROM ({SILVER_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
), power_days AS (
    SELECT turbine_id AS id, timezone('UTC', ts)::DATE AS reading_day, count(*) AS power_rows,
           avg(power) FILTER (isfinite(power)) AS avg_power
    FROM power_readings WHERE turbine_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT id, reading_day, coalesce(sensor_rows, 0) AS sensor_rows,
       coalesce(power_rows, 0) AS power_rows, avg_speed, an3_rms, avg_power, status
FROM (SELECT * FROM sensor_days FULL JOIN power_days USING (id, reading_day))
LEFT JOIN ({LATEST_STATUS_SQL}) USING (id)
"""
