"""Accuracy of external day-ahead power forecasts against actual output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import is_finite
from rotorlake.functions.times import utc_day
from rotorlake.plans.conversion import (
    EXTRACT_FIELDS_SQL,
    OUTLOOK_FIELDS,
    read_by_position,
)
from rotorlake.sources.payloads import ISO_TIME_SQL
from rotorlake.sources.tables import read_table


def compute_outlook_errors(outlook: DataFrame, power: DataFrame) -> DataFrame:
    """Compare each turbine's latest estimate with its mean power, per UTC `target_day`."""
    join_keys = ["turbine_id", "target_day"]
    latest_estimates = (
        outlook.dropna(subset=[*join_keys, "issued"])
        .filter(is_finite("expected_kw"))
        .groupBy(*join_keys)
        .agg(F.max(F.struct("issued", "expected_kw"))["expected_kw"].alias("expected"))
    )
    actuals = (
        power.filter(is_finite("power"))
        .groupBy("turbine_id", utc_day("ts").alias("target_day"))
        .agg(F.avg("power").alias("actual"))
    )
    expected = F.col("expected")
    actual = F.col("actual")
    return (
        latest_estimates.join(actuals, join_keys, "left")
        .groupBy("target_day")
        .agg(
            F.count("*").alias("turbines"),
            F.count(actual).alias("measured"),
            F.sum(F.when(actual.isNotNull(), expected)).alias("expected_sum"),
            F.sum(actual).alias("actual_sum"),
            F.avg(F.abs(expected - actual)).alias("mean_abs_error"),
        )
    )


def power_outlook_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outlook extract's expected power with actual output for each day.

    Uses the latest issued estimate, breaking ties by the highest value. Sums and errors cover only
    the `measured` turbines, which have both an estimate and a finite reading that day.
    """
    lines = read_table(spark, data_dir, "extract_lines")
    outlook = read_by_position(lines, "power_outlook", OUTLOOK_FIELDS)
    return compute_outlook_errors(
        outlook, read_table(spark, data_dir, "power_readings")
    )


# DuckDB reference query that the tests compare job output against.

OUTLOOK_ERRORS_SQL = rf"""
WITH outlook AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS turbine_id, TRY_CAST(fields[2] AS DATE) AS target_day,
           TRY_CAST(fields[3] AS TIMESTAMPTZ) AS issued, TRY_CAST(fields[4] AS DOUBLE) AS expected
    FROM ({EXTRACT_FIELDS_SQL})
    WHERE extract_name = 'power_outlook' AND line_no > 1 AND fields[1] ~ '^[+-]?\d+$'
      AND fields[2] ~ '^\d{{4}}-\d\d-\d\d$' AND fields[3] ~ {ISO_TIME_SQL}
      AND fields[4] ~ '^[\d.eE+-]+$'
), estimates AS (
    FROM outlook WHERE columns(*) IS NOT NULL AND isfinite(expected)
)
SELECT target_day, count(*) AS turbines, count(actual) AS measured,
       sum(expected) FILTER (actual IS NOT NULL) AS expected_sum, sum(actual) AS actual_sum,
       avg(abs(expected - actual)) AS mean_abs_error
FROM (
    SELECT turbine_id, target_day, last(expected ORDER BY issued, expected) AS expected
    FROM estimates GROUP BY ALL
) LEFT JOIN (
    SELECT turbine_id, timezone('UTC', ts)::DATE AS target_day, avg(power) AS actual
    FROM power_readings WHERE isfinite(power) GROUP BY ALL
) USING (turbine_id, target_day)
GROUP BY target_day
"""
