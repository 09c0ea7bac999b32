"""Quarantine landing lines that fail silver validation, and recover them where possible."""

from pyspark.sql import DataFrame, SparkSession

from rotorlake.schemas import MEASURES
from rotorlake.sources.landing import stream_sensor_lines
from rotorlake.sources.payloads import (
    ISO_TIME_SQL,
    PARSED_SENSOR_LINES_SQL,
    SENSOR_LINE_FORMAT,
    SENSOR_MEMBERS_SQL,
    recover_readings,
    rejected_lines,
)
from rotorlake.streaming.sinks import append_to_table
from rotorlake.workspace import Workspace

QUARANTINE_TABLE = "turbine_quarantine"
RECOVERED_TABLE = "turbine_recovered"


def quarantine_rejected_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Append new lines that fail silver validation to the quarantine table and return its rows."""
    return append_to_table(workspace, QUARANTINE_TABLE, rejected_lines(lines)).read()


def recover_quarantined_lines(workspace: Workspace) -> DataFrame:
    """Reparse newly quarantined lines into the recovered table and return its rows."""
    rejected = workspace.appended(QUARANTINE_TABLE).stream()
    return append_to_table(
        workspace, RECOVERED_TABLE, recover_readings(rejected)
    ).read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each sensor landing line that fails silver validation, with the reason.

    The first matching reason is used: malformed, repeated_key, wrong_type, unknown_key, missing_id.
    Every non-blank line ends up in either the quarantine table or silver.
    """
    lines = stream_sensor_lines(spark, data_dir)
    return quarantine_rejected_lines(Workspace.scratch(spark), lines).drop("landed_at")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the readings that were quarantined only for quoted numbers or unknown keys."""
    workspace = Workspace.scratch(spark)
    quarantine_rejected_lines(workspace, stream_sensor_lines(spark, data_dir))
    return recover_quarantined_lines(workspace).drop("landed_at")


# DuckDB reference queries used by the tests to verify the job results.

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line_no, coalesce(problem, 'missing_id') AS reason, payload
FROM ({PARSED_SENSOR_LINES_SQL}) WHERE problem IS NOT NULL OR id IS NULL
"""

RECOVERED_READINGS_SQL = rf"""
WITH known AS (
    SELECT *, if(name = 'ID' AND content ~ '^[+-]?\d+$', TRY_CAST(content AS BIGINT), NULL) AS i,
           if(name = 'TIMESTAMP' AND content ~ {ISO_TIME_SQL},
              TRY_CAST(content AS TIMESTAMPTZ), NULL) AS t,
           if(name NOT IN ('ID', 'TIMESTAMP') AND content ~ '^[\d.eE+-]+$',
              TRY_CAST(content AS DOUBLE), NULL) AS x
    FROM ({SENSOR_MEMBERS_SQL}) WHERE name IN {tuple(SENSOR_LINE_FORMAT.keys)}
)
SELECT file_name, line_no, reason, max(i) AS id, max(t) AS ts,
       {", ".join(f"max(x) FILTER (name = '{name.upper()}') AS {name}" for name in MEASURES)}
FROM known JOIN ({QUARANTINED_LINES_SQL}) USING (file_name, line_no)
WHERE reason IN ('wrong_type', 'unknown_key')
GROUP BY ALL HAVING count(i) = 1 AND count(kind) = count(i) + count(t) + count(x)
"""
