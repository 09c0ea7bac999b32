"""Profile landing files before ingestion: file inventory and schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.session import truncate_lineage
from rotorlake.sizing import repartition_if_small
from rotorlake.sources.inference import (
    SAMPLE_FILES,
    describe_columns,
    sample_earliest_files,
    parse_with_schema,
)
from rotorlake.sources.journal import Journal
from rotorlake.sources.payloads import SENSOR_MEMBERS_SQL
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.workspace import Workspace

INCOMING_VIEW = "incoming_data"


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor and power landing files with their size, line count and arrival time.

    Size is the UTF-8 byte length of all lines, plus one line feed each. Blank and malformed lines
    are included.
    """

    def read_lines(folder: str) -> DataFrame:
        return read_table(spark, data_dir, f"{folder}_landing").withColumn(
            "folder", F.lit(folder)
        )

    return (
        read_lines("sensor")
        .unionByName(read_lines("power"))
        .groupBy("folder", "file_name")
        .agg(
            F.sum(F.octet_length("payload") + len("\n")).alias("size_bytes"),
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("landed_at"),
        )
    )


def register_incoming_view(lines: DataFrame) -> DataFrame:
    """Register all lines as the temp view `incoming_data` and describe its inferred schema."""
    profile_df = truncate_lineage(describe_columns(lines).drop("files_seen"))
    # The view definition needs explicit columns, so collect only their names and types.
    types = dict(sorted(profile_df.select("column_name", "inferred_type").collect()))
    parse_with_schema(repartition_if_small(lines), types).createOrReplaceTempView(
        INCOMING_VIEW
    )
    return profile_df


def landing_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of all sensor landing lines, register a temp view and report the columns.

    A column is inferred as integer, double, boolean, object or array if all its values match, and
    as string otherwise. A measure inferred as string therefore means a producer quotes numbers.
    """
    return register_incoming_view(read_table(spark, data_dir, "sensor_landing"))


def get_or_infer_initial_schema(
    workspace: Workspace, lines: DataFrame, sample_files: int = SAMPLE_FILES
) -> list[tuple[str, str, int]]:
    """Return each column's name, type and file count, sampled from the earliest landing files.

    The result is persisted, so later calls return it without rescanning `lines`.
    """
    journal = Journal(workspace.spark, workspace.progress_folder("landing_schema"))
    if not journal.count():
        profile_df = describe_columns(sample_earliest_files(lines, sample_files))
        columns = profile_df.select(
            "column_name", "inferred_type", "files_seen"
        ).collect()
        journal.write(0, {"columns": sorted(columns)})
    return [tuple(column) for column in journal.latest()["columns"]]


def landing_schema_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and persist an initial schema from the first ten sensor landing files.

    A stream needs a schema before it starts, and sampling avoids a full scan of the files.
    """
    lines = read_table(spark, data_dir, "sensor_landing")
    columns = get_or_infer_initial_schema(Workspace.scratch(spark), lines)
    return create_local_df(
        spark, columns, "column_name string, inferred_type string, files_seen bigint"
    )


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

LANDING_FILE_INVENTORY_SQL = """
SELECT folder, file_name, sum(strlen(payload) + 1)::BIGINT AS size_bytes, count(*) AS line_count,
       min(landed_at) AS landed_at
FROM (
    SELECT 'sensor' AS folder, * FROM sensor_landing UNION ALL SELECT 'power', * FROM power_landing
) GROUP BY folder, file_name
"""

_INFERRED_TYPE_SQL = """
CASE WHEN min(kind) = max(kind) THEN min(kind)
     WHEN bool_and(kind IN ('integer', 'double')) THEN 'double' ELSE 'string' END
"""

LANDING_COLUMNS_SQL = f"""
SELECT name AS column_name, {_INFERRED_TYPE_SQL} AS inferred_type,
       count(DISTINCT (file_name, line_no)) FILTER (kind IS NOT NULL) AS filled_rows
FROM ({SENSOR_MEMBERS_SQL}) WHERE name IS NOT NULL GROUP BY name
"""

SAMPLED_COLUMNS_SQL = f"""
SELECT name AS column_name, {_INFERRED_TYPE_SQL} AS inferred_type,
       count(DISTINCT file_name) AS files_seen
FROM ({SENSOR_MEMBERS_SQL})
WHERE name IS NOT NULL AND file_name IN (
    SELECT file_name FROM sensor_landing GROUP BY 1 ORDER BY min(landed_at), file_name LIMIT 10
) GROUP BY name
"""
