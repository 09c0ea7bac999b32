"""Convert uploaded CSV extracts into typed datasets for downstream jobs."""

import hashlib
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions import text
from rotorlake.functions.names import quoted, get_column_mapping
from rotorlake.schemas import RAW_MEASURES
from rotorlake.session import run_in_parallel
from rotorlake.sizing import repartition_if_small
from rotorlake.sources.extracts import (
    infer_types,
    is_data_line,
    split_extracts,
    with_fields,
    cast_columns,
)
from rotorlake.sources.landing import write_json_lines
from rotorlake.sources.payloads import ISO_TIME_SQL, SENSOR_KEYS
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.workspace import Workspace

JSON_EXTRACTS = ("sensor", "power")
PARQUET_EXTRACTS = ("status",)

LANDING_FOLDER = "incoming"
LANDING_FILES = 500

# Field parsers for the sensor and outlook extracts, in CSV column order.
SENSOR_FIELDS = {
    **dict.fromkeys(RAW_MEASURES, text.to_measure),
    "id": text.to_integer,
    "ts": text.to_instant,
}
OUTLOOK_FIELDS = {
    "turbine_id": text.to_integer,
    "target_day": text.to_date,
    "issued": text.to_instant,
    "expected_kw": text.to_measure,
    "remark": lambda field: field,
}

DESCRIPTION_SCHEMA = (
    "extract_name string, column_name string, inferred_type string, row_count bigint, "
    "filled_rows bigint"
)


def extract_target(extract_name: str) -> str:
    """Return a unique, path-safe folder or table name for an extract."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", extract_name)[:64]
    if sanitized != extract_name:
        sanitized += "_" + hashlib.sha256(extract_name.encode()).hexdigest()[:16]
    return f"extract_{sanitized}"


def _write_extract(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the extract's folder in its output format and read the result back."""
    target = extract_target(name)
    reader = workspace.spark.read.schema(df.schema)
    if name in JSON_EXTRACTS:
        return reader.json(
            workspace.export(target, lambda path: write_json_lines(df, path))
        )
    if name in PARQUET_EXTRACTS:
        return reader.parquet(workspace.export(target, df.write.parquet))
    return workspace.overwrite(target, df)


def convert(workspace: Workspace, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Cast extracts to inferred types, write them in parallel and profile the output columns."""

    def convert_extract(name: str) -> list[tuple]:
        raw_df = extracts[name]
        types = infer_types(raw_df)
        written_df = _write_extract(workspace, name, cast_columns(raw_df, types))
        columns = get_column_mapping(raw_df.schema)
        count_exprs = [F.count(quoted(stored_name)) for stored_name in columns.values()]
        row_count, *non_null_counts = written_df.agg(F.count("*"), *count_exprs).first()
        return [
            (name, column, types[stored_name], row_count, non_null)
            for (column, stored_name), non_null in zip(
                columns.items(), non_null_counts, strict=True
            )
        ]

    profiles = run_in_parallel(workspace.spark, convert_extract, extracts)
    return create_local_df(
        workspace.spark, [row for rows in profiles for row in rows], DESCRIPTION_SCHEMA
    )


def convert_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every extract to typed JSON, Parquet or a table, and profile the output columns.

    A column's type is the first of integer, double, date and timestamp that fits all its values,
    falling back to string. Empty and missing fields become null, extra fields are dropped, and
    nothing is trimmed. Counts are read from the written output to verify that no data was lost.
    """
    extracts = split_extracts(read_table(spark, data_dir, "extract_lines"))
    return convert(Workspace.scratch(spark), extracts)


def read_by_position(
    lines: DataFrame,
    extract_name: str,
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Parse one extract by column position. Unparseable fields become null."""
    data_lines = lines.filter((F.col("extract_name") == extract_name) & is_data_line())
    return with_fields(
        repartition_if_small(data_lines.drop("extract_name")), len(parsers)
    ).select(
        *[
            parse(F.col("fields")[i]).alias(name)
            for i, (name, parse) in enumerate(parsers.items())
        ]
    )


def land_readings(
    workspace: Workspace, readings: DataFrame, files: int = LANDING_FILES
) -> str:
    """Overwrite the landing folder with the readings as JSON files and return its path."""
    payloads = readings.select(
        *[F.col(name).alias(key) for name, key in SENSOR_KEYS.items()]
    )
    return workspace.export(
        LANDING_FOLDER, lambda path: write_json_lines(payloads.repartition(files), path)
    )


def sensor_extract_to_landing(
    spark: SparkSession, data_dir: str, files: int = LANDING_FILES
) -> DataFrame:
    """Write the sensor extract to the landing folder as JSON and read the readings back.

    This replays an extract through the same ingestion path as live data. Each CSV line yields one
    reading, unparseable fields become null, and the round trip preserves all values.
    """
    lines = read_table(spark, data_dir, "extract_lines")
    readings = read_by_position(lines, "sensor", SENSOR_FIELDS)
    folder = land_readings(Workspace.scratch(spark), readings, files)
    landed_df = spark.read.schema(readings.withColumnsRenamed(SENSOR_KEYS).schema).json(
        folder
    )
    return landed_df.toDF(*readings.columns).select("id", "ts", *RAW_MEASURES)


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

EXTRACT_FIELDS_SQL = """
SELECT *, list_transform(regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
                         lambda field: nullif(trim(field, '"'), '')) AS fields
FROM extract_lines WHERE trim(line_text, ' ') <> ''
"""

EXTRACT_COLUMNS_SQL = rf"""
WITH lines AS ({EXTRACT_FIELDS_SQL}), headers AS (FROM lines WHERE line_no = 1), records AS (
    SELECT extract_name, headers.fields AS names, lines.fields
    FROM lines JOIN headers USING (extract_name, file_name) WHERE lines.line_no > 1
), cells AS (
    SELECT extract_name, column_name, names, fields[list_position(names, column_name)] AS x
    FROM (SELECT DISTINCT extract_name, unnest(fields) AS column_name FROM headers)
    LEFT JOIN records USING (extract_name)
)
SELECT extract_name, column_name,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN count(x) = count(TRY_CAST(x AS BIGINT)) FILTER (x ~ '^[+-]?\d+$') THEN 'integer'
            WHEN count(x) = count(TRY_CAST(x AS DOUBLE)) FILTER (x ~ '^[\d.eE+-]+$') THEN 'double'
            WHEN count(x) = count(TRY_CAST(x AS DATE)) FILTER (x ~ '^\d{{4}}-\d\d-\d\d$')
                THEN 'date'
            WHEN count(x) = count(TRY_CAST(x AS TIMESTAMPTZ)) FILTER (x ~ {ISO_TIME_SQL})
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(names) AS row_count, count(x) AS filled_rows
FROM cells GROUP BY extract_name, column_name
"""

_SENSOR_MEASURES_SQL = ", ".join(
    f"TRY_CAST(fields[{position}] AS DOUBLE) AS {name}"
    for position, name in enumerate(RAW_MEASURES, start=1)
)

SENSOR_EXTRACT_SQL = rf"""
SELECT if(fields[11] ~ '^[+-]?\d+$', TRY_CAST(fields[11] AS BIGINT), NULL) AS id,
       if(fields[12] ~ {ISO_TIME_SQL}, TRY_CAST(fields[12] AS TIMESTAMPTZ), NULL) AS ts,
       {_SENSOR_MEASURES_SQL}
FROM ({EXTRACT_FIELDS_SQL}) WHERE extract_name = 'sensor' AND line_no > 1
"""
