"""Schema evolution for bronze tables: each new key in the landing files becomes a string column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorlake.functions.names import (
    make_unique_names,
    quoted,
    stored_field,
    get_column_mapping,
)
from rotorlake.plans.landing import SAMPLED_COLUMNS_SQL, get_or_infer_initial_schema
from rotorlake.plans.layers import BRONZE_TABLE
from rotorlake.sources.appended import AppendOnlyTable
from rotorlake.sources.inference import (
    MISMATCHED_KEYS,
    STORED_TYPES,
    stored_types,
    with_rescue,
)
from rotorlake.sources.landing import stream_sensor_lines
from rotorlake.sources.payloads import (
    EXTRA_KEYS,
    SENSOR_LINE_FORMAT,
    SENSOR_MEMBERS_SQL,
    bronze_rows,
    find_unknown_keys,
)
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.sources.versioned import Batch
from rotorlake.streaming.sinks import append_to_table, for_each_batch
from rotorlake.workspace import Workspace

INFERRED_TABLE = "turbine_bronze_inferred"

ADDED_COLUMNS_SCHEMA = (
    "column_name string, first_file string, filled_rows bigint, null_rows bigint"
)
COLUMN_PROFILE_SCHEMA = (
    "column_name string, column_type string, filled_rows bigint, misfit_rows bigint, "
    "max_value double, bronze_rows bigint, rescued_rows bigint"
)


def _add_columns(table: AppendOnlyTable, types: Mapping[str, str]) -> None:
    names = make_unique_names(types, taken=table.schema().names)
    data_types = [STORED_TYPES[type_name] for type_name in types.values()]
    table.declare(StructType(list(map(stored_field, data_types, names, types))))


def _ingest_with_schema_evolution(
    workspace: Workspace,
    name: str,
    lines: DataFrame,
    parse: Callable[[DataFrame, StructType], DataFrame],
    fixed_keys: Sequence[str] = (),
    first_types: Mapping[str, str] | None = None,
) -> AppendOnlyTable:
    """Evolve the schema for new files in one streaming query, then append their rows in another.

    If a new key arrives between the two queries, its batch fails and is retried with the evolved
    schema. Every key therefore gets a column with all its values, regardless of batch boundaries.
    """
    table = workspace.appended(name)
    if not get_column_mapping(table.schema()):
        table.declare(parse(lines, StructType()).schema)
        _add_columns(table, first_types or {})

    def add_new_columns(batch_df: DataFrame, _: Batch) -> None:
        new_keys_df = find_unknown_keys(
            batch_df, [*fixed_keys, *get_column_mapping(table.schema())]
        )
        _add_columns(table, {key: "string" for (key,) in sorted(new_keys_df.collect())})

    def evolve_schema() -> StructType:
        for_each_batch(workspace, f"{name}-keys", lines, add_new_columns, tables=())
        return table.schema()

    schema = evolve_schema()
    while True:
        try:
            return append_to_table(workspace, name, parse(lines, schema))
        except StreamingQueryException:
            previous_schema, schema = schema, evolve_schema()
            if schema == previous_schema:
                raise


def ingest_widening(workspace: Workspace, lines: DataFrame) -> AppendOnlyTable:
    """Ingest like `ingest_bronze`, but add columns for unknown keys instead of rescuing lines."""

    def parse(lines: DataFrame, schema: StructType) -> DataFrame:
        return bronze_rows(lines, get_column_mapping(schema))

    return _ingest_with_schema_evolution(
        workspace, BRONZE_TABLE, lines, parse, fixed_keys=SENSOR_LINE_FORMAT.keys
    )


def ingest_inferred(
    workspace: Workspace, landing_df: DataFrame, lines: DataFrame
) -> AppendOnlyTable:
    """Append a stream of arbitrary JSON `lines` to a table with no predefined schema.

    The first run infers the schema from a sample of the existing lines in `landing_df`.
    """
    types = {
        key: type_name
        for key, type_name, _ in get_or_infer_initial_schema(workspace, landing_df)
    }
    return _ingest_with_schema_evolution(
        workspace, INFERRED_TABLE, lines, with_rescue, first_types=types
    )


def added_columns(bronze: AppendOnlyTable) -> DataFrame:
    """Return each column added to bronze with its first source file and non-null/null counts."""
    column_mapping = get_column_mapping(bronze.schema())
    bronze_df = bronze.read()
    if not column_mapping:
        return create_local_df(bronze.spark, [], ADDED_COLUMNS_SCHEMA)
    non_null_flags = F.map_from_arrays(
        F.lit(list(column_mapping)),
        F.array(*[F.isnotnull(quoted(name)) for name in column_mapping.values()]),
    )
    return (
        bronze_df.select(
            "landed_at", "file_name", EXTRA_KEYS, non_null_flags.alias("filled")
        )
        .withColumn("column_name", F.explode(EXTRA_KEYS))
        .groupBy("column_name", "landed_at", "file_name")
        .agg(
            F.count_if(F.element_at("filled", F.col("column_name"))).alias(
                "filled_rows"
            )
        )
        .groupBy("column_name")
        .agg(
            F.min(F.struct("landed_at", "file_name"))["file_name"].alias("first_file"),
            F.sum("filled_rows").alias("filled_rows"),
        )
        .withColumn("null_rows", bronze_df.count() - F.col("filled_rows"))
    )


def column_profile(bronze: AppendOnlyTable) -> DataFrame:
    """Return per-column statistics, type mismatch counts and row totals for an inferred table."""
    column_mapping = get_column_mapping(bronze.schema())
    types = stored_types(bronze.schema())
    if not column_mapping:
        return create_local_df(bronze.spark, [], COLUMN_PROFILE_SCHEMA)

    def build_profile(key: str) -> Column:
        value = F.col(quoted(column_mapping[key]))
        max_value = F.max(value) if types[key] in ("integer", "double") else F.lit(None)
        return F.struct(
            F.lit(key).alias("column_name"),
            F.lit(types[key]).alias("column_type"),
            F.count(value).alias("filled_rows"),
            F.count_if(F.array_contains(MISMATCHED_KEYS, key)).alias("misfit_rows"),
            max_value.cast("double").alias("max_value"),
            F.count("*").alias("bronze_rows"),
            F.count("rescued_data").alias("rescued_rows"),
        )

    profiles_df = bronze.read().agg(
        F.array(*map(build_profile, column_mapping)).alias("profiles")
    )
    return profiles_df.select(F.inline("profiles"))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor landing files into bronze with schema evolution and report added columns.

    Rows ingested before a key first appeared have null in its column.
    """
    lines = stream_sensor_lines(spark, data_dir)
    return added_columns(ingest_widening(Workspace.scratch(spark), lines))


def inferred_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor landing files with schema inference and profile the table's columns.

    Types are inferred from the first ten files and never change; later keys become string columns.
    """
    landing_df = read_table(spark, data_dir, "sensor_landing")
    lines = stream_sensor_lines(spark, data_dir)
    return column_profile(ingest_inferred(Workspace.scratch(spark), landing_df, lines))


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark jobs.

ADDED_COLUMNS_SQL = f"""
SELECT name AS column_name, first(file_name ORDER BY landed_at, file_name) AS first_file,
       count(DISTINCT (file_name, line_no)) FILTER (kind IS NOT NULL) AS filled_rows,
       (SELECT count(*) FROM sensor_landing WHERE trim(payload, ' ') <> '') - filled_rows
           AS null_rows
FROM ({SENSOR_MEMBERS_SQL}) WHERE name NOT IN {tuple(SENSOR_LINE_FORMAT.keys)} GROUP BY name
"""

INFERRED_COLUMNS_SQL = f"""
WITH members AS ({SENSOR_MEMBERS_SQL}), cells AS (
    SELECT file_name, line_no, is_object, name, coalesce(inferred_type, 'string') AS column_type,
           count(*) > 1 OR coalesce(column_type NOT IN ('string', max(kind))
               AND (column_type, max(kind)) <> ('double', 'integer'), false) AS misfit,
           max(kind) IS NOT NULL AND NOT misfit AS filled, max(content) AS content
    FROM members LEFT JOIN ({SAMPLED_COLUMNS_SQL}) ON name = column_name
    GROUP BY file_name, line_no, is_object, name, inferred_type
)
SELECT name AS column_name, column_type, count(*) FILTER (filled) AS filled_rows,
       count(*) FILTER (misfit) AS misfit_rows,
       max(TRY_CAST(content AS DOUBLE)) FILTER (filled AND column_type IN ('integer', 'double'))
           AS max_value,
       (SELECT count(DISTINCT (file_name, line_no)) FROM cells) AS bronze_rows,
       (SELECT count(DISTINCT (file_name, line_no)) FROM cells WHERE misfit OR NOT is_object)
           AS rescued_rows
FROM cells WHERE name IS NOT NULL GROUP BY name, column_type
"""
