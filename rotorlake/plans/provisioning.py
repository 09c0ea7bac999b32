"""Set up the workspace database and register output folders as tables for the dashboards."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.plans.layers import BRONZE_TABLE, GOLD_TABLE, SILVER_TABLE
from rotorlake.schemas import MEASURES
from rotorlake.session import run_in_parallel
from rotorlake.sizing import repartition_if_small
from rotorlake.sources import catalog
from rotorlake.sources.payloads import power_rows
from rotorlake.sources.tables import create_local_df, read_table, stream_table
from rotorlake.streaming.status import load_status
from rotorlake.workspace import Workspace

POWER_TABLE = "turbine_power"
LABEL_TABLE = "turbine_status_gold"
TRAINING_TABLE = "turbine_gold_for_ml"
AUTOML_TABLE = "turbine_gold_for_automl"
SETUP_TABLES = (POWER_TABLE, LABEL_TABLE, TRAINING_TABLE, AUTOML_TABLE)


@dataclass(frozen=True)
class SetupSources:
    """Input DataFrames for workspace setup. `status_files` is a streaming DataFrame."""

    power_lines: DataFrame
    status_files: DataFrame
    labelled: DataFrame


def load_power(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Overwrite the power table with readings parsed from raw JSON lines, and return its rows."""
    return workspace.overwrite(POWER_TABLE, power_rows(repartition_if_small(lines)))


def drop_incomplete_rows(labelled: DataFrame) -> DataFrame:
    """Select the measure and status columns, dropping rows where any of them is null or NaN."""
    return labelled.select(*MEASURES, "status").dropna()


def set_up_workspace(
    spark: SparkSession,
    database: str,
    root: str,
    sources: SetupSources,
    reset: bool = False,
) -> bool:
    """Rebuild the workspace on `reset` or if the power table is missing. Return True if rebuilt.

    A rebuild drops the layers and their streaming checkpoints, then loads the status, training and
    power tables. The power table is dropped first and written last, so that the next call retries
    an interrupted rebuild.
    """
    workspace = Workspace.open(spark, database, root)
    if workspace.has(POWER_TABLE) and not reset:
        return False
    for table in (POWER_TABLE, BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE):
        workspace.drop(table)
    workspace.reset_layers()
    load_tasks = [
        lambda: load_status(workspace, sources.status_files, LABEL_TABLE),
        lambda: workspace.overwrite(TRAINING_TABLE, sources.labelled),
        lambda: workspace.overwrite(
            AUTOML_TABLE, drop_incomplete_rows(sources.labelled)
        ),
    ]
    run_in_parallel(spark, lambda task: task(), load_tasks)
    load_power(workspace, sources.power_lines)
    return True


def register_folders(workspace: Workspace, folders: Mapping[str, str]) -> DataFrame:
    """Register Parquet folders as external tables in the workspace and return their row counts.

    Schemas are inferred from the files. Existing tables are left unchanged.
    """

    def register(table: str) -> None:
        catalog.register_folder(workspace.spark, workspace.name(table), folders[table])

    run_in_parallel(workspace.spark, register, folders)
    return count_table_rows(workspace, folders)


def count_table_rows(workspace: Workspace, tables: Iterable[str]) -> DataFrame:
    """Read each table by name and return its `table_name` and `row_count`."""

    def count_rows(table: str) -> DataFrame:
        row_count = F.count("*").alias("row_count")
        return workspace.read(table).agg(F.lit(table).alias("table_name"), row_count)

    return reduce(DataFrame.union, map(count_rows, tables))


def read_setup_sources(spark: SparkSession, data_dir: str) -> SetupSources:
    """Read the source tables needed for workspace setup."""
    return SetupSources(
        power_lines=read_table(spark, data_dir, "power_landing"),
        status_files=stream_table(spark, data_dir, "turbine_status"),
        labelled=read_table(spark, data_dir, "labelled_readings"),
    )


def power_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw power JSON with a fixed schema and return the power table."""
    return load_power(
        Workspace.scratch(spark), read_table(spark, data_dir, "power_landing")
    )


def automl_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete training rows, without ids or timestamps, for AutoML."""
    complete_rows = drop_incomplete_rows(
        read_table(spark, data_dir, "labelled_readings")
    )
    return Workspace.scratch(spark).overwrite(AUTOML_TABLE, complete_rows)


def workspace_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table row counts after an initial setup, a rerun and a reset.

    Equal counts across all three runs show that setup is idempotent and loads no duplicates.
    """
    workspace = Workspace.scratch(spark)
    sources = read_setup_sources(spark, data_dir)
    report = []
    for run_no, reset in enumerate((False, False, True), start=1):
        rebuilt = set_up_workspace(
            spark, workspace.database, workspace.root, sources, reset
        )
        row_counts = count_table_rows(workspace, SETUP_TABLES).collect()
        report += [
            (run_no, table, rebuilt, row_count) for table, row_count in row_counts
        ]
    schema = "run_no int, table_name string, rebuilt boolean, row_count bigint"
    return create_local_df(spark, report, schema)


# DuckDB reference queries that the tests compare job output against.

COMPLETE_ROWS_SQL = f"""
SELECT {", ".join(MEASURES)}, status FROM labelled_readings
WHERE status IS NOT NULL AND {" AND ".join(f"NOT isnan({name})" for name in MEASURES)}
"""

SETUP_RUNS_SQL = f"""
SELECT unnest([1, 2, 3]) AS run_no, table_name, unnest([true, false, true]) AS rebuilt, row_count
FROM (
    SELECT 'turbine_power' AS table_name, count(*) AS row_count
    FROM power_landing WHERE trim(payload, ' ') <> ''
    UNION ALL SELECT 'turbine_status_gold', count(*) FROM turbine_status
    UNION ALL SELECT 'turbine_gold_for_ml', count(*) FROM labelled_readings
    UNION ALL SELECT 'turbine_gold_for_automl', count(*) FROM ({COMPLETE_ROWS_SQL})
)
"""
