"""Medallion ingestion: landing files to bronze, bronze to silver, silver to labelled gold."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotorlake.plans.layers import (
    BRONZE_TABLE,
    GOLD_TABLE,
    READING_COLUMNS_SQL,
    SILVER_TABLE,
    gold_table,
    read_status,
    to_gold,
    to_silver,
)
from rotorlake.schemas import BRIEF_READING, LABELLED_READING, READING
from rotorlake.session import run_in_parallel
from rotorlake.sources.appended import AppendOnlyTable
from rotorlake.sources.landing import FILES_PER_BATCH, stream_sensor_lines
from rotorlake.sources.payloads import PARSED_SENSOR_LINES_SQL, bronze_rows
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import VersionedTable
from rotorlake.streaming.sinks import append_to_table, append_to_versioned
from rotorlake.streaming.status import STATUS_TABLE, load_status
from rotorlake.workspace import Workspace

LAYERS = {"bronze": BRONZE_TABLE, "silver": SILVER_TABLE, "gold": GOLD_TABLE}


class LayerRunStats(NamedTuple):
    """Row counts for one layer after a pipeline run."""

    layer: str
    rows_added: int
    rows_total: int


def ingest_bronze(workspace: Workspace, lines: DataFrame) -> AppendOnlyTable:
    """Append new landing lines to bronze, keeping schema mismatches as rescued data."""
    return append_to_table(workspace, BRONZE_TABLE, bronze_rows(lines))


def refine_silver(workspace: Workspace, bronze: DataFrame) -> AppendOnlyTable:
    """Append the valid rows of a bronze stream to silver."""
    return append_to_table(workspace, SILVER_TABLE, to_silver(bronze))


def label_gold(
    workspace: Workspace, silver: DataFrame, status: DataFrame
) -> VersionedTable:
    """Append a silver stream to gold, labelled with the currently available status rows."""
    gold = gold_table(workspace)
    readings = silver.select(*READING)
    append_to_versioned(
        workspace, GOLD_TABLE, readings, gold, lambda df: to_gold(df, status)
    )
    return gold


def _count_layer_rows(workspace: Workspace, table: str) -> int:
    if workspace.versioned(table).exists():
        return workspace.versioned(table).version().row_count
    return (
        workspace.appended(table).read().count()
        if workspace.appended(table).exists()
        else 0
    )


def run_medallion(
    workspace: Workspace,
    lines: DataFrame,
    status_files: DataFrame,
    ingest: Callable[[Workspace, DataFrame], AppendOnlyTable] = ingest_bronze,
) -> list[LayerRunStats]:
    """Process all available landing lines and status files through every layer, then stop.

    Each layer streams from its upstream table with its own checkpoint, and starts only when
    its inputs are up to date. The status files load in parallel with bronze and silver.
    """
    counts_before = {
        layer: _count_layer_rows(workspace, table) for layer, table in LAYERS.items()
    }
    tasks = [
        lambda: refine_silver(workspace, ingest(workspace, lines).stream()),
        lambda: load_status(workspace, status_files),
    ]
    run_in_parallel(workspace.spark, lambda task: task(), tasks)
    silver = workspace.appended(SILVER_TABLE).stream()
    label_gold(workspace, silver, workspace.versioned(STATUS_TABLE).read())
    counts_after = {
        layer: _count_layer_rows(workspace, table) for layer, table in LAYERS.items()
    }
    return [
        LayerRunStats(
            layer, counts_after[layer] - counts_before[layer], counts_after[layer]
        )
        for layer in LAYERS
    ]


def bronze_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Ingest the sensor landing files and return the bronze table.

    Every non-blank line becomes one row. See `bronze_rows` for which rows are rescued.
    """
    lines = stream_sensor_lines(spark, data_dir, files_per_batch)
    return ingest_bronze(Workspace.scratch(spark), lines).read().drop("landed_at")


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze history into silver and return the silver table.

    Silver keeps the rows that have a turbine ID and no rescued data. Duplicates, null timestamps
    and null measures are retained.
    """
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return refine_silver(Workspace.scratch(spark), bronze).read()


def gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream historical silver rows into gold with status labels and return the gold table.

    A reading appears once per status row of its turbine, or once with a null status.
    """
    silver = to_silver(stream_table(spark, data_dir, "sensor_readings"))
    gold = label_gold(Workspace.scratch(spark), silver, read_status(spark, data_dir))
    return gold.read().select(*LABELLED_READING)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the landing files and return the main columns of gold."""
    workspace = Workspace.scratch(spark)
    lines = stream_sensor_lines(spark, data_dir)
    run_medallion(workspace, lines, stream_table(spark, data_dir, "turbine_status"))
    return gold_table(workspace).read().select(*BRIEF_READING, "status")


# DuckDB reference queries used by the tests to verify the job results.

INGESTED_BRONZE_SQL = f"""
SELECT * EXCLUDE (payload, problem), problem IS NOT NULL AS rescued,
       if(problem IS NOT NULL, payload, NULL) AS rescued_data
FROM ({PARSED_SENSOR_LINES_SQL})
"""

INGESTED_SILVER_SQL = f"""
SELECT file_name, {READING_COLUMNS_SQL} FROM ({PARSED_SENSOR_LINES_SQL})
WHERE problem IS NULL AND id IS NOT NULL
"""

INGESTED_GOLD_SQL = f"""
SELECT silver.*, status FROM ({INGESTED_SILVER_SQL}) silver LEFT JOIN turbine_status USING (id)
"""

INGESTED_GOLD_BRIEF_SQL = (
    f"SELECT id, ts, an3, speed, status FROM ({INGESTED_GOLD_SQL})"
)
