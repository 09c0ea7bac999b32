"""Load each status file once and maintain the current status of each turbine."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorlake.operators import revisions
from rotorlake.plans.layers import latest_status
from rotorlake.schemas import INT, SOURCE_TABLES, build_schema
from rotorlake.sources.journal import Journal
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import Batch, Change
from rotorlake.streaming.sinks import (
    append_to_versioned,
    empty_batch,
    maintain_live_table,
)
from rotorlake.workspace import Workspace

STATUS_TABLE = "turbine_status"
CURRENT_STATUS_TABLE = "turbine_current_status"

LOADED_STATUS = StructType(
    [*SOURCE_TABLES["turbine_status"], *build_schema(load_no=INT)]
)

# Table replacements are numbered like stream batches, so every version records the latest one.
_REPLACEMENTS = "replacements"


class StatusLoad(NamedTuple):
    """Result of one incremental load of the status folder."""

    load_no: int
    rows_added: int


def replace_status_table(workspace: Workspace, name: str = STATUS_TABLE) -> None:
    """Replace the status table with an empty typed table and reset tracking of loaded files."""
    table = workspace.versioned(name).create(LOADED_STATUS)
    base_version = table.version()
    change = Change("REPLACE", rows_removed=base_version.row_count)
    table.commit(
        base_version,
        change,
        None,
        base_version.folders,
        Batch(_REPLACEMENTS, base_version.version_no + 1),
    )
    table.expose()


def load_status(
    workspace: Workspace, files: DataFrame, name: str = STATUS_TABLE
) -> StatusLoad:
    """Append rows from status files not loaded since the table was created or last replaced."""
    table = workspace.versioned(name).create(LOADED_STATUS)
    last_replace_version = table.version().last_batches.get(_REPLACEMENTS, 0)
    checkpoint_name = f"{name}-since-{last_replace_version}"
    load_journal = Journal(
        workspace.spark, workspace.progress_folder(f"{checkpoint_name}-loads")
    )
    load_no = load_journal.count() + 1
    status_stream = files.withColumn("load_no", F.lit(load_no))
    result = StatusLoad(
        load_no, append_to_versioned(workspace, checkpoint_name, status_stream, table)
    )
    load_journal.append(result._asdict())
    return result


def track_current_status(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Maintain one row per turbine with its latest status, regardless of file read order."""
    table = workspace.versioned(CURRENT_STATUS_TABLE)
    table.create(latest_status(empty_batch(files)).schema)

    def merge_latest_status(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return latest_status(existing.unionByName(updates))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        revisions.merge_changes(
            table, latest_status(batch_df), merge_latest_status, batch
        )

    maintain_live_table(workspace, CURRENT_STATUS_TABLE, files, upsert_batch)
    return table.read()


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming status files into a table with one current status per turbine.

    The latest status by arrival time is kept; ties take the smallest string. Nulls are ignored.
    """
    files = stream_table(spark, data_dir, "turbine_status")
    return track_current_status(Workspace.scratch(spark), files)
