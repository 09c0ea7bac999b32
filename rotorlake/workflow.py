"""End-to-end workflow from landing folders to the dashboard; each stage reads upstream output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rotorlake.learning.classifier import DEPTHS
from rotorlake.learning.features import usable_rows
from rotorlake.learning.lifecycle import PREDICTIONS_TABLE, run_lifecycle
from rotorlake.plans.corrections import backfill_status
from rotorlake.plans.dashboards import build_panels, build_headlines, publish_panels
from rotorlake.plans.layers import gold_table
from rotorlake.plans.provisioning import (
    POWER_TABLE,
    TRAINING_TABLE,
    SetupSources,
    set_up_workspace,
)
from rotorlake.schemas import SOURCE_TABLES
from rotorlake.sources.landing import (
    read_json_lines,
    stream_json_lines,
    stream_status_files,
)
from rotorlake.sources.tables import create_empty_df
from rotorlake.streaming.medallion import LayerRunStats, run_medallion
from rotorlake.streaming.status import STATUS_TABLE
from rotorlake.workspace import Workspace


@dataclass(frozen=True)
class WorkflowInputs:
    """Input folders for sensor JSON, power JSON and status Parquet, plus the labelled readings."""

    sensor_folder: str
    power_folder: str
    status_folder: str
    labelled: DataFrame


def load(workspace: Workspace, inputs: WorkflowInputs) -> list[LayerRunStats]:
    """Set up the workspace if needed and ingest new files through to gold."""
    spark = workspace.spark
    power_lines = read_json_lines(spark, inputs.power_folder)
    status_files = stream_status_files(spark, inputs.status_folder)
    sources = SetupSources(power_lines, status_files, inputs.labelled)
    set_up_workspace(spark, workspace.database, workspace.root, sources)
    lines = stream_json_lines(spark, inputs.sensor_folder, files_per_batch=None)
    return run_medallion(workspace, lines, status_files)


def refresh_dashboard(workspace: Workspace) -> DataFrame:
    """Publish the panels from the workspace tables and return the `build_headlines` metrics.

    Until a model has been promoted there are no forecasts, and the accuracy is null.
    """
    if workspace.has(PREDICTIONS_TABLE):
        forecasts = workspace.read(PREDICTIONS_TABLE)
    else:
        forecasts = create_empty_df(workspace.spark, SOURCE_TABLES["status_forecasts"])
    panels = build_panels(
        gold_table(workspace).read(), workspace.read(POWER_TABLE), forecasts
    )
    return build_headlines(publish_panels(workspace, panels))


def run_workflow(
    workspace: Workspace, inputs: WorkflowInputs, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Load, backfill statuses, train and score if usable training data exists, and publish.

    Returns the dashboard's headline metrics, which are unchanged by a rerun without new files.
    """
    load(workspace, inputs)
    backfill_status(gold_table(workspace), workspace.versioned(STATUS_TABLE).read())
    training_df = workspace.read(TRAINING_TABLE)
    if not usable_rows(training_df).isEmpty():
        run_lifecycle(workspace, training_df, depths)
    return refresh_dashboard(workspace)
