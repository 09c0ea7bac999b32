"""Commands for workspace setup and data ingestion."""

from pyspark.sql import DataFrame

from rotorlake import workflow
from rotorlake.cli.commands import Command, Job, Option, named_path
from rotorlake.cli.models import DEPTHS_OPTION
from rotorlake.plans import conversion, provisioning
from rotorlake.sources import extracts
from rotorlake.sources.files import list_files
from rotorlake.sources.landing import (
    FILES_PER_BATCH,
    read_json_lines,
    stream_json_lines,
    stream_status_files,
)
from rotorlake.sources.tables import create_local_df
from rotorlake.streaming import declared, evolution, medallion, rejects


def _read_landing_lines(job: Job, folder: str | None, table: str) -> DataFrame:
    return read_json_lines(job.spark, folder) if folder else job.table(table)


def _read_landing_stream(job: Job) -> DataFrame:
    if job.options.landing:
        return stream_json_lines(
            job.spark, job.options.landing, job.options.files_per_batch
        )
    return job.stream("sensor_landing", job.options.files_per_batch)


def _read_status_stream(job: Job) -> DataFrame:
    if job.options.status:
        return stream_status_files(job.spark, job.options.status)
    return job.stream("turbine_status")


def setup(job: Job) -> DataFrame:
    """Create the power, status and training tables if they do not exist."""
    workspace = job.workspace
    power_df = _read_landing_lines(job, job.options.power, "power_landing")
    sources = provisioning.SetupSources(
        power_df, _read_status_stream(job), job.table("labelled_readings")
    )
    provisioning.set_up_workspace(
        job.spark, workspace.database, workspace.root, sources, job.options.reset
    )
    return provisioning.count_table_rows(workspace, provisioning.SETUP_TABLES)


def register(job: Job) -> DataFrame:
    """Register Parquet folders as tables in the database without copying data."""
    return provisioning.register_folders(job.workspace, dict(job.options.folders))


def convert(job: Job) -> DataFrame:
    """Convert CSV extracts into typed JSON, Parquet and table folders."""
    if job.options.csv:
        raw_extracts = {
            name: extracts.read_csv(job.spark, path) for name, path in job.options.csv
        }
    else:
        raw_extracts = extracts.split_extracts(job.table("extract_lines"))
    return conversion.convert(job.workspace, raw_extracts)


def land(job: Job) -> str:
    """Write the sensor extract to a landing folder as JSON files and print its path."""
    lines_df = job.table("extract_lines")
    readings_df = conversion.read_by_position(
        lines_df, "sensor", conversion.SENSOR_FIELDS
    )
    return conversion.land_readings(job.workspace, readings_df, job.options.files)


def inventory(job: Job) -> DataFrame:
    """List the files in landing folders, with their sizes and timestamps."""
    return list_files(job.spark, *job.options.folders)


def ingest(job: Job) -> DataFrame:
    """Ingest new landing and status files through the bronze, silver and gold layers."""
    load_bronze = (
        evolution.ingest_widening if job.options.widen else medallion.ingest_bronze
    )
    row_counts = medallion.run_medallion(
        job.workspace, _read_landing_stream(job), _read_status_stream(job), load_bronze
    )
    return create_local_df(
        job.spark, row_counts, "layer string, rows_added bigint, rows_total bigint"
    )


def ingest_inferred(job: Job) -> DataFrame:
    """Ingest new landing files with schema inference and profile the resulting columns."""
    landing_df = _read_landing_lines(job, job.options.landing, "sensor_landing")
    table = evolution.ingest_inferred(
        job.workspace, landing_df, _read_landing_stream(job)
    )
    return evolution.column_profile(table)


def run_all(job: Job) -> DataFrame:
    """Set up, ingest, backfill, train, score and publish the dashboard from the input folders."""
    folders = job.options.landing, job.options.power, job.options.status
    inputs = workflow.WorkflowInputs(*folders, job.table("labelled_readings"))
    return workflow.run_workflow(job.workspace, inputs, job.options.depths)


def ingest_declared(job: Job) -> DataFrame:
    """Run the declarative pipeline on new landing and status files and show counts per rule."""
    declared.run_turbine_datasets(
        job.workspace, _read_landing_stream(job), _read_status_stream(job)
    )
    return declared.rule_totals(job.workspace, declared.TURBINE_DATASETS)


def quarantine(job: Job) -> DataFrame:
    """Quarantine new landing lines that are invalid for silver and count them by reason."""
    return (
        rejects.quarantine_rejected_lines(job.workspace, _read_landing_stream(job))
        .groupBy("reason")
        .count()
    )


def recover(job: Job) -> DataFrame:
    """Recover lines that were quarantined only for quoted numbers or unknown keys."""
    return rejects.recover_quarantined_lines(job.workspace)


_LANDING_OPTIONS = (
    Option(
        "--landing", help="a folder of JSON files, in place of table sensor_landing"
    ),
    Option("--files-per-batch", type=int, default=FILES_PER_BATCH),
)
_STATUS_OPTION = Option(
    "--status", help="a folder of Parquet files, in place of table turbine_status"
)
_POWER_OPTION = Option(
    "--power", help="a folder of JSON files, in place of table power_landing"
)
_RESET_OPTION = Option(
    "--reset", action="store_true", help="rebuild and empty the layers"
)
_WIDEN_OPTION = Option(
    "--widen", action="store_true", help="give new keys columns in bronze"
)

COMMANDS = (
    Command(setup, [_POWER_OPTION, _STATUS_OPTION, _RESET_OPTION]),
    Command(
        register,
        [Option("folders", nargs="+", type=named_path, metavar="TABLE=FOLDER")],
    ),
    Command(
        convert,
        [Option("--csv", action="append", type=named_path, metavar="NAME=PATH")],
    ),
    Command(land, [Option("--files", type=int, default=conversion.LANDING_FILES)]),
    Command(inventory, [Option("folders", nargs="+")]),
    Command(ingest, [*_LANDING_OPTIONS, _STATUS_OPTION, _WIDEN_OPTION]),
    Command(ingest_inferred, _LANDING_OPTIONS),
    Command(
        run_all, [Option("landing"), Option("power"), Option("status"), DEPTHS_OPTION]
    ),
    Command(ingest_declared, [*_LANDING_OPTIONS, _STATUS_OPTION]),
    Command(quarantine, _LANDING_OPTIONS),
    Command(recover),
)
