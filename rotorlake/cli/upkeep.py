"""Commands that correct, inspect and maintain the versioned tables."""

from pyspark.sql import DataFrame

from rotorlake.cli.commands import Command, Job, Option, instant
from rotorlake.operators import compaction, revisions, summaries
from rotorlake.plans import corrections
from rotorlake.plans.layers import GOLD_TABLE, gold_table
from rotorlake.schemas import MEASURES, READING_KEY
from rotorlake.sources.versioned import Change, VersionedTable
from rotorlake.streaming.status import STATUS_TABLE


def _table(job: Job) -> VersionedTable:
    """Look up a versioned catalog table, falling back to the streaming state table of that name."""
    catalog_table = job.workspace.versioned(job.options.table)
    return (
        catalog_table
        if catalog_table.exists()
        else job.workspace.state(job.options.table)
    )


def store_gold(job: Job) -> DataFrame:
    """Populate an empty gold table from the bronze history."""
    return corrections.get_or_create_gold(job.workspace, job.data_dir).history()


def delete_before(job: Job) -> Change:
    """Delete gold readings taken before the cutoff timestamp."""
    return corrections.delete_before(
        gold_table(job.workspace), job.options.cutoff
    ).change


def respell(job: Job) -> Change:
    """Normalize the case and padding of status values in gold."""
    return corrections.normalize_status(gold_table(job.workspace)).change


def backfill(job: Job) -> Change:
    """Backfill missing statuses in gold with each turbine's current status."""
    status_df = job.loaded(STATUS_TABLE, "turbine_status")
    return corrections.backfill_status(gold_table(job.workspace), status_df).change


def merge(job: Job) -> Change:
    """Merge the upserts and deletes from the reading_corrections table into gold."""
    changes_df = job.table("reading_corrections")
    return corrections.merge_corrections(gold_table(job.workspace), changes_df).change


def diff(job: Job) -> DataFrame:
    """List the readings that differ between two versions of gold."""
    gold = gold_table(job.workspace)
    versions = (job.options.before, job.options.after)
    return revisions.diff_versions(gold, *versions, READING_KEY, [*MEASURES, "status"])


def history(job: Job) -> DataFrame:
    """List a table's versions."""
    return _table(job).history()


def restore(job: Job) -> Change:
    """Restore a table to an earlier version."""
    return revisions.restore(_table(job), job.options.version).change


def compact(job: Job) -> dict[str, int]:
    """Compact a table's small files."""
    return compaction.compact(_table(job), job.options.target_bytes)


def fold(job: Job) -> Change:
    """Merge the partial aggregates that micro-batches have appended to a live table."""
    return summaries.compact_summary(_table(job)).change


def superseded(job: Job) -> str:
    """Print the folders referenced only by older table versions. Nothing is deleted."""
    return "\n".join(
        revisions.superseded_folders(_table(job), job.options.keep_versions)
    )


_TABLE_OPTION = Option("--table", default=GOLD_TABLE)
_TARGET_BYTES_OPTION = Option(
    "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
)

COMMANDS = (
    Command(store_gold),
    Command(
        delete_before, [Option("cutoff", type=instant, help="ISO 8601; UTC by default")]
    ),
    Command(respell),
    Command(backfill),
    Command(merge),
    Command(diff, [Option("before", type=int), Option("after", type=int)]),
    Command(history, [_TABLE_OPTION]),
    Command(restore, [Option("version", type=int), _TABLE_OPTION]),
    Command(compact, [_TABLE_OPTION, _TARGET_BYTES_OPTION]),
    Command(fold, [Option("table")]),
    Command(
        superseded, [_TABLE_OPTION, Option("--keep-versions", type=int, required=True)]
    ),
)
