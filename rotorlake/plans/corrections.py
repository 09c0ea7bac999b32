"""Corrections to the stored gold table: deletes, restores, status updates and merges."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import is_true
from rotorlake.functions.text import ascii_lower
from rotorlake.operators import revisions
from rotorlake.operators.lookup import join_lookup
from rotorlake.plans.layers import (
    GOLD_SQL,
    READING_COLUMNS_SQL,
    gold_table,
    latest_status,
    read_gold,
)
from rotorlake.schemas import (
    BRIEF_READING,
    DAMAGED,
    HEALTHY,
    LABELLED_READING,
    MEASURES,
    READING_KEY,
)
from rotorlake.session import truncate_lineage
from rotorlake.sources.tables import read_table
from rotorlake.sources.versioned import (
    Batch,
    Change,
    Version,
    VersionedTable,
    day_of_folder,
)
from rotorlake.workspace import Workspace

# Readings before this timestamp are known to be invalid.
CUTOFF = datetime(2020, 7, 1, tzinfo=UTC)

UPSERT = "upsert"
DELETE = "delete"

# Values of the gold table's `status_fix` column.
NORMALIZED = "respelled"
BACKFILLED = "backfilled"


def get_or_create_gold(workspace: Workspace, data_dir: str) -> VersionedTable:
    """Return the workspace's gold table, loading it from bronze history if it was never written."""
    gold = gold_table(workspace)
    if gold.version().version_no == 0:
        gold.append(read_gold(workspace.spark, data_dir))
    return gold


def delete_before(gold: VersionedTable, cutoff: datetime) -> Version:
    """Delete readings taken before `cutoff`. Readings with a null timestamp are kept."""
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    cutoff = cutoff.astimezone(UTC)
    partition_days = map(day_of_folder, gold.version().folders)
    candidate_days = [day for day in partition_days if day <= cutoff.date().isoformat()]
    return revisions.delete(
        gold, f"ts < TIMESTAMP '{cutoff.isoformat()}'", within=candidate_days
    )


def normalize_status(gold: VersionedTable) -> Version:
    """Normalize statuses that differ from 'healthy' or 'damaged' only by case or padding."""
    statuses = (HEALTHY, DAMAGED)
    condition = rf"status NOT IN {statuses} AND status RLIKE r'(?i)^ *({HEALTHY}|{DAMAGED}) *\z'"
    assignments = {
        "status": ascii_lower(F.trim("status")),
        "status_fix": F.lit(NORMALIZED),
    }
    return revisions.update(gold, condition, assignments)


def backfill_status(gold: VersionedTable, status: DataFrame) -> Version:
    """Backfill the latest status on rows appended before their turbine's status arrived."""
    latest_df = latest_status(status).select(
        "id", F.col("status").alias("current_status")
    )
    assignments = {"status": F.col("current_status"), "status_fix": F.lit(BACKFILLED)}
    return revisions.update(
        gold, "status IS NULL", assignments, lookup=latest_df, keys=["id"]
    )


def _is_valid_change() -> Column:
    return (
        F.isnotnull("id")
        & F.isnotnull("ts")
        & F.col("change_kind").isin(UPSERT, DELETE)
    )


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the valid change with the highest `change_id` for each reading key."""
    change = F.struct("change_id", "change_kind", *MEASURES, "status")
    return (
        corrections.filter(_is_valid_change())
        .groupBy(*READING_KEY)
        .agg(F.max_by(change, "change_id").alias("change"))
        .select(*READING_KEY, "change.*")
    )


def _merge_counts(matched: DataFrame, changes: DataFrame) -> Mapping[str, int]:
    is_upsert = F.col("change_kind") == UPSERT
    match_counts = matched.groupBy(*READING_KEY).agg(F.count("*").alias("matches"))
    counts = changes.join(match_counts, list(READING_KEY), "left").agg(
        F.count("*").alias("changes_applied"),
        F.count_if(is_upsert).alias("upserts"),
        F.count_if(is_upsert & F.isnull("matches")).alias("rows_inserted"),
        F.sum(F.when(is_upsert, F.col("matches"))).alias("rows_replaced"),
        F.sum(F.when(~is_upsert, F.col("matches"))).alias("rows_deleted"),
    )
    return counts.fillna(0).first().asDict()


def with_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Set `matched` on target rows that match a change, then append the upserts."""
    keys = changes.select(*READING_KEY, F.lit(True).alias("matched"))
    upserts = changes.filter(F.col("change_kind") == UPSERT).drop("change_kind")
    return join_lookup(target, keys, READING_KEY).unionByName(
        upserts, allowMissingColumns=True
    )


def apply_changes(
    gold: VersionedTable,
    changes: DataFrame,
    received_count: int,
    batch: Batch | None = None,
) -> Version:
    """Commit at most one change per reading as a single new version. Idempotent per batch.

    A delete removes all rows for its key; an upsert leaves exactly one. `changes` is read several
    times, so materialize it first. The version's metrics report rows inserted, replaced and
    deleted, and how many of the `received_count` changes were ignored. The gold table is joined
    only once: the counts come from the rows matched by that join.
    """
    base = gold.version()
    if base.has_applied(batch):
        return base
    days = base.days_of(changes)
    replaced_folders = [] if changes.isEmpty() else base.folders_of(days)
    merged = with_changes(gold.scan(replaced_folders, base.schema), changes)
    with gold.write_except(base, merged, F.col("matched")) as (written, matched):
        counts = _merge_counts(matched, changes)
    change = Change(
        "MERGE",
        rows_added=counts["upserts"],
        rows_removed=counts["rows_replaced"] + counts["rows_deleted"],
        condition="id = change.id AND ts = change.ts",
        days=days,
        metrics={
            **counts,
            "changes_ignored": received_count - counts["changes_applied"],
        },
    )
    return gold.commit(base, change, written, replaced_folders, batch)


def merge_corrections(gold: VersionedTable, corrections: DataFrame) -> Version:
    """Merge a batch of upserts and deletes, ignoring invalid, superseded and duplicate changes."""
    return apply_changes(
        gold, truncate_lineage(get_latest_changes(corrections)), corrections.count()
    )


def _was_fixed(fix_type: str) -> Column:
    return is_true(F.col("status_fix") == fix_type)


def gold_delete_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the gold table, delete readings before the cutoff and return the remaining rows.

    Readings at the cutoff or with a null timestamp are kept. The previous version stays readable.
    """
    gold = get_or_create_gold(Workspace.scratch(spark), data_dir)
    delete_before(gold, CUTOFF)
    return gold.read().select(*LABELLED_READING)


def _delete_and_restore(gold: VersionedTable) -> Version:
    delete_version = delete_before(gold, CUTOFF)
    revisions.restore(gold, delete_version.version_no - 1)
    return delete_version


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table's version history after a create, append, delete and restore.

    Added and removed counts are relative to the previous version and exclude rows only rewritten.
    """
    gold = get_or_create_gold(Workspace.scratch(spark), data_dir)
    _delete_and_restore(gold)
    return gold.history().drop("condition", "metrics")


def gold_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a delete and return the gold table with restored rows flagged `brought_back`."""
    gold = get_or_create_gold(Workspace.scratch(spark), data_dir)
    was_deleted = is_true(F.expr(_delete_and_restore(gold).change.condition))
    return gold.read().select(
        *BRIEF_READING, "status", was_deleted.alias("brought_back")
    )


def gold_update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize statuses and return the gold table with changed rows flagged `updated`."""
    gold = get_or_create_gold(Workspace.scratch(spark), data_dir)
    normalize_status(gold)
    return gold.read().select(
        *BRIEF_READING, "status", _was_fixed(NORMALIZED).alias("updated")
    )


def backfill_report(gold: VersionedTable) -> DataFrame:
    """Return the gold readings and statuses with a `backfilled` flag."""
    return gold.read().select(
        *BRIEF_READING, "status", _was_fixed(BACKFILLED).alias("backfilled")
    )


def gold_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the gold table and return the result.

    For each turbine and timestamp, only the valid change with the highest `change_id` is applied.
    A delete removes all rows for that key, and an upsert leaves exactly one.
    """
    gold = get_or_create_gold(Workspace.scratch(spark), data_dir)
    merge_corrections(gold, read_table(spark, data_dir, "reading_corrections"))
    return gold.read().select(*LABELLED_READING)


def gold_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that differ between the gold versions before and after the corrections.

    Compares the stored rows, including duplicates, so the diff shows the merge's actual effect.
    """
    gold = get_or_create_gold(Workspace.scratch(spark), data_dir)
    version = merge_corrections(
        gold, read_table(spark, data_dir, "reading_corrections")
    ).version_no
    return revisions.diff_versions(
        gold, version - 1, version, READING_KEY, [*MEASURES, "status"]
    )


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

_IS_EARLY_SQL = "coalesce(ts < TIMESTAMPTZ '2020-07-01 00:00:00+00', false)"

GOLD_FROM_CUTOFF_SQL = f"SELECT * FROM ({GOLD_SQL}) WHERE NOT {_IS_EARLY_SQL}"

RESTORED_GOLD_SQL = f"""
SELECT id, ts, an3, speed, status, {_IS_EARLY_SQL} AS brought_back FROM ({GOLD_SQL})
"""

RESPELLED_GOLD_SQL = f"""
SELECT id, ts, an3, speed, if(word IN ('healthy', 'damaged'), word, spelled) AS status,
       coalesce(word IN ('healthy', 'damaged') AND word <> spelled, false) AS updated
FROM (SELECT *, status AS spelled, lower(trim(status, ' ')) AS word FROM ({GOLD_SQL}))
"""

CORRECTED_GOLD_SQL = f"""
WITH changes AS (
    SELECT * FROM reading_corrections
    WHERE id IS NOT NULL AND ts IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS change_id FROM ({GOLD_SQL}) g ANTI JOIN changes USING (id, ts)
UNION ALL SELECT {READING_COLUMNS_SQL}, status, change_id FROM changes WHERE change_kind = 'upsert'
"""

MERGED_GOLD_SQL = f"SELECT * EXCLUDE (change_id) FROM ({CORRECTED_GOLD_SQL})"

GOLD_VERSION_DIFF_SQL = f"""
WITH earlier AS ({GOLD_SQL}), later AS ({MERGED_GOLD_SQL}), differing AS (
    SELECT id, ts FROM (FROM earlier EXCEPT ALL FROM later)
    UNION SELECT id, ts FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT id, ts, CASE WHEN a.n IS NULL THEN 'inserted' WHEN b.n IS NULL THEN 'deleted'
                    ELSE 'changed' END AS difference,
       coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after
FROM differing
LEFT JOIN (SELECT id, ts, count(*) AS n FROM earlier GROUP BY ALL) a USING (id, ts)
LEFT JOIN (SELECT id, ts, count(*) AS n FROM later GROUP BY ALL) b USING (id, ts)
"""
