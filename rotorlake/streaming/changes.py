"""Apply a stream of corrections to gold, handling out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.operators import revisions
from rotorlake.plans.corrections import (
    CORRECTED_GOLD_SQL,
    apply_changes,
    get_latest_changes,
    get_or_create_gold,
)
from rotorlake.plans.layers import gold_table
from rotorlake.schemas import (
    BIGINT,
    BRIEF_READING,
    READING_KEY,
    TIMESTAMP,
    build_schema,
)
from rotorlake.session import truncate_lineage
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import Batch
from rotorlake.streaming.sinks import for_each_batch
from rotorlake.workspace import Workspace

APPLIED_CHANGES_SCHEMA = build_schema(id=BIGINT, ts=TIMESTAMP, change_id=BIGINT)


def correct_gold(workspace: Workspace, corrections: DataFrame) -> DataFrame:
    """Merge each micro-batch of corrections into gold as one version and return the gold rows.

    A state table tracks the highest `change_id` applied to each reading, including deletes, so a
    late-arriving older change cannot overwrite newer data or restore a deleted row. Gold is
    committed first: if the job stops between the two commits, gold skips the replayed batch.
    """
    gold = gold_table(workspace)
    state_table = workspace.state("applied_changes").create(
        APPLIED_CHANGES_SCHEMA, "ts"
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        applied_df = state_table.read(days=state_table.version().days_of(batch_df))
        new_changes_df = truncate_lineage(
            get_latest_changes(batch_df)
            .join(
                applied_df.withColumnRenamed("change_id", "applied_id"),
                list(READING_KEY),
                "left",
            )
            .filter(F.isnull("applied_id") | (F.col("change_id") > F.col("applied_id")))
            .drop("applied_id")
        )
        apply_changes(gold, new_changes_df, batch_df.count(), batch)
        revisions.upsert(
            state_table,
            new_changes_df.select(APPLIED_CHANGES_SCHEMA.names),
            READING_KEY,
            batch,
        )

    for_each_batch(workspace, "gold_corrections", corrections, merge_batch, [gold])
    return gold.read()


def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create gold, merge the corrections stream into it and return its rows with `change_id`."""
    workspace = Workspace.scratch(spark)
    get_or_create_gold(workspace, data_dir)
    gold_df = correct_gold(
        workspace, stream_table(spark, data_dir, "reading_corrections")
    )
    return gold_df.select(*BRIEF_READING, "status", "change_id")


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark job.

CORRECTED_GOLD_BRIEF_SQL = f"""
SELECT id, ts, an3, speed, status, change_id FROM ({CORRECTED_GOLD_SQL})
"""
