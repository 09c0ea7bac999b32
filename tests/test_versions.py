"""Tests for versioned tables and gold correction jobs, on small and date-partitioned tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rotorlake.operators import revisions
from rotorlake.operators.compaction import compact
from rotorlake.plans import corrections
from rotorlake.plans.layers import GOLD_COUNT_SQL, GOLD_TABLE, gold_table
from rotorlake.schemas import READING_KEY
from rotorlake.sources.tables import create_local_df
from rotorlake.sources.versioned import Batch, Change, UnknownVersion
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    make_source_df,
    to_sorted_tuples,
)

READINGS_SCHEMA = "id bigint, ts timestamp, an3 double, status string"
EARLY_ROWS = [
    (1, at(days=-3), 1.0, "healthy"),
    (1, at(microseconds=-1), 2.0, " Damaged"),
]
LATE_ROWS = [(2, at(), 3.0, None)] * 2 + [
    (3, at(days=1), 4.0, "defekt"),
    (4, None, 5.0, None),
]


@pytest.fixture
def gold(spark, any_workspace):
    table = gold_table(any_workspace)
    table.append(create_local_df(spark, EARLY_ROWS + LATE_ROWS, READINGS_SCHEMA))
    return table


def read_version(table, version_no=None):
    return table.read(version_no).select("id", "ts", "an3", "status")


def test_restore_reverts_delete_and_all_versions_remain_readable(gold, any_workspace):
    corrections.delete_before(gold, at())
    assert_same_rows(
        any_workspace.read(GOLD_TABLE).select("id", "ts", "an3", "status"), LATE_ROWS
    )
    corrections.delete_before(gold, at())
    revisions.restore(gold, 1)
    for version_no, expected in enumerate(
        [[], EARLY_ROWS + LATE_ROWS, LATE_ROWS, LATE_ROWS, EARLY_ROWS + LATE_ROWS]
    ):
        assert_same_rows(read_version(gold, version_no), expected)
    history = gold.history().orderBy("version_no").collect()
    assert [
        (v.operation, v.row_count, v.rows_added, v.rows_removed) for v in history
    ] == [
        ("CREATE", 0, 0, 0),
        ("WRITE", 6, 6, 0),
        ("DELETE", 4, 0, 2),
        ("DELETE", 4, 0, 0),
        ("RESTORE", 6, 2, 0),
    ]
    assert "2020-07-01" in history[2].condition
    assert history == sorted(history, key=lambda version: version.committed_at)
    with pytest.raises(UnknownVersion):
        revisions.restore(gold, 5)


def test_delete_drops_whole_partitions_without_rewrite(spark, large_workspace):
    table = gold_table(large_workspace)
    before = table.append(
        create_local_df(spark, EARLY_ROWS + LATE_ROWS, READINGS_SCHEMA)
    )
    after = corrections.delete_before(table, at())
    assert len(after.folders) == 3 and set(after.folders) < set(before.folders)
    superseded_paths = revisions.superseded_folders(table, keep_versions=1)
    assert [path.rpartition("=")[2] for path in superseded_paths] == [
        "2020-06-28",
        "2020-06-30",
    ]
    assert all(Path(path.removeprefix("file:")).exists() for path in superseded_paths)
    assert revisions.superseded_folders(table, keep_versions=2) == []


def test_failed_update_or_stale_commit_leaves_table_unchanged(spark, gold):
    stale_version = gold.version(0)
    with pytest.raises(PySparkException):
        revisions.update(gold, "id = 3", {"status": F.raise_error("a task fails")})
    with pytest.raises(FileExistsError):
        gold.commit(stale_version, Change("DELETE"))
    assert gold.version().version_no == 1
    assert_same_rows(read_version(gold), EARLY_ROWS + LATE_ROWS)


def test_append_is_idempotent_for_replayed_batch(spark, gold):
    for _ in range(2):
        gold.append(
            create_local_df(spark, EARLY_ROWS, READINGS_SCHEMA), Batch("readings", 0)
        )
    assert_same_rows(read_version(gold), EARLY_ROWS * 2 + LATE_ROWS)


def test_status_normalization_and_backfill_are_idempotent(spark, gold):
    status_rows = [
        (2, "healthy", 0),
        (2, "damaged", 1),
        (2, None, 2),
        (3, "healthy", 0),
    ]
    status_df = make_source_df(
        spark,
        "turbine_status",
        [
            {"id": i, "status": status, "landed_at": at(days=day)}
            for i, status, day in status_rows
        ],
    )
    assert [corrections.normalize_status(gold).change.rows_added for _ in range(2)] == [
        1,
        0,
    ]
    assert [
        corrections.backfill_status(gold, status_df).change.rows_added for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        gold.read().select("id", "status", "status_fix"),
        [
            (1, "healthy", None),
            (1, "damaged", "respelled"),
            (3, "defekt", None),
            (4, None, None),
        ]
        + [(2, "damaged", "backfilled")] * 2,
    )


def test_merge_reports_metrics_and_changes_appear_in_version_diff(spark, gold):
    columns = ("change_id", "change_kind", "id", "ts", "an3")
    changes = [
        (1, "delete", 2, at(), None),
        *[(2, "upsert", 2, at(), 9.0)] * 2,
        (3, "delete", 3, at(days=1), None),
        (4, "upsert", 8, at(days=5), 8.0),
        (5, "delete", 4, None, None),
    ]
    changes_df = make_source_df(
        spark,
        "reading_corrections",
        [dict(zip(columns, row, strict=True)) for row in changes],
    )
    metrics = corrections.merge_corrections(gold, changes_df).change.metrics
    metric_names = ("rows_inserted", "rows_replaced", "rows_deleted", "changes_ignored")
    assert [metrics[name] for name in metric_names] == [1, 2, 1, 3]
    corrections.merge_corrections(gold, changes_df)
    expected = [
        *EARLY_ROWS,
        LATE_ROWS[-1],
        (2, at(), 9.0, None),
        (8, at(days=5), 8.0, None),
    ]
    assert_same_rows(read_version(gold), expected)
    assert revisions.diff_versions(gold, 2, 3, READING_KEY, ["an3", "status"]).isEmpty()
    assert_same_rows(
        revisions.diff_versions(gold, 1, 2, READING_KEY, ["an3", "status"]).drop("ts"),
        [(2, "changed", 2, 1), (3, "deleted", 1, 0), (8, "inserted", 0, 1)],
    )
    restored = revisions.restore(gold, 1)
    assert (
        restored.change.rows_added,
        restored.change.rows_removed,
        restored.row_count,
    ) == (3, 2, 6)


def test_compaction_merges_files_and_preserves_rows(spark, gold):
    gold.append(create_local_df(spark, LATE_ROWS, READINGS_SCHEMA))
    metrics = compact(gold)
    assert metrics["files_before"] > metrics["files_after"] == 1
    assert gold.version().change == Change("COMPACT", metrics=metrics)
    assert_same_rows(read_version(gold), EARLY_ROWS + LATE_ROWS * 2)
    compact(gold)
    assert gold.version().version_no == 3
    corrections.delete_before(gold, at())
    assert_same_rows(read_version(gold), LATE_ROWS * 2)


def test_compaction_skips_files_near_target_size(spark, gold):
    gold.append(create_local_df(spark, LATE_ROWS, READINGS_SCHEMA))
    metrics = compact(gold, target_bytes=4096)
    assert metrics["files_before"] == metrics["files_after"]


def test_compaction_merges_small_files_and_skips_large_file(spark, workspace):
    large_df = spark.range(400_000, numPartitions=1).select(
        F.xxhash64("id").alias("id")
    )
    input_df = large_df.union(spark.range(20, numPartitions=20))
    table = workspace.versioned("numbers").create(input_df.schema)
    table.append(input_df)
    metrics = compact(table, target_bytes=1 << 20)
    assert (metrics["files_before"], metrics["files_after"]) == (21, 2)
    superseded_paths = revisions.superseded_folders(table, keep_versions=1)
    assert len(superseded_paths) == 20
    for file in superseded_paths:
        Path(file.removeprefix("file:")).unlink()
    checksum_aggs = [F.count("*"), F.bit_xor("id")]
    assert_same_rows(
        workspace.read("numbers").agg(*checksum_aggs), input_df.agg(*checksum_aggs)
    )


def test_gold_history_records_deleted_and_restored_row_counts(spark, odd_dir):
    [(total_count,)] = to_sorted_tuples(run_sql(GOLD_COUNT_SQL, odd_dir))
    retained_count = run_sql(corrections.GOLD_FROM_CUTOFF_SQL, odd_dir).num_rows
    assert_same_rows(
        corrections.gold_history(spark, odd_dir).drop("committed_at"),
        [
            (0, "CREATE", 0, 0, 0),
            (1, "WRITE", total_count, total_count, 0),
            (2, "DELETE", retained_count, 0, total_count - retained_count),
            (3, "RESTORE", total_count, total_count - retained_count, 0),
        ],
    )
