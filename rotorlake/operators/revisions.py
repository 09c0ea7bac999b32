"""Deletes, updates, upserts and restores of versioned tables.

Each runs as a regular Spark job over the affected day partitions and commits a single version.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.functions.names import quoted
from rotorlake.functions.numeric import is_true
from rotorlake.operators.lookup import join_lookup
from rotorlake.session import cached
from rotorlake.sources import files
from rotorlake.sources.versioned import (
    ANY_DAY,
    Batch,
    Change,
    Days,
    Version,
    VersionedTable,
    StagedWrite,
    are_day_folders,
    day_of_folder,
)


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join on `keys`, where null matches null and NaN matches NaN."""
    right_df = right_df.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return left_df.join(right_df, join_conditions, "left_anti")


def delete(table: VersionedTable, condition: str, within: Days = None) -> Version:
    """Delete rows where the SQL `condition` is true; rows where it is null are kept.

    `within` prunes the scan and must include every day on which the condition can match. A day
    whose rows all match is dropped from the version without being rewritten.
    """
    base = table.version()
    should_delete = is_true(F.expr(condition))
    day_stats = (
        table.scan(base.folders_of(within), base.schema)
        .groupBy(base.day_of_row().alias("day"))
        .agg(
            F.count_if(should_delete).alias("doomed"),
            F.bool_and(should_delete).alias("emptied"),
        )
        .filter(F.col("doomed") > 0)
        .collect()
    )
    days = sorted(row.day for row in day_stats)
    change = Change("DELETE", 0, sum(row.doomed for row in day_stats), condition, days)
    replaced_folders = base.folders_of(days) if days else []
    fully_deleted_days = {row.day for row in day_stats if row.emptied}
    to_rewrite = [
        folder
        for folder in replaced_folders
        if day_of_folder(folder) not in fully_deleted_days
    ]
    retained_df = table.scan(to_rewrite, base.schema).filter(~should_delete)
    staged = (
        table.write(base, retained_df, grouped_by_day=are_day_folders(to_rewrite))
        if to_rewrite
        else None
    )
    return table.commit(base, change, staged, replaced_folders)


def update(
    table: VersionedTable,
    condition: str,
    assignments: Mapping[str, Column],
    lookup: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> Version:
    """Apply `assignments` to rows where the SQL `condition` is true.

    If given, `lookup` must be unique on `keys`. Only rows with a match in it are then updated, and
    the assignments may reference its columns. Rows are filtered by the condition before the
    join. Each updated row counts as one row removed and one added.
    """
    base = table.version()
    matches_condition = is_true(F.expr(condition))
    day = base.day_of_row()
    candidates_df = table.scan(base.folders, base.schema).filter(condition)
    if lookup is not None:
        candidates_df = join_lookup(candidates_df, lookup, keys, "inner")
    counts_by_day = dict(candidates_df.groupBy(day).count().collect())
    rows_updated = sum(counts_by_day.values())
    change = Change(
        "UPDATE", rows_updated, rows_updated, condition, sorted(counts_by_day)
    )
    if not counts_by_day:
        return table.commit(base, change)

    def apply_assignments(df: DataFrame, predicate: Column) -> DataFrame:
        updates = {
            name: F.when(predicate, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        return df.withColumns(updates).select(*map(quoted, base.schema.names))

    replaced_folders = base.folders_of(counts_by_day)
    existing_df = table.scan(replaced_folders, base.schema)
    grouped_by_day = are_day_folders(replaced_folders)
    if lookup is None:
        result_df = apply_assignments(existing_df, matches_condition)
    else:
        lookup_df = lookup.withColumn("_partner", F.lit(True))
        joined_df = apply_assignments(
            join_lookup(existing_df.filter(condition), lookup_df, keys),
            F.col("_partner"),
        )
        if grouped_by_day:
            joined_df = (
                joined_df.withColumn("_filed", day)
                .hint("rebalance", "_filed")
                .drop("_filed")
            )
        result_df = existing_df.filter(~matches_condition).union(joined_df)
    return table.commit(
        base,
        change,
        table.write(base, result_df, grouped_by_day=grouped_by_day),
        replaced_folders,
    )


def merge_changes(
    table: VersionedTable,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch: Batch | None = None,
    affected_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Version:
    """Rewrite the affected days as `merge_fn(existing_df, changes_df)`, idempotently per batch.

    `existing_df` covers at least the days in `affected_fn(changes_df)`, so `merge_fn` must pass
    unrelated rows through. `changes_df` must be valid to store as is, because it is written
    directly when the table is empty. The history records the net change in row count.
    """
    base = table.version()
    if base.has_applied(batch):
        return base
    if not base.folders:
        return _replace_folders(table, base, None, changes_df, "MERGE", batch)
    with cached(changes_df):
        days = base.days_of(affected_fn(changes_df))
        existing_df = table.scan(base.folders_of(days), base.schema)
        return _replace_folders(
            table, base, days, merge_fn(existing_df, changes_df), "MERGE", batch
        )


def upsert(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
) -> Version:
    """Insert rows, replacing existing ones with the same `keys`, which must determine the day."""

    def replace_matches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(existing_df, new_df, keys).unionByName(new_df)

    return merge_changes(table, df, replace_matches, batch)


def overwrite(
    table: VersionedTable, df: DataFrame, days: Days = None, batch: Batch | None = None
) -> Version:
    """Overwrite the given days, or the whole table by default, idempotently per batch."""
    base = table.version()
    if base.has_applied(batch):
        return base
    if days is not None:
        mixed_days_df = table.scan(base.folders_of(()), base.schema)
        df = df.unionByName(mixed_days_df.filter(~base.day_of_row().isin(list(days))))
    return _replace_folders(table, base, days, df, "OVERWRITE", batch)


def _replace_folders(
    table: VersionedTable,
    base: Version,
    days: Days,
    df: DataFrame,
    operation: str,
    batch: Batch | None,
) -> Version:
    replaced_folders = base.folders_of(days)
    staged = table.write(base, df)
    rows_before = (
        base.row_count
        if replaced_folders == base.folders
        else table.count(replaced_folders)
    )
    count_delta = staged.row_count - rows_before
    affected_days = None if days is None else sorted(days)
    change = Change(
        operation, max(count_delta, 0), max(-count_delta, 0), days=affected_days
    )
    return table.commit(base, change, staged, replaced_folders, batch)


def restore(table: VersionedTable, version_no: int) -> Version:
    """Commit an earlier version's folders as the latest version, without copying data.

    Raises `UnknownVersion` if the version does not exist.
    """
    target = table.version(version_no)
    base = table.version()
    reverted_changes = [
        version.change for version in table.versions(since=version_no + 1)
    ]
    rows_added = sum(change.rows_removed for change in reverted_changes)
    rows_removed = sum(change.rows_added for change in reverted_changes)
    if rows_added and rows_removed:
        # Intermediate inserts and deletes may cancel out, so diff the folders that are not shared.
        base_only_df = table.scan(
            sorted(set(base.folders) - set(target.folders)), base.schema
        )
        target_only_df = table.scan(
            sorted(set(target.folders) - set(base.folders)), base.schema
        )
        counts_df = _count_row_occurrences(base_only_df, target_only_df)
        count_delta = F.col("rows_after") - F.col("rows_before")
        rows_added = (
            counts_df.agg(F.sum(F.greatest(count_delta, F.lit(0)))).first()[0] or 0
        )
        rows_removed = base.row_count + rows_added - target.row_count
    change = Change("RESTORE", rows_added, rows_removed, f"version_no = {version_no}")
    staged = StagedWrite(target.folders, target.schema, target.row_count)
    return table.commit(base, change, staged, base.folders)


def superseded_folders(table: VersionedTable, keep_versions: int) -> list[str]:
    """Return the paths referenced only by versions older than the last `keep_versions`.

    Nothing is deleted here. A storage retention policy may delete these paths, making the older
    versions unreadable. For a partially compacted folder, only the replaced files are listed.
    """
    if keep_versions < 1:
        raise ValueError("at least the current version must be kept")
    versions = table.versions()
    retained = {
        folder for version in versions[-keep_versions:] for folder in version.folders
    }
    candidates = {
        folder for version in versions[:-keep_versions] for folder in version.folders
    }
    for folder in (candidates - retained) & {
        entry.rpartition("/")[0] for entry in retained
    }:
        file_names = files.glob_names(
            table.spark, *table.paths([f"{folder}/*.parquet"])
        )
        candidates = candidates - {folder} | {f"{folder}/{name}" for name in file_names}
    unreferenced = [
        entry
        for entry in candidates - retained
        if entry.rpartition("/")[0] not in retained
    ]
    return table.paths(sorted(unreferenced))


def _count_row_occurrences(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in `before_df` and in `after_df`."""
    tagged_df = before_df.withColumn("_after", F.lit(False)).union(
        after_df.withColumn("_after", F.lit(True))
    )
    return tagged_df.groupBy(*map(quoted, before_df.columns)).agg(
        F.count_if(~F.col("_after")).alias("rows_before"),
        F.count_if("_after").alias("rows_after"),
    )


def diff_versions(
    table: VersionedTable,
    old_version_no: int,
    new_version_no: int,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the `keys` whose `value_cols` or row counts differ between two versions.

    Each has `rows_before`, `rows_after` and a `difference` of 'inserted', 'deleted' or 'changed'.
    If the keys determine the day, days with the same folders in both versions are skipped. Rows are
    compared by a 64-bit hash of their values, so only one shuffle of keys and sums is needed.
    """
    old_version = table.version(old_version_no)
    new_version = table.version(new_version_no)
    days = {
        day_of_folder(folder)
        for folder in set(old_version.folders) ^ set(new_version.folders)
    }
    if ANY_DAY in days or old_version.day_column not in keys:
        days = None
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*value_cols, *map(F.isnull, value_cols)).cast("decimal(20,0)")

    def read_signed_hashes(version_no: int, sign: int) -> DataFrame:
        df = table.read(version_no, days)
        return df.select(
            *keys, F.lit(sign).alias("_sign"), (row_hash * sign).alias("_hash")
        )

    key_stats_df = (
        read_signed_hashes(old_version_no, -1)
        .union(read_signed_hashes(new_version_no, 1))
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("_sign") < 0).alias("rows_before"),
            F.count_if(F.col("_sign") > 0).alias("rows_after"),
            (F.sum("_hash") != 0).alias("differs"),
        )
    )
    change_type = (
        F.when(F.col("rows_before") == 0, "inserted")
        .when(F.col("rows_after") == 0, "deleted")
        .otherwise("changed")
    )
    return key_stats_df.filter("differs").select(
        *keys, change_type.alias("difference"), "rows_before", "rows_after"
    )
