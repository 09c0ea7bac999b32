"""Compact a versioned table's small files into larger ones without a shuffle."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F

from rotorlake.session import run_in_parallel
from rotorlake.sizing import MEBIBYTE
from rotorlake.sources.files import list_files
from rotorlake.sources.versioned import (
    ANY_DAY,
    Change,
    VersionedTable,
    StagedWrite,
    day_of_folder,
)

TARGET_FILE_BYTES = 128 * MEBIBYTE

# Fractions of the target size: the small-file threshold and the minimum planned output file size.
_SMALL_FILE_FRACTION = 1 / 8
_MIN_GROUP_FRACTION = 1 / 4


def _file_sizes(table: VersionedTable, folders: Sequence[str]) -> dict[str, int]:
    if not folders:
        return {}
    relative_path = F.regexp_extract("path", r"([^/]+/[^/]+/[^/]+)$", 1)
    return dict(
        list_files(table.spark, *table.paths(folders))
        .select(relative_path, "size_bytes")
        .collect()
    )


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _build_report(
    sizes_before: Mapping[str, int], sizes_after: Mapping[str, int]
) -> dict[str, int]:
    return {
        "files_before": len(sizes_before),
        "files_after": len(sizes_after),
        "bytes_before": sum(sizes_before.values()),
        "bytes_after": sum(sizes_after.values()),
    }


def _plan_compaction_groups(
    sizes: Mapping[str, int], threshold_bytes: float
) -> dict[str, list[str]]:
    """Return the groups of small files to compact, keyed by output day partition."""
    small_files = [file for file, size in sizes.items() if size < threshold_bytes]
    bytes_by_day = Counter()
    for file in small_files:
        bytes_by_day[day_of_folder(file)] += sizes[file]
    groups = defaultdict(list)
    for file in small_files:
        day = day_of_folder(file)
        groups[day if bytes_by_day[day] >= threshold_bytes else ANY_DAY].append(file)
    return {day: group for day, group in groups.items() if len(group) > 1}


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact files smaller than an eighth of `target_bytes` and commit a new version.

    A day with enough data for its own file keeps its own folder; smaller days share one. Larger
    files are not rewritten, even if their folder has small ones. Nothing is committed if there is
    nothing to compact. Returns file and byte counts before and after, also recorded in the history.
    """
    base = table.version()
    sizes_before = _file_sizes(table, base.folders)
    groups = _plan_compaction_groups(sizes_before, target_bytes * _SMALL_FILE_FRACTION)
    if not groups:
        return _build_report(sizes_before, sizes_before)

    cores_per_group = table.spark.sparkContext.defaultParallelism // len(groups)

    def compact_group(day: str) -> str:
        size_ratio = sum(map(sizes_before.get, groups[day])) / target_bytes
        # Each task writes one file, so write more, smaller files if cores would otherwise be idle.
        num_files = max(
            math.ceil(size_ratio),
            min(cores_per_group, int(size_ratio / _MIN_GROUP_FRACTION)),
        )
        return table.write_folder(
            table.scan(groups[day], base.schema).coalesce(num_files), day
        )

    new_folders = run_in_parallel(table.spark, compact_group, groups)
    replaced_files = {file for group in groups.values() for file in group}
    retained_sizes = {
        file: size for file, size in sizes_before.items() if file not in replaced_files
    }
    # The new version references a partially compacted folder by its remaining files.
    affected_folders = set(map(_parent_folder, replaced_files)) & set(base.folders)
    remaining_files = sorted(
        file for file in retained_sizes if _parent_folder(file) in affected_folders
    )
    report = _build_report(
        sizes_before, retained_sizes | _file_sizes(table, new_folders)
    )
    staged = StagedWrite(
        new_folders + remaining_files,
        base.schema,
        table.count(new_folders + remaining_files),
    )
    table.commit(
        base,
        Change("COMPACT", metrics=report),
        staged,
        replaced_files | affected_folders,
    )
    return report
