"""Versioned Parquet tables with time travel.

Regular Spark jobs write the rows to immutable folders:

    <root>/data/<write>/_day=2020-06-15/   rows for one UTC day
    <root>/data/<write>/_day=none/         rows with a null date or timestamp
    <root>/data/<write>/_day=any/          data too small to partition by day
    <root>/_versions/000000000003.json     the folders that make up version 3

A change becomes visible when its version record is written. It rewrites only the affected day
partitions and shares the rest with the previous version. A table supports one writer at a time.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from rotorlake.functions.names import quoted
from rotorlake.functions.times import utc_day
from rotorlake.sizing import MEBIBYTE, estimate_input_bytes
from rotorlake.sources import catalog, files
from rotorlake.sources.journal import Journal
from rotorlake.sources.tables import create_local_df, create_empty_df

DAY_PARTITION_COLUMN = "_day"
ANY_DAY = "any"
NULL_DAY = "none"
_LEAVING = "leaving"

# Below this size, partitioning a table by day would only produce small files.
SPLIT_BYTES = 2_048 * MEBIBYTE

_BYTES_PER_VALUE = 8

HISTORY_SCHEMA = (
    "version_no bigint, operation string, condition string, row_count bigint, rows_added bigint, "
    "rows_removed bigint, committed_at timestamp, metrics map<string,bigint>"
)

# Day partition values, as yyyy-MM-dd or `NULL_DAY`. None selects all days.
type Days = Collection[str] | None


class UnknownVersion(LookupError):
    """Raised when the requested table version does not exist."""


@dataclass(frozen=True)
class Batch:
    """Identifier for a micro-batch of a named stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class Change:
    """A commit's operation and metrics. Rows rewritten unchanged are neither added nor removed."""

    operation: str
    rows_added: int = 0
    rows_removed: int = 0
    condition: str | None = None
    days: list[str] | None = None
    metrics: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data folders that have been written but are not visible to readers until committed."""

    folders: list[str]
    schema: StructType
    row_count: int


@dataclass(frozen=True)
class Version:
    """A snapshot of the table's state after a commit."""

    version_no: int
    committed_at: datetime
    change: Change
    schema: StructType
    day_column: str | None
    comment: str | None
    view: str | None = None
    row_count: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed and must be skipped on replay."""
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )

    def day_of_row(self) -> Column:
        """Return the expression for a row's day partition value."""
        if self.day_column is None:
            return F.lit(ANY_DAY)
        day = F.col(self.day_column)
        if self.schema[self.day_column].dataType != DateType():
            day = utc_day(day)
        return F.coalesce(day.cast("string"), F.lit(NULL_DAY))

    def days_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct days in `df`, or None (all days) if no partition can be pruned."""
        if all(day_of_folder(folder) == ANY_DAY for folder in self.folders):
            return None
        return sorted(
            day for (day,) in df.select(self.day_of_row()).distinct().collect()
        )

    def folders_of(self, days: Days) -> list[str]:
        """Return the folders that may contain rows for the given days."""
        if days is None:
            return self.folders
        partition_values = {ANY_DAY, *days}
        return [
            folder
            for folder in self.folders
            if day_of_folder(folder) in partition_values
        ]

    def to_record(self) -> dict:
        """Serialize the version to a journal record."""
        serialized = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }
        return asdict(self) | serialized

    @classmethod
    def from_record(cls, record: dict) -> Self:
        """Deserialize a record produced by `to_record`."""
        parsed_fields = {
            "committed_at": datetime.fromisoformat(record["committed_at"]),
            "schema": StructType.fromJson(record["schema"]),
            "change": Change(**record["change"]),
        }
        known_fields = {f.name: record[f.name] for f in fields(cls) if f.name in record}
        return cls(**known_fields | parsed_fields)


def day_of_folder(folder: str) -> str:
    """Extract the day partition value from a folder path, or a file path used in its place."""
    return folder.rpartition("=")[2].partition("/")[0]


def are_day_folders(folders: Collection[str]) -> bool:
    """Return whether every folder is a single-day partition."""
    return ANY_DAY not in map(day_of_folder, folders)


def _glob_alternation(names: Collection[str]) -> str:
    alternatives = ",".join(sorted(names))
    return alternatives if len(names) == 1 else f"{{{alternatives}}}"


@dataclass(frozen=True)
class VersionedTable:
    """A handle to the versioned table stored under `root`.

    If `name` is set, a catalog view tracks the current version. Writes are partitioned by day once
    the estimated combined size of the table and the input reaches `split_bytes`.
    """

    spark: SparkSession
    root: str
    name: str | None = None
    split_bytes: int = SPLIT_BYTES

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_versions")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._journal.count() > 0

    def create(
        self,
        schema: StructType,
        day_column: str | None = None,
        comment: str | None = None,
        view: str | None = None,
    ) -> Self:
        """Create the table with an empty version 0 if it does not exist.

        Day partitions are derived from `day_column`. `view` is an optional query to expose to SQL
        users in place of the raw rows, which it references as `stored`.
        """
        if not self.exists():
            now, change = datetime.now(UTC), Change("CREATE")
            initial_version = Version(
                0, now, change, schema.toNullable(), day_column, comment, view
            )
            self._journal.write(0, initial_version.to_record())
        return self

    def version(self, version_no: int | None = None) -> Version:
        """Return the requested version, defaulting to the current one."""
        count = self._journal.count()
        number = count - 1 if version_no is None else version_no
        if not 0 <= number < count:
            raise UnknownVersion(
                f"{self.root} has {count} versions and no version {number}"
            )
        return Version.from_record(self._journal.read(number))

    def versions(self, since: int = 0) -> list[Version]:
        """Return all versions starting at `since`, oldest first."""
        numbers = range(since, self._journal.count())
        return [Version.from_record(self._journal.read(number)) for number in numbers]

    def change_made_by(self, batch: Batch) -> Change:
        """Return the change made by an already committed batch, regardless of later commits."""
        version = self.version()
        while (previous := self.version(version.version_no - 1)).has_applied(batch):
            version = previous
        return version.change

    def history(self) -> DataFrame:
        """Return one row per version with its commit time, operation, condition and counts."""
        rows = [
            (
                version.version_no,
                version.change.operation,
                version.change.condition,
                version.row_count,
                version.change.rows_added,
                version.change.rows_removed,
                version.committed_at,
                version.change.metrics,
            )
            for version in self.versions()
        ]
        return create_local_df(self.spark, rows, HISTORY_SCHEMA)

    def paths(self, folders: Sequence[str]) -> list[str]:
        """Return the full paths of the given data folders."""
        return [f"{self.root}/data/{folder}" for folder in folders]

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders. Columns added after a folder was written are read as null."""
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self.paths(folders))

    def read(self, version_no: int | None = None, days: Days = None) -> DataFrame:
        """Read a version (the current one by default), optionally filtered to `days`."""
        version = self.version(version_no)
        df = self.scan(version.folders_of(days), version.schema)
        return df if days is None else df.filter(version.day_of_row().isin(list(days)))

    def read_since(self, start_day: str) -> DataFrame:
        """Read the current version, excluding days before `start_day` and pruning their folders."""
        version = self.version()
        days = [day for day in map(day_of_folder, version.folders) if day >= start_day]
        df = self.scan(version.folders_of(days), version.schema)
        return df.filter(version.day_of_row() >= start_day)

    def write(
        self, base: Version, df: DataFrame, grouped_by_day: bool = False
    ) -> StagedWrite:
        """Stage `df` for a commit on top of `base`.

        Table columns missing from `df` are set to null. Day-partitioned writes are rebalanced into
        evenly sized files, which also splits skewed days. Set `grouped_by_day` to skip the
        rebalance for rows read from the table's own day partitions.
        """
        if grouped_by_day or self._is_large(base, df):
            output_df = df.to(base.schema).withColumn(
                DAY_PARTITION_COLUMN, base.day_of_row()
            )
            output_df = (
                output_df
                if grouped_by_day
                else output_df.hint("rebalance", DAY_PARTITION_COLUMN)
            )
            return self._written(base, self._write_days(output_df, self._new_folder()))
        return self._written(base, [self.write_folder(df.to(base.schema), ANY_DAY)])

    @contextmanager
    def write_except(
        self, base: Version, df: DataFrame, exclude_condition: Column
    ) -> Iterator[tuple[StagedWrite, DataFrame]]:
        """Stage `df` like `write`, excluding rows that match `exclude_condition`.

        Yields the staged write and the excluded rows, both written in a single pass. The excluded
        rows are only readable inside the `with` block.
        """
        by_day = self._is_large(base, df)
        folder = self._new_folder()
        day = F.when(exclude_condition, _LEAVING).otherwise(
            base.day_of_row() if by_day else ANY_DAY
        )
        output_df = df.select(
            *map(quoted, base.schema.names), day.alias(DAY_PARTITION_COLUMN)
        )
        folders = self._write_days(
            output_df.hint("rebalance", DAY_PARTITION_COLUMN) if by_day else output_df,
            folder,
        )
        excluded_folders = [name for name in folders if day_of_folder(name) == _LEAVING]
        try:
            staged = self._written(
                base, [name for name in folders if name not in excluded_folders]
            )
            yield staged, self.scan(excluded_folders, base.schema)
        finally:
            folder.remove(f"{DAY_PARTITION_COLUMN}={_LEAVING}")

    def _new_folder(self) -> files.NewFolder:
        return files.NewFolder(self.spark, f"{self.root}/data")

    def _written(self, base: Version, folders: list[str]) -> StagedWrite:
        row_count = self.count(folders)
        return StagedWrite(folders if row_count else [], base.schema, row_count)

    def _write_days(self, df: DataFrame, folder: files.NewFolder) -> list[str]:
        df.write.partitionBy(DAY_PARTITION_COLUMN).parquet(folder.path)
        days = files.glob_names(self.spark, f"{folder.path}/{DAY_PARTITION_COLUMN}=*")
        return [f"{folder.path.rpartition('/')[2]}/{day}" for day in days]

    def _is_large(self, base: Version, df: DataFrame) -> bool:
        stored_bytes = base.row_count * len(base.schema) * _BYTES_PER_VALUE
        return (
            base.day_column is not None
            and stored_bytes + estimate_input_bytes(df) >= self.split_bytes
        )

    def write_folder(self, df: DataFrame, day: str) -> str:
        """Write rows that all belong to `day` to a new folder, one file per Spark partition."""
        folder = f"{uuid.uuid4().hex}/{DAY_PARTITION_COLUMN}={day}"
        df.write.parquet(*self.paths([folder]))
        return folder

    def count(self, folders: Sequence[str]) -> int:
        """Count the rows in the given folders using only the Parquet footers."""
        return self.scan(folders, StructType()).count() if folders else 0

    def commit(
        self,
        base: Version,
        change: Change,
        written: StagedWrite | None = None,
        removed_folders: Collection[str] = (),
        batch: Batch | None = None,
    ) -> Version:
        """Commit a new version on top of `base`, dropping `removed_folders` and adding `written`.

        Raises `FileExistsError`, and changes nothing, if `base` is no longer the current version.
        """
        written = written or StagedWrite([], base.schema, 0)
        removed_folders = set(removed_folders)
        version = replace(
            base,
            version_no=base.version_no + 1,
            committed_at=max(base.committed_at, datetime.now(UTC)),
            change=change,
            schema=written.schema,
            row_count=base.row_count + change.rows_added - change.rows_removed,
            folders=[folder for folder in base.folders if folder not in removed_folders]
            + written.folders,
            last_batches=base.last_batches
            | ({batch.stream: batch.number} if batch else {}),
        )
        self._journal.write(version.version_no, version.to_record())
        # Refreshing the view lists all files, so streaming queries only do it once, when they stop.
        if batch is None:
            self.expose()
        return version

    def append(self, df: DataFrame, batch: Batch | None = None) -> Version:
        """Append `df` as a new version, skipping the write if `batch` is already committed."""
        base = self.version()
        if base.has_applied(batch):
            return base
        staged = self.write(base, df)
        return self.commit(base, Change("WRITE", staged.row_count), staged, (), batch)

    def expose(self) -> None:
        """Point the catalog view at the current version. Does nothing if the table has no name."""
        if self.name is None:
            return
        version = self.version()
        if version.folders:
            (pattern,) = self.paths([_glob_alternation(version.folders)])
            columns = ", ".join(map(quoted, version.schema.names))
            query = f"SELECT {columns} FROM parquet.{quoted(pattern)}"
        else:
            columns = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
                for f in version.schema
            )
            query = f"SELECT {columns} WHERE false"
        if version.view:
            query = f"WITH stored AS ({query}) {version.view}"
        catalog.replace_view(self.spark, self.name, query, version.comment)
