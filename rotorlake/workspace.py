"""A database and the root directory that stores its tables and streaming checkpoints.

<root>/tables/<name>/                     tables overwritten by batch jobs
<root>/outputs/<name>/                    non-table outputs overwritten by batch jobs
<root>/exports/<name>/                    files for external consumers, at a stable path
<root>/editions/                          previous versions of the exports
<root>/layers/<n>/tables/<name>/          streaming tables written since the n-th reset
<root>/layers/<n>/progress/<name>/        those streams' checkpoints and stored schemas
<root>/models/                            the run log, the registry and saved models
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import filterfalse
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rotorlake.functions.names import quoted
from rotorlake.session import new_scratch_path
from rotorlake.sources import catalog, files
from rotorlake.sources.appended import AppendOnlyTable
from rotorlake.sources.journal import Journal, OutputFolder
from rotorlake.sources.versioned import SPLIT_BYTES, VersionedTable


@dataclass(frozen=True)
class Workspace:
    """The storage location for job outputs. Create one with `open` or `scratch`."""

    spark: SparkSession
    database: str
    root: str
    split_bytes: int = SPLIT_BYTES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        root: str,
        split_bytes: int = SPLIT_BYTES,
    ) -> Self:
        """Open the workspace at `root`, creating its database there if it does not exist."""
        root = files.qualify_path(spark, root)
        catalog.create_database(spark, quoted(database), f"{root}/database")
        return cls(spark, database, root, split_bytes)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared directory for a one-off run."""
        root = new_scratch_path(spark)
        return cls.open(spark, f"rotorlake_{root.rpartition('/')[2]}", root)

    @property
    def models_folder(self) -> str:
        """The directory for model artifacts. It is not affected by `reset_layers`."""
        return f"{self.root}/models"

    def name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.name(table))

    def output(self, name: str) -> OutputFolder:
        """Return an output folder for files that are not registered as a table."""
        return OutputFolder(self.spark, f"{self.root}/outputs/{name}")

    def export(self, name: str, write: Callable[[str], object]) -> str:
        """Call `write` on a staging directory, then move it to a stable export path.

        This is for consumers that do not use the catalog. The previous export is archived.
        """
        path = f"{self.root}/exports/{name}"
        version_dir = f"{self.root}/editions/{uuid.uuid4().hex}"
        write(f"{version_dir}/_draft")
        if files.exists(self.spark, path):
            files.move(self.spark, path, f"{version_dir}/{name}")
        files.move(self.spark, f"{version_dir}/_draft", path)
        return path

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data, register its location in the catalog and read it back."""
        path = self._table_folder(table).overwrite(df.write.parquet)
        catalog.set_table_location(self.spark, self.name(table), path, df.schema)
        return self.read(table)

    def drop(self, table: str) -> None:
        """Drop a table from the catalog and clear the output written by `overwrite`."""
        catalog.drop_from_catalog(self.spark, self.name(table))
        self._table_folder(table).clear()

    def layer_folder(self, table: str) -> str:
        """Return the directory of a streaming table."""
        return f"{self._layers()}/tables/{table}"

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint directory of an incremental job."""
        return f"{self._layers()}/progress/{name}"

    def appended(self, table: str) -> AppendOnlyTable:
        """Return an append-only layer table that one stream writes and others can read."""
        return AppendOnlyTable(self.spark, self.layer_folder(table), self.name(table))

    def versioned(self, table: str) -> VersionedTable:
        """Return a versioned layer table that can be queried by name in SQL."""
        folder = self.layer_folder(table)
        return VersionedTable(self.spark, folder, self.name(table), self.split_bytes)

    def state(self, name: str) -> VersionedTable:
        """Return a versioned table for streaming state. It is not registered in the catalog."""
        return VersionedTable(
            self.spark, self.progress_folder(name), None, self.split_bytes
        )

    def reset_layers(self) -> None:
        """Reset all streaming tables and checkpoints in a single step.

        Both switch to a new, empty directory, so they cannot get out of sync and make a stream
        skip or reprocess files. The old directory is left to the storage retention policy.
        """
        for table in files.glob_names(self.spark, self.layer_folder("*")):
            catalog.drop_from_catalog(self.spark, self.name(table))
        self._resets.append({"reset_at": datetime.now(UTC).isoformat()})

    def attach(self) -> None:
        """Register the tables found under the root, for sessions without a persistent catalog."""
        for table in files.glob_names(self.spark, f"{self.root}/tables/*"):
            if path := self._table_folder(table).current():
                catalog.register_folder(self.spark, self.name(table), path)
        layer_tables = files.glob_names(self.spark, self.layer_folder("*"))
        for table in filterfalse(self.has, layer_tables):
            for handle in (self.appended(table), self.versioned(table)):
                if handle.exists():
                    handle.expose()

    @property
    def _resets(self) -> Journal:
        return Journal(self.spark, f"{self.root}/layers/_resets")

    def _layers(self) -> str:
        return f"{self.root}/layers/{self._resets.count()}"

    def _table_folder(self, table: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.root}/tables/{table}")
