"""Append-only Parquet tables written exclusively by Spark's streaming file sink.

The sink's metadata log commits each batch atomically and exactly once for both batch and streaming
readers. Files are never replaced, and readers fail on a missing file instead of skipping it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorlake.sources import catalog, files
from rotorlake.sources.journal import Journal
from rotorlake.sources.tables import file_stream_reader


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table under `root` that supports additive schema evolution."""

    spark: SparkSession
    root: str
    name: str

    @property
    def folder(self) -> str:
        """The directory containing the data files."""
        return f"{self.root}/rows"

    @property
    def _declarations(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_schemas")

    def exists(self) -> bool:
        """Return whether a stream has started writing to the table."""
        return files.exists(self.spark, self.folder)

    def schema(self) -> StructType:
        """Return the stored schema, which is empty until the table is declared."""
        latest = self._declarations.latest()
        return StructType.fromJson(latest["schema"]) if latest else StructType()

    def declare(self, schema: StructType, comment: str | None = None) -> None:
        """Merge new columns into the stored schema. They read as null for existing rows."""
        stored_schema = self.schema()
        existing_names = set(stored_schema.names)
        merged_schema = StructType(
            [
                *stored_schema,
                *(f for f in schema.toNullable() if f.name not in existing_names),
            ]
        )
        if len(merged_schema) > len(stored_schema):
            self._declarations.append(
                {"schema": merged_schema.jsonValue(), "comment": comment}
            )

    def expose(self) -> None:
        """Register the table in the catalog with its stored schema."""
        comment = self._declarations.latest()["comment"]
        catalog.set_table_location(
            self.spark, self.name, self.folder, self.schema(), comment
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.schema(self.schema()).parquet(self.folder)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, starting from the beginning."""
        # Unlike a batch read, a file stream would silently skip missing files.
        committed_files = {path.rpartition("/")[2] for path in self.read().inputFiles()}
        if missing := committed_files - set(
            files.glob_names(self.spark, f"{self.folder}/*.parquet")
        ):
            raise FileNotFoundError(f"{self.folder} lacks {len(missing)} of its files")
        return (
            file_stream_reader(self.spark, files_per_batch)
            .schema(self.schema())
            .parquet(self.folder)
        )
