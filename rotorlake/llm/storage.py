"""Materialise intermediate tables in the shared folder to survive executor loss and free disk early.

Operators also materialise an aggregate before joining it back to its input, because Spark only
splits a skewed partition when both sides of the join come directly from a shuffle.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorlake.session import new_scratch_path, session_settings, get_shared_folder
from rotorlake.sources.catalog import drop_from_catalog, register_bucketed_folder
from rotorlake.sources.files import NewFolder, qualify_path

type Store = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep Arrow batches small: each is buffered twice off-heap when sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def write(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write `rows` to a new Parquet folder, clean up shuffle files and read the data back."""
    spark = rows.sparkSession
    with session_settings(spark, _WRITE_SETTINGS):
        rows.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the shared folder and return the stored copy."""
    return write(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new path in the shared folder and delete it on exit."""
    folder = NewFolder(spark, get_shared_folder(spark))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `store` whose output is deleted on exit."""
    with temporary_folder(spark) as folder:
        yield lambda rows: write(rows, f"{folder}/{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Bucketing:
    """A file layout bucketed by `column`, so that grouping or joining on it needs no shuffle.

    Spark only reads bucketing metadata from the catalog, so a folder is temporarily registered as
    a table while it is written or opened.
    """

    column: str
    partitions: int

    @contextmanager
    def _named(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *partition_columns: str,
    ) -> Iterator[str]:
        table_name = f"rotorlake_{uuid.uuid4().hex}"
        location = qualify_path(spark, path)
        with session_settings(
            spark, {"spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1)}
        ):
            register_bucketed_folder(
                spark,
                table_name,
                location,
                schema,
                self.column,
                self.partitions,
                partition_columns,
            )
            try:
                yield table_name
            finally:
                drop_from_catalog(spark, table_name)

    def write(self, rows: DataFrame, path: str, *partition_columns: str) -> None:
        """Write `rows` to a new bucketed folder and clean up shuffle files.

        Each task writes one file per bucket that it has rows for, so the last shuffle of `rows`
        should partition by `column`.
        """
        spark = rows.sparkSession
        settings = {
            **_WRITE_SETTINGS,
            "spark.sql.shuffle.partitions": str(self.partitions),
        }
        with (
            session_settings(spark, settings),
            self._named(spark, path, rows.schema, *partition_columns) as table_name,
        ):
            rows.select(spark.table(table_name).columns).write.insertInto(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder created by `write`, or one of its partition subfolders."""
        with self._named(spark, path, schema) as table_name:
            return spark.table(table_name)
