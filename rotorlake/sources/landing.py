"""Landing zone I/O for raw JSON lines and Parquet status files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.schemas import SOURCE_TABLES
from rotorlake.sizing import repartition_if_small
from rotorlake.sources.tables import file_stream_reader, read_table, stream_table

FILES_PER_BATCH = 2

# By default, Spark truncates timestamps to milliseconds and writes them in the session time zone.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def _as_landing_lines(text_df: DataFrame) -> DataFrame:
    # Large text files are split across tasks, so line numbers are unavailable.
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON files as unparsed lines with the landing table schema."""
    return _as_landing_lines(spark.read.text(path))


def stream_json_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream new JSON files incrementally, with the same schema as `read_json_lines`."""
    return _as_landing_lines(file_stream_reader(spark, files_per_batch).text(path))


def stream_sensor_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `sensor_landing` table, repartitioned for parallel parsing if it is small."""
    lines = stream_table(spark, data_dir, "sensor_landing", files_per_batch)
    return repartition_if_small(
        lines, sized_like=read_table(spark, data_dir, "sensor_landing")
    )


def stream_status_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the Parquet status files under `path` with a fixed schema.

    Files that contain only `id` and `status` get `file_name` and `landed_at` from file metadata.
    """
    reader = file_stream_reader(spark).schema(SOURCE_TABLES["turbine_status"])
    return reader.parquet(path, recursiveFileLookup=True).select(
        "id",
        "status",
        F.coalesce("file_name", "_metadata.file_name").alias("file_name"),
        F.coalesce("landed_at", "_metadata.file_modification_time").alias("landed_at"),
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` as JSON lines without loss of precision, omitting null fields."""
    df.write.options(**_JSON_OPTIONS).json(path)
