"""Streaming sinks that process all available data with exactly-once writes across restarts."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorlake.operators import revisions
from rotorlake.session import session_settings
from rotorlake.sources.appended import AppendOnlyTable
from rotorlake.sources.tables import create_empty_df
from rotorlake.sources.versioned import Batch, VersionedTable
from rotorlake.workspace import Workspace

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

type Transform = Callable[[DataFrame], DataFrame]


def _create_stream_writer(
    workspace: Workspace, name: str, stream: DataFrame
) -> DataStreamWriter:
    checkpoint = workspace.progress_folder(name)
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stop_streams(spark: SparkSession) -> None:
    """Stop the session's active streaming queries. Each resumes from its checkpoint on restart."""
    for query in spark.streams.active:
        query.stop()


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema, for inferring output schemas."""
    return create_empty_df(stream.sparkSession, stream.schema)


def append_to_table(
    workspace: Workspace, name: str, stream: DataFrame, comment: str | None = None
) -> AppendOnlyTable:
    """Append a stream to a plain Parquet table with Spark's file sink."""
    table = workspace.appended(name)
    table.declare(stream.schema, comment)
    try:
        _await_and_stop(
            _create_stream_writer(workspace, name, stream).start(
                table.folder, format="parquet"
            )
        )
    finally:
        table.expose()
    return table


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
    tables: Iterable[VersionedTable],
    output_mode: str = "append",
) -> None:
    """Pass each new micro-batch to `process_batch`, which commits it to `tables` with its batch ID.

    On restart, Spark replays the last unfinished batch with the same ID. Writes are idempotent
    because each table skips batches it has already committed.
    """
    spark = workspace.spark
    writer = _create_stream_writer(workspace, name, stream).outputMode(output_mode)
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, Batch(name, batch_id))
    )
    # The state partition count is fixed on the first run, so default to the cluster's parallelism.
    num_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism)
    )
    is_stateful = output_mode != "append"
    with session_settings(
        spark, {_SHUFFLE_PARTITIONS: num_partitions} if is_stateful else {}
    ):
        query = writer.start()
    try:
        _await_and_stop(query)
    finally:
        for table in tables:
            table.expose()


def append_to_versioned(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    table: VersionedTable,
    transform: Transform = lambda df: df,
) -> int:
    """Transform and append each batch to a versioned table, and return the number of rows added."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.version().has_applied(batch):
            table.append(transform(batch_df), batch)

    count_before = table.version().row_count
    for_each_batch(workspace, name, stream, append_batch, [table])
    return table.version().row_count - count_before


def maintain_live_table(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
) -> None:
    """Run `for_each_batch` for the small table `name`, republishing it to SQL after every batch."""
    table = workspace.versioned(name)

    def process_and_publish(batch_df: DataFrame, batch: Batch) -> None:
        process_batch(batch_df, batch)
        table.expose()

    table.expose()
    for_each_batch(workspace, name, stream, process_and_publish, (), output_mode)


def upsert_updates(
    workspace: Workspace, name: str, aggregate: DataFrame, keys: Sequence[str]
) -> VersionedTable:
    """Materialise a streaming aggregate in table `name`, upserting the keys each batch changed.

    Without a watermark Spark keeps every key in its state store, so this is for aggregates with
    a row per day or per turbine. Higher-cardinality aggregates keep state in their table instead.
    """
    table = workspace.versioned(name).create(aggregate.schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.version().has_applied(batch):
            # Force evaluation: the state store only commits a batch whose rows were computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            # The upsert caches the batch, which Spark cannot do while the batch has a sort order.
            revisions.upsert(table, batch_df.repartition(*keys), keys, batch)

    maintain_live_table(workspace, name, aggregate, upsert_batch, output_mode="update")
    return table


def refresh_derived_table(
    target: VersionedTable, source: VersionedTable, transform: Transform, batch: Batch
) -> None:
    """Recompute `target` for the day partitions that `batch` has just changed in `source`."""
    changed_days = source.change_made_by(batch).days
    revisions.overwrite(
        target, transform(source.read(days=changed_days)), changed_days, batch
    )
