"""Size checks for choosing between plans. They use plan statistics and trigger no Spark jobs."""

from pyspark.sql import DataFrame

from rotorlake.functions.names import quoted

MEBIBYTE = 1 << 20

# The minimum input size per task, and the size at which a scan already has multiple tasks.
_TASK_BYTES = MEBIBYTE // 4
_SMALL_INPUT_BYTES = 256 * MEBIBYTE


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to `df`. Unknown sizes are treated as very large."""
    leaves = _get_optimized_plan(df).collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(_get_optimized_plan(df).stats().sizeInBytes())) <= threshold


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Parquet row groups are not splittable, so a small input is often read by a single task. Larger
    inputs are returned unchanged, without a shuffle. For a streaming DataFrame, pass a batch read
    of its source table as `sized_like`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df if sized_like is None else sized_like)
    num_partitions = min(parallelism, input_bytes // _TASK_BYTES)
    if num_partitions < 2 or input_bytes >= _SMALL_INPUT_BYTES:
        return df
    return df.repartition(num_partitions, *map(quoted, df.columns))
