"""Global cumulative sums and row indexes without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorlake.session import truncate_lineage


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of the integer `value` over all preceding rows in `order_by` order.

    Rows are range-partitioned about evenly. Each partition's running sum is offset by the total of
    the preceding partitions, so only one number per partition is collected. Range boundaries are
    sampled, so the partitions are materialised to keep both passes consistent. `order_by` must
    have no ties.
    """
    partitioned_df = truncate_lineage(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)), F.col("_range"))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(value).over(running_window) - value
    ).drop("_range")


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, the zero-based row index in `order_by` order."""
    return with_exclusive_cumsum(df, order_by, F.lit(1), output_col)
