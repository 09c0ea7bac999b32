"""Exact medians of groups that are too large for a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorlake.operators.lookup import join_lookup, with_size_stats

# Each bucket is about 1% wide. Single-precision floats span about 35,000 buckets of at most
# 200,000 distinct values each, which bounds both windows regardless of the row count.
_BUCKETS_PER_DOUBLING = 64
_MIN_EXPONENT = -1_100


def _bucket_index(value_col: str) -> Column:
    """Return a log-scale bucket index that is non-decreasing in the value."""
    abs_index = F.floor(
        (F.log2(F.abs(value_col)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.coalesce(
        F.when(F.col(value_col) < 0, -abs_index).otherwise(abs_index), F.lit(0)
    )


def _find_median_cells(
    counts_df: DataFrame, group_cols: list[str], order_col: str, first_rank: Column
) -> DataFrame:
    """Return the histogram rows containing a median rank; a group's ranks start at `first_rank`."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = counts_df.withColumn(
        "_first", first_rank + F.sum("count").over(running_window) - F.col("count")
    )
    start_rank = F.col("_first")
    median_rank = F.col("_middle")
    return ranked_df.filter(
        (start_rank <= F.ceil(median_rank))
        & (F.floor(median_rank) < start_rank + F.col("count"))
    )


def medians(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the median of the finite floats in `value_col` per non-null key, as `output_col`.

    Input rows are not shuffled. The first scan counts rows per narrow value bucket to locate the
    median bucket, and computes any additional `sums`. The second scan counts the occurrences of
    each value within that bucket.
    """
    sums, key_window = sums or {}, Window.partitionBy(key_col)
    bucketed_df = df.withColumn("_band", _bucket_index(value_col))
    histogram_df = (
        bucketed_df.groupBy(key_col, "_band")
        .agg(
            F.count("*").alias("count"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
        .withColumn("_middle", (F.sum("count").over(key_window) - 1) / 2)
        .withColumns({name: F.sum(name).over(key_window) for name in sums})
    )
    median_buckets_df = _find_median_cells(
        histogram_df, [key_col], "_band", F.lit(0)
    ).drop("count")
    value_counts_df = (
        join_lookup(
            bucketed_df, with_size_stats(median_buckets_df), [key_col, "_band"], "inner"
        )
        .groupBy(key_col, "_band", "_first", "_middle", *sums, value_col)
        .count()
    )
    median_values_df = _find_median_cells(
        value_counts_df, [key_col, "_band"], value_col, F.col("_first")
    )
    return median_values_df.groupBy(key_col, *sums).agg(
        F.avg(value_col).alias(output_col)
    )
