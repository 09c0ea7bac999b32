"""Detect consecutive runs (gaps and islands) in a turbine's time series.

Sorting a turbine's whole time series in one task would not scale when one turbine has a third of
the rows. Runs are therefore detected per period, and only those that touch a period boundary are
then merged with their neighbours.

A *segment* is a run within a time range. It has `id`, `flagged`, `first_ts`, `last_ts`, a timestamp
count (`moments`), `second_ts` and `third_ts` if it is long enough, and flags for whether it can
still be extended at either end (`open_start`, `open_end`).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorlake.functions.numeric import is_true, indicator
from rotorlake.functions.times import period_number, shift_timestamp
from rotorlake.operators.skew import sort_bucket

_LEADING_TS_COLUMNS = ("first_ts", "second_ts", "third_ts")


def build_run_segments(
    flags_df: DataFrame, hot: Column, max_gap: timedelta | None = None
) -> DataFrame:
    """Build the segments within each `sort_bucket` from one `flagged` value per `id` and `ts`."""
    singletons_df = flags_df.select(
        "id",
        "flagged",
        F.col("ts").alias("first_ts"),
        *[
            F.lit(None).cast("timestamp").alias(name)
            for name in _LEADING_TS_COLUMNS[1:]
        ],
        F.col("ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("moments"),
        F.lit(True).alias("open_start"),
        F.lit(True).alias("open_end"),
    )
    return merge_adjacent_segments(singletons_df, sort_bucket("first_ts", hot), max_gap)


def merge_adjacent_segments(
    segments_df: DataFrame,
    period: Column | None = None,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Merge adjacent segments with the same flag within each `period`, or across all time.

    Each `period` must consist of whole periods from the previous merge. Segments more than
    `max_gap` apart stay separate. An unflagged segment is dropped once it is closed at both ends,
    because it no longer separates segments that could otherwise be merged.
    """
    is_open = F.col("open_start") | F.col("open_end")
    keyed_df = segments_df.withColumns(
        {
            "_period": F.lit(0) if period is None else period,
            "_closed": F.when(~is_open, F.col("first_ts")),
        }
    )
    # Each closed segment gets its own group, leaving at most two open ones per previous period.
    group_cols = ("id", "_period", "_closed")
    ordered_window = Window.partitionBy(*group_cols).orderBy("first_ts")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)

    def lag(col_name: str) -> Column:
        return F.lag(col_name).over(ordered_window)

    same_flag = lag("flagged") == F.col("flagged")
    continues_run = F.col("open_start") & lag("open_end") & same_flag
    if max_gap is not None:
        continues_run &= F.col("first_ts") <= shift_timestamp(lag("last_ts"), max_gap)
    labelled_df = keyed_df.withColumns(
        {
            "_continues": is_true(continues_run),
            "_moments_before": F.sum("moments").over(running_window) - F.col("moments"),
            "open_start": F.col("open_start") & lag("first_ts").isNull(),
            "open_end": F.col("open_end")
            & F.lead("first_ts").over(ordered_window).isNull(),
        }
    ).withColumn(
        "_run",
        F.max(F.when(~F.col("_continues"), F.col("_moments_before"))).over(
            running_window
        ),
    )

    def get_run_timestamp(index: int) -> Column:
        local_index = index - (F.col("_moments_before") - F.col("_run"))
        return F.coalesce(
            *[
                F.when(local_index == i, F.col(name))
                for i, name in enumerate(_LEADING_TS_COLUMNS)
            ]
        )

    merged_df = labelled_df.groupBy(*group_cols, "_run", "flagged").agg(
        *[
            F.min(get_run_timestamp(i)).alias(name)
            for i, name in enumerate(_LEADING_TS_COLUMNS)
        ],
        F.max("last_ts").alias("last_ts"),
        F.sum("moments").alias("moments"),
        F.bool_or("open_start").alias("open_start"),
        F.bool_or("open_end").alias("open_end"),
    )
    return merged_df.filter(F.col("flagged") | is_open).select(*segments_df.columns)


def find_flagged_runs(
    flags_df: DataFrame, hot: Column, max_gap: timedelta | None = None
) -> DataFrame:
    """Return the maximal runs of consecutive flagged timestamps per id, as segments."""
    return merge_adjacent_segments(
        build_run_segments(flags_df, hot, max_gap), max_gap=max_gap
    ).filter("flagged")


def merge_spans(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each id's spans (`first_ts`, `last_ts`, `readings`) that are at most `max_gap` apart.

    Spans may overlap or contain each other. They should be pre-aggregated, e.g. by `build_spans`,
    so that their number per id is bounded by the time range rather than by the row count.
    """
    ordered_window = Window.partitionBy("id").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_starts",
            indicator(F.col("first_ts") > shift_timestamp(max_previous_end, max_gap)),
        )
        .withColumn("_span", F.sum("_starts").over(ordered_window))
        .groupBy("id", "_span")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
        )
        .drop("_span")
    )


def build_spans(readings_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build one span per id and period of length `max_gap`, so no gap within a span exceeds it."""
    return (
        readings_df.groupBy("id", period_number("ts", max_gap).alias("_period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("readings"),
        )
        .drop("_period")
    )
