"""As-of joins that attach to each event the latest value at or before its timestamp."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rotorlake.operators.lookup import join_lookup, with_size_stats
from rotorlake.operators.skew import is_hot, sort_bucket
from rotorlake.session import truncate_lineage

# Above this row count, an (id, period) partition is too large for one task to sort.
HOT_KEY_ROWS = 1_000_000

# Up to this many values per id, a range join that checks them all per event is cheaper than a sort.
RARE_CHANGES = 64


def join_dense_series(
    events: DataFrame,
    series: DataFrame,
    value: str,
    value_ts: str,
    crowded_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each event to the latest `value` for its `id` at or before `ts`, with no lookback limit.

    Intended for a series as dense as the events. The value's timestamp is added as `value_ts`, and
    timestamp ties go to the greatest value. Events are never duplicated or dropped.

    Both sides are unioned, sorted and forward-filled within each (id, period) partition. Each
    period's opening value comes from a much smaller summary with one row per period. If a period
    is still skewed (more than `crowded_rows` rows), for example by a stuck clock or duplicate
    readings, only its distinct timestamps are sorted and the events are joined back to them.
    """
    has_keys = F.isnotnull("id") & F.isnotnull("ts")
    period = sort_bucket("ts", is_hot(events, ["id"]) | is_hot(series, ["id"]))
    bucketed_events = events.filter(has_keys).withColumn("_period", period)
    values = series.filter(has_keys & F.isnotnull(value)).select(
        "id", "ts", value, period.alias("_period")
    )
    observation = F.when(F.isnotnull(value), F.struct("ts", value))

    def last_non_null(
        column: Column | str, window: WindowSpec, frame_end: int
    ) -> Column:
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    period_key = ["id", "_period"]
    event_counts = bucketed_events.groupBy(*period_key).agg(
        F.count("*").alias("_events")
    )
    closing_values = values.groupBy(*period_key).agg(
        F.count("*").alias("_values"), F.max(observation).alias("_closing")
    )
    periods = truncate_lineage(event_counts.join(closing_values, period_key, "full"))
    prev_closing = last_non_null(
        "_closing", Window.partitionBy("id").orderBy("_period"), -1
    )
    opening_values = (
        periods.withColumn("_opening", prev_closing)
        .filter(F.isnotnull("_events") & F.isnotnull("_opening"))
        .select("id", "_opening.*", "_period")
    )
    events_skewed, values_skewed = periods.agg(
        F.max("_events") > crowded_rows, F.max("_values") > crowded_rows
    ).first()
    if values_skewed:
        values = values.groupBy(*period_key, "ts").agg(F.max(value).alias(value))

    def forward_fill(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*period_key).orderBy("ts", F.asc_nulls_last(value))
        return (
            df.unionByName(values.unionByName(opening_values), allowMissingColumns=True)
            .withColumn("_last", last_non_null(observation, window, Window.currentRow))
            .filter(F.isnull(value))
            .select(*df.columns, F.col("_last.ts").alias(value_ts), f"_last.{value}")
        )

    if events_skewed:
        ts_key = [*period_key, "ts"]
        hot_periods = periods.filter(F.col("_events") > crowded_rows).select(
            *period_key, "_events"
        )
        flagged = join_lookup(bucketed_events, with_size_stats(hot_periods), period_key)
        hot_events = flagged.filter(F.isnotnull("_events")).drop("_events")
        filled = forward_fill(
            flagged.filter(F.isnull("_events")).drop("_events")
        ).unionByName(
            join_lookup(
                hot_events,
                with_size_stats(forward_fill(hot_events.select(*ts_key).distinct())),
                ts_key,
            )
        )
    else:
        filled = forward_fill(bucketed_events)
    return filled.drop("_period").unionByName(
        events.filter(~has_keys), allowMissingColumns=True
    )


def join_rare_changes(
    events: DataFrame,
    series: DataFrame,
    value: str,
    value_ts: str,
    rare: int = RARE_CHANGES,
) -> DataFrame:
    """Return the same result as `join_dense_series`, optimized for slowly changing values.

    Each change becomes a validity interval that ends at the next change, so the events need no
    sort, and no shuffle as long as the changes can be broadcast. Change counts are checked first:
    if any id has more than `rare` changes, this falls back to `join_dense_series`.
    """
    changes = (
        series.filter(F.isnotnull("id") & F.isnotnull("ts") & F.isnotnull(value))
        .groupBy("id", F.col("ts").alias(value_ts))
        .agg(F.max(value).alias(value))
    )
    if not changes.groupBy("id").count().filter(F.col("count") > rare).isEmpty():
        return join_dense_series(events, series, value, value_ts)
    valid_to = F.lead(value_ts).over(Window.partitionBy("id").orderBy(value_ts))
    ts = F.col("ts")
    in_interval = (F.col(value_ts) <= ts) & (
        F.isnull("_until") | (ts < F.col("_until"))
    )
    intervals = changes.withColumn("_until", valid_to)
    return join_lookup(events, intervals, ["id"], condition=in_interval).drop("_until")
