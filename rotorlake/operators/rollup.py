"""Aggregates whose partial results can be merged across batches or over a sliding window."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorlake.functions.times import (
    MINUTE,
    period_number,
    period_start,
    shift_timestamp,
)
from rotorlake.operators.skew import sort_bucket

# An aggregate function (`F.sum`, `F.min` or `F.max`) and its input expression.
type Part = tuple[Callable[[Column | str], Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_PAIRWISE_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}

# Time bucket length, in windows. Only rows in a bucket's last window affect the next bucket.
_WINDOWS_PER_BUCKET = 8


def _time_bucket(time_col: Column | str, duration: timedelta) -> Column:
    return period_number(time_col, duration * _WINDOWS_PER_BUCKET)


def _assign_time_buckets(
    df: DataFrame, time_col: str, duration: timedelta
) -> DataFrame:
    """Assign each row its time bucket (`_stretch`), copying it to the next if it expires there."""
    buckets = F.sequence(
        _time_bucket(time_col, duration),
        _time_bucket(shift_timestamp(time_col, duration), duration),
    )
    return df.withColumn("_stretch", F.explode_outer(buckets))


@dataclass(frozen=True)
class Rollup:
    """Sums, minima and maxima per key (`parts`), and the metrics derived from them."""

    keys: Sequence[str]
    parts: Mapping[str, Part]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one summary row per key."""
        agg_exprs = [
            agg_fn(value).alias(name) for name, (agg_fn, value) in self.parts.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).withColumns(dict(self.derived))

    def combine(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two summaries and recompute the derived metrics."""
        agg_exprs = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in self.parts.items()
        ]
        partials_df = left.unionByName(right)
        return (
            partials_df.groupBy(*self.keys)
            .agg(*agg_exprs)
            .withColumns(dict(self.derived))
        )

    def trailing(self, df: DataFrame, duration: timedelta, hot: Column) -> DataFrame:
        """Aggregate the window `(time - duration, time]` per key, where time is the last key.

        With time split into periods of `duration`, every window is a prefix of one period plus a
        suffix of the previous one. Each event is therefore copied into the period in which it
        expires, and two running aggregates per period give the prefix and suffix. A `hot` series
        uses one-minute periods instead, each with one extra summary of the intervening minutes.

        The cost is linear regardless of the rows per window, and nothing is subtracted, so an
        outlier cannot degrade the precision of later windows.
        """
        if duration < MINUTE or duration % MINUTE:
            raise ValueError(f"a window lasts whole minutes, not {duration}")
        hot = F.coalesce(hot, F.lit(False))
        non_hot_df = df.filter(~hot).withColumn("_is_moment", F.lit(True))
        # A series may be hot because of duplicate timestamps, so pre-aggregate them map-side.
        hot_df = self.summarise(df.filter(hot))
        merge_rollup = replace(
            self,
            parts={
                name: (agg_fn, F.col(name)) for name, (agg_fn, _) in self.parts.items()
            },
        )
        partials_df = hot_df.withColumn("_is_moment", F.lit(True))
        if duration > MINUTE:
            intervening_df = merge_rollup._minutes_between(hot_df, duration)
            partials_df = partials_df.unionByName(
                intervening_df.withColumn("_is_moment", F.lit(False))
            )
        return (
            self._windows(non_hot_df, duration, hot=False)
            .unionByName(merge_rollup._windows(partials_df, duration, hot=True))
            .withColumns(dict(self.derived))
        )

    def _windows(self, df: DataFrame, duration: timedelta, hot: bool) -> DataFrame:
        """Aggregate each event's window. Non-`_is_moment` rows only contribute to their period.

        Rows are copied only after the shuffle. To allow that, `_lane` co-locates the periods of a
        time bucket that are whole windows apart, which is all of them unless the series is `hot`.
        """
        *series_keys, time_col = self.keys
        is_expiring = F.col("_expiring")
        is_event = F.col("_is_moment")
        period_id = sort_bucket(time_col, F.lit(hot), duration)
        num_shards = duration // MINUTE if hot else 1

        def get_shard_id(bucket: Column) -> Column:
            return bucket * num_shards + F.pmod(period_id, num_shards)

        # Without an explicit count, AQE would coalesce partitions by size before rows are copied.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        exploded_df = (
            _assign_time_buckets(df, time_col, duration)
            .withColumn("_lane", get_shard_id(F.col("_stretch")))
            .repartition(num_partitions, *series_keys, "_lane")
            .withColumns({name: value for name, (_, value) in self.parts.items()})
            .withColumn("_expiring", F.explode(F.lit([False, True])))
            .filter(is_event | ~is_expiring)
            .withColumn(
                time_col,
                F.when(is_expiring, shift_timestamp(time_col, duration)).otherwise(
                    F.col(time_col)
                ),
            )
            .filter(
                F.col("_lane").eqNullSafe(
                    get_shard_id(_time_bucket(time_col, duration))
                )
            )
            .withColumn("_period", period_id)
        )
        period_window = Window.partitionBy(*series_keys, "_lane", "_period")
        # In both orderings, an event sorts before a copy that expires at the same timestamp.
        prefix_window = period_window.orderBy(F.asc(time_col), "_expiring")
        suffix_window = period_window.orderBy(
            F.desc(time_col), "_expiring", "_is_moment"
        )
        running_aggs, merged_aggs = {}, []
        for name, (agg_fn, _) in self.parts.items():
            prefix_col = f"_recent_{name}"
            suffix_col = f"_older_{name}"
            running_aggs[prefix_col] = agg_fn(F.when(~is_expiring, F.col(name))).over(
                prefix_window
            )
            running_aggs[suffix_col] = agg_fn(F.when(is_expiring, F.col(name))).over(
                suffix_window
            )
            merged_aggs.append(
                _PAIRWISE_COMBINERS[agg_fn](F.col(prefix_col), F.col(suffix_col)).alias(
                    name
                )
            )
        # Events with the same timestamp tie in both orderings and get equal results, so keep one.
        is_first = F.row_number().over(suffix_window) == F.rank().over(suffix_window)
        return (
            exploded_df.withColumns({**running_aggs, "_is_first": is_first})
            .filter(is_event & ~is_expiring & F.col("_is_first"))
            .select(*self.keys, *merged_aggs)
        )

    def _minutes_between(self, df: DataFrame, duration: timedelta) -> DataFrame:
        """For each non-empty minute, aggregate the full minutes shared by all of its windows."""
        *series_keys, time_col = self.keys
        per_minute_df = self.summarise(
            df.withColumn(time_col, period_start(time_col, MINUTE))
        )
        bucket_window = Window.partitionBy(*series_keys, "_stretch").orderBy("_minute")
        preceding_window = bucket_window.rangeBetween(1 - duration // MINUTE, -1)
        agg_exprs = {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in self.parts.items()
        }
        return (
            _assign_time_buckets(per_minute_df, time_col, duration)
            .withColumn("_minute", period_number(time_col, MINUTE))
            .withColumns(agg_exprs)
            .filter(F.col("_stretch") == _time_bucket(time_col, duration))
            .drop("_stretch", "_minute")
        )
