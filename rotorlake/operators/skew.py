"""Detect hot keys that need special handling to avoid data skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.functions.times import HOUR, MINUTE, period_number
from rotorlake.sizing import fits_broadcast

# A key is hot if it has at least this fraction of the rows, so there are at most 200 hot keys.
HOT_KEY_FRACTION = 0.005

_SAMPLE_FRACTION = 0.01


def is_hot(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches the hot keys of `df`, possibly with false positives.

    Hot keys are detected from a sample, which affects partitioning but never results. Detection
    is skipped for tables that are small enough to broadcast.
    """
    if fits_broadcast(df):
        return F.lit(False)
    key_hash = F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in keys]
    )
    sample_df = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    (hot_hashes,) = sample_df.freqItems(["key"], HOT_KEY_FRACTION).first()
    return key_hash.isin(hot_hashes)


def sort_bucket(
    ts: Column | str, hot: Column, default_duration: timedelta = HOUR
) -> Column:
    """Return the index of the time bucket within which one task sorts an id's rows.

    A `hot` id uses one-minute buckets, each with at most 60 million distinct timestamps.
    """
    return F.when(hot, period_number(ts, MINUTE)).otherwise(
        period_number(ts, default_duration)
    )
