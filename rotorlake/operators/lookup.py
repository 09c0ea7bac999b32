"""Join a large, skewed fact table to a lookup table that grows with the fleet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.operators.skew import is_hot
from rotorlake.session import truncate_lineage
from rotorlake.sizing import fits_broadcast

# A hot key gets one salt value per shuffle partition, with this minimum.
HOT_KEY_SALTS = 256


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join on `join_keys` and `condition`, without duplicate key columns.

    `lookup_df` is broadcast if it is within the session's broadcast threshold. Otherwise, both
    sides are shuffled and hot keys are salted to spread them across tasks. Streams are joined
    per micro-batch so that their hot keys can be detected.
    """
    if how in ("inner", "left"):
        output_cols = [
            *fact_df.columns,
            *[name for name in lookup_df.columns if name not in join_keys],
        ]
    elif how in ("left_semi", "left_anti"):
        output_cols = fact_df.columns
    else:
        raise ValueError(f"a {how!r} join would show the copies of a salted lookup row")
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        num_salts = _salts_per_key(fact_df, join_keys)
        # The partition ID spreads exact duplicates, unlike a row hash, and is stable on retry.
        fact_df = fact_df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys = [*join_keys, "_salt"]
    lookup_df = lookup_df.withColumnsRenamed(
        {key: f"_lookup_{key}" for key in join_keys}
    )
    join_conditions = [F.col(key) == F.col(f"_lookup_{key}") for key in join_keys]
    if condition is not None:
        join_conditions.append(condition)
    return fact_df.join(lookup_df, join_conditions, how).select(*output_cols)


def _salts_per_key(fact_df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the salt count: enough to spread a hot key over all tasks, and 1 for other keys."""
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.when(
        is_hot(fact_df, join_keys), max(HOT_KEY_SALTS, num_partitions)
    ).otherwise(1)


def with_size_stats(lookup_df: DataFrame) -> DataFrame:
    """Give an aggregate accurate size statistics so `join_lookup` can pick the right strategy.

    Spark estimates an aggregate to be about as large as its input. If that rules out a
    broadcast, the aggregate is written to the shared folder and read back.
    """
    return lookup_df if fits_broadcast(lookup_df) else truncate_lineage(lookup_df)
