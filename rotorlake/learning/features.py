"""Feature preparation for labelled readings: filtering, reproducible splits, labels and scaling."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, varies
from rotorlake.operators.ordering import with_row_index
from rotorlake.schemas import CHANNELS, DAMAGED, HEALTHY
from rotorlake.session import cached, get_shared_folder
from rotorlake.sources.journal import Journal
from rotorlake.sources.tables import read_table
from rotorlake.workspace import Workspace

SEED = 5
TEST_FRACTION = 0.1
SAMPLE_ROWS = 1000

# Maximum number of training rows for a tree model. Deep trees grow with the training set, so this
# also limits model size. Evaluation and scoring always use all rows.
MAX_FIT_ROWS = 100_000

# Fitting runs hundreds of short jobs over the same rows, so size tasks to amortise their overhead.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_SMALL_TASKS = 64

_CACHED_ROWS_PER_CORE = 4_000_000


def is_usable() -> Column:
    """Return a predicate for rows with a valid status and finite channel values."""
    return F.col("status").isin(HEALTHY, DAMAGED) & all_finite(CHANNELS)


def usable_rows(labelled_df: DataFrame) -> DataFrame:
    """Filter to usable rows and select `row_id`, `status` and the channel columns."""
    return labelled_df.filter(is_usable()).select("row_id", "status", *CHANNELS)


def read_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable rows from the training table."""
    return usable_rows(read_table(spark, data_dir, "labelled_readings"))


def hash_uniform(
    salt: str, keys: Sequence[str] = ("row_id",), seed: int = SEED
) -> Column:
    """Hash the salt, seed and key columns to a uniform value in [0, 1).

    Unlike `rand` and `randomSplit`, the result is unaffected by partitioning and task retries.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), *keys), 11) / 2.0**53
    )


def is_held_out(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate for rows in the test split."""
    return hash_uniform("test", seed=seed) < test_fraction


def build_assembler(
    input_cols: Sequence[str] = CHANNELS, output_col: str = "features"
) -> VectorAssembler:
    """Build a `VectorAssembler` that converts nulls to NaN, so no rows are dropped."""
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col, handleInvalid="keep"
    )


def with_damage_label(rows: DataFrame) -> DataFrame:
    """Add a `label` column: 1.0 for damaged and 0.0 for healthy."""
    return rows.withColumn("label", (F.col("status") == DAMAGED).cast("double"))


@contextmanager
def laid_out_for_fitting(
    rows: DataFrame, keys: Sequence[str] = ("row_id",), max_rows: int | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield a cached, hash-based sample of at most `max_rows` rows and the total input row count.

    Spark ML samples by position. To make a seeded fit reproducible on any cluster, partitioning
    and sort order depend only on `keys`, or on all columns if `keys` is empty.
    """
    # Spark ML truncates its own lineage once a checkpoint directory is set.
    get_shared_folder(rows.sparkSession)
    key_cols = keys or rows.columns
    total_rows = rows.count()
    sample_size = total_rows if max_rows is None else min(total_rows, max_rows)
    if sample_size < total_rows:
        # The filter is only an optimisation: it avoids sorting rows well beyond the limit.
        sample_key = hash_uniform("fit", key_cols)
        rows = (
            rows.filter(sample_key < 2 * sample_size / total_rows)
            .orderBy(sample_key, *key_cols)
            .limit(sample_size)
        )
    preferred_partitions = min(sample_size // _MIN_ROWS_PER_TASK, _MAX_SMALL_TASKS)
    num_partitions = max(
        1, preferred_partitions, math.ceil(sample_size / _MAX_ROWS_PER_TASK)
    )
    with cached(
        rows.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    ) as cached_df:
        yield cached_df, total_rows


def max_parallel_fits(spark: SparkSession, rows_per_fit: int) -> int:
    """Return the maximum number of concurrent fits, given that each caches its own training data."""
    return max(
        1, _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // rows_per_fit
    )


def deviation(col_name: str) -> Column:
    """Return a sample standard deviation aggregate, exactly 0 for a constant column or one row."""
    return F.when(varies(col_name), F.stddev(col_name)).otherwise(0.0)


def _scaler_store(workspace: Workspace) -> Journal:
    return Journal(workspace.spark, f"{workspace.models_folder}/channel_deviations")


def fit_scaler(workspace: Workspace, rows: DataFrame) -> None:
    """Compute and store each channel's standard deviation for use by `apply_scaler`."""
    stddevs = rows.agg(*[deviation(name).alias(name) for name in CHANNELS]).first()
    _scaler_store(workspace).append(stddevs.asDict())


def apply_scaler(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Divide each channel by its stored stddev, without centring. Constant channels become 0."""
    stddevs = _scaler_store(workspace).latest()
    if stddevs is None:
        raise LookupError("no deviations are stored; call fit_scale first")
    return rows.withColumns(
        {
            name: F.col(name) / stddev if stddev else F.lit(0.0)
            for name, stddev in stddevs.items()
        }
    )


def training_sample(
    spark: SparkSession, data_dir: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first training rows by `row_id`, for quick, reproducible experiments."""
    return (
        read_table(spark, data_dir, "labelled_readings").orderBy("row_id").limit(rows)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled row with an `is_test` flag marking a reproducible 10% test split."""
    labelled_df = read_table(spark, data_dir, "labelled_readings")
    return labelled_df.select("row_id", "status", is_held_out().alias("is_test"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index raw status values from 0.0 by descending frequency, breaking ties by code point."""
    counts_df = (
        read_table(spark, data_dir, "labelled_readings")
        .filter(F.isnotnull("status"))
        .groupBy("status")
        .agg(F.count("*").alias("row_count"))
    )
    indexed_df = with_row_index(counts_df, [F.desc("row_count"), "status"], "label")
    return indexed_df.withColumn("label", F.col("label").cast("double"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the channels to unit standard deviation, keeping rows where all eight are finite.

    The standard deviations are stored so that new data can be scaled consistently.
    """
    workspace = Workspace.scratch(spark)
    labelled_df = read_table(spark, data_dir, "labelled_readings")
    features_df = labelled_df.filter(all_finite(CHANNELS)).select("row_id", *CHANNELS)
    fit_scaler(workspace, features_df)
    return apply_scaler(workspace, features_df)


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

TRAINING_SAMPLE_SQL = "SELECT * FROM labelled_readings ORDER BY row_id LIMIT 1000"

LABEL_INDEX_SQL = """
SELECT status, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, status) - 1)::DOUBLE AS label
FROM labelled_readings WHERE status IS NOT NULL GROUP BY status
"""

_SCALED_CHANNELS_SQL = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0) AS {name}"
    for name in CHANNELS
)

SCALED_FEATURES_SQL = f"""
SELECT row_id, {_SCALED_CHANNELS_SQL} FROM labelled_readings
WHERE {" AND ".join(f"isfinite({name})" for name in CHANNELS)}
"""
