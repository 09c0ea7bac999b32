"""Rolling vibration metrics, anomaly scores against the healthy baseline, and feature drift."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, is_finite, total, varies
from rotorlake.functions.times import HOUR, utc_week
from rotorlake.operators.rollup import Rollup
from rotorlake.operators.skew import is_hot
from rotorlake.plans.layers import SILVER_SQL, read_silver
from rotorlake.schemas import CHANNELS, HEALTHY
from rotorlake.sources.tables import read_table

# Lower bounds of the drift bins. Out-of-range values are clamped into the first or last bin.
DRIFT_BINS = range(-6, 6)

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def vibration_rollup(keys: Sequence[str]) -> Rollup:
    """Build a rollup of the `readings` count, `an3_rms` and `an3_peak` per key."""
    return Rollup(
        keys,
        parts={
            "readings": (F.sum, F.lit(1)),
            "an3_squares": (F.sum, F.col("an3") * F.col("an3")),
            "an3_peak": (F.max, F.abs("an3")),
        },
        derived={"an3_rms": F.sqrt(F.col("an3_squares") / F.col("readings"))},
    )


def vibration_rolling_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-hour vibration metrics for each turbine and reading timestamp.

    The window covers all finite an3 values in (ts - 1 hour, ts].
    """
    readings_df = read_silver(spark, data_dir).filter(
        F.isnotnull("ts") & is_finite("an3")
    )
    metrics_df = vibration_rollup(["id", "ts"]).trailing(
        readings_df, HOUR, is_hot(readings_df, ["id"])
    )
    return metrics_df.select("id", "ts", "readings", "an3_rms", "an3_peak")


def mahalanobis_distance(baseline_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a row's Mahalanobis distance from the baseline, or null if its covariance is singular.

    The means and covariance are computed in two passes. The whitening matrix is then embedded in
    the expression as literals, so scoring needs no join or Python UDF.
    """
    count, means, has_variance = baseline_df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), F.array(*map(varies, columns))
    ).first()
    if not all(has_variance):
        return F.lit(None).cast("double")
    centred = [F.col(name) - mean for name, mean in zip(columns, means, strict=True)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    product_sums = baseline_df.agg(
        *[F.sum(centred[i] * centred[j]) for i, j in pairs]
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), product_sum in zip(pairs, product_sums, strict=True):
        covariance[i, j] = covariance[j, i] = product_sum / (count - 1)

    # Use the correlation matrix so the singularity check is independent of the channels' units.
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return F.lit(None).cast("double")
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs
    components = [
        total(centred[j] * float(weights[j]) for j in range(i + 1))
        for i, weights in enumerate(whitening_matrix)
    ]
    return F.sqrt(total(component * component for component in components))


def vibration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's vibration against the healthy baseline across all channels.

    The Mahalanobis distance needs no examples of damage and is scale-invariant.
    Only rows where all eight channels are finite are included.
    """
    labelled_df = read_table(spark, data_dir, "labelled_readings")
    healthy_df = labelled_df.filter((F.col("status") == HEALTHY) & all_finite(CHANNELS))
    return (
        read_silver(spark, data_dir)
        .filter(all_finite(CHANNELS))
        .select("id", mahalanobis_distance(healthy_df, CHANNELS).alias("distance"))
        .groupBy("id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def _bin_counts(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Build a histogram of finite values per key and channel, as the array column `output_col`."""
    clamped = F.least(F.greatest("value", F.lit(DRIFT_BINS[0])), F.lit(DRIFT_BINS[-1]))
    count_exprs = [
        F.sum(F.when(F.col("bin") == n, F.col("count")).otherwise(0))
        for n in DRIFT_BINS
    ]
    return (
        df.unpivot(list(keys), list(CHANNELS), "channel", "value")
        .filter(is_finite("value"))
        .groupBy("channel", *keys, F.floor(clamped).alias("bin"))
        .count()
        .groupBy("channel", *keys)
        .agg(F.array(*count_exprs).alias(output_col))
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _smoothed_proportions(counts: Column) -> Column:
    return F.transform(
        counts, lambda count: (count + 1) / (_array_sum(counts) + len(DRIFT_BINS))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) per channel and week against the training data.

    PSI is 0 for identical distributions and grows as they diverge, signalling that the model needs
    retraining. Add-one smoothing over the twelve bins keeps it finite when a bin is empty.
    """
    readings_df = read_silver(spark, data_dir).filter(F.isnotnull("ts"))
    weekly_df = _bin_counts(
        readings_df.withColumn("week_start", utc_week("ts")), ["week_start"], "seen"
    )
    training_df = _bin_counts(
        read_table(spark, data_dir, "labelled_readings"), [], "trained"
    )
    training_counts = F.coalesce("trained", F.array_repeat(F.lit(0), len(DRIFT_BINS)))
    psi_terms = F.zip_with(
        _smoothed_proportions(F.col("seen")),
        _smoothed_proportions(training_counts),
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    # `training_df` has at most one row per channel, so it is safe to broadcast.
    return weekly_df.join(F.broadcast(training_df), "channel", "left").select(
        "channel",
        "week_start",
        _array_sum("seen").cast("bigint").alias("readings"),
        _array_sum(psi_terms).alias("psi"),
    )


# Equivalent DuckDB queries, used by the tests as reference implementations.

VIBRATION_ROLLING_RMS_SQL = f"""
SELECT id, ts, count(*) OVER w AS readings, sqrt(avg(an3 * an3) OVER w) AS an3_rms,
       max(abs(an3)) OVER w AS an3_peak
FROM ({SILVER_SQL}) WHERE ts IS NOT NULL AND isfinite(an3)
WINDOW w AS (PARTITION BY id ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY id, ts) = 1
"""

FEATURE_DRIFT_SQL = f"""
WITH seen AS (
    SELECT channel, date_trunc('week', timezone('UTC', ts))::DATE AS week_start,
           floor(least(greatest(x, -6), 5)) AS bin, count(*) AS n
    FROM ({SILVER_SQL}) UNPIVOT (x FOR channel IN ({", ".join(CHANNELS)}))
    WHERE ts IS NOT NULL AND isfinite(x) GROUP BY ALL
), trained AS (
    SELECT channel, floor(least(greatest(x, -6), 5)) AS bin, count(*) AS m
    FROM labelled_readings UNPIVOT (x FOR channel IN ({", ".join(CHANNELS)}))
    WHERE isfinite(x) GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(-6, 6)) AS bin FROM (SELECT DISTINCT channel, week_start FROM seen)
), shares AS (
    SELECT channel, week_start, n,
           (coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER w AS p,
           (coalesce(m, 0) + 1) / sum(coalesce(m, 0) + 1) OVER w AS b
    FROM bins LEFT JOIN seen USING (channel, week_start, bin) LEFT JOIN trained USING (channel, bin)
    WINDOW w AS (PARTITION BY channel, week_start)
)
SELECT channel, week_start, sum(n)::BIGINT AS readings, sum((p - b) * ln(p / b)) AS psi
FROM shares GROUP BY ALL
"""
