"""Exploratory statistics for the training table, computed over all rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, bin_start, is_finite, varies
from rotorlake.operators.density import density_curve, density_surface
from rotorlake.schemas import CHANNELS
from rotorlake.session import run_in_parallel
from rotorlake.sources.tables import read_table

FEATURES = ("an3", "speed")
HISTOGRAM_BIN_WIDTH = 0.5


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of an3 and speed for each status.

    Finite values are counted in bins of width 0.5. Each raw status value, including null, is
    binned separately.
    """
    lower_bound = bin_start(F.col("value"), HISTOGRAM_BIN_WIDTH)
    return (
        read_table(spark, data_dir, "labelled_readings")
        .unpivot("status", list(FEATURES), "feature", "value")
        .filter(is_finite("value"))
        .groupBy("feature", "status", lower_bound.alias("bin_start"))
        .agg(F.count("*").alias("row_count"))
    )


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves for an3 and speed, with 200 points each.

    Uses all finite values. The approximation error is within 1% of the exact estimate's peak.
    """
    labelled_df = read_table(spark, data_dir, "labelled_readings")

    def estimate_density(feature: str) -> DataFrame:
        return density_curve(labelled_df, feature).select(
            F.lit(feature).alias("feature"), "*"
        )

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, estimate_density, FEATURES)
    )


def feature_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of an3 and speed on a 200 x 200 grid, for a contour plot."""
    surface = density_surface(
        read_table(spark, data_dir, "labelled_readings"), *FEATURES
    )
    return surface.toDF("an3_no", "speed_no", "an3", "speed", "density")


def feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's least-squares regression on rotor speed, and their correlation.

    Only pairs of finite values are used. The fit is null with fewer than two distinct speeds, and
    the correlation is null for a constant channel.
    """
    covariance = F.covar_pop("value", "speed")
    slope = F.when(varies("speed"), F.try_divide(covariance, F.var_pop("speed")))
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop("speed")) * F.stddev_pop("value")
    )
    regressions = (
        read_table(spark, data_dir, "labelled_readings")
        .unpivot("speed", list(CHANNELS), "channel", "value")
        .filter(all_finite(["speed", "value"]))
        .groupBy("channel")
        .agg(
            F.count("*").alias("pairs"),
            slope.alias("slope"),
            (F.avg("value") - slope * F.avg("speed")).alias("intercept"),
            F.when(varies("speed") & varies("value"), correlation).alias("correlation"),
        )
    )
    channels = spark.range(1).select(F.explode(F.lit(list(CHANNELS))).alias("channel"))
    # Safe to broadcast: `regressions` has at most one row per channel.
    return channels.join(F.broadcast(regressions), "channel", "left").fillna(
        {"pairs": 0}
    )


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

FEATURE_HISTOGRAM_SQL = """
SELECT feature, status, floor(x * 2) / 2 + 0 AS bin_start, count(*) AS row_count
FROM labelled_readings UNPIVOT (x FOR feature IN (an3, speed)) WHERE isfinite(x) GROUP BY ALL
"""

FEATURE_REGRESSION_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS channel, count(*) AS pairs,
           if(min(speed) < max(speed), regr_slope({name}, speed), NULL) AS slope,
           if(min(speed) < max(speed), regr_intercept({name}, speed), NULL) AS intercept,
           if(min(speed) < max(speed) AND min({name}) < max({name}), corr({name}, speed), NULL)
               AS correlation
    FROM labelled_readings WHERE isfinite({name}) AND isfinite(speed)
    """ for name in CHANNELS)
