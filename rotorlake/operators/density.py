"""Gaussian kernel density estimation on a regular grid, without sampling.

Rows are first aggregated map-side into bins that are narrow relative to the kernel; each bin keeps
its count and centroid. Each bin's kernel is then evaluated at the grid points within the cutoff
radius. The cost of that step depends on the grid and bandwidth, and barely on the row count.
Bandwidths follow Scott's rule.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, is_finite
from rotorlake.schemas import DOUBLE, INT, build_schema
from rotorlake.sources.tables import create_empty_df

GRID_POINTS = 200

# Lengths in standard deviations of the kernel.
_MARGIN = 3.0
_CURVE_CELL_WIDTH = 1 / 64
_CURVE_KERNEL_RADIUS = 9.0
_SURFACE_CELL_WIDTH = 0.2
_SURFACE_KERNEL_RADIUS = 4.2

# Two columns are treated as collinear below this fraction of unexplained variance.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Axis:
    """Evenly spaced grid points covering a column's range plus a margin."""

    start: float
    step: float
    points: int
    bandwidth: float

    @staticmethod
    def statistics(col_name: str) -> Column:
        return F.struct(
            F.min(col_name).alias("low"),
            F.max(col_name).alias("high"),
            F.stddev(col_name).alias("deviation"),
        )

    @classmethod
    def covering(cls, stats: Row, bandwidth_factor: float, num_points: int) -> Self:
        bandwidth = stats.deviation * bandwidth_factor
        start = stats.low - _MARGIN * bandwidth
        end = stats.high + _MARGIN * bandwidth
        return cls(start, (end - start) / (num_points - 1), num_points, bandwidth)

    @property
    def stride(self) -> float:
        """The grid spacing, in bandwidths."""
        return self.step / self.bandwidth

    def position(self, col_name: str) -> Column:
        """Return a value's offset from the first grid point, in bandwidths."""
        return (F.col(col_name) - self.start) / self.bandwidth

    def coordinate(self, index_col: str) -> Column:
        return self.start + F.col(index_col) * self.step

    def points_near(self, position: Column, radius: Column | float) -> Column:
        first = F.greatest(F.ceil((position - radius) / self.stride), F.lit(0))
        last = F.least(
            F.floor((position + radius) / self.stride), F.lit(self.points - 1)
        )
        return F.explode(
            F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
        )


def density_curve(
    df: DataFrame, col_name: str, num_points: int = GRID_POINTS
) -> DataFrame:
    """Return the KDE (`point_no`, `x`, `density`) of finite values; empty unless they vary."""
    spark = df.sparkSession
    finite_df = df.select(col_name).filter(is_finite(col_name))
    count, stats = finite_df.agg(F.count("*"), _Axis.statistics(col_name)).first()
    if stats.low == stats.high:
        return create_empty_df(
            spark, build_schema(point_no=INT, x=DOUBLE, density=DOUBLE)
        )
    axis = _Axis.covering(stats, count ** (-1 / 5), num_points)

    bins_df = finite_df.groupBy(
        F.floor(axis.position(col_name) / _CURVE_CELL_WIDTH)
    ).agg(
        F.count("*").alias("weight"), F.avg(axis.position(col_name)).alias("position")
    )
    offset = F.col("point_no") * axis.stride - F.col("position")
    neighbours_df = bins_df.withColumn(
        "point_no", axis.points_near(F.col("position"), _CURVE_KERNEL_RADIUS)
    )
    grid_df = spark.range(num_points, numPartitions=1).select(
        F.col("id").cast("int").alias("point_no")
    )
    normaliser = count * axis.bandwidth * math.sqrt(math.tau)
    return _sum_kernels(grid_df, neighbours_df, offset * offset, normaliser).select(
        "point_no", axis.coordinate("point_no").alias("x"), "density"
    )


def density_surface(
    df: DataFrame, x_col: str, y_col: str, num_points: int = GRID_POINTS
) -> DataFrame:
    """Return the 2D KDE (`x_no`, `y_no`, `x`, `y`, `density`); empty for a singular covariance."""
    spark = df.sparkSession
    finite_df = df.select(x_col, y_col).filter(all_finite([x_col, y_col]))
    count, x_stats, y_stats, covariance = finite_df.agg(
        F.count("*"),
        _Axis.statistics(x_col),
        _Axis.statistics(y_col),
        F.covar_samp(x_col, y_col),
    ).first()
    has_constant_col = x_stats.low == x_stats.high or y_stats.low == y_stats.high
    correlation = (
        1.0
        if has_constant_col
        else covariance / (x_stats.deviation * y_stats.deviation)
    )
    if not 1 - correlation**2 > _SINGULARITY_TOLERANCE:
        return create_empty_df(
            spark, build_schema(x_no=INT, y_no=INT, x=DOUBLE, y=DOUBLE, density=DOUBLE)
        )
    x_axis, y_axis = (
        _Axis.covering(stats, count ** (-1 / 6), num_points)
        for stats in (x_stats, y_stats)
    )

    # Given x, the kernel is Gaussian in y, shifted by the correlation, with this standard deviation.
    conditional_std = math.sqrt(1 - correlation**2)
    # Outliers can stretch the grid until its points lie far out in the kernels' tails. That needs
    # finer bins and a larger radius, which is cheap because few grid points fall within it.
    half_diagonal = math.hypot(x_axis.stride, y_axis.stride / conditional_std) / 2
    bin_width = _SURFACE_CELL_WIDTH / min(max(half_diagonal, 1.0), _CURVE_KERNEL_RADIUS)
    radius = math.hypot(_SURFACE_KERNEL_RADIUS, half_diagonal)

    u, v = F.col("u"), F.col("v")
    bins_df = (
        finite_df.select(
            x_axis.position(x_col).alias("u"), y_axis.position(y_col).alias("v")
        )
        .groupBy(
            F.floor(u / bin_width),
            F.floor((v - correlation * u) / (conditional_std * bin_width)),
        )
        .agg(F.count("*").alias("weight"), F.avg(u).alias("u"), F.avg(v).alias("v"))
        .repartition(spark.sparkContext.defaultParallelism)
    )
    x_offset = F.col("x_no") * x_axis.stride - u
    conditional_mean = v + correlation * x_offset
    y_radius = conditional_std * F.sqrt(
        F.greatest(radius**2 - x_offset * x_offset, F.lit(0.0))
    )
    y_offset = (F.col("y_no") * y_axis.stride - conditional_mean) / conditional_std
    neighbours_df = bins_df.withColumn(
        "x_no", x_axis.points_near(u, radius)
    ).withColumn("y_no", y_axis.points_near(conditional_mean, y_radius))
    grid_df = spark.range(num_points, numPartitions=1).select(
        F.col("id").cast("int").alias("x_no"),
        F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))).alias("y_no"),
    )
    normaliser = (
        count * x_axis.bandwidth * y_axis.bandwidth * conditional_std * math.tau
    )
    return _sum_kernels(
        grid_df, neighbours_df, x_offset * x_offset + y_offset * y_offset, normaliser
    ).select(
        "x_no",
        "y_no",
        x_axis.coordinate("x_no").alias("x"),
        y_axis.coordinate("y_no").alias("y"),
        "density",
    )


def _sum_kernels(
    grid_df: DataFrame,
    neighbours_df: DataFrame,
    squared_distance: Column,
    normaliser: float,
) -> DataFrame:
    """Sum the kernel contributions per grid point. Points with no bin in range get 0."""
    contribution = (F.col("weight") * F.exp(squared_distance * -0.5)).alias("mass")
    return (
        neighbours_df.select(*grid_df.columns, contribution)
        .unionByName(grid_df.withColumn("mass", F.lit(0.0)))
        .groupBy(*grid_df.columns)
        .agg((F.sum("mass") / normaliser).alias("density"))
    )
