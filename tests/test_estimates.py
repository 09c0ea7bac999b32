"""Tests for densities, distances, sketches and clusters, using exact NumPy and SQL references."""

from datetime import timedelta

import numpy as np
import pytest

from rotorlake.learning.clusters import vibration_clusters
from rotorlake.operators.density import density_curve, density_surface
from rotorlake.plans import exploration, quality, vibration
from rotorlake.plans.layers import SILVER_SQL
from rotorlake.schemas import CHANNELS, MEASURES
from rotorlake.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    write_source_file,
    query_finite_rows,
    run_sql,
    get_dataset_dir,
    to_sorted_tuples,
)


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request, odd_dir):
    return get_dataset_dir("sf0.01") if request.param == "supplied" else odd_dir


def exact_density(points, values):
    """Return the exact Gaussian KDE at the given points and its bandwidths, using Scott's rule."""
    n_samples, n_dims = values.shape
    kernel_cov = np.atleast_2d(np.cov(values.T)) * n_samples ** (-2 / (n_dims + 4))
    whitening = np.linalg.inv(np.linalg.cholesky(kernel_cov)).T
    points, sums = points @ whitening, np.zeros(len(points))
    for value in values @ whitening:
        sums += np.exp(-np.einsum("ij,ij->i", points - value, points - value) / 2)
    return sums / (n_samples * np.sqrt(np.linalg.det(2 * np.pi * kernel_cov))), np.sqrt(
        np.diag(kernel_cov)
    )


def assert_density(grid, columns, values, tolerance):
    points = grid[columns].to_numpy()
    expected, bandwidths = exact_density(points, values)
    assert points.min(axis=0) == pytest.approx(values.min(axis=0) - 3 * bandwidths)
    assert points.max(axis=0) == pytest.approx(values.max(axis=0) + 3 * bandwidths)
    assert len(grid) == 200 ** len(columns) and grid.density.min() >= 0
    assert np.abs(grid.density - expected).max() <= tolerance * expected.max()


def test_density_curve_error_is_within_one_percent_of_peak(spark, data_dir):
    curves = exploration.feature_density(spark, data_dir).toPandas()
    for name in exploration.FEATURES:
        values = query_finite_rows("FROM labelled_readings", [name], data_dir)[
            [name]
        ].to_numpy()
        assert_density(curves[curves.feature == name], ["x"], values, 0.01)


def test_density_surface_error_is_within_two_percent_of_peak(spark, data_dir):
    columns = list(exploration.FEATURES)
    values = query_finite_rows("FROM labelled_readings", columns, data_dir)[
        columns
    ].to_numpy()
    surface = exploration.feature_density_2d(spark, data_dir).toPandas()
    assert_density(surface, columns, values, 0.02)


def test_density_surface_is_accurate_with_outlier_and_strong_correlation(spark):
    values = np.random.default_rng(0).multivariate_normal(
        [0, 0], [[1, 0.99], [0.99, 1]], 500
    )
    values[0] = (400, 390)
    surface_df = density_surface(
        create_local_df(spark, values.tolist(), "x double, y double"), "x", "y"
    )
    assert_density(surface_df.toPandas(), ["x", "y"], values, 0.02)


def test_density_is_empty_for_constant_empty_or_collinear_input(spark):
    df = spark.range(9).selectExpr("0.1d AS flat", "id * 1d AS x", "id * 0.3d + 1 AS y")
    assert (
        density_curve(df, "flat").isEmpty()
        and density_curve(df.limit(0), "x").isEmpty()
    )
    assert density_surface(df, "x", "y").isEmpty()


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    healthy = query_finite_rows(
        "FROM labelled_readings WHERE status = 'healthy'", CHANNELS, data_dir
    )
    baseline = healthy[list(CHANNELS)]
    readings = query_finite_rows(SILVER_SQL, CHANNELS, data_dir)
    deviations = (readings[list(CHANNELS)] - baseline.mean()).to_numpy()
    readings["distance"] = np.sqrt(
        (deviations @ np.linalg.inv(baseline.cov()) * deviations).sum(axis=1)
    )
    expected = (
        readings.groupby("id").distance.agg(["count", "mean", "max"]).itertuples()
    )
    assert_same_rows(vibration.vibration_anomaly_scores(spark, data_dir), expected)


def test_singular_baseline_covariance_gives_null_distances(spark, tmp_path):
    rows = [
        {"id": 1, "status": "healthy", **dict.fromkeys(CHANNELS, n / 3)}
        for n in range(20)
    ]
    write_source_file(tmp_path, "labelled_readings", rows)
    scores_df = vibration.vibration_anomaly_scores(
        spark, write_source_file(tmp_path, "sensor_readings", rows)
    )
    assert_same_rows(scores_df, [(1, 20, None, None)])


def test_approx_active_turbine_counts_are_within_five_percent(spark, data_dir):
    query = (
        f"SELECT timezone('UTC', ts)::DATE, id FROM ({SILVER_SQL}) WHERE ts IS NOT NULL"
    )
    readings = to_sorted_tuples(run_sql(query, data_dir))
    estimates = quality.approx_active_turbines(spark, data_dir).collect()
    assert sorted(row.reading_day for row in estimates) == sorted(
        {day for day, _ in readings}
    )
    for day, n_readings, *counts in estimates:
        assert n_readings == sum(reading_day == day for reading_day, _ in readings)
        for window_days, estimate in zip((1, 7), counts, strict=True):
            active_ids = {
                i
                for reading_day, i in readings
                if day - timedelta(window_days) < reading_day <= day
            }
            assert estimate == pytest.approx(len(active_ids), rel=0.05)


def test_approx_quantile_rank_error_is_within_tolerance(spark, data_dir):
    estimates = (
        quality.approx_sensor_quantiles(spark, data_dir).orderBy("pct").toPandas()
    )
    for name in MEASURES:
        values = query_finite_rows(SILVER_SQL, [name], data_dir)[name].to_numpy()
        quantiles = estimates[estimates.column_name == name]
        assert (
            tuple(quantiles.pct) == quality.PERCENTILES
            and quantiles.estimate.is_monotonic_increasing
        )
        for row in quantiles.itertuples():
            assert row.readings == len(values) and row.estimate in values
            assert (values <= row.estimate).sum() >= (row.pct - 0.1) / 100 * len(
                values
            ) - 1
            assert (values < row.estimate).sum() <= (row.pct + 0.1) / 100 * len(
                values
            ) + 1


def assert_clustered_by_nearest_mean(spark, data_dir):
    assignments = (
        vibration_clusters(spark, data_dir).toPandas().set_index("id").sort_index()
    )
    readings_by_turbine = query_finite_rows(SILVER_SQL, CHANNELS, data_dir).groupby(
        "id"
    )
    signatures = readings_by_turbine[list(CHANNELS)].mean()
    centroids = signatures.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        signatures.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(assignments.readings) == list(readings_by_turbine.size())
    assert list(assignments.cluster_no) == list(distances.argmin(axis=1))
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))


def test_turbines_are_assigned_to_nearest_centroid(spark, data_dir):
    assert_clustered_by_nearest_mean(spark, data_dir)


def test_clustering_converges_with_extreme_outlier(spark, tmp_path):
    signatures = np.random.default_rng(0).normal(size=(300, len(CHANNELS)))
    signatures[0] = 1e9
    rows = [
        dict(zip(CHANNELS, values, strict=True), id=n)
        for n, values in enumerate(signatures)
    ]
    assert_clustered_by_nearest_mean(
        spark, write_source_file(tmp_path, "sensor_readings", rows)
    )


def test_identical_vibration_signatures_form_one_cluster(spark, tmp_path):
    rows = [{"id": turbine_id, **dict.fromkeys(CHANNELS, 0.5)} for turbine_id in (1, 2)]
    assignments_df = vibration_clusters(
        spark, write_source_file(tmp_path, "sensor_readings", rows)
    )
    assert_same_rows(assignments_df, [(1, 1, 0, 0.0), (2, 1, 0, 0.0)])
