"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from rotorlake.learning import features
from rotorlake.plans import (
    corrections,
    dashboards,
    layers,
    monitoring,
    power,
    quality,
    vibration,
)
from rotorlake.sources.tables import read_table
from tests.support import get_physical_plan, get_dataset_dir


@pytest.fixture
def plan(spark, nothing_fits_broadcast):
    return lambda query: get_physical_plan(query(spark, get_dataset_dir("sf0.001")))


def find_plan_nodes(plan_text, node_pattern):
    return re.findall(rf"^\(\d+\) {node_pattern}\n(?:.+\n)+", plan_text, re.MULTILINE)


def test_silver_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(dashboards.daily_speed)
    assert "PushedFilters: [IsNotNull(id), IsNull(rescued_data)]" in plan_text
    assert (
        "ReadSchema: struct<id:bigint,ts:timestamp,speed:double,rescued_data:string>"
        in plan_text
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboards.forecast_accuracy,
        dashboards.power_daily,
        dashboards.wind_rose,
        monitoring.class_metrics,
        quality.approx_sensor_quantiles,
        quality.bronze_column_profile,
    ],
)
def test_simple_summary_uses_one_scan_one_shuffle_and_partial_aggregation(plan, query):
    plan_text = plan(query)
    assert (
        len(find_plan_nodes(plan_text, "Scan parquet "))
        == len(find_plan_nodes(plan_text, "Exchange"))
        == 1
    )
    assert "partial_" in plan_text


@pytest.mark.parametrize(
    "query",
    [
        dashboards.daily_speed,
        dashboards.fleet_status,
        features.label_index,
        layers.gold_sensor_view,
        layers.gold_status_as_of,
        monitoring.forecast_auroc,
        monitoring.maintenance_ranking,
        power.downtime_episodes,
        power.power_curve,
        power.sensor_power_as_of,
        vibration.vibration_rolling_rms,
    ],
)
def test_plan_avoids_operators_that_do_not_scale(plan, query):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|collect_|Python", plan(query)
    )


def test_merge_scans_and_joins_stored_readings_once(plan):
    def merge(spark, data_dir):
        changes = corrections.get_latest_changes(
            read_table(spark, data_dir, "reading_corrections")
        )
        return corrections.with_changes(layers.read_silver(spark, data_dir), changes)

    plan_text = plan(merge)
    assert (
        len(find_plan_nodes(plan_text, r"\w+Join"))
        == plan_text.count("sensor_readings.parquet")
        == 1
    )


def test_top_n_queries_apply_limit_before_shuffle(plan):
    assert (
        "Partial"
        in find_plan_nodes(plan(power.power_shortfall_ranking), "WindowGroupLimit")[0]
    )
    assert "TakeOrderedAndProject" in plan(features.training_sample)
