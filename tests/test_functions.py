"""Boundary-value tests for column functions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from rotorlake.functions import text
from rotorlake.functions.compass import compass_point, dashboard_direction
from rotorlake.functions.names import make_unique_names
from rotorlake.functions.numeric import bin_start
from rotorlake.functions.times import DAY, shift_timestamp, utc_day, utc_week
from rotorlake.sources.tables import create_local_df
from tests.support import assert_same_rows, at


def assert_column_mapping(spark, column_fn, data_type, expected):
    df = create_local_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert_same_rows(
        df.withColumn("result", column_fn(F.col("value"))), expected.items()
    )


def test_dashboard_direction_defaults_to_south_for_north_gaps_and_invalid_bearings(
    spark,
):
    south_cases = dict.fromkeys(
        [0.0, 11.5, 33.0, 180.0, 348.0, 359.5, -999.0, math.nan, None], "S"
    )
    assert_column_mapping(
        spark, dashboard_direction, "float", south_cases | {12.0: "NNE", 347.5: "NNW"}
    )


def test_compass_point_covers_full_circle_with_equal_sectors(spark):
    north_cases = dict.fromkeys([0.0, 11.0, 348.75, 360.0], "N")
    invalid_cases = dict.fromkeys([-0.5, 360.5, math.inf, math.nan, None])
    assert_column_mapping(
        spark,
        compass_point,
        "float",
        north_cases | invalid_cases | {11.25: "NNE", 348.5: "NNW"},
    )


def test_bin_start_rounds_down(spark):
    expected = {0.49: 0.0, 0.5: 0.5, -0.01: -0.5, -0.5: -0.5, 1e300: 1e300}
    assert_column_mapping(
        spark, lambda value: bin_start(value, 0.5), "double", expected
    )


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    valid_cases = {
        "2020-07-01": at(),
        "2020-07-01 00:10": at(minutes=10),
        "2020-07-01T00:00:00.000001Z": at(microseconds=1),
        "2020-07-01T02:00:00+02:00": at(),
        "2020-07-01T00:00-0130": at(minutes=90),
        "20200701T101500Z": at(hours=10, minutes=15),
        "2020-07-01T10": at(hours=10),
        "2020-07-01T10-02": at(hours=12),
        "2020-07-01T00:00:00,5Z": at(seconds=0.5),
    }
    invalid_cases = dict.fromkeys(
        ["2020-02-30", "2020-07", "2020-07-01T25:00", "2020-07-01\n", "now"]
    )
    assert_column_mapping(spark, text.to_instant, "string", valid_cases | invalid_cases)


def test_numbers_are_parsed_strictly(spark):
    integers = {"-12": -12, "1.0": None, " 1": None, str(2**63): None}
    assert_column_mapping(spark, text.to_integer, "string", integers)
    decimals = {"1e3": 1000.0, ".5": 0.5, "1d": None, "NaN": None, "null": None}
    assert_column_mapping(spark, text.to_decimal_number, "string", decimals)


def test_date_functions_use_utc(spark):
    days = {at(): date(2020, 7, 1), at(microseconds=-1): date(2020, 6, 30), None: None}
    assert_column_mapping(
        spark, utc_day, "timestamp", days | {at(days=-18444.5): date(1969, 12, 31)}
    )
    assert_column_mapping(spark, utc_week, "timestamp", {at(days=5): date(2020, 7, 6)})
    dst_end = at(days=123)
    assert_column_mapping(
        spark, lambda ts: shift_timestamp(ts, DAY), "timestamp", {dst_end: at(days=124)}
    )


def test_empty_and_case_insensitive_duplicate_names_get_numeric_suffix():
    assert make_unique_names(["a", "A", "", "ID"], taken=["id"]) == [
        "a",
        "A_2",
        "_2",
        "ID_2",
    ]
