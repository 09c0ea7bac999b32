"""Tests for the skew-resistant operators against naive Python reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rotorlake.functions.times import DAY, HOUR, MINUTE
from rotorlake.operators.as_of import join_dense_series, join_rare_changes
from rotorlake.operators.lookup import join_lookup
from rotorlake.operators.median import medians
from rotorlake.operators.ordering import with_exclusive_cumsum
from rotorlake.operators.rollup import Rollup
from rotorlake.operators.rules import Rule, passes_drop_rules, count_rule_results
from rotorlake.operators.runs import find_flagged_runs
from rotorlake.operators.skew import is_hot
from rotorlake.session import session_settings
from rotorlake.sources.tables import create_local_df
from tests.support import assert_same_rows, at, get_physical_plan, count_shuffled_rows


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def hot(spark):
    """Mark odd IDs as hot keys so tests cover both the skewed and non-skewed code paths."""
    return F.col("id") % 2 == 1


def test_detects_hot_key_with_few_false_positives(spark, nothing_fits_broadcast):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, 77, id) AS id")
    hot_ids = {
        turbine_id
        for (turbine_id,) in df.filter(is_hot(df, ["id"])).distinct().collect()
    }
    assert 77 in hot_ids and len(hot_ids) <= 200


def test_small_lookup_is_broadcast(spark):
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], "id bigint, label string"
    )
    joined_df = join_lookup(
        create_local_df(spark, [(1,), (2,), (None,)], "id bigint"), lookup_df, ["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(1, "a"), (1, "b"), (2, None), (None, None)])


@pytest.mark.parametrize("hot_id", [77, None])
def test_join_spreads_hot_key_duplicates_across_partitions(
    spark, nothing_fits_broadcast, hot_id
):
    skewed_id = F.when(F.col("id") % 2 == 0, F.lit(hot_id)).otherwise(F.col("id"))
    facts_df = spark.range(40_000, numPartitions=64).select(skewed_id.alias("id"))
    lookup_df = spark.range(40_000).select(
        F.col("id").cast("int"), F.col("id").alias("label")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(facts_df, lookup_df, ["id"])
        valid_df = joined_df.filter(F.col("id").eqNullSafe(F.col("label")))
        counts_df = (
            valid_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits_broadcast, how):
    facts_df = spark.range(3000, numPartitions=6).selectExpr(
        "nullif(id % 4, 0) AS id", "id AS n"
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id bigint, x string"
    )
    assert_same_rows(
        join_lookup(facts_df, lookup_df, ["id"], how),
        facts_df.join(lookup_df, "id", how),
    )


@pytest.mark.parametrize(
    ("join", "settings"),
    [
        (join_dense_series, {}),
        (join_dense_series, {"crowded_rows": 2}),
        (join_rare_changes, {"rare": 1000}),
        (join_rare_changes, {"rare": 2}),
    ],
)
def test_as_of_join_returns_latest_non_null_value(
    spark, chance, hot, monkeypatch, join, settings
):
    monkeypatch.setattr("rotorlake.operators.as_of.is_hot", lambda df, keys: hot)

    def make_event():
        ts = at(minutes=20 * chance.randrange(90)) if chance.random() < 0.95 else None
        return chance.choice([1, 1, 1, 2, 3, None]), ts

    events = [make_event() for _ in range(300)] + [(1, at(hours=9))] * 100 + [(4, at())]
    series = [(*make_event(), chance.choice([None, 1.0, 2.0, 3.0])) for _ in range(120)]
    expected = []
    for turbine_id, ts in events:
        history = [
            (t, v)
            for i, t, v in series
            if turbine_id and ts and t and v and i == turbine_id
        ]
        expected.append(
            (
                turbine_id,
                ts,
                *max([x for x in history if x[0] <= ts], default=(None, None)),
            )
        )
    joined_df = join(
        create_local_df(spark, events, "id bigint, ts timestamp"),
        create_local_df(spark, series, "id bigint, ts timestamp, level double"),
        "level",
        "level_ts",
        **settings,
    )
    assert_same_rows(joined_df, expected)


def test_medians_are_exact(spark, chance):
    groups = {
        "one": [3.0],
        "far apart": [-1e30, 1e30],
        "around zero": [-2.0, -0.0, 0.0, 1e-30],
        "mostly stopped": [0.0] * 50 + [5.0] * 49,
        "close": [100 + chance.random() for _ in range(200)],
        "wide": [chance.gauss(0, 1000) for _ in range(201)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = medians(
        create_local_df(spark, rows, "name string, x double"), "name", "x", "median"
    )
    assert_same_rows(
        medians_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_cumulative_sum_spans_range_partitions(spark):
    df = spark.range(1000).withColumn("amount", F.col("id") % 7)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cumsum_df = with_exclusive_cumsum(df, [F.desc("id")], F.col("amount"), "before")
    expected = [(n, n % 7, sum(m % 7 for m in range(n + 1, 1000))) for n in range(1000)]
    assert_same_rows(cumsum_df, expected)


def test_trailing_window_excludes_start_and_keeps_precision_after_outliers(
    spark, chance, hot
):
    readings = [
        (n % 2, at(seconds=20 * chance.randrange(700)), n / 4) for n in range(1200)
    ]
    readings += [(0, at(minutes=30), 1e30), (1, at(minutes=30), 1e30)]
    expected = []
    for turbine_id, ts in {reading[:2] for reading in readings}:
        window = [x for i, t, x in readings if i == turbine_id and ts - HOUR < t <= ts]
        expected.append((turbine_id, ts, sum(window), max(window)))
    rollup = Rollup(
        ["id", "ts"], {"sum": (F.sum, F.col("x")), "peak": (F.max, F.col("x"))}
    )
    df = create_local_df(spark, readings, "id bigint, ts timestamp, x double")
    assert_same_rows(rollup.trailing(df, HOUR, hot), expected)


def compute_trailing_sums(spark, readings, window_length, is_hot_key):
    rollup = Rollup(["id", "ts"], {"n": (F.sum, F.lit(1)), "x": (F.sum, F.col("x"))})
    df = create_local_df(spark, readings, "id bigint, ts timestamp, x double")
    return rollup.trailing(df, window_length, is_hot_key)


@pytest.mark.parametrize("length", [MINUTE, 2 * MINUTE, 7 * MINUTE, HOUR])
def test_trailing_window_handles_nulls_duplicates_and_edge_timestamps(
    spark, chance, hot, length
):
    pre_epoch = at().replace(year=1969, month=12, day=31)
    timestamps = [
        start + n * length / 2 for start in (at(), pre_epoch) for n in range(100)
    ]
    timestamps += [
        ts + timedelta(microseconds=offset) for ts in timestamps for offset in (-1, 1)
    ]
    readings = [
        (
            chance.choice([0, 1, None]),
            chance.choice(timestamps),
            chance.choice([None, n + 0.5]),
        )
        for n in range(2000)
    ]
    readings += [(turbine_id, None, 1.0) for turbine_id in (0, 1, None)] * 2 + readings[
        :100
    ]
    expected = []
    for turbine_id, ts in {reading[:2] for reading in readings}:
        turbine_readings = [(t, x) for i, t, x in readings if i == turbine_id]
        window = [
            x
            for t, x in turbine_readings
            if t == ts or t and ts and ts - length < t < ts
        ]
        expected.append(
            (turbine_id, ts, len(window), sum(filter(None, window)) or None)
        )
    assert_same_rows(compute_trailing_sums(spark, readings, length, hot), expected)
    assert compute_trailing_sums(spark, [], length, hot).count() == 0


def test_hot_key_buckets_are_not_shuffled_once_per_window_minute(spark, hot):
    readings = [(1, at(minutes=5 * n), 1.0) for n in range(1000)]
    assert count_shuffled_rows(
        compute_trailing_sums(spark, readings, HOUR, hot)
    ) < 7 * len(readings)


@pytest.mark.parametrize(("turbine", "most"), [(0, 1.2), (1, 2.6)])
def test_trailing_window_replicates_rows_after_shuffle(spark, hot, turbine, most):
    readings = [(turbine, at(seconds=4 * n), 1.0) for n in range(21_600)]
    assert count_shuffled_rows(
        compute_trailing_sums(spark, readings, HOUR, hot)
    ) < most * len(readings)


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, hot):
    sums_df = compute_trailing_sums(spark, [(1, at(), 1.0)] * 20_000, HOUR, hot)
    assert count_shuffled_rows(sums_df) < 1000
    assert_same_rows(sums_df, [(1, at(), 20_000, 20_000.0)])


@pytest.mark.parametrize("max_gap", [None, timedelta(seconds=20)])
def test_flagged_runs_are_merged_across_time_buckets(spark, chance, hot, max_gap):
    events = [
        (turbine_id, at(seconds=10 * step), chance.random() < flag_rate)
        for turbine_id, flag_rate in enumerate([0.0, 0.5, 0.5, 0.9, 0.9, 1.0, 1.0])
        for step in range(4000)
        if chance.random() < 0.7
    ]
    runs, run_id = defaultdict(list), 0
    for (turbine_id, flagged), group in groupby(
        events, lambda event: (event[0], event[2])
    ):
        prev_ts = None
        for _, ts, _ in group if flagged else ():
            run_id += prev_ts is None or ts - prev_ts > (max_gap or 9 * DAY)
            runs[turbine_id, run_id].append(prev_ts := ts)
    expected = [
        (i, t[0], [*t, None, None][2], t[-1], len(t)) for (i, _), t in runs.items()
    ]
    df = create_local_df(spark, events, "id bigint, ts timestamp, flagged boolean")
    runs_df = find_flagged_runs(df, hot, max_gap)
    assert_same_rows(
        runs_df.select("id", "first_ts", "third_ts", "last_ts", "moments"), expected
    )


def test_rule_fails_when_predicate_is_null(spark):
    df = create_local_df(spark, [(1,), (5,), (-1,), (None,)], "x int")
    rules = [Rule("positive", "x > 0", "drop"), Rule("large", "x > 2")]
    assert_same_rows(df.filter(passes_drop_rules(rules)), [(1,), (5,)])
    assert_same_rows(
        count_rule_results(df, rules), [("positive", 2, 2), ("large", 1, 3)]
    )
    with pytest.raises(ValueError, match="'warn' or 'drop'"):
        Rule("typo", "x > 0", "dorp")
