"""Stateful streams over each turbine's history: deduplication, sessionisation and alerts.

Rows can arrive arbitrarily late, so state cannot expire. It is stored in tables partitioned by
day, and each batch reads only the days and turbines it can affect. A batch appends only insertions
and retractions, and never rewrites existing rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.times import shift_timestamp, utc_day
from rotorlake.operators import revisions
from rotorlake.operators.lookup import join_lookup, with_size_stats
from rotorlake.operators.runs import (
    build_run_segments,
    merge_spans,
    build_spans,
    merge_adjacent_segments,
)
from rotorlake.operators.skew import is_hot
from rotorlake.operators.summaries import (
    COPIES,
    merge_partial_aggregates,
    create_revisable_table,
    create_summary_table,
    replace_rows,
)
from rotorlake.plans.alerts import build_streak_alerts, get_damage_flags
from rotorlake.plans.layers import (
    READING_COLUMNS_SQL,
    TIMESTAMPED_SILVER_SQL,
    get_timestamped_silver,
)
from rotorlake.schemas import BIGINT, READING, READING_KEY, TIMESTAMP, build_schema
from rotorlake.session import truncate_lineage
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import ANY_DAY, Batch
from rotorlake.streaming.sinks import append_to_versioned, empty_batch, for_each_batch
from rotorlake.workspace import Workspace

CLEAN_TABLE = "turbine_clean_readings"
SESSIONS_TABLE = "reporting_sessions"
ALERTS_TABLE = "damage_alerts"

SESSION_GAP = timedelta(minutes=30)

ALERTS = build_schema(id=BIGINT, first_ts=TIMESTAMP, alert_ts=TIMESTAMP)


def drop_redeliveries(workspace: Workspace, bronze: DataFrame) -> DataFrame:
    """Deduplicate readings into the clean table, regardless of how late a duplicate arrives."""
    readings = get_timestamped_silver(bronze).select(*READING)
    clean_table = workspace.versioned(CLEAN_TABLE).create(readings.schema, "ts")

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        if not clean_table.version().row_count:
            return batch_df.distinct()
        batch_keys = with_size_stats(batch_df.select(*READING_KEY).distinct())
        existing = clean_table.read(days=clean_table.version().days_of(batch_keys))
        duplicate_candidates = join_lookup(
            existing, batch_keys, READING_KEY, "left_semi"
        )
        return revisions.null_safe_anti_join(
            batch_df.distinct(), duplicate_candidates, READING
        )

    append_to_versioned(
        workspace, CLEAN_TABLE, readings, clean_table, deduplicate_batch
    )
    return clean_table.read()


def track_sessions(
    workspace: Workspace, bronze: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Maintain each turbine's reporting sessions, split at gaps longer than `max_gap`.

    The sessions table also serves as the state. New readings become short spans that are merged
    with the stored sessions, so a late reading can extend a session or merge two.
    """
    readings = get_timestamped_silver(bronze).select("id", "ts")
    schema = build_spans(empty_batch(readings), max_gap).schema
    sessions = create_revisable_table(
        workspace.versioned(SESSIONS_TABLE), schema, "last_ts"
    )

    def find_candidate_sessions(spans: DataFrame) -> DataFrame:
        time_bounds = spans.groupBy("id").agg(
            shift_timestamp(F.min("first_ts"), -max_gap).alias("since"),
            shift_timestamp(F.max("last_ts"), max_gap).alias("until"),
        )
        first_day = (
            time_bounds.agg(F.min(utc_day("since")).cast("string")).first()[0]
            or ANY_DAY
        )
        overlaps = (F.col("last_ts") >= F.col("since")) & (
            F.col("first_ts") <= F.col("until")
        )
        return join_lookup(
            sessions.read_since(first_day), time_bounds, ["id"], "left_semi", overlaps
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spans = truncate_lineage(merge_spans(build_spans(batch_df, max_gap), max_gap))
        candidate_sessions = merge_partial_aggregates(
            sessions, find_candidate_sessions(spans)
        )
        merged_sessions = merge_spans(
            candidate_sessions.drop(COPIES).unionByName(spans), max_gap
        )
        replace_rows(sessions, candidate_sessions, merged_sessions, batch)

    for_each_batch(workspace, SESSIONS_TABLE, readings, process_batch, [sessions])
    return workspace.read(SESSIONS_TABLE)


def _find_daily_streaks(damage_flags: DataFrame) -> DataFrame:
    streaks = merge_adjacent_segments(
        build_run_segments(damage_flags, is_hot(damage_flags, ["id"])),
        utc_day("first_ts"),
    )
    return streaks.filter(
        F.col("open_start") | F.col("open_end") | F.isnotnull("third_ts")
    )


def track_damage_alerts(workspace: Workspace, forecasts: DataFrame) -> DataFrame:
    """Maintain one alert per streak of three or more consecutive timestamps forecast as damaged.

    A late forecast can create, move or retract an alert, so each batch recomputes the streaks for
    the turbines and days it contains. Streaks for other days are merged from stored state, which
    holds only those that raise an alert or may cross a day boundary. Alerts from before the
    batch's first day cannot change and are not read.
    """
    damage_flags = get_damage_flags(forecasts)
    segment_schema = build_run_segments(
        empty_batch(damage_flags), hot=F.lit(False)
    ).schema
    flags_table = workspace.state("forecast_moments")
    create_summary_table(flags_table, damage_flags.schema, "ts", {"flagged": "max"})
    streaks = create_revisable_table(
        workspace.state("forecast_streaks"), segment_schema, "first_ts"
    )
    alerts = create_revisable_table(
        workspace.versioned(ALERTS_TABLE), ALERTS, "alert_ts"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        flags_table.append(merge_partial_aggregates(flags_table, batch_df), batch)
        days = [
            day
            for (day,) in batch_df.select(utc_day("ts").cast("string"))
            .distinct()
            .collect()
        ]
        turbine_ids = with_size_stats(batch_df.select("id").distinct())

        def filter_to_batch_turbines(df: DataFrame) -> DataFrame:
            return join_lookup(df, turbine_ids, ["id"], "left_semi")

        updated_streaks = _find_daily_streaks(
            merge_partial_aggregates(
                flags_table, filter_to_batch_turbines(flags_table.read(days=days))
            )
        )
        replace_rows(
            streaks,
            filter_to_batch_turbines(streaks.read(days=days)),
            updated_streaks,
            batch,
        )

        first_day = min(days, default=ANY_DAY)
        is_recent = utc_day("third_ts").cast("string") >= first_day
        candidate_streaks = streaks.read().filter(
            F.col("open_start") | F.col("open_end") | is_recent
        )
        merged_streaks = merge_adjacent_segments(
            merge_partial_aggregates(
                streaks, filter_to_batch_turbines(candidate_streaks)
            ).drop(COPIES)
        ).filter(is_recent)
        replace_rows(
            alerts,
            filter_to_batch_turbines(alerts.read_since(first_day)),
            build_streak_alerts(merged_streaks),
            batch,
        )

    for_each_batch(workspace, ALERTS_TABLE, damage_flags, process_batch, [alerts])
    return workspace.read(ALERTS_TABLE)


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in the bronze stream and return the clean table.

    Readings are duplicates if turbine, timestamp and all measures match under null-safe equality.
    """
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return drop_redeliveries(Workspace.scratch(spark), bronze)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's reporting sessions, allowing gaps of at most 30 minutes."""
    bronze = stream_table(spark, data_dir, "sensor_readings")
    return track_sessions(Workspace.scratch(spark), bronze)


def stream_damage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streak of three or more consecutive damage forecasts for a turbine.

    A timestamp is flagged if any model version forecasts damage. Time gaps do not end a streak.
    """
    forecasts = stream_table(spark, data_dir, "status_forecasts")
    return track_damage_alerts(Workspace.scratch(spark), forecasts)


# DuckDB reference queries used by the tests to verify the job results.

DISTINCT_READINGS_SQL = (
    f"SELECT DISTINCT {READING_COLUMNS_SQL} FROM ({TIMESTAMPED_SILVER_SQL})"
)

REPORTING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT id, ts, ts > lag(ts) OVER (PARTITION BY id ORDER BY ts) + INTERVAL 30 MINUTES AS starts
    FROM ({TIMESTAMPED_SILVER_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY ts) AS session_no FROM marked
)
SELECT id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
FROM numbered GROUP BY id, session_no
"""
