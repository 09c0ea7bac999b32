"""Tests that live tables match batch results regardless of micro-batch boundaries or restarts."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from rotorlake.operators.summaries import compact_summary
from rotorlake.plans.alerts import DAMAGE_ALERTS_SQL
from rotorlake.plans.corrections import CORRECTED_GOLD_SQL, get_or_create_gold
from rotorlake.plans.layers import LATEST_STATUS_SQL, read_status
from rotorlake.sources.tables import stream_table
from rotorlake.sources.versioned import SPLIT_BYTES
from rotorlake.streaming import changes, panels, sinks, status, timelines, windows
from rotorlake.workspace import Workspace
from tests.interruptions import run_with_interruptions
from tests.odd_tables import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, at, write_source_file

BRONZE = "sensor_readings"
POWER = "power_readings"
FORECASTS = "status_forecasts"

# Maps each job to its reference SQL, followed by its streaming source tables.
JOBS = {
    panels.track_daily_speed: (panels.LIVE_DAILY_SPEED_SQL, BRONZE),
    panels.track_fleet_status: (panels.LIVE_FLEET_STATUS_SQL, BRONZE),
    panels.track_latest_reading: (panels.LATEST_READING_SQL, BRONZE),
    panels.track_quality: (panels.QUALITY_ALERTS_SQL, BRONZE),
    windows.track_hourly_power: (windows.HOURLY_POWER_SQL, POWER),
    windows.track_vibration_windows: (windows.VIBRATION_WINDOWS_SQL, BRONZE),
    windows.join_slots: (windows.JOINED_SLOTS_SQL, BRONZE, POWER),
    timelines.drop_redeliveries: (timelines.DISTINCT_READINGS_SQL, BRONZE),
    timelines.track_sessions: (timelines.REPORTING_SESSIONS_SQL, BRONZE),
    timelines.track_damage_alerts: (DAMAGE_ALERTS_SQL, FORECASTS),
    status.track_current_status: (LATEST_STATUS_SQL, "turbine_status"),
    changes.correct_gold: (CORRECTED_GOLD_SQL, "reading_corrections"),
}


def split_into_batches(table):
    """Split a table into three batches. The last covers one day, leaving other days untouched."""
    rows = odd_tables()[table]
    batches = [[], [], []]
    for i, row in enumerate(rows):
        is_base_date = (row.get("ts") or row["landed_at"]).date() == at().date()
        batches[i % (3 if is_base_date else 2)].append(row)
    return batches


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently and return a future for each job's final table.

    Each table exceeds the single-directory size limit mid-run, and broadcast joins are disabled.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(job, source_dir):
        workspace, (_, *tables) = Workspace.scratch(spark), JOBS[job]
        needs_status = job in (panels.track_daily_speed, panels.track_fleet_status)
        lookups = [read_status(spark, odd_dir)] if needs_status else []
        if job is changes.correct_gold:
            get_or_create_gold(workspace, odd_dir)

        def process_available(workspace):
            streams = [stream_table(spark, str(source_dir), table) for table in tables]
            return job(workspace, *streams, *lookups)

        for i, split_bytes in enumerate([SPLIT_BYTES, 0, 0]):
            for table in tables:
                write_source_file(source_dir, table, split_into_batches(table)[i])
            ws = replace(workspace, split_bytes=split_bytes)
            df = (
                run_with_interruptions(ws, process_available)
                if i == 2
                else process_available(ws)
            )
        return df.drop("status_fix").toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests if "job" in test.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("arrivals"))
            for job in jobs
        }


@pytest.mark.parametrize("job", JOBS)
def test_result_matches_batch_query_despite_late_data_and_interruptions(
    results, odd_dir, job
):
    assert_matches_sql(results[job].result(), JOBS[job][0], odd_dir)


@pytest.mark.parametrize(
    ("track", "source", "name", "most_written"),
    [
        (windows.track_hourly_power, POWER, windows.HOURLY_POWER_TABLE, 1),
        (windows.track_vibration_windows, BRONZE, windows.VIBRATION_TABLE, 3),
        (windows.join_slots, BRONZE, windows.SLOTS_TABLE, 1),
        (timelines.drop_redeliveries, BRONZE, timelines.CLEAN_TABLE, 1),
        (timelines.track_sessions, BRONZE, timelines.SESSIONS_TABLE, 2),
        (timelines.track_damage_alerts, FORECASTS, timelines.ALERTS_TABLE, 2),
    ],
)
def test_late_row_does_not_rewrite_large_date_partition(
    spark, large_workspace, odd_dir, tmp_path, track, source, name, most_written
):
    def process_batch(*readings):
        defaults = {
            "an3": 1.0,
            "power": 1.0,
            "status_forecast": "1.0",
            "landed_at": at(),
        }
        rows = [
            {"id": n, "turbine_id": n, "ts": at(minutes=m), **defaults}
            for n, m in readings
        ]
        streams = [
            stream_table(spark, write_source_file(tmp_path, source, rows), source)
        ]
        if track is windows.join_slots:
            streams.append(stream_table(spark, odd_dir, POWER))
        return track(large_workspace, *streams).toArrow(), table.version()

    table = large_workspace.versioned(name)
    _, before = process_batch(*((n, m) for n in range(500) for m in range(0, 60, 10)))
    result, after = process_batch((1, 5))
    assert set(before.folders) < set(after.folders) and before.row_count >= 500
    assert table.count(sorted(set(after.folders) - set(before.folders))) <= most_written
    if track is not timelines.drop_redeliveries:
        assert compact_summary(table).row_count == before.row_count
        assert_same_rows(large_workspace.read(name), result)


def test_batch_completes_earlier_streak_without_scanning_older_alerts(
    spark, large_workspace, tmp_path
):
    def process_batch(*events):
        defaults = {"status_forecast": "1.0", "landed_at": at()}
        rows = [{"id": n, "ts": at(minutes=m), **defaults} for n, m in events]
        stream = stream_table(
            spark, write_source_file(tmp_path, FORECASTS, rows), FORECASTS
        )
        return timelines.track_damage_alerts(large_workspace, stream)

    offset_minutes = 3 * 24 * 60
    process_batch((1, 0), (1, 10), (1, 20), (2, 0), (2, 10))
    alerts_df = process_batch((1, offset_minutes), (2, offset_minutes))
    assert_same_rows(
        alerts_df, [(1, at(), at(minutes=20)), (2, at(), at(minutes=offset_minutes))]
    )

    table = large_workspace.versioned(timelines.ALERTS_TABLE)
    day = at(minutes=offset_minutes).date()
    recent_df = table.read_since(str(day))
    assert recent_df.count() == 1 and set(recent_df.inputFiles()) < set(
        table.read().inputFiles()
    )


@pytest.mark.parametrize(
    ("track", "name"),
    [
        (panels.track_daily_speed, panels.DAILY_SPEED_TABLE),
        (panels.track_fleet_status, panels.FLEET_STATUS_TABLE),
        (panels.track_latest_reading, panels.LATEST_READING_TABLE),
        (panels.track_quality, panels.QUALITY_TABLE),
    ],
)
def test_panel_table_is_readable_by_name_between_micro_batches(
    spark, workspace, odd_dir, tmp_path, monkeypatch, track, name
):
    for day in range(2):
        reading = {"id": day, "ts": at(days=day), "landed_at": at(days=day)}
        source_dir = write_source_file(tmp_path, BRONZE, [reading])
    row_counts, batch_cls = [], sinks.Batch

    def spy_on_batch(*args):
        row_counts.append(workspace.read(name).count())
        return batch_cls(*args)

    monkeypatch.setattr(sinks, "Batch", spy_on_batch)
    needs_status = track in (panels.track_daily_speed, panels.track_fleet_status)
    lookups = [read_status(spark, odd_dir)] if needs_status else []
    final_count = track(
        workspace, stream_table(spark, source_dir, BRONZE, 1), *lookups
    ).count()
    assert final_count and row_counts == [0, final_count // 2]


def test_late_reading_merges_sessions_across_midnight(spark, large_workspace, tmp_path):
    def process_batch(*minutes):
        source_dir = write_source_file(
            tmp_path, BRONZE, [{"id": 1, "ts": at(minutes=m)} for m in minutes]
        )
        return timelines.track_sessions(
            large_workspace, stream_table(spark, source_dir, BRONZE)
        )

    assert process_batch(-40, 20).count() == 2
    assert_same_rows(process_batch(-10), [(1, at(minutes=-40), at(minutes=20), 3)])


def test_late_forecast_retracts_alert(spark, large_workspace, tmp_path):
    def process_batch(forecast, *days):
        rows = [
            {"id": 1, "ts": at(days=day), "status_forecast": forecast} for day in days
        ]
        source_dir = write_source_file(tmp_path, "status_forecasts", rows)
        forecast_stream = stream_table(spark, source_dir, "status_forecasts")
        return timelines.track_damage_alerts(large_workspace, forecast_stream)

    assert_same_rows(process_batch("1.0", 0, 2, 4), [(1, at(), at(days=4))])
    assert process_batch("0.0", 3).isEmpty()
    assert large_workspace.read(timelines.ALERTS_TABLE).isEmpty()


def test_power_reading_over_one_day_late_is_routed_to_late_data_table(
    spark, workspace, tmp_path
):
    arrivals = {1.0: at(hours=24), 5.0: at(hours=24, microseconds=1)}
    rows = [
        {"turbine_id": 1, "ts": at(), "power": p, "landed_at": t}
        for p, t in arrivals.items()
    ]
    power_stream = stream_table(spark, write_source_file(tmp_path, POWER, rows), POWER)
    assert_same_rows(
        windows.track_hourly_power(workspace, power_stream), [(1, at(), 1, 1, 1.0, 1.0)]
    )
    assert_same_rows(workspace.read(windows.LATE_POWER_TABLE).select("power"), [(5.0,)])
