"""Boundary tests for forecast reports: the early-warning window and score bands."""

from rotorlake.plans.alerts import damage_lead_time
from rotorlake.plans.monitoring import alarm_thresholds
from tests.support import assert_same_rows, at, write_source_file


def test_warning_window_includes_healthy_timestamp_and_excludes_damage_timestamp(
    spark, tmp_path
):
    status_by_hour = {
        -9: "healthy",
        0: "healthy",
        10: "damaged",
        11: "healthy",
        12: "damaged",
    }
    status_rows = [
        {"id": turbine_id, "status": status, "landed_at": at(hours=hours)}
        for turbine_id in (1, 2, 3)
        for hours, status in status_by_hour.items()
    ]
    forecasts = [
        {"id": turbine_id, "ts": at(hours=hours), "status_forecast": "1.0"}
        for turbine_id, hour_offsets in {
            1: (-2, -1, 0, 0),
            2: (8, 9, 10),
            3: (-3, -2, -1),
        }.items()
        for hours in hour_offsets
    ]
    write_source_file(tmp_path, "turbine_status", status_rows)
    report_df = damage_lead_time(
        spark, write_source_file(tmp_path, "status_forecasts", forecasts)
    )
    assert_same_rows(
        report_df.select("id", "moments", "lead_seconds", "outcome"),
        [
            (1, 1, 36_000, "warned"),
            (2, 2, None, "not_warned"),
            (3, 0, None, "unobserved"),
        ],
    )


def test_score_band_lower_bound_is_inclusive(spark, tmp_path):
    scores = [0.29, 0.57, 0.58, 0.699]
    rows = [
        {"version_no": 1, "status": "damaged", "damage_score": score}
        for score in scores
    ]
    bands_df = alarm_thresholds(
        spark, write_source_file(tmp_path, "status_forecasts", rows), bands=100
    )
    assert_same_rows(bands_df.select("threshold"), [(0.29,), (0.57,), (0.58,), (0.69,)])
