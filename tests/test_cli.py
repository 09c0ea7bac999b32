"""Tests for the CLI. Each command starts with an empty catalog to simulate a new process."""

import uuid

import pytest

from rotorlake.cli import COMMANDS, main
from rotorlake.plans.dashboards import WIND_ROSE_SQL
from rotorlake.streaming.medallion import INGESTED_GOLD_BRIEF_SQL
from rotorlake.streaming.timelines import REPORTING_SESSIONS_SQL
from tests.support import assert_matches_sql, assert_same_rows, write_source_file


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys, monkeypatch):
    """Provide a command runner that returns the output DataFrame, or stdout if there is none."""
    monkeypatch.setattr("rotorlake.cli.build_session", spark.newSession)

    def run_command(*command):
        run_name = f"run_{uuid.uuid4().hex}"
        paths = {
            "data": odd_dir,
            "root": tmp_path / "root",
            "output": tmp_path / run_name,
        }
        options = [f"--{key}={path}" for key, path in paths.items()]
        main([*options, f"--database={run_name}", "--log-level=OFF", *command])
        if paths["output"].exists():
            return spark.read.parquet(str(paths["output"]))
        return capsys.readouterr().out.strip()

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out


def test_report_writes_full_result(run, odd_dir):
    assert_matches_sql(run("report", "wind_rose"), WIND_ROSE_SQL, odd_dir)


def test_live_table_resumes_after_restart(run, odd_dir):
    run("live", "sessions")
    assert_matches_sql(run("live", "sessions"), REPORTING_SESSIONS_SQL, odd_dir)


def test_sensor_extract_can_be_landed_and_ingested(run):
    landing_dir = run("land", "--files", "3")
    row_counts_df = run("ingest", "--landing", landing_dir).filter("layer <> 'gold'")
    assert_same_rows(row_counts_df, [("bronze", 5, 5), ("silver", 2, 2)])


def test_gold_table_supports_ingest_delete_restore_and_query(run, odd_dir):
    run("setup")
    run("ingest")
    run("setup")
    assert run("ingest").filter("rows_added > 0").isEmpty()
    assert "DELETE" in run("delete-before", "2020-07-01")
    assert_same_rows(run("diff", "1", "2").select("id", "difference"), [(1, "deleted")])
    assert "RESTORE" in run("restore", "1")
    gold_df = run("sql", "SELECT id, ts, an3, speed, status FROM turbine_gold")
    assert_matches_sql(gold_df, INGESTED_GOLD_BRIEF_SQL, odd_dir)
    run("dashboard", "--ingested")
    live_df = run("live", "daily-speed", "--ingested").drop("readings")
    assert_same_rows(live_df, run("sql", "SELECT * FROM panel_daily_speed"))


def test_dashboard_reflects_pipeline_run_on_source_directories(run, tmp_path):
    payloads = {
        "sensor": '{"ID":1,"TIMESTAMP":"2020-07-01","SPEED":2}',
        "power": '{"turbine_id":1,"date":"2020-07-01","power":7,"wind_direction":90}',
    }
    sensor_dir, power_dir, status_dir = (
        tmp_path / name for name in (*payloads, "turbine_status.parquet")
    )
    for name, payload in payloads.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text(payload)
    write_source_file(tmp_path, "turbine_status", [{"id": 2, "status": "healthy"}])
    run("setup", f"--power={power_dir}", f"--status={status_dir}")
    run("ingest", f"--landing={sensor_dir}", f"--status={status_dir}")
    write_source_file(tmp_path, "turbine_status", [{"id": 1, "status": "arrived late"}])
    run("ingest", f"--landing={sensor_dir}", f"--status={status_dir}")
    run("backfill")
    expected = [
        ("daily_speed", "2020-07-01", 2.0),
        ("power_daily", "2020-07-01", 7.0),
        ("wind_rose", "E", 7.0),
        ("fleet_status", "arrived late", 1.0),
        (
            "forecast_accuracy",
            "all",
            run("train", "--depths", "3").first().dashboard_accuracy,
        ),
    ]
    assert_same_rows(run("dashboard", "--ingested"), expected)
    assert_same_rows(
        run("run-all", *map(str, (sensor_dir, power_dir, status_dir)), "--depths", "3"),
        expected,
    )


def test_trained_model_is_callable_from_sql_in_new_session(run):
    assert run("train", "--depths", "3").first().promoted
    forecast_expr = (
        "get_turbine_status(struct(an3, an4, an5, an6, an7, an8, an9, an10))"
    )
    query = f"SELECT every({forecast_expr} <=> status_forecast) AS same FROM turbine_ml_predictions"
    assert run("sql", query).first().same
