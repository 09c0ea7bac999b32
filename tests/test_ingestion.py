"""Tests for ingestion from JSON and Parquet files on disk. All malformed lines are synthetic."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rotorlake.operators.rules import Rule
from rotorlake.plans import landing
from rotorlake.plans.layers import BRONZE_TABLE, GOLD_TABLE
from rotorlake.session import session_settings
from rotorlake.sources.files import list_files
from rotorlake.sources.landing import (
    read_json_lines,
    stream_json_lines,
    stream_status_files,
)
from rotorlake.sources.tables import stream_table
from rotorlake.streaming import declared, evolution, medallion, rejects, sinks, status
from tests.interruptions import run_with_interruptions, uncommit_last_batch
from tests.support import assert_same_rows, at, write_source_file, make_source_df


class LandingZone:
    """Landing directories for JSON sensor files and Parquet status files."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.json = base_dir / "json"
        self.parquet = base_dir / "status"
        self.json.mkdir()
        self.parquet.mkdir()

    def land(self, name, *payloads, days=0):
        (self.json / name).write_text(
            "".join(f"{line}\n" for line in payloads), encoding="utf-8"
        )
        os.utime(self.json / name, (at(days=days).timestamp(),) * 2)

    def land_status(self, name, statuses):
        ids = pa.array(statuses.keys(), pa.int32())
        pq.write_table(
            pa.table({"id": ids, "status": [*statuses.values()]}), self.parquet / name
        )

    def lines(self):
        return stream_json_lines(self.spark, str(self.json))

    def status_files(self):
        return stream_status_files(self.spark, str(self.parquet))


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def rows_per_batch(table):
    """Return the row count of each micro-batch in the file sink's metadata log."""
    logs = sorted(
        Path(table.folder.removeprefix("file:"), "_spark_metadata").glob("[0-9]*")
    )
    batches = [map(json.loads, log.read_text().splitlines()[1:]) for log in logs]
    return [
        sum(pq.read_metadata(file["path"]).num_rows for file in files)
        for files in batches
    ]


def test_bronze_ingests_two_files_per_batch_exactly_once(workspace, zone):
    for i in range(5):
        zone.land(f"{i}.json", f'{{"ID":{i}}}', days=i)
    medallion.ingest_bronze(workspace, zone.lines())
    uncommit_last_batch(workspace, BRONZE_TABLE)
    zone.land("very-old.json", '{"ID":5}', days=-400)
    bronze_table = medallion.ingest_bronze(workspace, zone.lines())
    assert rows_per_batch(bronze_table) == [2, 2, 1, 1]
    assert_same_rows(
        workspace.read(BRONZE_TABLE).select("id"), [(n,) for n in range(6)]
    )


def test_medallion_loads_incrementally_and_reprocesses_after_reset(
    spark, workspace, zone
):
    def run_pipeline():
        layer_stats = medallion.run_medallion(
            workspace, zone.lines(), zone.status_files()
        )
        return [(layer.rows_added, layer.rows_total) for layer in layer_stats]

    assert run_pipeline() == [(0, 0)] * 3
    zone.land("a.json", '{"ID":1}', '{"ID":2}', '{"ID":', '{"SPEED":1}', "")
    zone.land_status("a.parquet", {1: "healthy"})
    assert run_pipeline() == [(4, 4), (2, 2), (2, 2)]
    zone.land("b.json", '{"ID":1}', '{"ID":2}')
    zone.land_status("b.parquet", {1: "damaged", 2: "healthy"})
    assert run_pipeline() == [(2, 6), (2, 4), (3, 5)]
    assert run_pipeline() == [(0, 6), (0, 4), (0, 5)]
    assert workspace.read(GOLD_TABLE).filter("status IS NULL").count() == 1
    workspace.reset_layers()
    assert not workspace.has(GOLD_TABLE)
    assert run_pipeline() == [(6, 6), (4, 4), (6, 6)]
    assert spark.streams.active == []


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, large_workspace, tmp_path
):
    for _ in range(4):
        source_dir = write_source_file(
            tmp_path, "sensor_readings", [{"id": n, "ts": at()} for n in range(5000)]
        )
    silver_stream = stream_table(spark, source_dir, "sensor_readings")
    empty_status_df = make_source_df(spark, "turbine_status", [])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        gold_table = medallion.label_gold(
            large_workspace, silver_stream, empty_status_df
        )
    assert (
        len(gold_table.version().folders) == 1
        and len(gold_table.read().inputFiles()) > 1
    )


def test_new_consumer_reads_full_history_or_fails_on_missing_files(workspace, zone):
    for i in range(3):
        zone.land(f"{i}.json", f'{{"ID":{i}}}')
        bronze_table = medallion.ingest_bronze(workspace, zone.lines())
    target_table = sinks.append_to_table(workspace, "copy", bronze_table.stream())
    assert_same_rows(target_table.read().select("id"), [(0,), (1,), (2,)])
    Path(bronze_table.read().inputFiles()[0].removeprefix("file://")).unlink()
    with pytest.raises(FileNotFoundError, match="lacks 1 of its files"):
        sinks.append_to_table(workspace, "later_copy", bronze_table.stream())


def test_interrupted_medallion_run_does_not_lose_or_duplicate_rows(workspace, zone):
    for i in range(3):
        zone.land(f"{i}.json", f'{{"ID":{i}}}')
    zone.land_status("a.parquet", {1: "healthy"})
    run_with_interruptions(
        workspace,
        lambda ws: medallion.run_medallion(ws, zone.lines(), zone.status_files()),
    )
    gold_df = workspace.read(GOLD_TABLE).select("id", "status")
    assert_same_rows(gold_df, [(0, None), (1, "healthy"), (2, None)])


def test_lines_are_quarantined_and_recovered_exactly_once(workspace, zone):
    zone.land("a.json", '{"ID":1}', "cut", "cut", '{"ID":"2","SPEED":"1.5"}')
    rejects.quarantine_rejected_lines(workspace, zone.lines())
    rejects.recover_quarantined_lines(workspace)
    zone.land("b.json", '{"ID":3,"oil":1}', '{"ID":"4","SPEED":"fast"}')
    counts_df = (
        rejects.quarantine_rejected_lines(workspace, zone.lines())
        .groupBy("reason")
        .count()
    )
    assert_same_rows(
        counts_df, [("malformed", 2), ("wrong_type", 2), ("unknown_key", 1)]
    )
    assert_same_rows(
        rejects.recover_quarantined_lines(workspace).select("id", "speed"),
        [(2, 1.5), (3, None)],
    )


def test_bronze_schema_evolution_handles_keys_arriving_mid_run(
    workspace, zone, monkeypatch
):
    zone.land("a.json", '{"ID":1}')
    evolution.ingest_widening(workspace, zone.lines())
    uncommit_last_batch(workspace, BRONZE_TABLE)
    zone.land("b.json", '{"ID":2,"oil":7,"ts":"x"}', days=1)

    def land_then_append(*args):
        zone.land("c.json", '{"ID":3,"OIL":"low"}', '{"ID":4,"third":1}', days=2)
        return sinks.append_to_table(*args)

    monkeypatch.setattr(evolution, "append_to_table", land_then_append)
    assert_same_rows(
        evolution.added_columns(evolution.ingest_widening(workspace, zone.lines())),
        [("OIL", "b.json", 2, 2), ("TS", "b.json", 1, 3), ("THIRD", "c.json", 1, 3)],
    )
    assert_same_rows(
        workspace.read(BRONZE_TABLE)
        .filter("NOT rescued")
        .select("id", "OIL", "TS_2", "THIRD"),
        [
            (1, None, None, None),
            (2, "7", "x", None),
            (3, "low", None, None),
            (4, None, None, "1"),
        ],
    )


def test_schema_evolution_adds_columns_for_1500_new_keys(workspace, zone):
    for start in (1000, 0, 500):
        lines = [f'{{"ID":1,"k{n}":{n}}}' for n in range(start, start + 500)]
        zone.land(f"{start}.json", *lines)
    added_df = evolution.added_columns(
        evolution.ingest_widening(workspace, zone.lines())
    )
    assert_same_rows(
        added_df, [(f"K{n}", f"{n - n % 500}.json", 1, 1499) for n in range(1500)]
    )


def test_status_load_is_idempotent_until_table_is_replaced(workspace, zone):
    zone.land_status("a.parquet", {1: "healthy"})
    assert status.load_status(workspace, zone.status_files()) == (1, 1)
    zone.land_status("same-content.parquet", {1: "healthy"})
    assert status.load_status(workspace, zone.status_files()) == (2, 1)
    assert status.load_status(workspace, zone.status_files()) == (3, 0)
    status.replace_status_table(workspace)
    assert workspace.read(status.STATUS_TABLE).isEmpty()
    assert status.load_status(workspace, zone.status_files()) == (1, 2)


def test_declared_tables_run_in_dependency_order_and_count_each_batch_once(
    spark, workspace, zone
):
    datasets = declared.TURBINE_DATASETS[::-1]

    def run_pipeline(workspace):
        streams = {"landing_lines": zone.lines(), "status_files": zone.status_files()}
        declared.run_declared_datasets(workspace, datasets, streams)
        return declared.rule_totals(workspace, datasets).drop(
            "rule_name", "on_violation"
        )

    assert_same_rows(
        run_pipeline(workspace),
        [(name, 0, 0, 0) for name in ("bronze", "silver", "gold")],
    )
    zone.land("a.json", '{"ID":1}', '{"ID":2}', '{"ID":"3"}')
    zone.land_status("a.parquet", {1: "healthy"})
    totals_df = run_with_interruptions(workspace, run_pipeline)
    assert_same_rows(
        totals_df, [("bronze", 2, 1, 3), ("silver", 2, 0, 2), ("gold", 1, 1, 1)]
    )
    gold_table = spark.catalog.getTable(workspace.name("declared_gold"))
    assert gold_table.description == datasets[0].comment


def test_dataset_without_lookups_counts_dropped_rows(workspace, zone):
    bronze = replace(
        declared.TURBINE_DATASETS[0], rules=(Rule("known", "id > 0", "drop"),)
    )
    zone.land("a.json", '{"ID":1}', '{"ID":-1}', "{}")
    declared.run_declared_datasets(workspace, [bronze], {"landing_lines": zone.lines()})
    totals_df = declared.rule_totals(workspace, [bronze])
    assert_same_rows(totals_df, [("bronze", "known", "drop", 1, 2, 1)])
    assert_same_rows(workspace.read(bronze.table_name).select("id"), [(1,)])


def test_dataset_with_unknown_source_raises(workspace):
    invalid_dataset = replace(declared.TURBINE_DATASETS[1], source="nowhere")
    with pytest.raises(ValueError, match="nowhere"):
        declared.run_declared_datasets(workspace, [invalid_dataset], {})


def test_inferred_schema_is_persisted_evolved_and_enforced(spark, workspace, zone):
    def ingest():
        evolution.ingest_inferred(
            workspace, read_json_lines(spark, str(zone.json)), zone.lines()
        )
        return workspace.read(evolution.INFERRED_TABLE)

    zone.land("z.json", '{"n":1,"tags":["a"]}', days=0)
    assert ingest().dtypes[-2:] == [("N", "bigint"), ("TAGS", "array<string>")]
    uncommit_last_batch(workspace, evolution.INFERRED_TABLE)
    invalid_lines = ['{"n":2.5,"later":true}', '{"n":3,"N":null}', "cut"]
    zone.land("a.json", '{"n":2,"later":7}', *invalid_lines, days=-1)
    assert_same_rows(
        ingest().select("N", "LATER", "rescued_data"),
        [(1, None, None), (2, "7", None), (None, "true", invalid_lines[0])]
        + [(None, None, line) for line in invalid_lines[1:]],
    )


def test_landed_files_can_be_listed_and_queried(spark, zone):
    zone.land("a.json", '{"ID":1,"note":"é"}', "cut")
    files_df = list_files(spark, str(zone.json)).drop("path")
    assert_same_rows(files_df, [(25, at())])
    landing.register_incoming_view(read_json_lines(spark, str(zone.json)))
    incoming_df = spark.sql(f"SELECT * FROM {landing.INCOMING_VIEW}")
    assert_same_rows(incoming_df, [(1, "é", None), (None, None, "cut")])


def test_all_streams_can_be_stopped(spark, zone, tmp_path):
    zone.lines().writeStream.start(
        format="noop", checkpointLocation=str(tmp_path / "progress")
    )
    sinks.stop_streams(spark)
    assert spark.streams.active == []
