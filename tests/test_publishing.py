"""Tests for batch jobs that write tables: setup, registration, conversion and dashboards."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rotorlake.plans import conversion, dashboards, provisioning
from rotorlake.plans.corrections import get_or_create_gold
from rotorlake.plans.layers import GOLD_TABLE, gold_table
from rotorlake.session import CHECKPOINT_DIR, truncate_lineage
from rotorlake.sources import extracts
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.workspace import Workspace
from tests.support import assert_same_rows


def test_truncate_lineage_uses_configured_checkpoint_dir(spark):
    (file,) = truncate_lineage(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file


def test_table_can_be_overwritten_from_itself(spark, workspace):
    original_df = workspace.overwrite("numbers", spark.range(3))
    assert_same_rows(
        workspace.overwrite("numbers", original_df.filter("id > 0")), [(1,), (2,)]
    )
    renamed_df = workspace.overwrite(
        "numbers", workspace.read("numbers").toDF("number")
    )
    assert (renamed_df.columns, renamed_df.count()) == (["number"], 2)


def test_overwrite_rejects_managed_table(spark, workspace):
    spark.range(3).write.saveAsTable(workspace.name("theirs"))
    with pytest.raises(ValueError, match="managed"):
        workspace.overwrite("theirs", spark.range(1))
    assert workspace.read("theirs").count() == 3


def test_attach_registers_existing_tables_in_another_database(
    spark, workspace, odd_dir
):
    workspace.overwrite("kept", spark.range(3))
    workspace.overwrite("dropped", spark.range(3))
    workspace.drop("dropped")
    gold_count = get_or_create_gold(workspace, odd_dir).version().row_count
    other = Workspace.open(spark, f"{workspace.database}_other", workspace.root)
    other.attach()
    assert (other.read("kept").count(), other.read(GOLD_TABLE).count()) == (
        3,
        gold_count,
    )
    assert not other.has("dropped")


def test_setup_drops_layers_only_on_reset(spark, workspace, odd_dir):
    def run_setup(**options):
        sources = provisioning.read_setup_sources(spark, odd_dir)
        return provisioning.set_up_workspace(
            spark, workspace.database, workspace.root, sources, **options
        )

    assert run_setup()
    get_or_create_gold(workspace, odd_dir)
    assert not run_setup() and workspace.has(GOLD_TABLE)
    assert run_setup(reset=True) and not workspace.has(GOLD_TABLE)
    assert gold_table(workspace).read().isEmpty()


def test_folders_are_registered_in_place_without_replacing_tables(
    spark, workspace, tmp_path
):
    first_path = str(tmp_path / "it's first")
    second_path = str(tmp_path / "second")
    spark.range(2).write.parquet(first_path)
    spark.range(5).write.parquet(second_path)
    provisioning.register_folders(workspace, {"a": first_path})
    row_counts_df = provisioning.register_folders(
        workspace, {"a": second_path, "b": second_path}
    )
    assert_same_rows(row_counts_df, [("a", 2), ("b", 5)])
    assert all(second_path in file for file in workspace.read("b").inputFiles())


def test_failed_refresh_preserves_all_previous_panels(spark, workspace):
    dashboards.publish_panels(workspace, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).select(
        F.raise_error("a task fails").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException):
        dashboards.publish_panels(workspace, {"a": spark.range(2), "b": failing_df})
    assert [
        panel.count() for panel in dashboards.register_panel_tables(workspace).values()
    ] == [1, 1]
    dashboards.publish_panels(workspace, {"a": spark.range(3), "b": spark.range(4)})
    assert [workspace.read(f"panel_{name}").count() for name in "ab"] == [3, 4]


def test_csv_conversion_infers_types_and_overwrites_on_rerun(
    spark, workspace, tmp_path
):
    def convert_csv(csv_text):
        (tmp_path / "extract.csv").write_text(csv_text)
        df = extracts.read_csv(spark, str(tmp_path / "extract.csv"))
        return conversion.convert(
            workspace, dict.fromkeys(["power", "status", "../Other"], df)
        )

    convert_csv("n,day\n1,2020-07-01\n")
    profile_df = convert_csv("n,day\n1.5,2020-07-01\n2,\n").drop("extract_name")
    assert_same_rows(profile_df, [("n", "double", 2, 2), ("day", "date", 2, 1)] * 3)
    for name, file_format in {"power": "json", "status": "parquet"}.items():
        export_dir = f"{workspace.root}/exports/{conversion.extract_target(name)}"
        assert spark.read.load(export_dir, format=file_format).count() == 2
    assert workspace.read(conversion.extract_target("../Other")).count() == 2


def test_conversion_keeps_irregularly_named_columns_and_skips_headerless_files(
    spark, workspace
):
    lines = [("a", 1, "x,X,,a.b"), ("a", 2, "1,b,2.5,"), ("headless", 2, "1,2,3,4")]
    lines_df = create_local_df(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    raw_extracts = extracts.split_extracts(
        lines_df.withColumn("extract_name", F.lit("odd"))
    )
    assert_same_rows(
        conversion.convert(workspace, raw_extracts).drop("extract_name", "filled_rows"),
        [
            ("x", "integer", 1),
            ("X", "string", 1),
            ("_c2", "double", 1),
            ("a.b", "string", 1),
        ],
    )


def test_land_readings_overwrites_same_path_on_rerun(spark, workspace, odd_dir):
    readings = read_table(spark, odd_dir, "sensor_readings")
    (path,) = {
        conversion.land_readings(workspace, readings.limit(n), files=2) for n in (10, 3)
    }
    assert spark.read.json(path, recursiveFileLookup=True).count() == 3


def test_land_readings_writes_requested_file_count_and_omits_nulls(
    spark, workspace, odd_dir
):
    readings = read_table(spark, odd_dir, "sensor_readings")
    landing_dir = Path(
        conversion.land_readings(workspace, readings, files=7).removeprefix("file:")
    )
    lines_per_file = [
        file.read_text().splitlines() for file in landing_dir.glob("*.json")
    ]
    records = [json.loads(line) for lines in lines_per_file for line in lines]
    assert (len(lines_per_file), len(records)) == (7, readings.count())
    assert not any(None in record.values() or "TORQUE" in record for record in records)
