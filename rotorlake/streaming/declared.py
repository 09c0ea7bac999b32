"""Declarative pipelines of incremental tables, defined by their inputs and data quality rules."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.operators.rules import CORRECT_SCHEMA, VALID_ID, Rule, passes_drop_rules
from rotorlake.plans.layers import to_gold, to_silver
from rotorlake.schemas import BIGINT, STRING, build_schema
from rotorlake.sources.appended import AppendOnlyTable
from rotorlake.sources.landing import stream_sensor_lines
from rotorlake.sources.payloads import bronze_rows
from rotorlake.sources.tables import create_local_df, stream_table
from rotorlake.sources.versioned import Batch, Change, VersionedTable
from rotorlake.streaming.medallion import (
    INGESTED_BRONZE_SQL,
    INGESTED_GOLD_SQL,
    INGESTED_SILVER_SQL,
)
from rotorlake.streaming.sinks import append_to_table, empty_batch, for_each_batch
from rotorlake.workspace import Workspace

METRICS_TABLE = "declared_rule_counts"

_RULE_COLUMNS = {"dataset": STRING, "rule_name": STRING, "on_violation": STRING}
_COUNT_COLUMNS = {"passed": BIGINT, "failed": BIGINT, "written_rows": BIGINT}
METRICS_SCHEMA = build_schema(**_RULE_COLUMNS, batch_no=BIGINT, **_COUNT_COLUMNS)


@dataclass(frozen=True)
class Dataset:
    """The definition of an incremental table.

    `build` receives the new rows from `source`, followed by the full contents of each table in
    `lookups`. Both refer to other datasets by name; `source` may also name an external stream. A
    dataset with `lookups` is joined per micro-batch and can be used as a lookup, but not a source.
    """

    name: str
    source: str
    build: Callable[..., DataFrame]
    lookups: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    comment: str | None = None

    @property
    def table_name(self) -> str:
        """The dataset's name in the SQL catalog."""
        return f"declared_{self.name}"


TURBINE_DATASETS = (
    Dataset(
        "bronze",
        source="landing_lines",
        build=bronze_rows,
        rules=(CORRECT_SCHEMA,),
        comment="Every sensor line that landed, typed, with what did not fit the schema rescued",
    ),
    Dataset(
        "silver",
        source="bronze",
        build=to_silver,
        rules=(VALID_ID,),
        comment="Clean readings of known turbines, without torque",
    ),
    Dataset(
        "status", source="status_files", build=lambda df: df.select("id", "status")
    ),
    Dataset(
        "gold",
        source="silver",
        build=to_gold,
        lookups=("status",),
        rules=(Rule("valid_id", "status IS NOT NULL", on_violation="drop"),),
        comment="Readings with their turbine's status, for analysis and training",
    ),
)


def dataset_table(
    workspace: Workspace, dataset: Dataset
) -> AppendOnlyTable | VersionedTable:
    """Return the table that stores a declared dataset."""
    return (workspace.versioned if dataset.lookups else workspace.appended)(
        dataset.table_name
    )


def run_declared_datasets(
    workspace: Workspace, datasets: Iterable[Dataset], streams: Mapping[str, DataFrame]
) -> None:
    """Incrementally update all datasets in dependency order."""
    datasets_by_name = {dataset.name: dataset for dataset in datasets}
    dependencies = {
        name: {d.source} - set(streams) | set(d.lookups)
        for name, d in datasets_by_name.items()
    }
    run_order = list(TopologicalSorter(dependencies).static_order())
    if unknown_inputs := set(run_order) - set(datasets_by_name):
        raise ValueError(
            f"inputs that are neither a dataset nor a stream: {sorted(unknown_inputs)}"
        )
    sources = {dataset.source for dataset in datasets_by_name.values()} - set(streams)
    if invalid_sources := [name for name in sources if datasets_by_name[name].lookups]:
        raise ValueError(
            f"datasets with lookups cannot be streamed from: {sorted(invalid_sources)}"
        )
    tables = {
        name: dataset_table(workspace, dataset)
        for name, dataset in datasets_by_name.items()
    }
    metrics_table = workspace.versioned(METRICS_TABLE).create(METRICS_SCHEMA)
    try:
        for dataset in map(datasets_by_name.get, run_order):
            name = dataset.source
            source_df = streams[name] if name in streams else tables[name].stream()
            if lookup_dfs := [tables[lookup].read() for lookup in dataset.lookups]:
                _join_batches(workspace, dataset, source_df, lookup_dfs, metrics_table)
            else:
                _append_stream(workspace, dataset, source_df, metrics_table)
    finally:
        metrics_table.expose()


def _append_stream(
    workspace: Workspace,
    dataset: Dataset,
    source_df: DataFrame,
    metrics_table: VersionedTable,
) -> None:
    """Write the dataset with the file sink and record rule metrics under a separate checkpoint."""
    transformed_df = dataset.build(source_df)
    name = dataset.table_name
    rules = dataset.rules
    table = append_to_table(
        workspace,
        name,
        transformed_df.filter(passes_drop_rules(rules)),
        dataset.comment,
    )

    def record_metrics(batch_df: DataFrame, batch: Batch) -> None:
        counts = _rule_counts(batch_df, rules)
        metrics_table.append(
            _metric_rows(workspace.spark, dataset, batch.number, counts), batch
        )

    if rules:
        # If no rule drops rows, compute metrics from the written files to avoid parsing twice.
        validation_df = (
            transformed_df if any(rule.drops for rule in rules) else table.stream()
        )
        for_each_batch(
            workspace, f"{name}-rules", validation_df, record_metrics, tables=()
        )


def _join_batches(
    workspace: Workspace,
    dataset: Dataset,
    source_df: DataFrame,
    lookup_dfs: list[DataFrame],
    metrics_table: VersionedTable,
) -> None:
    """Transform each micro-batch once, storing its rule counts in the commit to reuse on replay."""
    table = workspace.versioned(dataset.table_name)
    table.create(
        dataset.build(empty_batch(source_df), *lookup_dfs).schema,
        comment=dataset.comment,
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        base = table.version()
        if not base.has_applied(batch):
            transformed_df = dataset.build(batch_df, *lookup_dfs)
            with table.write_except(
                base, transformed_df, ~passes_drop_rules(dataset.rules)
            ) as (staged, dropped_df):
                validation_df = table.scan(staged.folders, staged.schema).union(
                    dropped_df
                )
                counts = _rule_counts(validation_df, dataset.rules)
            table.commit(
                base,
                Change("WRITE", staged.row_count, metrics=counts),
                staged,
                batch=batch,
            )
        counts = table.change_made_by(batch).metrics
        metrics_table.append(
            _metric_rows(workspace.spark, dataset, batch.number, counts), batch
        )

    for_each_batch(workspace, dataset.table_name, source_df, process_batch, [table])


def _rule_counts(df: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    counts = {f"passed {rule.name}": F.count_if(rule.passes()) for rule in rules}
    counts |= {"tested": F.count("*"), "written": F.count_if(passes_drop_rules(rules))}
    return dict(zip(counts, df.agg(*counts.values()).first(), strict=True))


def _metric_rows(
    spark: SparkSession,
    dataset: Dataset,
    batch_no: int | None,
    counts: Mapping[str, int],
) -> DataFrame:
    rows = []
    for rule in dataset.rules:
        passed = counts.get(f"passed {rule.name}", 0)
        metric_values = (
            passed,
            counts.get("tested", 0) - passed,
            counts.get("written", 0),
        )
        rows.append(
            (dataset.name, rule.name, rule.on_violation, batch_no, *metric_values)
        )
    return create_local_df(spark, rows, METRICS_SCHEMA)


def rule_totals(workspace: Workspace, datasets: Iterable[Dataset]) -> DataFrame:
    """Sum each rule's counts across all batches, reporting zeros if it has evaluated no rows."""
    metrics_df = workspace.versioned(METRICS_TABLE).read()
    for dataset in datasets:
        metrics_df = metrics_df.unionByName(
            _metric_rows(workspace.spark, dataset, None, {})
        )
    return metrics_df.groupBy(*_RULE_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def run_turbine_datasets(
    workspace: Workspace, lines: DataFrame, status_df: DataFrame
) -> None:
    """Update the four turbine datasets from streams of landing lines and status files."""
    streams = {"landing_lines": lines, "status_files": status_df}
    run_declared_datasets(workspace, TURBINE_DATASETS, streams)


def _run_on_sources(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark)
    lines = stream_sensor_lines(spark, data_dir)
    run_turbine_datasets(
        workspace, lines, stream_table(spark, data_dir, "turbine_status")
    )
    return workspace


def declared_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declarative pipeline and return gold, which contains only labelled readings."""
    return _run_on_sources(spark, data_dir).read("declared_gold")


def declared_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declarative pipeline and return each rule's totals from the metrics table.

    Rows that violate a `warn` rule are still written; rows that violate a `drop` rule are
    filtered out.
    """
    return rule_totals(_run_on_sources(spark, data_dir), TURBINE_DATASETS)


# Equivalent DuckDB SQL, used by the tests as a reference for the Spark jobs.

DECLARED_GOLD_SQL = f"""
SELECT * EXCLUDE (file_name) FROM ({INGESTED_GOLD_SQL}) WHERE status IS NOT NULL
"""

RULE_TOTALS_SQL = f"""
SELECT 'bronze' AS dataset, 'correct_schema' AS rule_name, 'warn' AS on_violation,
       count(*) FILTER (NOT rescued) AS passed, count(*) FILTER (rescued) AS failed,
       count(*) AS written_rows
FROM ({INGESTED_BRONZE_SQL})
UNION ALL SELECT 'silver', 'valid_id', 'warn', count(*), 0, count(*) FROM ({INGESTED_SILVER_SQL})
UNION ALL SELECT 'gold', 'valid_id', 'drop', count(status), count(*) - count(status), count(status)
FROM ({INGESTED_GOLD_SQL})
"""
