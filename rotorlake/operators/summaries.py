"""Append-only incremental aggregates, where the cost of a batch scales with its own size.

The table stores any number of partial aggregates per key. They are merged on read, or permanently
by `compact_summary` in a separate job. Retractable rows are the special case where all columns form
the key and the only aggregate is the row count, `COPIES`.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rotorlake.operators import revisions
from rotorlake.schemas import BIGINT
from rotorlake.sources.versioned import (
    ANY_DAY,
    Batch,
    Version,
    VersionedTable,
    day_of_folder,
)

COPIES = "copies"

_AGGREGATE_METADATA_KEY = "combined_by"


def create_summary_table(
    table: VersionedTable,
    schema: StructType,
    day_column: str,
    aggregates: Mapping[str, str],
    metric_exprs: Sequence[str] = (),
    condition: str = "true",
) -> VersionedTable:
    """Create a table whose `aggregates` merge by 'sum', 'min' or 'max', keyed by its other columns.

    A SQL view with the table's name exposes the keys that satisfy `condition`, along with
    `metric_exprs`. Both are SQL expressions over the merged aggregates.
    """
    keys = [name for name in schema.names if name not in aggregates]
    agg_exprs = [f"{agg_fn}({name}) AS {name}" for name, agg_fn in aggregates.items()]
    agg_sql = f"SELECT {', '.join([*keys, *agg_exprs])} FROM stored GROUP BY {', '.join(keys)}"
    view_sql = (
        f"SELECT {', '.join([*keys, *metric_exprs])} FROM ({agg_sql}) WHERE {condition}"
    )
    field_metadata = {
        name: {_AGGREGATE_METADATA_KEY: agg_fn} for name, agg_fn in aggregates.items()
    }
    fields = [
        StructField(f.name, f.dataType, metadata=field_metadata.get(f.name))
        for f in schema
    ]
    return table.create(StructType(fields), day_column, view=view_sql)


def create_revisable_table(
    table: VersionedTable, schema: StructType, day_column: str
) -> VersionedTable:
    """Create a table of distinct rows that `replace_rows` can retract."""
    schema_with_count = StructType([*schema, StructField(COPIES, BIGINT)])
    return create_summary_table(
        table, schema_with_count, day_column, {COPIES: "sum"}, condition=f"{COPIES} > 0"
    )


def merge_partial_aggregates(
    table: VersionedTable, partials_df: DataFrame
) -> DataFrame:
    """Merge the given partial aggregates into one row per key, dropping rows that cancel out."""
    schema = table.version(0).schema
    aggregates = {
        f.name: f.metadata[_AGGREGATE_METADATA_KEY]
        for f in schema
        if _AGGREGATE_METADATA_KEY in f.metadata
    }
    if not aggregates:
        raise ValueError(f"{table.root} holds no partial results")
    keys = [name for name in schema.names if name not in aggregates]
    agg_exprs = [
        F.call_function(agg_fn, F.col(name)).alias(name)
        for name, agg_fn in aggregates.items()
    ]
    merged_df = partials_df.groupBy(*keys).agg(*agg_exprs)
    return merged_df.filter(F.col(COPIES) != 0) if COPIES in aggregates else merged_df


def replace_rows(
    table: VersionedTable, old_df: DataFrame, new_df: DataFrame, batch: Batch
) -> Version:
    """Append the net changes that replace a revisable table's stored rows `old_df` with `new_df`."""
    retractions_df = old_df.withColumn(COPIES, -F.col(COPIES))
    changes_df = retractions_df.unionByName(new_df.withColumn(COPIES, F.lit(1)))
    return table.append(merge_partial_aggregates(table, changes_df), batch)


def compact_summary(table: VersionedTable) -> Version:
    """Compact the days written by multiple batches to one row per key."""
    folder_counts = Counter(map(day_of_folder, table.version().folders))
    days = (
        None
        if ANY_DAY in folder_counts
        else [day for day, count in folder_counts.items() if count > 1]
    )
    if days == [] or folder_counts.total() < 2:
        return table.version()
    return revisions.overwrite(
        table, merge_partial_aggregates(table, table.read(days=days)), days
    )
