"""Helpers that build small source tables and compare results."""

import math
import os
import uuid
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rotorlake.schemas import SOURCE_TABLES
from rotorlake.sources.tables import create_local_df

START = datetime(2020, 7, 1, tzinfo=UTC)


def get_dataset_dir(scale: str) -> str:
    """Return the directory of the supplied test dataset for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2020-07-01 00:00 UTC."""
    return START + timedelta(**offset)


def write_source_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to a source table and return data_dir. Omitted columns are null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(SOURCE_TABLES[table])
    )
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a source table's schema. Omitted columns are null."""
    schema = SOURCE_TABLES[table]
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def landing_lines(
    payloads: Iterable[str], file_name: str = "a.json", **offset: float
) -> list[dict]:
    """Build the rows for a single landing file, with one line per payload."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": at(**offset),
            "payload": payload,
        }
        for line_no, payload in enumerate(payloads, start=1)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in data_dir."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            if table in sql:
                path = Path(data_dir) / f"{table}.parquet"
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def query_finite_rows(sql: str, columns: Iterable[str], data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query and return the rows where all the given columns are finite."""
    predicate = " AND ".join(f"isfinite({name})" for name in columns)
    return run_sql(f"FROM ({sql}) WHERE {predicate}", data_dir).to_pandas()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def _row_sort_key(row: tuple) -> tuple:
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    rounded = [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples with UTC timestamps, sorted in a canonical order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    utc_rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    ]
    return sorted(utc_rows, key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, expected)
