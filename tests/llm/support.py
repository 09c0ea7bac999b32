"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.sources.tables import create_local_df
from tests.support import assert_same_rows, get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus names that need quoting.
CLASHING_COLUMNS = """
    band block component_id count digest end gap high host key kind length licences low n_bytes
    n_shingles n_tokens n_words name original path pivot position rank rule score sentences shard
    signature size slot spans start taken target tile value vector verdict weight lang_pred a.b
""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CLASHING_COLUMNS` that is not already present."""
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add clashing columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    padded_rows = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return with_clashing_columns(create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA))


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words. Texts from different seeds rarely share a word."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def read_dataset_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that types and rows match a DuckDB query over the corpus, for the query's columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        expected: pa.Table = connection.sql(sql).to_arrow_table()
    actual = actual_df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
