"""Shared helpers for corpus tables and tokenizer files, and the operators' word pattern."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the corpus table at `<data_dir>/<table_name>.parquet`, either a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key from `doc_id` and a hash of the text and `extra_cols`."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(null_to_empty(), *extra_cols).alias("content")
    )
