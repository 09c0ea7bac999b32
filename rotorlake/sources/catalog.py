"""Catalog DDL helpers. All tables are external, so these statements never modify data files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment_clause(comment: str | None) -> str:
    return f"COMMENT {_sql_literal(comment)}" if comment else ""


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at `location` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(location)}"
    )


def register_folder(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None = None,
    comment: str | None = None,
) -> None:
    """Create an external Parquet table if it does not exist, inferring the schema by default."""
    columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
    storage_clause = f"USING parquet LOCATION {_sql_literal(location)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {columns_ddl} {storage_clause} {_comment_clause(comment)}"
    )


def register_bucketed_folder(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
    partition_cols: Sequence[str] = (),
) -> None:
    """Create an external table over Parquet files already bucketed by `bucket_col`."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
        f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION {_sql_literal(location)}"
    )


def set_table_location(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    comment: str | None = None,
) -> None:
    """Point table `name` at `location`, creating the table if needed.

    If the schema is unchanged, the table stays available throughout. Otherwise it is dropped and
    recreated.
    """
    if spark.catalog.tableExists(name):
        _raise_if_managed(spark, name)
        if spark.table(name).dtypes == [
            (f.name, f.dataType.simpleString()) for f in schema
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(location)}")
            return
        drop_from_catalog(spark, name)
    register_folder(spark, name, location, schema, comment)


def replace_view(
    spark: SparkSession, name: str, query: str, comment: str | None
) -> None:
    """Create or replace a view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} {_comment_clause(comment)} AS {query}")


def drop_from_catalog(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(name):
        _raise_if_managed(spark, name)
        object_type = (
            "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {object_type} {name}")


def _raise_if_managed(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(
            f"{name} is a managed table made elsewhere; replacing it would lose data"
        )
