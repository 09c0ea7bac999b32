"""Parse CSV extracts into string columns and infer column types from all rows."""

import csv
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions import text
from rotorlake.functions.names import (
    make_unique_names,
    quoted,
    alias_with_source_name,
    get_column_mapping,
)
from rotorlake.operators.lookup import join_lookup, with_size_stats
from rotorlake.sizing import repartition_if_small

# Candidate column types in order of preference, each with its string parser.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "integer": text.to_integer,
    "double": text.to_decimal_number,
    "date": text.to_date,
    "timestamp": text.to_instant,
}
FALLBACK_TYPE = "string"

# Type widening: every value of the narrower type is also valid for the wider one.
_TYPE_PROMOTIONS = {"integer": "double", "date": "timestamp"}

# Backslash is not an escape character in these files.
_CSV_OPTIONS = {"escape": '"'}


def is_data_line() -> Column:
    """Return a predicate that matches data rows, excluding headers and blank lines."""
    return (F.col("line_no") > 1) & text.has_text("line_text")


def with_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Add `fields`, a line's first `num_fields` CSV values. Empty and missing values are null."""
    names = [f"field_{position}" for position in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in names)
    parsed_df = lines.withColumn(
        "fields", F.from_csv("line_text", schema, _CSV_OPTIONS)
    )
    return parsed_df.withColumn(
        "fields", F.array(*[f"fields.{name}" for name in names])
    )


def _column_names(header: str) -> list[str]:
    """Parse a header, suffixing empty or duplicate names with their index so no column is lost."""
    names = []
    for position, name in enumerate(next(csv.reader([header]))):
        names.append(name if name and name not in names else f"{name}_c{position}")
    return names


def split_extracts(lines: DataFrame) -> dict[str, DataFrame]:
    """Split raw lines into one all-string DataFrame per extract, unioning files by column name.

    Only distinct headers are collected to the driver. Files without a header are skipped.
    """
    header_lines = lines.filter((F.col("line_no") == 1) & text.has_text("line_text"))
    header = F.col("line_text").alias("header")
    headers_df = with_size_stats(
        header_lines.select("extract_name", "file_name", header)
    )
    headers_by_extract = defaultdict(list)
    for row in sorted(headers_df.select("extract_name", "header").distinct().collect()):
        headers_by_extract[row.extract_name].append(row.header)

    def parse_extract(name: str) -> DataFrame:
        in_extract = F.col("extract_name") == name
        header_index = (
            F.array_position(F.lit(headers_by_extract[name]), F.col("header")) - 1
        ).cast("int")
        df = join_lookup(
            lines.filter(in_extract & is_data_line()).drop("extract_name"),
            headers_df.filter(in_extract).select(
                "file_name", header_index.alias("layout_no")
            ),
            ["file_name"],
            "inner",
        )
        return _align_columns_by_name(
            repartition_if_small(df), list(map(_column_names, headers_by_extract[name]))
        )

    return {name: parse_extract(name) for name in headers_by_extract}


def _align_columns_by_name(df: DataFrame, headers: list[list[str]]) -> DataFrame:
    def get_field(column: str) -> Column:
        positions = [
            header.index(column) if column in header else -1 for header in headers
        ]
        return F.get("fields", F.get(F.lit(positions), F.col("layout_no")))

    columns = list(dict.fromkeys(column for header in headers for column in header))
    name_pairs = zip(columns, make_unique_names(columns), strict=True)
    return with_fields(df, max(map(len, headers))).select(
        *[
            alias_with_source_name(get_field(column), name, column)
            for column, name in name_pairs
        ]
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header into an all-string DataFrame, as `split_extracts` does."""
    df = spark.read.csv(path, header=True, enforceSchema=False, **_CSV_OPTIONS)
    return df.select(
        *[
            alias_with_source_name(F.col(quoted(name)), name, name)
            for name in df.columns
        ]
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the first type that matches all non-null values of each string column, in one scan."""
    value = F.col("value")
    type_matches = [
        F.when(parse(value).isNotNull(), type_name)
        for type_name, parse in TYPE_PARSERS.items()
    ]
    observed_types_df = (
        df.select(
            F.posexplode(F.array(*map(quoted, df.columns))).alias("position", "value")
        )
        .filter(value.isNotNull())
        .select("position", F.coalesce(*type_matches, F.lit(FALLBACK_TYPE)))
        .distinct()
    )
    types_by_position = defaultdict(set)
    for position, type_name in observed_types_df.collect():
        types_by_position[position].add(type_name)
    return {
        name: _common_type(types_by_position[position])
        for position, name in enumerate(df.columns)
    }


def _common_type(type_names: set[str]) -> str:
    if len(type_names) > 1:
        type_names = {
            _TYPE_PROMOTIONS.get(type_name, type_name) for type_name in type_names
        }
    return next(iter(type_names)) if len(type_names) == 1 else FALLBACK_TYPE


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types returned by `infer_types`."""

    def cast_column(name: str) -> Column:
        value = F.col(quoted(name))
        return (
            TYPE_PARSERS[types[name]](value) if types[name] in TYPE_PARSERS else value
        )

    name_pairs = get_column_mapping(df.schema).items()
    return df.select(
        *[
            alias_with_source_name(cast_column(name), name, column)
            for column, name in name_pairs
        ]
    )
