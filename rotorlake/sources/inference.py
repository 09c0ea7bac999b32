"""Schema inference for JSON lines. Keys that differ only in ASCII case map to the same column."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from rotorlake.functions import json_members as members
from rotorlake.functions.names import (
    make_unique_names,
    alias_with_source_name,
    get_column_mapping,
)
from rotorlake.functions.numeric import is_true
from rotorlake.functions.text import has_text
from rotorlake.schemas import BIGINT, BOOLEAN, DOUBLE, ORIGIN, STRING
from rotorlake.sizing import repartition_if_small

SAMPLE_FILES = 10
CORRUPT_RECORD = "_corrupt_record"
MISMATCHED_KEYS = "misfit_keys"

# Candidate column types in order of preference, each with the JSON value types it accepts.
_TYPES = {
    "integer": ["integer"],
    "double": ["integer", "double"],
    "boolean": ["boolean"],
    "object": ["object"],
    "array": ["array"],
}

STORED_TYPES = {
    "integer": BIGINT,
    "double": DOUBLE,
    "boolean": BOOLEAN,
    "object": MapType(STRING, STRING),
    "array": ArrayType(STRING),
    "string": STRING,
}

_TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "integer": members.as_integer,
    "double": members.as_number,
    "boolean": members.as_boolean,
    "object": lambda token: F.from_json(members.as_text(token), "map<string,string>"),
    "array": lambda token: F.from_json(members.as_text(token), "array<string>"),
    "string": members.as_text,
}


def describe_columns(lines: DataFrame) -> DataFrame:
    """Profile JSON lines, returning `inferred_type`, `filled_rows` and `files_seen` per column.

    Lines that are not exactly one JSON object are ignored. Each file has few distinct combinations
    of keys and value types, so these are counted map-side before being exploded.
    """
    schema_counts_df = (
        members.with_json_members(repartition_if_small(lines), F.col("payload"))
        .groupBy(
            "file_name",
            members.KEYS_COLUMN,
            F.transform(members.TOKENS_COLUMN, members.kind_of),
        )
        .count()
        .toDF("file_name", members.KEYS_COLUMN, "kinds", "lines")
    )
    non_null_keys = F.zip_with(
        members.KEYS_COLUMN,
        "kinds",
        lambda key, json_type: F.when(json_type.isNotNull(), key),
    )
    exploded_df = members.with_key_names(schema_counts_df, upper_case=True).select(
        "file_name",
        "lines",
        "kinds",
        non_null_keys.alias("filled_keys"),
        # A non-outer explode would add a filter that gets pushed down and parses every line twice.
        F.posexplode_outer(members.KEYS_COLUMN).alias("position", "column_name"),
    )
    value_type = F.get("kinds", F.col("position"))
    type_matches = [
        F.when(F.bool_and(value_type.isin(accepted)), name)
        for name, accepted in _TYPES.items()
    ]
    is_first_non_null = (
        F.array_position("filled_keys", F.col("column_name")) == F.col("position") + 1
    )
    by_column = exploded_df.filter(F.isnotnull("column_name")).groupBy("column_name")
    return by_column.agg(
        F.coalesce(*type_matches, F.lit("string")).alias("inferred_type"),
        F.sum(F.when(is_first_non_null, F.col("lines")).otherwise(0)).alias(
            "filled_rows"
        ),
        F.count_distinct("file_name").alias("files_seen"),
    )


def sample_earliest_files(lines: DataFrame, num_files: int = SAMPLE_FILES) -> DataFrame:
    """Return the lines of the first `num_files` files to land, breaking ties by file name."""
    arrivals_df = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    earliest_files = (
        arrivals_df.orderBy("landed_at", "file_name").limit(num_files).collect()
    )
    return lines.filter(
        F.col("file_name").isin([row.file_name for row in earliest_files])
    )


def _with_named_members(lines: DataFrame) -> DataFrame:
    parsed_df = members.with_json_members(
        lines.filter(has_text("payload")), F.col("payload")
    )
    return members.with_key_names(parsed_df, upper_case=True)


def _build_typed_columns(
    names: Mapping[str, str], types: Mapping[str, str]
) -> list[Column]:
    tokens = F.col("_by_key")
    return [
        alias_with_source_name(_TYPE_PARSERS[types[key]](tokens[key]), name, key)
        for key, name in names.items()
    ]


def parse_with_schema(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse batch or streaming lines into typed rows. Malformed lines go to `CORRUPT_RECORD`."""
    names = dict(zip(types, make_unique_names(types, [CORRUPT_RECORD]), strict=True))
    tokens = members.map_from_keys(
        F.col(members.KEYS_COLUMN), members.last_filled_token
    )
    corrupt_record = F.when(F.isnull(members.KEYS_COLUMN), F.col("payload")).alias(
        CORRUPT_RECORD
    )
    parsed_df = _with_named_members(lines).withColumn("_by_key", tokens)
    return parsed_df.select(*_build_typed_columns(names, types), corrupt_record)


def stored_types(schema: StructType) -> dict[str, str]:
    """Return the inferred type name for each JSON key that has a column in `schema`."""
    type_names = {data_type: name for name, data_type in STORED_TYPES.items()}
    column_types = {field.name: field.dataType for field in schema}
    return {
        key: type_names[column_types[name]]
        for key, name in get_column_mapping(schema).items()
    }


def with_rescue(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines against `schema`, rescuing invalid records. Unknown keys raise an error.

    A duplicate key or one with a type mismatch reads as null and is listed in `MISMATCHED_KEYS`.
    Such lines, and lines that are not JSON objects, are preserved in full in `rescued_data`.
    """
    names = get_column_mapping(schema)
    types = stored_types(schema)

    def is_mismatched(key: Column) -> Column:
        value_type = members.kind_of(members.first_token(key))
        type_mismatches = [
            F.when(
                key.isin([k for k in types if types[k] == name]),
                ~value_type.isin(accepted),
            )
            for name, accepted in _TYPES.items()
        ]
        return members.is_repeated(key) | is_true(F.coalesce(*type_mismatches))

    keys = members.fail_on_unknown_keys(
        list(names), F.array_distinct(members.KEYS_COLUMN)
    )
    valid_tokens = members.map_from_keys(
        F.array_except(members.KEYS_COLUMN, MISMATCHED_KEYS), members.first_token
    )
    rescued = F.when(~is_true(F.array_size(MISMATCHED_KEYS) == 0), F.col("payload"))
    return (
        _with_named_members(lines)
        .withColumn(MISMATCHED_KEYS, F.filter(keys, is_mismatched))
        .withColumn("_by_key", valid_tokens)
        .select(
            *ORIGIN,
            MISMATCHED_KEYS,
            rescued.alias("rescued_data"),
            *_build_typed_columns(names, types)
        )
    )
