"""Helpers for column and table names derived from source data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructField, StructType

_SOURCE_NAME_KEY = "source_name"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique under Spark's case-insensitive name resolution.

    A name gets a numeric suffix only if it is empty or collides with an earlier or `taken` name.
    """
    used = {"", *(name.casefold() for name in taken)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names


def alias_with_source_name(value: Column, name: str, source_name: str) -> Column:
    """Alias `value` as `name` and record its source name in the column metadata."""
    return value.alias(name, metadata={_SOURCE_NAME_KEY: source_name})


def stored_field(kind: DataType, name: str, source_name: str) -> StructField:
    """Build the schema field for a column created by `alias_with_source_name`."""
    return StructField(name, kind, metadata={_SOURCE_NAME_KEY: source_name})


def get_column_mapping(schema: StructType) -> dict[str, str]:
    """Map source names to stored names for columns created by `alias_with_source_name`."""
    return {
        f.metadata[_SOURCE_NAME_KEY]: f.name
        for f in schema
        if _SOURCE_NAME_KEY in f.metadata
    }
