"""Parse JSON lines into typed columns with stricter validation than Spark's JSON reader.

Most lines are *plain*: a single flat object with unique keys that match the declared names and
types exactly. These take the fast path through `from_json`, which parses them correctly. Other
lines fall back to member-by-member parsing, which is several times more expensive. Both paths run
in a single pass in the JVM.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rotorlake.functions import json_members as members
from rotorlake.functions.numeric import total
from rotorlake.functions.text import has_text, to_instant
from rotorlake.schemas import STRING, TIMESTAMP, build_schema

IS_PLAIN = "_is_plain"

_TYPED = "_typed"
_TOKENS = "_picked"
_GIVEN = "_given"
_UNREADABLE = "_unreadable"


@dataclass(frozen=True)
class Field:
    """A column's JSON key, data type (numeric or timestamp) and token parser."""

    key: str
    kind: DataType
    read: Callable[[Column], Column]

    @property
    def is_time(self) -> bool:
        """Whether the field is a timestamp, which plain lines encode as an ISO 8601 string."""
        return self.kind == TIMESTAMP


@dataclass(frozen=True)
class LineFormat:
    """A JSON line format. `fields` is keyed by column name; `pick` looks up a key's token."""

    fields: Mapping[str, Field]
    upper_case_keys: bool
    pick: Callable[[Column], Column]

    @property
    def keys(self) -> list[str]:
        """The declared JSON keys."""
        return [field.key for field in self.fields.values()]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Drop lines with a blank `payload` and add the typed columns and `IS_PLAIN`.

        Non-plain objects also get their members in `KEYS_COLUMN` and `TOKENS_COLUMN`.
        """
        typed_df = self._read_plain(lines.filter(has_text("payload")))
        tokenized_df = members.with_json_members(
            typed_df, F.when(~F.col(IS_PLAIN), F.col("payload"))
        )
        values = {
            name: F.when(F.col(IS_PLAIN), F.col(name)).otherwise(F.col(_TOKENS)[name])
            for name in self.fields
        }
        return (
            members.with_key_names(tokenized_df, self.upper_case_keys)
            .withColumn(
                _TOKENS, F.when(F.isnotnull(members.KEYS_COLUMN), self._read_members())
            )
            .withColumns(values)
        )

    def has_misfit(self) -> Column:
        """Return whether a parsed line has a value that cannot be cast to its column's type."""
        parsed_count = total(
            F.col(_TOKENS)[name].isNotNull().cast("int") for name in self.fields
        )
        return F.col(_TOKENS)[_GIVEN] > parsed_count

    def _read_members(self) -> Column:
        """Build a struct of the parsed values and `_GIVEN`, the number of non-null tokens."""

        def parse_tokens(tokens: Column) -> Column:
            values = [
                field.read(F.get(tokens, position)).alias(name)
                for position, (name, field) in enumerate(self.fields.items())
            ]
            return F.struct(
                *values, F.array_size(F.array_compact(tokens)).alias(_GIVEN)
            )

        # Wrapping these rarely used parsers in a higher-order function excludes them from codegen,
        # where they would make the generated code too large for the JVM to compile.
        return F.get(
            F.transform(
                F.array(F.transform(F.lit(self.keys), self.pick)), parse_tokens
            ),
            0,
        )

    def _read_plain(self, lines: DataFrame) -> DataFrame:
        field_types = {
            f.key: STRING if f.is_time else f.kind for f in self.fields.values()
        }
        options = {**members.STRICT_JSON, "columnNameOfCorruptRecord": _UNREADABLE}
        payload, parsed = F.col("payload"), F.col(_TYPED)
        values = {
            name: to_instant(parsed[field.key]) if field.is_time else parsed[field.key]
            for name, field in self.fields.items()
        }
        # Unknown keys, duplicate keys and type mismatches all result in more quotes than expected.
        quote_count = F.octet_length(payload) - F.octet_length(
            F.replace(payload, F.lit('"'))
        )
        expected_quote_count = total(
            F.isnotnull(name).cast("int") * (4 if field.is_time else 2)
            for name, field in self.fields.items()
        )
        # `from_json` ignores trailing content, so require the closing brace to end the line.
        closing_brace_pos = F.octet_length(F.substring_index(payload, "}", 1)) + 1
        is_single_object = payload.startswith("{") & (
            closing_brace_pos == F.octet_length(payload)
        )
        schema = build_schema(**field_types, **{_UNREADABLE: STRING})
        return (
            lines.withColumn(_TYPED, F.from_json(payload, schema, options))
            .withColumns(
                {**values, IS_PLAIN: is_single_object & parsed[_UNREADABLE].isNull()}
            )
            .withColumn(
                IS_PLAIN, F.col(IS_PLAIN) & (quote_count == expected_quote_count)
            )
            .drop(_TYPED)
        )
