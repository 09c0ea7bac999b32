"""Parse a JSON object's top-level members, preserving order, duplicate keys and JSON types.

A struct schema would drop unknown keys and collapse duplicate keys, so keys and values are
returned as *tokens*, which the `as_*` functions decode. A JSON null becomes a null token.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlake.functions.text import ascii_upper, to_instant

KEYS_COLUMN = "_keys"
TOKENS_COLUMN = "_tokens"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_QUOTE = '"'

# Parsing into a map of strings keeps every member but cannot distinguish 1.5 from "1.5", so this
# marker is inserted after every double quote before parsing. Outside a string it is whitespace;
# inside, it gives every string a leading space, which no other JSON value has.
_QUOTE_MARKER = " "

# `from_json` ignores content after the first value, so each line is parsed as the first element of
# an array. This sentinel object, which has the only unmarked key, must parse as the second element.
_SENTINEL_KEY = "end"
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":null}}]'


def with_json_members(df: DataFrame, payload: Column) -> DataFrame:
    """Add token arrays `KEYS_COLUMN` and `TOKENS_COLUMN`, null unless `payload` is one object."""
    wrapped = F.concat(F.lit("["), _add_quote_markers(payload), F.lit(_SENTINEL_SUFFIX))
    elements = F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON)
    members = F.when(
        F.map_contains_key(F.get("_elements", 1), _SENTINEL_KEY), F.get("_elements", 0)
    )
    return (
        df.withColumn("_elements", elements)
        .withColumns(
            {KEYS_COLUMN: F.map_keys(members), TOKENS_COLUMN: F.map_values(members)}
        )
        .drop("_elements")
    )


def with_key_names(members_df: DataFrame, upper_case: bool) -> DataFrame:
    """Decode the tokens in `KEYS_COLUMN` into the key names used by the `*_token` lookups."""

    def decode_key(token: Column) -> Column:
        return ascii_upper(as_string(token)) if upper_case else as_string(token)

    return members_df.withColumn(KEYS_COLUMN, F.transform(KEYS_COLUMN, decode_key))


def _add_quote_markers(payload: Column) -> Column:
    # Unicode-escaped quotes must be marked too, or stripping the markers would remove a real space.
    normalized = F.when(
        payload.contains("\\u0022"),
        F.regexp_replace(payload, r"(?<!\\)((?:\\\\)*+\\)u0022", '$1"'),
    ).otherwise(payload)
    return F.replace(normalized, F.lit(_QUOTE), F.lit(_QUOTE + _QUOTE_MARKER))


def _strip_quote_markers(text: Column) -> Column:
    return F.replace(text, F.lit(_QUOTE + _QUOTE_MARKER), F.lit(_QUOTE))


def first_token(key: Column | str) -> Column:
    """Return the token for the first occurrence of `key`."""
    return F.get(TOKENS_COLUMN, (F.array_position(KEYS_COLUMN, key) - 1).cast("int"))


def last_token(key: Column | str) -> Column:
    """Return the token for the last occurrence of `key`."""
    position_from_end = F.array_position(F.reverse(KEYS_COLUMN), key)
    return F.get(
        TOKENS_COLUMN, (F.array_size(KEYS_COLUMN) - position_from_end).cast("int")
    )


def only_token(key: Column | str) -> Column:
    """Return the token for `key`, or null if the key is duplicated."""
    return F.when(~is_repeated(key), first_token(key))


def last_filled_token(key: Column | str) -> Column:
    """Return the last non-null token for `key`."""
    non_null_tokens = F.filter(
        TOKENS_COLUMN,
        lambda token, i: token.isNotNull() & (F.get(KEYS_COLUMN, i) == key),
    )
    return F.when(
        is_repeated(key), F.try_element_at(non_null_tokens, F.lit(-1))
    ).otherwise(first_token(key))


def is_repeated(key: Column | str) -> Column:
    """Check whether `key` occurs more than once in the object."""
    return (
        F.array_size(KEYS_COLUMN) - F.array_size(F.array_remove(KEYS_COLUMN, key)) > 1
    )


def map_from_keys(keys: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Build a lookup map from each distinct key to `value_fn(key)`, for reuse across columns."""
    distinct_keys = F.array_distinct(keys)
    return F.map_from_arrays(distinct_keys, F.transform(distinct_keys, value_fn))


def keys_beyond(known_keys: list[str]) -> Column:
    """Return the object's keys that are not in `known_keys`."""
    return F.filter(KEYS_COLUMN, lambda key: ~key.isin(known_keys))


def fail_on_unknown_keys(known_keys: list[str], value: Column) -> Column:
    """Return `value`, failing the query if the object has a key that is not in `known_keys`."""
    unknown_keys = keys_beyond(known_keys)
    error = F.raise_error(
        F.concat(F.lit("no column yet for "), F.array_join(unknown_keys, ", "))
    )
    return F.when(F.array_size(unknown_keys) > 0, error).otherwise(value)


def as_integer(token: Column) -> Column:
    """Decode a JSON integer that fits in 64 bits."""
    return F.when(~token.startswith(_QUOTE_MARKER), token.try_cast("bigint"))


def as_number(token: Column) -> Column:
    """Decode any JSON number as a double."""
    # A number that overflows a double is tokenized as a quoted infinity.
    return F.when(
        ~token.startswith(_QUOTE_MARKER),
        F.btrim(token, F.lit(_QUOTE)).try_cast("double"),
    )


def as_boolean(token: Column) -> Column:
    """Decode a JSON boolean."""
    return F.when(token.isin("true", "false"), token == "true")


def as_string(token: Column) -> Column:
    """Decode a JSON string."""
    return F.when(
        token.startswith(_QUOTE_MARKER), _strip_quote_markers(F.substr(token, F.lit(2)))
    )


def as_instant(token: Column) -> Column:
    """Decode a JSON string containing an ISO 8601 date or datetime as a timestamp."""
    return to_instant(as_string(token))


def as_text(token: Column) -> Column:
    """Return the content of a string, or the JSON text of any other value."""
    return F.coalesce(as_string(token), _strip_quote_markers(token))


def kind_of(token: Column) -> Column:
    """Return 'string', 'object', 'array', 'boolean', 'integer' or 'double'; null for JSON null."""
    return (
        F.when(token.startswith(_QUOTE_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.contains("."), "double")
        .when(token.isin("true", "false"), "boolean")
        .when(as_integer(token).isNotNull(), "integer")
        .when(token.isNotNull(), "double")
    )
