"""Strict string parsers that return null for malformed values instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"

_DATE = r"\d{4}-\d\d-\d\d"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"

# ISO 8601: the full form Spark casts directly, and basic or extended form with optional time parts.
_FULL_TIMESTAMP = rf"^{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET})\z"
_ANY_TIMESTAMP = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    rf"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_OFFSET})?)?\z"
)

NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def has_text(column: str) -> Column:
    """Check that a string is neither empty nor all spaces."""
    return F.ltrim(column) != ""


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z only, so that non-ASCII letters never map to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_integer(text: Column) -> Column:
    """Parse an integer that fits in 64 bits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_decimal_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_measure(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double."""
    return F.when(
        text.rlike(_DECIMAL) | text.isin(*NON_FINITE_LITERALS), text.try_cast("double")
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def to_instant(text: Column) -> Column:
    """Parse an ISO 8601 date with an optional time after T or a space, defaulting to UTC."""
    reformatted = F.regexp_replace(text, _ANY_TIMESTAMP, "$1-$3-$4T$5:$6:$7.$8$9")
    zero_filled = F.regexp_replace(reformatted, r"(?<=[T:.])(?!\d)", "00")
    with_tz = F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    normalized = F.when(text.rlike(_FULL_TIMESTAMP), text).when(
        text.rlike(_ANY_TIMESTAMP), with_tz
    )
    return normalized.try_cast("timestamp")
