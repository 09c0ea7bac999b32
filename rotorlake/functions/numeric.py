"""Numeric expressions that safely handle dirty measurement data."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double of this magnitude or greater is an integer.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def is_finite(name: str) -> Column:
    """Check that a value is not NaN or infinite; null for null. Spark orders NaN above infinity."""
    return F.abs(name) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Build a predicate matching rows where all the given columns are finite."""
    return reduce(operator.and_, map(is_finite, columns))


def finite_or_null(name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(name), F.col(name))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, else 0. The sum is an incrementally updatable count."""
    return is_true(condition).cast("bigint")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bin_start(value: Column, width: float) -> Column:
    """Round down to a multiple of `width`. Safe for values outside the bigint range."""
    quotient = value / width
    return F.when(
        F.abs(quotient) < _MIN_INTEGRAL_DOUBLE, F.floor(quotient) * width
    ).otherwise(value)


def varies(value: Column | str) -> Column:
    """Build an aggregate that checks whether a group has at least two distinct values.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return is_true(F.min(value) < F.max(value))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(operator.add, terms)
