"""Column expressions whose cost stays linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merged_ranges(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent half-open ranges into sorted (`first`, `last`) structs.

    `starts` and `ends` are arrays of structs whose first field, `at`, is a position. `first` and
    `last` are the elements of `starts` and `ends` that delimit each merged range.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start.at > F.get(ends, i - 1).at)
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: F.coalesce(F.get(starts, i + 1).at > end.at, F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("first"), b.alias("last")),
        )

    return let(
        F.sort_array(starts), lambda a: let(F.sort_array(ends), lambda b: merge(a, b))
    )
