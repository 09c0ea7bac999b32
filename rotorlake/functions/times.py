"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def period_number(ts: Column | str, duration: timedelta) -> Column:
    """Return the period index of `ts` since the Unix epoch. `duration` must be whole seconds."""
    return F.floor(F.unix_seconds(ts) / duration.total_seconds())


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Round `ts` down to a multiple of `duration` in UTC."""
    return F.timestamp_seconds(
        period_number(ts, duration) * int(duration.total_seconds())
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_day(ts), "week")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by elapsed time. Adding an interval would apply the session's DST rules."""
    return F.timestamp_micros(F.unix_micros(ts) + offset // timedelta(microseconds=1))
