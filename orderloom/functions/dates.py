"""Calendar and duration expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    dayofmonth,
    expr,
    lit,
    pmod,
    timestamp_add,
    trunc,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_in_month(day: Column | str) -> Column:
    """Return the week of the month (1-5): days 1-7 are week 1, days 8-14 are week 2, and so on."""
    return ceil(dayofmonth(day) / 7).cast("int")


def day_start(timestamp: Column) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return timestamp.cast("date").cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    return expr(f"INTERVAL {minutes} MINUTES")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_MICROSECOND))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def time_bucket_index(timestamp: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    micros = micros_between(expr(_EPOCH), timestamp)
    bucket_micros = lit(bucket_minutes * MICROS_PER_MINUTE)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))
