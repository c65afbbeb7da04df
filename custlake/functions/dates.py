"""Date and timezone-naive timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    when,
)

# A job's as-of time: a date (interpreted as 00:00) or a date or timestamp column.
AsOf = date | Column

EPOCH = date(1970, 1, 1)
HOUR_SECONDS = 3600


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def midnight(day: AsOf) -> Column:
    """Return 00:00 at the start of ``day``. Timestamp columns keep their time of day."""
    return lit(day).cast("timestamp_ntz")


def hours(num_hours: int) -> Column:
    return make_dt_interval(hours=lit(num_hours))


def day_of(timestamp: Column | str) -> Column:
    return to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def calendar_days_between(start: Column | str, end: AsOf) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(day_of(lit(end)), day_of(start))


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. The index is non-decreasing over time."""
    return floor(seconds_between(midnight(EPOCH), timestamp) / bucket_seconds)


def first_as_of_date(timestamp_col: str) -> Column:
    """Return the first as-of date that includes the timestamp: the same day if it is midnight, otherwise the next."""
    day = day_of(timestamp_col)
    return when(col(timestamp_col) == midnight(day), day).otherwise(date_add(day, 1))
