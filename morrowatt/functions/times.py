"""Arithmetic on UTC timestamps.

Built-ins such as ``date_trunc`` and ``unix_timestamp`` convert a ``TIMESTAMP_NTZ`` using the session time zone and
return wrong results at DST transitions. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    extract,
    hour,
    lit,
    minute,
    sequence,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24

# UTC hour at which the daily forecast is issued.
ISSUE_HOUR = 5


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def last_hour(day: date) -> datetime:
    return midnight(day) + DAY - HOUR


def days_between(first_day: date, last_day: date) -> list[date]:
    return [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]


def timestamp(value: date | datetime) -> Column:
    """Return a UTC timestamp literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    return expr("INTERVAL 1 HOUR") * count


def utc_date(ts: str) -> Column:
    return col(ts).cast("date")


def day_start(day: Column) -> Column:
    return day.cast("date").cast("timestamp_ntz")


def issue_time(day: Column) -> Column:
    return day_start(day) + hours(ISSUE_HOUR)


def within_days(ts: str, first_day: date | None, last_day: date | None) -> Column:
    """Return whether ``ts`` is in the inclusive UTC date range. ``None`` leaves that end unbounded."""
    in_range = lit(True)
    if first_day is not None:
        in_range &= col(ts) >= timestamp(first_day)
    if last_day is not None:
        in_range &= col(ts) < timestamp(last_day + DAY)
    return in_range


def whole_hours_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, hours(1))


def hour_number(ts: Column) -> Column:
    """Return the number of whole hours from 0001-01-01 00:00 to ``ts``."""
    return whole_hours_between(timestamp(date.min), ts)


def seconds_past_hour(ts: Column) -> Column:
    return minute(ts) * 60 + extract(lit("SECOND"), ts)


def is_whole_hour(ts: Column) -> Column:
    return seconds_past_hour(ts) == 0


def floor_to_hourly_step(origin: Column, ts: Column) -> Column:
    """Round ``ts`` down to a whole number of hours from ``origin``; null if ``ts`` is before ``origin``."""
    return when(ts >= origin, origin + hours(whole_hours_between(origin, ts)))


def window_start(ts: Column, minutes: Column | int) -> Column:
    """Return the start of the tumbling window containing ``ts``. Windows last ``minutes`` and align to UTC midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    return day_start(ts) + expr("INTERVAL 1 MINUTE") * (
        minute_of_day - minute_of_day % minutes
    )


def hours_of_day(day: Column) -> Column:
    """Return an array of the day's 24 hourly UTC timestamps."""
    return sequence(day_start(day), day_start(day) + hours(HOURS_PER_DAY - 1), hours(1))
