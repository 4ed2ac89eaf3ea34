"""New York market time utilities. All expressions are independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    year,
)

from barsmith.functions.numbers import floor_div

MARKET_ZONE = "America/New_York"

SECOND_NS = 1_000_000_000
MINUTE_NS = 60 * SECOND_NS
DAY_SECONDS = 24 * 3600

# Regular trading hours, 09:30 to 16:00, in wall-clock seconds since local midnight.
OPEN_SECOND = 9 * 3600 + 30 * 60
CLOSE_SECOND = 16 * 3600
REGULAR_SECONDS = CLOSE_SECOND - OPEN_SECOND


def today() -> dt.date:
    """Return the current date in New York."""
    return dt.datetime.now(ZoneInfo(MARKET_ZONE)).date()


def in_market_zone(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to New York time. Naive datetimes are assumed to be in New York time."""
    zone = ZoneInfo(MARKET_ZONE)
    return (
        timestamp.astimezone(zone)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=zone)
    )


def epoch_ns(timestamp: dt.datetime) -> int:
    """Return the epoch nanoseconds of `in_market_zone(timestamp)`."""
    elapsed = in_market_zone(timestamp) - dt.datetime.fromtimestamp(0, dt.UTC)
    return elapsed // dt.timedelta(microseconds=1) * 1000


def day_start_ns(day: dt.date) -> int:
    """Return a date's New York midnight in epoch nanoseconds, for predicate pushdown."""
    return epoch_ns(dt.datetime.combine(day, dt.time()))


def floor_to_minute(time_ns: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp floored to the minute."""
    return timestamp_seconds(floor_div(time_ns, MINUTE_NS) * 60)


def floor_to_interval(timestamp: Column, seconds: Column | int) -> Column:
    """Floor a timestamp to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(floor_div(unix_seconds(timestamp), seconds) * seconds)


def nanos_to_timestamp(time_ns: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp floored to microsecond precision."""
    return timestamp_micros(floor_div(time_ns, 1000))


def to_market_date(timestamp: Column) -> Column:
    """Return the New York date of a timestamp."""
    return date_from_unix_date(
        floor(_local_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def day_of_ns(time_ns: Column) -> Column:
    """Convert epoch nanoseconds to a New York date."""
    return to_market_date(nanos_to_timestamp(time_ns))


def local_time(day: Column, second_of_day: Column | int) -> Column:
    """Return the timestamp for the New York wall-clock time `second_of_day` on `day`.

    Ambiguous or nonexistent times at a DST transition use the offset from before the transition.
    """
    wall_clock = timestamp_seconds(
        unix_date(day).cast("bigint") * DAY_SECONDS + second_of_day
    )
    return to_utc_timestamp(wall_clock, MARKET_ZONE)


def day_start(day: Column) -> Column:
    """Return the timestamp of a date's New York midnight."""
    return local_time(day, 0)


def seconds_from_open(timestamp: Column) -> Column:
    """Return wall-clock seconds since 09:30 New York time, negative before the open."""
    return pmod(_local_seconds(timestamp), lit(DAY_SECONDS)) - OPEN_SECOND


def session_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of a timestamp's `slot_seconds` interval, where slot 0 starts at 09:30."""
    return floor(seconds_from_open(timestamp) / slot_seconds).cast("int")


def in_regular_hours(timestamp: Column) -> Column:
    """Check whether the New York time is in [09:30, 16:00), ignoring the trading calendar."""
    return session_slot(timestamp, REGULAR_SECONDS) == 0


def day_key(day: Column) -> Column:
    """Return a date as a yyyyMMdd integer."""
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: Column) -> Column:
    """Return a date's month as a yyyyMM integer."""
    return year(day) * 100 + month(day)


def _local_seconds(timestamp: Column) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, MARKET_ZONE))
