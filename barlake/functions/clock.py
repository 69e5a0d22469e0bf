"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``timestamp_millis`` and ``to_timestamp`` convert through the session time zone and shift times that
fall in a daylight saving gap. The expressions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.numbers import as_column, floor_div

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
DAY_US = 24 * 60 * MINUTE_US

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"

DateTimeLike = str | date | datetime


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime. A date without a time becomes midnight."""
    return datetime.fromisoformat(str(value)).replace(tzinfo=None)


def timestamp_ntz_literal(value: DateTimeLike) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def from_epoch(epoch_us: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", epoch_us, timestamp_ntz_literal("1970-01-01"))


def day_of_epoch(epoch_us: Column | str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_us, DAY_US).cast("int"))


def day_of(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def start_of_day(ts: Column | str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return day_of(ts).cast("timestamp_ntz")


def time_slot_index(ts: Column | str, width_minutes: int = 1) -> Column:
    """Return the zero-based index of the intraday slot of ``width_minutes`` that contains a timestamp."""
    return ((F.hour(ts) * 60 + F.minute(ts)) / width_minutes).cast("int")


def slot_start(ts: Column | str, slot: Column, width_minutes: int = 1) -> Column:
    """Return the start timestamp of a slot on the date of ``ts``."""
    return F.timestamp_add("MINUTE", slot * width_minutes, start_of_day(ts))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO date or datetime string as ``timestamp_ntz``, returning null if it is invalid."""
    return F.when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse an ISO date string, returning null if it is invalid."""
    return day_of(parse_timestamp_ntz(text))
