"""Date ranges and helpers for deriving days, months and quarterly contract months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.clock import DateTimeLike, as_datetime
from barlake.functions.numbers import as_column

# Lookback period for loads that have no start date.
DEFAULT_LOOKBACK_DAYS = 3650


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days from ``start`` to ``end``. A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def of(
        cls, start: DateTimeLike | None = None, end: DateTimeLike | None = None
    ) -> DayRange:
        """Create a range with the load defaults: ``end`` is today and ``start`` is 3,650 days before ``end``."""
        end_date = date.today() if end is None else as_datetime(end).date()
        start_date = (
            end_date - timedelta(DEFAULT_LOOKBACK_DAYS)
            if start is None
            else as_datetime(start).date()
        )
        return cls(start_date, end_date)

    def contains(self, day: Column | str) -> Column:
        return as_column(day).between(F.lit(self.start), F.lit(self.end))

    def each_day(self) -> Column:
        """Return a generator column that explodes each row into one row per day in the range."""
        return F.explode(days_between(F.lit(self.start), F.lit(self.end)))

    def split(self, n_days: int) -> list[DayRange]:
        """Split this range into consecutive ranges of at most ``n_days`` days."""
        if n_days < 1:
            raise ValueError("a range can only be split into pieces of one day or more")
        starts = (
            self.start + timedelta(offset)
            for offset in range(0, (self.end - self.start).days + 1, n_days)
        )
        return [
            DayRange(start, min(start + timedelta(n_days - 1), self.end))
            for start in starts
        ]


def days_between(start: Column, end: Column) -> Column:
    """Return an array of the dates from ``start`` to ``end`` inclusive, or null for a reversed range."""
    return F.when(start <= end, F.sequence(start, end))


def months_in_range(start: Column, end: Column) -> Column:
    """Return an array of the ``yyyy-MM`` months that overlap the range, or null for a reversed range."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    offsets = F.when(start <= end, F.sequence(F.lit(0), month_diff))
    return F.transform(
        offsets,
        lambda offset: F.substring_index(
            F.add_months(start, offset).cast("string"), "-", 2
        ),
    )


def contract_month(ts: Column | str) -> Column:
    """Return the quarterly futures contract month (``yyyyMM``) for a date. There is no roll within the expiry month."""
    return (F.year(ts) * 100 + F.quarter(ts) * 3).cast("string")
