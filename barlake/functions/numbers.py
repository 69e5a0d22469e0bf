"""Helpers for null and non-finite numbers. Spark orders NaN above infinity, so NaN passes a plain ``> 0`` check."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schemas import OHLCV


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def ohlcv_without_nan() -> list[Column]:
    """Return the OHLCV columns with NaN replaced by null."""
    return [nan_to_null(name).alias(name) for name in OHLCV]


def is_finite(value: Column | str) -> Column:
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and greater than zero, as required for a valid price or size."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step`` without casting to double."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive integer without casting to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))
