"""Selection of bars by time, instrument and column. All filters here are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DateTimeLike, timestamp_ntz_literal
from barlake.operators.bars import series_slice
from barlake.operators.ordered import number_rows
from barlake.schemas import SERIES_KEY

# Symbol lists up to this size are pushed down as an IN filter; longer lists use a semi join.
_MAX_IN_LIST_SIZE = 200


def filter_by_values(df: DataFrame, **values: str | None) -> DataFrame:
    """Keep rows where each named column equals the given value. A value of ``None`` skips that filter."""
    for name, value in values.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def filter_time_range(
    bars: DataFrame,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    closed: str = "both",
) -> DataFrame:
    """Keep bars between ``start`` and ``end``. ``closed="left"`` excludes the end, and ``None`` means unbounded.

    A date without a time is treated as midnight, so later bars on the end date are excluded.
    """
    if closed not in ("both", "left"):
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    ts = F.col("ts")
    if start is not None:
        bars = bars.filter(ts >= timestamp_ntz_literal(start))
    if end is not None:
        bars = bars.filter(
            ts <= timestamp_ntz_literal(end)
            if closed == "both"
            else ts < timestamp_ntz_literal(end)
        )
    return bars


def restrict_to_symbols(df: DataFrame, symbols: Sequence[str] | DataFrame) -> DataFrame:
    """Keep rows for ``symbols`` (a sequence, or a DataFrame with a ``symbol`` column) across all asset types."""
    if not isinstance(symbols, DataFrame):
        symbol_list = as_list(symbols)
        if len(symbol_list) <= _MAX_IN_LIST_SIZE:
            return df.filter(F.col("symbol").isin(symbol_list))
        symbols = df.sparkSession.createDataFrame(pa.table({"symbol": symbol_list}))
    return df.join(symbols.select("symbol"), "symbol", "left_semi").select(*df.columns)


def select_columns(
    bars: DataFrame, columns: Sequence[str] | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` in order, preceded by any ``keep`` columns not among them. ``None`` selects all columns."""
    if columns is None:
        return bars
    selected_cols = as_list(columns)
    return bars.select(
        *[name for name in keep if name not in selected_cols], *selected_cols
    )


def number_by_time(bars: DataFrame) -> DataFrame:
    """Add ``row_no``, each bar's 1-based row number in its series by time, as a substitute for an ordered index."""
    return number_rows(bars, SERIES_KEY, ["ts"], series_slice(), "row_no")


def as_list(names: Sequence[str]) -> list[str]:
    """Convert ``names`` to a list, wrapping a single string instead of splitting it into characters."""
    return [names] if isinstance(names, str) else list(names)
