"""Queries that read stored bars and summarize the lake's coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import coverage, selection
from barlake.operators.bars import filter_bar_type
from barlake.queries.common import create_empty_lake, read_stock_bars, read_stored_bars
from barlake.queries.sql_parts import INSTRUMENT_KEY, OHLCV_COLUMNS
from barlake.schemas import (
    BROKER,
    DAILY_VENDOR,
    DAY_BAR,
    INSTRUMENT_COLUMNS,
    MIN_BAR,
    SERIES_KEY,
    ZIP_EXCHANGE,
)
from barlake.sources.landing import read_table

_CLOSE_AND_VOLUME = ["ts", "close", "volume"]


def read_bars(spark: SparkSession, folder: str, symbol: str = "OVIQ_USD") -> DataFrame:
    """Read one perpetual's minute closes and volumes for a date range from a persisted lake, ordered by timestamp."""
    lake = create_empty_lake(spark).adopt(bars=read_stored_bars(spark, folder))
    return lake.read(
        ZIP_EXCHANGE,
        symbol,
        asset_type="perp",
        bar_type=MIN_BAR,
        start="2024-02-29",
        end="2024-03-06",
        columns=_CLOSE_AND_VOLUME,
        ordered=True,
    )


READ_BARS_SQL = """
SELECT row_number() OVER (ORDER BY ts) AS row_no, ts, close, volume FROM lake_bars
WHERE source = 'zip_exchange' AND asset_type = 'perp' AND symbol = 'OVIQ_USD' AND bar_type = 'min_bar'
  AND ts BETWEEN '2024-02-29' AND '2024-03-06'
"""


def read_bars_day(spark: SparkSession, folder: str, symbol: str = "KELVO") -> DataFrame:
    """Read one day of a stock's minute bars from a persisted lake. The day filter overrides the date range."""
    lake = create_empty_lake(spark).adopt(bars=read_stored_bars(spark, folder))
    return lake.read(
        BROKER,
        symbol,
        bar_type=MIN_BAR,
        day="2024-02-29",
        start="2024-03-04",
        end="2024-03-05",
    )


READ_BARS_DAY_SQL = f"""
SELECT ts, {OHLCV_COLUMNS} FROM lake_bars
WHERE source = 'broker' AND asset_type = 'stock' AND symbol = 'KELVO' AND bar_type = 'min_bar'
  AND ts::DATE = '2024-02-29'
"""


def read_bars_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily closes and volumes for all registered stocks through February 2024 in a single scan."""
    registered_stocks = selection.filter_by_values(
        read_table(spark, folder, "universe"), source=DAILY_VENDOR, asset_type="stock"
    )
    bars = selection.filter_time_range(
        filter_bar_type(read_stock_bars(spark, folder), DAY_BAR), end="2024-02-29"
    )
    return selection.select_columns(
        selection.restrict_to_symbols(bars, registered_stocks),
        _CLOSE_AND_VOLUME,
        keep=INSTRUMENT_COLUMNS,
    )


READ_BARS_MULTI_SQL = f"""
SELECT {INSTRUMENT_KEY}, ts, close, volume FROM lake_bars SEMI JOIN universe USING ({INSTRUMENT_KEY})
WHERE source = 'daily_vendor' AND asset_type = 'stock' AND bar_type = 'day_bar' AND ts <= '2024-02-29'
"""


def filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars for all series from 2023-01-01 (inclusive) to 2024-03-07 (exclusive)."""
    return selection.filter_time_range(
        read_stored_bars(spark, folder), "2023-01-01", "2024-03-07", closed="left"
    )


FILTER_TIME_RANGE_SQL = (
    "SELECT * FROM lake_bars WHERE ts >= '2023-01-01' AND ts < '2024-03-07'"
)


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select closes and volumes for all series, pruning the other value columns from the scan."""
    return selection.select_columns(
        read_stored_bars(spark, folder), _CLOSE_AND_VOLUME, keep=SERIES_KEY
    )


SELECT_COLUMNS_SQL = (
    f"SELECT {INSTRUMENT_KEY}, bar_type, ts, close, volume FROM lake_bars"
)


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each bar a row number within its series, ordered by timestamp."""
    return selection.number_by_time(read_stored_bars(spark, folder))


ORDER_BY_TIME_SQL = f"SELECT *, row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, bar_type ORDER BY ts) AS row_no FROM lake_bars"


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time range covered by each series and by its source overall."""
    return coverage.compute_time_coverage(read_stored_bars(spark, folder))


TIME_COVERAGE_SQL = f"""
SELECT {INSTRUMENT_KEY}, bar_type, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_bars,
       count(DISTINCT ts::DATE) AS n_days,
       min(min(ts)) OVER (PARTITION BY source, bar_type) AS source_first_ts,
       max(max(ts)) OVER (PARTITION BY source, bar_type) AS source_last_ts
FROM lake_bars GROUP BY {INSTRUMENT_KEY}, bar_type
"""


def source_summary(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    bar_type: str | None = None,
) -> DataFrame:
    """Summarize time coverage and instrument counts per asset type, for all sources and bar types by default."""
    return coverage.summarize_sources(
        read_table(spark, folder, "universe"),
        read_stored_bars(spark, folder),
        source,
        bar_type,
    )


SOURCE_SUMMARY_SQL = """
SELECT source, asset_type, bar_type, n_entries, n_instruments, first_ts, last_ts
FROM (
    SELECT source, asset_type, unnest(['min_bar', 'hour_bar', 'day_bar']) AS bar_type, count(*) AS n_entries,
           count(DISTINCT symbol) AS n_instruments
    FROM universe GROUP BY source, asset_type
)
LEFT JOIN (SELECT source, bar_type, min(ts) AS first_ts, max(ts) AS last_ts FROM lake_bars GROUP BY ALL)
USING (source, bar_type)
"""
