"""Queries that aggregate trades into bars and derive new bars from existing ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics import activity
from barlake.operators import bars, ticks
from barlake.plans.derive import derive_bars
from barlake.queries.common import (
    create_empty_lake,
    read_stored_bars,
    read_zip_exchange_ticks,
)
from barlake.queries.sql_parts import (
    CLEAN_BARS,
    INSTRUMENT_KEY,
    PRICED_ZIP_TICKS,
    OHLCV_COLUMNS,
    OHLCV_AGGREGATES,
    ZIP_TICKS,
)
from barlake.schemas import BAR_KEY, MIN_BAR, OHLCV

_BAR_AGGREGATES_SQL = """
    arg_min(open, at_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, at_time) AS close,
    coalesce(sum(volume), 0) AS volume
"""


def ticks_to_bars(
    spark: SparkSession, folder: str, width_minutes: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Aggregate each symbol's trades into OHLCV bars of several widths. Each width must divide a day evenly."""
    widths = [timedelta(minutes=minutes) for minutes in width_minutes]
    bars_df = ticks.ticks_to_bars(
        read_zip_exchange_ticks(spark, folder), ["vendor_symbol"], widths
    )
    width_col = (F.col("width_seconds") / 60).cast("int").alias("width_minutes")
    return bars_df.select(width_col, "vendor_symbol", "ts", *OHLCV, "n_trades")


TICKS_TO_BARS_SQL = f"""
SELECT width_minutes, vendor_symbol, time_bucket(to_minutes(width_minutes), traded_at) AS ts, {OHLCV_AGGREGATES},
       count(*) AS n_trades
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM {ZIP_TICKS}) GROUP BY ALL
"""


def order_flow_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute VWAP and buyer- and seller-initiated volume per symbol and 15-minute interval."""
    return activity.build_order_flow_bars(read_zip_exchange_ticks(spark, folder))


ORDER_FLOW_BARS_SQL = f"""
SELECT vendor_symbol, time_bucket(INTERVAL 15 MINUTES, traded_at) AS ts, sum(price * size) / sum(size) AS vwap,
       coalesce(sum(size) FILTER (side = 'buy'), 0) AS buy_volume,
       coalesce(sum(size) FILTER (side = 'sell'), 0) AS sell_volume,
       coalesce(sum(size) FILTER (side IS NULL), 0) AS unknown_volume, count(*) AS n_trades
FROM {PRICED_ZIP_TICKS} WHERE isfinite(size) AND size > 0 GROUP BY ALL
"""


def turnover_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each symbol's full trade history into bars of about 50,000 in turnover."""
    return activity.build_turnover_bars(read_zip_exchange_ticks(spark, folder))


TURNOVER_BARS_SQL = f"""
WITH numbered AS (
    SELECT *, floor(quote_qty)::BIGINT AS money,
           (sum(money) OVER (PARTITION BY vendor_symbol ORDER BY traded_at, seq) - money) // 50000 AS n
    FROM {PRICED_ZIP_TICKS} WHERE isfinite(quote_qty) AND quote_qty BETWEEN 0 AND 1e12
)
SELECT vendor_symbol, n::BIGINT AS bar_no, min(traded_at) AS first_ts, max(traded_at) AS last_ts,
       first(price ORDER BY traded_at, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, seq) AS close, sum(money)::BIGINT AS turnover, count(*) AS n_trades
FROM numbered GROUP BY ALL
"""


def fill_empty_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored minute bars, with intraday gaps filled by one empty bar per missing minute."""
    return bars.fill_empty_bars(
        bars.filter_bar_type(read_stored_bars(spark, folder), MIN_BAR).drop("bar_type")
    )


FILL_EMPTY_BARS_SQL = f"""
WITH held AS (SELECT {INSTRUMENT_KEY}, ts, {OHLCV_COLUMNS} FROM lake_bars WHERE bar_type = 'min_bar'),
minutes AS (
    SELECT {INSTRUMENT_KEY},
           unnest(range(date_trunc('minute', min(held.ts)) + INTERVAL 1 MINUTE, max(held.ts), INTERVAL 1 MINUTE)) AS ts
    FROM held GROUP BY {INSTRUMENT_KEY}, held.ts::DATE
)
SELECT *, false AS added FROM held
UNION ALL
SELECT *, NULL, NULL, NULL, NULL, 0, true FROM minutes ANTI JOIN held USING ({INSTRUMENT_KEY}, ts)
"""


def rollup_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up minute bars into hourly and daily bars, write them by source and bar type, and read them back."""
    return derive_bars(create_empty_lake(spark), read_stored_bars(spark, folder))


ROLLUP_MINUTE_BARS_SQL = f"""
SELECT {INSTRUMENT_KEY}, unit || '_bar' AS bar_type, date_trunc(unit, at_time) AS ts, {_BAR_AGGREGATES_SQL}, count(*) AS n_minutes
FROM (
    SELECT {INSTRUMENT_KEY}, ts AS at_time, {OHLCV_COLUMNS}, unnest(['hour', 'day']) AS unit FROM {CLEAN_BARS} WHERE bar_type = 'min_bar'
)
GROUP BY ALL
"""


def calendar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each instrument's daily bars into weekly and monthly bars."""
    return bars.roll_up_day_bars(read_stored_bars(spark, folder))


CALENDAR_BARS_SQL = f"""
SELECT {INSTRUMENT_KEY}, period, date_trunc(period, at_time)::DATE AS period_start, {_BAR_AGGREGATES_SQL}, count(*) AS n_bars
FROM (SELECT *, ts AS at_time, unnest(['week', 'month']) AS period FROM {CLEAN_BARS} WHERE bar_type = 'day_bar')
GROUP BY ALL
"""


def tag_contract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close of each futures bar, tagged with its quarterly contract month."""
    return bars.tag_contract_months(read_stored_bars(spark, folder)).select(
        *BAR_KEY, "close", "contract_month"
    )


TAG_CONTRACT_MONTH_SQL = f"""
SELECT {INSTRUMENT_KEY}, bar_type, ts, close, printf('%04d%02d', year(ts), (month(ts) + 2) // 3 * 3) AS contract_month
FROM lake_bars WHERE asset_type = 'futures'
"""
