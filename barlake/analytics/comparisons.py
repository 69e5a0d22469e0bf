"""Reconciliation checks between sources that cover the same instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.returns import select_valid_closes
from barlake.functions.clock import (
    SECOND_US,
    day_of,
    from_epoch,
    start_of_day,
    time_slot_index,
)
from barlake.operators.asof import asof_join
from barlake.operators.selection import filter_by_values
from barlake.schemas import (
    BROKER,
    DAILY_VENDOR,
    DAY_BAR,
    FUTURES_ADJUSTED,
    FUTURES_UNADJUSTED,
    GZIP_EXCHANGE,
    MIN_BAR,
    ZIP_EXCHANGE,
)
from barlake.scratch import materialize
from barlake.sources.trades import priced

# First and last minute of the regular stock trading session (09:30 and 15:59), in minutes since midnight.
REGULAR_HOURS = (9 * 60 + 30, 15 * 60 + 59)

_ASSET_KEY = ["asset_type", "symbol"]


def compute_cross_exchange_spread(bars: DataFrame) -> DataFrame:
    """Summarize the spread between the two exchanges' minute closes in basis points, per instrument and day."""
    zip_close = F.col(ZIP_EXCHANGE)
    gzip_close = F.col(GZIP_EXCHANGE)
    spread_bps = 10_000 * F.abs(zip_close - gzip_close) / ((zip_close + gzip_close) / 2)
    return (
        _select_source_closes(bars, ZIP_EXCHANGE, MIN_BAR)
        .join(_select_source_closes(bars, GZIP_EXCHANGE, MIN_BAR), ["ts", *_ASSET_KEY])
        .groupBy(*_ASSET_KEY, day_of("ts").alias("day"))
        .agg(
            F.count("*").alias("n_minutes"),
            F.avg(spread_bps).alias("mean_bps"),
            F.max(spread_bps).alias("max_bps"),
            F.count_if(zip_close > gzip_close).alias("n_zip_higher"),
        )
    )


def match_trades(
    gzip_ticks: DataFrame, zip_ticks: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """As-of join each gzip exchange trade to the latest zip exchange price within ``tolerance_seconds``."""
    gzip_trades = gzip_ticks.filter(F.col("epoch_us").isNotNull()).select(
        "seq", "vendor_symbol", "epoch_us", "price"
    )
    zip_trades = priced(zip_ticks).select("vendor_symbol", "epoch_us", "seq", "price")
    return asof_join(
        materialize(gzip_trades),
        zip_trades,
        ["vendor_symbol"],
        tolerance_seconds * SECOND_US,
    ).select(
        "seq",
        "vendor_symbol",
        from_epoch("epoch_us").alias("ts"),
        "price",
        F.col("match_seq").alias("zip_seq"),
        F.col("match_price").alias("zip_price"),
        (F.col("epoch_us") - F.col("match_epoch_us")).alias("lag_us"),
    )


def reconcile_daily_closes(bars: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare the broker's last regular-hours close of each stock and ETF with the daily vendor's close."""
    equity_bars = bars.filter(F.col("asset_type").isin("stock", "etf"))
    broker_closes = (
        _select_source_closes(equity_bars, BROKER, MIN_BAR)
        .filter(time_slot_index("ts").between(*REGULAR_HOURS))
        .groupBy(*_ASSET_KEY, day_of("ts").alias("day"))
        .agg(F.max_by(BROKER, "ts").alias("broker_close"))
        .withColumn("ts", start_of_day("day"))
    )
    daily_close = F.col(DAILY_VENDOR)
    status = (
        F.when(daily_close.isNull(), "no_daily")
        .when(
            F.abs(F.col("broker_close") - daily_close) > tolerance * daily_close,
            "mismatch",
        )
        .otherwise("match")
    )
    joined = broker_closes.join(
        _select_source_closes(equity_bars, DAILY_VENDOR, DAY_BAR),
        ["ts", *_ASSET_KEY],
        "left",
    )
    return joined.select(
        *_ASSET_KEY,
        "day",
        "broker_close",
        daily_close.alias("daily_close"),
        status.alias("status"),
    )


def find_futures_roll_gaps(bars: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find contract roll dates and gap sizes from changes in the offset between adjusted and unadjusted closes."""
    window = Window.partitionBy(*_ASSET_KEY).orderBy("ts")
    offset = F.col(FUTURES_ADJUSTED) - F.col(FUTURES_UNADJUSTED)
    return (
        _select_source_closes(bars, FUTURES_ADJUSTED, DAY_BAR)
        .join(
            _select_source_closes(bars, FUTURES_UNADJUSTED, DAY_BAR),
            ["ts", *_ASSET_KEY],
        )
        .select(
            *_ASSET_KEY,
            "ts",
            F.lag("ts").over(window).alias("previous_ts"),
            F.lag(offset).over(window).alias("old_offset"),
            offset.alias("new_offset"),
        )
        .withColumn("gap", F.col("old_offset") - F.col("new_offset"))
        .filter(F.abs("gap") > tolerance)
    )


def _select_source_closes(bars: DataFrame, source: str, bar_type: str) -> DataFrame:
    """Select a source's valid closes, aliasing the close column to the source name."""
    return select_valid_closes(filter_by_values(bars, source=source), bar_type).select(
        *_ASSET_KEY, "ts", F.col("close").alias(source)
    )
