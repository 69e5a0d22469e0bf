"""Normalize the exchanges' extracted trade tables to a common tick schema.

A tick has ``vendor_symbol``, ``day`` (the file date), ``seq``, ``epoch_us``, ``price``, ``size`` and the taker's
``side``. Times are kept as epoch integers until a result needs a timestamp, which is cheaper on billions of rows and
avoids depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import SECOND_US, from_epoch
from barlake.functions.numbers import is_positive, nan_to_null
from barlake.operators.universe import get_distinct_instruments
from barlake.schemas import GZIP_EXCHANGE, INSTRUMENT_COLUMNS, ZIP_EXCHANGE


def zip_ticks(trades: DataFrame) -> DataFrame:
    """Convert zip exchange trades (millisecond timestamps) to ticks that also have ``trade_id`` and ``turnover``."""
    side = F.when(F.col("is_buyer_maker"), "sell").when(~F.col("is_buyer_maker"), "buy")
    columns = _tick_columns(F.try_multiply("time_ms", F.lit(1_000)), "qty", side)
    return trades.select(*columns, "trade_id", F.col("quote_qty").alias("turnover"))


def gzip_ticks(trades: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Convert gzip exchange trades (fractional-second timestamps) to ticks.

    The feed may redeliver rows. Deduplication requires a shuffle, so callers unaffected by duplicates can skip it with
    ``drop_copies=False``.
    """
    side = F.when(F.lower("side").isin("buy", "sell"), F.lower("side"))
    ticks = trades.select(
        *_tick_columns((F.col("time_s") * SECOND_US).cast("bigint"), "size", side)
    )
    return ticks.distinct() if drop_copies else ticks


def priced(ticks: DataFrame) -> DataFrame:
    """Filter to ticks with a timestamp and a valid, positive price."""
    return ticks.filter(F.col("epoch_us").isNotNull() & is_positive("price"))


def union_exchange_ticks(
    zip_trades: DataFrame, gzip_trades: DataFrame, drop_copies: bool = True
) -> DataFrame:
    """Union both exchanges' ticks, adding a ``source`` column that identifies the exchange."""
    zip_df = zip_ticks(zip_trades).withColumn("source", F.lit(ZIP_EXCHANGE))
    gzip_df = gzip_ticks(gzip_trades, drop_copies).withColumn(
        "source", F.lit(GZIP_EXCHANGE)
    )
    return zip_df.select(*gzip_df.columns).union(gzip_df)


def normalize_ticks(
    zip_trades: DataFrame, gzip_trades: DataFrame, universe: DataFrame
) -> DataFrame:
    """Map both exchanges' trades to the lake's instruments, dropping unmatched trades and those with no timestamp."""
    ticks = union_exchange_ticks(zip_trades, gzip_trades)
    instruments = get_distinct_instruments(
        universe.filter(F.col("source").isin(ZIP_EXCHANGE, GZIP_EXCHANGE))
    )
    return (
        ticks.filter(F.col("epoch_us").isNotNull())
        .join(instruments, ["source", "vendor_symbol"])
        .select(
            *INSTRUMENT_COLUMNS,
            "seq",
            from_epoch("epoch_us").alias("ts"),
            "price",
            "size",
            "side",
        )
    )


def _tick_columns(
    epoch_us: Column, size_column: str, side: Column
) -> list[Column | str]:
    return [
        "vendor_symbol",
        F.col("file_date").alias("day"),
        "seq",
        epoch_us.alias("epoch_us"),
        nan_to_null("price").alias("price"),
        nan_to_null(size_column).alias("size"),
        side.alias("side"),
    ]
