"""Queries that parse raw vendor feeds into typed tables, before ingestion into a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.plans.unpack import extract_members, scan_archives, unpack_archives
from barlake.queries.sql_parts import (
    BROKER_ROWS,
    BROKER_SERIES,
    FUTURES_LINES,
    GZIP_TICKS,
    INSTRUMENTS,
    INSTRUMENT_KEY,
    LATEST_QUOTES,
    ZIP_TICKS,
)
from barlake.schemas import (
    FUTURES_ADJUSTED,
    FUTURES_UNADJUSTED,
    GZIP_EXCHANGE,
    OHLCV,
    ZIP_EXCHANGE,
)
from barlake.scratch import scratch_folder
from barlake.sources import broker, futures, quotes, trades
from barlake.sources.landing import read_table


def unpack_trade_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the archives of both exchanges and all markets into one tick table, and report unreadable archives."""
    return unpack_archives(
        read_table(spark, folder, "vendor_files"), scratch_folder(spark, "ticks")
    ).rows


def scan_zip_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read ticks directly from the zip exchange's archives. Each unreadable archive yields one error row."""
    return scan_archives(read_table(spark, folder, "vendor_files"), [ZIP_EXCHANGE])


def scan_gzip_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read ticks directly from the gzip exchange's archives. Each unreadable archive yields one error row."""
    return scan_archives(read_table(spark, folder, "vendor_files"), [GZIP_EXCHANGE])


def normalize_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize both exchanges' trades to a common schema, mapping vendor symbols to the lake's instrument keys."""
    tables = [
        read_table(spark, folder, name)
        for name in ("zip_trades", "gzip_trades", "universe")
    ]
    return trades.normalize_ticks(*tables)


NORMALIZE_TICKS_SQL = f"""
SELECT {INSTRUMENT_KEY}, seq, traded_at AS ts, price, size, side
FROM ({ZIP_TICKS} UNION ALL BY NAME {GZIP_TICKS}) JOIN {INSTRUMENTS} USING (source, vendor_symbol)
"""


def scan_futures_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the adjusted and unadjusted minute files into a bar or a ``bad_line``, keeping duplicates."""
    lines = read_table(spark, folder, "futures_lines")
    adjusted, unadjusted = (
        futures.parse_minute_files(lines, source).withColumn("source", F.lit(source))
        for source in (FUTURES_ADJUSTED, FUTURES_UNADJUSTED)
    )
    is_valid = F.col("ts").isNotNull()
    ohlcv_cols = [F.when(is_valid, F.col(name)).alias(name) for name in OHLCV]
    bad_line = F.when(~is_valid, F.col("line")).alias("bad_line")
    return adjusted.union(unadjusted).select(
        "source", "symbol", "seq", "ts", *ohlcv_cols, bad_line
    )


SCAN_FUTURES_BARS_SQL = f"""
SELECT * FROM {FUTURES_LINES} WHERE ts IS NOT NULL UNION ALL BY NAME
SELECT source, symbol, seq, line AS bad_line FROM {FUTURES_LINES} JOIN futures_lines USING (seq) WHERE ts IS NULL
"""


def scan_ticker_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the contracts in the futures vendor's listing files, with their names and date ranges."""
    return futures.read_listings(read_table(spark, folder, "vendor_files"))


def extract_constituents(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the constituents from the saved index pages, and report invalid pages and rows."""
    constituents = extract_members(
        read_table(spark, folder, "vendor_files"), scratch_folder(spark, "members")
    ).rows
    return constituents.drop("index_name", "day")


def normalize_broker_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return every broker row with its timestamp string parsed; ``ts`` is null if parsing fails."""
    return broker.normalize_broker_bars(read_table(spark, folder, "broker_bars"))


NORMALIZE_BROKER_BARS_SQL = f"SELECT * FROM {BROKER_ROWS}"


def union_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the broker's overlapping chunks into one series per instrument, recording each bar's source chunk."""
    return broker.union_chunks(normalize_broker_bars(spark, folder))


UNION_CHUNKS_SQL = f"SELECT * FROM {BROKER_SERIES}"


def normalize_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the daily vendor's latest quote for each ticker and date to a bar."""
    return quotes.normalize_daily_bars(read_table(spark, folder, "daily_quotes"))


NORMALIZE_DAILY_BARS_SQL = f"SELECT * FROM {LATEST_QUOTES}"
