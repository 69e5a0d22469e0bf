"""Live tables built from tick streams. Results do not depend on micro-batch boundaries or arrival order.

Besides the output columns, each stored row holds the state needed for merging, such as a bar's closing trade.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.clock import MINUTE_US, day_of_epoch, from_epoch
from barlake.functions.numbers import floor_to
from barlake.lake.store import Partition
from barlake.lake.tables import Table
from barlake.operators.ordered import merge_intervals
from barlake.operators.ticks import (
    TRADE_TYPE,
    closing_trade,
    opening_trade,
    summarize_ticks,
)
from barlake.schemas import GZIP_EXCHANGE, OHLCV, OHLCV_SCHEMA, ZIP_EXCHANGE
from barlake.session import ROCKSDB_STATE_STORE_SETTINGS, changed_settings
from barlake.sources.trades import priced
from barlake.streaming.sinks import IncrementalTable, build_stream_writer

# An inactivity gap longer than this ends a session.
SESSION_GAP_US = 5 * MINUTE_US

_SYMBOL_KEY = ("vendor_symbol",)
_MINUTE_KEY = ("day", "vendor_symbol", "ts")


def _build_minute_table(name: str, columns: str) -> Table:
    return Table(
        name,
        f"vendor_symbol string, day date, ts timestamp_ntz, {columns}",
        _MINUTE_KEY[:1],
        _MINUTE_KEY[1:],
    )


def _aggregate_by_minute(
    ticks: DataFrame, keys: Sequence[str] = _SYMBOL_KEY
) -> DataFrame:
    time_columns = {"day": day_of_epoch("bucket_us"), "ts": from_epoch("bucket_us")}
    summaries = summarize_ticks(ticks.filter(F.col("epoch_us").isNotNull()), keys)
    return summaries.withColumns(
        {**time_columns, "opening": opening_trade(), "closing": closing_trade()}
    )


def _merge_bars(rows: DataFrame) -> DataFrame:
    bars = rows.groupBy(*_MINUTE_KEY).agg(
        *(F.min(name).alias(name) for name in ("opening", "low")),
        *(F.max(name).alias(name) for name in ("closing", "high")),
        *(F.sum(name).alias(name) for name in ("volume", "n_trades")),
    )
    return bars.withColumns(
        {"open": F.col("opening.price"), "close": F.col("closing.price")}
    )


MINUTE_BARS = IncrementalTable(
    _build_minute_table(
        "live_minute_bars",
        f"{OHLCV_SCHEMA}, n_trades bigint, opening {TRADE_TYPE}, closing {TRADE_TYPE}",
    ),
    summarize=_aggregate_by_minute,
    merge=_merge_bars,
    columns=["vendor_symbol", "ts", *OHLCV, "n_trades"],
)
"""One-minute bars per symbol, updated when late trades arrive."""


def _summarize_prices(ticks: DataFrame) -> DataFrame:
    column_mapping = {"high": "day_high", "low": "day_low", "n_trades": "day_trades"}
    return _aggregate_by_minute(priced(ticks)).withColumnsRenamed(column_mapping)


def _merge_latest_day(entries: DataFrame) -> DataFrame:
    daily_stats = entries.groupBy(*_SYMBOL_KEY, "day").agg(
        F.max("closing").alias("closing"),
        F.max("day_high").alias("day_high"),
        F.min("day_low").alias("day_low"),
        F.sum("day_trades").alias("day_trades"),
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*_SYMBOL_KEY).orderBy(F.desc("day"))
    )
    last_trade_columns = {
        "last_ts": from_epoch("closing.epoch_us"),
        "last_price": F.col("closing.price"),
    }
    return (
        daily_stats.withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .withColumns(last_trade_columns)
    )


PRICE_BOARD = IncrementalTable(
    Table(
        "price_board",
        "vendor_symbol string, last_ts timestamp_ntz, last_price double, day_high double, day_low double, "
        f"day_trades bigint, day date, closing {TRADE_TYPE}",
    ),
    summarize=_summarize_prices,
    merge=_merge_latest_day,
    columns=[
        "vendor_symbol",
        "last_ts",
        "last_price",
        "day_high",
        "day_low",
        "day_trades",
    ],
)
"""The latest price per symbol, with that day's high, low and trade count."""


def _build_partial_sessions(ticks: DataFrame) -> DataFrame:
    """Pre-aggregate ticks into time buckets as wide as the session gap.

    Trades in one bucket always share a session, so only its first and last trade times are needed for merging.
    """
    return (
        ticks.filter(F.col("epoch_us").isNotNull())
        .groupBy(*_SYMBOL_KEY, floor_to("epoch_us", SESSION_GAP_US).alias("bucket_us"))
        .agg(
            F.min("epoch_us").alias("first_us"),
            F.max("epoch_us").alias("last_us"),
            F.count("*").alias("n_trades"),
        )
        .withColumn("day", day_of_epoch("last_us"))
    )


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    sessions = merge_intervals(
        stretches,
        _SYMBOL_KEY,
        "first_us",
        "last_us",
        SESSION_GAP_US,
        totals=["n_trades"],
    )
    time_columns = {
        "first_ts": from_epoch("first_us"),
        "last_ts": from_epoch("last_us"),
        "day": day_of_epoch("last_us"),
    }
    return sessions.withColumns(time_columns).hint("rebalance", "day")


def _get_affected_session_partitions(
    delivered: set[Partition], stored: set[Partition]
) -> set[Partition]:
    """Return the stored partitions from the day before the earliest incoming partition onward.

    A trade can be merged into a session that ended just before its day began, or at any later time.
    """
    start_day = min(date.fromisoformat(day) for (day,) in delivered) - timedelta(1)
    return {(day,) for (day,) in stored if day >= start_day.isoformat()}


FEED_SESSIONS = IncrementalTable(
    Table(
        "feed_sessions",
        "vendor_symbol string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_trades bigint, first_us bigint, "
        "last_us bigint, day date",
        partition_by=("day",),
    ),
    summarize=_build_partial_sessions,
    merge=_merge_sessions,
    columns=["vendor_symbol", "first_ts", "last_ts", "n_trades"],
    reach=_get_affected_session_partitions,
)
"""Sessions of continuous trading per symbol, partitioned by end date."""


def _get_closing_trades(ticks: DataFrame) -> DataFrame:
    sources = {"zip_closing": ZIP_EXCHANGE, "gzip_closing": GZIP_EXCHANGE}
    closing_columns = {
        name: F.when(F.col("source") == source, F.col("closing"))
        for name, source in sources.items()
    }
    return _aggregate_by_minute(priced(ticks), ["source", *_SYMBOL_KEY]).withColumns(
        closing_columns
    )


def _merge_closes(rows: DataFrame) -> DataFrame:
    closes = rows.groupBy(*_MINUTE_KEY).agg(
        *(F.max(name).alias(name) for name in ("zip_closing", "gzip_closing"))
    )
    zip_close = F.col("zip_closing.price")
    gzip_close = F.col("gzip_closing.price")
    return closes.withColumns(
        {
            "zip_close": zip_close,
            "gzip_close": gzip_close,
            "price_ratio": zip_close / gzip_close,
        }
    )


EXCHANGE_SPREAD = IncrementalTable(
    _build_minute_table(
        "exchange_spread",
        f"zip_close double, gzip_close double, price_ratio double, zip_closing {TRADE_TYPE}, gzip_closing {TRADE_TYPE}",
    ),
    summarize=_get_closing_trades,
    merge=_merge_closes,
    columns=["vendor_symbol", "ts", "zip_close", "gzip_close", "price_ratio"],
    required=["zip_close", "gzip_close"],
)
"""Both exchanges' closing prices per minute, built from the union of their ticks with a ``source`` column.

A minute is stored as soon as either exchange has a trade in it, so neither stream waits for the other.
"""


def deduplicate_trades(
    gzip_trades: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start appending each trade of an at-least-once feed exactly once to the Parquet table ``output_dir/trades``.

    The deduplication key is the symbol and ``match_id``, falling back to ``seq`` (written as ``lone_seq``) when
    ``match_id`` is null. Duplicates can arrive arbitrarily late, so keys are never evicted from Spark's state store.
    This query keeps them on disk in RocksDB, regardless of the session default.
    """
    fallback_seq = F.when(F.col("match_id").isNull(), F.col("seq")).alias("lone_seq")
    trades = gzip_trades.select(
        "vendor_symbol", "match_id", fallback_seq, "seq", "time_s", "price", "size"
    )
    deduplicated = trades.dropDuplicates(["vendor_symbol", "match_id", "lone_seq"])
    with changed_settings(deduplicated.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
        return (
            build_stream_writer(
                deduplicated, f"{output_dir}/checkpoint", trigger_interval
            )
            .format("parquet")
            .start(f"{output_dir}/trades")
        )


def read_deduplicated_trades(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the trades that :func:`deduplicate_trades` has committed so far."""
    schema = (
        "vendor_symbol string, match_id string, lone_seq bigint, seq bigint, time_s decimal(16,6), "
        "price double, size double"
    )
    return spark.read.schema(schema).parquet(f"{output_dir}/trades")
