"""Simulate bracket orders on historical trades to find whether each hits its target, stop or time limit first.

A naive scan would read a full day of trades per position. Instead, per-minute aggregates are used to skip minutes whose
high and low stay within the bracket. That leaves at most one candidate exit minute per position, and only that minute's
trades are joined and aggregated. No task has to hold all of a symbol's trades.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barlake.functions.clock import MINUTE_US, from_epoch
from barlake.functions.numbers import floor_to
from barlake.operators.ticks import closing_trade, opening_trade, summarize_ticks
from barlake.scratch import materialize
from barlake.sources.trades import priced

# Ratios to the entry price. The last digit prevents rounding error from triggering an exit at the exact threshold.
TAKE_PROFIT_RATIO = 1.010000001
STOP_LOSS_RATIO = 0.994999999

_SPAN_KEY = ["vendor_symbol", "span_us"]
_MINUTE_KEY = ["vendor_symbol", "deciding_us"]
_POSITION_KEY = [*_MINUTE_KEY, "opened_us"]
_TRADE_TYPE = pa.struct(
    {"epoch_us": pa.int64(), "seq": pa.int64(), "price": pa.float64()}
)
_POSITION_SCHEMA = pa.schema(
    {
        "vendor_symbol": pa.string(),
        "opened_us": pa.int64(),
        "deciding_us": pa.int64(),
        "entry": _TRADE_TYPE,
        "closing_us": pa.int64(),
        "last_skipped": _TRADE_TYPE,
        "n_skipped": pa.int64(),
        "skipped_high": pa.float64(),
        "skipped_low": pa.float64(),
    }
)


def simulate_bracket_orders(
    ticks: DataFrame,
    target: float = TAKE_PROFIT_RATIO,
    stop: float = STOP_LOSS_RATIO,
    limit: timedelta = timedelta(days=1),
) -> DataFrame:
    """Open a long position at each symbol's first priced trade of every minute, and find its exit trade.

    The exit is the first trade, ordered by time and ``seq``, whose ratio to the entry price is above ``target`` or
    below ``stop``. Otherwise it is the last trade within ``limit`` of the entry, with ``outcome`` set to ``expired``,
    or ``open`` if the symbol has no later trade yet. ``n_trades`` excludes the entry and includes the exit; ``high``
    and ``low`` include both. ``limit`` must be a whole number of minutes.
    """
    limit_us = limit // timedelta(microseconds=1)
    if limit_us <= 0 or limit_us % MINUTE_US or not stop <= 1 <= target:
        raise ValueError(
            "the limit must be whole minutes, and the entry price must lie between stop and target"
        )
    trades = priced(ticks)
    minutes_by_span = _assign_minutes_to_spans(trades, limit_us).groupBy(*_SPAN_KEY)
    scanned = minutes_by_span.applyInArrow(
        lambda table: _skip_minutes_within_bracket(table, target, stop, limit_us),
        from_arrow_schema(_POSITION_SCHEMA),
    )
    positions = materialize(scanned)

    trade = F.col("trade")
    deadline = F.col("entry.epoch_us") + limit_us
    minute = floor_to("epoch_us", MINUTE_US).alias("deciding_us")
    trades_by_minute = trades.select(
        "vendor_symbol", minute, F.struct("epoch_us", "seq", "price").alias("trade")
    )

    def join_exit_minute_trades(df: DataFrame) -> DataFrame:
        return df.join(trades_by_minute, _MINUTE_KEY).where(trade.epoch_us <= deadline)

    def classify_exit(candidate: Column) -> Column:
        ratio = candidate.price / F.col("entry.price")
        return F.when(ratio > target, "target").when(ratio < stop, "stop")

    breaches = join_exit_minute_trades(positions).where(
        classify_exit(trade).isNotNull()
    )
    with_trigger = positions.join(
        breaches.groupBy(*_POSITION_KEY).agg(F.min(trade).alias("trigger")),
        _POSITION_KEY,
        "left",
    )
    trades_until_exit = join_exit_minute_trades(with_trigger).where(
        F.col("trigger").isNull() | (trade <= F.col("trigger"))
    )
    exit_stats = trades_until_exit.groupBy(*_POSITION_KEY).agg(
        F.max(trade).alias("last_held"),
        F.count("*").alias("n_held"),
        F.max(trade.price).alias("held_high"),
        F.min(trade.price).alias("held_low"),
    )

    last_trade_times = positions.groupBy("vendor_symbol").agg(
        F.max("closing_us").alias("latest_us")
    )
    with_exit = positions.join(exit_stats, _POSITION_KEY, "left")
    exit_trade = F.coalesce("last_held", "last_skipped")
    return with_exit.join(last_trade_times, "vendor_symbol").select(
        "vendor_symbol",
        *_prefixed_trade_columns(F.col("entry"), "entry"),
        *_prefixed_trade_columns(exit_trade, "exit"),
        classify_exit(exit_trade)
        .when(F.col("latest_us") > deadline, "expired")
        .otherwise("open")
        .alias("outcome"),
        (F.col("n_skipped") + F.zeroifnull("n_held") - 1).alias("n_trades"),
        F.greatest("skipped_high", "held_high").alias("high"),
        F.least("skipped_low", "held_low").alias("low"),
    )


def _assign_minutes_to_spans(trades: DataFrame, limit_us: int) -> DataFrame:
    """Assign each minute's aggregates to its own time span and the previous one, whose positions may still be open."""
    span = floor_to("bucket_us", limit_us)
    summaries = summarize_ticks(trades, ["vendor_symbol"])
    replicated = summaries.withColumn(
        "span_us", F.explode(F.array(span, span - limit_us))
    ).repartition(*_SPAN_KEY)
    return replicated.groupBy(*_SPAN_KEY, "bucket_us").agg(
        F.min(opening_trade()).alias("opening"),
        F.max(closing_trade()).alias("closing"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("n_trades").alias("n_trades"),
    )


def _skip_minutes_within_bracket(
    minutes: pa.Table, target: float, stop: float, limit_us: int
) -> pa.Table:
    """Take the span's positions past all whole minutes that stay within their bracket, in leaps of halving length."""
    minutes = minutes.sort_by("bucket_us")
    starts = minutes["bucket_us"].to_numpy()
    entry_minutes = minutes[
        : np.searchsorted(starts, minutes["span_us"][0].as_py() + limit_us)
    ]
    entry_prices = pc.struct_field(entry_minutes["opening"], "price").to_numpy()
    deadlines = starts[: len(entry_minutes)] + limit_us

    sparse_table = [(1, minutes["high"].to_numpy(), minutes["low"].to_numpy())]
    while 2 * sparse_table[-1][0] <= len(starts):
        step, highs, lows = sparse_table[-1]
        sparse_table.append(
            (
                2 * step,
                np.maximum(highs[:-step], highs[step:]),
                np.minimum(lows[:-step], lows[step:]),
            )
        )
    cursors = np.arange(len(entry_minutes))
    ends = np.searchsorted(starts, deadlines)
    high = entry_prices
    low = entry_prices
    for step, highs, lows in reversed(sparse_table):
        range_high = highs.take(cursors, mode="clip")
        range_low = lows.take(cursors, mode="clip")
        can_skip = (
            (cursors + step <= ends)
            & (range_high / entry_prices <= target)
            & (range_low / entry_prices >= stop)
        )
        high = np.where(can_skip, np.maximum(high, range_high), high)
        low = np.where(can_skip, np.minimum(low, range_low), low)
        cursors += step * can_skip

    cumulative_trades = np.cumsum(np.append(0, minutes["n_trades"]))
    return pa.table(
        {
            "vendor_symbol": entry_minutes["vendor_symbol"],
            "opened_us": entry_minutes["bucket_us"],
            "deciding_us": np.where(
                cursors < ends, starts.take(cursors, mode="clip"), deadlines
            ),
            "entry": entry_minutes["opening"],
            "closing_us": pc.struct_field(entry_minutes["closing"], "epoch_us"),
            "last_skipped": minutes["closing"].take(np.maximum(cursors - 1, 0)),
            "n_skipped": cumulative_trades[cursors]
            - cumulative_trades[: len(entry_minutes)],
            "skipped_high": high,
            "skipped_low": low,
        }
    ).cast(_POSITION_SCHEMA)


def _prefixed_trade_columns(trade: Column, prefix: str) -> list[Column]:
    fields = {"seq": trade.seq, "ts": from_epoch(trade.epoch_us), "price": trade.price}
    return [value.alias(f"{prefix}_{field}") for field, value in fields.items()]
