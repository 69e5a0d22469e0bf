"""Aggregation of ticks into time bars.

A tick has ``epoch_us`` (its timestamp), ``seq`` (the tiebreaker), ``price`` and ``size``. Ticks are first reduced to
*summaries*: partial aggregates that track their opening and closing trades, so that any two can be merged. The same
representation supports wider bars, daily files and streams with late-arriving trades, and it reduces even the most
active symbol to about one row per minute before the shuffle.

Finding the first and last trade by a struct of time and ``seq`` would make Spark sort every tick. Packing the *sort
key* into a single long (``open_place`` and ``close_place``) allows a hash aggregation instead. Time and ``seq`` do not
both fit in 64 bits, so the ordering is resolved in two stages:

1. A summary covers one minute and one *block* of ``seq`` values, those with the same high 27 bits. Its sort keys are
   the time offset within the minute (26 bits) followed by the low 37 bits of ``seq``.
2. Summaries are merged into a bar. Their sort keys become the time offset within the bar (37 bits) followed by the
   block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import (
    DAY_US,
    MINUTE_US,
    SECOND_US,
    day_of_epoch,
    from_epoch,
)
from barlake.functions.numbers import floor_to, sum_or_zero
from barlake.operators.bars import fill_empty_bars
from barlake.schemas import OHLCV, PRICE_COLUMNS

TRADE_ORDER = ["epoch_us", "seq"]
# Struct type of a single trade. Its field order makes it sort in trade order.
TRADE_TYPE = "struct<epoch_us: bigint, seq: bigint, price: double>"

_LOW_SEQ_BITS = 37
_LOW_SEQ_MASK = (1 << _LOW_SEQ_BITS) - 1
_HIGH_SEQ_BITS = 64 - _LOW_SEQ_BITS


def summarize_ticks(
    ticks: DataFrame, keys: Sequence[str], width_us: int = MINUTE_US
) -> DataFrame:
    """Aggregate ticks into summaries over buckets up to one minute wide. Null timestamps go to a null bucket."""
    if not 0 < width_us <= MINUTE_US:
        raise ValueError("summaries are at most one minute wide")
    bucket = floor_to("epoch_us", width_us)
    seq = F.col("seq").cast("bigint")
    price = F.col("price")
    sort_key = F.shiftleft(F.col("epoch_us") - bucket, _LOW_SEQ_BITS) + seq.bitwiseAND(
        _LOW_SEQ_MASK
    )
    per_tick_summaries = ticks.withColumns(
        {
            "bucket_us": bucket,
            "seq_block": F.shiftright(seq, _LOW_SEQ_BITS),
            **dict.fromkeys(
                ["open_place", "close_place"], F.when(price.isNotNull(), sort_key)
            ),
            **dict.fromkeys(PRICE_COLUMNS, price),
            "volume": F.col("size"),
            "n_trades": seq.isNotNull().cast("bigint"),
        }
    )
    return _merge_summaries(per_tick_summaries, [*keys, "bucket_us", "seq_block"])


def summaries_to_bars(
    summaries: DataFrame, keys: Sequence[str], width_us: Column | int = MINUTE_US
) -> DataFrame:
    """Merge summaries into bars up to one day wide, with the key columns, ``ts``, OHLCV and ``n_trades``."""
    bar_start = floor_to("bucket_us", width_us)

    def encode_bar_sort_key(sort_key_col: str) -> Column:
        centered_offset_us = _decode_epoch_us(sort_key_col) - bar_start - DAY_US // 2
        return F.shiftleft(centered_offset_us, _HIGH_SEQ_BITS) + F.col("seq_block")

    sort_keys = {
        name: encode_bar_sort_key(name) for name in ("open_place", "close_place")
    }
    bars = _merge_summaries(
        summaries.withColumns({"bucket_us": bar_start, **sort_keys}),
        [*keys, "bucket_us"],
    )
    return bars.select(*keys, from_epoch("bucket_us").alias("ts"), *OHLCV, "n_trades")


def opening_trade() -> Column:
    """Return a summary's opening trade, or null if no trade had a price."""
    return _decode_trade("open_place", "open")


def closing_trade() -> Column:
    """Return a summary's closing trade, or null if no trade had a price."""
    return _decode_trade("close_place", "close")


def ticks_to_bars(
    ticks: DataFrame,
    keys: Sequence[str],
    widths: Sequence[timedelta] = (timedelta(minutes=1),),
) -> DataFrame:
    """Aggregate ticks into bars of each width, identified by ``width_seconds``, in a single pass.

    Buckets include their start, which becomes ``ts``, and exclude their end. Open and close are the first and last
    price by time, then ``seq``. Ticks with a null price still count toward volume. Empty buckets produce no row.
    Widths must be whole seconds that divide 24 hours, so that buckets align with day boundaries.
    """
    seconds = sorted({_to_whole_seconds(width) for width in widths})
    if not seconds:
        raise ValueError("at least one bar width is needed")
    timestamped_ticks = ticks.filter(F.col("epoch_us").isNotNull())
    summaries = summarize_ticks(
        timestamped_ticks, keys, math.gcd(60, *seconds) * SECOND_US
    )
    summaries_by_width = summaries.withColumn(
        "width_seconds", F.explode(F.lit(seconds))
    )
    width_us = F.col("width_seconds").cast("bigint") * SECOND_US
    return summaries_to_bars(summaries_by_width, ["width_seconds", *keys], width_us)


def build_daily_minute_bars(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build gap-filled minute bars from daily tick files, where ``day`` is the date of each tick's file.

    Ticks whose timestamp is null or outside their file's date are excluded from the bars. They are counted in one row
    per file with a null ``ts``, so that a load can report them without rescanning the ticks.
    """
    file_keys = [*keys, "day"]
    validated = ticks.withColumn(
        "epoch_us", F.when(day_of_epoch("epoch_us") == F.col("day"), F.col("epoch_us"))
    )
    # Repartition by file after aggregating to minutes, so bar aggregation and gap filling share one shuffle.
    bars = summaries_to_bars(
        summarize_ticks(validated, file_keys).repartition(*file_keys), file_keys
    )
    return fill_empty_bars(bars, file_keys, totals=("volume", "n_trades")).drop("added")


def _merge_summaries(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return summaries.groupBy(*group_cols).agg(
        F.min("open_place").alias("open_place"),
        F.max("close_place").alias("close_place"),
        F.min_by("open", "open_place").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_place").alias("close"),
        sum_or_zero("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
    )


def _decode_trade(sort_key_col: str, price_col: str) -> Column:
    seq = F.shiftleft("seq_block", _LOW_SEQ_BITS) + F.col(sort_key_col).bitwiseAND(
        _LOW_SEQ_MASK
    )
    trade = F.struct(
        _decode_epoch_us(sort_key_col).alias("epoch_us"),
        seq.alias("seq"),
        F.col(price_col).alias("price"),
    )
    return F.when(F.col(sort_key_col).isNotNull(), trade)


def _decode_epoch_us(sort_key_col: str) -> Column:
    return F.col("bucket_us") + F.shiftright(sort_key_col, _LOW_SEQ_BITS)


def _to_whole_seconds(width: timedelta) -> int:
    second = timedelta(seconds=1)
    if width < second or width % second or timedelta(days=1) % width:
        raise ValueError(
            f"a bar width must be whole seconds that divide 24 hours, not {width}"
        )
    return width // second
