"""Technical indicators over valid closes, with no look-ahead. Periods are measured in bars, not calendar days."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.analytics.returns import daily_history_window, select_valid_closes
from barlake.functions.numbers import floor_div, is_positive
from barlake.operators.bars import series_slice
from barlake.schemas import INSTRUMENT_COLUMNS, INSTRUMENT_SCHEMA, SERIES_KEY

# The weight (alpha) that each exponential moving average gives to a new value.
SMOOTHING_FACTORS = {"ema_12": 2 / 13, "ema_26": 2 / 27, "gain": 1 / 14, "loss": 1 / 14}

_DAYS_PER_MONTH = 21
_DAYS_PER_YEAR = 252

# Small enough that the weights within a block stay well clear of double overflow and underflow.
_BARS_PER_BLOCK = 1024
_BLOCK_KEY = [*SERIES_KEY, "slice", "block"]


def compute_rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute moving averages, rolling standard deviation and the 252-day high and low of daily closes.

    The averages and standard deviation are null until their window is full.
    """

    def trailing_window(n_bars: int) -> WindowSpec:
        return daily_history_window().rowsBetween(1 - n_bars, 0)

    def full_window_agg(agg_func: Callable[[str], Column], n_bars: int) -> Column:
        return F.when(
            F.row_number().over(daily_history_window()) >= n_bars,
            agg_func("close").over(trailing_window(n_bars)),
        )

    def monthly_lags(name: str) -> list[Column]:
        return [
            F.lag(name, offset).over(daily_history_window())
            for offset in range(0, _DAYS_PER_YEAR, _DAYS_PER_MONTH)
        ]

    rolling_stats = select_valid_closes(bars).select(
        *INSTRUMENT_COLUMNS,
        "ts",
        full_window_agg(F.avg, 20).alias("sma_20"),
        full_window_agg(F.avg, 50).alias("sma_50"),
        full_window_agg(F.stddev_samp, 20).alias("stdev_20"),
        F.max("close").over(trailing_window(_DAYS_PER_MONTH)).alias("month_high"),
        F.min("close").over(trailing_window(_DAYS_PER_MONTH)).alias("month_low"),
    )
    # Spark recomputes a sliding frame for every row, so combining 12 monthly extremes is cheaper than a 252-row frame.
    yearly_extremes = {
        "high_252": F.greatest(*monthly_lags("month_high")),
        "low_252": F.least(*monthly_lags("month_low")),
    }
    return rolling_stats.withColumns(yearly_extremes).drop("month_high", "month_low")


def compute_exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute ``ema_12``, ``ema_26`` and ``rsi_14`` over the full history of every series, for any bar type.

    The EMAs are seeded with the first close, and the average gain and loss with the second bar's price change. The
    averages are recursive, but are computed in blocks so that no task has to process a whole series. With smoothing
    factor r and decay d = 1 - r, the average after the i-th value x of a block is::

        d**i * (start + sum(r * x[j] / d**j for j in 1..i))

    which is a running sum within the block. Only ``start`` depends on earlier blocks, and it is derived from one
    summary row per block.
    """
    weighted_terms = _with_block_weighted_terms(bars)
    block_summaries = weighted_terms.groupBy(*_BLOCK_KEY).agg(
        F.max("step").alias("n_bars"),
        F.min_by("close", "step").alias("first_close"),
        F.max_by("close", "step").alias("last_close"),
        F.sum(F.when(F.col("step") == 2, F.col("move")).otherwise(0)).alias(
            "second_move"
        ),
        *[F.sum(name).alias(name) for name in SMOOTHING_FACTORS],
    )
    state_schema = (
        f"{INSTRUMENT_SCHEMA}, bar_type string, slice date, block bigint, bars_before bigint, "
        + ", ".join(f"{name}_start double" for name in SMOOTHING_FACTORS)
    )
    initial_states = (
        block_summaries.repartition(*SERIES_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInPandas(_propagate_block_state, state_schema)
    )

    cumulative_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = weighted_terms.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in SMOOTHING_FACTORS}
    ).join(initial_states, _BLOCK_KEY)
    averages = {
        name: _decay_factor(name) * (F.col(f"{name}_start") + F.col(name))
        for name in SMOOTHING_FACTORS
    }
    rsi = 100 * F.try_divide(averages["gain"], averages["gain"] + averages["loss"])
    return running_sums.select(
        *SERIES_KEY,
        "ts",
        averages["ema_12"].alias("ema_12"),
        averages["ema_26"].alias("ema_26"),
        F.when(F.col("bars_before") + F.col("step") > 1, rsi).alias("rsi_14"),
    )


def last_close(history: pd.DataFrame) -> float | None:
    """Feature function that returns the latest valid close."""
    closes = _extract_valid_closes(history)
    return closes[-1] if len(closes) else None


def max_drawdown(history: pd.DataFrame) -> float | None:
    """Feature function that returns the largest peak-to-trough decline in the close, as a fraction of the peak."""
    closes = _extract_valid_closes(history)
    return (1 - closes / np.maximum.accumulate(closes)).max() if len(closes) else None


def longest_rise(history: pd.DataFrame) -> int | None:
    """Feature function that returns the maximum number of consecutive increases in the close."""
    closes = _extract_valid_closes(history)
    if not len(closes):
        return None
    streak_boundaries = np.flatnonzero(
        np.concatenate([[True], np.diff(closes) <= 0, [True]])
    )
    return int(np.diff(streak_boundaries).max()) - 1


def _extract_valid_closes(history: pd.DataFrame) -> np.ndarray:
    closes = history["close"].to_numpy()
    return closes[np.isfinite(closes) & (closes > 0)]


def _decay_factor(name: str) -> Column:
    return F.exp(F.col("step") * math.log(1 - SMOOTHING_FACTORS[name]))


def _with_block_weighted_terms(bars: DataFrame) -> DataFrame:
    """Add each bar's block, its 1-based ``step`` within the block, and its weighted term for each running sum.

    The price change at a block's first bar is set to 0 here; :func:`_propagate_block_state` accounts for it in the
    block's initial state.
    """
    slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("ts")
    index = F.col("index")
    close = F.col("close")
    change = F.col("move")
    inputs = {
        "ema_12": close,
        "ema_26": close,
        "gain": F.greatest(change, F.lit(0)),
        "loss": F.greatest(-change, F.lit(0)),
    }
    return (
        bars.where(is_positive("close"))
        .select(*SERIES_KEY, "ts", "close", series_slice().alias("slice"))
        .withColumns(
            {
                "index": F.row_number().over(slice_window) - 1,
                "previous": F.lag("close").over(slice_window),
            }
        )
        .withColumns(
            {
                "block": floor_div(index, _BARS_PER_BLOCK),
                "step": index % _BARS_PER_BLOCK + 1,
            }
        )
        .withColumn(
            "move", F.when(F.col("step") > 1, close - F.col("previous")).otherwise(0)
        )
        .withColumns(
            {
                name: SMOOTHING_FACTORS[name] * value / _decay_factor(name)
                for name, value in inputs.items()
            }
        )
    )


def _propagate_block_state(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each block's initial averages from block summaries, which must be sorted by series and time."""
    current_key = None
    bars_before = 0
    previous_close = 0.0
    state = {}
    for batch in batches:
        state_rows = []
        for block in batch.to_dict("records"):
            if (key := [block[name] for name in SERIES_KEY]) != current_key:
                current_key = key
                bars_before = 0
                previous_close = block["first_close"]
                state = {
                    "ema_12": previous_close,
                    "ema_26": previous_close,
                    "gain": 0.0,
                    "loss": 0.0,
                }
            change = (
                block["first_close"] - previous_close
                if bars_before
                else block["second_move"]
            )
            initial_state = dict(state)
            for name, value in (
                ("gain", max(change, 0.0)),
                ("loss", max(-change, 0.0)),
            ):
                weight = SMOOTHING_FACTORS[name] if bars_before > 1 else 1.0
                initial_state[name] += weight * value / (1 - SMOOTHING_FACTORS[name])
            state_rows.append(
                [bars_before, *(initial_state[name] for name in SMOOTHING_FACTORS)]
            )
            n_bars = block["n_bars"]
            state = {
                name: (1 - alpha) ** n_bars * (initial_state[name] + block[name])
                for name, alpha in SMOOTHING_FACTORS.items()
            }
            bars_before = bars_before + n_bars
            previous_close = block["last_close"]
        columns = ["bars_before", *(f"{name}_start" for name in SMOOTHING_FACTORS)]
        yield batch[_BLOCK_KEY].join(pd.DataFrame(state_rows, batch.index, columns))
