"""Close-to-close return calculations. A close is valid if it is finite and positive; other bars are skipped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.functions.clock import day_of
from barlake.functions.numbers import is_positive
from barlake.operators.bars import filter_bar_type, series_slice
from barlake.operators.ordered import last_before, scan_in_slices
from barlake.operators.quantiles import approximate_quantiles
from barlake.schemas import DAY_BAR, INSTRUMENT_COLUMNS, MIN_BAR, SERIES_KEY

TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p95": 0.95, "p99": 0.99}


def daily_history_window() -> WindowSpec:
    """Return a window for daily bars, partitioned by instrument and ordered by timestamp."""
    return Window.partitionBy(*INSTRUMENT_COLUMNS).orderBy("ts")


def select_valid_closes(bars: DataFrame, bar_type: str = DAY_BAR) -> DataFrame:
    return (
        filter_bar_type(bars, bar_type)
        .filter(is_positive("close"))
        .select(*INSTRUMENT_COLUMNS, "ts", "close")
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily simple and log returns from the previous valid close, without adjusting for splits or dividends."""
    lagged_columns = {
        f"previous_{name}": F.lag(name).over(daily_history_window())
        for name in ("ts", "close")
    }
    ratio = F.col("close") / F.col("previous_close")
    return (
        select_valid_closes(bars)
        .withColumns(lagged_columns)
        .filter(F.col("previous_ts").isNotNull())
        .select(
            *INSTRUMENT_COLUMNS,
            "ts",
            "previous_ts",
            (ratio - 1).alias("simple_return"),
            F.ln(ratio).alias("log_return"),
        )
    )


def build_return_histories(bars: DataFrame, min_returns: int) -> DataFrame:
    """Aggregate daily log returns into one row per instrument, with ``times`` and ``returns`` arrays.

    Instruments with constant returns or fewer than ``min_returns`` observations are dropped.
    """
    histories = (
        compute_daily_returns(bars)
        .groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "log_return"))).alias("history")
        )
        .select(
            *INSTRUMENT_COLUMNS,
            F.col("history.ts").alias("times"),
            F.col("history.log_return").alias("returns"),
        )
    )
    return histories.filter(
        (F.size("returns") >= min_returns)
        & (F.array_min("returns") < F.array_max("returns"))
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility per instrument and day: the square root of the sum of squared minute log returns.

    The result is not annualized, and returns that span midnight are excluded.
    """
    intraday_window = Window.partitionBy(*INSTRUMENT_COLUMNS, "day").orderBy("ts")
    log_return = F.col("move")
    return (
        select_valid_closes(bars, MIN_BAR)
        .withColumn("day", day_of("ts"))
        .withColumn("move", F.ln(F.col("close") / F.lag("close").over(intraday_window)))
        .filter(log_return.isNotNull())
        .groupBy(*INSTRUMENT_COLUMNS, "day")
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("max_move"),
        )
    )


def estimate_tail_quantiles(
    bars: DataFrame,
    levels: Mapping[str, float] = TAIL_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate value-at-risk quantiles of the pooled bar-to-bar returns for each source, asset type and bar type."""
    closes = bars.filter(is_positive("close")).select(*SERIES_KEY, "ts", "close")
    returns = (
        scan_in_slices(
            closes, SERIES_KEY, ["ts"], series_slice(), previous=last_before("close")
        )
        .filter(F.col("previous").isNotNull())
        .withColumn("simple_return", F.col("close") / F.col("previous") - 1)
    )
    group_columns = ["source", "asset_type", "bar_type"]
    return approximate_quantiles(
        returns,
        group_columns,
        "simple_return",
        levels,
        rank_error,
        count_as="n_returns",
    )
