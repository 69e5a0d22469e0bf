"""Cross-sectional analytics: calendar alignment, momentum ranking, market beta and sector returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.returns import (
    daily_history_window,
    compute_daily_returns,
    select_valid_closes,
)
from barlake.functions.clock import day_of
from barlake.functions.numbers import floor_div
from barlake.operators.bars import filter_bar_type
from barlake.operators.membership import get_latest_sectors
from barlake.operators.ordered import build_calendar, with_range_partition, number_rows
from barlake.schemas import DAY_BAR, INSTRUMENT_COLUMNS


def build_aligned_close_panel(bars: DataFrame) -> DataFrame:
    """Forward-fill each instrument's close over its source's calendar, starting at its first valid close.

    ``age`` is the number of calendar entries since the close was observed. Each close is exploded up to the next one,
    which avoids a cross join of instruments and days.
    """
    calendar = build_calendar(filter_bar_type(bars, DAY_BAR), ["source"], "ts").select(
        "source",
        "ts",
        "position",
        F.max("position").over(Window.partitionBy("source")).alias("last_position"),
    )
    valid_until = F.coalesce(
        F.lead("position").over(daily_history_window()) - 1, "last_position"
    )
    filled_closes = (
        select_valid_closes(bars)
        .join(calendar, ["source", "ts"])
        .withColumn("valid_until", valid_until)
        .select(
            *INSTRUMENT_COLUMNS,
            "close",
            F.col("ts").alias("close_ts"),
            F.posexplode(F.sequence("position", "valid_until")).alias(
                "age", "position"
            ),
        )
    )
    return filled_closes.join(calendar, ["source", "position"]).select(
        *INSTRUMENT_COLUMNS, "ts", "close", "close_ts", "age"
    )


def rank_by_momentum(bars: DataFrame, months: int = 3) -> DataFrame:
    """Rank one market's symbols each month by their growth over ``months`` and assign deciles.

    Rank 1 is the highest growth, with ties broken by ascending symbol. Each month is range-partitioned to avoid
    ranking it in a single task.
    """
    monthly_closes = (
        select_valid_closes(bars)
        .groupBy("symbol", F.trunc(day_of("ts"), "month").alias("month"))
        .agg(F.max_by("close", "ts").alias("close"))
    )
    month_index = F.year("month") * 12 + F.month("month")
    lookback_window = (
        Window.partitionBy("symbol").orderBy(month_index).rangeBetween(-months, -months)
    )
    momentum = (
        monthly_closes.withColumn(
            "growth", F.col("close") / F.max("close").over(lookback_window)
        )
        .filter(F.col("growth").isNotNull())
        .select("month", "symbol", "growth", (-F.col("growth")).alias("best_first"))
    )
    sort_columns = ["best_first", "symbol"]
    partitioned = with_range_partition(momentum, ["month"], sort_columns)
    monthly_counts = partitioned.groupBy("month").agg(F.count("*").alias("n_ranked"))
    ranked = number_rows(
        partitioned, ["month"], sort_columns, F.col("range_no"), "place"
    ).join(monthly_counts, "month")
    decile = floor_div(10 * (F.col("place") - 1), F.col("n_ranked")) + 1
    return ranked.select(
        "month", "symbol", "growth", "place", decile.cast("int").alias("decile")
    )


def compute_market_beta(
    bars: DataFrame, is_market: Column, min_days: int = 60
) -> DataFrame:
    """Regress each instrument's daily returns on those of the single benchmark selected by ``is_market``, using OLS.

    An instrument needs at least ``min_days`` of overlap with the benchmark, and neither series may be constant over it.
    """
    market_returns = compute_daily_returns(bars.filter(is_market)).select(
        "ts", F.col("simple_return").alias("market")
    )
    paired_returns = (
        compute_daily_returns(bars.filter(~is_market))
        .withColumnRenamed("simple_return", "own")
        .join(market_returns, "ts")
    )
    both_vary = (F.min("own") < F.max("own")) & (F.min("market") < F.max("market"))
    regressions = paired_returns.groupBy(*INSTRUMENT_COLUMNS).agg(
        F.count("*").alias("n_days"),
        F.regr_slope("own", "market").alias("beta"),
        F.regr_intercept("own", "market").alias("alpha"),
        F.try_divide(
            F.covar_pop("own", "market"), F.stddev_pop("own") * F.stddev_pop("market")
        ).alias("correlation"),
        both_vary.alias("both_vary"),
    )
    return regressions.filter(F.col("both_vary") & (F.col("n_days") >= min_days)).drop(
        "both_vary"
    )


def compute_sector_returns(stock_bars: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each sector's equal-weight daily return and breadth. ``members`` holds index constituent rows."""
    daily_return = F.col("simple_return")
    return (
        compute_daily_returns(stock_bars)
        .join(
            get_latest_sectors(members).withColumnRenamed("ticker", "symbol"), "symbol"
        )
        .groupBy("sector", "ts")
        .agg(
            F.count("*").alias("n_stocks"),
            F.avg(daily_return).alias("mean_return"),
            F.count_if(daily_return > 0).alias("n_up"),
            F.count_if(daily_return < 0).alias("n_down"),
        )
    )
