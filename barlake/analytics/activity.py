"""Trading activity metrics: order flow, turnover, volume profiles, trade sizes and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import MINUTE_US, day_of, from_epoch, time_slot_index
from barlake.functions.numbers import floor_div, floor_to, is_positive, sum_or_zero
from barlake.operators.bars import filter_bar_type
from barlake.operators.ordered import scan_in_time, sum_before
from barlake.operators.quantiles import approximate_quantiles
from barlake.operators.ticks import TRADE_ORDER
from barlake.schemas import INSTRUMENT_COLUMNS, MIN_BAR
from barlake.sources.trades import priced

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A single trade with turnover above this limit is treated as an invalid record.
MAX_TRADE_TURNOVER = 1e12

# A sketch keeps the 2**12 smallest hashes. Counts are exact up to that size and have a 1.6% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 12


def build_order_flow_bars(ticks: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Compute VWAP and volume by taker side for each symbol and time bucket."""
    size, side = F.col("size"), F.col("side")
    side_filters = {
        "buy_volume": side == "buy",
        "sell_volume": side == "sell",
        "unknown_volume": side.isNull(),
    }
    return (
        priced(ticks)
        .filter(is_positive(size))
        .groupBy(
            "vendor_symbol", floor_to("epoch_us", width_minutes * MINUTE_US).alias("ts")
        )
        .agg(
            (F.sum(F.col("price") * size) / F.sum(size)).alias("vwap"),
            *[
                sum_or_zero(F.when(condition, size)).alias(name)
                for name, condition in side_filters.items()
            ],
            F.count("*").alias("n_trades"),
        )
        .withColumn("ts", from_epoch("ts"))
    )


def build_turnover_bars(ticks: DataFrame, turnover_per_bar: int = 50_000) -> DataFrame:
    """Build bars of approximately equal turnover over each symbol's full history.

    Each trade is assigned to a bar by the cumulative turnover of all preceding trades. Trades are not split, so a large
    one leaves gaps in the bar numbers. Turnover is floored to whole units to keep the running total exact.
    """
    trades = (
        priced(ticks)
        .filter(F.col("turnover").between(0, MAX_TRADE_TURNOVER))
        .select(
            "vendor_symbol",
            *TRADE_ORDER,
            "price",
            F.floor("turnover").alias("turnover"),
        )
    )
    running_totals = {"earlier": sum_before("turnover"), "place": sum_before(F.lit(1))}
    return (
        scan_in_time(trades, ["vendor_symbol"], TRADE_ORDER, **running_totals)
        .groupBy(
            "vendor_symbol", floor_div("earlier", turnover_per_bar).alias("bar_no")
        )
        .agg(
            from_epoch(F.min("epoch_us")).alias("first_ts"),
            from_epoch(F.max("epoch_us")).alias("last_ts"),
            F.min_by("price", "place").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "place").alias("close"),
            F.sum("turnover").alias("turnover"),
            F.count("*").alias("n_trades"),
        )
    )


def compute_intraday_volume_profile(
    bars: DataFrame, slot_minutes: int = 30
) -> DataFrame:
    """Compute each instrument's volume distribution by time-of-day slot, using the stored wall-clock time."""
    return (
        filter_bar_type(bars, MIN_BAR)
        .filter(is_positive("volume"))
        .groupBy(*INSTRUMENT_COLUMNS, time_slot_index("ts", slot_minutes).alias("slot"))
        .agg(
            F.sum("volume").alias("volume"),
            F.count_distinct(day_of("ts")).alias("n_days"),
        )
        .withColumn(
            "share",
            F.col("volume")
            / F.sum("volume").over(Window.partitionBy(*INSTRUMENT_COLUMNS)),
        )
    )


def estimate_trade_size_quantiles(
    ticks: DataFrame,
    quantiles: Mapping[str, float] = SIZE_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate trade size quantiles for each symbol's daily file."""
    valid_trades = ticks.filter(is_positive("size"))
    return approximate_quantiles(
        valid_trades,
        ["vendor_symbol", "day"],
        "size",
        quantiles,
        rank_error,
        count_as="n_trades",
    )


def build_daily_trade_sketches(ticks: DataFrame) -> DataFrame:
    """Build Theta sketches of each daily file's trade ids and prices, to store and merge over any date range.

    Unlike HyperLogLog, the estimate depends only on the set of values, not on their order or partitioning.
    """
    price_level = F.when(is_positive("price"), F.col("price"))
    return ticks.groupBy("vendor_symbol", "day").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("trade_id", _SKETCH_LG_NOM_ENTRIES).alias("trade_ids"),
        F.theta_sketch_agg(price_level, _SKETCH_LG_NOM_ENTRIES).alias("price_levels"),
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct trades and price levels from daily sketches, per day and overall (``all``)."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return periods.groupBy("vendor_symbol", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("trade_ids")).alias("n_trade_ids"),
        F.theta_sketch_estimate(F.theta_union_agg("price_levels")).alias(
            "n_price_levels"
        ),
    )
