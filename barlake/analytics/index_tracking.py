"""Equal-weight index portfolios built from point-in-time constituents to avoid survivorship bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.returns import select_valid_closes
from barlake.functions.clock import day_of
from barlake.scratch import materialize

START_LEVEL = 100.0

_HOLDING_PERIOD_KEY = ["index_name", "bought"]


def track_indexes(
    members: DataFrame, bars: DataFrame, start_level: float = START_LEVEL
) -> DataFrame:
    """Compute each index's ``level`` for every day after its first snapshot on which any stock has a valid close.

    ``members`` holds constituent snapshots (``index_name``, ``day``, ``ticker``) and ``bars`` holds one source's stock
    bars. On each snapshot date the portfolio is rebalanced equally across the constituents that have a price, then held
    until the next snapshot. Closes are forward-filled without limit, so a delisted stock keeps its last value. If no
    constituent has a price, the level is unchanged. ``held_since`` is the date of the effective snapshot and ``n_held``
    is the number of stocks bought on that date.

    Days are mapped to their ``position`` in a shared calendar, so every join is an equi-join and the cost scales with
    the daily holdings. Window functions process only one row per day, or per day and index or stock.
    """
    constituents = materialize(
        members.select("index_name", "day", F.col("ticker").alias("symbol"))
        .dropna()
        .distinct()
    )
    closes = select_valid_closes(bars).select(
        "symbol", "ts", day_of("ts").alias("day"), "close"
    )
    calendar = materialize(_build_trading_calendar(closes, constituents))
    last_position = calendar.count()

    next_close_position = F.lead("position", default=last_position + 1).over(
        Window.partitionBy("symbol").orderBy("ts")
    )
    close_intervals = (
        closes.join(constituents, "symbol", "left_semi")
        .join(calendar, "day")
        .withColumn("until", next_close_position - 1)
    )
    prices = close_intervals.select(
        "symbol", _explode_positions(F.col("position"), F.col("until")), "close"
    )

    next_snapshot_position = F.lead("position", default=last_position).over(
        Window.partitionBy("index_name").orderBy("position")
    )
    snapshots = (
        constituents.select("index_name", "day").distinct().join(calendar, "day")
    )
    holding_periods = snapshots.withColumns(
        {"bought": F.col("position"), "sold": next_snapshot_position}
    )
    days_held = _explode_positions(F.col("bought") + 1, F.col("sold"))

    purchases = constituents.join(holding_periods, ["index_name", "day"]).join(
        prices, ["symbol", "position"]
    )
    holdings = purchases.select(
        *_HOLDING_PERIOD_KEY, "symbol", F.col("close").alias("cost"), days_held
    )
    holdings_by_day = holdings.join(prices, ["symbol", "position"]).groupBy(
        *_HOLDING_PERIOD_KEY, "position"
    )
    portfolio_growth = holdings_by_day.agg(
        F.avg(F.col("close") / F.col("cost")).alias("growth"),
        F.count("*").alias("n_held"),
    )

    period_days = holding_periods.select(
        *_HOLDING_PERIOD_KEY, "sold", F.col("day").alias("held_since"), days_held
    )
    growth = F.coalesce("growth", F.lit(1.0))
    preceding_window = (
        Window.partitionBy("index_name")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_growth = F.coalesce(
        F.product(F.when(F.col("position") == F.col("sold"), growth)).over(
            preceding_window
        ),
        F.lit(1.0),
    )
    levels = period_days.join(
        portfolio_growth, [*_HOLDING_PERIOD_KEY, "position"], "left"
    ).withColumn("level", start_level * prior_growth * growth)
    return levels.join(calendar.filter("is_traded"), "position").select(
        "index_name",
        "day",
        "level",
        "held_since",
        F.zeroifnull("n_held").alias("n_held"),
    )


def _build_trading_calendar(closes: DataFrame, constituents: DataFrame) -> DataFrame:
    days = closes.select("day", F.lit(True).alias("is_traded")).union(
        constituents.select("day", F.lit(False))
    )
    distinct_days = days.groupBy("day").agg(F.bool_or("is_traded").alias("is_traded"))
    return distinct_days.withColumn(
        "position", F.row_number().over(Window.orderBy("day"))
    )


def _explode_positions(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias("position")
