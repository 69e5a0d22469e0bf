"""Classify trades as seller- or buyer-initiated from prices and timestamps, for feeds that do not report the side.

Each trade has four features: the direction of the latest price change, whether this trade caused it, the direction of
the last change before this trade, and whether the trade came within a second of the previous one. The model estimates
the sell rate for each feature combination. Rare combinations are smoothed toward the rate for their direction alone,
which is the classic tick rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import SECOND_US
from barlake.operators.ordered import (
    RunningAggregate,
    last_before,
    max_before,
    scan_in_time,
)
from barlake.operators.ticks import TRADE_ORDER
from barlake.scratch import materialize
from barlake.sources.trades import priced

FEATURE_COLUMNS = ["direction", "moved", "earlier_direction", "in_burst"]

# Weight of the tick-rule prior, as a pseudo-count of trades per feature combination.
_PRIOR_TRADES = 50


def extract_trade_features(ticks: DataFrame) -> DataFrame:
    """Return the ``seq``, ``day``, ``side`` and features of every priced trade.

    Features never use future trades or the ``side`` label.
    """

    def scan_by_symbol(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        return scan_in_time(df, ["vendor_symbol"], TRADE_ORDER, **aggregates)

    base_columns = ["vendor_symbol", *TRADE_ORDER, "day", "side"]
    trades = priced(ticks).select(*base_columns, "price")
    price_changes = scan_by_symbol(
        trades, last_price=last_before("price"), last_us=max_before("epoch_us")
    ).select(
        *base_columns,
        F.nullifzero(F.signum(F.col("price") - F.col("last_price")).cast("int")).alias(
            "change"
        ),
        F.coalesce(
            F.col("epoch_us") - F.col("last_us") < SECOND_US, F.lit(False)
        ).alias("in_burst"),
    )
    return scan_by_symbol(
        materialize(price_changes), earlier_change=last_before("change")
    ).select(
        "seq",
        "day",
        "side",
        F.coalesce("change", "earlier_change", F.lit(0)).alias("direction"),
        F.col("change").isNotNull().alias("moved"),
        F.zeroifnull("earlier_change").alias("earlier_direction"),
        "in_burst",
    )


def fit_side_model(features: DataFrame) -> DataFrame:
    """Estimate the sell ``probability`` per feature combination (at most 36 rows) from trades with a known side."""
    counts = (
        features.filter(F.col("side").isNotNull())
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.count_if(F.col("side") == "sell").alias("sells"),
            F.count("*").alias("trades"),
        )
    )
    direction_window = Window.partitionBy("direction")
    prior = (F.sum("sells").over(direction_window) + 1) / (
        F.sum("trades").over(direction_window) + 2
    )
    probability = (F.col("sells") + _PRIOR_TRADES * prior) / (
        F.col("trades") + _PRIOR_TRADES
    )
    return counts.select(*FEATURE_COLUMNS, probability.alias("probability"))


def predict_sides(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add each trade's sell ``probability``. For unseen feature combinations, a downtick counts as a likely sell."""
    fallback_probability = 0.5 - 0.25 * F.col("direction")
    return features.join(F.broadcast(model), FEATURE_COLUMNS, "left").withColumn(
        "probability", F.coalesce("probability", fallback_probability)
    )
