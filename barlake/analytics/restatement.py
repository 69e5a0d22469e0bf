"""Split adjustment and cross-source consolidation of daily bars for research."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.returns import daily_history_window
from barlake.functions.clock import day_of
from barlake.functions.numbers import is_positive, ohlcv_without_nan
from barlake.operators.bars import filter_bar_type, roll_up
from barlake.schemas import (
    DAY_BAR,
    FUTURES_ADJUSTED,
    INSTRUMENT_COLUMNS,
    MIN_BAR,
    OHLCV,
    PRICE_COLUMNS,
    SERIES_KEY,
)

SPLIT_RATIOS = (2, 3, 4, 5, 10)


def adjust_for_splits(
    bars: DataFrame,
    split_ratios: Sequence[int] = SPLIT_RATIOS,
    tolerance: tuple[float, float] = (0.9, 1.1),
) -> DataFrame:
    """Back-adjust daily stock bars for splits, adding each bar's ``split_ratio`` and adjustment ``factor``.

    A split of ratio k (one of ``split_ratios`` or its inverse) is detected when the previous valid close divided by the
    current close lies within the ``tolerance`` bounds times k. ``factor`` is the product of all later split ratios;
    prices are divided by it and volume is multiplied by it.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    later_bars_window = (
        Window.partitionBy(*INSTRUMENT_COLUMNS)
        .orderBy(F.desc("ts"))
        .rowsBetween(*preceding_frame)
    )
    valid_close = F.when(is_positive("close"), F.col("close"))
    close_ratio = (
        F.last(valid_close, ignorenulls=True).over(
            daily_history_window().rowsBetween(*preceding_frame)
        )
        / valid_close
    )
    candidate_ratios = [
        *map(float, split_ratios),
        *(1 / ratio for ratio in split_ratios),
    ]
    detected_ratio = F.coalesce(
        *(
            F.when(F.col("drop").between(tolerance[0] * k, tolerance[1] * k), k)
            for k in candidate_ratios
        )
    )
    factor = F.col("factor")
    return (
        filter_bar_type(bars, DAY_BAR)
        .filter(F.col("asset_type") == "stock")
        .select(*INSTRUMENT_COLUMNS, "ts", *ohlcv_without_nan())
        .withColumn("drop", close_ratio)
        .withColumn("split_ratio", detected_ratio)
        .withColumn(
            "factor",
            F.coalesce(F.product("split_ratio").over(later_bars_window), F.lit(1.0)),
        )
        .withColumns(
            {
                **{name: F.col(name) / factor for name in PRICE_COLUMNS},
                "volume": F.col("volume") * factor,
            }
        )
        .drop("drop")
    )


def consolidate_daily_bars(
    bars: DataFrame, excluded_sources: Sequence[str] = (FUTURES_ADJUSTED,)
) -> DataFrame:
    """Select one bar per asset and day, taking all OHLCV values from the highest-priority valid candidate.

    The candidates are each source's daily bar and its rolled-up minute bars. Daily bars take precedence, with ties
    broken by descending row count and then ascending source name. ``close_ratio``, the highest candidate close divided
    by the lowest, measures their discrepancy. Adjusted futures are excluded by default because their prices were never
    actually traded.
    """
    eligible_bars = bars.filter(
        F.col("bar_type").isin(DAY_BAR, MIN_BAR)
        & ~F.col("source").isin(*excluded_sources)
    )
    cleaned_bars = eligible_bars.withColumn(
        "volume", F.when(F.col("volume") >= 0, F.col("volume"))
    )
    candidates = roll_up(
        cleaned_bars, [F.struct(day_of("ts").alias("day"))], SERIES_KEY
    )
    range_checks = (
        F.col(name).between(F.col("low"), F.col("high")) for name in ("open", "close")
    )
    precedence = [F.col("bar_type") != DAY_BAR, -F.col("n_bars"), "source"]
    best_candidate = F.min(
        F.struct(*precedence, F.col("bar_type").alias("made_from"), *OHLCV)
    )
    return (
        candidates.filter(
            reduce(and_, [*map(is_positive, PRICE_COLUMNS), *range_checks])
        )
        .groupBy("asset_type", "symbol", "day")
        .agg(
            *(
                best_candidate[name].alias(name)
                for name in ("source", "made_from", *OHLCV)
            ),
            F.count("*").alias("n_candidates"),
            (F.max("close") / F.min("close")).alias("close_ratio"),
        )
    )
