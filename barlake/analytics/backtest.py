"""Walk-forward backtest of moving-average crossover rules.

Each rule is computed as extra columns on the closes, so the full parameter grid needs one shuffle of the daily bars.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.returns import daily_history_window, select_valid_closes
from barlake.functions.clock import day_of
from barlake.schemas import INSTRUMENT_COLUMNS

# Averages and growth factors within this tolerance count as equal, so floating-point error cannot affect the outcome.
_TOLERANCE = 1e-9


def backtest_walk_forward(
    bars: DataFrame,
    fast_spans: Sequence[int] = (5, 10, 20),
    slow_spans: Sequence[int] = (30, 50, 100),
    cost: float = 0.0005,
    min_training_bars: int = 100,
) -> DataFrame:
    """For each instrument and month, select the rule with the highest prior growth and report its out-of-sample result.

    A rule is long while the mean of the last ``fast`` closes is above the mean of the last ``slow`` closes, and pays a
    proportional transaction ``cost`` on every buy or sell. Ties go to the smallest spans. Months preceded by fewer than
    ``min_training_bars`` bars are omitted.
    """
    rules = sorted(product(fast_spans, slow_spans))
    train_window = (
        Window.partitionBy(*INSTRUMENT_COLUMNS)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    results = (
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            F.product(f"growth_{rule_idx}").over(train_window).alias("train_growth"),
            F.col(f"growth_{rule_idx}").alias("test_growth"),
            F.col(f"trades_{rule_idx}").alias("n_trades"),
        )
        for rule_idx, (fast, slow) in enumerate(rules)
    )
    best_rules = F.filter(
        "results",
        lambda rule: rule.train_growth
        >= F.array_max("results.train_growth") - _TOLERANCE,
    )
    return (
        _compute_monthly_results(bars, rules, cost)
        .select(
            *INSTRUMENT_COLUMNS,
            "month",
            F.array(*results).alias("results"),
            F.sum("n_bars").over(train_window).alias("n_seen"),
        )
        .filter(F.col("n_seen") >= min_training_bars)
        .select(*INSTRUMENT_COLUMNS, "month", F.inline(F.slice(best_rules, 1, 1)))
    )


def _compute_monthly_results(
    bars: DataFrame, rules: Sequence[tuple[int, int]], cost: float
) -> DataFrame:
    """Compute ``n_bars`` per instrument and month, plus a growth factor and trade count column per rule index."""
    window = daily_history_window()
    spans = sorted({span for rule in rules for span in rule})
    moving_averages = {
        f"mean_{span}": F.avg("close").over(window.rowsBetween(1 - span, 0))
        for span in spans
    }
    bar_columns = {
        "bar_no": F.row_number().over(window),
        "move": F.col("close") / F.lag("close").over(window),
    }
    signals = (
        (F.col("bar_no") >= slow)
        & (F.col(f"mean_{fast}") > (1 + _TOLERANCE) * F.col(f"mean_{slow}"))
        for fast, slow in rules
    )
    daily = (
        select_valid_closes(bars)
        .withColumns(moving_averages | bar_columns)
        .withColumn("holds", F.array(*signals))
    )
    daily = daily.withColumn(
        "held", F.coalesce(F.lag("holds").over(window), F.lit([False] * len(rules)))
    )

    agg_exprs = [F.count("*").alias("n_bars")]
    for rule_idx in range(len(rules)):
        was_long = F.col("held")[rule_idx]
        is_trade = F.col("holds")[rule_idx] != was_long
        growth = F.when(was_long, F.col("move")).otherwise(1.0) * F.when(
            is_trade, 1 - cost
        ).otherwise(1.0)
        agg_exprs += [
            F.product(growth).alias(f"growth_{rule_idx}"),
            F.count_if(is_trade).alias(f"trades_{rule_idx}"),
        ]
    return daily.groupBy(
        *INSTRUMENT_COLUMNS, F.trunc(day_of("ts"), "month").alias("month")
    ).agg(*agg_exprs)
