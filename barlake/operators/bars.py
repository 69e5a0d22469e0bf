"""Bar transformations: deduplication, gap filling, rollups and comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendars import contract_month
from barlake.functions.clock import day_of, start_of_day, time_slot_index, slot_start
from barlake.functions.numbers import ohlcv_without_nan, sum_or_zero
from barlake.schemas import (
    DAY_BAR,
    HOUR_BAR,
    INSTRUMENT_COLUMNS,
    MIN_BAR,
    OHLCV,
    PRICE_COLUMNS,
    SERIES_KEY,
)


def filter_bar_type(bars: DataFrame, bar_type: str) -> DataFrame:
    return bars.filter(F.col("bar_type") == bar_type)


def series_slice() -> Column:
    """Return a key that splits a series into slices of bounded size: by year for daily bars, otherwise by week."""
    day = day_of("ts")
    return F.when(F.col("bar_type") == DAY_BAR, F.trunc(day, "year")).otherwise(
        F.trunc(day, "week")
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire last row by ``order``, including its null values.

    Uses an aggregation rather than a window, so any number of duplicates is combined before the shuffle. A single
    order column needs no struct, which avoids a sort.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if len(order) == 1:
        aggregates = [F.max_by(name, *order).alias(name) for name in value_columns]
    else:
        latest_row = F.max(
            F.struct(*order, *[name for name in value_columns if name not in order])
        )
        aggregates = [latest_row[name].alias(name) for name in value_columns]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def fill_empty_bars(
    bars: DataFrame,
    keys: Sequence[str] = INSTRUMENT_COLUMNS,
    width_minutes: int = 1,
    totals: Sequence[str] = ("volume",),
) -> DataFrame:
    """Insert a bar, flagged as ``added``, for each missing time slot between the first and last bar of each day.

    Inserted bars have null prices and 0 in the ``totals`` columns. Prices are not forward-filled and days are not
    padded to midnight. The window is partitioned by key and day, so its size is bounded by the slots in a day.
    """
    next_ts = F.lead("ts").over(Window.partitionBy(*keys, day_of("ts")).orderBy("ts"))
    first_missing_slot = time_slot_index("ts", width_minutes) + 1
    last_missing_slot = time_slot_index(
        F.timestamp_add("MICROSECOND", F.lit(-1), next_ts), width_minutes
    )
    gaps = bars.withColumns({"_first": first_missing_slot, "_last": last_missing_slot})

    missing_slots = F.when(
        F.col("_first") <= F.col("_last"), F.sequence("_first", "_last")
    ).otherwise(F.array())
    slots = gaps.withColumn(
        "_slot", F.explode(F.concat(F.array(F.lit(None)), missing_slots))
    )

    is_added = F.col("_slot").isNotNull()
    return slots.withColumns(
        {
            "ts": F.when(
                is_added, slot_start("ts", F.col("_slot"), width_minutes)
            ).otherwise(F.col("ts")),
            **{name: F.when(~is_added, F.col(name)) for name in PRICE_COLUMNS},
            **{name: F.when(is_added, 0).otherwise(F.col(name)) for name in totals},
            "added": is_added,
        }
    ).drop("_first", "_last", "_slot")


def roll_up(
    bars: DataFrame, periods: Sequence[Column], keys: Sequence[str] = INSTRUMENT_COLUMNS
) -> DataFrame:
    """Aggregate bars to multiple coarser granularities in a single pass.

    Each item in ``periods`` is a struct identifying a bar's period; its fields become output columns. Open and close
    are the first and last non-missing values. ``n_bars`` includes empty bars.
    """
    exploded = bars.select(
        *keys, "ts", *ohlcv_without_nan(), F.explode(F.array(*periods)).alias("_period")
    )

    def ts_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("_at"))

    period_columns = exploded.schema["_period"].dataType.names
    return (
        exploded.withColumnRenamed("ts", "_at")
        .select("*", "_period.*")
        .groupBy(*keys, *period_columns)
        .agg(
            F.min_by("open", ts_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", ts_if_not_null("close")).alias("close"),
            sum_or_zero("volume").alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )


def roll_up_minute_bars(bars: DataFrame) -> DataFrame:
    """Aggregate minute bars into hourly and daily bars, with the number of minute bars in each."""
    period_starts = {
        HOUR_BAR: slot_start("ts", F.hour("ts"), 60),
        DAY_BAR: start_of_day("ts"),
    }
    periods = [
        F.struct(F.lit(name).alias("bar_type"), start.alias("ts"))
        for name, start in period_starts.items()
    ]
    return roll_up(filter_bar_type(bars, MIN_BAR), periods).withColumnRenamed(
        "n_bars", "n_minutes"
    )


def roll_up_day_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into weekly (Monday to Sunday) and calendar-month bars."""
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            F.trunc(day_of("ts"), name).alias("period_start"),
        )
        for name in ("week", "month")
    ]
    return roll_up(filter_bar_type(bars, DAY_BAR), periods)


def compare_days(
    stored: DataFrame, incoming: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Count the unchanged, changed, incoming-only and stored-only bars for each series and day in ``incoming``.

    Values are compared with a relative ``tolerance``, since floating-point sums of sizes depend on summation order.
    """
    old = F.col("old")
    new = F.col("new")
    series_day_key = [*SERIES_KEY, "day"]

    def pack_ohlcv(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(
            *SERIES_KEY,
            day_of("ts").alias("day"),
            "ts",
            F.struct(*ohlcv_without_nan()).alias(alias),
        )

    def is_close(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b) | (F.abs(a - b) < tolerance * F.abs(b))

    is_unchanged = reduce(and_, [is_close(old[name], new[name]) for name in OHLCV])
    is_matched = old.isNotNull() & new.isNotNull()
    affected = pack_ohlcv(stored, "old").join(
        pack_ohlcv(incoming, "new").select(*series_day_key).distinct(),
        series_day_key,
        "left_semi",
    )
    return (
        affected.join(pack_ohlcv(incoming, "new"), [*series_day_key, "ts"], "full")
        .groupBy(*series_day_key)
        .agg(
            F.count_if(is_matched & is_unchanged).alias("n_same"),
            (F.count_if(is_matched) - F.count_if(is_matched & is_unchanged)).alias(
                "n_changed"
            ),
            F.count_if(old.isNull()).alias("n_only_fresh"),
            F.count_if(new.isNull()).alias("n_only_stored"),
        )
    )


def tag_contract_months(bars: DataFrame) -> DataFrame:
    """Return the futures bars with the quarterly ``contract_month`` for each timestamp."""
    return bars.filter(F.col("asset_type") == "futures").withColumn(
        "contract_month", contract_month("ts")
    )
