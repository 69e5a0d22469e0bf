"""Running aggregates over ordered groups that are too large for a single task.

A window partitioned by symbol sends all rows of a hot symbol to one task. To avoid this skew, each group is split into
*slices*: contiguous ranges of its sort order, such as the minutes of a trade history. Each slice is windowed
independently, then combined with the carry-over from preceding slices, which is computed from a small summary table
with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import MINUTE_US
from barlake.functions.numbers import as_column, floor_to
from barlake.scratch import materialize

SLICE_US = 10 * MINUTE_US

# Maximum number of rows from one group to process in a single task.
MAX_GROUP_ROWS = 500_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, decomposed so that it can be computed per slice.

    ``summarize(value, order)`` aggregates a slice, ``accumulate(value)`` is the window function, and
    ``combine(carry, local)`` merges the carry-over from preceding slices with the result within the current slice.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum of all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        as_column(value),
        lambda v, _: F.sum(v),
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the maximum of all preceding rows."""
    return RunningAggregate(as_column(value), lambda v, _: F.max(v), F.max, F.greatest)


def last_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        as_column(value),
        lambda v, order: F.max_by(v, F.when(v.isNotNull(), order)),
        lambda v: F.last(v, ignorenulls=True),
        lambda carry, local: F.coalesce(local, carry),
    )


def sequence_slice(seq: Column | str) -> Column:
    """Return a slice key for rows ordered by a unique integer. Each slice has at most ``MAX_GROUP_ROWS`` rows."""
    return F.shiftright(seq, MAX_GROUP_ROWS.bit_length() - 1)


def scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, equivalent to a window partitioned by ``keys`` in ascending ``order``.

    ``slice_by`` must be non-decreasing in the sort order. The key, slice and order columns must not be null.
    """
    sliced = df.withColumn("_slice", slice_by)
    return _scan(
        sliced,
        _summarize_slices(sliced, keys, order, aggregates),
        keys,
        order,
        aggregates,
    )


def scan_in_time(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    width_us: int = SLICE_US,
    max_rows: int = MAX_GROUP_ROWS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`scan_in_slices`, but with time buckets as slices. ``order`` must start with ``epoch_us``.

    A bucket with more than ``max_rows`` rows for one key, e.g. from a burst of trades or a stuck feed clock, is range
    partitioned evenly. Oversized buckets are detected from the slice summaries, so finding them needs no extra pass.
    """
    sliced = df.withColumn("_slice", floor_to("epoch_us", width_us))
    summaries = materialize(_summarize_slices(sliced, keys, order, aggregates))
    is_oversized = F.col("_n_rows") > max_rows
    if not summaries.filter(is_oversized).isEmpty():
        oversized = materialize(summaries.filter(is_oversized).select("_slice", *keys))
        repartitioned = with_range_partition(
            sliced.join(oversized, oversized.columns, "left_semi"), keys, order
        )
        repartitioned = repartitioned.withColumn(
            "_slice", F.struct("_slice", "range_no")
        ).drop("range_no")
        default_range = {"_slice": F.struct("_slice", F.lit(0).alias("range_no"))}
        sliced = (
            sliced.join(oversized, oversized.columns, "left_anti")
            .withColumns(default_range)
            .unionByName(repartitioned)
        )
        summaries = (
            summaries.filter(~is_oversized)
            .withColumns(default_range)
            .union(_summarize_slices(repartitioned, keys, order, aggregates))
        )
    return _scan(sliced, summaries, keys, order, aggregates).select(
        *df.columns, *aggregates
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], seq: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` in each group, ordered by the unique integer ``seq``.

    ``value`` and ``seq`` must not be null. Only the first and last row of each slice are windowed across slices. This
    needs no summary table or join, so it is cheaper than a scan when most groups are very small.
    """
    slice_window = Window.partitionBy(sequence_slice(seq), *keys).orderBy(seq)
    is_interior = (
        F.lag(seq).over(slice_window).isNotNull()
        & F.lead(seq).over(slice_window).isNotNull()
    )
    lagged = df.withColumns(
        {
            name: F.lag(value).over(slice_window),
            "_inner_seq": F.when(is_interior, F.col(seq)),
        }
    )
    boundary_window = Window.partitionBy(*keys, "_inner_seq").orderBy(seq)
    return lagged.withColumn(
        name, F.coalesce(name, F.lag(value).over(boundary_window))
    ).drop("_inner_seq")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    name: str,
) -> DataFrame:
    """Add a bigint column ``name`` with the 1-based row number within each group, in ascending ``order``."""
    counted = scan_in_slices(df, keys, order, slice_by, **{name: sum_before(F.lit(1))})
    return counted.withColumn(name, F.col(name) + 1)


def with_range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``range_no``, for use when the sort order has no natural slice key.

    Works for any distribution. Spark samples the range boundaries, so the result is materialized eagerly to keep them
    consistent across later passes.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def build_calendar(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Return each group's distinct days with their 1-based ``position``, ``previous_day`` and ``next_day``.

    Days are deduplicated first, so the window processes one row per day regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    calendar_columns = {
        "position": F.row_number().over(window),
        "previous_day": F.lag(day).over(window),
        "next_day": F.lead(day).over(window),
    }
    return df.select(*keys, day).distinct().withColumns(calendar_columns)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing the ``totals`` columns.

    All intervals for a key share one window partition, so callers should pre-aggregate them until their count is
    bounded by the number of calendar periods.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", F.when(F.col(start) <= previous_max_end + max_gap, 0).otherwise(1)
        )
        .withColumn("_stretch", F.sum("_opens").over(window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(name).alias(name) for name in totals],
        )
        .drop("_stretch")
    )


def _summarize_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per slice with its row count and the partial aggregates to carry over to later slices."""
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    partial_aggregates = (
        agg.summarize(agg.value, sort_key).alias(f"_inherited_{name}")
        for name, agg in aggregates.items()
    )
    return sliced.groupBy("_slice", *keys).agg(
        F.count("*").alias("_n_rows"), *partial_aggregates
    )


def _scan(
    sliced: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Spark compares the first sort column fastest, so lead with the slice, which is the most selective.
    slice_keys = ["_slice", *keys]
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_aggregates = {f"_inherited_{name}": agg for name, agg in aggregates.items()}

    carry_columns = {
        name: agg.accumulate(F.col(name)).over(preceding_slices)
        for name, agg in carry_aggregates.items()
    }
    local_columns = {
        name: agg.accumulate(agg.value).over(preceding_rows)
        for name, agg in aggregates.items()
    }
    combined_columns = {
        name: agg.combine(F.col(f"_inherited_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined = sliced.withColumns(local_columns).join(
        summaries.withColumns(carry_columns), slice_keys
    )
    return (
        joined.withColumns(combined_columns)
        .select(*sliced.columns, *aggregates)
        .drop("_slice")
    )
