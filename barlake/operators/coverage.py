"""Time coverage and gap detection for bar data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import day_of
from barlake.operators.ordered import build_calendar
from barlake.operators.selection import filter_by_values
from barlake.operators.universe import get_distinct_instruments
from barlake.schemas import BAR_TYPES, INSTRUMENT_COLUMNS, SERIES_KEY, check_bar_type
from barlake.scratch import materialize

# Series with the same values in these columns share a trading calendar.
_MARKET_KEY = ["source", "asset_type", "bar_type"]


def compute_time_coverage(bars: DataFrame) -> DataFrame:
    """Return the time range of each series, along with the overall range for its source and bar type.

    The bars are read and shuffled once. Each series' distinct days are collected before the shuffle, in a set whose
    size is bounded by the number of calendar days.
    """
    series_stats = bars.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_bars"),
        F.size(F.collect_set(day_of("ts"))).cast("bigint").alias("n_days"),
    )
    series_stats = materialize(series_stats)
    source_stats = series_stats.groupBy("source", "bar_type").agg(
        F.min("first_ts").alias("source_first_ts"),
        F.max("last_ts").alias("source_last_ts"),
    )
    return series_stats.join(source_stats, ["source", "bar_type"]).select(
        *series_stats.columns, "source_first_ts", "source_last_ts"
    )


def summarize_sources(
    universe: DataFrame,
    bars: DataFrame,
    source: str | None = None,
    bar_type: str | None = None,
) -> DataFrame:
    """Return universe counts per source and asset type with the source's time range. Both filters are optional."""
    bar_types = BAR_TYPES if bar_type is None else [check_bar_type(bar_type)]
    universe = filter_by_values(universe, source=source)
    bars = filter_by_values(bars, source=source, bar_type=bar_type)
    universe_counts = universe.groupBy("source", "asset_type").agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("symbol").alias("n_instruments"),
    )
    return (
        universe_counts.withColumn("bar_type", F.explode(F.lit(list(bar_types))))
        .join(_source_periods(bars), ["source", "bar_type"], "left")
        .select(
            "source",
            "asset_type",
            "bar_type",
            "n_entries",
            "n_instruments",
            "first_ts",
            "last_ts",
        )
    )


def compute_source_sizes(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the universe entry count, bar count and latest bar timestamp for each source in either input."""
    universe_counts = universe.groupBy("source").agg(F.count("*").alias("n_entries"))
    bar_stats = bars.groupBy("source").agg(
        F.count("*").alias("n_bars"), F.max("ts").alias("last_ts")
    )
    return universe_counts.join(bar_stats, "source", "full").fillna(
        0, ["n_entries", "n_bars"]
    )


def find_missing_days(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between the first and last bar of each series.

    A trading day is one on which any instrument with the same source, asset type and bar type has a bar, so weekends
    and holidays neither count towards a gap nor split it. Gaps are detected from the difference in calendar position
    between a series' consecutive observed days, without enumerating the missing days.
    """
    days = bars.select(*SERIES_KEY, day_of("ts").alias("day"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    return (
        days.distinct()
        .join(build_calendar(days, _MARKET_KEY, "day"), [*_MARKET_KEY, "day"])
        .select(
            *SERIES_KEY,
            F.lag("next_day").over(series_window).alias("first_missing"),
            F.col("previous_day").alias("last_missing"),
            (F.col("position") - F.lag("position").over(series_window) - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )


def find_stale_instruments(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Find registered series that lag their market's latest trading day, and instruments with no bars.

    ``resume_from`` is the first trading day after a series' last bar, and ``days_behind`` counts the trading days
    since that bar. Trading days are defined as in :func:`find_missing_days`. For an instrument with no bars, all other
    columns are null, including ``bar_type``.
    """
    calendar = build_calendar(
        bars.withColumn("last_day", day_of("ts")), _MARKET_KEY, "last_day"
    ).select(
        *_MARKET_KEY,
        "last_day",
        F.col("next_day").alias("resume_from"),
        (F.count("*").over(Window.partitionBy(*_MARKET_KEY)) - F.col("position")).alias(
            "days_behind"
        ),
    )
    last_days = (
        bars.groupBy(*SERIES_KEY)
        .agg(day_of(F.max("ts")).alias("last_day"))
        .join(calendar, [*_MARKET_KEY, "last_day"])
    )
    return (
        get_distinct_instruments(universe)
        .join(last_days, INSTRUMENT_COLUMNS, "left")
        .filter(~F.col("days_behind").eqNullSafe(0))
        .select(*SERIES_KEY, "last_day", "resume_from", "days_behind")
    )


def _source_periods(bars: DataFrame) -> DataFrame:
    return bars.groupBy("source", "bar_type").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
