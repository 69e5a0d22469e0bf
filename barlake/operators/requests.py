"""Load requests: applying defaults, validating them and expanding them into work items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendars import (
    DEFAULT_LOOKBACK_DAYS,
    days_between,
    months_in_range,
)
from barlake.functions.clock import day_of
from barlake.operators.ordered import merge_intervals
from barlake.schemas import BROKER, SOURCES

DEFAULT_ASSET_TYPE = "stock"

# Sort key that preserves the order in which instruments were requested.
REQUEST_ORDER = ["request_id", "list_pos"]

# The longest date range that the broker's history service returns in a single call.
MAX_CHUNK_DAYS = 30


def with_default_dates(requests: DataFrame) -> DataFrame:
    """Default a null ``end_date`` to the request date, and a null ``start_date`` to 3,650 days before the end."""
    end = F.coalesce("end_date", day_of("requested_at"))
    start = F.coalesce("start_date", F.date_sub(end, DEFAULT_LOOKBACK_DAYS))
    return requests.withColumns({"start_date": start, "end_date": end})


def resolve_requests(requests: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each request's date range and a ``status``: ``ok`` or the first validation failure."""
    registered = universe.select("source", F.lit(True).alias("registered")).distinct()
    is_add = F.col("command") == "add"
    is_update = F.col("command") == "update"
    has_options = (F.array_size("symbols") > 0) | F.col("asset_type").isNotNull()
    n_days = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    status = (
        F.when(~(is_add | is_update), "unknown_command")
        .when(~F.col("source").isin(*SOURCES), "unknown_source")
        .when(
            has_options & ~(is_update & (F.col("source") == BROKER)),
            "unsupported_option",
        )
        .when(is_add & F.col("registered"), "source_exists")
        .when(is_update & F.col("registered").isNull(), "source_missing")
        .when(n_days == 0, "empty_range")
        .otherwise("ok")
    )
    # Safe to broadcast: at most one row for each of the six known sources.
    known_sources = F.broadcast(registered.filter(F.col("source").isin(*SOURCES)))
    return (
        with_default_dates(requests)
        .join(known_sources, "source", "left")
        .select(
            "request_id",
            "start_date",
            "end_date",
            n_days.alias("n_days"),
            status.alias("status"),
        )
    )


def expand_days(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per calendar day in its date range."""
    days = days_between(F.col("start_date"), F.col("end_date"))
    return with_default_dates(requests).select(
        "request_id", F.explode(days).alias("day")
    )


def expand_months(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per ``yyyy-MM`` month that overlaps its date range."""
    months = months_in_range(F.col("start_date"), F.col("end_date"))
    return with_default_dates(requests).select(
        "request_id", F.explode(months).alias("month")
    )


def split_date_ranges(
    requests: DataFrame, chunk_days: int = MAX_CHUNK_DAYS
) -> DataFrame:
    """Split each request into contiguous date chunks per symbol, formatted for the broker's history service.

    A request with no symbols uses the wildcard ``*``. Chunks are produced only if the start is before the end.
    """
    requested_symbols = F.array_distinct(
        F.filter("symbols", lambda symbol: symbol != "")
    )
    symbols = F.when(F.array_size(requested_symbols) > 0, requested_symbols).otherwise(
        F.array(F.lit("*"))
    )
    span_days = F.datediff("end_date", "start_date")
    offsets = F.when(
        span_days > 0, F.sequence(F.lit(0), span_days - 1, F.lit(chunk_days))
    )
    start = F.date_add("start_date", F.col("offset"))
    end = F.least(F.date_add(start, chunk_days), "end_date")
    return (
        with_default_dates(requests)
        .withColumn("symbol", F.explode(symbols))
        .select("*", F.posexplode(offsets).alias("index", "offset"))
        .select(
            "request_id",
            "symbol",
            (F.col("index") + 1).alias("piece_no"),
            start.alias("piece_start"),
            end.alias("piece_end"),
            F.concat(F.datediff(end, start).cast("string"), F.lit(" D")).alias(
                "duration"
            ),
            F.concat(
                F.translate(end.cast("string"), "-", ""), F.lit("-00:00:00")
            ).alias("end_stamp"),
        )
    )


def get_requested_instruments(requests: DataFrame) -> DataFrame:
    """Return one instrument row per non-empty requested symbol, with its ``request_id`` and ``list_pos``."""
    return requests.select(
        "source",
        F.coalesce("asset_type", F.lit(DEFAULT_ASSET_TYPE)).alias("asset_type"),
        "request_id",
        F.posexplode("symbols").alias("list_pos", "symbol"),
    ).filter(F.col("symbol") != "")


def get_requested_ranges(requests: DataFrame) -> DataFrame:
    """Return the requested date ranges as one ``ranges`` array per ``symbol``.

    Requests without a symbol list apply to all symbols and are grouped under a null symbol. Overlapping ranges are
    merged, so the array size is bounded by the number of calendar days rather than the number of requests.
    """
    symbols = F.when(F.array_size("symbols") > 0, F.array_compact("symbols")).otherwise(
        F.array(F.lit(None))
    )
    longest_per_start = (
        with_default_dates(requests)
        .filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("symbol", F.explode(symbols))
        .groupBy("symbol", "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    merged = merge_intervals(
        longest_per_start, ["symbol"], "start_date", "end_date", max_gap=1
    )
    return merged.groupBy("symbol").agg(
        F.collect_list(F.struct("start_date", "end_date")).alias("ranges")
    )


def filter_requested(df: DataFrame, day: Column, ranges: DataFrame) -> DataFrame:
    """Keep rows whose symbol and ``day`` match :func:`get_requested_ranges`. A null day matches any range."""
    wildcard_ranges = ranges.filter(F.col("symbol").isNull()).select("ranges").scalar()

    def in_any_range(spans: Column) -> Column:
        return F.exists(
            spans,
            lambda span: day.isNull()
            | day.between(span["start_date"], span["end_date"]),
        )

    joined = df.join(ranges, "symbol", "left").withColumn(
        "common_ranges", wildcard_ranges
    )
    return joined.filter(
        in_any_range(F.col("common_ranges")) | in_any_range(F.col("ranges"))
    ).select(*df.columns)
