"""Vendor feeds that transform landed data into bars and load outcomes.

Each feed processes all instruments and days in a single pass over the landed data, filtering out other instruments
before parsing or aggregation. The result, including error rows, is materialized once and reused for both the bars and
the outcomes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.errors import UnknownSourceError
from barlake.functions.calendars import DayRange
from barlake.functions.clock import day_of
from barlake.lake.writes import MERGE, REPLACE
from barlake.operators.bars import keep_latest
from barlake.operators.membership import get_current_members
from barlake.operators.selection import filter_by_values
from barlake.operators.ticks import build_daily_minute_bars
from barlake.operators.universe import map_vendor_symbols, menu_from_tickers
from barlake.schemas import (
    BROKER,
    DAILY_VENDOR,
    DAY_BAR,
    FUTURES_ADJUSTED,
    FUTURES_UNADJUSTED,
    GZIP_EXCHANGE,
    INSTRUMENT_COLUMNS,
    MIN_BAR,
    OHLCV,
    ZIP_EXCHANGE,
)
from barlake.scratch import materialize
from barlake.sources.archives import (
    DEFAULT_MARKET,
    MARKET_FOLDERS,
    decode_archive_ticks,
    select_daily_archives,
    get_market_source,
)
from barlake.sources.broker import normalize_broker_bars, union_chunks
from barlake.sources.files import failed_files
from barlake.sources.futures import parse_minute_files, read_listings
from barlake.sources.index_pages import read_members
from barlake.sources.landing import Landing
from barlake.sources.quotes import (
    QUOTED_ASSET_TYPES,
    decode_wide_downloads,
    normalize_daily_bars,
)
from barlake.sources.trades import gzip_ticks, zip_ticks

LOADED = "loaded"
EMPTY = "empty"  # The landed data has no rows in the date range.
MISSING = "missing"  # No landed data was found.
UNREADABLE = "unreadable"  # The file is corrupt or has a malformed line.
UNMAPPED = "unmapped"  # The instrument has no vendor symbol mapping.
UNSUPPORTED = "unsupported"  # The vendor does not quote this asset type.
REFUSED = "refused"  # An initial load rejected a unit that already exists.
FAILED = "failed"  # The job failed for the entire source.


@dataclass(frozen=True)
class FetchResult:
    """A feed's bars (unique by key), load log records, and any rejected rows or failed files."""

    bars: DataFrame
    outcomes: DataFrame
    rejected: DataFrame | None = None
    failed_files: DataFrame | None = None


class Feed(ABC):
    """Base class for vendor feeds. Subclass it to load a new vendor with the existing jobs."""

    bar_type = MIN_BAR
    refresh_mode = REPLACE

    # Whether the vendor serves arbitrary symbols, which allows an update to add symbols to the menu.
    open_menu = False

    # Whether a date range can be read without parsing the full history, which allows backfilling in batches.
    lands_by_day = True

    def __init__(self, source: str):
        self.source = source

    def menu(self, landing: Landing) -> DataFrame:
        """Return the instruments to register on the initial load, by default from the landing area's universe table."""
        return filter_by_values(landing.table("universe"), source=self.source).drop(
            "source"
        )

    @abstractmethod
    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        """Build full days of bars for ``instruments``, which must be distinct."""

    def as_bars(self, df: DataFrame) -> DataFrame:
        timestamped = df.filter(F.col("ts").isNotNull())
        return timestamped.select(
            *INSTRUMENT_COLUMNS, F.lit(self.bar_type).alias("bar_type"), "ts", *OHLCV
        )


class ExchangeFeed(Feed):
    """Aggregates exchange trades into minute bars and reports an outcome for every expected instrument-day."""

    def __init__(
        self, source: str, trade_table: str, to_ticks: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(source)
        self._trade_table = trade_table
        self._to_ticks = to_ticks

    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        minute_bars = build_daily_minute_bars(
            self._ticks(landing, instruments, days), ["vendor_symbol", "error"]
        )
        rows = materialize(minute_bars.join(instruments, "vendor_symbol"))
        expected = instruments.withColumn("day", days.each_day())
        status = F.when(F.col("vendor_symbol").isNull(), UNMAPPED).otherwise(
            F.coalesce("status", F.lit(MISSING))
        )
        outcomes = expected.join(
            summarize_daily_files(rows, INSTRUMENT_COLUMNS),
            [*INSTRUMENT_COLUMNS, "day"],
            "left",
        )
        return FetchResult(
            self.as_bars(rows),
            _to_outcomes(outcomes, status, F.col("n_dropped"), F.col("error")),
        )

    def _ticks(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> DataFrame:
        if landing.unpacked_trades:
            ticks = self._to_ticks(
                landing.table(self._trade_table).join(
                    instruments, "vendor_symbol", "left_semi"
                )
            )
            return ticks.filter(days.contains("day")).withColumn(
                "error", F.lit(None).cast("string")
            )
        archives = select_daily_archives(
            landing.table("vendor_files"), self.source
        ).filter(days.contains("day"))
        return decode_archive_ticks(
            archives.join(instruments, "vendor_symbol", "left_semi"), self.source
        )


class MarketFeed(ExchangeFeed):
    """Loads an additional market of the zip exchange, using that exchange's instruments. Data lands only as archives."""

    def __init__(self, market: str):
        super().__init__(get_market_source(market), "zip_trades", zip_ticks)

    def menu(self, landing: Landing) -> DataFrame:
        return resolve_feed(ZIP_EXCHANGE).menu(landing)

    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        return super().fetch(replace(landing, unpacked_trades=False), instruments, days)


class FuturesFeed(Feed):
    """Parses minute bars from one text file per instrument.

    Any malformed line excludes the instrument, even if the line is outside the date range.
    """

    lands_by_day = False

    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        parsed = parse_minute_files(
            landing.table("futures_lines"), self.source, instruments
        )
        # Malformed and out-of-range lines get a null timestamp, so each group deduplicates to one row per file.
        is_malformed = F.col("ts").isNull()
        lines = parsed.select(
            "symbol",
            is_malformed.alias("bad"),
            F.when(days.contains(day_of("ts")), F.col("ts")).alias("ts"),
            "seq",
            *OHLCV,
        )
        rows = materialize(
            keep_latest(lines, ["symbol", "bad", "ts"], ["seq"]).join(
                instruments, "symbol"
            )
        )
        files = rows.groupBy(*INSTRUMENT_COLUMNS).agg(
            F.max(F.when(F.col("bad"), F.col("seq"))).alias("bad_seq")
        )
        bars = self.as_bars(
            rows.join(
                rows.filter("bad").select(*INSTRUMENT_COLUMNS),
                INSTRUMENT_COLUMNS,
                "left_anti",
            )
        )

        status = (
            F.when(F.col("landed").isNull(), MISSING)
            .when(F.col("bad_seq").isNotNull(), UNREADABLE)
            .when(F.col("day").isNull(), EMPTY)
            .otherwise(LOADED)
        )
        outcomes = _count_daily_bars(instruments, bars).join(
            files.withColumn("landed", F.lit(True)), INSTRUMENT_COLUMNS, "left"
        )
        detail = F.concat(F.lit("bad line at seq "), F.col("bad_seq").cast("string"))
        return FetchResult(bars, _to_outcomes(outcomes, status, detail=detail))


class ListedFuturesFeed(FuturesFeed):
    """A futures feed that reads its menu from the vendor's contract listings."""

    def menu(self, landing: Landing) -> DataFrame:
        return menu_from_tickers(
            read_listings(landing.table("vendor_files")), "futures"
        )


class BrokerFeed(Feed):
    """Deduplicates minute bars from overlapping chunks, keeping the most recently received row."""

    open_menu = True
    lands_by_day = False

    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        join_keys = ["asset_type", "symbol"]
        rows = normalize_broker_bars(
            landing.table("broker_bars").join(instruments, join_keys, "left_semi")
        )
        series = union_chunks(rows.filter(days.contains(day_of("ts"))))
        bars = materialize(self.as_bars(series.join(instruments, join_keys)))
        rejected = (
            rows.filter(F.col("ts").isNull())
            .join(instruments, join_keys)
            .withColumnsRenamed(
                {"chunk_id": "batch_id", "seq": "row_no", "ts_text": "detail"}
            )
            .withColumns(
                {"bar_type": F.lit(self.bar_type), "reason": F.lit("bad_stamp")}
            )
        )
        status = F.when(F.col("day").isNull(), MISSING).otherwise(LOADED)
        return FetchResult(
            bars, _to_outcomes(_count_daily_bars(instruments, bars), status), rejected
        )


class DailyQuoteFeed(Feed):
    """Builds daily bars from downloaded quotes. A refresh merges them into the stored history."""

    bar_type = DAY_BAR
    refresh_mode = MERGE

    def menu(self, landing: Landing) -> DataFrame:
        """Return the current stock index constituents and the configured FX and ETF instruments."""
        stocks = menu_from_tickers(
            get_current_members(read_members(landing.table("vendor_files"))), "stock"
        )
        return stocks.unionByName(
            super().menu(landing).filter(F.col("asset_type").isin("fx", "etf"))
        )

    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        return self._from_quotes(landing.table("daily_quotes"), instruments, days)

    def _from_quotes(
        self, quotes: DataFrame, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        is_supported = F.col("asset_type").isin(*QUOTED_ASSET_TYPES)
        tickers = map_vendor_symbols(
            instruments.filter(is_supported)
        ).withColumnRenamed("external_symbol", "ticker")
        requested_quotes = quotes.filter(days.contains("quote_date")).join(
            tickers, "ticker", "left_semi"
        )
        bars = materialize(
            self.as_bars(normalize_daily_bars(requested_quotes).join(tickers, "ticker"))
        )
        status = (
            F.when(~is_supported, UNSUPPORTED)
            .when(F.col("day").isNull(), MISSING)
            .otherwise(LOADED)
        )
        return FetchResult(
            bars, _to_outcomes(_count_daily_bars(instruments, bars), status)
        )


class WideQuoteFeed(DailyQuoteFeed):
    """Builds daily bars from wide-format downloads with one column group per ticker.

    Reads ``files`` if provided, otherwise the landed files.
    """

    lands_by_day = False

    def __init__(self, source: str = DAILY_VENDOR, files: DataFrame | None = None):
        super().__init__(source)
        self._files = files

    def fetch(
        self, landing: Landing, instruments: DataFrame, days: DayRange
    ) -> FetchResult:
        decoded = materialize(
            decode_wide_downloads(self._files or landing.table("vendor_files"))
        )
        return replace(
            self._from_quotes(decoded, instruments, days),
            failed_files=failed_files(decoded),
        )


FEEDS = {
    feed.source: feed
    for feed in (
        ExchangeFeed(ZIP_EXCHANGE, "zip_trades", zip_ticks),
        *(MarketFeed(market) for market in MARKET_FOLDERS if market != DEFAULT_MARKET),
        ExchangeFeed(GZIP_EXCHANGE, "gzip_trades", gzip_ticks),
        ListedFuturesFeed(FUTURES_ADJUSTED),
        FuturesFeed(FUTURES_UNADJUSTED),
        BrokerFeed(BROKER),
        DailyQuoteFeed(DAILY_VENDOR),
    )
}


def resolve_feed(source: str | Feed) -> Feed:
    """Return the built-in feed for a source name. A ``Feed`` instance is returned unchanged."""
    if isinstance(source, Feed):
        return source
    if source not in FEEDS:
        raise UnknownSourceError(
            f"there is no feed for {source!r}; expected one of {', '.join(FEEDS)}"
        )
    return FEEDS[source]


def summarize_daily_files(minute_bars: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate ``build_daily_minute_bars`` output into per-file status, bar count, volume and dropped trade count."""
    has_timestamp = F.col("ts").isNotNull()
    file_stats = minute_bars.groupBy(*keys, "day", "error").agg(
        F.count("ts").alias("n_bars"),
        F.sum(F.when(has_timestamp, F.col("volume")).otherwise(0)).alias("volume"),
        F.sum(F.when(has_timestamp, 0).otherwise(F.col("n_trades"))).alias("n_dropped"),
    )
    status = (
        F.when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.col("n_bars") == 0, EMPTY)
        .otherwise(LOADED)
    )
    return file_stats.withColumn("status", status)


def _count_daily_bars(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Count bars per instrument-day. An instrument with no bars gets one row with a null day."""
    counts = bars.groupBy(*INSTRUMENT_COLUMNS, day_of("ts").alias("day")).agg(
        F.count("*").alias("n_bars")
    )
    return instruments.join(counts, INSTRUMENT_COLUMNS, "left")


def _to_outcomes(
    df: DataFrame,
    status: Column,
    n_dropped: Column | int = 0,
    detail: Column | None = None,
) -> DataFrame:
    return df.select(
        *INSTRUMENT_COLUMNS,
        "day",
        status.alias("status"),
        F.zeroifnull("n_bars").alias("n_bars"),
        F.zeroifnull(F.lit(n_dropped)).cast("bigint").alias("n_dropped"),
        F.lit(detail).cast("string").alias("detail"),
    )
