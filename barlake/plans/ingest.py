"""Ingestion jobs for a source's initial load and subsequent refreshes.

Loads cover full days, and the end date is inclusive. Each job publishes its menu entries, bars and log atomically, so
an interrupted job leaves the lake unchanged and is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendars import DayRange
from barlake.functions.clock import DateTimeLike, day_of
from barlake.lake import tables
from barlake.lake.lake import Lake, UniverseSpec, WriteReport
from barlake.lake.store import TableChange, WriteRun
from barlake.lake.writes import INSERT, plan_write
from barlake.operators.bars import compare_days
from barlake.operators.requests import (
    REQUEST_ORDER,
    filter_requested,
    get_requested_instruments,
    get_requested_ranges,
    with_default_dates,
)
from barlake.operators.selection import as_list, filter_by_values, restrict_to_symbols
from barlake.operators.universe import get_distinct_instruments, build_menu_additions
from barlake.plans.feeds import FAILED, FEEDS, REFUSED, Feed, FetchResult, resolve_feed
from barlake.schemas import INSTRUMENT_COLUMNS
from barlake.scratch import materialize, temporary_tables
from barlake.session import run_concurrently
from barlake.sources.landing import Landing

logger = logging.getLogger(__name__)


class LoadReport(WriteReport):
    """The lake's log records for a single load."""

    @property
    def outcomes(self) -> DataFrame:
        """The load outcome of each instrument-day. A row with a null day applies to the entire instrument."""
        return self.store.read_runs(tables.LOAD_LOG, self.run)


def add_source(
    lake: Lake,
    landing: Landing,
    source: str | Feed,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    *,
    menu: UniverseSpec | None = None,
) -> LoadReport:
    """Register a new source with its instruments and load their bars.

    Raises if the source already exists, and rejects any unit that is already stored. If ``menu`` is omitted, the feed
    discovers the instruments.
    """
    feed = resolve_feed(source)
    lake.require_new_source(feed.source)
    with temporary_tables():
        menu_entries = materialize(
            lake.menu_rows(feed.source, feed.menu(landing) if menu is None else menu)
        )
        fetched = feed.fetch(
            landing, get_distinct_instruments(menu_entries), DayRange.of(start, end)
        )
        return store_fetched(
            lake, fetched, INSERT, TableChange(tables.UNIVERSE, menu_entries)
        )


def update_source(
    lake: Lake,
    landing: Landing,
    source: str | Feed,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    *,
    symbols: Sequence[str] | None = None,
    asset_type: str | None = None,
) -> LoadReport:
    """Refresh a registered source. Minute bars overwrite the stored days; daily bars merge into the stored history.

    ``symbols`` limits the refresh to those symbols, across all asset types. If the vendor serves arbitrary symbols, as
    the broker does, any that are missing from its menu are first registered under ``asset_type`` (stock by default).
    """
    feed = resolve_feed(source)
    lake.require_source(feed.source)
    if asset_type is not None and not feed.open_menu:
        raise ValueError(
            f"an update cannot add symbols to {feed.source}, so it takes no asset type"
        )
    with temporary_tables():
        universe, additions = lake.universe(feed.source), None
        if symbols and feed.open_menu:
            request = {
                "request_id": [0],
                "source": [feed.source],
                "symbols": [as_list(symbols)],
            }
            requests = lake.spark.createDataFrame(pa.table(request)).withColumn(
                "asset_type", F.lit(asset_type)
            )
            universe, additions = _extend_universe(universe, requests)
        if symbols:
            universe = restrict_to_symbols(universe, symbols)
        fetched = feed.fetch(
            landing, get_distinct_instruments(universe), DayRange.of(start, end)
        )
        return store_fetched(
            lake, fetched, feed.refresh_mode, TableChange(tables.UNIVERSE, additions)
        )


def preview_update(
    universe: DataFrame,
    bars: DataFrame,
    landing: Landing,
    source: str | Feed,
    days: DayRange,
) -> DataFrame:
    """Dry-run an update by comparing the vendor's bars with the stored bars for each instrument-day."""
    feed = resolve_feed(source)
    fetched = feed.fetch(
        landing,
        get_distinct_instruments(filter_by_values(universe, source=feed.source)),
        days,
    )
    stored = filter_by_values(bars, source=feed.source, bar_type=feed.bar_type).filter(
        days.contains(day_of("ts"))
    )
    return compare_days(stored, fetched.bars)


def apply_update_requests(
    lake: Lake, landing: Landing, source: str | Feed, requests: DataFrame
) -> LoadReport | None:
    """Apply all logged update requests for a source in a single refresh.

    The final state matches running :func:`update_source` once per request. Returns ``None`` if there are no requests.
    """
    feed = resolve_feed(source)
    requests = filter_by_values(requests, command="update", source=feed.source)
    start_date, end_date = (
        with_default_dates(requests).agg(F.min("start_date"), F.max("end_date")).first()
    )
    if start_date is None:
        return None
    with temporary_tables():
        universe, additions = lake.universe(feed.source), None
        if feed.open_menu:
            universe, additions = _extend_universe(universe, requests)
        ranges = materialize(get_requested_ranges(requests))
        instruments = filter_requested(
            get_distinct_instruments(universe), F.lit(None).cast("date"), ranges
        )
        fetched = feed.fetch(
            landing, materialize(instruments), DayRange(start_date, end_date)
        )
        requested = replace(
            fetched,
            bars=filter_requested(fetched.bars, day_of("ts"), ranges),
            outcomes=filter_requested(fetched.outcomes, F.col("day"), ranges),
        )
        return store_fetched(
            lake, requested, feed.refresh_mode, TableChange(tables.UNIVERSE, additions)
        )


def refresh_sources(
    lake: Lake,
    landing: Landing,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    sources: Sequence[str | Feed] | None = None,
) -> DataFrame:
    """Refresh sources concurrently and return their outcomes. This is the entry point for scheduled runs.

    Defaults to all registered sources with a built-in feed. Each source is published independently: if one fails, its
    stored bars are unchanged, its instruments are logged as failed and the other sources are unaffected. Bar writes
    are idempotent, so both completed and interrupted runs are safe to repeat.
    """

    def refresh_source(source: str | Feed) -> WriteRun:
        try:
            return update_source(lake, landing, source, start, end).run
        except Exception as error:
            source_name = source.source if isinstance(source, Feed) else source
            logger.exception("refreshing %s failed", source_name)
            return _log_failure(lake, source_name, error)

    if sources is None:
        sources = [source for source in lake.sources() if source in FEEDS]
    return lake.store.read_runs(
        tables.LOAD_LOG, *run_concurrently(lake.spark, refresh_source, sources)
    )


def store_fetched(
    lake: Lake, fetched: FetchResult, mode: str, *extra_changes: TableChange
) -> LoadReport:
    """Publish a feed's bars together with its log records and any extra table changes.

    Rows already rejected by an earlier load are not logged again.
    """
    plan = plan_write(lake.store, fetched.bars, mode)
    outcomes = (
        fetched.outcomes
        if plan.refused is None
        else _mark_refused(fetched.outcomes, plan.refused)
    )
    dedup_keys = [*INSTRUMENT_COLUMNS, "batch_id", "row_no", "reason"]
    rejected = fetched.rejected and fetched.rejected.join(
        lake.rejected_rows(), dedup_keys, "left_anti"
    )
    logs = {
        tables.LOAD_LOG: outcomes,
        tables.REJECTED_ROWS: rejected,
        tables.FAILED_FILES: fetched.failed_files,
    }
    run = lake.store.write(
        plan.change,
        *(TableChange(table, df) for table, df in logs.items()),
        *extra_changes,
    )
    return LoadReport(lake.store, run)


def _extend_universe(
    universe: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add newly requested symbols to the universe and return ``(extended_universe, additions)``."""
    additions = materialize(
        build_menu_additions(
            universe, get_requested_instruments(requests), REQUEST_ORDER
        )
    )
    return universe.unionByName(additions, allowMissingColumns=True), additions


def _mark_refused(outcomes: DataFrame, refused_bars: DataFrame) -> DataFrame:
    days = refused_bars.select(
        *INSTRUMENT_COLUMNS, day_of("ts").alias("day"), F.lit(True).alias("refused")
    ).distinct()
    is_refused = F.col("refused")
    return outcomes.join(days, [*INSTRUMENT_COLUMNS, "day"], "left").withColumns(
        {
            "status": F.when(is_refused, REFUSED).otherwise(F.col("status")),
            "n_bars": F.when(is_refused, 0).otherwise(F.col("n_bars")),
        }
    )


def _log_failure(lake: Lake, source: str, error: Exception) -> WriteRun:
    detail = f"{type(error).__name__}: {error}".splitlines()[0]
    instruments = get_distinct_instruments(lake.universe(source))
    if source not in lake.sources():
        instruments = lake.spark.range(1).select(F.lit(source).alias("source"))
    failures = instruments.withColumns(
        {
            "status": F.lit(FAILED),
            "n_bars": F.lit(0),
            "n_dropped": F.lit(0),
            "detail": F.lit(detail),
        }
    )
    return lake.store.write(TableChange(tables.LOAD_LOG, failures))
