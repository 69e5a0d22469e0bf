"""Historical backfills: planning, loading in resumable batches, and reporting archive status."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendars import DayRange
from barlake.functions.clock import day_of
from barlake.lake.lake import Lake
from barlake.lake.store import TableChange
from barlake.lake.tables import FINISHED_DAYS, LOAD_LOG
from barlake.operators.bars import filter_bar_type
from barlake.operators.universe import get_distinct_instruments
from barlake.plans.feeds import (
    EMPTY,
    LOADED,
    MISSING,
    UNMAPPED,
    UNREADABLE,
    Feed,
    resolve_feed,
)
from barlake.plans.ingest import LoadReport, store_fetched
from barlake.schemas import EXCHANGES, INSTRUMENT_COLUMNS, MIN_BAR, ZIP_EXCHANGE
from barlake.scratch import materialize, temporary_tables
from barlake.sources.archives import (
    decode_archive_ticks,
    select_daily_archives,
    gzip_archive_path,
    zip_archive_path,
)
from barlake.sources.landing import Landing

_INSTRUMENT_DAY_KEY = [*INSTRUMENT_COLUMNS, "day"]


def build_expected_days(universe: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per exchange instrument and day in the range."""
    return get_distinct_instruments(
        universe.filter(F.col("source").isin(*EXCHANGES))
    ).withColumn("day", days.each_day())


def build_backfill_manifest(
    universe: DataFrame,
    files: DataFrame,
    bars: DataFrame,
    days: DayRange,
    **zip_layout: str | None,
) -> DataFrame:
    """List each expected instrument-day with its archive path, and whether the archive landed and its bars are stored.

    ``zip_layout`` takes the market, period, kind and interval of :func:`zip_archive_path`. File contents are not read.
    """
    symbol, day = F.col("vendor_symbol"), F.col("day")
    date_stamp = (
        F.substring_index(day.cast("string"), "-", 2)
        if zip_layout.get("period") == "monthly"
        else day
    )
    zip_path = F.when(
        F.col("source") == ZIP_EXCHANGE,
        zip_archive_path(symbol, date_stamp, **zip_layout),
    )
    landed_files = files.select(
        F.col("path").alias("archive_path"), F.lit(True).alias("landed")
    )
    stored_days = (
        filter_bar_type(bars, MIN_BAR)
        .filter(F.col("source").isin(*EXCHANGES) & days.contains(day_of("ts")))
        .select(
            *INSTRUMENT_COLUMNS, day_of("ts").alias("day"), F.lit(True).alias("stored")
        )
        .distinct()
    )
    return (
        build_expected_days(universe, days)
        .withColumn("archive_path", zip_path.otherwise(gzip_archive_path(symbol, day)))
        .join(stored_days, _INSTRUMENT_DAY_KEY, "left")
        .join(landed_files, "archive_path", "left")
        .fillna(False, ["landed", "stored"])
        .select(*_INSTRUMENT_DAY_KEY, "archive_path", "landed", "stored")
    )


def archive_report(universe: DataFrame, files: DataFrame, days: DayRange) -> DataFrame:
    """Report each expected archive's status (unmapped, missing, unreadable, empty or loaded) and row count."""
    instruments = get_distinct_instruments(universe)

    def read_ticks(source: str) -> DataFrame:
        archives = (
            select_daily_archives(files, source)
            .filter(days.contains("day"))
            .withColumn("source", F.lit(source))
        )
        return decode_archive_ticks(
            archives.join(instruments, ["source", "vendor_symbol"], "left_semi"), source
        )

    archive_key = ["source", "vendor_symbol", "day"]
    zip_ticks, gzip_ticks = map(read_ticks, EXCHANGES)
    row_counts = (
        zip_ticks.unionByName(gzip_ticks)
        .groupBy(*archive_key, "error")
        .agg(F.count("seq").alias("n_rows"))
    )
    status = (
        F.when(F.col("vendor_symbol").isNull(), UNMAPPED)
        .when(F.col("n_rows").isNull(), MISSING)
        .when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.col("n_rows") == 0, EMPTY)
        .otherwise(LOADED)
    )
    return (
        build_expected_days(universe, days)
        .join(row_counts, archive_key, "left")
        .select(
            *_INSTRUMENT_DAY_KEY,
            status.alias("status"),
            F.zeroifnull("n_rows").alias("n_rows"),
            "error",
        )
    )


def finished_days(lake: Lake, source: str) -> DataFrame:
    """Return a source's backfilled instrument-days, each with the 1-based number of the attempt that finished it."""
    return lake.store.read(FINISHED_DAYS, {(source,)})


def backfill(
    lake: Lake,
    landing: Landing,
    source: str | Feed,
    days: DayRange,
    days_per_step: int = 30,
) -> DataFrame:
    """Backfill a date range, oldest days first, resuming from any earlier attempt. Returns the load outcomes.

    A new source is registered first. Each batch loads all instruments for a range of days, and commits their bars
    together with the checkpoint that marks them finished. Finished instrument-days are skipped, but those with missing
    or unreadable data are retried on every run. Existing bars for a day without a checkpoint are not trusted: the day
    is reloaded and overwritten. A feed that must parse all its data to load any day runs as a single batch.
    """
    feed = resolve_feed(source)
    if feed.source not in lake.sources():
        lake.register(feed.source, feed.menu(landing))
    finished = finished_days(lake, feed.source)
    attempt = F.zeroifnull(finished.agg(F.max("finished_by")).scalar()) + 1
    expected = get_distinct_instruments(lake.universe(feed.source)).withColumn(
        "day", days.each_day()
    )

    runs = []
    with temporary_tables():
        unfinished = expected.join(finished, _INSTRUMENT_DAY_KEY, "left_anti")
        remaining = materialize(unfinished.withColumn("finished_by", attempt))
        pending_days = [row.day for row in remaining.select("day").distinct().collect()]
        for batch in days.split(days_per_step) if feed.lands_by_day else [days]:
            if batch_days := [
                day for day in pending_days if batch.start <= day <= batch.end
            ]:
                runs.append(
                    _load_batch(
                        lake,
                        landing,
                        feed,
                        remaining,
                        DayRange(min(batch_days), max(batch_days)),
                    ).run
                )
    return lake.store.read_runs(LOAD_LOG, *runs)


def _load_batch(
    lake: Lake, landing: Landing, feed: Feed, remaining: DataFrame, days: DayRange
) -> LoadReport:
    pending = remaining.filter(days.contains("day"))
    with temporary_tables():
        fetched = feed.fetch(landing, get_distinct_instruments(pending), days)
        already_finished = finished_days(lake, feed.source).filter(days.contains("day"))
        unfinished = replace(
            fetched,
            bars=fetched.bars.withColumn("day", day_of("ts")).join(
                already_finished, _INSTRUMENT_DAY_KEY, "left_anti"
            ),
            outcomes=materialize(
                fetched.outcomes.join(
                    already_finished, _INSTRUMENT_DAY_KEY, "left_anti"
                )
            ),
        )
        succeeded = unfinished.outcomes.filter(F.col("status").isin(LOADED, EMPTY))
        newly_finished = pending.join(succeeded, _INSTRUMENT_DAY_KEY, "left_semi")
        return store_fetched(
            lake,
            unfinished,
            feed.refresh_mode,
            TableChange(FINISHED_DAYS, newly_finished),
        )
