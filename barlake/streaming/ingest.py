"""Streaming ingestion of bars from landed archives and from batches of new and corrected bars."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.lake.lake import Lake
from barlake.lake.store import TableChange, Partition, TableStore
from barlake.lake.tables import ARCHIVE_LOG, UNMAPPED_BARS
from barlake.lake.writes import MERGE, REPLACE, plan_batches, plan_write
from barlake.operators.ticks import build_daily_minute_bars
from barlake.operators.universe import get_distinct_instruments
from barlake.plans.feeds import summarize_daily_files, resolve_feed
from barlake.schemas import BAR_SCHEMA, ZIP_EXCHANGE
from barlake.scratch import materialize, temporary_tables
from barlake.sources.archives import decode_archive_ticks, select_daily_archives
from barlake.streaming.sinks import Sink, build_staging_table, build_stream_writer

_VENDOR_SYMBOL_KEY = ["source", "vendor_symbol"]


def ingest_archives(
    files: DataFrame,
    lake: Lake,
    source: str = ZIP_EXCHANGE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that ingests an exchange's daily archives from a file stream with :func:`load_new_archives`."""
    writer = build_stream_writer(
        files, lake.store.root.path(f"checkpoints/{source}_archives"), trigger_interval
    )
    return writer.foreachBatch(
        lambda batch, _: load_new_archives(batch, lake, source)
    ).start()


def load_new_archives(files: DataFrame, lake: Lake, source: str = ZIP_EXCHANGE) -> None:
    """Load the archives that are not yet recorded in ``ARCHIVE_LOG``. Paths in ``files`` must be unique.

    Each archive overwrites that day's bars for every instrument with its vendor symbol. If no instrument matches, its
    bars go to ``UNMAPPED_BARS`` and nothing is registered. Corrupt archives are logged as unreadable. The bars and the
    log are committed together, so reprocessing files (e.g. after a restart) is idempotent.
    """
    store = lake.store
    archives = select_daily_archives(files, source).withColumn("source", F.lit(source))
    bars = build_daily_minute_bars(
        decode_archive_ticks(archives, source), [*_VENDOR_SYMBOL_KEY, "error"]
    )
    instruments = get_distinct_instruments(lake.universe(source))
    instrument_counts = instruments.groupBy(*_VENDOR_SYMBOL_KEY).agg(
        F.count("*").alias("n_instruments")
    )
    with temporary_tables():
        bars = materialize(
            bars.join(
                store.read(ARCHIVE_LOG, {(source,)}),
                [*_VENDOR_SYMBOL_KEY, "day"],
                "left_anti",
            )
        )
        log = (
            summarize_daily_files(bars, _VENDOR_SYMBOL_KEY)
            .join(instrument_counts, _VENDOR_SYMBOL_KEY, "left")
            .fillna(0, "n_instruments")
        )
        store.write(
            plan_write(
                store,
                resolve_feed(source).as_bars(
                    bars.join(instruments, _VENDOR_SYMBOL_KEY)
                ),
                REPLACE,
            ).change,
            TableChange(
                UNMAPPED_BARS,
                bars.dropna(subset="ts").join(
                    instrument_counts, _VENDOR_SYMBOL_KEY, "left_anti"
                ),
            ),
            TableChange(ARCHIVE_LOG, log),
        )


class BarUpsertSink(Sink):
    """Sink that upserts bars with ``batch_id`` and ``row_no``. ``name`` distinguishes streams writing to one lake.

    The lake tracks each bar's source batch, so a late-arriving older batch never overwrites a newer one.
    Invalid rows are routed to the lake's rejected rows.
    """

    def __init__(self, name: str = "upserts"):
        self.deliveries = build_staging_table(
            name, f"{BAR_SCHEMA}, batch_id bigint, row_no bigint"
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return batch

    def plan(
        self, store: TableStore, pending: Collection[Partition]
    ) -> list[TableChange]:
        return plan_batches(
            store, store.read(self.deliveries, pending), MERGE, keep_newer=True
        )


def upsert_bars(
    bars: DataFrame,
    lake: Lake,
    name: str = "upserts",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch of bars into a lake with :class:`BarUpsertSink`."""
    return BarUpsertSink(name).follow(bars, lake.store, trigger_interval)
