"""Streaming tests driven one input batch at a time. All data, including the corrupt archive, is synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from urllib.parse import urlparse
from urllib.request import url2pathname

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlake import Lake
from barlake.errors import LakeError
from barlake.lake import tables
from barlake.lake.store import TableStore
from barlake.operators.universe import menu_from_lists
from barlake.plans.derive import derive_bars
from barlake.schemas import BAR_SCHEMA
from barlake.sources.landing import TABLE_SCHEMAS
from barlake.sources.trades import union_exchange_ticks, zip_ticks
from barlake.streaming import ingest, trades
from tests.support import (
    NAN,
    make_arrow_table,
    at,
    make_bar,
    make_df,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    make_zip_trade,
    zip_bytes,
)


class FileStreamSource:
    def __init__(self, spark, folder, table, **options):
        self.folder = folder / table
        self.schema = TABLE_SCHEMAS[table]
        self.numbers = count()
        self.folder.mkdir()
        self.stream = (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(str(self.folder))
        )

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


class CrashingStore(TableStore):
    """A store that simulates a process crash immediately before or after a chosen publish call."""

    def __init__(self, spark, root, crash_point):
        super().__init__(spark, root)
        self.moments = count(-crash_point)

    def publish(self, run):
        self.live_or_die()
        published = super().publish(run)
        self.live_or_die()
        return published

    def live_or_die(self):
        if next(self.moments) == 0:
            raise OSError("the process died")


def make_archive_entry(day, content):
    return (
        f"data/futures/um/daily/trades/V/V-trades-1970-01-{day}.zip",
        at("2024-01-01"),
        content,
    )


def n_stored_rows(folder):
    return sum(pq.read_metadata(file).num_rows for file in list_parquet_files(folder))


def read_data_file_rows(df, *columns):
    """Read a DataFrame's input files directly with PyArrow and return the sorted rows."""
    files = (
        pq.ParquetFile(url2pathname(urlparse(file).path)) for file in df.inputFiles()
    )
    return collect_sorted_rows(
        row for file in files for row in collect_sorted_rows(file.read(), *columns)
    )


@pytest.fixture
def feed(spark, tmp_path, lake):
    """Stream trades into a live table, check that its rows match its data files, and return the rows."""
    source = FileStreamSource(spark, tmp_path, "zip_trades")

    def process_batch(live_table, *rows):
        source.deliver(*rows)
        live_table.follow(zip_ticks(source.stream), lake.store).awaitTermination()
        assert read_data_file_rows(
            live_table.read(lake.store), *live_table.columns
        ) == (rows := collect_sorted_rows(live_table.read(lake.store)))
        return [row[1:] for row in rows]

    return process_batch


def test_late_trade_updates_existing_bar(feed):
    minute = at("2024-01-02 10:00")
    assert feed(trades.MINUTE_BARS, make_zip_trade(5, "2024-01-02 10:00:30", 2.0)) == [
        (minute, 2.0, 2.0, 2.0, 2.0, 1.0, 1)
    ]
    late_trades = [
        make_zip_trade(4, "2024-01-02 10:00:30", 3.0),
        make_zip_trade(9, "2024-01-02 10:00:59", NAN),
        make_zip_trade(1, None, 7.0),
    ]
    assert feed(trades.MINUTE_BARS, *late_trades) == [
        (minute, 3.0, 3.0, 2.0, 2.0, 3.0, 3)
    ]


@pytest.mark.parametrize(
    "fatal_moment", range(4), ids=["unappended", "appended", "unsettled", "settled"]
)
def test_trades_are_processed_exactly_once_after_crash_around_publish(
    spark, tmp_path, fatal_moment
):
    source = FileStreamSource(spark, tmp_path, "zip_trades")
    root = str(tmp_path / "out")
    source.deliver(make_zip_trade(1, "2024-01-02 10:00:00", 2.0))
    crashing_store = CrashingStore(spark, root, fatal_moment)
    with pytest.raises(StreamingQueryException, match="the process died"):
        trades.MINUTE_BARS.follow(
            zip_ticks(source.stream), crashing_store
        ).awaitTermination()
    source.deliver(make_zip_trade(2, "2024-01-02 10:00:01", 2.0))
    store = TableStore(spark, root)
    trades.MINUTE_BARS.follow(zip_ticks(source.stream), store).awaitTermination()
    assert collect_sorted_rows(trades.MINUTE_BARS.read(store), "n_trades") == [(2,)]


def test_pending_batches_are_merged_together(spark, lake):
    live_table, store = trades.MINUTE_BARS, lake.store

    def append_batch(batch_id, seq):
        ticks = zip_ticks(
            make_df(
                spark,
                "zip_trades",
                [make_zip_trade(seq, "2024-01-02 10:00", float(batch_id))],
            )
        )
        live_table.append(store, ticks, batch_id)

    append_batch(0, 1 << 50)
    live_table.settle(store)
    files = live_table.read(store).inputFiles()
    for batch_id, seq in [(1, -5), (2, 1 << 40), (2, 1 << 40)]:
        append_batch(batch_id, seq)
    assert live_table.read(store).inputFiles() == files
    live_table.settle(store)
    assert read_data_file_rows(
        live_table.read(store), "open", "high", "close", "n_trades"
    ) == [(1.0, 2.0, 0.0, 3)]
    with pytest.raises(LakeError, match="older"):
        append_batch(0, 1)


@pytest.mark.parametrize(
    ("least", "is_sampled"), [("1m", False), ("10k", True)], ids=["small", "mixed"]
)
def test_only_days_too_large_for_one_task_are_range_partitioned(
    spark, configure, lake, least, is_sampled
):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", least)
    live_table, store = trades.MINUTE_BARS, lake.store
    large_day_trades = [
        make_zip_trade(n, str(at("2024-01-02") + timedelta(minutes=n)), float(n))
        for n in range(1400)
    ]
    small_day_trades = [
        {**make_zip_trade(-1, "2024-01-03 10:00", None), "vendor_symbol": None}
    ] * 2 + [make_zip_trade(-2, None, 1.0)]
    for batch_id in range(2):
        live_table.append(
            store,
            zip_ticks(
                make_df(spark, "zip_trades", large_day_trades + small_day_trades)
            ),
            batch_id,
        )
        plan = get_physical_plan(
            live_table.plan(store, store.partitions(live_table.deliveries))[0].rows
        )
        assert (
            "rangepartitioning" in plan
        ) == is_sampled and "hashpartitioning(day" in plan
        assert plan.count(") Exchange") == 1 + is_sampled
        live_table.settle(store)
    bars = collect_sorted_rows(
        live_table.read(store), "vendor_symbol", "close", "n_trades"
    )
    assert bars == [(None, None, 4), *[("V", float(n), 2) for n in range(1400)]]
    assert len(store.read(live_table.table, {("2024-01-03",)}).inputFiles()) == 1


def test_price_board_counts_late_trades_for_latest_day_only(feed):
    noon = at("2024-01-02 12:00")
    feed(trades.PRICE_BOARD, make_zip_trade(1, "2024-01-02 12:00:00", 5.0))
    late_trades = [
        make_zip_trade(2, "2024-01-02 08:00:00", 9.0),
        make_zip_trade(3, "2024-01-01 08:00:00", 1.0),
    ]
    assert feed(
        trades.PRICE_BOARD, *late_trades, make_zip_trade(4, "2024-01-03 08:00:00", 0.0)
    ) == [(noon, 5.0, 9.0, 5.0, 2)]
    assert feed(trades.PRICE_BOARD, make_zip_trade(5, "2024-01-03 00:00:00", 4.0)) == [
        (at("2024-01-03"), 4.0, 4.0, 4.0, 1)
    ]


def test_late_trade_merges_two_sessions_across_midnight(feed):
    times = ["2024-01-02 23:56:00", "2024-01-03 00:06:00", "2024-01-03 00:11:00.001"]
    assert (
        len(
            feed(
                trades.FEED_SESSIONS,
                *[make_zip_trade(n, time, None) for n, time in enumerate(times)],
            )
        )
        == 3
    )
    sessions = feed(
        trades.FEED_SESSIONS, make_zip_trade(9, "2024-01-03 00:01:00", None)
    )
    assert sessions == [
        (at(times[0]), at(times[1]), 3),
        (at(times[2]), at(times[2]), 1),
    ]


def test_spread_is_emitted_when_lagging_exchange_catches_up(spark, tmp_path, lake):
    fast_source = FileStreamSource(spark, tmp_path, "zip_trades")
    slow_source = FileStreamSource(spark, tmp_path, "gzip_trades")
    ticks = union_exchange_ticks(
        fast_source.stream, slow_source.stream, drop_copies=False
    )
    fast_source.deliver(
        make_zip_trade(1, "1970-01-01 00:01:10", 3.0),
        make_zip_trade(2, "1970-02-01 00:00:00", 3.0),
    )
    trades.EXCHANGE_SPREAD.follow(ticks, lake.store).awaitTermination()
    assert trades.EXCHANGE_SPREAD.read(lake.store).isEmpty()
    slow_source.deliver(
        *[
            {"seq": seq, "vendor_symbol": "V", "time_s": 61, "price": float(seq)}
            for seq in (2, 1, 2)
        ]
    )
    trades.EXCHANGE_SPREAD.follow(ticks, lake.store).awaitTermination()
    assert collect_sorted_rows(trades.EXCHANGE_SPREAD.read(lake.store)) == [
        ("V", at("1970-01-01 00:01"), 3.0, 2.0, 1.5)
    ]
    assert read_data_file_rows(
        trades.EXCHANGE_SPREAD.read(lake.store), "price_ratio"
    ) == [(None,), (1.5,)]


def test_trades_are_deduplicated_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "gzip_trades")
    output_path = str(tmp_path / "out")
    for batch in [
        [(1, "V", "m"), (2, "V", None)],
        [(3, "V", "m"), (4, "W", "m"), (2, "V", None), (5, "V", None)],
    ]:
        source.deliver(
            *[dict(zip(["seq", "vendor_symbol", "match_id"], row)) for row in batch]
        )
        trades.deduplicate_trades(source.stream, output_path).awaitTermination()
    deduplicated_df = trades.read_deduplicated_trades(spark, output_path)
    assert collect_sorted_rows(deduplicated_df, "seq", "lone_seq") == [
        (1, None),
        (2, 2),
        (4, None),
        (5, 5),
    ]
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_archives_load_once_and_corrupt_archive_does_not_stop_stream(
    spark, tmp_path, lake
):
    source = FileStreamSource(spark, tmp_path, "vendor_files")
    valid_zip = zip_bytes("time,price,qty\n0,1,2\n120000,1,3\n")
    batches = [
        [make_archive_entry("01", valid_zip), make_archive_entry("02", valid_zip[:9])],
        [make_archive_entry(day, valid_zip) for day in ("01", "03", "32")],
    ]
    for batch in batches:
        source.deliver(*batch)
        ingest.ingest_archives(source.stream, lake).awaitTermination()
    assert collect_sorted_rows(
        lake.store.read(tables.ARCHIVE_LOG), "day", "status", "n_bars", "volume"
    ) == [
        (date(1970, 1, 1), "loaded", 3, 5.0),
        (date(1970, 1, 2), "unreadable", 0, 0.0),
        (date(1970, 1, 3), "empty", 0, 0.0),
    ]
    assert (
        collect_sorted_rows(lake.store.read(tables.UNMAPPED_BARS), "vendor_symbol")
        == [("V",)] * 3
    )
    assert lake.sources() == [] and lake.bars().isEmpty()


def test_streamed_bars_map_to_instruments_and_are_dropped_with_source(
    spark, tmp_path, lake
):
    lake.register("zip_exchange", menu_from_lists(spark, {"perp": ["A"]}, {"A": "V"}))
    archive_source = FileStreamSource(spark, tmp_path, "vendor_files")
    bar_source = FileStreamSource(spark, tmp_path, "incoming_bars")
    archive_source.deliver(
        make_archive_entry("01", zip_bytes("time,price,qty\n0,1,2\n60000,2,3\n"))
    )
    bar_source.deliver(
        *[
            (
                1,
                1,
                *make_bar(
                    symbol, "1970-01-01", 9.0, source="zip_exchange", asset_type="perp"
                ),
            )
            for symbol in "AB"
        ]
    )
    ingest.ingest_archives(archive_source.stream, lake).awaitTermination()
    ingest.upsert_bars(bar_source.stream, lake).awaitTermination()
    assert collect_sorted_rows(lake.bars(), "symbol", "close") == [
        ("A", 2.0),
        ("A", 9.0),
    ]
    assert collect_sorted_rows(
        lake.summary(bar_type="min_bar"), "n_instruments", "last_ts"
    ) == [(1, at("1970-01-01 00:01"))]
    assert derive_bars(lake).count() == 2

    assert lake.drop_source("zip_exchange", confirm=True) == []
    assert all(lake.store.read(table).isEmpty() for table in tables.ALL_TABLES)
    assert n_stored_rows(lake.store.root.location) == 0


def test_out_of_order_batch_does_not_overwrite_newer_bars(spark, tmp_path, lake):
    lake.register("broker", {"stock": ["A"]})
    source = FileStreamSource(spark, tmp_path, "incoming_bars")
    first_ts = "2024-01-02 09:30"
    second_ts = "2024-01-02 09:31"
    batches = [
        [(5, 2, *make_bar("A", first_ts, NAN)), (5, 3, *make_bar("B", first_ts, 1.0))],
        [
            (4, 9, *make_bar("A", first_ts, 4.0)),
            (5, 1, *make_bar("A", first_ts, 5.0)),
            (4, 1, *make_bar("A", second_ts, 4.0)),
        ],
    ]
    for batch in batches:
        source.deliver(*batch)
        ingest.upsert_bars(source.stream, lake).awaitTermination()
    assert collect_sorted_rows(lake.bars()) == [
        make_bar("A", first_ts, None),
        make_bar("A", second_ts, 4.0),
    ]
    assert read_data_file_rows(lake.bars(), "ts", "batch_id") == [
        (at(first_ts), 5),
        (at(second_ts), 4),
    ]
    assert collect_sorted_rows(lake.rejected_rows(), "symbol", "reason") == [
        ("B", "unregistered")
    ]


def upsert(lake, batch_id, *rows):
    sink = ingest.BarUpsertSink()
    sink.append(lake.store, make_df(lake.spark, "incoming_bars", rows), batch_id)
    sink.settle(lake.store)


@pytest.mark.parametrize(
    ("limit", "n_reads"), [("-1", 1), ("10m", 2)], ids=["heavy", "light"]
)
def test_batch_order_check_requires_no_extra_scan(
    spark, configure, lake, monkeypatch, limit, n_reads
):
    universe = make_df(spark, "universe", [("broker", "stock", "A", 0)])
    lake.adopt(
        universe=universe,
        bars=make_df(spark, BAR_SCHEMA, [make_bar("A", "2024-01-02 09:30", 1.0)]),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    partitions_read = []
    original_read = lake.store.read

    def spy_read(table, partitions=None):
        if table == tables.BARS:
            partitions_read.extend(partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(lake.store, "read", spy_read)
    upsert(lake, 0, (1, 1, *make_bar("A", "2024-01-02 09:30", 2.0)))
    assert partitions_read == [("broker", "min_bar", "2024-01-02")] * n_reads


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["heavy", "light"])
def test_upsert_handles_ties_duplicates_and_nulls_with_and_without_broadcast(
    spark, configure, lake, limit
):
    def make_minute_bar(offset, close):
        return make_bar("A", f"2024-01-02 09:3{offset}", close)

    universe = make_df(spark, "universe", [("broker", "stock", "A", 0)])
    lake.adopt(
        universe=universe,
        bars=make_df(
            spark,
            BAR_SCHEMA,
            [make_minute_bar(0, 9.0), make_minute_bar(0, 9.0), make_minute_bar(7, 9.0)],
        ),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    upsert(
        lake,
        0,
        (-1, 0, *make_minute_bar(0, None)),
        *[(5, 5, *make_minute_bar(offset, 5.0)) for offset in range(1, 6)],
    )
    older_rows = [
        (5, 4, *make_minute_bar(1, 8.0)),
        (None, None, *make_minute_bar(2, 8.0)),
    ]
    newer_rows = [(6, 0, *make_minute_bar(3, NAN))] * 2
    tied_rows = [(5, 5, *make_minute_bar(4, None)), (5, 5, *make_minute_bar(5, 6.0))]
    null_symbol_row = (7, 0, *make_bar(None, "2024-01-02 09:30", 1.0))
    upsert(
        lake,
        1,
        *older_rows,
        *newer_rows,
        *tied_rows,
        null_symbol_row,
        (0, 0, *make_minute_bar(6, 1.0)),
    )
    expected_closes = [None, 5.0, 5.0, None, 5.0, 6.0, 1.0, 9.0]
    assert collect_sorted_rows(lake.bars()) == [
        make_minute_bar(offset, close) for offset, close in enumerate(expected_closes)
    ]
    assert collect_sorted_rows(lake.rejected_rows(), "symbol", "reason") == [
        (None, "unregistered")
    ]


def test_batch_write_is_applied_after_earlier_streamed_corrections(
    spark, tmp_path, lake
):
    lake.register("broker", {"stock": ["A"]})
    source = FileStreamSource(spark, tmp_path, "incoming_bars")
    day_by_mode = {"merge": 2, "replace": 3, "insert": 4}
    source.deliver(
        *[
            (5, day, *make_bar("A", f"2024-01-0{day}", 1.0))
            for day in day_by_mode.values()
        ]
    )
    ingest.upsert_bars(source.stream, lake).awaitTermination()
    for mode, day in day_by_mode.items():
        lake.write(
            make_df(spark, BAR_SCHEMA, [make_bar("A", f"2024-01-0{day}", 2.0)]), mode
        )
    assert [close for _, close in collect_sorted_rows(lake.bars(), "ts", "close")] == [
        2.0,
        2.0,
        1.0,
    ]


def test_live_table_storage_stays_bounded_across_same_day_batches(
    spark, tmp_path, lake
):
    source = FileStreamSource(spark, tmp_path, "zip_trades", maxFilesPerTrigger=1)
    minutes = [str(at("2024-01-02") + timedelta(minutes=n)) for n in range(1400)]
    for batch_id in range(20):
        source.deliver(
            *[
                make_zip_trade(10_000 * batch_id + n, minutes[n], float(batch_id))
                for n in range(batch_id % 10, 1400, 10)
            ]
        )
    trades.MINUTE_BARS.follow(zip_ticks(source.stream), lake.store).awaitTermination()
    bars = collect_sorted_rows(
        trades.MINUTE_BARS.read(lake.store), "ts", "open", "close", "n_trades"
    )
    assert bars == [
        (at(minute), n % 10, n % 10 + 10, 2) for n, minute in enumerate(minutes)
    ]
    assert n_stored_rows(lake.store.root.location) <= 4 * len(bars)
    n_unused = sum(map(n_stored_rows, trades.MINUTE_BARS.unused_paths(lake.store)))
    assert (
        n_stored_rows(lake.store.root.location) - n_unused
        == lake.store.read(trades.MINUTE_BARS.table).count()
    )


def test_streamed_corrections_do_not_accumulate_partition_versions(
    spark, tmp_path, lake
):
    stored_bars = [
        make_bar("A", at("2024-01-02") + timedelta(minutes=n), float(n))
        for n in range(800)
    ]
    lake.adopt(
        universe=make_df(spark, "universe", [("broker", "stock", "A", 0)]),
        bars=make_df(spark, BAR_SCHEMA, stored_bars),
    )
    source = FileStreamSource(spark, tmp_path, "incoming_bars", maxFilesPerTrigger=1)
    corrected_bars = [make_bar("A", row[4], -1.0) for row in stored_bars[:20]]
    for batch_id, row in enumerate(corrected_bars):
        source.deliver((batch_id, 0, *row))
    ingest.upsert_bars(source.stream, lake).awaitTermination()
    assert collect_sorted_rows(lake.bars()) == corrected_bars + stored_bars[20:]
    assert n_stored_rows(lake.store.root.location) <= 2 * len(stored_bars) + 20


def test_source_can_be_registered_during_micro_batch(spark, lake, feed):
    def register_and_summarize(ticks):
        other_lake = Lake(spark, lake.store.root.location)
        if not other_lake.sources():
            other_lake.register("broker", {"stock": ["A"]})
        return trades.MINUTE_BARS.summarize(ticks)

    (minute_bar,) = feed(
        replace(trades.MINUTE_BARS, summarize=register_and_summarize),
        make_zip_trade(1, "2024-01-02 10:00:00", 2.0),
    )
    assert minute_bar[-1] == 1 and lake.sources() == ["broker"]
