"""Test queries that read archives, pages and legacy lakes against plain Python reference implementations."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from barlake.lake.tables import ARCHIVE_LOG, UNMAPPED_BARS
from barlake.queries import feeds, loads, migrations, research
from barlake.queries.sql_parts import FUTURES_LINES, LATEST_QUOTES
from barlake.sources.landing import TABLE_SCHEMAS, read_table
from barlake.streaming.ingest import ingest_archives
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

ARCHIVED_DAYS = [date(2024, 2, 18) + timedelta(offset) for offset in range(10)]


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (loads.load_zip_exchange, "zip_exchange"),
        (loads.load_gzip_exchange, "gzip_exchange"),
    ],
)
def test_initial_load_of_exchange(spark, folder, query, source):
    files, expected = brute_force.files(folder), []
    for instrument, vendor_symbol in brute_force.read_instruments(
        folder, source
    ).items():
        for day in ARCHIVED_DAYS:
            path = brute_force.archive_path(source, vendor_symbol, day)
            trades = brute_force.trades(path, files[path]) if path in files else None
            expected += [
                (*instrument, "min_bar", *bar)
                for bar in brute_force.compute_minute_bars(trades or [], day)
            ]
    assert expected
    assert_same_rows(query(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "endings"),
    [
        (feeds.unpack_trade_archives, (".zip", ".gz")),
        (feeds.scan_zip_trades, ".zip"),
        (feeds.scan_gzip_trades, ".gz"),
    ],
)
def test_unpacked_ticks(spark, folder, query, endings):
    expected = [
        (path, line_no, path.split("/")[-2], *trade)
        for path, content in brute_force.files(folder).items()
        if path.endswith(endings)
        for line_no, trade in enumerate(brute_force.trades(path, content) or [], 1)
    ]
    assert_same_rows(
        query(spark, folder).dropna(subset="line_no").drop("error"),
        expected,
        tolerance=0,
    )


def test_scan_reports_unreadable_archives(spark, folder):
    archives = [
        file for file in brute_force.files(folder).items() if file[0].endswith(".zip")
    ]
    unreadable_paths = [
        (path,)
        for path, content in archives
        if brute_force.trades(path, content) is None
    ]
    assert_same_rows(
        feeds.scan_zip_trades(spark, folder).dropna(subset="error").select("path"),
        unreadable_paths,
    )


def test_archive_report(spark, folder):
    files, expected = brute_force.files(folder), []
    for source in ("zip_exchange", "gzip_exchange"):
        for instrument, vendor_symbol in brute_force.read_instruments(
            folder, source
        ).items():
            for day in ARCHIVED_DAYS:
                path = brute_force.archive_path(source, vendor_symbol, day)
                trades = (
                    brute_force.trades(path, files[path]) if path in files else None
                )
                conditions = [
                    vendor_symbol is None,
                    path not in files,
                    trades is None,
                    not trades,
                    True,
                ]
                status = ["unmapped", "missing", "unreadable", "empty", "loaded"][
                    conditions.index(True)
                ]
                expected.append(
                    (
                        *instrument,
                        day,
                        status,
                        len(trades or []),
                        status == "unreadable",
                    )
                )
    report = loads.archive_load_report(spark, folder)
    assert_same_rows(report.withColumn("error", report.error.isNotNull()), expected)


def test_streaming_archive_ingestion(spark, folder, lake):
    lake.adopt(universe=read_table(spark, folder, "universe"))
    expected = []
    mapped_symbols = list(brute_force.read_instruments(folder, "zip_exchange").values())
    for path, content in brute_force.files(folder).items():
        if path.startswith("data/futures/um/"):
            day = date.fromisoformat(path[-14:-4])
            trades = brute_force.trades(path, content)
            bars = brute_force.compute_minute_bars(trades or [], day)
            status = "unreadable" if trades is None else "loaded" if bars else "empty"
            vendor_symbol = path.split("/")[-2]
            volume = float(sum(bar[-1] for bar in bars))
            expected.append(
                (
                    vendor_symbol,
                    day,
                    status,
                    len(bars),
                    volume,
                    mapped_symbols.count(vendor_symbol),
                )
            )
    stream_reader = spark.readStream.schema(TABLE_SCHEMAS["vendor_files"]).option(
        "pathGlobFilter", "vendor_files.parquet"
    )
    ingest_archives(stream_reader.parquet(folder), lake).awaitTermination()
    assert_same_rows(
        lake.store.read(ARCHIVE_LOG).drop("source", "n_dropped", "error"), expected
    )
    assert lake.bars().count() == sum(row[3] * row[5] for row in expected)
    assert lake.store.read(UNMAPPED_BARS).count() == sum(
        row[3] for row in expected if not row[5]
    )


def test_initial_load_of_all_markets(spark, folder):
    instruments, expected = brute_force.read_instruments(folder, "zip_exchange"), []
    for path, content in brute_force.files(folder).items():
        if match := re.fullmatch(
            r"data/(?:futures/)?(spot|um|cm)/daily/trades/(.+)/\2-trades-(.{10})\.zip",
            path,
        ):
            bars = brute_force.compute_minute_bars(
                brute_force.trades(path, content) or [], date.fromisoformat(match[3])
            )
            instrument_keys = [
                instrument[1:]
                for instrument, vendor_symbol in instruments.items()
                if vendor_symbol == match[2]
            ]
            expected += [
                (match[1], *key, *bar) for key in instrument_keys for bar in bars
            ]
    assert len({row[0] for row in expected}) > 1
    assert_same_rows(loads.load_exchange_markets(spark, folder), expected)


def test_ticker_listing(spark, folder):
    assert_same_rows(
        feeds.scan_ticker_listing(spark, folder), brute_force.read_listing_rows(folder)
    )


def test_initial_load_of_listed_futures(spark, folder):
    listed_symbols = {row[2] for row in brute_force.read_listing_rows(folder)}
    sql = f"SELECT * EXCLUDE (source) FROM {FUTURES_LINES} WHERE source = 'futures_adjusted'"
    rows = collect_sorted_rows(run_sql(folder, sql))
    valid_symbols = listed_symbols - {
        symbol for symbol, _, ts, *_ in rows if ts is None
    }
    latest_bars = {
        (symbol, ts): ("futures_adjusted", "futures", symbol, "min_bar", ts, *values)
        for symbol, _, ts, *values in rows
        if symbol in valid_symbols
        and datetime(2024, 3, 6) <= ts < datetime(2024, 3, 13)
    }
    assert latest_bars
    assert_same_rows(loads.load_futures_adjusted(spark, folder), latest_bars.values())


def test_constituents(spark, folder):
    assert_same_rows(
        feeds.extract_constituents(spark, folder), brute_force.read_member_rows(folder)
    )


def test_initial_load_of_daily_quotes(spark, folder):
    instruments = {
        ("stock", ticker)
        for snapshots in brute_force.read_index_snapshots(folder).values()
        for ticker in snapshots[max(snapshots)]
    }
    instruments |= {
        key[1:]
        for key in brute_force.read_instruments(folder, "daily_vendor")
        if key[1] in ("fx", "etf")
    }
    quotes = run_sql(
        folder, f"FROM {LATEST_QUOTES} WHERE ts BETWEEN '2024-02-20' AND '2024-05-31'"
    )
    expected = [
        ("daily_vendor", asset_type, symbol, "day_bar", *quote)
        for ticker, *quote in collect_sorted_rows(quotes)
        for asset_type, symbol in instruments
        if ticker == (f"{symbol}=X" if asset_type == "fx" else symbol)
    ]
    assert_same_rows(loads.load_daily_quotes(spark, folder), expected)


def test_membership_periods(spark, folder):
    expected = []
    for index, snapshots in brute_force.read_index_snapshots(folder).items():
        start_dates = {}
        for day in sorted(snapshots):
            expected += [
                (index, ticker, start_dates.pop(ticker), day)
                for ticker in set(start_dates) - snapshots[day]
            ]
            start_dates = dict.fromkeys(snapshots[day], day) | start_dates
        expected += [
            (index, ticker, start, None) for ticker, start in start_dates.items()
        ]
    assert_same_rows(research.constituent_history(spark, folder), expected)


def test_sector_returns(spark, folder):
    members = sorted(
        brute_force.read_member_rows(folder),
        key=lambda row: (row[0][-15:], row[0], row[1]),
    )
    sectors = {row[2]: row[4] for row in members}
    returns_by_sector_day = defaultdict(list)
    for source, asset_type, symbol, ts, _, daily_return, _ in collect_sorted_rows(
        run_sql(folder, research.DAILY_RETURNS_SQL)
    ):
        if (source, asset_type) == ("daily_vendor", "stock") and symbol in sectors:
            returns_by_sector_day[sectors[symbol], ts].append(daily_return)
    expected = [
        (
            *key,
            len(returns),
            fmean(returns),
            sum(x > 0 for x in returns),
            sum(x < 0 for x in returns),
        )
        for key, returns in returns_by_sector_day.items()
    ]
    assert_same_rows(research.sector_returns(spark, folder), expected)


def test_parquet_import(spark, folder):
    files = brute_force.files(folder, "legacy_files")
    expected = brute_force.read_legacy_bars(
        folder, {path: files[path] for path in files if path.endswith(".parquet")}
    )
    assert expected
    assert_same_rows(migrations.import_parquet_lake(spark, folder), expected)


def test_migration_of_all_layouts(spark, folder):
    files = brute_force.files(folder, "legacy_files")
    path_mappings = collect_sorted_rows(
        run_sql(folder, migrations.TAG_LEGACY_FILES_SQL), "path", "new_path"
    )
    tagged_files = {
        new_path: files[path] for path, new_path in path_mappings if new_path
    }
    assert_same_rows(
        migrations.migrate_legacy_lakes(spark, folder),
        brute_force.read_legacy_bars(folder, tagged_files | files),
    )


def test_register_universe_from_legacy_menus(spark, folder):
    expected = []
    for path, content in brute_force.files(folder, "legacy_files").items():
        if match := re.fullmatch(r"([^/]+)/([^/]+)_data_menu\.yaml", path):
            sections = re.findall(
                r"(?m)^(\w+):.*\n((?:- .*\n)*)", content.decode().replace("\r", "")
            )
            entries = [
                (asset_type, line[2:].strip("'\""), position)
                for asset_type, lines in sections
                for position, line in enumerate(lines.splitlines())
            ]
            expected += [
                (*match.groups(), *entry, flat_position)
                for flat_position, entry in enumerate(entries)
            ]
    assert_same_rows(migrations.register_universe(spark, folder), expected)


def test_read_legacy_features(spark, folder):
    latest_features = {}
    for path, content in brute_force.files(folder, "legacy_files").items():
        if path.endswith("/_index.parquet") and (
            table := brute_force.try_read_parquet(content)
        ):
            for row in table.to_pylist():
                if (ticker := row.pop("ticker")) is not None:
                    latest_features |= {
                        (*path.split("/")[:2], ticker, name): brute_force.clean(v)
                        for name, v in row.items()
                    }
    assert_same_rows(
        migrations.read_features(spark, folder),
        [(*key, value) for key, value in latest_features.items()],
    )
