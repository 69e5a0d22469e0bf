"""Tests for initial loads, refreshes and backfills. All landing data, including corrupt files, is synthetic."""

from datetime import date

import pytest

from barlake import Lake, Landing, add_source, refresh_sources, update_source
from barlake.errors import SourceExistsError, UnknownSourceError
from barlake.functions.calendars import DayRange
from barlake.functions.clock import day_of
from barlake.plans.backfill import backfill, finished_days
from barlake.plans.feeds import ExchangeFeed, WideQuoteFeed
from barlake.plans.ingest import apply_update_requests
from barlake.plans.markets import load_markets
from barlake.queries import loads
from barlake.queries.common import create_seeded_lake
from barlake.schemas import BAR_SCHEMA, INSTRUMENT_COLUMNS, SOURCES
from barlake.sources.archives import get_market_source
from barlake.sources.trades import zip_ticks
from tests.support import (
    assert_same_rows,
    at,
    make_bar,
    make_df,
    make_load_request,
    collect_sorted_rows,
    run_sql,
    write_files,
    write_tables,
    make_zip_trade,
    zip_bytes,
)

EXCHANGE_UNIVERSE_ROWS = [
    ("zip_exchange", "perp", "A_USD", 0, "V"),
    ("zip_exchange", "perp", "A_USD", 1, "W"),
]


class FailingFeed(ExchangeFeed):
    """A zip exchange feed that raises OSError when the requested range includes the given day."""

    def __init__(self, fatal_day):
        super().__init__("zip_exchange", "zip_trades", zip_ticks)
        self.fatal_day = fatal_day

    def fetch(self, landing, instruments, days):
        if days.start <= self.fatal_day <= days.end:
            raise OSError("the cluster went away")
        return super().fetch(landing, instruments, days)


def make_broker_row(seq, symbol, timestamp, close, asset_type="stock"):
    return (seq, 1, asset_type, symbol, timestamp, *[close] * 4, 1.0)


def test_archive_load_from_loose_files_reports_status_for_every_day(
    spark, lake, tmp_path
):
    archives = {
        1: zip_bytes("time,price,qty\n60000,2,1\n0,1,1\n,3,1\n"),
        2: zip_bytes("time,price,qty\n0,1,1\n"),
        3: zip_bytes("time,price,qty\n"),
        4: b"<html>Not found</html>",
    }
    files = {
        f"data/futures/um/daily/trades/V/V-trades-1970-01-0{n}.zip": content
        for n, content in archives.items()
    }
    landing = Landing(spark, write_files(tmp_path / "in", files), loose_files=True)
    universe_df = make_df(
        spark,
        "universe",
        [*EXCHANGE_UNIVERSE_ROWS, ("zip_exchange", "perp", "B_USD", 2)],
    )

    report = add_source(
        lake, landing, "zip_exchange", "1970-01-01", "1970-01-05", menu=universe_df
    )

    assert collect_sorted_rows(lake.bars(), "ts", "close") == [
        (at("1970-01-01 00:00"), 1.0),
        (at("1970-01-01 00:01"), 2.0),
    ]
    outcomes = [
        row[2:]
        for row in collect_sorted_rows(
            report.outcomes, "symbol", "day", "status", "n_bars", "n_dropped"
        )
    ]
    assert outcomes[:5] == [
        ("loaded", 2, 1),
        ("empty", 0, 1),
        ("empty", 0, 0),
        ("unreadable", 0, 0),
        ("missing", 0, 0),
    ]
    assert outcomes[5:] == [("unmapped", 0, 0)] * 5
    assert collect_sorted_rows(lake.load_log("zip_exchange")) == collect_sorted_rows(
        report.outcomes
    )
    with pytest.raises(SourceExistsError):
        add_source(lake, landing, "zip_exchange", menu=universe_df)


def test_rejects_unknown_sources_and_options(spark, lake, tmp_path):
    landing = Landing(spark, str(tmp_path))
    with pytest.raises(UnknownSourceError, match="no feed"):
        add_source(lake, landing, "nowhere")
    with pytest.raises(UnknownSourceError, match="no source"):
        update_source(lake, landing, "broker")
    lake.register("daily_vendor", {"stock": ["A"]})
    with pytest.raises(ValueError, match="asset type"):
        update_source(lake, landing, "daily_vendor", asset_type="etf")


def test_failed_initial_load_does_not_register_source(spark, lake, tmp_path):
    landing = Landing(
        spark, write_tables(tmp_path / "in", universe=EXCHANGE_UNIVERSE_ROWS)
    )
    with pytest.raises(OSError):
        add_source(
            lake, landing, FailingFeed(date(2024, 1, 1)), "2024-01-01", "2024-01-01"
        )
    assert lake.sources() == []


def test_malformed_line_skips_only_affected_instrument(spark, lake, tmp_path):
    valid_lines = "2024-01-02 23:59:00,1,1,1,1,1\n2024-01-02 23:59:00,2,2,2,,2\n"
    out_of_range_line = "2024-01-03 00:00:00,1,1,1,1,1\n"
    csv_by_symbol = {
        "ES": valid_lines + out_of_range_line,
        "MES": valid_lines + "2020-01-01 00:00:00,1\n",
        "NQ": out_of_range_line,
    }
    files = {
        f"{symbol}_1min_continuous_adjusted.txt": text.encode()
        for symbol, text in csv_by_symbol.items()
    }
    files["listings/all.csv"] = b"Ticker\nYM\nES\nMES\nES\n,x\nNQ\n"
    landing = Landing(spark, write_files(tmp_path / "in", files), loose_files=True)

    report = add_source(lake, landing, "futures_adjusted", "2024-01-02", "2024-01-02")

    assert collect_sorted_rows(lake.bars(), "symbol", "open", "close") == [
        ("ES", 2.0, None)
    ]
    statuses = dict(collect_sorted_rows(report.outcomes, "symbol", "status"))
    assert statuses == {
        "ES": "loaded",
        "MES": "unreadable",
        "NQ": "empty",
        "YM": "missing",
    }
    assert [
        symbol
        for _, symbol in collect_sorted_rows(lake.universe(), "menu_pos", "symbol")
    ] == ["YM", "ES", "MES", "NQ"]


def test_initial_load_rejects_existing_day_and_reports_invalid_timestamps(
    spark, lake, tmp_path
):
    existing_bar = make_bar("A", "2024-01-02 10:00", 9.0)
    lake.adopt(bars=make_df(spark, BAR_SCHEMA, [existing_bar]))
    timestamps = ["20240102 09:30:00", "20240103 09:30:00", "noon"]
    rows = [
        make_broker_row(n, "A", timestamp, 1.0)
        for n, timestamp in enumerate(timestamps)
    ]
    landing = Landing(spark, write_tables(tmp_path / "in", broker_bars=rows))

    report = add_source(
        lake, landing, "broker", "2024-01-01", "2024-01-03", menu={"stock": ["A"]}
    )

    assert collect_sorted_rows(lake.bars()) == [
        existing_bar,
        make_bar("A", "2024-01-03 09:30", 1.0),
    ]
    assert collect_sorted_rows(report.outcomes, "day", "status") == [
        (date(2024, 1, 2), "refused"),
        (date(2024, 1, 3), "loaded"),
    ]
    assert collect_sorted_rows(report.rejected, "row_no", "reason", "detail") == [
        (2, "bad_stamp", "noon")
    ]


@pytest.mark.parametrize("as_log", [False, True])
def test_broker_updates_add_symbols_and_load_only_requested_instruments(
    spark, lake, tmp_path, as_log
):
    lake.register("broker", {"stock": ["A", "B"], "futures": ["A"]})
    instruments = [
        ("stock", "A"),
        ("futures", "A"),
        ("stock", "B"),
        ("etf", "N"),
        ("stock", "N"),
    ]
    rows = [
        make_broker_row(10 * n + day, symbol, f"2024010{day} 09:30:00", 1.0, asset_type)
        for n, (asset_type, symbol) in enumerate(instruments)
        for day in (2, 3, 4)
    ]
    landing = Landing(spark, write_tables(tmp_path / "in", broker_bars=rows))
    updates = [
        {
            "start": "2024-01-01",
            "end": "2024-01-02",
            "symbols": ["N", "A", "N", ""],
            "asset_type": "etf",
        },
        {"start": "2024-01-03", "end": "2024-01-03", "symbols": [""]},
        {"start": "2024-01-04", "end": "2024-01-09", "symbols": []},
    ]
    if as_log:
        requests = [
            make_load_request(n, **update) for n, update in enumerate(updates * 2)
        ] + [make_load_request(9, command="add")]
        apply_update_requests(
            lake, landing, "broker", make_df(spark, "load_requests", requests)
        )
    else:
        for update in updates:
            update_source(lake, landing, "broker", **update)

    loaded_keys = {
        (*instrument, ts.day)
        for *instrument, ts in collect_sorted_rows(
            lake.bars(), "asset_type", "symbol", "ts"
        )
    }
    assert loaded_keys == {
        (*instrument, day) for instrument in instruments[:4] for day in (2, 4)
    } - {("stock", "B", 2)}
    assert collect_sorted_rows(
        lake.universe().filter("asset_type = 'etf'"), "menu_pos", "symbol"
    ) == [(0, "N"), (1, "A")]


def test_daily_quote_update_upserts_bars_and_reports_unsupported_asset_types(
    spark, lake, tmp_path
):
    daily_fields = {"source": "daily_vendor", "bar_type": "day_bar", "asset_type": "fx"}
    lake.register("daily_vendor", {"fx": ["AB"], "bond": ["AB"]})
    lake.write(
        make_df(
            spark,
            BAR_SCHEMA,
            [make_bar("AB", f"2024-01-0{day}", 1.0, **daily_fields) for day in (1, 2)],
        )
    )
    quotes = [
        (1, "AB=X", at("2024-01-03"), date(2024, 1, 2)),
        (2, "AB", at("2024-01-03"), date(2024, 1, 3)),
    ]
    landing = Landing(spark, write_tables(tmp_path / "in", daily_quotes=quotes))
    report = update_source(lake, landing, "daily_vendor", end="2024-01-03")
    assert collect_sorted_rows(lake.bars(), "ts", "close") == [
        (at("2024-01-01"), 1.0),
        (at("2024-01-02"), None),
    ]
    assert collect_sorted_rows(report.outcomes, "asset_type", "status") == [
        ("bond", "unsupported"),
        ("fx", "loaded"),
    ]


def test_scheduled_refresh_isolates_source_failures(spark, lake, tmp_path):
    existing_bar = make_bar(
        "A_USD", "2024-01-02 10:00", 9.0, source="zip_exchange", asset_type="perp"
    )
    universe_df = make_df(
        spark, "universe", [*EXCHANGE_UNIVERSE_ROWS, ("broker", "stock", "A", 0)]
    )
    lake.adopt(universe=universe_df, bars=make_df(spark, BAR_SCHEMA, [existing_bar]))
    landing = Landing(
        spark,
        write_tables(
            tmp_path / "in",
            broker_bars=[make_broker_row(1, "A", "20240102 09:30:00", 1.0)],
        ),
    )
    sources = [FailingFeed(date(2024, 1, 2)), "broker", "daily_vendor"]
    for _ in range(2):
        outcomes_df = refresh_sources(
            lake, landing, "2024-01-02", "2024-01-02", sources
        )
        assert collect_sorted_rows(outcomes_df, "source", "symbol", "status") == [
            ("broker", "A", "loaded"),
            ("daily_vendor", None, "failed"),
            ("zip_exchange", "A_USD", "failed"),
        ]
        assert collect_sorted_rows(lake.bars()) == [
            make_bar("A", "2024-01-02 09:30", 1.0),
            existing_bar,
        ]


def test_scheduled_refresh_logs_counts_matching_stored_bars(spark, folder):
    lake = create_seeded_lake(spark, folder)
    outcomes_df = refresh_sources(
        lake, Landing(spark, folder, unpacked_trades=True), "2024-03-06", "2024-03-12"
    )
    assert_same_rows(outcomes_df.drop("run"), loads.refresh_all_sources(spark, folder))
    assert_same_rows(
        lake.bars("zip_exchange"), run_sql(folder, loads.REFRESH_ZIP_EXCHANGE_SQL)
    )

    feed_bar_filter = "if(source = 'daily_vendor', bar_type = 'day_bar' AND ts = date(ts), bar_type = 'min_bar')"
    stored_counts = collect_sorted_rows(
        lake.bars()
        .filter(feed_bar_filter)
        .groupBy(*INSTRUMENT_COLUMNS, day_of("ts"))
        .count()
    )
    logged_counts = collect_sorted_rows(
        outcomes_df.filter("status = 'loaded'"), *INSTRUMENT_COLUMNS, "day", "n_bars"
    )
    assert {row[0] for row in logged_counts} == set(SOURCES)
    assert set(logged_counts) <= set(stored_counts)


def test_resumed_backfill_matches_uninterrupted_load(spark, lake, tmp_path):
    trades = [
        make_zip_trade(10 * day + minute, f"2024-01-0{day} 10:0{minute}:00", float(day))
        for day in (1, 2, 3, 5)
        for minute in (0, 2)
    ]
    landing_dir = write_tables(
        tmp_path / "in", zip_trades=trades, universe=EXCHANGE_UNIVERSE_ROWS
    )
    landing = Landing(spark, landing_dir, unpacked_trades=True)
    days = DayRange.of("2024-01-01", "2024-01-05")
    with pytest.raises(OSError):
        backfill(lake, landing, FailingFeed(date(2024, 1, 3)), days, days_per_step=2)
    committed_files = set(lake.bars().inputFiles())
    partial_day_bar = make_bar(
        "A_USD", "2024-01-03 07:00", 9.0, source="zip_exchange", asset_type="perp"
    )
    lake.write(make_df(spark, BAR_SCHEMA, [partial_day_bar]))

    resumed_lake = Lake(spark, lake.store.root.location)
    assert (
        backfill(resumed_lake, landing, "zip_exchange", days, days_per_step=3).count()
        == 3
    )
    retry_outcomes_df = backfill(
        resumed_lake, landing, FailingFeed(date(2024, 1, 3)), days
    )
    assert collect_sorted_rows(retry_outcomes_df, "day", "status") == [
        (date(2024, 1, 4), "missing")
    ]

    baseline_lake = Lake(spark, str(tmp_path / "undisturbed"))
    add_source(baseline_lake, landing, "zip_exchange", days.start, days.end)
    assert collect_sorted_rows(resumed_lake.bars()) == collect_sorted_rows(
        baseline_lake.bars()
    )
    assert committed_files and committed_files < set(resumed_lake.bars().inputFiles())
    checkpoints = collect_sorted_rows(
        finished_days(resumed_lake, "zip_exchange"), "day", "finished_by"
    )
    assert [attempt for _, attempt in checkpoints] == [1, 1, 2, 2]


def make_archive(day, price, market_path="futures/um"):
    """Return a path-to-bytes mapping for a ZIP archive with one trade on the given day of January 1970."""
    trades_csv = f"time,price,qty\n{(day - 1) * 86_400_000},{price},1\n"
    return {
        f"data/{market_path}/daily/trades/V/V-trades-1970-01-0{day}.zip": zip_bytes(
            trades_csv
        )
    }


def test_backfill_retries_only_missing_and_unreadable_archives(spark, lake, tmp_path):
    write_tables(tmp_path / "in", universe=EXCHANGE_UNIVERSE_ROWS)
    landing = Landing(spark, str(tmp_path / "in"), loose_files=True)
    days = DayRange.of("1970-01-01", "1970-01-03")

    def write_files_and_backfill(files):
        write_files(tmp_path / "in", files)
        outcomes_df = backfill(lake, landing, "zip_exchange", days)
        return {
            day.day: status
            for day, status in collect_sorted_rows(outcomes_df, "day", "status")
        }

    assert write_files_and_backfill(
        make_archive(1, 1) | make_archive(2, "no number")
    ) == {1: "loaded", 2: "unreadable", 3: "missing"}
    assert write_files_and_backfill(
        make_archive(1, 9) | make_archive(2, 2) | make_archive(3, 3)
    ) == {2: "loaded", 3: "loaded"}
    assert write_files_and_backfill({}) == {}
    assert collect_sorted_rows(lake.bars(), "close") == [(1.0,), (2.0,), (3.0,)]


def test_repeated_backfills_report_invalid_timestamp_once(spark, lake, tmp_path):
    rows = [
        make_broker_row(1, "A", "20240102 09:30:00", 1.0),
        make_broker_row(2, "A", "yesterday", 1.0),
    ]
    landing_dir = write_tables(
        tmp_path / "in", broker_bars=rows, universe=[("broker", "stock", "A", 0)]
    )
    for _ in range(2):
        backfill(
            lake,
            Landing(spark, landing_dir),
            "broker",
            DayRange.of("2024-01-01", "2024-01-03"),
            days_per_step=1,
        )
    assert collect_sorted_rows(lake.rejected_rows(), "detail") == [("yesterday",)]


def test_markets_load_and_reload_independently(spark, lake, tmp_path):
    write_tables(tmp_path / "in", universe=EXCHANGE_UNIVERSE_ROWS)
    files = (
        make_archive(1, 1)
        | make_archive(1, 2, "spot")
        | make_archive(2, "x", "spot")
        | make_archive(3, 3, "futures/cm")
    )
    landing = Landing(spark, write_files(tmp_path / "in", files), loose_files=True)
    assert collect_sorted_rows(load_markets(lake, landing), "market", "status") == [
        ("um", "loaded")
    ]
    skipped_df = load_markets(lake, landing, ["spot", "cm"]).dropna(subset="detail")
    assert collect_sorted_rows(skipped_df, "market", "day", "status") == [
        ("spot", date(1970, 1, 2), "unreadable")
    ]

    write_files(tmp_path / "in", make_archive(1, 9) | make_archive(1, 5, "spot"))
    load_markets(lake, landing, ["spot"])
    closes = {
        market: collect_sorted_rows(
            lake.bars(get_market_source(market)), "symbol", "close"
        )
        for market in ("um", "spot", "cm")
    }
    assert closes == {
        "um": [("A_USD", 1.0)],
        "spot": [("A_USD", 5.0)],
        "cm": [("A_USD", 3.0)],
    }
    with pytest.raises(ValueError, match="unknown market"):
        load_markets(lake, landing, ["options"])


def test_wide_quote_feed_loads_single_and_multi_ticker_files_keeping_entire_latest_row(
    spark, lake, tmp_path
):
    multi_ticker_csv = (
        "Price,Close,Close,High,High,Low,Low,Open,Open,Volume,Volume\n"
        "Ticker,A,B=X,A,B=X,A,B=X,A,B=X,A,B=X\n"
        "Date,,,,,,,,,,\n"
        "2024-01-02,1,7,1,7,1,7,1,7,10,0\n"
        "2024-01-03,2,,2,,2,,2,,20,\n"
    )
    single_ticker_csv = (
        "Ticker,A,A,A,A,A,A\r\n"
        "Price,Open,High,Low,Close,Adj Close,Volume\r\n"
        "2024-01-02,,,,NaN,9,\r\n"
        "2024-01-03 00:00:00,3,3,3,3,9,\r\n"
    )
    downloads = {
        "2024-01-03/z": multi_ticker_csv,
        "2024-01-04/a": single_ticker_csv,
        "2024-01-05/cut": multi_ticker_csv[:-9],
        "2024-01-05/empty": "\n",
    }
    landing_dir = write_files(
        tmp_path / "in",
        {f"quotes/{name}.csv": text.encode() for name, text in downloads.items()},
    )
    symbols_by_asset_type = {"stock": ["A", "B"], "fx": ["B"]}
    add_source(
        lake,
        Landing(spark, landing_dir, loose_files=True),
        WideQuoteFeed(),
        end="2024-01-31",
        menu=symbols_by_asset_type,
    )
    assert collect_sorted_rows(
        lake.bars("daily_vendor"), "asset_type", "symbol", "ts", "close", "volume"
    ) == [
        ("fx", "B", at("2024-01-02"), 7.0, 0.0),
        ("stock", "A", at("2024-01-02"), 1.0, 10.0),
        ("stock", "A", at("2024-01-03"), 3.0, None),
    ]
    assert collect_sorted_rows(lake.failed_files(), "path") == [
        ("quotes/2024-01-05/cut.csv",),
        ("quotes/2024-01-05/empty.csv",),
    ]
