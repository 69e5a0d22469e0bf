"""Query tests on small synthetic inputs with hand-computed results: ties, thresholds, NaN and minimum lengths."""

import math
from datetime import date, timedelta

import pytest

from barlake.queries import bars, loads, menus, planning, quality, reads, research
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_bar,
    write_tables,
    make_zip_trade,
)

DAILY = {"source": "daily_vendor", "bar_type": "day_bar"}
PERP = {"source": "zip_exchange", "asset_type": "perp"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and drop the instrument key columns that are constant across rows."""

    def run_query(
        query, drop_columns=("source", "asset_type", "vendor_symbol"), **tables
    ):
        return query(spark, write_tables(tmp_path, **tables)).drop(*drop_columns)

    return run_query


def day(day_of_year):
    """Return midnight on the given day of 2024, where day 1 is January 1."""
    return at("2023-12-31") + timedelta(day_of_year)


def history(symbol, closes, **options):
    """Build daily bars starting on 2024-01-01, skipping days whose close is ``None``."""
    indexed_closes = enumerate(closes, 1)
    return [
        make_bar(symbol, day(n), float(close), **DAILY | options)
        for n, close in indexed_closes
        if close is not None
    ]


def test_order_flow_bars(run):
    trades = [
        make_zip_trade(1, "2024-01-02 10:00:00", 10.0, 1.0) | {"is_buyer_maker": False},
        make_zip_trade(2, "2024-01-02 10:14:59.999", 20.0, 3.0)
        | {"is_buyer_maker": True},
        make_zip_trade(3, "2024-01-02 10:15:00", 7.0, 2.0),
        *(
            make_zip_trade(4, "2024-01-02 10:01:00", *invalid_values)
            for invalid_values in [(NAN, 1.0), (0.0, 1.0), (1.0, math.inf)]
        ),
        make_zip_trade(5, None, 1.0),
    ]
    expected = [
        (at("2024-01-02 10:00"), 17.5, 1.0, 3.0, 0.0, 2),
        (at("2024-01-02 10:15"), 7.0, 0.0, 0.0, 2.0, 1),
    ]
    assert_same_rows(run(bars.order_flow_bars, zip_trades=trades), expected)


def test_turnover_bars(run):
    first_ts = "2024-01-02 10:00:00"
    second_ts = "2024-01-03 10:00:00"
    valid_rows = [
        (2, first_ts, 2.0, 1.0),
        (1, first_ts, 1.0, 49_999.9),
        (3, second_ts, 3.0, 120_000.0),
        (4, second_ts, 4.0, 0.0),
    ]
    invalid_rows = [
        (5, second_ts, 9.0, NAN),
        (6, second_ts, 9.0, -1.0),
        (7, second_ts, 0.0, 1.0),
    ]
    trades = [
        make_zip_trade(*trade) | {"quote_qty": turnover}
        for *trade, turnover in valid_rows + invalid_rows
    ]
    assert_same_rows(
        run(bars.turnover_bars, zip_trades=trades),
        [
            (0, at(first_ts), at(first_ts), 1.0, 2.0, 1.0, 2.0, 50_000, 2),
            (1, at(second_ts), at(second_ts), 3.0, 3.0, 3.0, 3.0, 120_000, 1),
            (3, at(second_ts), at(second_ts), 4.0, 4.0, 4.0, 4.0, 0, 1),
        ],
    )


def test_market_beta_requires_sixty_return_pairs_and_nonzero_variance(run):
    market_closes, stock_closes = [100.0], [100.0]
    for market_return in [0.01, -0.02] * 30:
        market_closes.append(market_closes[-1] * (1 + market_return))
        stock_closes.append(stock_closes[-1] * (1 + 2 * market_return + 0.001))
    stored_bars = (
        history("IDXQ", market_closes, asset_type="etf")
        + history("A", stock_closes)
        + history("SHORT", stock_closes[:60])
    )
    result = run(
        research.market_beta, lake_bars=stored_bars + history("FLAT", [5] * 61)
    )
    assert_same_rows(result, [("A", 60, 2.0, 0.001, 1.0)])


def test_momentum_ranks_break_ties_by_symbol(run):
    april_closes = {"b": 20.0, "B": 20.0, "C": 5.0, "NEW": 99.0}
    stored_bars = [
        make_bar(symbol, "2024-04-02", close, **DAILY)
        for symbol, close in april_closes.items()
    ]
    for ts, close in {"2024-01-02": 1.0, "2024-01-30": 10.0, "2024-01-31": NAN}.items():
        stored_bars += [make_bar(symbol, ts, close, **DAILY) for symbol in "bBC"]
    month = date(2024, 4, 1)
    expected = [
        (month, "B", 2.0, 1, 1),
        (month, "b", 2.0, 2, 4),
        (month, "C", 0.5, 3, 7),
    ]
    assert_same_rows(run(research.momentum_ranks, lake_bars=stored_bars), expected)


def test_rolling_indicators_count_only_valid_bars(run):
    result = run(
        research.rolling_indicators, lake_bars=history("A", [0, NAN, *range(1, 254)])
    )
    assert_same_rows(
        result.filter("high_252 IN (19, 20, 50, 252, 253)").drop("symbol"),
        [
            (day(21), None, None, None, 19.0, 1.0),
            (day(22), 10.5, None, 35**0.5, 20.0, 1.0),
            (day(52), 40.5, 25.5, 35**0.5, 50.0, 1.0),
            (day(254), 242.5, 227.5, 35**0.5, 252.0, 1.0),
            (day(255), 243.5, 228.5, 35**0.5, 253.0, 2.0),
        ],
    )


def test_aligned_close_panel_fills_forward_only(run):
    stored_bars = history("A", [None, 2, NAN, None, None]) + history(
        "EMPTY", [NAN, None, None, None, 0], asset_type="fx"
    )
    expected = [
        ("A", day(2), 2.0, day(2), 0),
        ("A", day(3), 2.0, day(2), 1),
        ("A", day(5), 2.0, day(2), 2),
    ]
    assert_same_rows(run(research.aligned_close_panel, lake_bars=stored_bars), expected)


def test_realized_volatility_excludes_overnight_returns(run):
    closes = {
        "02 09:00": 1.0,
        "02 09:01": NAN,
        "02 12:00": math.exp(3),
        "02 23:59": math.exp(-1),
        "03 00:00": 9.0,
    }
    stored_bars = [
        make_bar("A", f"2024-01-{ts}", close) for ts, close in closes.items()
    ]
    assert_same_rows(
        run(research.realized_volatility, lake_bars=stored_bars),
        [("A", date(2024, 1, 2), 2, 5.0, 4.0)],
    )


def test_intraday_volume_profile(run):
    volumes = {
        "02 00:00": 1.0,
        "02 00:29": 1.0,
        "03 00:10": 4.0,
        "03 23:30": 2.0,
        "04 00:00": -1.0,
        "04 05:00": NAN,
    }
    stored_bars = [
        make_bar("A", f"2024-01-{ts}", None, volume=volume)
        for ts, volume in volumes.items()
    ]
    expected = [("A", 0, 6.0, 2, 0.75), ("A", 47, 2.0, 1, 0.25)]
    assert_same_rows(
        run(research.intraday_volume_profile, lake_bars=stored_bars), expected
    )


def test_audit_bars(run):
    ohlcv_rows = [
        (1.0, 2.0, 1.0, 2.0, 0.0),
        (None, NAN, None, NAN, 0.0),
        (3.0, NAN, 1.0, 2.0, 1.0),
        (0.0, 2.0, 1.0, 2.0, NAN),
        (1.0, 1.0, 2.0, None, -1.0),
    ]
    stored_bars = [
        (*make_bar("A", day(n), None)[:5], *row) for n, row in enumerate(ohlcv_rows)
    ]
    assert_same_rows(
        run(quality.audit_bars, lake_bars=stored_bars),
        [("A", "min_bar", 5, 1, 2, 1, 2, 2, 1)],
    )


def test_audit_trade_files(run):
    file_date = date(2024, 1, 2)
    rows = [
        (10, "2024-01-02 10:00:05", 1.0),
        (10, "2024-01-02 10:00:05", NAN),
        (14, None, 0.0),
        (None, "2024-01-01 23:59:59", 1.0),
        (11, "2024-01-02 10:00:04", None),
    ]
    trades = [
        make_zip_trade(n, *row[1:], day=file_date) | {"trade_id": row[0]}
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        run(quality.audit_trade_files, zip_trades=trades[::-1]),
        [(file_date, 5, 1, 2, 2, 2, 3)],
    )


def test_quote_revisions(run):
    versions = [(1.0, None, 1.0), (1.0, NAN, 2.0), (1.5, 7.0, 2.0), (1.5, None, 2.0)]
    common_fields = {
        "ticker": "A",
        "fetched_at": day(3),
        "quote_date": date(2024, 1, 2),
    }
    quotes = [
        common_fields | {"seq": n, **dict(zip(["close", "volume", "adj_close"], row))}
        for n, row in enumerate(versions)
    ]
    expected = [
        (2, "close", 1.0, 1.5),
        (2, "volume", None, 7.0),
        (3, "volume", 7.0, None),
    ]
    assert_same_rows(
        run(quality.quote_revisions, common_fields, daily_quotes=quotes), expected
    )


def test_find_missing_days_merges_gaps_across_non_trading_days(run):
    stored_bars = history("FULL", [1, 1, 1, None, None, 1, 1, 1]) + history(
        "A", [None, 1, None, None, None, None, NAN]
    )
    result = run(
        quality.find_missing_days,
        lake_bars=stored_bars + history("FX", [1] * 8, asset_type="fx"),
    )
    assert_same_rows(result, [("A", "day_bar", date(2024, 1, 3), date(2024, 1, 6), 2)])


def test_find_stale_instruments(run):
    universe = [
        ("daily_vendor", "stock", symbol, n)
        for n, symbol in enumerate(["FULL", "A", "A", "NONE"])
    ]
    stored_bars = (
        history("FULL", [1, None, 1, 1]) + history("A", [1]) + history("UNLISTED", [1])
    )
    expected = [
        ("A", "day_bar", date(2024, 1, 1), date(2024, 1, 3), 2),
        ("NONE", None, None, None, None),
    ]
    assert_same_rows(
        run(quality.find_stale_instruments, universe=universe, lake_bars=stored_bars),
        expected,
    )


def test_cross_exchange_spread(run):
    closes = {
        "zip_exchange": [101.0, 100.0, 5.0, 5.0],
        "gzip_exchange": [99.0, 100.0, NAN],
    }
    stored_bars = [
        make_bar("A", f"2024-01-02 10:0{n}", close, source=exchange)
        for exchange in closes
        for n, close in enumerate(closes[exchange])
    ]
    expected = [("A", date(2024, 1, 2), 2, 100.0, 200.0, 1)]
    assert_same_rows(
        run(quality.cross_exchange_spread, lake_bars=stored_bars), expected
    )


def test_reconcile_daily_closes_uses_half_percent_tolerance(run):
    minute_closes = {
        "01 15:59": 201.0,
        "01 16:00": 1.0,
        "02 09:30": 201.5,
        "02 12:00": NAN,
        "03 10:00": 7.0,
        "04 09:29": 1.0,
    }
    stored_bars = [
        make_bar("A", f"2024-01-{ts}", close) for ts, close in minute_closes.items()
    ]
    stored_bars += history("A", [200, 200, 0, 200])
    assert_same_rows(
        run(quality.reconcile_daily_closes, lake_bars=stored_bars),
        [
            ("A", date(2024, 1, 1), 201.0, 200.0, "match"),
            ("A", date(2024, 1, 2), 201.5, 200.0, "mismatch"),
            ("A", date(2024, 1, 3), 7.0, None, "no_daily"),
        ],
    )


def test_futures_roll_gaps(run):
    adjusted_bars = history(
        "A", [13.0000005, 13, 99, 11, 11], source="futures_adjusted"
    )
    stored_bars = adjusted_bars + history(
        "A", [10, 10, NAN, 10, 10], source="futures_unadjusted"
    )
    assert_same_rows(
        run(quality.futures_roll_gaps, lake_bars=stored_bars),
        [("A", day(4), day(2), 3.0, 1.0, 2.0)],
    )


def test_preview_refresh(run):
    trades = [make_zip_trade(n, f"2024-03-06 10:0{n}:00", 1.0) for n in range(4)]
    stored_closes = {"06 09:00": 1.0, "06 10:00": 1.0, "06 10:01": 2.0, "07 10:00": 1.0}
    stored_bars = [
        make_bar("A", f"2024-03-{ts}", close, **PERP)
        for ts, close in stored_closes.items()
    ]
    result = run(
        loads.preview_refresh,
        zip_trades=trades,
        lake_bars=stored_bars,
        universe=[(*PERP.values(), "A", 0, "V")],
    )
    assert_same_rows(result, [("A", "min_bar", date(2024, 3, 6), 1, 1, 2, 1)])


def test_find_unregistered(run):
    rows = [
        (1, "s", "t", "A"),
        (1, "S", "t", "A"),
        (1, "s", "u", "A"),
        *[(n, "s", "t", "A ") for n in (1, 1, 2)],
    ]
    incoming_bars = [
        (batch_id, 0, *instrument_key) for batch_id, *instrument_key in rows
    ]
    universe = [("s", "t", "A", 0), ("r", "u", "A", 0)]
    assert_same_rows(
        run(
            menus.find_unregistered, (), incoming_bars=incoming_bars, universe=universe
        ),
        [
            ("S", "t", "A", "unknown_source", 1, 1),
            ("s", "u", "A", "unknown_asset_type", 1, 1),
            ("s", "t", "A ", "unknown_symbol", 3, 2),
        ],
    )


def test_time_coverage(run):
    noon = at("2024-01-02 12:00")
    stored_bars = [
        make_bar("A", day(2), None),
        make_bar("A", noon, 1.0),
        make_bar("B", day(1), 1.0),
        make_bar("B", day(5), NAN),
    ]
    assert_same_rows(
        run(
            reads.time_coverage,
            lake_bars=[*stored_bars, make_bar("A", day(9), 1.0, bar_type="day_bar")],
        ),
        [
            ("A", "day_bar", day(9), day(9), 1, 1, day(9), day(9)),
            ("A", "min_bar", day(2), noon, 2, 1, day(1), day(5)),
            ("B", "min_bar", day(1), day(5), 2, 2, day(1), day(5)),
        ],
    )


def test_read_universe(run):
    universe = [
        ("s", "t", "A", 10),
        ("s", "t", "a", 9),
        ("s", "t", "A", 2),
        ("s", "T", "B", 0),
    ]
    expected = [("T", ["B"], 1, 1), ("t", ["A", "a", "A"], 3, 2)]
    assert_same_rows(run(menus.read_universe, ["source"], universe=universe), expected)


def test_map_vendor_symbols(run):
    universe = [
        ("zip_exchange", "perp", "A", n, vendor_symbol)
        for n, vendor_symbol in enumerate(["b", None, "Z"])
    ]
    universe += [
        ("gzip_exchange", "perp", "B", 0),
        ("daily_vendor", "fx", "C", 0),
        ("broker", "fx", "d", 0, "X"),
    ]
    expected = [
        ("A", "Z", True),
        ("B", None, False),
        ("C", "C=X", True),
        ("d", "d", True),
    ]
    assert_same_rows(run(menus.map_vendor_symbols, universe=universe), expected)


def test_backfill_manifest(run):
    universe = [
        (*PERP.values(), "A", 0, "v"),
        ("gzip_exchange", "perp", "B", 0, "v"),
        (*PERP.values(), "C", 1),
    ]
    zip_path = "data/futures/um/daily/trades/V/v-trades-2024-03-12.zip"
    stored_bars = [
        make_bar("C", "2024-03-12 23:59", None, **PERP),
        make_bar("A", "2024-03-12", 1.0, bar_type="day_bar", **PERP),
    ]
    landed_files = [(zip_path, day(1), b"")]
    result = run(
        planning.backfill_manifest,
        universe=universe,
        lake_bars=stored_bars,
        vendor_files=landed_files,
    )
    assert result.count() == 3 * 72
    assert_same_rows(
        result.filter("day = '2024-03-12'").drop("day"),
        [
            ("A", zip_path, True, False),
            ("B", "trading/v/v2024-03-12.csv.gz", False, False),
            ("C", None, False, True),
        ],
    )


def test_adjust_for_splits_across_gaps_and_at_tolerance_boundary(run):
    stored_bars = history("A", [90, NAN, 0, 50, 200, 112]) + history(
        "FUND", [100, 50], asset_type="etf"
    )
    assert_same_rows(
        run(research.adjust_for_splits, lake_bars=stored_bars).select(
            "ts", "close", "volume", "split_ratio", "factor"
        ),
        [
            (day(1), 180.0, 0.5, None, 0.5),
            (day(2), None, 0.5, None, 0.5),
            (day(3), 0.0, 0.5, None, 0.5),
            (day(4), 200.0, 0.25, 2.0, 0.25),
            (day(5), 200.0, 1.0, 0.25, 1.0),
            (day(6), 112.0, 1.0, None, 1.0),
        ],
    )


def test_consolidate_daily_bars_prefers_valid_day_bars_then_higher_row_count(run):
    stored_bars = history("A", [10, 0]) + history(
        "A", [99, 99, 99], source="futures_adjusted"
    )
    for n in (1, 2):
        stored_bars += [
            make_bar("A", f"2024-01-0{n} 10:00", 20.0, source=source)
            for source in "abc"
        ]
        stored_bars += [
            make_bar("A", f"2024-01-0{n} 10:01", NAN, source=source, volume=-1.0)
            for source in "bc"
        ]
    assert_same_rows(
        run(
            research.consolidate_daily_bars,
            ["asset_type", "symbol", "open", "high", "low"],
            lake_bars=stored_bars,
        ),
        [
            (date(2024, 1, 1), "daily_vendor", "day_bar", 10.0, 1.0, 4, 2.0),
            (date(2024, 1, 2), "b", "min_bar", 20.0, 1.0, 3, 1.0),
        ],
    )


def test_backtest_walk_forward_has_no_lookahead_bias(run):
    # The price is flat through May 10, so all strategies tie. Each buys at 11 before the price doubles later that month.
    stored_bars = history("A", [10] * 131 + [11] * 5 + [22] * 17) + history(
        "SHORT", [None] * 22 + [1] * 100
    )
    result = run(research.backtest_walk_forward, lake_bars=stored_bars)
    expected = [
        ("A", date(2024, 5, 1), 5, 30, 1.0, 2 * 0.9995, 1),
        ("A", date(2024, 6, 1), 5, 30, 2 * 0.9995, 1.0, 0),
    ]
    assert_same_rows(result, expected)
