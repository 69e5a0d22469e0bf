"""Edge-case tests for queries on small landing folders. All files, including the corrupt ones, are synthetic."""

from datetime import date

import pytest

from barlake.queries import (
    exports,
    features,
    loads,
    migrations,
    models,
    quality,
    research,
    writes,
)
from tests.support import (
    NAN,
    at,
    make_bar,
    gzip_bytes,
    collect_sorted_rows,
    write_tables,
    make_zip_trade,
    zip_bytes,
)

INGESTED_AT = at("2024-06-01")
DAILY = {"source": "daily_vendor", "bar_type": "day_bar"}


def page(index_name, day, **sectors):
    rows = "".join(
        f"<tr><td>{ticker}<td><td>{sector}{'<td>' * 5}"
        for ticker, sector in sectors.items()
    )
    return (
        f"pages/{index_name}/{day}.html",
        INGESTED_AT,
        f"<table id=constituents><tr><th>Code{rows}</table>".encode(),
    )


def test_truncated_archive_loads_no_rows_and_is_reported(spark, tmp_path):
    intact = gzip_bytes(
        "timestamp,price,size\n1708214400.000002,2,1\n1708214400.000001,1,\n,9,9\n"
    )
    truncated = gzip_bytes("timestamp,price,size\n" + "1708300800,1,1\n" * 50)[:-6]
    files = [
        ("trading/V/V2024-02-18.csv.gz", INGESTED_AT, intact),
        ("trading/V/V2024-02-19.csv.gz", INGESTED_AT, truncated),
        (
            "trading/V/V2024-02-20.csv.gz",
            INGESTED_AT,
            gzip_bytes("timestamp,price,size\n\n"),
        ),
        (
            "data/futures/um/daily/trades/V/V-trades-2024-02-21.zip",
            INGESTED_AT,
            zip_bytes("time,price,qty\n1,1,1\n"),
        ),
    ]
    shared_vendor_symbol_rows = [
        ("gzip_exchange", "perp", symbol, n, "V") for n, symbol in enumerate("AB")
    ]
    folder = write_tables(
        tmp_path, vendor_files=files, universe=shared_vendor_symbol_rows
    )

    bars = collect_sorted_rows(
        loads.load_gzip_exchange(spark, folder),
        "symbol",
        "ts",
        "open",
        "close",
        "volume",
    )
    assert bars == [(symbol, at("2024-02-18"), 1.0, 2.0, 1.0) for symbol in "AB"]
    report = collect_sorted_rows(
        loads.archive_load_report(spark, folder).filter("symbol = 'B'"),
        "day",
        "status",
        "n_rows",
    )
    assert [row[1:] for row in report] == [
        ("loaded", 3),
        ("unreadable", 0),
        ("empty", 0),
        *[("missing", 0)] * 7,
    ]


def test_index_pages_determine_loaded_stocks_and_sectors(spark, tmp_path):
    pages = [
        page("i", "2024-01-01", GONE="Mills", A="Mills"),
        page("i", "2024-02-01", A="Mills"),
        page("i", "2024-03-01"),
        page("j", "2024-02-01", A="Ships"),
    ]
    quotes = [
        (n, ticker, INGESTED_AT, date(2024, 5, 31), float(n))
        for n, ticker in enumerate(["A", "A", "a", "GONE"])
    ]
    closes = {"A": [4.0, NAN, 5.0], "GONE": [4.0, 0.0, 4.0]}
    stored_bars = [
        make_bar(s, f"2024-01-0{n}", close, **DAILY)
        for s in closes
        for n, close in enumerate(closes[s], 1)
    ]
    folder = write_tables(
        tmp_path, vendor_files=pages, daily_quotes=quotes, lake_bars=stored_bars
    )

    assert collect_sorted_rows(
        loads.load_daily_quotes(spark, folder), "symbol", "open"
    ) == [("A", 1.0)]
    assert collect_sorted_rows(research.sector_returns(spark, folder)) == [
        ("Mills", at("2024-01-03"), 1, 0.0, 0, 0),
        ("Ships", at("2024-01-03"), 1, 0.25, 1, 0),
    ]


def test_price_spike_requires_five_trades_and_deviation_above_five_percent(
    spark, tmp_path
):
    prices = {
        "10:00": [100.0, 100.0, 100.0, 105.0, 0.0, NAN],
        "10:05": [100.0, 100.0, 100.0, 500.0, None],
    }
    trades = [
        (f"2024-01-02 {minute}", price) for minute in prices for price in prices[minute]
    ]
    folder = write_tables(
        tmp_path,
        zip_trades=[make_zip_trade(seq, *trade) for seq, trade in enumerate(trades)],
    )
    assert collect_sorted_rows(
        quality.flag_price_spikes(spark, folder), "price", "median_price"
    ) == [(0.0, 100.0)]


@pytest.mark.parametrize(
    "query",
    [
        loads.load_zip_exchange,
        loads.refresh_futures_bars,
        loads.refresh_broker_symbols,
        writes.replace_bars,
        features.screen_by_feature,
        exports.export_star_schema,
        migrations.migrate_legacy_lakes,
        research.correlation_clusters,
        research.approx_similar_stocks,
        research.exponential_indicators,
        models.leading_return_factor,
        models.cluster_instruments,
        models.forecast_daily_range,
        models.classify_trade_side,
        models.detect_market_regimes,
        loads.load_exchange_markets,
        migrations.migrate_legacy_features,
    ],
)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()
