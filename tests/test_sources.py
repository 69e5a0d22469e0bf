"""Tests for vendor format and legacy lake readers. All files, including the corrupt ones, are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.functions.clock import from_epoch
from barlake.plans.unpack import extract_members, unpack_archives
from barlake.schemas import OHLCV
from barlake.sources import legacy
from barlake.sources.archives import (
    ARCHIVE_FORMATS,
    select_daily_archives,
    zip_archive_path,
)
from barlake.sources.broker import normalize_broker_bars
from barlake.sources.files import decode_files, select_decoded_rows, failed_files
from barlake.sources.futures import parse_minute_files, read_listings
from barlake.sources.landing import Landing, read_files, read_lines
from barlake.sources.trades import gzip_ticks
from tests.support import (
    NAN,
    at,
    make_files_df,
    make_df,
    gzip_bytes,
    parquet_bytes,
    collect_sorted_rows,
    write_files,
    zip_bytes,
)

ZIP_FOLDER = "data/spot/daily/trades/V"


def test_archives_are_parsed_by_header_name_and_fully_rejected_on_error(
    spark, tmp_path
):
    valid_csv = "qty,x,time,price\r\n2,a,1001,1.5\r\n\r\n,b,,\r\n"
    large_csv = "timestamp,price,size\n" + "".join(
        f"{n}.5,{n},1\n" for n in range(200_000)
    )
    corrupt_files = {
        f"{ZIP_FOLDER}/cut.zip": zip_bytes(valid_csv)[:-30],
        f"{ZIP_FOLDER}/page.zip": b"<html>Not found</html>",
        f"{ZIP_FOLDER}/headerless.zip": zip_bytes("1,2,3\n"),
        f"{ZIP_FOLDER}/word.zip": zip_bytes("time,price,qty\n1,2,3\n1,1.2.3,3\n"),
        f"{ZIP_FOLDER}/nan.zip": zip_bytes("time,price,qty\n1,nan,3\n"),
        "trading/V/nothing.csv.gz": b"",
        "trading/V/time.csv.gz": gzip_bytes("timestamp,price,size\nnoon,1,1\n"),
        "trading/V/cut.csv.gz": gzip_bytes(large_csv)[:-4],
    }
    valid_files = {
        f"{ZIP_FOLDER}/good.zip": zip_bytes(valid_csv),
        f"{ZIP_FOLDER}/header.zip": zip_bytes("time,price,qty"),
        "trading/V/ragged.csv.gz": gzip_bytes(
            'timestamp,price,size\n1708300799.9999999,"1e1"\n  \n7, 1,2 ,extra\n'
        ),
    }
    unpacked = unpack_archives(
        make_files_df(spark, corrupt_files | valid_files | {"other.zip": b""}),
        str(tmp_path),
    )
    assert collect_sorted_rows(unpacked.problems, "path") == [
        (path,) for path in sorted(corrupt_files)
    ]
    assert [row[1:] for row in collect_sorted_rows(unpacked.rows)] == [
        (1, "V", at("1970-01-01 00:00:01.001"), 1.5, 2.0),
        (2, "V", None, None, None),
        (1, "V", at("2024-02-18 23:59:59.999999"), 10.0, None),
        (2, "V", at("1970-01-01 00:00:07"), 1.0, 2.0),
    ]


def test_file_too_large_to_buffer_is_validated_then_streamed(spark):
    text = (
        "time,price,qty\n"
        + "".join(f"{n},1,1\n" for n in range(1, 300_000))
        + "300000\n"
    )
    files_df = make_files_df(
        spark, {"whole": zip_bytes(text), "bad at the end": zip_bytes(text + "x,1,1\n")}
    )
    schema = pa.schema(
        {"epoch_us": pa.int64(), "price": pa.float64(), "size": pa.float64()}
    )
    decoded_df = decode_files(
        files_df, ARCHIVE_FORMATS["zip_exchange"].decode, schema, max_held_bytes=1000
    )
    n_in_order = F.count_if(F.col("epoch_us") == F.col("row_no") * 1000)
    counts_df = decoded_df.groupBy("path").agg(
        F.count("*"), n_in_order, F.count("error")
    )
    assert collect_sorted_rows(counts_df) == [
        ("bad at the end", 1, 0, 1),
        ("whole", 300_000, 300_000, 0),
    ]


def test_only_archives_with_valid_names_are_selected(spark):
    paths = [
        "trading/1000A1/1000A12024-02-29.csv.gz",
        "trading/A/B2024-02-29.csv.gz",
        "trading/A/A2023-02-29.csv.gz",
    ]
    archives_df = select_daily_archives(
        make_files_df(spark, dict.fromkeys(paths, b"")), "gzip_exchange"
    )
    assert collect_sorted_rows(archives_df, "vendor_symbol", "day") == [
        ("1000A1", date(2024, 2, 29))
    ]


def test_zip_paths_by_market_period_kind_and_interval(spark):
    symbol = F.lit("abc")
    paths_df = spark.range(1).select(
        zip_archive_path(symbol, F.lit(date(2024, 1, 2)), market="spot"),
        zip_archive_path(symbol, F.lit("2024-01"), "cm", "monthly", "klines", "1h"),
    )
    assert paths_df.first() == (
        "data/spot/daily/trades/ABC/abc-trades-2024-01-02.zip",
        "data/futures/cm/monthly/klines/ABC/1h/abc-1h-2024-01.zip",
    )
    with pytest.raises(ValueError, match="unknown market"):
        zip_archive_path(symbol, symbol, market="options")


def test_gzip_trades_are_deduplicated_and_keep_microsecond_precision(spark):
    rows = [
        (seq, "V", date(2024, 3, 10), Decimal("1710037800.000001"), side)
        for seq, side in [(1, "BUY"), (2, "?")]
    ]
    ticks_df = gzip_ticks(make_df(spark, "gzip_trades", rows * 2)).select(
        "seq", from_epoch("epoch_us"), "side"
    )
    assert collect_sorted_rows(ticks_df) == [
        (1, at("2024-03-10 02:30:00.000001"), "buy"),
        (2, at("2024-03-10 02:30:00.000001"), None),
    ]


def test_futures_line_requires_valid_timestamp_and_exactly_five_numeric_fields(spark):
    valid = "2024-03-10 02:30:00,1,.5,-2.,,1e2"
    malformed = [
        valid[:-4],
        f"{valid},6",
        f"{valid}d",
        f"{valid}\n",
        f" {valid}",
        " ",
        valid.replace(",,", ",NaN,"),
    ]
    malformed += [
        f"{ts_text},1,1,1,1,1"
        for ts_text in ("2023-02-29 10:00:00", "2024-03-10 24:00:00", "2024-03-10")
    ]
    lines = [
        (n, "ES_1min_continuous_adjusted.txt", line)
        for n, line in enumerate([valid, *malformed, "", None])
    ]
    lines += [(99, "ES_1min_continuous_adjusted.txt.bak", valid)]
    parsed_df = parse_minute_files(
        make_df(spark, "futures_lines", lines), "futures_adjusted"
    )
    assert collect_sorted_rows(parsed_df.filter("ts is null"), "line") == sorted(
        (line,) for line in malformed
    )
    expected = ("ES", at("2024-03-10 02:30"), 1.0, 0.5, -2.0, None, 100.0)
    assert collect_sorted_rows(
        parsed_df.filter("ts is not null"), "symbol", "ts", *OHLCV
    ) == [expected]


def test_broker_timestamps_drop_time_zone_without_conversion(spark):
    ts_by_text = {
        "20240102 09:30:00 US/Eastern": at("2024-01-02 09:30"),
        "20240310 02:30:007": at("2024-03-10 02:30"),
    }
    malformed = [
        None,
        "",
        "20240102",
        "20240102  09:30:00",
        " 20240102 09:30:00",
        "２0240102 09:30:00",
    ]
    ts_by_text |= dict.fromkeys([*malformed, "20240230 09:30:00", "20240102 23:59:60"])
    bars_df = normalize_broker_bars(
        make_df(spark, "broker_bars", [{"ts_text": text} for text in ts_by_text])
    )
    assert dict(collect_sorted_rows(bars_df, "ts_text", "ts")) == ts_by_text


def test_listing_fields_are_parsed_by_position(spark):
    text = 'any,"head\ner"\r\nES," Mini, ""S"" ",2001,2002,extra\r\n\r\n,No ticker\r\nES\r\n'
    assert [
        row[1:]
        for row in collect_sorted_rows(
            read_listings(make_files_df(spark, {"listings/a.csv": text.encode()}))
        )
    ] == [
        (1, "ES", ' Mini, "S" ', "2001", "2002"),
        (2, None, "No ticker", None, None),
        (3, "ES", None, None, None),
    ]


def test_members_are_extracted_from_first_table_with_exact_id(spark, tmp_path):
    def make_html_row(*cells):
        return "<tr>" + "".join(
            f"<TD>{cell}" for cell in [*cells, *[""] * (8 - len(cells))]
        )

    page = (
        f"<![broken]><table id='constituents-old'>{make_html_row('h')}{make_html_row('DECOY')}</table>"
        f"<TABLE class=x id=constituents>{make_html_row('HEADING')}<tr><td colspan=8>short</td></tr>"
        + make_html_row(
            "<a title='a > b'>AAA</a>\n",
            "&nbsp;A &amp; B<!-- <td>x</td> --><sup>[1]</sup>",
            "007",
        )
        + make_html_row("BBB", f"<table>{make_html_row('inner')}</table>", "x")
        + f"</TABLE><table id=constituents>{make_html_row('h')}{make_html_row('SECOND')}</table>"
    )
    pages = {
        "pages/i/2024-01-02.html": page.encode(),
        "pages/i/2024-01-03.html": b"<p>Moved</p>",
    }
    members = extract_members(make_files_df(spark, pages), str(tmp_path))
    assert collect_sorted_rows(
        members.rows, "row_no", "ticker", "company_name", "sector", "founded"
    ) == [
        (1, "AAA", "A & B[1]", "007", ""),
        (2, "BBB", "inner", "x", ""),
    ]
    assert collect_sorted_rows(members.problems, "path") == [(path,) for path in pages]


def test_parses_legacy_file_names_for_all_layouts(spark):
    expected_by_name = {
        "AB_USD_2024-01-02_historical_data.csv": (None, "AB_USD", date(2024, 1, 2), 1),
        "perp_AB_USD_2024-02-30_historical_data.csv": ("perp", "AB_USD", None, 2),
        "stock_A.B-C_historical_data.parquet": ("stock", "A.B-C", None, 3),
        "stock_historical_data.csv": (None, "stock", None, 1),
        "stock__historical_data.csv": (None,) * 4,
        "fx__2024-01-02_historical_data.csv": (None,) * 4,
        "_2024-01-02_historical_data.csv": (None,) * 4,
        "stock_A_historical_data.CSV": (None,) * 4,
        "deeper/stock_A_historical_data.csv": (None,) * 4,
        "notes.txt": (None,) * 4,
    }
    inventory_df = legacy.build_inventory(
        make_files_df(spark, {f"l/s/min_bar/{name}": b"" for name in expected_by_name})
    )
    inventory_rows = collect_sorted_rows(
        inventory_df, "path", "asset_type", "symbol", "day", "layout"
    )
    assert {
        row[0].removeprefix("l/s/min_bar/"): row[1:] for row in inventory_rows
    } == expected_by_name


def test_universe_entries_are_read_as_strings_and_invalid_files_are_skipped(spark):
    invalid_contents = [
        b"",
        b"- A\n",
        b"stock: A\n",
        b"stock:\n- [A]\n",
        b"stock: [A\n",
        b"\xff\xfe\xff",
    ]
    files = {
        f"l/bad{n}_data_menu.yaml": content
        for n, content in enumerate(invalid_contents)
    }
    files["l/s_data_menu.yaml"] = (
        b"stock:\n- ON\n- 0700\n- 'A.B'\nnone: []\nfx: [null, ON]\n"
    )
    decoded_df = legacy.decode_universe_files(make_files_df(spark, files))
    assert failed_files(decoded_df).count() == len(invalid_contents)
    assert collect_sorted_rows(
        select_decoded_rows(decoded_df), "flat_pos", "asset_type", "menu_pos", "symbol"
    ) == [
        (0, "stock", 0, "ON"),
        (1, "stock", 1, "0700"),
        (2, "stock", 2, "A.B"),
        (3, "fx", 0, "null"),
        (4, "fx", 1, "ON"),
    ]


def test_reads_legacy_feature_files(spark):
    columns = {
        "ticker": ["A", None, "A"],
        "score": [1.0, 2.0, NAN],
        "ok": [False, True, True],
        "note": ["x"] * 3,
    }
    contents = {
        "s": parquet_bytes(**columns),
        "cut": parquet_bytes(**columns)[:40],
        "unnamed": parquet_bytes(n=[1]),
    }
    files_df = make_files_df(
        spark,
        {f"l/{source}/_index.parquet": content for source, content in contents.items()},
    )
    assert collect_sorted_rows(legacy.read_feature_files(files_df)) == [
        ("l", "s", "A", "ok", 1.0),
        ("l", "s", "A", "score", None),
    ]
    assert (
        legacy.list_features(files_df, "l", "s"),
        legacy.list_features(files_df, "l", "absent"),
    ) == (["ok", "score"], [])


def test_empty_loose_feature_file_appears_in_inventory_and_lists_features(
    spark, tmp_path
):
    empty_parquet = parquet_bytes(
        ticker=pa.array([], pa.string()), score=pa.array([], pa.float64())
    )
    contents = {
        "l/s 1%/_index.parquet": empty_parquet,
        "l/.hidden": b"x",
        "l/s 1%/day_bar/_notes.txt": b"",
        "l/_a=b": b"",
    }
    files_df = read_files(spark, write_files(tmp_path, contents))
    sizes = {name: len(content) for name, content in contents.items()}
    assert (
        dict(collect_sorted_rows(legacy.build_inventory(files_df), "path", "n_bytes"))
        == sizes
    )
    assert legacy.list_features(files_df, "l", "s 1%") == ["score"]


def test_read_files_preserves_relative_paths(spark, tmp_path):
    root = tmp_path / "landing 100%"
    for name in ["a/b c+d%20.zip", "k=v/e.txt"]:
        (root / name).parent.mkdir(parents=True)
        (root / name).write_bytes(name.encode())
    assert collect_sorted_rows(read_files(spark, f"{root}/")) == [
        (name, name.encode()) for name in ["a/b c+d%20.zip", "k=v/e.txt"]
    ]


def test_read_lines_preserves_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "A B.txt").write_text("".join(f"{n}\r\n" for n in range(300)))
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.select("seq.split").distinct().count() > 3
    assert lines_df.orderBy("seq").select("file_name", "line").collect() == [
        ("A B.txt", str(n)) for n in range(300)
    ]


def test_landing_includes_loose_vendor_files_with_hidden_names(spark, tmp_path):
    files = {
        "listings/_a.csv": b"x",
        "listings/b.csv": b"y",
        "trading/V/.V2024-01-01.csv.gz": b"z",
    }
    files |= {
        "futures/_X_1min_continuous_adjusted.txt": b"second\r\nfirst",
        "futures/Y.txt": b"line",
    }
    landing = Landing(spark, write_files(tmp_path, files), loose_files=True)
    assert dict(collect_sorted_rows(landing.table("vendor_files"))) == files
    lines_df = landing.table("futures_lines").orderBy("file_name", "seq")
    assert [row.line for row in lines_df.collect()] == ["line", "second", "first"]
