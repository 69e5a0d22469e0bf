"""Readers for the daily vendor's quote downloads."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DATE_PATTERN, start_of_day, parse_day
from barlake.functions.numbers import ohlcv_without_nan
from barlake.operators.bars import keep_latest
from barlake.schemas import OHLCV
from barlake.sources.files import decode_files, match_paths

# Asset types covered by the daily vendor.
QUOTED_ASSET_TYPES = ("stock", "fx", "etf")

_WIDE_DOWNLOAD_PATTERN = rf"quotes/({DATE_PATTERN})/[^/]+\.csv"
_QUOTE_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "quote_date": pa.date32(),
        **dict.fromkeys(OHLCV, pa.float64()),
    }
)


def normalize_daily_bars(quotes: DataFrame) -> DataFrame:
    """Return one bar per ticker and date from the most recently received quote, timestamped at midnight."""
    latest = keep_latest(
        quotes.select("ticker", "quote_date", "seq", *OHLCV),
        ["ticker", "quote_date"],
        ["seq"],
    )
    return latest.select(
        "ticker", start_of_day("quote_date").alias("ts"), *ohlcv_without_nan()
    )


def decode_wide_downloads(files: DataFrame) -> DataFrame:
    """Parse quotes from wide-format ``quotes/FETCH_DATE/NAME.csv`` files, which have one column group per ticker.

    Each file has two header rows (fields and tickers), then one row per date. Quotes whose values are all empty are
    padding and are dropped. ``seq`` increases with the fetch date. ``error`` is set for invalid files.
    """
    downloads = match_paths(
        files.select("path", "content"), _WIDE_DOWNLOAD_PATTERN, fetched_on=1
    )
    decoded = decode_files(downloads, _decode_wide_download, _QUOTE_SCHEMA)
    seq = F.struct(
        parse_day(F.col("fetched_on")).alias("fetched_on"), "path", "row_no"
    ).alias("seq")
    quotes = decoded.select(
        "path", "error", seq, "ticker", "quote_date", *ohlcv_without_nan()
    )
    return quotes.dropna(how="all", subset=["error", *OHLCV])


def _decode_wide_download(content: bytes) -> Iterator[pa.RecordBatch]:
    fields, tickers, *rows = (
        row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), "")) if row
    )
    if fields[0] == "Ticker":
        fields, tickers = tickers, fields
    if any(len(row) != len(fields) for row in [tickers, *rows]):
        raise ValueError("a line has more or fewer cells than the header")
    rows = [row for row in rows if any(row[1:])]
    dates = [date.fromisoformat(row[0][:10]) for row in rows]
    ohlcv_by_ticker = defaultdict(dict)
    for index, (field, ticker) in enumerate(zip(fields, tickers)):
        if field.lower() in OHLCV:
            ohlcv_by_ticker[ticker][field.lower()] = [
                float(row[index]) if row[index] else None for row in rows
            ]
    if not ohlcv_by_ticker or any(
        len(values) < len(OHLCV) for values in ohlcv_by_ticker.values()
    ):
        raise ValueError(f"the header does not give each ticker {', '.join(OHLCV)}")
    for ticker, values in ohlcv_by_ticker.items():
        yield pa.record_batch(
            {"ticker": [ticker] * len(dates), "quote_date": dates, **values},
            _QUOTE_SCHEMA,
        )
