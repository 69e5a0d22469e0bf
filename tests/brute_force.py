"""Naive Python reference implementations of the file-reading jobs, written independently of the library."""

from __future__ import annotations

import csv
import gzip
import html
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.parquet as pq

VALUES = ["open", "high", "low", "close", "volume"]
MINUTE = timedelta(minutes=1)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def files(data_dir: str, name: str = "vendor_files") -> dict[str, bytes]:
    return {
        row["path"]: row["content"]
        for row in sorted(table(data_dir, name), key=lambda row: row["path"])
    }


def clean(value):
    return None if value is None or math.isnan(value) else float(value)


def read_instruments(data_dir: str, source: str) -> dict[tuple, str | None]:
    """Map each instrument of a source to its vendor symbol."""
    vendor_symbols = defaultdict(list)
    for row in table(data_dir, "universe"):
        if row["source"] == source:
            vendor_symbols[source, row["asset_type"], row["symbol"]].append(
                row["vendor_symbol"]
            )
    return {
        key: min((s for s in symbols if s is not None), default=None)
        for key, symbols in vendor_symbols.items()
    }


def archive_path(source: str, vendor_symbol: str, day: date) -> str:
    if source == "zip_exchange":
        return f"data/futures/um/daily/trades/{vendor_symbol}/{vendor_symbol}-trades-{day}.zip"
    return f"trading/{vendor_symbol}/{vendor_symbol}{day}.csv.gz"


def trades(path: str, content: bytes) -> list[tuple] | None:
    """Return an archive's ``(time, price, size)`` tuples in file order, or ``None`` if it is unreadable."""
    try:
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            text, columns, unit_us = (
                archive.read(archive.namelist()[0]),
                ["time", "price", "qty"],
                1_000,
            )
        else:
            text, columns, unit_us = (
                gzip.decompress(content),
                ["timestamp", "price", "size"],
                1_000_000,
            )
        header, *rows = [line.split(",") for line in text.decode().splitlines() if line]
        indices = [header.index(name) for name in columns]
        parsers = [
            lambda ts: datetime(1970, 1, 1)
            + timedelta(microseconds=int(Decimal(ts) * unit_us)),
            float,
            float,
        ]
        return [
            tuple(
                parse(row[i]) if row[i] else None for parse, i in zip(parsers, indices)
            )
            for row in rows
        ]
    except (
        ValueError,
        OSError,
        EOFError,
        InvalidOperation,
        zipfile.BadZipFile,
        zlib.error,
    ):
        return None


def compute_minute_bars(day_trades: list[tuple], day: date) -> list[tuple]:
    by_minute = defaultdict(list)
    for time, price, size in sorted(
        (t for t in day_trades if t[0] and t[0].date() == day), key=lambda t: t[0]
    ):
        by_minute[time.replace(second=0, microsecond=0)].append((price, size))
    if not by_minute:
        return []
    first, last = min(by_minute), max(by_minute)
    bars = []
    for minute in (
        first + step * MINUTE for step in range((last - first) // MINUTE + 1)
    ):
        prices = [price for price, _ in by_minute[minute] if price is not None]
        ohlc = (
            (prices[0], max(prices), min(prices), prices[-1]) if prices else (None,) * 4
        )
        bars.append(
            (minute, *ohlc, float(sum(size or 0 for _, size in by_minute[minute])))
        )
    return bars


def read_listing_rows(data_dir: str) -> list[tuple]:
    rows = []
    for path, content in files(data_dir).items():
        if re.fullmatch(r"listings/[^/]*\.csv", path):
            records = [
                record for record in csv.reader(content.decode().splitlines()) if record
            ][1:]
            rows += [
                (path, n, *[field or None for field in (r + [""] * 4)[:4]])
                for n, r in enumerate(records, 1)
            ]
    return rows


def read_member_rows(data_dir: str) -> list[tuple]:
    """Extract each index constituent's path, row number and eight cells, using regexes instead of an HTML parser."""
    tag_pattern = r"""<(?:"[^"]*"|'[^']*'|[^>])*>"""
    rows = []
    for path, content in files(data_dir).items():
        if not path.startswith("pages/"):
            continue
        page = re.sub(r"(?s)<!--.*?-->", "", content.decode())
        match = re.search(
            r"""(?is)<table[^>]*\bid=["']constituents["'][^>]*>(.*?)</table>""", page
        )
        html_rows = re.findall(r"(?is)<tr\b.*?</tr>", match[1])[1:] if match else []
        valid_rows = [
            cells
            for row in html_rows
            if len(cells := re.findall(r"(?is)<td\b[^>]*>(.*?)</td>", row)) >= 8
        ]
        for n, cells in enumerate(valid_rows, 1):
            rows.append(
                (
                    path,
                    n,
                    *[
                        html.unescape(re.sub(tag_pattern, "", cell)).strip()
                        for cell in cells[:8]
                    ],
                )
            )
    return rows


def read_index_snapshots(data_dir: str) -> dict[str, dict[date, set[str]]]:
    """Return the constituent tickers of each index by snapshot date."""
    snapshots = defaultdict(lambda: defaultdict(set))
    for path, _, ticker, *_ in read_member_rows(data_dir):
        snapshots[path.split("/")[1]][date.fromisoformat(path[-15:-5])].add(ticker)
    return snapshots


def try_read_parquet(content: bytes) -> pa.Table | None:
    try:
        return pq.read_table(io.BytesIO(content))
    except (pa.ArrowInvalid, OSError):
        return None


def parse_legacy_rows(path: str, content: bytes) -> list[tuple]:
    """Return the timestamp and OHLCV values of each row in a legacy bar file, or an empty list if it is invalid."""
    try:
        if path.endswith(".parquet"):
            rows = pq.read_table(io.BytesIO(content))
            timestamps = rows["ts"].cast(pa.timestamp("us"), safe=False).to_pylist()
            return list(
                zip(
                    timestamps, *(map(clean, rows[name].to_pylist()) for name in VALUES)
                )
            )
        lines = [line.split(",") for line in content.decode().splitlines() if line][1:]
        return [
            (
                datetime.fromisoformat(f[0]),
                *(float(f[n]) if f[n] else None for n in range(1, 6)),
            )
            for f in lines
        ]
    except (ValueError, OSError, IndexError):
        return []


def read_legacy_bars(data_dir: str, legacy_files: dict[str, bytes]) -> list[tuple]:
    """Read registered instruments' bars from files whose names include the asset type.

    For duplicate keys, keep the last row of the file whose path sorts last.
    """
    registered = {
        (row["source"], row["asset_type"], row["symbol"])
        for row in table(data_dir, "universe")
    }
    pattern = r"[^/]+/([^/]+)/(\w+_bar)/(stock|fx|etf|perp|futures)_(.+?)(?:_\d{4}-\d\d-\d\d)?_historical_data\.\w+"
    latest = {}
    for path, content in sorted(legacy_files.items()):
        if (match := re.fullmatch(pattern, path)) and match.group(
            1, 3, 4
        ) in registered:
            latest |= {
                (*match.group(1, 3, 4, 2), ts): values
                for ts, *values in parse_legacy_rows(path, content)
                if ts
            }
    return [(*key, *values) for key, values in latest.items()]
