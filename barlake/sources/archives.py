"""Path layouts and tick decoding for the exchanges' daily trade archives.

Compressed archives are not splittable, so the unit of parallelism is one instrument-day. Spark's CSV reader is
unsuitable: it cannot open zip files, and on a truncated gzip file it either fails the job or returns partial data.
"""

from __future__ import annotations

import csv
import gzip
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DATE_PATTERN, parse_day
from barlake.schemas import EXCHANGES, GZIP_EXCHANGE, ZIP_EXCHANGE
from barlake.sources.files import decode_files, match_paths

# Root directory for each market of the zip exchange.
MARKET_FOLDERS = {"spot": "data/spot", "um": "data/futures/um", "cm": "data/futures/cm"}
DEFAULT_MARKET = "um"

_TICK_SCHEMA = pa.schema(
    {"epoch_us": pa.int64(), "price": pa.float64(), "size": pa.float64()}
)


@dataclass(frozen=True)
class ArchiveFormat:
    """File format and path layout of an exchange's trade archives.

    ``columns`` are the header names for time, price and size, and ``time_unit_us`` is the time unit in microseconds.
    The ``any_path`` regex matches every archive and captures the vendor symbol. ``daily_path`` matches the archives
    used by a load and also captures the day.
    """

    unpack: Callable[[BinaryIO], BinaryIO]
    columns: tuple[str, str, str]
    time_unit_us: int
    any_path: str
    daily_path: str

    def decode(self, content: bytes) -> Iterator[pa.RecordBatch]:
        """Yield batches of ticks from one archive, in line order."""
        for batch in _read_csv_columns(
            lambda: self.unpack(io.BytesIO(content)), self.columns
        ):
            time, price, size = map(pc.ascii_trim_whitespace, batch.columns)
            yield pa.record_batch(
                [
                    _parse_epoch_us(time, self.time_unit_us),
                    _parse_numbers(price),
                    _parse_numbers(size),
                ],
                _TICK_SCHEMA,
            )


def _open_single_zip_member(packed: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(packed)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise ValueError(f"expected one file in the archive, found {len(members)}")
    try:
        return archive.open(members[0])
    except RuntimeError as error:
        raise ValueError(error) from error


def _check_market(market: str) -> str:
    if market not in MARKET_FOLDERS:
        raise ValueError(
            f"unknown market {market!r}; expected one of {', '.join(MARKET_FOLDERS)}"
        )
    return market


def get_market_source(market: str) -> str:
    """Return the lake's source name for a market of the zip exchange."""
    return (
        ZIP_EXCHANGE
        if _check_market(market) == DEFAULT_MARKET
        else f"{ZIP_EXCHANGE}_{market}"
    )


def _build_zip_format(market: str) -> ArchiveFormat:
    return ArchiveFormat(
        unpack=_open_single_zip_member,
        columns=("time", "price", "qty"),
        time_unit_us=1_000,
        any_path=rf"(?:{'|'.join(MARKET_FOLDERS.values())})/daily/trades/([^/]+)/[^/]*\.zip",
        daily_path=rf"{MARKET_FOLDERS[market]}/daily/trades/([^/]+)/\1-trades-({DATE_PATTERN})\.zip",
    )


ARCHIVE_FORMATS = {
    **{
        get_market_source(market): _build_zip_format(market)
        for market in MARKET_FOLDERS
    },
    GZIP_EXCHANGE: ArchiveFormat(
        unpack=gzip.open,
        columns=("timestamp", "price", "size"),
        time_unit_us=1_000_000,
        any_path=r"trading/([^/]+)/[^/]*\.csv\.gz",
        daily_path=rf"trading/([^/]+)/(?:\1)({DATE_PATTERN})\.csv\.gz",
    ),
}


def zip_archive_path(
    vendor_symbol: Column,
    file_date: Column,
    market: str = DEFAULT_MARKET,
    period: str = "daily",
    data_type: str = "trades",
    interval: str | None = None,
) -> Column:
    """Build the relative path of a zip archive. ``file_date`` is its day, or ``yyyy-MM`` for the monthly period.

    Data types published at several intervals, such as pre-aggregated bars, have the interval in both the directory
    and the file name.
    """
    folder = F.concat(
        F.lit(f"{MARKET_FOLDERS[_check_market(market)]}/{period}/{data_type}/"),
        F.upper(vendor_symbol),
    )
    name = F.concat(
        vendor_symbol,
        F.lit(f"-{interval or data_type}-"),
        file_date.cast("string"),
        F.lit(".zip"),
    )
    return F.concat(folder, F.lit(f"/{interval}/" if interval else "/"), name)


def gzip_archive_path(vendor_symbol: Column, day: Column) -> Column:
    """Build the relative path of a gzip archive."""
    return F.concat(
        F.lit("trading/"),
        vendor_symbol,
        F.lit("/"),
        vendor_symbol,
        day.cast("string"),
        F.lit(".csv.gz"),
    )


def select_daily_archives(files: DataFrame, source: str) -> DataFrame:
    """Return an exchange's loadable daily archives as ``vendor_symbol``, ``day`` and ``content``."""
    matched = match_paths(
        files, ARCHIVE_FORMATS[source].daily_path, vendor_symbol=1, day=2
    )
    return matched.select(
        "vendor_symbol", parse_day(F.col("day")).alias("day"), "content"
    ).dropna(subset="day")


def decode_archive_ticks(archives: DataFrame, source: str) -> DataFrame:
    """Decode an exchange's archives into ticks, with the line number as ``seq``.

    An archive without ticks produces one row with a null ``seq``, and an ``error`` if it is unreadable.
    """
    return decode_files(
        archives, ARCHIVE_FORMATS[source].decode, _TICK_SCHEMA
    ).withColumnRenamed("row_no", "seq")


def decode_archives(files: DataFrame, sources: Sequence[str] = EXCHANGES) -> DataFrame:
    """Decode the exchanges' landed archives across all markets. See :func:`decode_files` for the output schema."""
    decoded_dfs = []
    for source in sources:
        archive_format = ARCHIVE_FORMATS[source]
        archives = match_paths(
            files.select("path", "content"), archive_format.any_path, vendor_symbol=1
        )
        decoded_dfs.append(decode_files(archives, archive_format.decode, _TICK_SCHEMA))
    return reduce(lambda left, right: left.unionByName(right), decoded_dfs)


def _read_csv_columns(
    open_csv: Callable[[], BinaryIO], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read the given columns of a CSV stream as strings, with empty fields as null.

    Arrow's reader is fast but fails on a line with too few or too many fields. In that case, fall back to the
    standard library reader and resume after the rows already yielded.
    """
    convert_options = arrow_csv.ConvertOptions(
        include_columns=columns,
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    n_rows = 0
    try:
        for batch in arrow_csv.open_csv(
            open_csv(), arrow_csv.ReadOptions(use_threads=False), None, convert_options
        ):
            n_rows += len(batch)
            yield batch
    except pa.ArrowKeyError as error:
        raise ValueError(f"the header lacks one of {', '.join(columns)}") from error
    except pa.ArrowInvalid:
        lines = io.TextIOWrapper(open_csv(), "utf-8-sig", newline="")
        records = csv.DictReader(line for line in lines if line.strip())
        if not set(columns) <= set(records.fieldnames or ()):
            raise ValueError(f"the header lacks one of {', '.join(columns)}") from None
        for chunk in batched(islice(records, n_rows, None), 10_000):
            yield pa.record_batch(
                {
                    name: pa.array([r[name] or None for r in chunk], pa.string())
                    for name in columns
                }
            )


def _parse_numbers(text: pa.Array) -> pa.Array:
    numbers = text.cast(pa.float64())
    if pc.is_finite(numbers).false_count:
        raise ValueError("a field is neither empty nor a finite number")
    return numbers


def _parse_epoch_us(text: pa.Array, unit_us: int) -> pa.Array:
    """Parse epoch times to integer microseconds. Fractional values use decimals, as doubles would lose precision."""
    if not pc.ascii_is_decimal(text).false_count:
        return pc.multiply_checked(
            text.cast(pa.int64()), pa.scalar(unit_us, pa.int64())
        )
    micros = pc.multiply(
        text.cast(pa.decimal128(30, 12), safe=False),
        pa.scalar(unit_us, pa.decimal128(7, 0)),
    )
    return pc.cast(
        micros, options=pc.CastOptions(pa.int64(), allow_decimal_truncate=True)
    )
