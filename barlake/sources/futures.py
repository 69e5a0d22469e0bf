"""Readers for the futures vendor's headerless minute files and contract listings."""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import FUTURES_ADJUSTED, FUTURES_UNADJUSTED
from barlake.sources.bar_lines import TIMESTAMP_PATTERN, parse_bar_lines
from barlake.sources.files import decode_files, select_decoded_rows, match_paths

# Minute files are named <symbol><suffix>. The vendor adjusts the prices, so both sources are parsed the same way.
FILE_SUFFIXES = {
    FUTURES_ADJUSTED: "_1min_continuous_adjusted.txt",
    FUTURES_UNADJUSTED: "_full_1min_continuous_UNadjusted.txt",
}

_LISTING_SCHEMA = pa.schema(
    dict.fromkeys(["ticker", "name", "start_date", "end_date"], pa.string())
)


def parse_minute_files(
    lines: DataFrame, source: str, symbols: DataFrame | None = None
) -> DataFrame:
    """Parse the non-empty lines of a source's minute files into ``symbol``, ``ts`` (null if malformed) and OHLCV.

    If ``symbols`` is given, only the files for those symbols are parsed.
    """
    suffix = FILE_SUFFIXES[source]
    df = lines.filter(F.col("file_name").endswith(suffix) & (F.col("line") != ""))
    df = df.withColumn(
        "symbol", F.left("file_name", F.length("file_name") - len(suffix))
    )
    return parse_bar_lines(
        df if symbols is None else df.join(symbols, "symbol", "left_semi"),
        TIMESTAMP_PATTERN,
    )


def read_listings(files: DataFrame) -> DataFrame:
    """Read the listing records, numbered within each file. Fields are mapped by position and kept as strings."""
    listings = match_paths(files.select("path", "content"), r"listings/[^/]*\.csv")
    records = select_decoded_rows(
        decode_files(listings, _decode_listing, _LISTING_SCHEMA)
    )
    return records.withColumn("row_no", F.col("row_no").cast("int"))


def _decode_listing(content: bytes) -> list[pa.RecordBatch]:
    records = csv.reader(
        io.StringIO(content.decode("utf-8-sig", errors="replace"), newline="")
    )
    non_blank = [
        record
        for record in records
        if len(record) > 1 or (record and not record[0].isspace())
    ]
    rows = [
        {name: field or None for name, field in zip(_LISTING_SCHEMA.names, record)}
        for record in non_blank[1:]
    ]
    return [pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)]
