"""Readers for the landing zone, where raw vendor data is staged before loading.

Files are always represented as a table of ``path`` and ``content``. They may be stored as the vendor delivered them,
or packed into a Parquet table, which is far cheaper to list and read once there are millions of files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from posixpath import basename

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.filesystem import HadoopDirectory
from barlake.schemas import BAR_SCHEMA, OHLCV_SCHEMA, UNIVERSE_SCHEMA

# Path depth of LAKE/SOURCE/BAR_TYPE/FILE.
LEGACY_LAKE_DEPTH = 4
# Path depth of the deepest vendor file, data/futures/um/daily/trades/SYMBOL/FILE.
VENDOR_DEPTH = 7
# File types that vendors deliver. Hidden files of other types, such as marker files, are ignored.
VENDOR_FILE_GLOBS = ("*.csv", "*.gz", "*.html", "*.txt", "*.zip")

_HIDDEN_FILE_PATTERN = r"(\A|/)[_.][^/]*\z"

TABLE_SCHEMAS = {
    "zip_trades": (
        "seq bigint, vendor_symbol string, file_date date, trade_id bigint, price double, qty double, "
        "quote_qty double, time_ms bigint, is_buyer_maker boolean"
    ),
    "gzip_trades": (
        "seq bigint, vendor_symbol string, file_date date, time_s decimal(16,6), side string, size double, "
        "price double, tick_direction string, match_id string, gross_value double, home_notional double, "
        "foreign_notional double"
    ),
    "futures_lines": "seq bigint, file_name string, line string",
    "broker_bars": f"seq bigint, chunk_id bigint, asset_type string, symbol string, ts_text string, {OHLCV_SCHEMA}",
    "daily_quotes": (
        "seq bigint, ticker string, fetched_at timestamp_ntz, quote_date date, open double, high double, low double, "
        "close double, adj_close double, volume double"
    ),
    "vendor_files": "path string, landed_at timestamp_ntz, content binary",
    "legacy_files": "path string, content binary",
    "lake_bars": BAR_SCHEMA,
    "incoming_bars": f"batch_id bigint, row_no bigint, {BAR_SCHEMA}",
    "universe": UNIVERSE_SCHEMA,
    "load_requests": (
        "request_id bigint, requested_at timestamp_ntz, command string, source string, start_date date, "
        "end_date date, symbols array<string>, asset_type string"
    ),
    "db_products": "id bigint, name string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_files(
    spark: SparkSession,
    folder: str,
    hidden_depth: int = LEGACY_LAKE_DEPTH,
    hidden_globs: Sequence[str] = ("*",),
) -> DataFrame:
    """Recursively read the files under ``folder`` as relative ``path`` and binary ``content``.

    Path filters are applied to the file listing, so excluded files are never opened. Spark's readers skip hidden files,
    whose names begin with ``_`` or ``.``. Those within ``hidden_depth`` levels that match ``hidden_globs`` are listed
    separately and read with Arrow on the executors. Among the non-hidden files, Spark skips zero-byte ones.
    """
    root = HadoopDirectory(spark, folder)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    full_path = _percent_decode(
        F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))
    )
    visible = files.select(
        F.substr(full_path, F.lit(len(root.absolute_path()) + 2)).alias("path"),
        "content",
    )
    hidden = _read_hidden_files(spark, folder, hidden_depth, hidden_globs)
    return (
        visible
        if hidden is None
        else visible.filter(~F.col("path").rlike(_HIDDEN_FILE_PATTERN)).union(hidden)
    )


def read_lines(
    spark: SparkSession, folder: str, name_pattern: str = "*.txt"
) -> DataFrame:
    """Read the lines of the text files under ``folder``, with a ``seq`` that increases within each file.

    Large files are split across partitions.
    """
    lines = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    ).text(str(folder))
    seq = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    file_name = _percent_decode(F.col("_metadata.file_name"))
    visible = lines.select(
        seq.alias("seq"), file_name.alias("file_name"), F.col("value").alias("line")
    )
    if (
        hidden := _read_hidden_files(spark, folder, VENDOR_DEPTH, [name_pattern])
    ) is None:
        return visible
    line_array = F.split(
        F.make_valid_utf8(F.col("content").cast("string")), r"\r\n?|\n"
    )
    exploded = hidden.select(
        F.substring_index("path", "/", -1).alias("file_name"), F.posexplode(line_array)
    )
    seq = F.struct(F.lit(0), "pos").cast(visible.schema["seq"].dataType.simpleString())
    return visible.filter(~F.col("file_name").rlike(_HIDDEN_FILE_PATTERN)).union(
        exploded.select(seq, "file_name", "col")
    )


@dataclass(frozen=True)
class Landing:
    """A landing zone directory of Parquet tables.

    With ``loose_files``, archives, pages, listings, futures files and legacy lakes are raw files under ``folder``.
    With ``unpacked_trades``, the exchanges are loaded from their trade tables instead of their archives.
    """

    spark: SparkSession
    folder: str
    loose_files: bool = False
    unpacked_trades: bool = False

    def table(self, name: str) -> DataFrame:
        if self.loose_files and name == "legacy_files":
            return read_files(self.spark, self.folder)
        if self.loose_files and name == "vendor_files":
            return read_files(self.spark, self.folder, VENDOR_DEPTH, VENDOR_FILE_GLOBS)
        if self.loose_files and name == "futures_lines":
            return read_lines(self.spark, self.folder)
        return read_table(self.spark, self.folder, name)


def _read_hidden_files(
    spark: SparkSession, folder: str, max_depth: int, patterns: Sequence[str]
) -> DataFrame | None:
    """Read ``path`` and ``content`` of matching files prefixed with ``_`` or ``.``. Return ``None`` if none match."""
    root = HadoopDirectory(spark, folder)
    files = (
        file
        for depth in range(max_depth)
        for file in root.file_uris("*/" * depth + "[_.]*").items()
    )
    hidden = [
        (path, uri)
        for path, uri in files
        if any(fnmatchcase(basename(path), pattern) for pattern in patterns)
    ]
    if not hidden:
        return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            file_system, path = FileSystem.from_uri(file["uri"])
            with file_system.open_input_file(path) as input_file:
                yield pa.record_batch(
                    {"path": [file["path"]], "content": [input_file.read()]}
                )

    listing = spark.createDataFrame(pa.table(list(zip(*hidden)), ["path", "uri"]))
    return listing.mapInArrow(read_partition, "path string, content binary")


def _percent_decode(uri_part: Column) -> Column:
    """Decode a percent-encoded URI path. Unlike in form encoding, a plus sign is literal."""
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
