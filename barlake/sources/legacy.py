"""Readers for legacy lakes that store one file per instrument.

Bar file paths follow ``LAKE/SOURCE/BAR_TYPE/[TYPE_]SYMBOL[_DAY]_historical_data.EXT``. There are three layouts: CSV
without the asset type (1), CSV with it (2), and Parquet (3). Each source also has a YAML universe file and a feature
file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DATE_PATTERN, parse_day
from barlake.functions.numbers import nan_to_null, ohlcv_without_nan
from barlake.operators.bars import keep_latest
from barlake.operators.selection import filter_by_values
from barlake.operators.universe import filter_registered
from barlake.schemas import BAR_TYPES, OHLCV, SERIES_KEY
from barlake.sources.bar_lines import DATE_OR_TIMESTAMP_PATTERN, parse_bar_lines
from barlake.sources.files import decode_files, select_decoded_rows, match_paths

# Symbols may contain underscores, so only these prefixes are parsed as an asset type.
NAMED_ASSET_TYPES = ("stock", "fx", "etf", "perp", "futures")

UNTAGGED_CSV, TAGGED_CSV, PARQUET = 1, 2, 3

_BAR_FILE_PATTERN = (
    rf"\A[^/]+/([^/]+)/({'|'.join(BAR_TYPES)})/"
    rf"(?:({'|'.join(NAMED_ASSET_TYPES)})_)?([^/]*?)(?:_({DATE_PATTERN}))?_historical_data\.(?:csv|parquet)\z"
)
_UNIVERSE_FILE_PATTERN = r"([^/]+)/([^/]+)_data_menu\.yaml"
_FEATURE_FILE_PATTERN = r"([^/]+)/([^/]+)/_index\.parquet"

_CSV_HEADER = ",".join(["ts", *OHLCV])
_BAR_SCHEMA = pa.schema(
    {"ts": pa.timestamp("us"), **dict.fromkeys(OHLCV, pa.float64())}
)
_UNIVERSE_FILE_SCHEMA = pa.schema(
    {"asset_type": pa.string(), "symbol": pa.string(), "menu_pos": pa.int64()}
)
_FEATURE_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "feature": pa.string(),
        "is_flag": pa.bool_(),
        "value": pa.float64(),
    }
)


def describe_files(files: DataFrame) -> DataFrame:
    """Add the source, bar type, asset type, symbol, day and layout parsed from each path; null for non-bar files."""

    def extract_group(group: int) -> Column:
        has_symbol = F.regexp_extract("path", _BAR_FILE_PATTERN, 4) != ""
        return F.when(
            has_symbol,
            F.nullif(F.regexp_extract("path", _BAR_FILE_PATTERN, group), F.lit("")),
        )

    layout = (
        F.when(F.col("symbol").isNull(), None)
        .when(F.col("path").endswith(".parquet"), PARQUET)
        .when(F.col("asset_type").isNotNull(), TAGGED_CSV)
        .otherwise(UNTAGGED_CSV)
    )
    path_columns = {
        "source": extract_group(1),
        "bar_type": extract_group(2),
        "asset_type": extract_group(3),
        "symbol": extract_group(4),
    }
    return files.withColumns(path_columns).withColumns(
        {"day": parse_day(extract_group(5)), "layout": layout}
    )


def build_inventory(files: DataFrame) -> DataFrame:
    """Return each file's size in bytes and the metadata parsed from its path."""
    return describe_files(
        files.select("path", F.length("content").cast("bigint").alias("n_bytes"))
    )


def select_bar_files(files: DataFrame, universe: DataFrame, layout: int) -> DataFrame:
    """Return the ``path``, series key and ``content`` of registered instruments' files in the given layout."""
    layout_files = describe_files(files).where(F.col("layout") == layout)
    return filter_registered(layout_files, universe).select(
        "path", *SERIES_KEY, "content"
    )


def decode_csv_bars(files: DataFrame) -> DataFrame:
    """Parse the CSV files from :func:`select_bar_files`, setting ``error`` for malformed lines and headers."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = files.select(
        "path",
        *SERIES_KEY,
        F.posexplode(F.split(text, r"\r?\n")).alias("row_no", "line"),
    )
    is_header = F.col("row_no") == 0
    line = F.col("line")
    parsed = parse_bar_lines(
        lines.where(
            F.when(is_header, line != _CSV_HEADER).otherwise(line.rlike(r"\S"))
        ),
        DATE_OR_TIMESTAMP_PATTERN,
    )
    error = F.when(is_header, f"the header is not {_CSV_HEADER}").when(
        F.col("ts").isNull(),
        F.format_string("line %d is not a bar", F.col("row_no") + 1),
    )
    return parsed.select(
        "path", *SERIES_KEY, error.alias("error"), "row_no", "ts", *OHLCV
    )


def decode_parquet_bars(files: DataFrame) -> DataFrame:
    """Decode the Parquet files from :func:`select_bar_files`, setting ``error`` for invalid files."""
    decoded = decode_files(files, _decode_parquet_bars, _BAR_SCHEMA)
    return decoded.select(
        "path", *SERIES_KEY, "error", "row_no", "ts", *ohlcv_without_nan()
    )


def decode_universe_files(files: DataFrame) -> DataFrame:
    """Parse the YAML universe files, including each entry's zero-based position in its list and in the file."""
    yaml_files = match_paths(
        files.select("path", "content"), _UNIVERSE_FILE_PATTERN, lake=1, source=2
    )
    return decode_files(
        yaml_files, _decode_universe_file, _UNIVERSE_FILE_SCHEMA
    ).withColumn("flat_pos", F.col("row_no") - 1)


def decode_features(files: DataFrame) -> DataFrame:
    """Decode all feature files into long format, since their schemas differ. ``is_flag`` marks boolean features.

    Each feature also gets a placeholder row with a null ticker, so it is listed even if its file has no rows.
    """
    feature_files = match_paths(
        files.select("path", "content"), _FEATURE_FILE_PATTERN, lake=1, source=2
    )
    return decode_files(feature_files, _decode_features, _FEATURE_SCHEMA).withColumn(
        "value", nan_to_null("value")
    )


def read_feature_files(files: DataFrame) -> DataFrame:
    """Return all feature values in long format, keeping the last row for each ticker in a file."""
    keys = ["lake", "source", "ticker", "feature"]
    features = (
        decode_features(files).dropna(subset="ticker").select(*keys, "value", "row_no")
    )
    return keep_latest(features, keys, ["row_no"]).drop("row_no")


def list_features(files: DataFrame, lake: str, source: str) -> list[str]:
    """Return a source's feature names in a legacy lake, or an empty list if it has no feature file."""
    features = select_decoded_rows(
        decode_features(filter_by_values(files, path=f"{lake}/{source}/_index.parquet"))
    )
    return sorted(
        row.feature for row in features.select("feature").distinct().collect()
    )


def _decode_parquet_bars(content: bytes) -> Iterator[pa.RecordBatch]:
    """Decode a bar file with Arrow, because Spark rejects the nanosecond timestamps that pandas writes."""
    file = pq.ParquetFile(pa.BufferReader(content))
    if missing_columns := [
        name for name in _BAR_SCHEMA.names if name not in file.schema_arrow.names
    ]:
        raise ValueError(f"the file lacks {', '.join(missing_columns)}")
    for batch in file.iter_batches(columns=_BAR_SCHEMA.names, use_threads=False):
        values = [batch[name].cast(pa.float64(), safe=False) for name in OHLCV]
        yield pa.record_batch(
            [_to_naive_timestamp_us(batch["ts"]), *values], _BAR_SCHEMA
        )


def _to_naive_timestamp_us(ts: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(ts.type):
        ts = pc.floor_temporal(pc.local_timestamp(ts), unit="microsecond")
    return ts.cast(pa.timestamp("us"))


def _decode_universe_file(content: bytes) -> list[pa.RecordBatch]:
    """Parse a universe file. ``BaseLoader`` keeps scalars as strings, preserving tickers like ``ON`` and ``0700``."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading the menus of old lakes needs PyYAML on the executors"
        ) from error
    try:
        universe = yaml.load(content, yaml.BaseLoader)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
    if not isinstance(universe, dict) or not all(
        isinstance(symbols, list) and all(isinstance(symbol, str) for symbol in symbols)
        for symbols in universe.values()
    ):
        raise ValueError("not a map from asset type to a list of symbols")
    entries = [
        {"asset_type": asset_type, "symbol": symbol, "menu_pos": position}
        for asset_type, symbols in universe.items()
        for position, symbol in enumerate(symbols)
    ]
    return [pa.RecordBatch.from_pylist(entries, _UNIVERSE_FILE_SCHEMA)]


def _decode_features(content: bytes) -> Iterator[pa.RecordBatch]:
    file = pq.ParquetFile(pa.BufferReader(content))
    if "ticker" not in file.schema_arrow.names:
        raise ValueError("the file lacks ticker")
    type_checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_decimal,
        pa.types.is_boolean,
    )
    fields = [
        field
        for field in file.schema_arrow
        if any(check(field.type) for check in type_checks)
    ]
    features = {
        field.name: pa.types.is_boolean(field.type)
        for field in fields
        if field.name != "ticker"
    }
    placeholder_rows = [
        {"feature": name, "is_flag": is_flag} for name, is_flag in features.items()
    ]
    yield pa.RecordBatch.from_pylist(placeholder_rows, _FEATURE_SCHEMA)
    for batch in file.iter_batches(use_threads=False):
        tickers = batch["ticker"].cast(pa.string())
        for name, is_flag in features.items():
            metadata = [pa.repeat(name, len(batch)), pa.repeat(is_flag, len(batch))]
            yield pa.record_batch(
                [tickers, *metadata, batch[name].cast(pa.float64(), safe=False)],
                _FEATURE_SCHEMA,
            )
