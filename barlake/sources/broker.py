"""Normalize and deduplicate the broker's minute bars, which arrive in overlapping chunks with string timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import TIME_PATTERN, parse_timestamp_ntz
from barlake.functions.numbers import ohlcv_without_nan
from barlake.operators.bars import keep_latest

# Timestamps start with yyyyMMdd HH:mm:ss. Any suffix, usually a time zone name, is discarded.
_TIMESTAMP_PATTERN = rf"\A\d{{8}} {TIME_PATTERN}"


def normalize_broker_bars(chunks: DataFrame) -> DataFrame:
    """Parse ``ts_text`` into ``ts`` (null if invalid) and convert NaN to null. Overlapping rows are kept."""
    ts_text = F.col("ts_text")
    iso_text = F.concat_ws(
        "-", ts_text.substr(1, 4), ts_text.substr(5, 2), ts_text.substr(7, 11)
    )
    ts = F.when(ts_text.rlike(_TIMESTAMP_PATTERN), parse_timestamp_ntz(iso_text))
    return chunks.select(
        "seq",
        "chunk_id",
        "asset_type",
        "symbol",
        "ts_text",
        ts.alias("ts"),
        *ohlcv_without_nan(),
    )


def union_chunks(bars: DataFrame) -> DataFrame:
    """Deduplicate normalized bars into one series per instrument, keeping the last row received per timestamp."""
    return keep_latest(
        bars.filter(F.col("ts").isNotNull()).drop("ts_text"),
        ["asset_type", "symbol", "ts"],
        ["seq"],
    )
