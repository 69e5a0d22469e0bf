"""Parser for text lines of the form ``time,open,high,low,close,volume``.

``from_csv`` is too permissive for files that must be accepted or rejected as a whole: it pads short lines and parses
``1d`` as a number. Each line is therefore validated against a regex before it is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DATE_PATTERN, TIME_PATTERN, parse_timestamp_ntz
from barlake.schemas import OHLCV

TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}"
DATE_OR_TIMESTAMP_PATTERN = f"{DATE_PATTERN}(?: {TIME_PATTERN})?"

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_bar_lines(lines: DataFrame, timestamp_pattern: str) -> DataFrame:
    """Parse the ``line`` column into ``ts`` and OHLCV columns of doubles. Malformed lines get a null ``ts``.

    A valid line has exactly six fields: a valid timestamp, then five numbers, any of which may be empty.
    """
    well_formed = F.col("line").rlike(
        rf"\A{timestamp_pattern}(?:,(?:{_NUMBER_PATTERN})?+){{{len(OHLCV)}}}\z"
    )
    fields = F.col("_fields")
    values = {
        name: F.nullif(fields[index], F.lit("")).try_cast("double")
        for index, name in enumerate(OHLCV, 1)
    }
    ts = F.when(well_formed, parse_timestamp_ntz(F.substring_index("line", ",", 1)))
    padded = F.concat("line", F.lit("," * len(OHLCV)))
    return (
        lines.withColumn("_fields", F.split(padded, ","))
        .withColumns({"ts": ts, **values})
        .drop("_fields")
    )
