"""Jobs that decode landed files into tables and report the files that failed.

Each job materializes its decoded output to a new directory, so the rows and the errors come from a single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import from_epoch
from barlake.schemas import EXCHANGES
from barlake.scratch import materialize_to_parquet
from barlake.sources.archives import decode_archives
from barlake.sources.files import select_decoded_rows, failed_files
from barlake.sources.index_pages import decode_pages, members_of, problems_of

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class UnpackResult:
    """The decoded rows, and the ``path`` and ``error`` of each skipped input."""

    rows: DataFrame
    problems: DataFrame


def unpack_archives(
    files: DataFrame, output_dir: str, sources: Sequence[str] = EXCHANGES
) -> UnpackResult:
    """Unpack exchange archives into ticks with line numbers. An unreadable archive produces no ticks."""
    return _unpack(
        decode_archives(files, sources),
        output_dir,
        lambda df: _to_numbered_ticks(select_decoded_rows(df)),
        failed_files,
    )


def extract_members(files: DataFrame, output_dir: str) -> UnpackResult:
    """Extract constituents from index pages. Missing tables and incomplete rows are reported in ``problems``."""
    return _unpack(decode_pages(files), output_dir, members_of, problems_of)


def scan_archives(files: DataFrame, sources: Sequence[str] = EXCHANGES) -> DataFrame:
    """Decode archives into ticks without writing them. An unreadable archive produces one row with ``error`` set."""
    return _to_numbered_ticks(
        decode_archives(files, sources).dropna(how="all", subset=["row_no", "error"]),
        "error",
    )


def _to_numbered_ticks(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select decoded ticks with their line numbers, converting epoch time to a timestamp."""
    line_no = F.col("row_no").alias("line_no")
    ts = from_epoch("epoch_us").alias("ts")
    return decoded.select(
        "path", line_no, "vendor_symbol", ts, "price", "size", *extra_columns
    )


def _unpack(
    decoded: DataFrame,
    output_dir: str,
    extract_rows: Callable[[DataFrame], DataFrame],
    extract_errors: Callable[[DataFrame], DataFrame],
) -> UnpackResult:
    decoded = materialize_to_parquet(decoded, f"{output_dir}/decoded")
    errors = materialize_to_parquet(extract_errors(decoded), f"{output_dir}/problems")
    logger.info("files that could not be used are listed in %s/problems", output_dir)
    return UnpackResult(extract_rows(decoded), errors)
