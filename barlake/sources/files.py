"""Decode a DataFrame of binary files in formats that Spark cannot read natively."""

from __future__ import annotations

import csv
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

# Decodes a file's content into record batches, and raises one of DECODE_ERRORS on failure.
Decoder = Callable[[bytes], Iterable[pa.RecordBatch]]

# Errors raised by corrupt files. Anything else, such as running out of memory, fails the task so that Spark retries it.
DECODE_ERRORS = (
    ValueError,
    OSError,
    EOFError,
    NotImplementedError,
    csv.Error,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)

_ROWS_PER_BATCH = 65_536
_MAX_HELD_BYTES = 256 * 1024 * 1024


class _Block(NamedTuple):
    file_index: int
    error: str | None
    rows_before: int
    rows: pa.RecordBatch


def match_paths(files: DataFrame, pattern: str, **groups: int) -> DataFrame:
    """Filter to files whose path fully matches ``pattern``, and extract the given capture groups as named columns."""
    anchored = rf"\A{pattern}\z"
    group_columns = {
        name: F.regexp_extract("path", anchored, group)
        for name, group in groups.items()
    }
    return files.where(F.col("path").rlike(anchored)).withColumns(group_columns)


def decode_files(
    files: DataFrame,
    decoder: Decoder,
    row_schema: pa.Schema,
    max_held_bytes: int = _MAX_HELD_BYTES,
) -> DataFrame:
    """Decode each file's ``content`` without a shuffle, emitting either all of its rows or none.

    The result has the other columns of ``files``, then ``error``, a 1-based ``row_no`` and the decoded columns. A file
    without rows produces one row with a null ``row_no``; if it is corrupt, ``error`` gives the reason. Rows are
    buffered until their file is fully decoded. A file that decodes to more than ``max_held_bytes`` is validated first
    and then streamed in a second pass, which keeps task memory bounded.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    block_schema = (
        StructType([files.schema[name] for name in metadata_columns])
        .add("error", StringType())
        .add("rows_before", LongType())
        .add(
            "rows", ArrayType(from_arrow_schema(row_schema, prefer_timestamp_ntz=True))
        )
    )
    empty_batch = pa.RecordBatch.from_pylist([], row_schema)

    def decode_file(file_index: int, content: bytes) -> Iterator[_Block]:
        try:
            batches = _decode_and_validate(decoder, content, max_held_bytes)
        except DECODE_ERRORS as error:
            yield _Block(file_index, f"{type(error).__name__}: {error}", 0, empty_batch)
            return
        n_rows = 0
        for batch in filter(len, batches):
            yield _Block(file_index, None, n_rows, batch)
            n_rows += len(batch)
        if not n_rows:
            yield _Block(file_index, None, 0, empty_batch)

    def decode_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_batch in file_batches:
            contents = enumerate(file_batch["content"])
            blocks = (
                block
                for index, content in contents
                for block in decode_file(index, content.as_py())
            )
            for group in _group_blocks(blocks):
                yield _to_record_batch(file_batch.select(metadata_columns), group)

    return (
        files.mapInArrow(decode_partition, block_schema)
        .select(
            *metadata_columns,
            "error",
            "rows_before",
            F.posexplode_outer("rows").alias("index", "row"),
        )
        .select(
            *metadata_columns,
            "error",
            (F.col("rows_before") + F.col("index") + 1).alias("row_no"),
            "row.*",
        )
    )


def select_decoded_rows(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded rows, dropping the placeholders for empty and corrupt files."""
    return decoded.where(F.col("row_no").isNotNull()).drop("error")


def failed_files(decoded: DataFrame) -> DataFrame:
    """Return the ``path`` and ``error`` of each file that failed to decode."""
    return (
        decoded.where(F.col("error").isNotNull())
        .groupBy("path")
        .agg(F.min("error").alias("error"))
    )


def _decode_and_validate(
    decoder: Decoder, content: bytes, max_held_bytes: int
) -> Iterable[pa.RecordBatch]:
    buffered_batches, n_bytes = [], 0
    for batch in decoder(content):
        n_bytes += batch.nbytes
        if n_bytes <= max_held_bytes:
            buffered_batches.append(batch)
    return buffered_batches if n_bytes <= max_held_bytes else decoder(content)


def _group_blocks(blocks: Iterable[_Block]) -> Iterator[list[_Block]]:
    """Group blocks from small files to amortize the per-batch overhead."""
    group, n_rows = [], 0
    for block in blocks:
        group.append(block)
        n_rows += len(block.rows)
        if n_rows >= _ROWS_PER_BATCH:
            yield group
            group, n_rows = [], 0
    if group:
        yield group


def _to_record_batch(
    file_metadata: pa.RecordBatch, blocks: list[_Block]
) -> pa.RecordBatch:
    """Build a batch with one row per block, nesting the decoded rows to avoid serializing the file path for each."""
    file_indexes, errors, rows_before, rows = zip(*blocks)
    offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    return (
        file_metadata.take(list(file_indexes))
        .append_column("error", pa.array(errors, pa.string()))
        .append_column("rows_before", pa.array(rows_before, pa.int64()))
        .append_column(
            "rows",
            pa.ListArray.from_arrays(
                offsets, pa.concat_batches(rows).to_struct_array()
            ),
        )
    )
