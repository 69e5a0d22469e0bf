"""Helpers for running vectorised Python over a text column in chunks of about one megabyte."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

MAX_CHUNK_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on small chunks of texts, with nulls replaced by empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.fill_null("")
            for row_slice in slice_by_bytes(texts):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of texts grows to tens of megabytes and is copied several times off-heap. Because evaluation is
    lazy, the setting must remain in effect after an operator returns, so applying it is left to the caller.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_CHUNK_BYTES)


def slice_by_bytes(texts: pa.Array, n_bytes: int = MAX_CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``n_bytes`` each, not counting the last text in the slice."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())[:-1]
    start_rows = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*start_rows, len(texts)])]


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``n_bytes`` of ``text``, regardless of the input batch size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        chunks = [
            combined[row_slice]
            for row_slice in slice_by_bytes(combined["text"], n_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of ``n_rows``, regardless of the input batch size. The last table may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        remaining = pa.Table.from_batches([*pending, batch])
        while len(remaining) >= n_rows:
            yield remaining[:n_rows]
            remaining = remaining[n_rows:]
        pending = remaining.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def broadcast_cached_factory(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast a factory function, such as a closure that indexes a vocabulary.

    Returns a getter for the factory's result. Each Python worker builds the value once and caches it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return as_list(texts.cast(pa.binary()))


def as_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each row of a numeric list column. Null lists become empty arrays."""
    values = lists.flatten().to_numpy()
    return [
        values[start:stop]
        for start, stop in pairwise(
            offsets(lists.value_lengths().fill_null(0)).tolist()
        )
    ]


def offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def split_bytes(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive bounds as a zero-copy binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_byte_groups(values: pa.Array, bounds: np.ndarray) -> list[bytes]:
    """Concatenate the byte strings between consecutive bounds."""
    groups = pa.LargeListArray.from_arrays(bounds, values)
    return as_list(pc.binary_join(groups, pa.scalar(b"", values.type)))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
