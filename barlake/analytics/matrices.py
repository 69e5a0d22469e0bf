"""Dense matrix representations of return histories, for jobs based on matrix multiplication.

A matrix has one row per instrument and one column per calendar entry. The number of instruments grows with the data, so
they are always partitioned across tasks. The calendar has one entry per trading day, so it is small enough to collect
and send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of cells per matrix: 32 MB of doubles.
MAX_CELLS = 4_000_000

# Below this fraction of the sum of squares, a one-pass variance is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4

# Maps a batch of stock labels and returns to a matrix whose shape is independent of the batch size.
TermFunction = Callable[[pa.Array, np.ndarray], np.ndarray]

# Ascending row indices into two matrices. Every selected left row is compared with every selected right row.
Subtile = tuple[np.ndarray, np.ndarray]


def build_shared_calendar(histories: DataFrame) -> np.ndarray:
    """Collect the sorted timestamps at which at least two histories have a return."""
    shared_days = (
        histories.select(F.explode("times").alias("ts"))
        .groupBy("ts")
        .count()
        .filter(F.col("count") > 1)
    )
    return np.sort(shared_days.toArrow()["ts"].to_numpy())


def iter_return_matrices(
    histories: Iterable[pa.RecordBatch], calendar: np.ndarray, label: str = "symbol"
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ``(labels, matrix)`` chunks with NaN for missing returns, dropping timestamps not in the sorted calendar."""
    chunk_size = max(1, MAX_CELLS // max(1, len(calendar)))
    for batch in histories:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            times, values = (
                chunk[name].flatten().to_numpy(zero_copy_only=False)
                for name in ("times", "returns")
            )
            rows = np.repeat(np.arange(len(chunk)), chunk["times"].value_lengths())
            columns = np.searchsorted(calendar, times)
            in_calendar = np.searchsorted(calendar, times, side="right") > columns
            matrix = np.full((len(chunk), len(calendar)), np.nan)
            matrix[rows[in_calendar], columns[in_calendar]] = values[in_calendar]
            yield chunk[label], matrix


def sum_over_stocks(
    histories: DataFrame,
    calendar: np.ndarray,
    term: TermFunction,
    label: str = "symbol",
) -> np.ndarray:
    """Sum ``term`` over all stocks by computing a partial sum per partition and aggregating the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            term(labels, matrix)
            for labels, matrix in iter_return_matrices(batches, calendar, label)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "values": pa.array(list(total))}
            )

    summed_rows = (
        histories.mapInArrow(sum_partition, "row bigint, values array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("values")))).alias(
                "values"
            )
        )
        .toArrow()
        .sort_by("row")
    )
    return np.stack(summed_rows["values"].to_numpy())


def center_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centered rows with missing entries set to 0, and a mask that is 1 where an entry is present."""
    missing = np.isnan(matrix)
    present = 1.0 - missing
    values = np.where(missing, 0.0, matrix)
    means = values.sum(axis=1, keepdims=True) / np.maximum(
        present.sum(axis=1, keepdims=True), 1
    )
    return (values - means) * present, present


def compute_correlations(
    left: np.ndarray, right: np.ndarray, subtiles: Iterable[Subtile], min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each subtile's left and right row indices, pairwise Pearson correlations and overlap counts.

    Each correlation uses only the columns present in both rows. It is NaN if there are fewer than ``min_overlap`` such
    columns, or if either row is constant over them.
    """
    right_centered, right_mask = center_rows(right.astype(float, copy=False))
    for left_indices, right_indices in subtiles:
        left_rows = left[left_indices].astype(float, copy=False)
        (x, has_x), y, has_y = (
            center_rows(left_rows),
            right_centered[right_indices],
            right_mask[right_indices],
        )
        overlap = has_x @ has_y.T
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        sum_sq_x = (x * x) @ has_y.T
        sum_sq_y = has_x @ (y * y).T
        with np.errstate(divide="ignore", invalid="ignore"):
            sum_sq_dev_x, sum_sq_dev_y = (
                sum_sq_x - sum_x * sum_x / overlap,
                sum_sq_y - sum_y * sum_y / overlap,
            )
            correlations = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(
                sum_sq_dev_x * sum_sq_dev_y
            )
        has_min_overlap = overlap >= min_overlap
        correlations[~has_min_overlap] = np.nan
        unstable = (sum_sq_dev_x <= _CANCELLATION_THRESHOLD * sum_sq_x) | (
            sum_sq_dev_y <= _CANCELLATION_THRESHOLD * sum_sq_y
        )
        unstable &= has_min_overlap
        for i in np.flatnonzero(unstable.any(axis=1)):
            correlations[i, unstable[i]] = _two_pass_correlations(
                left_rows[i], right[right_indices[unstable[i]]].astype(float)
            )
        yield left_indices, right_indices, np.clip(correlations, -1, 1), overlap.astype(
            np.int64
        )


def _two_pass_correlations(left_row: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
    missing = np.isnan(left_row + right_rows)
    x = np.where(missing, np.nan, left_row)
    y = np.where(missing, np.nan, right_rows)
    both_vary = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    x, y = center_rows(x)[0], center_rows(y)[0]
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(both_vary, denominator, np.nan)
