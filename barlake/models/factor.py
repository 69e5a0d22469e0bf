"""Leading common factor (first principal component) of a market's daily returns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.analytics.matrices import (
    iter_return_matrices,
    center_rows,
    sum_over_stocks,
)
from barlake.analytics.returns import build_return_histories
from barlake.scratch import materialize
from barlake.session import create_empty_df

_TOLERANCE = 1e-10


def leading_return_factor(
    bars: DataFrame, min_returns: int = 60, block_width: int = 64
) -> DataFrame:
    """Compute the stock loadings and explained variance ratio of the first principal component.

    Let Z be the day-by-stock matrix of standardized log returns, with missing values set to 0. The loadings are its
    leading right singular vector, signed so that their sum is non-negative. They are computed from the day-by-day Gram
    matrix Z Z', which is a sum over stocks and whose size is independent of the stock count. Each pass over the stocks
    multiplies it by ``block_width`` vectors.
    """
    histories = materialize(
        build_return_histories(bars, min_returns).select("symbol", "times", "returns")
    )
    calendar = np.sort(
        histories.select(F.explode("times").alias("ts"))
        .distinct()
        .toArrow()["ts"]
        .to_numpy()
    )
    if not len(calendar):
        return create_empty_df(
            bars.sparkSession, "symbol string, loading double, variance_share double"
        )
    eigenvalue, eigenvector = _leading_eigenpair(histories, calendar, block_width)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, matrix in iter_return_matrices(batches, calendar):
            yield pa.record_batch(
                {
                    "symbol": symbols,
                    "loading": _standardize(matrix)
                    @ eigenvector
                    / math.sqrt(eigenvalue),
                }
            )

    # The squares of n standardized values sum to n - 1.
    total_sum_of_squares = histories.agg(F.sum(F.size("returns") - 1)).scalar()
    loadings = histories.mapInArrow(compute_loadings, "symbol string, loading double")
    return loadings.withColumn("variance_share", eigenvalue / total_sum_of_squares)


def _standardize(matrix: np.ndarray) -> np.ndarray:
    centered, is_observed = center_rows(matrix)
    return (
        centered
        / np.sqrt((centered * centered).sum(axis=1) / (is_observed.sum(axis=1) - 1))[
            :, None
        ]
    )


def _leading_eigenpair(
    histories: DataFrame, calendar: np.ndarray, block_width: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenvalue and eigenvector of Z Z' by block Lanczos iteration.

    No iteration limit is needed because every pass extends the basis. It usually converges in a few passes, and the
    result is exact once the basis spans all days.
    """
    n_days = len(calendar)
    basis = basis_product = np.empty((n_days, 0))
    next_block = np.random.default_rng(0).normal(size=(n_days, block_width))
    while True:
        block = np.linalg.qr(np.hstack([basis, next_block])).Q[:, basis.shape[1] :]
        next_block, day_totals = _multiply_gram_matrix(histories, calendar, block)
        basis = np.hstack([basis, block])
        basis_product = np.hstack([basis_product, next_block])
        ritz_values, coefficients = np.linalg.eigh(basis.T @ basis_product)
        eigenvalue = ritz_values[-1]
        eigenvector = basis @ coefficients[:, -1]
        residual = np.linalg.norm(
            basis_product @ coefficients[:, -1] - eigenvalue * eigenvector
        )
        if residual <= _TOLERANCE * eigenvalue or basis.shape[1] == n_days:
            return float(eigenvalue), (
                eigenvector if day_totals @ eigenvector >= 0 else -eigenvector
            )


def _multiply_gram_matrix(
    histories: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the product of Z Z' and ``basis``, and the per-day sums of Z."""

    def compute_partial_product(_: pa.Array, matrix: np.ndarray) -> np.ndarray:
        standardized = _standardize(matrix)
        return standardized.T @ np.column_stack(
            [standardized @ basis, np.ones(len(standardized))]
        )

    product = sum_over_stocks(histories, calendar, compute_partial_product)
    return product[:, :-1], product[:, -1]
