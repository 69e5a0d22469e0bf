"""Fully invested, long-only minimum-variance portfolio.

Let X be the stock-by-day matrix of centered, scaled returns. The covariance matrix is ``trust`` times X X' plus a
diagonal. It is quadratic in the number of stocks and is never materialized. Given the portfolio's daily returns, each
stock's optimal weight depends only on its own row, so the solver optimizes over those returns instead, with at most
one unknown per day. The objective is convex and piecewise quadratic, and each Newton step takes one pass over the
stocks.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.analytics.matrices import (
    iter_return_matrices,
    build_shared_calendar,
    sum_over_stocks,
)
from barlake.analytics.returns import build_return_histories
from barlake.errors import ConvergenceWarning
from barlake.scratch import materialize
from barlake.session import create_empty_df

# At convergence, a stock's marginal risk may fall below the portfolio variance by at most this fraction.
TOLERANCE = 1e-7

_SCHEMA = "symbol string, n_returns bigint, volatility double, weight double, marginal_risk double, portfolio_variance double"


def minimum_variance_portfolio(
    bars: DataFrame, min_returns: int = 60, trust: float = 0.9, max_passes: int = 100
) -> DataFrame:
    """Compute the optimal ``weight`` of each stock with at least ``min_returns`` daily log returns, not all equal.

    Pairwise covariances use the days common to both stocks and are shrunk by the multiplier ``trust``, which must be
    strictly between 0 and 1. ``marginal_risk`` is a stock's covariance with the portfolio. It equals
    ``portfolio_variance`` for held stocks and is higher for the rest, which proves optimality (the KKT conditions).
    """
    if not 0 < trust < 1:
        raise ValueError("trust must lie between 0 and 1")
    stocks = materialize(_scale_returns(build_return_histories(bars, min_returns)))
    if (max_volatility := stocks.agg(F.max("stock.volatility")).first()[0]) is None:
        return create_empty_df(bars.sparkSession, _SCHEMA)
    calendar = build_shared_calendar(stocks)

    best = _IterationResult.at(np.zeros(len(calendar)), stocks, calendar, trust)
    step_size = 1.0
    for _ in range(max_passes):
        if max_volatility * np.linalg.norm(best.mismatch) <= TOLERANCE:
            break
        trial = _IterationResult.at(
            best.guess - step_size * np.linalg.solve(best.curvature, best.mismatch),
            stocks,
            calendar,
            trust,
        )
        best, step_size = (
            (trial, 1.0)
            if trial.loss <= best.loss * (1 + 1e-12)
            else (best, step_size / 2)
        )
    else:
        warnings.warn(
            f"the portfolio did not settle in {max_passes} passes",
            ConvergenceWarning,
            stacklevel=2,
        )
    guess = best.guess
    returns = best.returns
    total_weight = best.total_weight
    variance = best.variance

    def compute_allocations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stock_stats, matrix in iter_return_matrices(batches, calendar, "stock"):
            shared_returns, residual_variance, weights = _compute_weights(
                stock_stats, matrix, guess, trust
            )
            marginal_risks = (
                trust * shared_returns @ returns + residual_variance * weights
            )
            metrics = [
                weights / total_weight,
                marginal_risks / total_weight,
                np.full(len(weights), variance / total_weight**2),
            ]
            column_names = [
                *stock_stats.type.names,
                "weight",
                "marginal_risk",
                "portfolio_variance",
            ]
            yield pa.record_batch([*stock_stats.flatten(), *metrics], column_names)

    return stocks.mapInArrow(compute_allocations, _SCHEMA)


@dataclass(frozen=True)
class _IterationResult:
    """Solver state at ``guess``, an estimate of the daily portfolio returns. Weights are not yet scaled to sum to 1."""

    guess: np.ndarray
    returns: np.ndarray
    curvature: np.ndarray
    loss: float
    total_weight: float
    variance: float

    @classmethod
    def at(
        cls, guess: np.ndarray, stocks: DataFrame, calendar: np.ndarray, trust: float
    ) -> _IterationResult:
        def compute_partial_gram(
            stock_stats: pa.StructArray, matrix: np.ndarray
        ) -> np.ndarray:
            shared_returns, residual_variance, weights = _compute_weights(
                stock_stats, matrix, guess, trust
            )
            augmented = np.column_stack(
                [shared_returns, residual_variance * weights, np.ones(len(weights))]
            )
            active_rows = (augmented / np.sqrt(residual_variance)[:, None])[weights > 0]
            return active_rows.T @ active_rows

        gram = sum_over_stocks(stocks, calendar, compute_partial_gram, "stock")
        returns, (residual_term, total_weight) = gram[:-2, -2], gram[-2, -2:]
        hessian = np.eye(len(guess)) + trust * gram[:-2, :-2]
        loss, variance = (
            trust * daily_returns @ daily_returns + residual_term
            for daily_returns in (guess, returns)
        )
        return cls(guess, returns, hessian, loss, total_weight, variance)

    @property
    def mismatch(self) -> np.ndarray:
        return self.guess - self.returns


def _compute_weights(
    stock_stats: pa.StructArray, matrix: np.ndarray, guess: np.ndarray, trust: float
) -> tuple[np.ndarray, ...]:
    """Return each stock's shared-day returns, residual variance, and weight for unit marginal risk (clipped at 0)."""
    shared_returns = np.nan_to_num(matrix)
    residual_variance = stock_stats.field("volatility").to_numpy() ** 2 - trust * (
        shared_returns * shared_returns
    ).sum(axis=1)
    return (
        shared_returns,
        residual_variance,
        np.maximum(1 - trust * shared_returns @ guess, 0) / residual_variance,
    )


def _scale_returns(histories: DataFrame) -> DataFrame:
    """Center and scale each stock's returns so that their sum of squares equals the sample variance."""

    def sum_array(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    n_returns = F.size("returns").cast("bigint")
    scaled_returns = F.transform(
        "returns", lambda value: (value - F.col("mean")) / F.sqrt(n_returns - 1)
    )
    # Exploding a single-element array stops the optimizer from recomputing the mean for every return.
    scaled_histories = histories.withColumn(
        "mean", F.explode(F.array(sum_array("returns") / n_returns))
    ).withColumn("returns", scaled_returns)
    volatility = F.sqrt(
        sum_array(F.transform("returns", lambda value: value * value))
    ).alias("volatility")
    return scaled_histories.select(
        F.struct("symbol", n_returns.alias("n_returns"), volatility).alias("stock"),
        "times",
        "returns",
    )
