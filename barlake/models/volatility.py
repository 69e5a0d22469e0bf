"""Volatility forecasting: a pooled regression on daily ranges and a per-instrument GARCH(1,1) model."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.analytics.returns import daily_history_window, build_return_histories
from barlake.functions.clock import DateTimeLike, timestamp_ntz_literal
from barlake.functions.numbers import is_positive
from barlake.operators.bars import filter_bar_type
from barlake.schemas import DAY_BAR, INSTRUMENT_COLUMNS

# Daily, weekly and monthly lookback windows in bars, as in Corsi's heterogeneous autoregressive (HAR) model (2009).
RANGE_WINDOWS = (1, 5, 22)

# Tolerance for treating features as constant or collinear, in which case the fit has no unique solution.
_SINGULARITY_LIMIT = 1e-11

# The GARCH grid search uses a step size of 1 / _GRID_STEPS.
_GRID_STEPS = 100
_GARCH_COLUMNS = ["alpha", "beta", "log_likelihood", "next_volatility"]


def forecast_daily_range(bars: DataFrame, test_from: DateTimeLike) -> DataFrame:
    """Forecast the daily log range, ``ln(high / low)``, from the mean ranges of the past day, week and month.

    Fits a single linear model across all instruments on the days before ``test_from``. Returns the ``actual`` and
    ``predicted`` range for each day in the test period. ``predicted`` is null if the fit has no unique solution.
    """
    features = {
        f"past_{lookback}": F.avg("actual").over(
            daily_history_window().rowsBetween(-lookback, -1)
        )
        for lookback in RANGE_WINDOWS
    }
    samples = (
        filter_bar_type(bars, DAY_BAR)
        .where(
            is_positive("low") & is_positive("high") & (F.col("low") <= F.col("high"))
        )
        .select(
            *INSTRUMENT_COLUMNS,
            "ts",
            F.ln(F.col("high") / F.col("low")).alias("actual"),
        )
        .withColumns({**features, "place": F.row_number().over(daily_history_window())})
        .where(F.col("place") > max(RANGE_WINDOWS))
    )
    is_test = F.col("ts") >= timestamp_ntz_literal(test_from)
    predicted = fit_least_squares(samples.where(~is_test), list(features), "actual")
    return samples.where(is_test).select(
        *INSTRUMENT_COLUMNS, "ts", "actual", predicted.alias("predicted")
    )


def fit_least_squares(
    train_df: DataFrame, feature_columns: list[str], target: str
) -> Column:
    """Fit an OLS model with intercept from single-pass means and covariances, and return the prediction column."""
    columns = [*feature_columns, target]
    n_samples, means, covariances = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *[
                F.array(*[F.covar_pop(feature, column) for column in columns])
                for feature in feature_columns
            ]
        ),
    ).first()
    null_prediction = F.lit(None).cast("double")
    if n_samples <= len(feature_columns):
        return null_prediction
    means = np.array(means)
    covariances = np.array(covariances)
    feature_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if (stddevs <= _SINGULARITY_LIMIT * np.abs(means[:-1])).any():
        return null_prediction
    if (
        np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_LIMIT
    ):
        return null_prediction
    coefficients = np.linalg.solve(feature_cov, target_cov)
    intercept = float(means[-1] - coefficients @ means[:-1])
    return sum(
        (
            F.col(name) * coef
            for name, coef in zip(feature_columns, coefficients.tolist())
        ),
        F.lit(intercept),
    )


def fit_garch_models(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit a GARCH(1,1) to each instrument's daily log returns, and forecast the next day's volatility.

    Given demeaned returns e and their mean square s, the variance v is initialized to s and updated as
    ``(1 - alpha - beta) s + alpha e**2 + beta v``. The likelihood can have multiple local maxima, so the fit is a
    grid search over ``alpha`` and ``beta`` in steps of 0.01, subject to ``alpha + beta < 1``.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in _GARCH_COLUMNS))
    def fit(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_fit_garch, histories), columns=_GARCH_COLUMNS)

    fitted = build_return_histories(bars, min_returns).withColumn("fit", fit("returns"))
    return fitted.select(
        *INSTRUMENT_COLUMNS,
        F.size("returns").cast("bigint").alias("n_returns"),
        "fit.*",
    )


def _fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit one series. In ``v / s = 1 + alpha * h``, h is independent of alpha, so the recursion runs once per beta."""
    squared_residuals = (returns - returns.mean()) ** 2
    sample_variance = squared_residuals.mean()
    shocks = squared_residuals / sample_variance
    grid = np.arange(_GRID_STEPS) / _GRID_STEPS
    excess_variance = np.zeros((len(shocks) + 1, _GRID_STEPS))
    for day, shock in enumerate(shocks.tolist()):
        excess_variance[day + 1] = grid * excess_variance[day] + (shock - 1)

    # Single precision is enough for the grid search; the best likelihood is then recomputed in double precision.
    shocks_f32 = shocks.astype(np.float32)
    grid_f32 = grid.astype(np.float32)
    costs = np.full((_GRID_STEPS, _GRID_STEPS), np.inf)
    for beta_index, excess_path in enumerate(
        np.ascontiguousarray(excess_variance[:-1].T, np.float32)
    ):
        variances = 1 + grid_f32[: _GRID_STEPS - beta_index, None] * excess_path
        costs[: _GRID_STEPS - beta_index, beta_index] = (
            np.log(variances).sum(axis=1) + (1 / variances) @ shocks_f32
        )
    alpha_index, beta_index = np.unravel_index(costs.argmin(), costs.shape)

    variances = sample_variance * (
        1 + grid[alpha_index] * excess_variance[:, beta_index]
    )
    log_likelihood = (
        -0.5 * (np.log(variances[:-1]) + squared_residuals / variances[:-1]).sum()
    )
    return grid[alpha_index], grid[beta_index], log_likelihood, math.sqrt(variances[-1])
