"""Detection of calm and stressed market regimes.

Spark aggregates all instruments into one row per day, and a two-state hidden Markov model (HMM) labels each day.
Unlike a threshold, the HMM learns that states persist, so a single outlier day does not trigger a regime change.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.analytics.returns import daily_history_window
from barlake.errors import ConvergenceWarning
from barlake.functions.clock import day_of, start_of_day
from barlake.functions.numbers import is_positive
from barlake.operators.bars import keep_latest
from barlake.schemas import BAR_TYPES, INSTRUMENT_COLUMNS
from barlake.scratch import materialize

_TOLERANCE = 1e-4
_MIN_VARIANCE = 1e-3


def compute_market_conditions(bars: DataFrame) -> DataFrame:
    """Compute daily market features relative to each instrument's own baseline, so that no asset class dominates.

    ``turbulence`` is the mean of m / (m + u), where m is an instrument's absolute log return and u is the historical
    mean of m. Each instrument contributes at most 1, so an unadjusted split cannot flag a day as stressed.
    ``volume_surprise`` is the average difference between log volume and its historical mean.
    """
    full_history_window = daily_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_return = F.col("move")
    log_volume = F.col("log_volume")
    return (
        _aggregate_instrument_days(bars)
        .withColumn("log_volume", F.ln("volume"))
        .withColumn(
            "move", F.ln(F.col("close") / F.lag("close").over(daily_history_window()))
        )
        .withColumn(
            "relative_move",
            F.try_divide(
                F.abs(log_return),
                F.abs(log_return) + F.avg(F.abs(log_return)).over(full_history_window),
            ),
        )
        .withColumn(
            "surprise", log_volume - F.avg(log_volume).over(full_history_window)
        )
        .filter(log_return.isNotNull())
        .groupBy(day_of("ts").alias("day"))
        .agg(
            F.count("*").alias("n_instruments"),
            F.avg(log_return).alias("mean_return"),
            F.zeroifnull(F.avg("relative_move")).alias("turbulence"),
            F.zeroifnull(F.avg("surprise")).alias("volume_surprise"),
        )
    )


def detect_market_regimes(bars: DataFrame, max_steps: int = 500) -> DataFrame:
    """Return each day's market conditions, ``stress_probability`` and ``state`` (``calm`` or ``stressed``).

    The labels are fitted on the full history, so they have look-ahead bias and are not a trading signal. Emits a
    ``ConvergenceWarning`` if the model has not converged after ``max_steps`` iterations.
    """
    conditions = materialize(compute_market_conditions(bars))
    features = (
        conditions.select("day", "turbulence", "volume_surprise")
        .toArrow()
        .sort_by("day")
    )
    stress_probabilities = _fit_stress_probabilities(
        np.column_stack([features["turbulence"], features["volume_surprise"]]),
        max_steps,
    )
    predictions = bars.sparkSession.createDataFrame(
        pa.table({"day": features["day"], "stress_probability": stress_probabilities})
    )
    state = F.when(F.col("stress_probability") > 0.5, "stressed").otherwise("calm")
    return conditions.join(predictions, "day").withColumn("state", state)


def _aggregate_instrument_days(bars: DataFrame) -> DataFrame:
    """Compute each instrument's daily close and volume from the coarsest available bars (day, hour or minute)."""
    interval_rank = F.array_position(F.lit(list(BAR_TYPES)), F.col("bar_type")).alias(
        "coarseness"
    )
    daily_bars = bars.filter(is_positive("close")).groupBy(
        *INSTRUMENT_COLUMNS, interval_rank, start_of_day("ts").alias("midnight")
    )
    volume = F.sum(F.when(is_positive("volume"), F.col("volume")))
    daily_bars = daily_bars.agg(
        F.max_by("close", "ts").alias("close"), volume.alias("volume")
    ).withColumnRenamed("midnight", "ts")
    return keep_latest(
        daily_bars.repartition(*INSTRUMENT_COLUMNS),
        [*INSTRUMENT_COLUMNS, "ts"],
        ["coarseness"],
    )


def _fit_stress_probabilities(observations: np.ndarray, max_steps: int) -> np.ndarray:
    """Fit the HMM by expectation-maximization. The stressed state has the higher mean in the first feature."""
    if len(observations) < 2 or not np.ptp(observations[:, 0]):
        return np.zeros(len(observations))
    x = (observations - observations.mean(axis=0)) / np.maximum(
        observations.std(axis=0), 1e-12
    )
    initial_stress = np.where(x[:, 0] > np.quantile(x[:, 0], 0.75), 0.99, 0.01)
    posteriors = np.column_stack([1 - initial_stress, initial_stress])
    transitions = np.array([[0.95, 0.05], [0.1, 0.9]])
    for _ in range(max_steps):
        state_counts = posteriors.sum(axis=0)[:, None] + 1e-12
        means = posteriors.T @ x / state_counts
        variances = np.maximum(
            posteriors.T @ x**2 / state_counts - means**2, _MIN_VARIANCE
        )
        log_emissions = -0.5 * (
            (x[:, None] - means) ** 2 / variances + np.log(variances)
        ).sum(axis=2)
        previous_posteriors = posteriors
        posteriors, transitions = _forward_backward(
            np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True)),
            transitions,
        )
        if np.abs(posteriors - previous_posteriors).max() < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"the regimes have not settled after {max_steps} steps",
            ConvergenceWarning,
            stacklevel=3,
        )
    return posteriors[:, means[:, 0].argmax()]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm and return daily state posteriors and the re-estimated transition matrix."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    forward = normalize(emissions)
    backward = np.ones_like(emissions)
    for day in range(1, len(emissions)):
        forward[day] = normalize(forward[day - 1] @ transitions * emissions[day])
    for day in range(len(emissions) - 2, -1, -1):
        backward[day] = normalize(
            transitions @ (emissions[day + 1] * backward[day + 1])
        )
    transition_weights = (
        forward[:-1, :, None] * transitions * (emissions * backward)[1:, None, :]
    )
    transition_counts = (
        transition_weights / transition_weights.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
    return normalize(forward * backward), normalize(transition_counts + 0.5)
