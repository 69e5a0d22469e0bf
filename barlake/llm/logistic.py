"""Logistic regression solvers for training this package's classifiers on a size-limited sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_NEWTON_ITERATIONS = 100
TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_dense(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit with Newton's method and return the feature weights followed by the intercept. Targets may be soft labels.

    The L2 penalty also applies to the intercept, so the fit is finite even for a single-class or empty sample.
    """
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * (probs - targets)) + ridge * weights
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(f"the fit did not settle in {MAX_NEWTON_ITERATIONS} steps")


def fit_nonnegative(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    priors: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit on a non-negative sparse matrix and return non-negative weights followed by an unconstrained intercept.

    All coefficients are regularized towards ``priors``. Takes projected Newton steps until the loss converges.
    Well-fitted rows contribute no curvature, so they do not slow updates to their features, however numerous or dense.
    """
    n_rows = len(targets)
    intercept_index = len(priors) - 1
    rows = np.concatenate([rows, np.arange(n_rows)])
    columns = np.concatenate([columns, np.full(n_rows, intercept_index)])
    values = np.concatenate([values, np.ones(n_rows)])

    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * vector[columns], n_rows)

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], len(priors))

    def loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return np.sum(np.logaddexp(0, logits) - targets * logits) + ridge / 2 * np.sum(
            (weights - priors) ** 2
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        """Compute a diagonal step for weights that would hit the zero bound, and solve jointly for the rest."""
        probs = sigmoid(matvec(weights))
        variances = probs * (1 - probs)
        gradient = rmatvec(probs - targets) + ridge * (weights - priors)
        diagonal = (
            np.bincount(columns, values**2 * variances[rows], len(priors)) + ridge
        )
        is_free = weights - gradient / diagonal > lower_bounds

        def hessian_matvec(direction: np.ndarray) -> np.ndarray:
            return is_free * (
                rmatvec(variances * matvec(direction)) + ridge * direction
            )

        return np.where(
            is_free,
            _solve_conjugate_gradient(hessian_matvec, is_free * gradient, diagonal),
            gradient / diagonal,
        )

    lower_bounds = np.append(np.zeros(intercept_index), -np.inf)
    weights = np.maximum(priors, lower_bounds)
    prev_loss, current_loss = np.inf, loss(weights)
    while prev_loss - current_loss > TOLERANCE:
        prev_loss = current_loss
        step = newton_step(weights)
        while (
            current_loss := loss(candidate := np.maximum(weights - step, lower_bounds))
        ) > prev_loss:
            step /= 2
        weights = candidate
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by Jacobi-preconditioned conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = np.sum(residual * direction)
    while error > initial_error / 100:
        product = matvec(direction)
        step_size = error / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = np.sum(residual**2 / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
