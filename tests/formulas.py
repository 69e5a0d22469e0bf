"""Sequential textbook implementations of formulas that the library computes differently."""

import numpy as np
import pandas as pd


def compute_ema_and_rsi(closes):
    """Yield the 12-period EMA, 26-period EMA and 14-period RSI at each close."""
    fast_ema = slow_ema = avg_gain = avg_loss = prev_close = None
    for close in closes:
        if prev_close is None:
            fast_ema = slow_ema = close
        else:
            fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
            slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
            gain = max(close - prev_close, 0.0)
            loss = max(prev_close - close, 0.0)
            avg_gain, avg_loss = (
                (gain, loss)
                if avg_gain is None
                else (
                    avg_gain + (gain - avg_gain) / 14,
                    avg_loss + (loss - avg_loss) / 14,
                )
            )
        prev_close = close
        yield fast_ema, slow_ema, (
            100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
        )


def compute_garch_likelihoods(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and one-step volatility forecast for scalar or array parameters."""
    squared_residuals = (returns - returns.mean()) ** 2
    variance, total = squared_residuals.mean(), 0.0
    for squared_residual in squared_residuals:
        total = total + np.log(variance) + squared_residual / variance
        variance = (
            (1 - alpha - beta) * squared_residuals.mean()
            + alpha * squared_residual
            + beta * variance
        )
    return -total / 2, np.sqrt(variance)


def compute_first_component_loadings(returns: pd.DataFrame) -> list[tuple]:
    """Return each symbol's loading on the first principal component, with the explained variance ratio.

    Uses a full SVD of the day-by-symbol matrix of standardized returns.
    """
    valid_returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    matrix = (
        ((valid_returns - valid_returns.mean()) / valid_returns.std())
        .fillna(0)
        .to_numpy()
    )
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    loadings = components[0] * np.sign(components[0].sum())
    return [
        (symbol, loading, singular_values[0] ** 2 / (matrix**2).sum())
        for symbol, loading in zip(valid_returns, loadings)
    ]
