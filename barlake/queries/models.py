"""Queries that fit models to stored bars and trades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.models import (
    factor,
    portfolio,
    regimes,
    risk_groups,
    trade_side,
    volatility,
)
from barlake.queries.common import (
    read_stock_bars,
    read_stored_bars,
    read_zip_exchange_ticks,
)
from barlake.scratch import materialize


def leading_return_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's loading on the leading common factor of daily stock returns."""
    return factor.leading_return_factor(read_stock_bars(spark, folder))


def cluster_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster instruments into four groups by mean return and volatility."""
    return risk_groups.cluster_instruments(read_stored_bars(spark, folder))


def forecast_daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily price ranges from 2024 onward using a model trained on all data before 2024."""
    return volatility.forecast_daily_range(
        read_stored_bars(spark, folder), test_from="2024-01-01"
    )


def fit_volatility_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each instrument's daily returns and forecast next-day volatility."""
    return volatility.fit_garch_models(read_stored_bars(spark, folder))


def classify_trade_side(
    spark: SparkSession, folder: str, test_from: date = date(2024, 3, 11)
) -> DataFrame:
    """Train a taker-side classifier on files before `test_from` and predict which later trades are seller-initiated."""
    trades = materialize(
        trade_side.extract_trade_features(read_zip_exchange_ticks(spark, folder))
    )
    is_test = F.col("day") >= test_from
    scored = trade_side.predict_sides(
        trades.filter(is_test), trade_side.fit_side_model(trades.filter(~is_test))
    )
    actual = F.col("side") == "sell"
    predicted = F.col("probability") >= 0.5
    return scored.select(
        "seq", actual.alias("actual"), "probability", predicted.alias("predicted")
    )


def detect_market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each day as calm or stressed based on the returns and volumes of all instruments."""
    return regimes.detect_market_regimes(read_stored_bars(spark, folder))


def minimum_variance_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock weights for the fully invested, long-only portfolio that minimizes daily variance."""
    return portfolio.minimum_variance_portfolio(read_stock_bars(spark, folder))
