"""Research queries for returns, indicators, rankings and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics import (
    activity,
    backtest,
    brackets,
    correlation,
    cross_section,
    indicators,
    restatement,
    returns,
)
from barlake.analytics.index_tracking import track_indexes
from barlake.operators.membership import build_membership_periods
from barlake.queries.common import (
    read_stock_bars,
    read_stored_bars,
    read_zip_exchange_ticks,
)
from barlake.queries.sql_parts import (
    CLEAN_BARS,
    DAILY_RATIOS,
    INSTRUMENT_KEY,
    VALID_BARS,
    VALID_DAY_BARS,
    OHLCV_COLUMNS,
)
from barlake.schemas import DAILY_VENDOR
from barlake.scratch import materialize, scratch_folder, materialize_to_parquet
from barlake.sources.index_pages import read_members
from barlake.sources.landing import read_table

_STOCK_RETURNS = f"""(
    SELECT symbol, ts, ln(ratio) AS r FROM {DAILY_RATIOS} WHERE source = 'daily_vendor' AND asset_type = 'stock'
)"""


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple and log returns for every daily series."""
    return returns.compute_daily_returns(read_stored_bars(spark, folder))


DAILY_RETURNS_SQL = f"""
SELECT {INSTRUMENT_KEY}, ts, previous_ts, ratio - 1 AS simple_return, ln(ratio) AS log_return FROM {DAILY_RATIOS}
"""


def rolling_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages, rolling standard deviation and the 52-week high and low per instrument and day."""
    return indicators.compute_rolling_indicators(read_stored_bars(spark, folder))


ROLLING_INDICATORS_SQL = f"""
SELECT {INSTRUMENT_KEY}, ts,
       CASE WHEN count(*) OVER last_20 = 20 THEN avg(close) OVER last_20 END AS sma_20,
       CASE WHEN count(*) OVER last_50 = 50 THEN avg(close) OVER last_50 END AS sma_50,
       CASE WHEN count(*) OVER last_20 = 20 THEN stddev_samp(close) OVER last_20 END AS stdev_20,
       max(close) OVER last_252 AS high_252, min(close) OVER last_252 AS low_252
FROM {VALID_DAY_BARS}
WINDOW last_20 AS (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts ROWS 49 PRECEDING),
       last_252 AS (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts ROWS 251 PRECEDING)
"""


def exponential_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages and RSI over the full history of each series."""
    return indicators.compute_exponential_indicators(read_stored_bars(spark, folder))


def aligned_close_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Align daily closes to their source's trading calendar and forward-fill gaps."""
    return cross_section.build_aligned_close_panel(read_stored_bars(spark, folder))


ALIGNED_CLOSE_PANEL_SQL = f"""
WITH grid AS (
    SELECT * FROM (SELECT DISTINCT {INSTRUMENT_KEY} FROM {VALID_DAY_BARS})
    JOIN (SELECT DISTINCT source, ts FROM lake_bars WHERE bar_type = 'day_bar') USING (source)
)
SELECT {INSTRUMENT_KEY}, ts, close, close_ts, (row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, close_ts ORDER BY ts) - 1)::INT AS age
FROM grid ASOF JOIN (SELECT {INSTRUMENT_KEY}, ts, close, ts AS close_ts FROM {VALID_DAY_BARS}) USING ({INSTRUMENT_KEY}, ts)
"""


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute realized volatility per instrument and day from minute returns."""
    return returns.compute_realized_volatility(read_stored_bars(spark, folder))


REALIZED_VOLATILITY_SQL = f"""
SELECT {INSTRUMENT_KEY}, ts::DATE AS day, count(*) AS n_returns, sqrt(sum(r * r)) AS volatility, max(abs(r)) AS max_move
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY {INSTRUMENT_KEY}, ts::DATE ORDER BY ts)) AS r
    FROM {VALID_BARS} WHERE bar_type = 'min_bar'
)
WHERE r IS NOT NULL GROUP BY ALL
"""


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's intraday volume distribution in 30-minute buckets."""
    return activity.compute_intraday_volume_profile(read_stored_bars(spark, folder))


INTRADAY_VOLUME_PROFILE_SQL = f"""
SELECT *, volume / sum(volume) OVER (PARTITION BY {INSTRUMENT_KEY}) AS share
FROM (
    SELECT {INSTRUMENT_KEY}, (hour(ts) * 2 + minute(ts) // 30)::INT AS slot, sum(volume) AS volume,
           count(DISTINCT ts::DATE) AS n_days
    FROM lake_bars WHERE bar_type = 'min_bar' AND isfinite(volume) AND volume > 0 GROUP BY ALL
)
"""


def momentum_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stocks each month by three-month return and assign deciles."""
    return cross_section.rank_by_momentum(read_stock_bars(spark, folder))


MOMENTUM_RANKS_SQL = f"""
WITH closes AS (
    SELECT symbol, date_trunc('month', ts)::DATE AS month, arg_max(close, ts) AS close FROM {VALID_DAY_BARS}
    WHERE source = 'daily_vendor' AND asset_type = 'stock' GROUP BY ALL
), growths AS (
    SELECT later.month, later.symbol, later.close / earlier.close AS growth
    FROM closes later JOIN closes earlier
      ON earlier.symbol = later.symbol AND earlier.month + INTERVAL 3 MONTHS = later.month
)
SELECT *, row_number() OVER (PARTITION BY month ORDER BY growth DESC, symbol) AS place,
       (10 * (place - 1) // count(*) OVER (PARTITION BY month) + 1)::INT AS decile
FROM growths
"""


def market_beta(
    spark: SparkSession, folder: str, market_fund: str = "IDXQ"
) -> DataFrame:
    """Compute each instrument's beta, using the daily vendor's `market_fund` ETF as the benchmark."""
    is_market = (
        (F.col("source") == DAILY_VENDOR)
        & (F.col("asset_type") == "etf")
        & (F.col("symbol") == market_fund)
    )
    return cross_section.compute_market_beta(read_stored_bars(spark, folder), is_market)


MARKET_BETA_SQL = f"""
WITH moves AS (SELECT *, [{INSTRUMENT_KEY}] = ['daily_vendor', 'etf', 'IDXQ'] AS is_market FROM {DAILY_RATIOS})
SELECT {INSTRUMENT_KEY}, count(*) AS n_days, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha, corr(y, x) AS correlation
FROM (SELECT {INSTRUMENT_KEY}, ts, ratio - 1 AS y FROM moves WHERE NOT is_market)
JOIN (SELECT ts, ratio - 1 AS x FROM moves WHERE is_market) USING (ts)
GROUP BY ALL HAVING count(*) >= 60 AND min(x) < max(x) AND min(y) < max(y)
"""


def constituent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build membership periods for each index and ticker from successive index page snapshots."""
    members = read_members(read_table(spark, folder, "vendor_files"))
    return build_membership_periods(
        materialize(members.select("index_name", "ticker", "day"))
    )


def sector_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily mean return and breadth per sector, using the sectors in the index page snapshots."""
    members = read_members(read_table(spark, folder, "vendor_files"))
    return cross_section.compute_sector_returns(read_stock_bars(spark, folder), members)


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all stock pairs whose daily returns have a correlation of at least 0.8."""
    return correlation.correlated_pairs(read_stock_bars(spark, folder))


CORRELATED_PAIRS_SQL = f"""
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days, corr(a.r, b.r) AS correlation
FROM {_STOCK_RETURNS} a JOIN {_STOCK_RETURNS} b ON a.ts = b.ts AND a.symbol < b.symbol
GROUP BY ALL HAVING n_days >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND correlation >= 0.8
"""


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stocks into the connected components formed by pairs with highly correlated returns."""
    return correlation.cluster_by_correlation(read_stock_bars(spark, folder))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS_SQL}),
links(one, other) AS (SELECT unnest([symbol_a, symbol_b]), unnest([symbol_b, symbol_a]) FROM pairs),
reach(symbol, reached) AS (
    SELECT symbol, symbol FROM {_STOCK_RETURNS} UNION SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size FROM reach GROUP BY ALL
"""


def approx_similar_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each stock's approximate nearest neighbor by daily returns. The search may miss some matches."""
    return correlation.similar_stocks(read_stock_bars(spark, folder))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trade sizes per symbol and day."""
    return activity.estimate_trade_size_quantiles(
        read_zip_exchange_ticks(spark, folder)
    ).withColumnRenamed("day", "file_date")


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches of trade IDs and prices, and estimate their distinct counts by day and overall."""
    sketches = activity.build_daily_trade_sketches(
        read_zip_exchange_ticks(spark, folder)
    )
    return activity.estimate_distinct_trades(
        materialize_to_parquet(sketches, scratch_folder(spark, "trade-sketches"))
    )


def approx_return_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tail quantiles of returns for each market and bar type."""
    return returns.estimate_tail_quantiles(read_stored_bars(spark, folder))


def adjust_for_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect unadjusted splits in daily stock bars and back-adjust prices and volumes to the current share basis."""
    return restatement.adjust_for_splits(read_stored_bars(spark, folder))


ADJUST_FOR_SPLITS_SQL = f"""
WITH splits AS (
    SELECT {INSTRUMENT_KEY}, ts, k AS split_ratio
    FROM (SELECT *, lag(close) OVER (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts) / close AS fall FROM {VALID_DAY_BARS})
    JOIN (SELECT unnest([n::DOUBLE, 1 / n]) AS k FROM unnest([2, 3, 4, 5, 10]) AS sizes(n))
      ON fall BETWEEN 0.9 * k AND 1.1 * k
), factors AS (
    SELECT *, coalesce(product(split_ratio) OVER later, 1) AS factor
    FROM {CLEAN_BARS} LEFT JOIN splits USING ({INSTRUMENT_KEY}, ts) WHERE bar_type = 'day_bar' AND asset_type = 'stock'
    WINDOW later AS (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT {INSTRUMENT_KEY}, ts, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
       volume * factor AS volume, split_ratio, factor
FROM factors
"""


def consolidate_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate all sources into one daily series per asset, recording the provenance of each bar."""
    return restatement.consolidate_daily_bars(read_stored_bars(spark, folder))


CONSOLIDATE_DAILY_BARS_SQL = f"""
WITH candidates AS (
    SELECT {INSTRUMENT_KEY}, bar_type, ts::DATE AS day, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, ts) AS close, coalesce(sum(volume) FILTER (volume >= 0), 0) AS volume, count(*) AS n_rows
    FROM {CLEAN_BARS} WHERE bar_type IN ('day_bar', 'min_bar') AND source <> 'futures_adjusted' GROUP BY ALL
)
SELECT asset_type, symbol, day, source, bar_type AS made_from, {OHLCV_COLUMNS}, count(*) OVER rivals AS n_candidates,
       max(close) OVER rivals / min(close) OVER rivals AS close_ratio
FROM candidates WHERE low > 0 AND isfinite(high) AND open BETWEEN low AND high AND close BETWEEN low AND high
WINDOW rivals AS (PARTITION BY asset_type, symbol, day)
QUALIFY row_number() OVER (rivals ORDER BY bar_type, n_rows DESC, source) = 1
"""


def backtest_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each instrument walk-forward, picking the best of nine SMA crossover rules on prior data each month."""
    return backtest.backtest_walk_forward(read_stored_bars(spark, folder))


BACKTEST_WALK_FORWARD_SQL = f"""
WITH signals AS (
    SELECT *, row_number() OVER history >= slow AND avg(close) OVER (history ROWS fast - 1 PRECEDING)
              > 1.000000001 * avg(close) OVER (history ROWS slow - 1 PRECEDING) AS holds
    FROM (SELECT *, unnest([30, 50, 100]) AS slow FROM (SELECT *, unnest([5, 10, 20]) AS fast FROM {VALID_DAY_BARS}))
    WINDOW history AS (PARTITION BY {INSTRUMENT_KEY}, fast, slow ORDER BY ts)
), steps AS (
    SELECT *, lag(holds, 1, false) OVER in_order AS held, close / lag(close) OVER in_order AS move FROM signals
    WINDOW in_order AS (PARTITION BY {INSTRUMENT_KEY}, fast, slow ORDER BY ts)
), months AS (
    SELECT {INSTRUMENT_KEY}, date_trunc('month', ts)::DATE AS month, fast, slow, count(*) AS n_bars,
           product(if(held, move, 1) * if(held <> holds, 0.9995, 1)) AS test_growth,
           count(*) FILTER (held <> holds) AS n_trades
    FROM steps GROUP BY ALL
), trained AS (
    SELECT {INSTRUMENT_KEY}, month, fast, slow, product(test_growth) OVER earlier AS train_growth, test_growth, n_trades
    FROM months
    WINDOW earlier AS (PARTITION BY {INSTRUMENT_KEY}, fast, slow ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY sum(n_bars) OVER earlier >= 100
)
SELECT * FROM (FROM trained QUALIFY train_growth >= max(train_growth) OVER (PARTITION BY {INSTRUMENT_KEY}, month) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, month ORDER BY fast, slow) = 1
"""


def replicate_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily value of an equal-weight portfolio of each stock index's point-in-time constituents."""
    return track_indexes(
        read_members(read_table(spark, folder, "vendor_files")),
        read_stock_bars(spark, folder),
    )


def simulate_bracket_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a bracket order opened each minute with a 1% take-profit, a 0.5% stop-loss and a 24-hour timeout."""
    return brackets.simulate_bracket_orders(read_zip_exchange_ticks(spark, folder))
