"""Data quality checks and cross-source reconciliation for trades, quotes and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import audits, comparisons
from barlake.operators import coverage
from barlake.queries.common import read_stored_bars, read_zip_exchange_ticks
from barlake.queries.sql_parts import (
    CLEAN_BARS,
    CLEAN_OHLCV_COLUMNS,
    GZIP_TICKS,
    INSTRUMENT_KEY,
    PRICED_ZIP_TICKS,
    VALID_BARS,
    VALID_DAY_BARS,
    OHLCV_COLUMNS,
    ZIP_TICKS,
    nan_to_null_sql,
)
from barlake.schemas import OHLCV
from barlake.sources.landing import read_table
from barlake.sources.trades import gzip_ticks


def audit_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored bars with missing or invalid values per series."""
    return audits.audit_bars(read_stored_bars(spark, folder))


AUDIT_BARS_SQL = f"""
WITH checked AS (
    SELECT *, list_count([open, high, low, close]) AS n_prices,
           (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) IS TRUE AS nonpositive,
           (high < low OR open > high OR open < low OR close > high OR close < low) IS TRUE AS inconsistent,
           (volume >= 0) IS NOT TRUE AS bad_volume
    FROM {CLEAN_BARS}
)
SELECT {INSTRUMENT_KEY}, bar_type, count(*) AS n_bars, count(*) FILTER (n_prices = 0) AS n_empty,
       count(*) FILTER (n_prices BETWEEN 1 AND 3) AS n_incomplete, count(*) FILTER (nonpositive) AS n_nonpositive,
       count(*) FILTER (inconsistent) AS n_inconsistent, count(*) FILTER (bad_volume) AS n_bad_volume,
       count(*) FILTER (n_prices = 4 AND NOT (nonpositive OR inconsistent OR bad_volume)) AS n_clean
FROM checked GROUP BY ALL
"""


def audit_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, missing, out-of-order, misdated and unpriced trades in each daily file."""
    return audits.audit_trade_files(
        read_zip_exchange_ticks(spark, folder)
    ).withColumnRenamed("day", "file_date")


AUDIT_TRADE_FILES_SQL = f"""
SELECT vendor_symbol, file_date, count(*) AS n_rows, count(trade_id) - count(DISTINCT trade_id) AS n_repeated,
       coalesce(max(trade_id) - min(trade_id) + 1 - count(DISTINCT trade_id), 0) AS n_missing_ids,
       count(*) FILTER (time_ms < latest) AS n_late,
       count(*) FILTER (epoch_ms(time_ms)::DATE IS DISTINCT FROM file_date) AS n_off_day,
       count(*) FILTER ({nan_to_null_sql("price")} IS NULL OR price <= 0) AS n_unpriced
FROM (SELECT *, max(time_ms) OVER (PARTITION BY vendor_symbol, file_date ORDER BY seq) AS latest FROM zip_trades)
GROUP BY ALL
"""


def find_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing trading days in each series and return them as date ranges to backfill."""
    return coverage.find_missing_days(read_stored_bars(spark, folder))


FIND_MISSING_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT {INSTRUMENT_KEY}, bar_type, ts::DATE AS day FROM lake_bars),
neighbours AS (SELECT *, lead(day) OVER (PARTITION BY {INSTRUMENT_KEY}, bar_type ORDER BY day) AS next_day FROM days),
calendar AS (SELECT DISTINCT source, asset_type, bar_type, day AS open_day FROM days)
SELECT {INSTRUMENT_KEY}, bar_type, min(open_day) AS first_missing, max(open_day) AS last_missing, count(*) AS n_days
FROM neighbours JOIN calendar USING (source, asset_type, bar_type)
WHERE open_day > day AND open_day < next_day GROUP BY {INSTRUMENT_KEY}, bar_type, day
"""


def find_stale_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Find registered instruments that are stale or have no bars, with the date to resume loading from."""
    return coverage.find_stale_instruments(
        read_table(spark, folder, "universe"), read_stored_bars(spark, folder)
    )


FIND_STALE_INSTRUMENTS_SQL = f"""
SELECT {INSTRUMENT_KEY}, bar_type, last_day, min(open_day) AS resume_from, count(*) AS days_behind
FROM (SELECT {INSTRUMENT_KEY}, bar_type, max(ts)::DATE AS last_day FROM lake_bars SEMI JOIN universe USING ({INSTRUMENT_KEY}) GROUP BY ALL)
JOIN (SELECT DISTINCT source, asset_type, bar_type, ts::DATE AS open_day FROM lake_bars)
USING (source, asset_type, bar_type)
WHERE open_day > last_day GROUP BY ALL
UNION ALL BY NAME
SELECT DISTINCT {INSTRUMENT_KEY} FROM universe ANTI JOIN lake_bars USING ({INSTRUMENT_KEY})
"""


def flag_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades that deviate by more than 5% from their symbol's median price in the same five-minute bucket."""
    return audits.flag_price_spikes(read_zip_exchange_ticks(spark, folder))


FLAG_PRICE_SPIKES_SQL = f"""
SELECT seq, vendor_symbol, traded_at AS ts, price, median(price) OVER bucket AS median_price
FROM {ZIP_TICKS} WHERE isfinite(price)
WINDOW bucket AS (PARTITION BY vendor_symbol, time_bucket(INTERVAL 5 MINUTES, traded_at))
QUALIFY count(*) OVER bucket >= 5 AND median_price > 0 AND abs(price - median_price) > 0.05 * median_price
"""


def quote_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily quote values that the vendor revised between consecutive deliveries."""
    return audits.find_quote_revisions(read_table(spark, folder, "daily_quotes"))


QUOTE_REVISIONS_SQL = f"""
WITH cells AS (
    SELECT seq, ticker, quote_date, fetched_at, unnest({OHLCV}) AS field, unnest([{OHLCV_COLUMNS}]) AS new_value
    FROM (SELECT seq, ticker, quote_date, fetched_at, {CLEAN_OHLCV_COLUMNS} FROM daily_quotes)
)
SELECT seq, field, ticker, quote_date, fetched_at, lag(new_value) OVER deliveries AS old_value, new_value FROM cells
WINDOW deliveries AS (PARTITION BY ticker, quote_date, field ORDER BY seq)
QUALIFY row_number() OVER deliveries > 1 AND old_value IS DISTINCT FROM new_value
"""


def cross_exchange_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the spread between the two exchanges' minute closes per instrument and day."""
    return comparisons.compute_cross_exchange_spread(read_stored_bars(spark, folder))


CROSS_EXCHANGE_SPREAD_SQL = f"""
WITH pairs AS (
    SELECT asset_type, symbol, ts, z.close > g.close AS zip_higher,
           10000 * abs(z.close - g.close) / ((z.close + g.close) / 2) AS bps
    FROM {VALID_BARS} z JOIN {VALID_BARS} g USING (asset_type, symbol, bar_type, ts)
    WHERE z.source = 'zip_exchange' AND g.source = 'gzip_exchange' AND bar_type = 'min_bar'
)
SELECT asset_type, symbol, ts::DATE AS day, count(*) AS n_minutes, avg(bps) AS mean_bps, max(bps) AS max_bps,
       count(*) FILTER (zip_higher) AS n_zip_higher
FROM pairs GROUP BY ALL
"""


def match_trades_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each gzip exchange trade to the latest zip exchange price, with a one-minute tolerance."""
    gzip_trades = gzip_ticks(read_table(spark, folder, "gzip_trades"))
    return comparisons.match_trades(gzip_trades, read_zip_exchange_ticks(spark, folder))


MATCH_TRADES_ASOF_SQL = f"""
SELECT g.seq, g.vendor_symbol, g.traded_at AS ts, g.price, z.seq AS zip_seq, z.price AS zip_price,
       epoch_us(g.traded_at) - epoch_us(z.traded_at) AS lag_us
FROM {GZIP_TICKS} g LEFT JOIN {PRICED_ZIP_TICKS} z
  ON z.vendor_symbol = g.vendor_symbol AND z.traded_at BETWEEN g.traded_at - INTERVAL 60 SECONDS AND g.traded_at
QUALIFY row_number() OVER (PARTITION BY g.seq ORDER BY z.traded_at DESC, z.seq DESC) = 1
"""


def reconcile_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the broker's last regular-hours close against the daily vendor's close, with a 0.5% tolerance."""
    return comparisons.reconcile_daily_closes(read_stored_bars(spark, folder))


RECONCILE_DAILY_CLOSES_SQL = f"""
WITH broker AS (
    SELECT asset_type, symbol, ts::DATE AS day, arg_max(close, ts) AS broker_close FROM {VALID_BARS}
    WHERE source = 'broker' AND bar_type = 'min_bar' AND asset_type IN ('stock', 'etf')
      AND ts::TIME >= '09:30' AND ts::TIME < '16:00'
    GROUP BY ALL
), daily AS (
    SELECT asset_type, symbol, ts::DATE AS day, close AS daily_close FROM {VALID_DAY_BARS}
    WHERE source = 'daily_vendor' AND ts = ts::DATE
)
SELECT *, CASE WHEN daily_close IS NULL THEN 'no_daily'
               WHEN abs(broker_close - daily_close) > 0.005 * daily_close THEN 'mismatch' ELSE 'match' END AS status
FROM broker LEFT JOIN daily USING (asset_type, symbol, day)
"""


def futures_roll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Infer futures roll dates and price gaps from the adjusted and unadjusted series."""
    return comparisons.find_futures_roll_gaps(read_stored_bars(spark, folder))


FUTURES_ROLL_GAPS_SQL = f"""
SELECT asset_type, symbol, ts, lag(ts) OVER history AS previous_ts, lag(a.close - u.close) OVER history AS old_offset,
       a.close - u.close AS new_offset, old_offset - new_offset AS gap
FROM {VALID_DAY_BARS} a JOIN {VALID_DAY_BARS} u USING (asset_type, symbol, ts)
WHERE a.source = 'futures_adjusted' AND u.source = 'futures_unadjusted'
WINDOW history AS (PARTITION BY asset_type, symbol ORDER BY ts)
QUALIFY abs(gap) > 0.000001
"""
