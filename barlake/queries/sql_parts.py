"""Subqueries and column lists shared by several SQL statements."""

from barlake.schemas import INSTRUMENT_COLUMNS, OHLCV


def nan_to_null_sql(column: str) -> str:
    """Return a SQL expression that converts NaN to null.

    Compares as text because DuckDB may fold ``isnan`` to false based on Parquet statistics, which omit NaN.
    """
    return f"if({column}::TEXT LIKE '%nan', NULL, {column})"


INSTRUMENT_KEY = ", ".join(INSTRUMENT_COLUMNS)
OHLCV_COLUMNS = ", ".join(OHLCV)
CLEAN_OHLCV_COLUMNS = ", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in OHLCV)

INSTRUMENTS = f"(SELECT {INSTRUMENT_KEY}, min(vendor_symbol) AS vendor_symbol FROM universe GROUP BY ALL)"
CLEAN_BARS = (
    f"(SELECT {INSTRUMENT_KEY}, bar_type, ts, {CLEAN_OHLCV_COLUMNS} FROM lake_bars)"
)
VALID_BARS = "(SELECT * FROM lake_bars WHERE isfinite(close) AND close > 0)"
VALID_DAY_BARS = f"(SELECT * FROM {VALID_BARS} WHERE bar_type = 'day_bar')"

DAILY_RATIOS = f"""(
    SELECT {INSTRUMENT_KEY}, ts, lag(ts) OVER history AS previous_ts, close / lag(close) OVER history AS ratio
    FROM {VALID_DAY_BARS}
    WINDOW history AS (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts)
    QUALIFY previous_ts IS NOT NULL
)"""

ZIP_TICKS = f"""(
    SELECT 'zip_exchange' AS source, vendor_symbol, file_date, seq, epoch_ms(time_ms) AS traded_at,
           {nan_to_null_sql("price")} AS price, {nan_to_null_sql("qty")} AS size, quote_qty,
           CASE is_buyer_maker WHEN true THEN 'sell' WHEN false THEN 'buy' END AS side
    FROM zip_trades WHERE time_ms IS NOT NULL
)"""

GZIP_TICKS = f"""(
    SELECT DISTINCT 'gzip_exchange' AS source, vendor_symbol, file_date, seq,
           make_timestamp((time_s::DECIMAL(30, 6) * 1000000)::BIGINT) AS traded_at,
           {nan_to_null_sql("price")} AS price, {nan_to_null_sql("size")} AS size,
           CASE WHEN lower(side) IN ('buy', 'sell') THEN lower(side) END AS side
    FROM gzip_trades WHERE time_s IS NOT NULL
)"""

PRICED_ZIP_TICKS = f"(SELECT * FROM {ZIP_TICKS} WHERE isfinite(price) AND price > 0)"

OHLCV_AGGREGATES = """
    first(price ORDER BY traded_at, seq) FILTER (price IS NOT NULL) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, seq) FILTER (price IS NOT NULL) AS close, coalesce(sum(size), 0) AS volume
"""

ACCEPTED_ROWS = f"""(
    SELECT batch_id, row_no, {INSTRUMENT_KEY}, bar_type, ts, {CLEAN_OHLCV_COLUMNS}
    FROM incoming_bars SEMI JOIN universe USING ({INSTRUMENT_KEY})
    WHERE bar_type IN ('min_bar', 'hour_bar', 'day_bar') AND ts IS NOT NULL
)"""

DATED_REQUESTS = """(
    SELECT * REPLACE (coalesce(start_date, end_date - 3650) AS start_date)
    FROM (SELECT * REPLACE (coalesce(end_date, requested_at::DATE) AS end_date) FROM load_requests)
)"""

FUTURES_LINES = rf"""(
    WITH lines AS (
        SELECT seq, line, string_split(line, ',') AS fields, source, file_name[:-length(suffix) - 1] AS symbol
        FROM futures_lines
        JOIN (VALUES ('futures_adjusted', '_1min_continuous_adjusted.txt'),
                     ('futures_unadjusted', '_full_1min_continuous_UNadjusted.txt')) AS kinds(source, suffix)
          ON ends_with(file_name, suffix)
        WHERE line <> ''
    )
    SELECT source, symbol, seq,
           CASE WHEN regexp_full_match(line, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(,([+-]?(\d+\.?\d*|\.\d+))?){{5}}')
                THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS ts,
           {", ".join(f"try_cast(fields[{index}] AS DOUBLE) AS {name}" for index, name in enumerate(OHLCV, 2))}
    FROM lines
)"""

BROKER_ROWS = rf"""(
    SELECT seq, chunk_id, asset_type, symbol, ts_text,
           try_strptime(regexp_extract(ts_text, '^\d{{8}} \d\d:\d\d:\d\d'), '%Y%m%d %H:%M:%S') AS ts, {CLEAN_OHLCV_COLUMNS}
    FROM broker_bars
)"""

BROKER_SERIES = f"""(
    SELECT * EXCLUDE (ts_text) FROM {BROKER_ROWS} WHERE ts IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY asset_type, symbol, ts)
)"""

LATEST_QUOTES = f"""(
    SELECT ticker, quote_date::TIMESTAMP AS ts, {CLEAN_OHLCV_COLUMNS} FROM daily_quotes
    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, quote_date)
)"""
