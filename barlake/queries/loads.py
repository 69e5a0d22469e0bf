"""Initial loads into an empty lake, and refreshes of a copy of the existing lake. Most return the resulting bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.calendars import DayRange
from barlake.plans.backfill import archive_report
from barlake.plans.ingest import (
    add_source,
    apply_update_requests,
    preview_update,
    refresh_sources,
    update_source,
)
from barlake.plans.markets import load_markets, with_market
from barlake.queries.common import (
    create_seeded_lake,
    create_empty_lake,
    read_stored_bars,
)
from barlake.queries.sql_parts import (
    BROKER_SERIES,
    CLEAN_BARS,
    DATED_REQUESTS,
    FUTURES_LINES,
    GZIP_TICKS,
    INSTRUMENTS,
    INSTRUMENT_KEY,
    LATEST_QUOTES,
    OHLCV_COLUMNS,
    OHLCV_AGGREGATES,
    ZIP_TICKS,
)
from barlake.schemas import (
    BROKER,
    DAILY_VENDOR,
    FUTURES_ADJUSTED,
    FUTURES_UNADJUSTED,
    GZIP_EXCHANGE,
    SOURCES,
    ZIP_EXCHANGE,
)
from barlake.scratch import scratch_folder, materialize_to_parquet
from barlake.session import run_concurrently
from barlake.sources.landing import Landing, read_table

ARCHIVED_DAYS = ("2024-02-18", "2024-02-27")


def _run_initial_load(
    spark: SparkSession, folder: str, source: str, start: str, end: str
) -> DataFrame:
    lake = create_empty_lake(spark)
    add_source(lake, Landing(spark, folder), source, start, end)
    return lake.bars()


def _refresh_sources(
    spark: SparkSession, folder: str, sources: list[str], start: str | None, end: str
) -> DataFrame:
    """Refresh the given sources, skipping unregistered ones, and return the bars for all of them."""
    lake = create_seeded_lake(spark, folder)
    landing = Landing(spark, folder, unpacked_trades=True)
    registered_sources = [source for source in sources if source in lake.sources()]
    run_concurrently(
        spark,
        lambda source: update_source(lake, landing, source, start, end),
        registered_sources,
    )
    return reduce(lambda acc, df: acc.union(df), map(lake.bars, sources))


def _minute_bars_sql(ticks_sql: str, start: str, end: str) -> str:
    return f"""
    WITH traded AS (
        SELECT {INSTRUMENT_KEY}, date_trunc('minute', traded_at) AS ts, {OHLCV_AGGREGATES}
        FROM {ticks_sql} JOIN {INSTRUMENTS} USING (source, vendor_symbol)
        WHERE traded_at::DATE = file_date AND file_date BETWEEN '{start}' AND '{end}' GROUP BY ALL
    ), minutes AS (
        SELECT {INSTRUMENT_KEY}, unnest(generate_series(min(traded.ts), max(traded.ts), INTERVAL 1 MINUTE)) AS ts
        FROM traded GROUP BY {INSTRUMENT_KEY}, traded.ts::DATE
    )
    SELECT {INSTRUMENT_KEY}, 'min_bar' AS bar_type, ts, open, high, low, close, coalesce(volume, 0) AS volume
    FROM minutes LEFT JOIN traded USING ({INSTRUMENT_KEY}, ts)
    """


def _futures_bars_sql(start: str, end: str) -> str:
    return f"""
    SELECT {INSTRUMENT_KEY}, 'min_bar' AS bar_type, ts, {OHLCV_COLUMNS}
    FROM {FUTURES_LINES} JOIN {INSTRUMENTS} USING (source, symbol)
    QUALIFY bool_and(ts IS NOT NULL) OVER (PARTITION BY {INSTRUMENT_KEY}) AND seq = max(seq) OVER (PARTITION BY {INSTRUMENT_KEY}, ts)
        AND ts::DATE BETWEEN '{start}' AND '{end}'
    """


def _overwrite_days_sql(new_bars_sql: str, *sources: str) -> str:
    return f"""
    WITH fresh AS ({new_bars_sql})
    SELECT * FROM fresh
    UNION ALL
    SELECT * EXCLUDE (day) FROM (SELECT *, ts::DATE AS day FROM lake_bars WHERE source IN {list(sources)})
    ANTI JOIN (SELECT *, ts::DATE AS day FROM fresh) USING ({INSTRUMENT_KEY}, bar_type, day)
    """


def load_zip_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the zip exchange, building and storing minute bars from ten days of landed archives."""
    return _run_initial_load(spark, folder, ZIP_EXCHANGE, *ARCHIVED_DAYS)


def load_gzip_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the gzip exchange, building and storing minute bars from ten days of landed archives."""
    return _run_initial_load(spark, folder, GZIP_EXCHANGE, *ARCHIVED_DAYS)


def load_futures_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the adjusted futures in the vendor's listing, from their minute files."""
    return _run_initial_load(
        spark, folder, FUTURES_ADJUSTED, "2024-03-06", "2024-03-12"
    )


def load_futures_unadjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the configured unadjusted futures, from their minute files."""
    return _run_initial_load(
        spark, folder, FUTURES_UNADJUSTED, "2024-03-06", "2024-03-11"
    )


LOAD_FUTURES_UNADJUSTED_SQL = f"""
SELECT * FROM ({_futures_bars_sql("2024-03-06", "2024-03-11")}) WHERE source = 'futures_unadjusted'
"""


def load_broker_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the broker, from its overlapping chunks of minute bars."""
    return _run_initial_load(spark, folder, BROKER, "2024-03-06", "2024-03-12")


LOAD_BROKER_BARS_SQL = f"""
SELECT {INSTRUMENT_KEY}, 'min_bar' AS bar_type, ts, {OHLCV_COLUMNS} FROM {BROKER_SERIES} JOIN {INSTRUMENTS} USING (asset_type, symbol)
WHERE source = 'broker' AND ts::DATE BETWEEN '2024-03-06' AND '2024-03-12'
"""


def load_daily_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of daily prices for current index constituents and the configured currencies and ETFs."""
    return _run_initial_load(spark, folder, DAILY_VENDOR, "2024-02-20", "2024-05-31")


def load_exchange_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the zip exchange's spot market and both futures markets, keeping them separate."""
    lake = create_empty_lake(spark)
    load_markets(lake, Landing(spark, folder), ["spot", "um", "cm"])
    return with_market(lake.bars()).drop("source", "bar_type")


def ingest_source(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load for the zip exchange from unpacked trades, and return the status of each instrument-day."""
    landing = Landing(spark, folder, unpacked_trades=True)
    report = add_source(
        create_empty_lake(spark), landing, ZIP_EXCHANGE, "2024-03-06", "2024-03-12"
    )
    return report.outcomes.drop("run", "detail")


INGEST_SOURCE_SQL = f"""
WITH trades AS (
    SELECT vendor_symbol, file_date AS day, CASE WHEN epoch_ms(time_ms)::DATE = file_date THEN time_ms // 60000 END AS m
    FROM zip_trades
), files AS (
    SELECT vendor_symbol, day, max(m) - min(m) + 1 AS n_bars, count(*) - count(m) AS n_dropped FROM trades GROUP BY ALL
), expected AS (
    SELECT *, DATE '2024-03-06' + unnest(range(7))::INT AS day FROM {INSTRUMENTS} WHERE source = 'zip_exchange'
)
SELECT {INSTRUMENT_KEY}, day,
       CASE WHEN vendor_symbol IS NULL THEN 'unmapped' WHEN files.n_dropped IS NULL THEN 'missing'
            WHEN files.n_bars IS NULL THEN 'empty' ELSE 'loaded' END AS status,
       coalesce(n_bars, 0) AS n_bars, coalesce(n_dropped, 0) AS n_dropped
FROM expected LEFT JOIN files USING (vendor_symbol, day)
"""


def refresh_zip_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a week of the zip exchange's minute bars from its trades, overwriting the stored days."""
    return _refresh_sources(spark, folder, [ZIP_EXCHANGE], "2024-03-06", "2024-03-12")


REFRESH_ZIP_EXCHANGE_SQL = _overwrite_days_sql(
    _minute_bars_sql(ZIP_TICKS, "2024-03-06", "2024-03-12"), ZIP_EXCHANGE
)


def preview_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run :func:`refresh_zip_exchange`, reporting the changes per instrument-day without writing any bars."""
    universe = read_table(spark, folder, "universe")
    landing = Landing(spark, folder, unpacked_trades=True)
    date_range = DayRange.of("2024-03-06", "2024-03-12")
    return preview_update(
        universe, read_stored_bars(spark, folder), landing, ZIP_EXCHANGE, date_range
    )


PREVIEW_REFRESH_SQL = f"""
WITH fresh AS ({_minute_bars_sql(ZIP_TICKS, "2024-03-06", "2024-03-12")}),
paired AS (
    SELECT *, list_bool_and(list_transform(
        was, lambda x, i: x IS NOT DISTINCT FROM becomes[i] OR (abs(x - becomes[i]) < 1e-9 * abs(becomes[i])) IS TRUE
    )) AS same
    FROM (SELECT {INSTRUMENT_KEY}, bar_type, ts, [{OHLCV_COLUMNS}] AS becomes FROM fresh)
    FULL JOIN (SELECT {INSTRUMENT_KEY}, bar_type, ts, [{OHLCV_COLUMNS}] AS was FROM {CLEAN_BARS}) USING ({INSTRUMENT_KEY}, bar_type, ts)
)
SELECT {INSTRUMENT_KEY}, bar_type, ts::DATE AS day, count(becomes) FILTER (same) AS n_same,
       count(becomes) FILTER (NOT same) AS n_changed, count(*) - count(was) AS n_only_fresh,
       count(*) - count(becomes) AS n_only_stored
FROM paired GROUP BY ALL HAVING count(becomes) > 0
"""


def refresh_gzip_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild six days of the gzip exchange's minute bars from trades that may include duplicate deliveries."""
    return _refresh_sources(spark, folder, [GZIP_EXCHANGE], "2024-03-07", "2024-03-12")


REFRESH_GZIP_EXCHANGE_SQL = _overwrite_days_sql(
    _minute_bars_sql(GZIP_TICKS, "2024-03-07", "2024-03-12"), GZIP_EXCHANGE
)


def refresh_futures_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh six days of both futures sources from their minute files, overwriting the stored days."""
    return _refresh_sources(
        spark,
        folder,
        [FUTURES_ADJUSTED, FUTURES_UNADJUSTED],
        "2024-03-07",
        "2024-03-12",
    )


REFRESH_FUTURES_BARS_SQL = _overwrite_days_sql(
    _futures_bars_sql("2024-03-07", "2024-03-12"), FUTURES_ADJUSTED, FUTURES_UNADJUSTED
)


def refresh_broker_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the logged broker update requests: register new symbols, then overwrite only the requested days."""
    lake = create_seeded_lake(spark, folder)
    apply_update_requests(
        lake, Landing(spark, folder), BROKER, read_table(spark, folder, "load_requests")
    )
    return lake.bars(BROKER)


REFRESH_BROKER_SYMBOLS_SQL = _overwrite_days_sql(
    f"""
    WITH requests AS (SELECT * FROM {DATED_REQUESTS} WHERE command = 'update' AND source = 'broker'),
    registered AS (
        SELECT asset_type, symbol FROM universe WHERE source = 'broker'
        UNION
        SELECT * FROM (SELECT coalesce(asset_type, 'stock'), unnest(symbols) AS symbol FROM requests) WHERE symbol <> ''
    )
    SELECT 'broker' AS source, asset_type, symbol, 'min_bar' AS bar_type, ts, {OHLCV_COLUMNS}
    FROM {BROKER_SERIES} SEMI JOIN registered USING (asset_type, symbol)
    WHERE EXISTS (
        SELECT 1 FROM requests
        WHERE ts::DATE BETWEEN start_date AND end_date
          AND (coalesce(len(symbols), 0) = 0 OR list_contains(symbols, symbol))
    )
    """,
    BROKER,
)


def refresh_daily_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the downloaded quotes for the ten years ending 2024-05-30 into the stored daily bars."""
    return _refresh_sources(spark, folder, [DAILY_VENDOR], None, "2024-05-30")


REFRESH_DAILY_QUOTES_SQL = f"""
WITH fresh AS (
    SELECT {INSTRUMENT_KEY}, 'day_bar' AS bar_type, ts, {OHLCV_COLUMNS}
    FROM {LATEST_QUOTES} JOIN {INSTRUMENTS} ON ticker = symbol || CASE asset_type WHEN 'fx' THEN '=X' ELSE '' END
    WHERE source = 'daily_vendor' AND asset_type IN ('stock', 'fx', 'etf')
      AND ts::DATE BETWEEN DATE '2024-05-30' - 3650 AND DATE '2024-05-30'
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM lake_bars ANTI JOIN fresh USING ({INSTRUMENT_KEY}, bar_type, ts) WHERE source = 'daily_vendor'
"""


def refresh_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh of all six sources for one week, and return the status of each instrument-day."""
    landing = Landing(spark, folder, unpacked_trades=True)
    return refresh_sources(
        create_seeded_lake(spark, folder), landing, "2024-03-06", "2024-03-12", SOURCES
    ).drop("run")


def archive_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a status report for every archive expected when loading both exchanges."""
    universe = read_table(spark, folder, "universe")
    files = read_table(spark, folder, "vendor_files")
    report = archive_report(universe, files, DayRange.of(*ARCHIVED_DAYS))
    return materialize_to_parquet(report, scratch_folder(spark, "archive-report"))
