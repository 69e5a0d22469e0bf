"""Queries that plan ingestion tasks from load requests and the instrument universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.calendars import DayRange
from barlake.operators import requests, selection
from barlake.operators.universe import get_distinct_instruments
from barlake.plans import backfill
from barlake.queries.sql_parts import DATED_REQUESTS, INSTRUMENTS, INSTRUMENT_KEY
from barlake.schemas import BROKER, INSTRUMENT_COLUMNS, SOURCES
from barlake.sources.landing import read_table


def resolve_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved date range and validation status of each logged add or update request."""
    return requests.resolve_requests(
        read_table(spark, folder, "load_requests"),
        read_table(spark, folder, "universe"),
    )


RESOLVE_LOAD_REQUESTS_SQL = f"""
SELECT request_id, start_date, end_date, greatest(end_date - start_date + 1, 0)::INT AS n_days,
       CASE WHEN command NOT IN ('add', 'update') THEN 'unknown_command'
            WHEN source NOT IN {SOURCES} THEN 'unknown_source'
            WHEN (len(symbols) > 0 OR asset_type IS NOT NULL) AND (command <> 'update' OR source <> 'broker')
                THEN 'unsupported_option'
            WHEN command = 'add' AND source IN (SELECT source FROM universe) THEN 'source_exists'
            WHEN command = 'update' AND source NOT IN (SELECT source FROM universe) THEN 'source_missing'
            WHEN start_date > end_date THEN 'empty_range'
            ELSE 'ok' END AS status
FROM {DATED_REQUESTS}
"""


def expand_days(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each request into one row per day in its date range."""
    return requests.expand_days(read_table(spark, folder, "load_requests"))


EXPAND_DAYS_SQL = f"""
SELECT request_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM {DATED_REQUESTS}
"""


def expand_months(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each request into one row per month it overlaps, for loading monthly archives."""
    return requests.expand_months(read_table(spark, folder, "load_requests"))


EXPAND_MONTHS_SQL = f"SELECT DISTINCT request_id, strftime(day, '%Y-%m') AS month FROM ({EXPAND_DAYS_SQL})"


def split_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Split broker requests into chunks of at most 30 days per symbol."""
    return requests.split_date_ranges(
        selection.filter_by_values(
            read_table(spark, folder, "load_requests"), source=BROKER
        )
    )


SPLIT_DATE_RANGES_SQL = f"""
WITH listed AS (
    SELECT *, list_distinct(list_filter(symbols, lambda s: s <> '')) AS names
    FROM {DATED_REQUESTS} WHERE source = 'broker'
), pieces AS (
    SELECT *, unnest(range(0, end_date - start_date, 30))::INT AS days_in FROM listed
), dated AS (
    SELECT *, start_date + days_in AS piece_start, least(start_date + days_in + 30, end_date) AS piece_end FROM pieces
)
SELECT request_id, unnest(CASE WHEN len(names) > 0 THEN names ELSE ['*'] END) AS symbol,
       days_in // 30 + 1 AS piece_no, piece_start, piece_end, (piece_end - piece_start) || ' D' AS duration,
       strftime(piece_end, '%Y%m%d-00:00:00') AS end_stamp
FROM dated
"""


def restrict_to_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return registered broker instruments of any asset type whose symbol appears in an update request."""
    update_requests = selection.filter_by_values(
        read_table(spark, folder, "load_requests"), command="update", source=BROKER
    )
    instruments = get_distinct_instruments(
        selection.filter_by_values(read_table(spark, folder, "universe"), source=BROKER)
    )
    return selection.restrict_to_symbols(
        instruments, requests.get_requested_instruments(update_requests)
    ).select(*INSTRUMENT_COLUMNS)


RESTRICT_TO_SYMBOLS_SQL = f"""
SELECT {INSTRUMENT_KEY} FROM {INSTRUMENTS}
WHERE source = 'broker' AND symbol <> ''
  AND symbol IN (SELECT unnest(symbols) FROM load_requests WHERE command = 'update' AND source = 'broker')
"""


def backfill_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the archive path and landed/stored flags for each exchange instrument-day from 2024-01-01 to 2024-03-12."""
    tables = [
        read_table(spark, folder, name)
        for name in ("universe", "vendor_files", "lake_bars")
    ]
    return backfill.build_backfill_manifest(
        *tables, DayRange.of("2024-01-01", "2024-03-12")
    )


BACKFILL_MANIFEST_SQL = f"""
WITH expected AS (
    SELECT {INSTRUMENT_KEY}, vendor_symbol AS v,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-03-12', INTERVAL 1 DAY))::DATE AS day
    FROM {INSTRUMENTS} WHERE source IN ('zip_exchange', 'gzip_exchange')
), located AS (
    SELECT {INSTRUMENT_KEY}, day,
           CASE source
               WHEN 'zip_exchange'
               THEN 'data/futures/um/daily/trades/' || upper(v) || '/' || v || '-trades-' || day || '.zip'
               ELSE 'trading/' || v || '/' || v || day || '.csv.gz'
           END AS archive_path
    FROM expected
), held AS (
    SELECT DISTINCT {INSTRUMENT_KEY}, ts::DATE AS day, true AS found FROM lake_bars WHERE bar_type = 'min_bar'
)
SELECT {INSTRUMENT_KEY}, day, archive_path, path IS NOT NULL AS landed, found IS NOT NULL AS stored
FROM located LEFT JOIN held USING ({INSTRUMENT_KEY}, day) LEFT JOIN vendor_files ON path = archive_path
"""
