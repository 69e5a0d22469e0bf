"""Queries that read, validate and extend the instrument universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import universe
from barlake.operators.requests import REQUEST_ORDER, get_requested_instruments
from barlake.operators.selection import filter_by_values
from barlake.queries.common import create_empty_lake
from barlake.queries.sql_parts import INSTRUMENTS, INSTRUMENT_KEY
from barlake.schemas import BROKER
from barlake.sources.landing import read_table


def read_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's menu as an ordered array of symbols per asset type."""
    return universe.build_nested_menus(read_table(spark, folder, "universe"))


READ_UNIVERSE_SQL = """
SELECT source, asset_type, list(symbol ORDER BY menu_pos) AS symbols, count(*) AS n_entries,
       count(DISTINCT symbol) AS n_distinct
FROM universe GROUP BY ALL
"""


def map_vendor_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Map each registered instrument to its vendor symbol and flag missing mappings."""
    return universe.map_vendor_symbols(
        universe.get_distinct_instruments(read_table(spark, folder, "universe"))
    )


MAP_VENDOR_SYMBOLS_SQL = f"""
SELECT {INSTRUMENT_KEY},
       CASE WHEN source IN ('zip_exchange', 'gzip_exchange') THEN vendor_symbol
            WHEN source = 'daily_vendor' AND asset_type = 'fx' THEN symbol || '=X' ELSE symbol END AS external_symbol,
       external_symbol IS NOT NULL AS mapped
FROM {INSTRUMENTS}
"""


def find_unregistered(spark: SparkSession, folder: str) -> DataFrame:
    """Find instruments in the incoming bars that are missing from the universe, with the reason for each."""
    return universe.find_unregistered(
        read_table(spark, folder, "incoming_bars"),
        read_table(spark, folder, "universe"),
    )


FIND_UNREGISTERED_SQL = f"""
SELECT {INSTRUMENT_KEY},
       CASE WHEN source NOT IN (SELECT source FROM universe) THEN 'unknown_source'
            WHEN [source, asset_type] NOT IN (SELECT [source, asset_type] FROM universe) THEN 'unknown_asset_type'
            ELSE 'unknown_symbol' END AS reason,
       count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches
FROM incoming_bars ANTI JOIN universe USING ({INSTRUMENT_KEY}) GROUP BY {INSTRUMENT_KEY}
"""


def extend_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Append requested but unregistered broker symbols to a copy of the universe and return the new entries."""
    lake = create_empty_lake(spark).adopt(
        universe=read_table(spark, folder, "universe")
    )
    update_requests = filter_by_values(
        read_table(spark, folder, "load_requests"), command="update", source=BROKER
    )
    new_entries = lake.extend_menus(
        get_requested_instruments(update_requests), REQUEST_ORDER
    )
    return new_entries.select("asset_type", "symbol", "request_id", "menu_pos")


EXTEND_UNIVERSE_SQL = """
WITH menu AS (SELECT * FROM universe WHERE source = 'broker'),
wanted AS (
    SELECT coalesce(asset_type, 'stock') AS asset_type, unnest(symbols) AS symbol, request_id,
           generate_subscripts(symbols, 1) AS place
    FROM load_requests WHERE command = 'update' AND source = 'broker'
), lacking AS (
    SELECT * FROM wanted ANTI JOIN menu USING (asset_type, symbol) WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY asset_type, symbol ORDER BY request_id, place) = 1
)
SELECT asset_type, symbol, request_id,
       coalesce(last_pos, -1) + row_number() OVER (PARTITION BY asset_type ORDER BY request_id, place) AS menu_pos
FROM lacking LEFT JOIN (SELECT asset_type, max(menu_pos) AS last_pos FROM menu GROUP BY ALL) USING (asset_type)
"""
