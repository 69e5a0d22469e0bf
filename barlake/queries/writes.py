"""Queries that apply writes to a copy of the stored lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.lake import tables
from barlake.lake.writes import BATCH_ORDER, INSERT, REPLACE
from barlake.operators import bars
from barlake.operators.coverage import compute_source_sizes
from barlake.queries.common import (
    create_seeded_lake,
    create_empty_lake,
    read_stored_bars,
)
from barlake.queries.sql_parts import ACCEPTED_ROWS, INSTRUMENT_KEY, OHLCV_COLUMNS
from barlake.schemas import BAR_COLUMNS, BAR_KEY, GZIP_EXCHANGE, MIN_BAR
from barlake.sources.landing import read_table

_BAR = f"{INSTRUMENT_KEY}, bar_type, ts, {OHLCV_COLUMNS}"
_WRITE_UNIT_KEY = f"[{INSTRUMENT_KEY}, bar_type, CASE bar_type WHEN 'day_bar' THEN '' ELSE ts::DATE::TEXT END]"


def _deduplicated_rows_sql(batch_id_agg: str) -> str:
    return f"""
    SELECT {_BAR} FROM {ACCEPTED_ROWS}
    QUALIFY batch_id = {batch_id_agg}(batch_id) OVER (PARTITION BY {_WRITE_UNIT_KEY})
        AND row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, bar_type, ts, batch_id ORDER BY row_no DESC) = 1
    """


def insert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the incoming batches, rejecting write units that already exist, and return the lake's bars."""
    lake = create_seeded_lake(spark, folder)
    lake.write(read_table(spark, folder, "incoming_bars"), INSERT)
    return lake.bars()


INSERT_BARS_SQL = f"""
SELECT * FROM lake_bars
UNION ALL
SELECT * FROM ({_deduplicated_rows_sql("min")}) WHERE {_WRITE_UNIT_KEY} NOT IN (SELECT {_WRITE_UNIT_KEY} FROM lake_bars)
"""


def replace_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the write units present in the incoming batches and return the lake's bars."""
    lake = create_seeded_lake(spark, folder)
    lake.write(read_table(spark, folder, "incoming_bars"), REPLACE)
    return lake.bars()


REPLACED_BARS = f"""(
    WITH fresh AS ({_deduplicated_rows_sql("max")})
    SELECT * FROM fresh UNION ALL SELECT * FROM lake_bars WHERE {_WRITE_UNIT_KEY} NOT IN (SELECT {_WRITE_UNIT_KEY} FROM fresh)
)"""

REPLACE_BARS_SQL = f"SELECT {_BAR} FROM {REPLACED_BARS}"


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming batches, keeping the entire latest row per bar key, and return the lake's bars."""
    lake = create_seeded_lake(spark, folder)
    lake.write(read_table(spark, folder, "incoming_bars"))
    return lake.bars()


MERGED_BARS = f"""(
    WITH fresh AS (
        SELECT {_BAR}, batch_id FROM {ACCEPTED_ROWS}
        QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, bar_type, ts ORDER BY batch_id DESC, row_no DESC) = 1
    )
    SELECT * FROM fresh UNION ALL SELECT *, NULL FROM lake_bars ANTI JOIN fresh USING ({INSTRUMENT_KEY}, bar_type, ts)
)"""

UPSERT_BARS_SQL = f"SELECT {_BAR} FROM {MERGED_BARS}"


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest incoming row per bar key, with its ``batch_id`` and ``row_no``, excluding null timestamps."""
    return bars.keep_latest(
        read_table(spark, folder, "incoming_bars").dropna(subset="ts"),
        BAR_KEY,
        BATCH_ORDER,
    )


KEEP_LATEST_SQL = f"""
SELECT * FROM incoming_bars WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, bar_type, ts ORDER BY batch_id DESC, row_no DESC) = 1
"""


def split_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write all minute bars partitioned by source and calendar day, and return each with its partition's ``period``."""
    lake = create_empty_lake(spark).adopt(
        bars=bars.filter_bar_type(read_stored_bars(spark, folder), MIN_BAR)
    )
    return lake.store.read(tables.BARS).select(*BAR_COLUMNS, "period")


SPLIT_BY_DAY_SQL = (
    "SELECT *, ts::DATE AS period FROM lake_bars WHERE bar_type = 'min_bar'"
)


def drop_source(
    spark: SparkSession, folder: str, source: str = GZIP_EXCHANGE
) -> DataFrame:
    """Delete a source's universe entries and bars, and return the size of each remaining source."""
    lake = create_seeded_lake(spark, folder)
    lake.drop_source(source, confirm=True)
    return compute_source_sizes(lake.universe(), lake.bars())


DROP_SOURCE_SQL = """
SELECT source, count(*) - count(ts) AS n_entries, count(ts) AS n_bars, max(ts) AS last_ts
FROM (SELECT source, ts FROM lake_bars UNION ALL SELECT source, NULL FROM universe)
WHERE source <> 'gzip_exchange' GROUP BY ALL
"""
