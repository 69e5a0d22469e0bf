"""Star schema exports, with the product dimension seeded from ``db_products``. New ids are non-deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.lake.writes import REPLACE
from barlake.operators.selection import filter_time_range
from barlake.operators.universe import filter_registered
from barlake.plans import export, export_audit
from barlake.plans.warehouse import (
    DATA_SOURCE,
    OHLCV_BAR,
    PRODUCT,
    ParquetWarehouse,
    Warehouse,
)
from barlake.queries.common import create_seeded_lake, read_stored_bars
from barlake.queries.sql_parts import (
    CLEAN_BARS,
    CLEAN_OHLCV_COLUMNS,
    INSTRUMENT_KEY,
    OHLCV_COLUMNS,
)
from barlake.queries.writes import REPLACED_BARS
from barlake.schemas import OHLCV
from barlake.scratch import scratch_folder
from barlake.sources.landing import read_table

_FIRST_EXPORT_CUTOFF = "2024-03-01 12:00:00"

_CANDIDATE_BARS_SQL = f"""(
    SELECT *, open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS exportable
    FROM {CLEAN_BARS} SEMI JOIN universe USING ({INSTRUMENT_KEY})
)"""


def _create_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    products = read_table(spark, folder, "db_products")
    return ParquetWarehouse(spark, scratch_folder(spark, "warehouse")).adopt(
        PRODUCT, products
    )


def upsert_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the source and product of every instrument in the universe, and return both dimensions."""
    universe = read_table(spark, folder, "universe")
    warehouse = _create_warehouse(spark, folder)
    existing_ids = warehouse.read(PRODUCT).select(
        F.lit(PRODUCT.name).alias("dimension"), "id", F.col("id").alias("old_id")
    )
    export.upsert_dimensions(universe, warehouse)
    dimension_usage = export.get_dimension_usage(universe, warehouse).join(
        existing_ids, ["dimension", "id"], "left"
    )
    return dimension_usage.select("dimension", "name", "old_id", "id", "in_use")


DIMENSIONS_WITHOUT_NEW_IDS_SQL = """
SELECT 'product' AS dimension, name, id AS old_id,
       coalesce(name IN (SELECT symbol FROM universe), false) AND id = min(id) OVER (PARTITION BY name) AS in_use
FROM db_products
UNION ALL
SELECT DISTINCT 'product', symbol, NULL, true FROM universe ANTI JOIN db_products ON symbol = name
UNION ALL
SELECT DISTINCT 'data_source', source, NULL, true FROM universe
"""


def build_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows an export would append to the fact table, with their source and product ids."""
    universe = read_table(spark, folder, "universe")
    warehouse = _create_warehouse(spark, folder)
    export.upsert_dimensions(universe, warehouse)
    dimensions = warehouse.read(DATA_SOURCE), warehouse.read(PRODUCT)
    return export.build_fact_rows(
        read_stored_bars(spark, folder), universe, *dimensions
    )


def export_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Export all sources and bar types, and read back the fact rows with their dimension names."""
    warehouse = _create_warehouse(spark, folder)
    existing_ids = warehouse.read(PRODUCT).select(
        F.col("id").alias("product_id"), F.col("id").alias("old_product_id")
    )
    export.export_bars(
        read_stored_bars(spark, folder),
        read_table(spark, folder, "universe"),
        warehouse,
    )
    facts = export.read_facts(warehouse).join(existing_ids, "product_id", "left")
    return facts.select(
        "source", "product", "bar_type", "ts", *OHLCV, "product_id", "old_product_id"
    )


FACTS_WITHOUT_NEW_IDS_SQL = f"""
SELECT source, symbol AS product, bar_type, ts, {OHLCV_COLUMNS},
       (SELECT min(id) FROM db_products WHERE name = symbol) AS old_product_id
FROM {_CANDIDATE_BARS_SQL} WHERE exportable
"""


def resume_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bars before a cutoff, then export all bars twice, and count the rows appended by each run."""
    bars = read_stored_bars(spark, folder)
    universe = read_table(spark, folder, "universe")
    warehouse = _create_warehouse(spark, folder)
    group_keys = ["source", "bar_type"]
    rejected_count = F.count_if(~export.has_all_prices()).alias("n_left_out")
    counts = filter_registered(bars, universe).groupBy(*group_keys).agg(rejected_count)
    for run, batch in enumerate(
        [filter_time_range(bars, end=_FIRST_EXPORT_CUTOFF, closed="left"), bars, bars],
        1,
    ):
        export.export_bars(batch, universe, warehouse)
        fact_counts = (
            warehouse.read(OHLCV_BAR)
            .groupBy("data_source_id", "bar_type")
            .agg(F.count("*").alias(f"after{run}"))
        )
        source_counts = fact_counts.join(
            warehouse.read(DATA_SOURCE).toDF("data_source_id", "source"),
            "data_source_id",
        )
        counts = counts.join(
            source_counts.drop("data_source_id"), group_keys, "left"
        ).fillna(0, f"after{run}")
    return counts.select(
        *group_keys,
        F.col("after1").alias("n_run1"),
        (F.col("after2") - F.col("after1")).alias("n_run2"),
        (F.col("after3") - F.col("after2")).alias("n_run3"),
        F.col("after3").alias("n_facts"),
        "n_left_out",
    )


RESUME_EXPORT_SQL = f"""
SELECT source, bar_type, count(*) FILTER (exportable AND ts < '{_FIRST_EXPORT_CUTOFF}') AS n_run1,
       count(*) FILTER (exportable AND ts >= '{_FIRST_EXPORT_CUTOFF}') AS n_run2, 0::BIGINT AS n_run3,
       count(*) FILTER (exportable) AS n_facts, count(*) FILTER (NOT exportable) AS n_left_out
FROM {_CANDIDATE_BARS_SQL} GROUP BY source, bar_type
"""


def audit_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the lake, write the incoming batches in replace mode, and reconcile the export with the updated lake."""
    lake = create_seeded_lake(spark, folder)
    warehouse = _create_warehouse(spark, folder)
    export.export_bars(lake.bars(), lake.universe(), warehouse)
    lake.write(read_table(spark, folder, "incoming_bars"), REPLACE)
    return export_audit.audit_export(lake.bars(), lake.universe(), warehouse)


AUDIT_EXPORT_SQL = f"""
WITH facts AS (SELECT source, symbol, bar_type, ts, {OHLCV_COLUMNS} FROM {_CANDIDATE_BARS_SQL} WHERE exportable),
held AS (SELECT source, symbol, bar_type, ts, {CLEAN_OHLCV_COLUMNS} FROM {REPLACED_BARS} SEMI JOIN universe USING ({INSTRUMENT_KEY})),
bars AS (FROM held WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
times AS (
    SELECT source, symbol, bar_type, ts, count(*) FILTER (side = 'bar') AS on_lake,
           count(*) FILTER (side = 'fact') AS on_export, count(*) FILTER (side = 'both') AS on_both
    FROM (SELECT *, 'bar' AS side FROM bars UNION ALL SELECT *, 'fact' FROM facts
          UNION ALL SELECT *, 'both' FROM (FROM bars INTERSECT ALL FROM facts))
    GROUP BY ALL
)
SELECT source, symbol AS product, bar_type, date_trunc('month', ts)::DATE AS month,
       sum(on_lake)::BIGINT AS n_bars, sum(on_export)::BIGINT AS n_facts,
       sum(greatest(on_lake - on_export, 0))::BIGINT AS n_missing,
       sum(least(on_lake, on_export) - on_both)::BIGINT AS n_stale,
       sum(greatest(on_export - on_lake, 0))::BIGINT AS n_orphaned
FROM times GROUP BY ALL
"""
