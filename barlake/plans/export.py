"""Export of bars to a star schema. The export is idempotent and resumable: it only appends missing rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import day_of
from barlake.functions.numbers import nan_to_null, ohlcv_without_nan, sum_or_zero
from barlake.lake.tables import Table
from barlake.operators.selection import filter_by_values
from barlake.plans.warehouse import DATA_SOURCE, OHLCV_BAR, PRODUCT, Warehouse
from barlake.schemas import INSTRUMENT_COLUMNS, OHLCV, PRICE_COLUMNS, check_bar_type
from barlake.scratch import materialize, temporary_tables
from barlake.session import run_concurrently

logger = logging.getLogger(__name__)

# The universe column holding each dimension's natural key. Products are shared across sources and asset types.
DIMENSIONS = {DATA_SOURCE: "source", PRODUCT: "symbol"}

_FACT_KEY = ["data_source_id", "product_id", "bar_type", "ts"]
_FACT_MONTH_KEY = ["data_source_id", "product_id", "bar_type", "month"]


def export_bars(
    bars: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    source: str | None = None,
    bar_type: str | None = None,
) -> int:
    """Export the bars of registered instruments, optionally filtered by source and bar type.

    The fact table requires all four prices, so bars missing any are skipped. Returns the number skipped. The initial
    export scans the bars once. Incremental exports read existing facts only for the bars' time range, not all history.
    """
    if bar_type is not None:
        check_bar_type(bar_type)
    bars = filter_by_values(bars, source=source, bar_type=bar_type)
    universe = filter_by_values(universe, source=source)
    upsert_dimensions(universe, warehouse)
    with temporary_tables():
        facts = _with_dimension_ids(
            bars, universe, warehouse.read(DATA_SOURCE), warehouse.read(PRODUCT)
        )
        if warehouse.has_facts():
            n_skipped = _append_missing_facts(facts, warehouse, bar_type)
        else:
            n_skipped = warehouse.add(OHLCV_BAR, facts, valid=has_all_prices())
    logger.info("the export left out %d bars that lack a price", n_skipped)
    return n_skipped


def upsert_dimensions(universe: DataFrame, warehouse: Warehouse) -> None:
    """Insert sources and products missing from the dimensions, matched by name. Existing rows and ids never change."""

    def insert_missing(table: Table) -> None:
        names = universe.select(F.col(DIMENSIONS[table]).alias("name")).distinct()
        warehouse.add(table, names.join(warehouse.read(table), "name", "left_anti"))

    run_concurrently(universe.sparkSession, insert_missing, list(DIMENSIONS))


def get_dimension_usage(universe: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows of both dimensions, flagged ``in_use`` if an export of this universe references them."""

    def get_usage(table: Table) -> DataFrame:
        dimension = warehouse.read(table)
        referenced = _build_id_lookup(dimension, table).join(
            universe, DIMENSIONS[table], "left_semi"
        )
        flags = referenced.select(
            F.col(f"{table.name}_id").alias("id"), F.lit(True).alias("in_use")
        )
        return (
            dimension.join(flags, "id", "left")
            .fillna(False, "in_use")
            .withColumn("dimension", F.lit(table.name))
        )

    return get_usage(DATA_SOURCE).unionByName(get_usage(PRODUCT))


def has_all_prices() -> Column:
    has_open, has_high, has_low, has_close = (
        nan_to_null(name).isNotNull() for name in PRICE_COLUMNS
    )
    return has_open & has_high & has_low & has_close


def build_fact_rows(
    bars: DataFrame, universe: DataFrame, sources: DataFrame, products: DataFrame
) -> DataFrame:
    """Build fact rows from bars that belong to a registered instrument and have all four prices."""
    return _with_dimension_ids(
        bars.filter(has_all_prices()), universe, sources, products
    )


def find_missing_facts(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the expected facts that are missing from ``existing``.

    Facts have no asset type, so a symbol that is both a stock and a future has two facts with the same key, and an
    anti join would drop the second when resuming an interrupted export. Row counts are compared instead: each key gets
    as many rows as it is missing, chosen from those whose values are not already stored. As a result, a bar corrected
    after its export is not exported again.
    """
    fact_cols = [*_FACT_KEY, *OHLCV]
    signed = expected.select(*fact_cols, F.lit(1).alias("sign")).union(
        existing.select(*fact_cols, F.lit(-1))
    )
    count_diffs = (
        signed.groupBy(*fact_cols)
        .agg(F.sum("sign").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )

    key_window = Window.partitionBy(*_FACT_KEY)
    preceding_window = key_window.orderBy(*OHLCV).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_prior_candidates = F.zeroifnull(
        F.sum(F.greatest("surplus", F.lit(0))).over(preceding_window)
    )
    n_copies = F.least(
        "surplus", F.sum("surplus").over(key_window) - n_prior_candidates
    ).cast("int")
    copy_counts = count_diffs.withColumn("copies", n_copies)
    return copy_counts.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(*fact_cols)


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, joined to the dimensions for the ``source`` and ``product`` names."""
    sources = warehouse.read(DATA_SOURCE).toDF("data_source_id", "source")
    products = warehouse.read(PRODUCT).toDF("product_id", "product")
    return (
        warehouse.read(OHLCV_BAR)
        .join(sources, "data_source_id")
        .join(products, "product_id")
    )


def with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month", F.trunc(day_of("ts"), "month"))


def _with_dimension_ids(
    bars: DataFrame, universe: DataFrame, sources: DataFrame, products: DataFrame
) -> DataFrame:
    """Attach dimension ids to bars. Ids are resolved per instrument first, so the bars need only one join."""
    instruments = materialize(
        universe.select(*INSTRUMENT_COLUMNS)
        .distinct()
        .join(_build_id_lookup(sources, DATA_SOURCE), "source")
        .join(_build_id_lookup(products, PRODUCT), "symbol")
    )
    return bars.join(instruments, INSTRUMENT_COLUMNS).select(
        *_FACT_KEY, *ohlcv_without_nan()
    )


def _append_missing_facts(
    facts: DataFrame, warehouse: Warehouse, bar_type: str | None
) -> int:
    """Append facts that are not yet stored, and return the number of rows skipped for a missing price.

    Only product-months whose totals differ are compared row by row, so previously exported history is scanned but not
    shuffled again.
    """
    monthly_totals = materialize(_compute_monthly_totals(facts))
    valid_facts = facts.filter(has_all_prices())
    agg_exprs = (
        F.min("first"),
        F.max("last"),
        F.collect_set("data_source_id"),
        sum_or_zero("n_left_out"),
    )
    min_ts, max_ts, source_ids, n_skipped = monthly_totals.agg(*agg_exprs).first()
    if min_ts is None:
        return n_skipped
    existing = filter_by_values(
        warehouse.facts_between(min_ts, max_ts), bar_type=bar_type
    )
    existing = existing.filter(F.col("data_source_id").isin(source_ids))
    if existing.isEmpty():
        warehouse.add(OHLCV_BAR, valid_facts)
        return n_skipped
    diffs = monthly_totals.join(
        _compute_monthly_totals(existing),
        [*_FACT_MONTH_KEY, "n_facts", "checksum"],
        "left_anti",
    )
    if not (
        pending_months := materialize(
            diffs.filter(F.col("n_facts") > 0).select(*_FACT_MONTH_KEY)
        )
    ).isEmpty():
        to_compare = (
            with_month(df).join(pending_months, _FACT_MONTH_KEY, "left_semi")
            for df in (valid_facts, existing)
        )
        warehouse.add(OHLCV_BAR, find_missing_facts(*to_compare))
    return n_skipped


def _compute_monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute each product-month's time range, fact count, timestamp checksum and count of rows missing a price."""
    ts = F.when(has_all_prices(), F.col("ts"))
    by_month = with_month(facts).groupBy(*_FACT_MONTH_KEY)
    return by_month.agg(
        F.min(ts).alias("first"),
        F.max(ts).alias("last"),
        F.count(ts).alias("n_facts"),
        F.sum(F.when(ts.isNotNull(), F.shiftright(F.xxhash64(ts), 22))).alias(
            "checksum"
        ),
        F.count_if(ts.isNull()).alias("n_left_out"),
    )


def _build_id_lookup(dimension: DataFrame, table: Table) -> DataFrame:
    """Map each name to its minimum id, with columns aliased to match the universe and the fact table."""
    return dimension.groupBy(F.col("name").alias(DIMENSIONS[table])).agg(
        F.min("id").alias(f"{table.name}_id")
    )
