"""The instrument universe: each source's instrument list (*menu*), one row per entry, ordered by ``menu_pos``.

A list may contain duplicates, so joins either use :func:`get_distinct_instruments` or are semi joins. There are no
broadcast hints here: the universe grows with the data, so Spark decides whether to broadcast it based on its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.ordered import with_range_partition, number_rows
from barlake.schemas import DAILY_VENDOR, EXCHANGES, INSTRUMENT_COLUMNS

# The suffix that the daily vendor appends to currency pair symbols.
FX_SUFFIX = "=X"

_MENU_SCHEMA = pa.schema(
    {
        "asset_type": pa.string(),
        "symbol": pa.string(),
        "menu_pos": pa.int64(),
        "vendor_symbol": pa.string(),
    }
)


def menu_from_lists(
    spark: SparkSession,
    symbols_by_type: Mapping[str, Sequence[str]],
    vendor_symbols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build an instrument list from a mapping of asset type to symbols, with optional exchange-specific symbols."""
    symbol_map = vendor_symbols or {}
    entries = [
        {
            "asset_type": asset_type,
            "symbol": symbol,
            "menu_pos": position,
            "vendor_symbol": symbol_map.get(symbol),
        }
        for asset_type, symbols in symbols_by_type.items()
        for position, symbol in enumerate(symbols)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries, _MENU_SCHEMA))


def menu_from_tickers(tickers: DataFrame, asset_type: str) -> DataFrame:
    """Build an instrument list of distinct ``ticker`` values, ordered by first occurrence (``path``, ``row_no``)."""
    first_seen = (
        tickers.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(F.min(F.struct("path", "row_no")).alias("seen"))
    )
    return first_seen.orderBy("seen").select(
        F.lit(asset_type).alias("asset_type"),
        F.col("ticker").alias("symbol"),
        F.monotonically_increasing_id().alias("menu_pos"),
        F.lit(None).cast("string").alias("vendor_symbol"),
    )


def get_distinct_instruments(universe: DataFrame) -> DataFrame:
    """Deduplicate to one row per instrument, keeping the minimum ``vendor_symbol``."""
    return universe.groupBy(*INSTRUMENT_COLUMNS).agg(
        F.min("vendor_symbol").alias("vendor_symbol")
    )


def filter_registered(df: DataFrame, universe: DataFrame) -> DataFrame:
    return df.join(
        universe.select(*INSTRUMENT_COLUMNS), INSTRUMENT_COLUMNS, "left_semi"
    )


def map_vendor_symbols(instruments: DataFrame) -> DataFrame:
    """Map each instrument to the ``external_symbol`` its vendor uses. A missing mapping is null, with no fallback."""
    source, symbol = F.col("source"), F.col("symbol")
    external = (
        F.when(source.isin(*EXCHANGES), F.col("vendor_symbol"))
        .when(
            (source == DAILY_VENDOR) & (F.col("asset_type") == "fx"),
            F.concat(symbol, F.lit(FX_SUFFIX)),
        )
        .otherwise(symbol)
    )
    return instruments.select(
        *INSTRUMENT_COLUMNS,
        external.alias("external_symbol"),
        external.isNotNull().alias("mapped"),
    )


def build_nested_menus(universe: DataFrame) -> DataFrame:
    """Collect an ordered symbol array per source and asset type. For display only; use the flat universe in joins."""
    symbol_lists = universe.groupBy("source", "asset_type").agg(
        F.sort_array(F.collect_list(F.struct("menu_pos", "symbol")))["symbol"].alias(
            "symbols"
        ),
        F.count("*").alias("n_entries"),
    )
    return symbol_lists.withColumn(
        "n_distinct", F.size(F.array_distinct("symbols")).cast("bigint")
    )


def find_unregistered(incoming: DataFrame, universe: DataFrame) -> DataFrame:
    """Return incoming instruments missing from the universe, with the first unmatched key column as the reason."""
    unregistered = (
        incoming.groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
        .join(universe, INSTRUMENT_COLUMNS, "left_anti")
    )
    known = universe.groupBy("source").agg(
        F.collect_set("asset_type").alias("asset_types")
    )
    reason = (
        F.when(F.col("asset_types").isNull(), "unknown_source")
        .when(
            ~F.array_contains("asset_types", F.col("asset_type")), "unknown_asset_type"
        )
        .otherwise("unknown_symbol")
    )
    return unregistered.join(known, "source", "left").select(
        *INSTRUMENT_COLUMNS, reason.alias("reason"), "n_rows", "n_batches"
    )


def build_menu_additions(
    universe: DataFrame, requested: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the distinct requested instruments missing from the universe, positioned at the end of their list.

    They are ordered by the ``order_by`` values of their first occurrence. Those columns are included in the result.
    """
    missing = (
        requested.join(universe, INSTRUMENT_COLUMNS, "left_anti")
        .groupBy(*INSTRUMENT_COLUMNS)
        .agg(F.min(F.struct(*order_by)).alias("first"))
        .select(*INSTRUMENT_COLUMNS, "first.*")
    )
    list_keys = ["source", "asset_type"]
    last_positions = universe.groupBy(*list_keys).agg(
        F.max("menu_pos").alias("last_pos")
    )
    return (
        number_rows(
            with_range_partition(missing, list_keys, order_by),
            list_keys,
            order_by,
            F.col("range_no"),
            "place",
        )
        .join(last_positions, list_keys, "left")
        .select(
            *INSTRUMENT_COLUMNS,
            *order_by,
            (F.coalesce("last_pos", F.lit(-1)) + F.col("place")).alias("menu_pos"),
        )
    )
