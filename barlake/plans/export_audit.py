"""Reconciliation of a star schema against the lake.

Exports are append-only, so the warehouse drifts from the lake whenever a refresh corrects or deletes exported bars.
The audit reports where it has drifted and by how much. It modifies neither the lake nor the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.numbers import ohlcv_without_nan
from barlake.operators.selection import filter_by_values
from barlake.operators.universe import filter_registered
from barlake.plans.export import has_all_prices, read_facts, with_month
from barlake.plans.warehouse import Warehouse
from barlake.schemas import OHLCV, check_bar_type
from barlake.scratch import materialize

COUNT_COLUMNS = ("n_bars", "n_facts", "n_missing", "n_stale", "n_orphaned")

_MONTH_KEY = ["source", "product", "bar_type", "month"]


def audit_export(
    bars: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    source: str | None = None,
    bar_type: str | None = None,
) -> DataFrame:
    """Reconcile stored facts against the bars eligible for export, optionally filtered by source and bar type.

    Returns one row per ``source``, ``product``, ``bar_type`` and ``month`` present on either side. ``n_bars`` and
    ``n_facts`` are the row counts. ``n_missing`` counts bars with no fact at their timestamp, ``n_stale`` counts bars
    whose fact has different values, and ``n_orphaned`` counts facts with no bar. A symbol listed under two asset types
    needs two facts, and exact matches are paired first.

    Both sides are aggregated to a monthly checksum during the scan. Only months present on both sides with mismatched
    checksums are shuffled and compared row by row.
    """
    if bar_type is not None:
        check_bar_type(bar_type)
    expected = (
        filter_registered(bars, universe)
        .filter(has_all_prices())
        .withColumn("product", F.col("symbol"))
    )
    combined = _with_sign(expected, 1).union(_with_sign(read_facts(warehouse), -1))
    combined = with_month(filter_by_values(combined, source=source, bar_type=bar_type))
    sign = F.col("sign")
    counts = F.count_if(sign > 0).alias("n_bars"), F.count_if(sign < 0).alias("n_facts")
    checksum = F.sum(sign * F.shiftright(F.xxhash64("ts", *OHLCV), 22)).alias(
        "checksum"
    )
    totals = materialize(combined.groupBy(*_MONTH_KEY).agg(*counts, checksum))
    min_count = F.least("n_bars", "n_facts")

    is_mismatched = (min_count > 0) & (
        (F.col("n_bars") != F.col("n_facts")) | (F.col("checksum") != 0)
    )
    to_compare = combined.join(
        materialize(totals.filter(is_mismatched).select(*_MONTH_KEY)),
        _MONTH_KEY,
        "left_semi",
    )
    counts_by_value = (
        to_compare.repartition(*_MONTH_KEY)
        .groupBy(*_MONTH_KEY, "ts", *OHLCV)
        .agg(*counts)
    )
    ts_matches = counts_by_value.groupBy(*_MONTH_KEY, "ts").agg(
        F.least(F.sum("n_bars"), F.sum("n_facts")).alias("n_paired"),
        F.sum(min_count).alias("n_equal"),
    )
    matches = ts_matches.groupBy(*_MONTH_KEY).agg(
        F.sum("n_paired").alias("n_paired"), F.sum("n_equal").alias("n_equal")
    )

    n_paired = F.coalesce("n_paired", min_count)
    n_equal = F.coalesce("n_equal", min_count)
    drift = {
        "n_missing": F.col("n_bars") - n_paired,
        "n_stale": n_paired - n_equal,
        "n_orphaned": F.col("n_facts") - n_paired,
    }
    return (
        totals.join(matches, _MONTH_KEY, "left")
        .withColumns(drift)
        .select(*_MONTH_KEY, *COUNT_COLUMNS)
    )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        "source",
        "product",
        "bar_type",
        "ts",
        *ohlcv_without_nan(),
        F.lit(sign).alias("sign"),
    )
