"""Write planning for the three bar write modes.

``insert`` and ``replace`` operate on *units*. A unit is an instrument's full history of day bars, or one calendar day
of its minute or hour bars. ``merge`` upserts individual bars.

A strategy is chosen per stored partition. Those with the fewest incoming keys, up to the broadcast threshold in total,
use a *broadcast* join: their bars are never shuffled, and they are rewritten only if a bar is replaced or deleted. The
rest use a *shuffle* that sorts new and stored bars together. A large new day with a few late corrections therefore does
not shuffle the corrected years. With either strategy, each file covers a narrow instrument range for data skipping.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.clock import day_of
from barlake.functions.numbers import ohlcv_without_nan
from barlake.lake.store import TableChange, Partition, TableStore
from barlake.lake.tables import BARS, REJECTED_ROWS, UNIVERSE, with_period
from barlake.operators.bars import keep_latest
from barlake.schemas import (
    BAR_KEY,
    BAR_TYPES,
    DAY_BAR,
    INSTRUMENT_COLUMNS,
    OHLCV,
    SERIES_KEY,
)
from barlake.scratch import materialize
from barlake.session import get_broadcast_threshold

INSERT = "insert"
REPLACE = "replace"
MERGE = "merge"
MODES = (INSERT, REPLACE, MERGE)

BATCH_ORDER = ["batch_id", "row_no"]
UNIT_KEY = [*SERIES_KEY, "unit_day"]
UNIT_EXISTS = "unit_exists"
# The first and last period in which a unit is stored. They differ only for a daily history.
UNIT_SPAN_COLUMNS = ["first_period", "last_period"]

# Estimated broadcast size per unit and per bar, excluding the four string key columns.
_UNIT_ROW_BYTES = 64
_BAR_ROW_BYTES = 128

# Sort key for choosing between two versions of a bar. A bar with no batch has null batch columns and sorts as older.
_VERSION_COLUMNS = [*BATCH_ORDER, *OHLCV]

# Sentinel unit_day for a full daily history, so that units can be matched with an equi-join.
_FULL_HISTORY_SENTINEL = date(1970, 1, 1)


@dataclass(frozen=True)
class WritePlan:
    """The change to the bar table, and the rows rejected by an insert because their unit already exists."""

    change: TableChange
    refused: DataFrame | None = None


def validate_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; expected one of {', '.join(MODES)}"
        )
    return mode


def validate_rows(incoming: DataFrame, universe: DataFrame) -> DataFrame:
    """Replace NaN with null in incoming bars and add a rejection ``reason``, which is null for valid rows."""
    order_exprs = {
        name: F.zeroifnull(name) if name in incoming.columns else F.lit(0)
        for name in BATCH_ORDER
    }
    order_cols = [expr.cast("bigint").alias(name) for name, expr in order_exprs.items()]
    bars = incoming.select(
        *SERIES_KEY,
        F.col("ts").cast("timestamp_ntz"),
        *ohlcv_without_nan(),
        *order_cols,
    )
    registered = universe.select(
        *INSTRUMENT_COLUMNS, F.lit(True).alias("registered")
    ).distinct()
    reason = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(
            F.col("bar_type").isNull() | ~F.col("bar_type").isin(*BAR_TYPES),
            "unknown_bar_type",
        )
        .when(F.col("ts").isNull(), "missing_ts")
    )
    return (
        bars.join(registered, INSTRUMENT_COLUMNS, "left")
        .withColumn("reason", reason)
        .drop("registered")
    )


def resolve_batch_conflicts(
    valid_bars: DataFrame, mode: str
) -> tuple[DataFrame, DataFrame | None]:
    """Deduplicate all batches at once, with the same result as applying them sequentially.

    Returns one row per bar to write, and the rows rejected by an insert because an earlier batch contains their unit.
    """
    if mode == MERGE:
        return keep_latest(valid_bars, BAR_KEY, BATCH_ORDER), None
    bars = with_unit_day(valid_bars)
    selected_batch_id = F.min("batch_id") if mode == INSERT else F.max("batch_id")
    batch_per_unit = bars.groupBy(*UNIT_KEY).agg(selected_batch_id.alias("batch_id"))
    selected_bars = bars.join(batch_per_unit, batch_per_unit.columns, "left_semi").drop(
        "unit_day"
    )
    batch_conflicts = bars.join(
        batch_per_unit, batch_per_unit.columns, "left_anti"
    ).drop("unit_day")
    return keep_latest(selected_bars, BAR_KEY, ["row_no"]), (
        batch_conflicts if mode == INSERT else None
    )


def plan_batches(
    store: TableStore,
    incoming: DataFrame,
    mode: str,
    units_to_clear: DataFrame | None = None,
    keep_newer: bool = False,
) -> list[TableChange]:
    """Plan the table changes that write incoming batches and record rejected rows.

    With ``keep_newer``, a merge preserves stored bars that came from a later batch or row than the incoming version.
    """
    validated = materialize(validate_rows(incoming, store.read(UNIVERSE)))
    deduplicated, batch_conflicts = resolve_batch_conflicts(
        validated.filter(F.col("reason").isNull()).drop("reason"), validate_mode(mode)
    )
    plan = plan_write(
        store, materialize(deduplicated), mode, units_to_clear, keep_newer
    )
    rejected = validated.filter(F.col("reason").isNotNull())
    for conflicts in (batch_conflicts, plan.refused):
        if conflicts is not None:
            rejected = rejected.union(
                conflicts.withColumn("reason", F.lit(UNIT_EXISTS)).select(
                    *validated.columns
                )
            )
    return [plan.change, TableChange(REJECTED_ROWS, rejected)]


def plan_write(
    store: TableStore,
    bars: DataFrame,
    mode: str,
    units_to_clear: DataFrame | None = None,
    keep_newer: bool = False,
) -> WritePlan:
    """Plan writing valid, deduplicated bars. ``units_to_clear`` lists extra units to replace, by series and ``day``."""
    if units_to_clear is not None and mode != REPLACE:
        raise ValueError("only a replace can clear units")
    bars = with_unit_day(with_period(bars))
    if validate_mode(mode) == MERGE:
        return WritePlan(_plan_upsert(store, bars, keep_newer))

    units = bars.select(*UNIT_KEY)
    if units_to_clear is not None:
        units = units.unionByName(
            with_unit_day(units_to_clear, "day").select(*UNIT_KEY)
        )
    if mode == REPLACE:
        return WritePlan(replace_units(store, units, bars))
    if not (candidates := find_unit_partitions(store, units)):
        return WritePlan(TableChange(BARS, bars))
    existing_units = (
        with_unit_day(store.read(BARS, candidates)).select(*UNIT_KEY).distinct()
    )
    return WritePlan(
        TableChange(BARS, bars.join(existing_units, UNIT_KEY, "left_anti")),
        bars.join(existing_units, UNIT_KEY, "left_semi"),
    )


def replace_units(store: TableStore, units: DataFrame, bars: DataFrame) -> TableChange:
    """Plan replacing all stored bars of the given units with ``bars``, which must have a ``period`` column.

    If ``units`` includes ``UNIT_SPAN_COLUMNS`` (null for units not yet stored), the scan to locate their bars is skipped.
    It must then be materialized with one row per unit, because it is read several times as is.
    """
    stored_periods = (
        _explode_unit_periods(units)
        if set(UNIT_SPAN_COLUMNS) <= set(units.columns)
        else None
    )
    units = with_period(
        (
            units.select(*UNIT_KEY).distinct()
            if stored_periods is None
            else units.select(*UNIT_KEY)
        ),
        "unit_day",
    )
    size_estimates = (
        _estimate_broadcast_sizes(units, _UNIT_ROW_BYTES)
        if (known_partitions := store.partitions_ever(BARS))
        else {}
    )
    if not (
        candidates := _find_partitions_for_unit_periods(
            store, known_partitions, size_estimates
        )
    ):
        return TableChange(BARS, _ensure_range_partitioned(bars), is_spread=True)
    if stored_periods is None:
        units = materialize(units)
    broadcast_periods = _select_broadcastable_partitions(
        store, size_estimates, set(map(_unit_period, candidates))
    )
    if partitions_to_shuffle := {
        partition
        for partition in candidates
        if _unit_period(partition) not in broadcast_periods
    }:
        retained_bars = with_unit_day(store.read(BARS, partitions_to_shuffle)).join(
            units.select(*UNIT_KEY), UNIT_KEY, "left_anti"
        )
        bars = retained_bars.unionByName(bars, allowMissingColumns=True)
    broadcast_keys = units.filter(_partition_filter(broadcast_periods)).select(
        *UNIT_KEY
    )
    if stored_periods is None:
        stored_periods = _broadcast_join_stored_bars(
            store, candidates - partitions_to_shuffle, broadcast_keys, "left_semi"
        )
    affected_partitions = (
        store.partitions_touched(BARS, stored_periods) - partitions_to_shuffle
    )
    output_bars = _broadcast_join_stored_bars(
        store, affected_partitions, broadcast_keys, "left_anti"
    ).unionByName(_ensure_range_partitioned(bars), allowMissingColumns=True)
    return TableChange(
        BARS, output_bars, affected_partitions | partitions_to_shuffle, is_spread=True
    )


def read_units(store: TableStore, units: DataFrame, whole: set[Partition]) -> DataFrame:
    """Read the stored bars of the given units. ``whole`` lists partitions known to contain no other units.

    These and the broadcast-joined partitions are read without a shuffle, preserving their range partitioning. Their
    bars are flagged with ``is_spread`` so that :func:`replace_units` does not repartition them.
    """
    units = with_period(units.select(*UNIT_KEY), "unit_day")
    size_estimates = _estimate_broadcast_sizes(units, _UNIT_ROW_BYTES)
    candidates = _find_partitions_for_unit_periods(
        store, store.partitions_ever(BARS), size_estimates
    )
    partitions_to_filter = candidates - whole
    broadcast_periods = _select_broadcastable_partitions(
        store, size_estimates, set(map(_unit_period, partitions_to_filter))
    )
    broadcast_partitions = {
        partition
        for partition in partitions_to_filter
        if _unit_period(partition) in broadcast_periods
    }

    full_partition_bars = with_unit_day(store.read(BARS, candidates & whole)).dropna(
        subset=UNIT_KEY
    )
    broadcast_joined = _broadcast_join_stored_bars(
        store,
        broadcast_partitions,
        units.filter(_partition_filter(broadcast_periods)).select(*UNIT_KEY),
        "left_semi",
    )
    shuffle_joined = with_unit_day(
        store.read(BARS, partitions_to_filter - broadcast_partitions)
    ).join(units.select(*UNIT_KEY), UNIT_KEY, "left_semi")
    unshuffled = full_partition_bars.unionByName(broadcast_joined).withColumn(
        "is_spread", F.lit(True)
    )
    return unshuffled.unionByName(shuffle_joined, allowMissingColumns=True)


def find_unit_partitions(store: TableStore, units: DataFrame) -> set[Partition]:
    """Find the stored partitions that may contain bars of the given units. A daily history may span any year."""
    if not (known_partitions := store.partitions_ever(BARS)):
        return known_partitions
    return _find_partitions_for_unit_periods(
        store,
        known_partitions,
        _estimate_broadcast_sizes(with_period(units, "unit_day"), _UNIT_ROW_BYTES),
    )


def with_unit_day(df: DataFrame, ts_col: Column | str = "ts") -> DataFrame:
    """Add the ``unit_day`` column, which identifies a bar's unit within its series."""
    return df.withColumn(
        "unit_day",
        F.when(F.col("bar_type") == DAY_BAR, _FULL_HISTORY_SENTINEL).otherwise(
            day_of(ts_col)
        ),
    )


def _plan_upsert(store: TableStore, bars: DataFrame, keep_newer: bool) -> TableChange:
    """Plan an upsert, skipping broadcast-joined partitions with no new or changed bars, as after a repeated download.

    ``keep_newer`` needs no extra scan: versions are compared in the existing join or deduplication step.
    """
    bars = bars.to(StructType.fromDDL(BARS.schema))
    size_estimates = _estimate_broadcast_sizes(bars, _BAR_ROW_BYTES)
    if not (candidates := store.stored_among(BARS, size_estimates)):
        return TableChange(BARS, bars)
    broadcast_partitions = _select_broadcastable_partitions(
        store, size_estimates, candidates
    )
    broadcast_bars = bars.filter(_partition_filter(broadcast_partitions))
    version = F.struct(*_VERSION_COLUMNS)
    partitions_to_shuffle = candidates - broadcast_partitions
    matched = store.read(BARS, broadcast_partitions).join(
        F.broadcast(broadcast_bars.select(*BAR_KEY, version.alias("new"))), BAR_KEY
    )
    if keep_newer:
        matched = materialize(
            matched.select(*BAR_KEY, "period", (version >= F.col("new")).alias("stays"))
        )
        updates = matched.filter(~F.col("stays"))
        stale_updates = matched.filter("stays")
        affected_partitions = store.partitions_touched(BARS, updates)
        bars_to_upsert = bars.join(
            F.broadcast(stale_updates.select(*BAR_KEY)), BAR_KEY, "left_anti"
        )
    else:
        match_stats = _collect_partition_stats(
            matched, n_same=F.count_if(version.eqNullSafe(F.col("new")))
        )
        unchanged = {
            partition
            for partition, stats in match_stats.items()
            if stats.n_same == size_estimates[partition].n_keys
        }
        updates = broadcast_bars
        affected_partitions = set(match_stats) - unchanged
        bars_to_upsert = bars.filter(~_partition_filter(unchanged))

    retained_bars = _broadcast_join_stored_bars(
        store, affected_partitions, updates.select(*BAR_KEY), "left_anti"
    )
    upserted_bars = _upsert_by_range_shuffle(
        store,
        partitions_to_shuffle,
        bars_to_upsert,
        _VERSION_COLUMNS if keep_newer else ["is_new"],
    )
    return TableChange(
        BARS,
        retained_bars.unionByName(upserted_bars, allowMissingColumns=True),
        affected_partitions | partitions_to_shuffle,
        is_spread=True,
    )


def _upsert_by_range_shuffle(
    store: TableStore, partitions: set[Partition], bars: DataFrame, order_by: list[str]
) -> DataFrame:
    """Upsert a large batch without a join: the range shuffle for the file layout co-locates new and stored versions.

    The version that sorts last by ``order_by`` is kept.
    """
    if not partitions:
        return BARS.spread(bars)
    combined = store.read(BARS, partitions).unionByName(
        bars.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    version_rank = F.row_number().over(
        Window.partitionBy(*BARS.order).orderBy(*map(F.desc, order_by))
    )
    return (
        BARS.spread(combined).withColumn("age", version_rank).filter(F.col("age") == 1)
    )


def _ensure_range_partitioned(bars: DataFrame) -> DataFrame:
    """Range-partition the bars not flagged ``is_spread``. This scans them twice, first to sample the range bounds."""
    if "is_spread" not in bars.columns:
        return BARS.spread(bars)
    return bars.filter("is_spread").union(
        BARS.spread(bars.filter(F.col("is_spread").isNull()))
    )


def _explode_unit_periods(units: DataFrame) -> DataFrame:
    periods = F.explode(F.sequence(*UNIT_SPAN_COLUMNS, F.expr("INTERVAL 1 YEAR")))
    return units.select("source", "bar_type", periods.alias("period"))


def _broadcast_join_stored_bars(
    store: TableStore, partitions: set[Partition], keys: DataFrame, how: str
) -> DataFrame:
    """Join stored bars to keys known to fit the broadcast threshold, preserving the bars' range partitioning."""
    return with_unit_day(store.read(BARS, partitions)).join(
        F.broadcast(keys), keys.columns, how
    )


def _estimate_broadcast_sizes(keys: DataFrame, row_bytes: int) -> dict[Partition, Row]:
    """Return the key count (``n_keys``) and estimated broadcast size (``n_bytes``) for each partition."""
    n_bytes = F.octet_length(F.concat_ws("", *SERIES_KEY)) + row_bytes
    return _collect_partition_stats(keys, n_keys=F.count("*"), n_bytes=F.sum(n_bytes))


def _select_broadcastable_partitions(
    store: TableStore,
    size_estimates: Mapping[Partition, Row],
    partitions: set[Partition],
) -> set[Partition]:
    """Select as many partitions as possible whose combined keys fit within the broadcast threshold."""
    sorted_partitions = sorted(
        partitions, key=lambda partition: (size_estimates[partition].n_bytes, partition)
    )
    cumulative_bytes = accumulate(
        size_estimates[partition].n_bytes for partition in sorted_partitions
    )
    threshold = get_broadcast_threshold(store.spark)
    return {
        partition
        for partition, total in zip(sorted_partitions, cumulative_bytes)
        if total <= threshold
    }


def _collect_partition_stats(
    df: DataFrame, **aggregations: Column
) -> dict[Partition, Row]:
    grouped = df.groupBy("source", "bar_type", F.col("period").cast("string"))
    return {
        row[:3]: row
        for row in grouped.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        ).collect()
    }


def _partition_filter(partitions: Collection[Partition]) -> Column:
    return F.concat_ws("/", *BARS.partition_by).isin(sorted(map("/".join, partitions)))


def _find_partitions_for_unit_periods(
    store: TableStore, known_partitions: set[Partition], periods: Collection[Partition]
) -> set[Partition]:
    return store.stored_among(
        BARS,
        {
            partition
            for partition in known_partitions
            if _unit_period(partition) in periods
        },
    )


def _unit_period(partition: Partition) -> Partition:
    """Map a bar partition to the partition key derived from its units' ``unit_day``."""
    source, bar_type, period = partition
    return (
        source,
        bar_type,
        _FULL_HISTORY_SENTINEL.isoformat() if bar_type == DAY_BAR else period,
    )
