"""Incrementally sync a lake to a replica, copying only the data that differs.

Both lakes are aggregated to one checksum per unit of bars before any shuffle, so the comparison costs one scan of each.
The job keeps no state between syncs, so it also repairs out-of-band changes to the replica.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.errors import LakeError, VerificationError
from barlake.lake.store import TableChange, Partition, TableStore
from barlake.lake.tables import (
    BARS,
    DERIVED_BARS,
    FEATURES,
    UNIVERSE,
    Table,
    with_period,
)
from barlake.lake.writes import (
    UNIT_KEY,
    UNIT_SPAN_COLUMNS,
    find_unit_partitions,
    read_units,
    replace_units,
    with_unit_day,
)
from barlake.schemas import OHLCV, SERIES_KEY
from barlake.scratch import materialize, temporary_tables
from barlake.session import run_concurrently

ADDED, REMOVED, KEPT, REPLACED = STATUSES = ("added", "removed", "kept", "replaced")

# These tables are small or fully rebuilt, so they are compared and copied at the partition level.
_PARTITION_COPY_TABLES = (UNIVERSE, DERIVED_BARS, FEATURES)


@dataclass(frozen=True)
class SyncReport:
    """The sync ``status`` of all ``units`` in either lake, and the partitions ``copied`` for each of the other tables."""

    units: DataFrame
    copied: dict[str, set[Partition]]

    def by_series(self) -> DataFrame:
        counts = (
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        )
        return self.units.groupBy(*SERIES_KEY).agg(*counts)


def sync_lake(
    spark: SparkSession, origin_root: str, replica_root: str, allow_empty: bool = False
) -> SyncReport:
    """Sync bars, derived bars, menus and features from the origin to a replica. The origin is never modified.

    Bars are compared by timestamp and values, treating NaN and null as equal. Rewritten data is read back, and
    ``VerificationError`` is raised if it differs from the origin. Logs are not synced.
    An empty origin usually indicates a mistyped path and would clear the replica, so it requires ``allow_empty``.
    """
    origin = TableStore(spark, origin_root)
    replica = TableStore(spark, replica_root)
    if not (allow_empty or origin.partitions(UNIVERSE) or origin.partitions(BARS)):
        raise LakeError(f"there is no lake in {origin_root}")
    units = materialize(
        _compare_units(
            _compute_unit_checksums(origin.read(BARS)),
            _compute_unit_checksums(replica.read(BARS)),
        )
    )
    with temporary_tables():
        changed = materialize(units.filter(F.col("status") != KEPT).drop("checksum"))
        if not changed.isEmpty():
            units_to_copy = changed.filter(F.col("status") != REMOVED).select(*UNIT_KEY)
            # Partitions that never existed in the replica can be read in full, since all their bars must be copied.
            bars = read_units(
                origin,
                units_to_copy,
                whole=origin.partitions_ever(BARS) - replica.partitions_ever(BARS),
            )
            replica.write(replace_units(replica, changed, bars))
            _verify_bars(replica, units, changed)
    copied = run_concurrently(
        spark,
        lambda table: _copy_partitions(origin, replica, table),
        _PARTITION_COPY_TABLES,
    )
    statuses = units.select(*UNIT_KEY, "status")
    return SyncReport(
        statuses,
        {
            table.name: partitions
            for table, partitions in zip(_PARTITION_COPY_TABLES, copied)
        },
    )


def _compute_unit_checksums(bars: DataFrame) -> DataFrame:
    """Compute each unit's row count, 128-bit hash and period range.

    Spark's hash skips nulls, so null values are hashed as NaN.
    """
    values = [F.coalesce(name, F.lit(math.nan)) for name in OHLCV]
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(salt), "ts", *values)).alias(salt)
        for salt in ("high", "low")
    )
    checksum = F.struct(F.count("*").alias("n_bars"), *hash_parts).alias("checksum")
    period_bounds = (
        agg_fn("period").alias(name)
        for name, agg_fn in zip(UNIT_SPAN_COLUMNS, (F.min, F.max))
    )
    return with_unit_day(bars).groupBy(*UNIT_KEY).agg(checksum, *period_bounds)


def _compare_units(origin: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each unit's sync ``status``, its ``checksum`` in the origin and its period range in the replica."""
    expected = F.col("checksum")
    actual = F.col("held")
    status = (
        F.when(actual.isNull(), ADDED)
        .when(expected.isNull(), REMOVED)
        .when(expected == actual, KEPT)
        .otherwise(REPLACED)
    )
    joined = origin.select(*UNIT_KEY, "checksum").join(
        replica.withColumnRenamed("checksum", "held"), UNIT_KEY, "full"
    )
    return joined.select(
        *UNIT_KEY, status.alias("status"), "checksum", *UNIT_SPAN_COLUMNS
    )


def _verify_bars(replica: TableStore, units: DataFrame, changed: DataFrame) -> None:
    """Verify all units in partitions the sync may have rewritten. The other partitions are already known to match."""
    rewritten = with_period(units, "unit_day").join(
        with_period(changed, "unit_day"), [*BARS.partition_by], "left_semi"
    )
    replica_checksums = _compute_unit_checksums(
        replica.read(BARS, find_unit_partitions(replica, changed))
    )
    comparison = _compare_units(rewritten.dropna(subset="checksum"), replica_checksums)
    if n_mismatched := comparison.filter(F.col("status") != KEPT).count():
        raise VerificationError(
            f"after the sync, {n_mismatched} units of the replica differ from the origin"
        )


def _copy_partitions(
    origin: TableStore, replica: TableStore, table: Table
) -> set[Partition]:
    expected = _compute_partition_checksums(origin, table)
    actual = _compute_partition_checksums(replica, table)
    changed = {
        partition
        for partition in {*expected, *actual}
        if expected.get(partition) != actual.get(partition)
    }
    for partitions in _group_partitions_for_read(table, changed):
        replica.write(TableChange(table, origin.read(table, partitions), partitions))
    if changed and _compute_partition_checksums(replica, table) != expected:
        raise VerificationError(
            f"after the sync, the replica's {table.name} differ from the origin"
        )
    return changed


def _compute_partition_checksums(
    store: TableStore, table: Table
) -> dict[Partition, tuple]:
    """Return each partition's schema, row count and hash. Row hashes are summed so duplicates do not cancel out."""
    checksums = {}
    for partitions in _group_partitions_for_read(table, store.partitions(table)):
        df = store.read(table, partitions)
        hash_sum_expr = F.sum(
            F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
        )
        for *partition_values, n_rows, hash_sum in (
            df.groupBy(*table.partition_by).agg(F.count("*"), hash_sum_expr).collect()
        ):
            checksums[tuple(partition_values)] = df.schema.json(), n_rows, hash_sum
    return checksums


def _group_partitions_for_read(
    table: Table, partitions: set[Partition]
) -> list[set[Partition]]:
    return (
        [{partition} for partition in partitions]
        if table.extra_columns or not partitions
        else [partitions]
    )
