"""Read and write the menus (instrument lists), bars and features of multiple sources under one root directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.errors import LakeError, SourceExistsError, UnknownSourceError
from barlake.functions.clock import DateTimeLike, as_datetime, day_of
from barlake.lake import tables, writes
from barlake.lake.store import TableChange, WriteRun, TableStore
from barlake.operators import coverage, selection
from barlake.operators.features import (
    Feature,
    apply_features,
    as_feature_table,
    summarize_features,
    feature_names,
    merge_features,
    screen_by_feature,
)
from barlake.operators.universe import (
    build_menu_additions,
    menu_from_lists,
    filter_registered,
)
from barlake.schemas import (
    BAR_COLUMNS,
    DAY_BAR,
    INSTRUMENT_COLUMNS,
    OHLCV,
    SERIES_KEY,
    check_bar_type,
)
from barlake.scratch import materialize, temporary_tables

# Symbols by asset type, or a DataFrame of asset_type, symbol, menu_pos and, for an exchange, vendor_symbol.
UniverseSpec = Mapping[str, Sequence[str]] | DataFrame


@dataclass(frozen=True)
class WriteReport:
    """The log records produced by a single write."""

    store: TableStore
    run: WriteRun

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows, each with its ``reason``."""
        return self.store.read_runs(tables.REJECTED_ROWS, self.run)

    @property
    def refused_units(self) -> DataFrame:
        """The units rejected by an insert, per batch. ``day`` is null for a daily history."""
        day = F.when(F.col("bar_type") != DAY_BAR, day_of("ts")).alias("day")
        conflicts = selection.filter_by_values(self.rejected, reason=writes.UNIT_EXISTS)
        return conflicts.groupBy(*SERIES_KEY, day, "batch_id").agg(
            F.count("*").alias("n_rows")
        )


class Lake:
    """Reads and writes the lake in the ``root`` directory, which need not exist yet.

    Reads are lazy and return no rows for an instrument or day without data. Every write is atomic. Jobs may write
    different sources concurrently, but each source supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def adopt(
        self, *, universe: DataFrame | None = None, bars: DataFrame | None = None
    ) -> Lake:
        """Initialize an empty lake from tables that already match its schemas, such as a copy of another lake."""
        if self.sources() or self.store.partitions(tables.BARS):
            raise LakeError("only an empty lake can adopt tables")
        bars = None if bars is None else tables.with_period(bars.select(*BAR_COLUMNS))
        self.store.write(
            TableChange(tables.UNIVERSE, universe), TableChange(tables.BARS, bars)
        )
        return self

    # Sources and their menus

    def sources(self) -> list[str]:
        """List the sources that have a menu."""
        return sorted(source for (source,) in self.store.partitions(tables.UNIVERSE))

    def require_source(self, source: str) -> None:
        if source not in self.sources():
            raise UnknownSourceError(f"the lake has no source {source!r}")

    def require_new_source(self, source: str) -> None:
        if source in self.sources():
            raise SourceExistsError(f"the lake already has the source {source!r}")

    def universe(self, source: str | None = None) -> DataFrame:
        """Return the menu entries, optionally filtered by source."""
        return self._read(tables.UNIVERSE, source)

    def menu_rows(self, source: str, menu: UniverseSpec) -> DataFrame:
        """Convert a source's menu to the universe table schema."""
        entries = (
            menu if isinstance(menu, DataFrame) else menu_from_lists(self.spark, menu)
        )
        return entries.withColumn("source", F.lit(source)).to(
            StructType.fromDDL(tables.UNIVERSE.schema)
        )

    def register(self, source: str, menu: UniverseSpec) -> None:
        """Register a source with its menu. Raises :class:`SourceExistsError` if the source already exists."""
        self.require_new_source(source)
        self.store.write(TableChange(tables.UNIVERSE, self.menu_rows(source, menu)))

    def replace_menu(self, source: str, menu: UniverseSpec) -> None:
        """Overwrite a source's menu without affecting its bars or other sources."""
        self.require_source(source)
        self.store.write(
            TableChange(tables.UNIVERSE, self.menu_rows(source, menu), {(source,)})
        )

    def extend_menus(
        self, instruments: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Append unregistered instruments to their menus, sorted by ``order_by``, and return the new entries."""
        additions = materialize(
            build_menu_additions(self.universe(), instruments, order_by)
        )
        self.store.write(TableChange(tables.UNIVERSE, additions))
        return additions

    def summary(
        self,
        source: str | None = None,
        bar_type: str | None = None,
        derived: bool = False,
    ) -> DataFrame:
        """Summarize instruments per asset type and the stored time range, optionally for one source and bar type."""
        if source is not None:
            self.require_source(source)
        bars = self.bars(source, bar_type, derived=derived)
        return coverage.summarize_sources(self.universe(source), bars, source, bar_type)

    def drop_source(self, source: str, *, confirm: bool = False) -> list[str]:
        """Permanently drop a source's menu, bars of every kind, features, logs and rejected rows.

        Only files written by this instance are deleted. The library never deletes files from earlier sessions: their
        directories are no longer part of the lake, and their paths are returned for the lake's owner to delete.
        """
        partitions_by_table = {
            table: self.store.partitions(table, source)
            for table in tables.TABLES_BY_SOURCE
        }
        if not any(partitions_by_table.values()):
            raise UnknownSourceError(f"the lake has no source {source!r}")
        if confirm is not True:
            raise LakeError(
                f"deleting the source {source!r} cannot be undone and must be confirmed"
            )
        changes = [
            TableChange(table, None, partitions)
            for table, partitions in partitions_by_table.items()
        ]
        matches_source = F.col("source").eqNullSafe(source)
        if not self.rejected_rows().filter(matches_source).isEmpty():
            changes.append(
                TableChange(
                    tables.REJECTED_ROWS,
                    self.rejected_rows().filter(~matches_source),
                    {()},
                )
            )
        orphaned_paths = []
        for change in self.store.write(*changes).changes:
            prefix = [source] if change.table.partition_by else []
            self.store.remove_own_replaced(
                change.table, self.store.writes(change.table, *prefix)
            )
            self.store.remove_own_emptied(change.table, *prefix)
            orphaned_paths += self.store.unused_folders(change.table, *prefix)
        return orphaned_paths

    def compact(self) -> None:
        """Compact the small files left by writes, streams and logs. Rows are unchanged, but no job may be writing."""
        for table in tables.ALL_TABLES:
            if fragmented := {
                partition
                for partition, folders in self.store.folders(table).items()
                if len(folders) > 1
            }:
                self.store.write(
                    TableChange(
                        table,
                        self.store.read(table, fragmented).hint("rebalance"),
                        fragmented,
                    )
                )

    def unused_paths(self) -> list[str]:
        """List paths orphaned by partition overwrites and aborted runs. Delete them only while no job uses the lake."""
        return [
            folder
            for table in tables.ALL_TABLES
            for folder in self.store.unused_folders(table)
        ]

    # Reading bars

    def bars(
        self,
        source: str | None = None,
        bar_type: str | None = None,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
        derived: bool = False,
    ) -> DataFrame:
        """Read all instruments' bars from ``start`` to ``end`` inclusive, optionally for one source and bar type.

        With ``derived``, read the hour and day bars rolled up from minute bars instead of the vendor-supplied bars.
        """
        if bar_type is not None:
            check_bar_type(bar_type)
        if derived:
            derived_bars = selection.filter_by_values(
                self.store.read(tables.DERIVED_BARS), source=source, bar_type=bar_type
            )
            return selection.filter_time_range(derived_bars, start, end).select(
                *BAR_COLUMNS
            )
        candidates = self.store.partitions_ever(
            tables.BARS, *takewhile(lambda value: value is not None, (source, bar_type))
        )
        start_date = date.min if start is None else as_datetime(start).date()
        end_date = date.max if end is None else as_datetime(end).date()
        partitions = {
            (partition_source, partition_bar_type, period)
            for partition_source, partition_bar_type, period in candidates
            if bar_type in (None, partition_bar_type)
            and (
                start is None
                or period
                >= tables.get_partition_period(
                    partition_bar_type, start_date
                ).isoformat()
            )
            and (end is None or period <= end_date.isoformat())
        }
        return selection.filter_time_range(
            self.store.read(tables.BARS, partitions), start, end
        ).select(*BAR_COLUMNS)

    def read(
        self,
        source: str,
        symbol: str,
        *,
        asset_type: str = "stock",
        bar_type: str = DAY_BAR,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
        day: DateTimeLike | None = None,
        columns: Sequence[str] = ("ts", *OHLCV),
        ordered: bool = False,
        derived: bool = False,
    ) -> DataFrame:
        """Read one instrument's bars from ``start`` to ``end``, or for a full ``day``, which overrides the range.

        A date-only bound is interpreted as midnight. With ``ordered``, bars are sorted by timestamp and numbered in
        ``row_no``.
        """
        if day is not None:
            start, end = (
                datetime.combine(as_datetime(day), bound)
                for bound in (time.min, time.max)
            )
        bars = self.bars(source, bar_type, start, end, derived)
        bars = selection.filter_by_values(bars, asset_type=asset_type, symbol=symbol)
        if ordered:
            return selection.select_columns(
                selection.number_by_time(bars), columns, ["row_no"]
            ).orderBy("row_no")
        return selection.select_columns(bars, columns)

    def read_many(
        self,
        source: str,
        symbols: Sequence[str] | DataFrame,
        *,
        asset_type: str | None = "stock",
        bar_type: str = DAY_BAR,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
        columns: Sequence[str] = ("ts", *OHLCV),
        screen: str | Column | None = None,
        derived: bool = False,
    ) -> DataFrame:
        """Read bars for multiple instruments in long format, optionally screening instruments by a stored feature."""
        bars = selection.filter_by_values(
            self.bars(source, bar_type, start, end, derived), asset_type=asset_type
        )
        bars = selection.restrict_to_symbols(bars, symbols)
        if screen is not None:
            bars = screen_by_feature(bars, self.features(source), screen)
        return selection.select_columns(bars, columns, keep=INSTRUMENT_COLUMNS)

    # Writing bars

    def write(
        self,
        bars: DataFrame,
        mode: str = writes.MERGE,
        units_to_clear: DataFrame | None = None,
    ) -> WriteReport:
        """Write bars for any mix of instruments and bar types.

        ``merge`` upserts entire rows by series and timestamp. ``replace`` overwrites each unit present in ``bars``
        and empties those listed in ``units_to_clear``. ``insert`` rejects units that already exist.
        Optional ``batch_id`` and ``row_no`` columns order the input: batches are applied sequentially, and the last
        row per bar is kept within each batch. Rows with an unregistered instrument, an unknown bar type or a null
        timestamp are rejected and reported.
        """
        writes.validate_mode(mode)
        with temporary_tables():
            return WriteReport(
                self.store,
                self.store.write(
                    *writes.plan_batches(self.store, bars, mode, units_to_clear)
                ),
            )

    def load_log(self, source: str | None = None) -> DataFrame:
        """Return the outcome of every load for each instrument-day. ``run`` values sort chronologically."""
        return self._read(tables.LOAD_LOG, source)

    def rejected_rows(self) -> DataFrame:
        """Return the rejected rows from all writes."""
        return self.store.read(tables.REJECTED_ROWS)

    def failed_files(self) -> DataFrame:
        """Return the failed files from all migrations."""
        return self.store.read(tables.FAILED_FILES)

    # Features

    def features(self, source: str) -> DataFrame:
        """Return a source's feature table: instruments plus one column per feature, named by :func:`as_feature_table`."""
        return self._read(tables.FEATURES, source).dropna(subset="symbol")

    def feature_names(self, source: str) -> list[str]:
        """Return a source's feature names exactly as they were supplied."""
        return feature_names(self.features(source))

    def feature_catalog(self, bars: DataFrame | None = None) -> DataFrame:
        """Summarize every source's features and the result of screening ``bars`` (default: stored day bars) by each."""
        partitions = sorted(self.store.partitions(tables.FEATURES))
        feature_tables = [
            self.store.read(tables.FEATURES, {partition}) for partition in partitions
        ]
        return summarize_features(
            feature_tables or [self.store.read(tables.FEATURES)],
            bars or self.bars(bar_type=DAY_BAR),
        )

    def store_features(
        self, source: str, feature_values: DataFrame, keep_all: bool = False
    ) -> DataFrame:
        """Add or overwrite computed features in a source's feature table and return the table.

        The first call creates the table. Later calls keep only instruments present in both the stored and new data,
        unless ``keep_all`` is set. A feature name can be any string, and only an exact match overwrites a feature.
        """
        feature_values = selection.filter_by_values(
            as_feature_table(feature_values), source=source
        )
        if self.store.partitions(tables.FEATURES, source):
            feature_values = merge_features(
                self.features(source), feature_values, keep_all
            )
        # Spark writes nothing for an empty table, so a placeholder row with no instrument preserves the feature names.
        placeholder = self.spark.range(1, numPartitions=1).select(
            F.lit(source).alias("source")
        )
        self.store.write(
            TableChange(
                tables.FEATURES,
                feature_values.unionByName(placeholder, allowMissingColumns=True),
                {(source,)},
            )
        )
        return self.features(source)

    def create_features(
        self,
        source: str,
        *features: Feature,
        asset_types: Sequence[str] = ("stock", "fx"),
    ) -> DataFrame:
        """Apply user-defined feature functions to each registered instrument's daily history and store the results."""
        self.require_source(source)
        instruments = self.universe(source).filter(
            F.col("asset_type").isin(*asset_types)
        )
        daily_bars = filter_registered(self.bars(source, DAY_BAR), instruments)
        return self.store_features(source, apply_features(daily_bars, features))

    def _read(self, table: tables.Table, source: str | None) -> DataFrame:
        return self.store.read(table, None if source is None else {(source,)})
