"""Table definitions: schemas, partitioning and clustering."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import day_of
from barlake.schemas import (
    BAR_SCHEMA,
    DAY_BAR,
    HOUR_BAR,
    INSTRUMENT_SCHEMA,
    OHLCV_SCHEMA,
    UNIVERSE_SCHEMA,
)


@dataclass(frozen=True)
class Table:
    """The name, schema and layout of a stored table.

    With ``cluster_by``, rows are range-partitioned into files by those columns. This splits a large partition across
    many tasks regardless of skew, and lets filters on those columns skip most files. With ``extra_columns``, a
    partition may have columns beyond the schema, and partitions are read one at a time. A ``run`` column in the schema
    is populated with the ID of the run that first wrote the row.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    extra_columns: bool = False

    @property
    def order(self) -> list[str]:
        return [*self.partition_by, *self.cluster_by]

    def spread(self, df: DataFrame, single_file: bool = False) -> DataFrame:
        """Range-partition rows to match the table's file layout.

        Sampling the ranges costs an extra scan. For small partitions, ``single_file`` skips it and gives one file each.
        """
        return (
            df.repartition(*self.partition_by)
            if single_file
            else df.repartitionByRange(*self.order)
        )


# Partitioning by symbol would create tiny files, so bars are partitioned by time and clustered by instrument.
# batch_id and row_no identify a bar's input row, if it came from a numbered batch.
BARS = Table(
    "bars",
    f"{BAR_SCHEMA}, batch_id bigint, row_no bigint, period date",
    partition_by=("source", "bar_type", "period"),
    cluster_by=("symbol", "asset_type", "ts"),
)

# Streamed minute bars that map to no instrument, keyed by vendor symbol.
UNMAPPED_BARS = Table(
    "unmapped_bars",
    f"source string, vendor_symbol string, day date, ts timestamp_ntz, {OHLCV_SCHEMA}",
    partition_by=("source", "day"),
    cluster_by=("vendor_symbol", "ts"),
)

# Hour and day bars rolled up from minute bars. Stored separately so that they never overwrite vendor-supplied bars.
DERIVED_BARS = Table(
    "derived_bars",
    f"{BAR_SCHEMA}, n_minutes bigint",
    partition_by=("source", "bar_type"),
    cluster_by=BARS.cluster_by,
)

UNIVERSE = Table("universe", UNIVERSE_SCHEMA, partition_by=("source",))
FEATURES = Table(
    "features", INSTRUMENT_SCHEMA, partition_by=("source",), extra_columns=True
)

# Load status per instrument-day. A null day means the row applies to the whole instrument.
LOAD_LOG = Table(
    "load_log",
    f"run string, {INSTRUMENT_SCHEMA}, day date, status string, n_bars bigint, n_dropped bigint, detail string",
    partition_by=("source",),
)

# Archives ingested by a stream. Keyed by vendor symbol because unregistered symbols are ingested too.
ARCHIVE_LOG = Table(
    "archive_log",
    "source string, vendor_symbol string, day date, status string, n_bars bigint, volume double, n_dropped bigint, "
    "error string, n_instruments bigint",
    partition_by=("source",),
)

# Instrument-days completed by backfills, with the number of the attempt that completed each.
FINISHED_DAYS = Table(
    "finished_days",
    f"{INSTRUMENT_SCHEMA}, day date, finished_by int",
    partition_by=("source",),
)

# Rows rejected by a write. Not partitioned by source because they can contain arbitrary source values.
REJECTED_ROWS = Table(
    "rejected_rows",
    f"run string, {BAR_SCHEMA}, batch_id bigint, row_no bigint, reason string, detail string",
)

# Files that failed to migrate.
FAILED_FILES = Table("failed_files", "run string, path string, error string")

TABLES_BY_SOURCE = (
    BARS,
    UNMAPPED_BARS,
    DERIVED_BARS,
    UNIVERSE,
    FEATURES,
    LOAD_LOG,
    ARCHIVE_LOG,
    FINISHED_DAYS,
)
ALL_TABLES = (*TABLES_BY_SOURCE, REJECTED_ROWS, FAILED_FILES)


def get_partition_period(bar_type: str, day: date) -> date:
    """Truncate a date to its partition period: the year for day bars, the month for hour bars, otherwise the day."""
    return {DAY_BAR: day.replace(month=1, day=1), HOUR_BAR: day.replace(day=1)}.get(
        bar_type, day
    )


def with_period(df: DataFrame, ts_col: Column | str = "ts") -> DataFrame:
    """Add the ``period`` partition column, using the same rule as :func:`get_partition_period`."""
    day, bar_type = day_of(ts_col), F.col("bar_type")
    period = F.when(bar_type == DAY_BAR, F.trunc(day, "year")).when(
        bar_type == HOUR_BAR, F.trunc(day, "month")
    )
    return df.withColumn("period", period.otherwise(day))
