"""Stage-and-publish commit protocol for partitioned Parquet tables.

Overwriting a partition in place deletes its old files before the new ones exist, so a failed job loses data.
Instead, Spark writes to a staging directory, and each partition's output is then moved next to its earlier writes::

    ROOT/bars/source=broker/bar_type=min_bar/period=2024-03-06/write-no=00000001-RUN-adds/part-*.parquet
    ROOT/bars/source=broker/bar_type=min_bar/period=2024-03-06/write-no=00000002-RUN-replaces/part-*.parquet

Directory names encode all table state: a partition consists of its latest overwrite or tombstone plus any later
appends. A run is invisible while its staging directory exists, so an aborted run has no effect. A partition must have
only one writer at a time, unless all writers are append-only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import accumulate, compress, takewhile, zip_longest
from posixpath import basename, dirname, join
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.filesystem import HadoopDirectory
from barlake.lake.tables import Table
from barlake.session import create_empty_df, run_concurrently

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]

# The directory name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_STAGING_DIR = "staging"
# Directories are created and moved in parallel because each call blocks on file system I/O.
_FILE_THREADS = 8
_WRITE_DIR_PATTERN = re.compile(
    r".*/write-no=(?P<number>\d+)-(?P<run>.+)-(?P<effect>adds|replaces|empties)"
)


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table and the partitions to overwrite.

    ``is_spread`` means the rows were already repartitioned by :meth:`Table.spread` and need no further shuffle.
    """

    table: Table
    rows: DataFrame | None
    replaces: Collection[Partition] = ()
    is_spread: bool = False


@dataclass(frozen=True)
class WriteRun:
    """Staged or published changes, at most one per table, and their output directories."""

    id: str
    changes: Sequence[TableChange]
    folders: Mapping[str, Sequence[str]]


class TableStore:
    """Manages the tables under one root. Each DataFrame is pinned to the files that were active when it was created."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._own_folders: set[str] = set()

    def writes(self, table: Table, *prefix: str) -> dict[Partition, list[str]]:
        """Return all published write directories, oldest first, for partitions whose values start with ``prefix``."""
        return self._writes_of(table, {prefix})

    def folders(self, table: Table, *prefix: str) -> dict[Partition, list[str]]:
        """Return the directories from :meth:`writes` that contain the current data."""
        active_writes = {
            partition: _filter_active_writes(folders)
            for partition, folders in self.writes(table, *prefix).items()
        }
        return {
            partition: folders
            for partition, folders in active_writes.items()
            if folders
        }

    def partitions(self, table: Table, *prefix: str) -> set[Partition]:
        """Return the non-empty partitions, optionally only those whose values start with ``prefix``."""
        return set(self.folders(table, *prefix))

    def partitions_ever(self, table: Table, *prefix: str) -> set[Partition]:
        """Return partitions including emptied ones. None is opened, so this is cheap even for a long history."""
        return set(map(_parse_partition, self._list(table.name, table, {prefix})))

    def partitions_touched(self, table: Table, df: DataFrame) -> set[Partition]:
        """Return the stored partitions that ``df`` maps to. Only distinct partition values are collected."""
        partition_values = df.select(
            *[F.col(name).cast("string") for name in table.partition_by]
        ).distinct()
        return self.stored_among(
            table, {tuple(row) for row in partition_values.collect()}
        )

    def stored_among(
        self, table: Table, partitions: Collection[Partition]
    ) -> set[Partition]:
        """Return the subset of ``partitions`` that contain data."""
        return {
            partition
            for partition, folders in self._writes_of(table, partitions).items()
            if _filter_active_writes(folders)
        }

    def sizes(
        self, table: Table, partitions: Collection[Partition]
    ) -> dict[Partition, int]:
        """Return each partition's size on disk in bytes, without opening any files."""
        writes = self._writes_of(table, partitions)
        return {
            partition: sum(map(self.root.n_bytes, _filter_active_writes(folders)))
            for partition, folders in writes.items()
        }

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        writes = (
            self.writes(table)
            if partitions is None
            else self._writes_of(table, partitions)
        )
        return self._scan(
            table,
            [
                folder
                for folders in writes.values()
                for folder in _filter_active_writes(folders)
            ],
        )

    def read_runs(self, table: Table, *runs: WriteRun) -> DataFrame:
        """Read the rows written to a table by the given published runs, or by a single staged run."""
        return self._scan(
            table,
            [folder for run in runs for folder in run.folders.get(table.name, ())],
        )

    def write(self, *changes: TableChange) -> WriteRun:
        """Write changes to multiple tables and publish them atomically."""
        return self.publish(self.stage(*changes))

    def stage(self, *changes: TableChange) -> WriteRun:
        """Write changes without making them visible, so that they can be validated first."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        self.root.make(f"{_STAGING_DIR}/{run_id}")
        staged_folders = run_concurrently(
            self.spark, lambda change: self._write_rows(change, run_id), changes
        )
        return WriteRun(
            run_id,
            changes,
            {
                change.table.name: folders
                for change, folders in zip(changes, staged_folders)
            },
        )

    def publish(self, run: WriteRun) -> WriteRun:
        """Make a staged run visible and return it with its final directory paths."""
        with ThreadPoolExecutor(_FILE_THREADS) as pool:
            folders = {
                change.table.name: self._move_in(change, run, pool)
                for change in run.changes
            }
        self.root.remove(f"{_STAGING_DIR}/{run.id}")
        return replace(run, folders=folders)

    def unused_folders(self, table: Table, *prefix: str) -> list[str]:
        """List the paths of overwritten or unpublished data. They can be deleted once no job reads or writes them."""
        data_folders = [
            name
            for name in self._list(table.name, table, {prefix}, "write-no=*")
            if not _is_tombstone(name)
        ]
        all_folders = {
            *data_folders,
            *self._list(f"{_STAGING_DIR}/*/{table.name}", table, {prefix}),
        }
        return sorted(
            map(
                self.root.path,
                all_folders.difference(*self.folders(table, *prefix).values()),
            )
        )

    def remove_own_replaced(
        self, table: Table, partitions: Collection[Partition]
    ) -> None:
        """Delete overwritten data in the given partitions, but only if this instance wrote it."""
        for folders in self._writes_of(table, partitions).values():
            for folder in set(folders[:-1]).difference(_filter_active_writes(folders)):
                self._remove_own(folder)

    def remove_own_emptied(self, table: Table, *prefix: str) -> None:
        """Delete the empty directories this instance created for partitions that have no data left on disk."""
        for folders in self.writes(table, *prefix).values():
            if len(folders) == 1 and _is_tombstone(folders[0]):
                for folder in reversed(_with_parents(folders[0])[1:]):
                    if self.root.is_empty(folder):
                        self._remove_own(folder)

    def _remove_own(self, folder: str) -> None:
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            self.root.remove(folder)

    def _writes_of(
        self, table: Table, prefixes: Collection[Partition]
    ) -> dict[Partition, list[str]]:
        uncommitted_runs = self.root.glob(f"{_STAGING_DIR}/*")
        folders = self._list(table.name, table, prefixes, "write-no=*")
        uncommitted_runs = set(
            map(basename, uncommitted_runs + self.root.glob(f"{_STAGING_DIR}/*"))
        )
        writes = defaultdict(list)
        for folder in folders:
            if _WRITE_DIR_PATTERN.match(folder)["run"] not in uncommitted_runs:
                writes[_parse_partition(folder)].append(folder)
        return dict(writes)

    def _list(
        self,
        base_path: str,
        table: Table,
        prefixes: Collection[Partition],
        *subpaths: str,
    ) -> list[str]:
        """List directories of partitions matching any of the equal-length prefixes, without opening other partitions."""
        value_globs = [
            ",".join(set(map(_partition_value_to_glob, values)))
            for values in zip(*prefixes)
        ]
        segments = (
            f"{name}={{{value_glob}}}"
            for name, value_glob in zip_longest(
                table.partition_by, value_globs, fillvalue="*"
            )
        )
        matches = (
            self.root.glob(join(base_path, *segments, *subpaths)) if prefixes else []
        )
        return [
            name
            for name in matches
            if _parse_partition(name)[: len(value_globs)] in prefixes
        ]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        schema = StructType.fromDDL(table.schema)
        paths = [self.root.path(name) for name in folders]
        if table.extra_columns:
            file_schema = self.spark.read.parquet(*paths).schema
            schema = StructType(
                [
                    *schema,
                    *(field for field in file_schema if field.name not in schema.names),
                ]
            )
        base_path = join(
            *takewhile(lambda segment: "=" not in segment, folders[0].split("/"))
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.root.path(base_path))
            .parquet(*paths)
            .to(schema)
        )
        return (
            df.fillna("", list(table.partition_by))
            if any(_HIVE_DEFAULT_PARTITION in name for name in folders)
            else df
        )

    def _write_rows(self, change: TableChange, run_id: str) -> list[str]:
        table = change.table
        df = change.rows
        staging_path = f"{_STAGING_DIR}/{run_id}/{change.table.name}"
        if df is None:
            return []
        if not table.extra_columns:
            df = df.to(StructType.fromDDL(table.schema))
            if "run" in df.columns:
                df = df.fillna(run_id, "run")
        if table.cluster_by:
            df = (df if change.is_spread else table.spread(df)).sortWithinPartitions(
                *table.order
            )
        df.write.partitionBy(*table.partition_by).parquet(self.root.path(staging_path))
        return self._list(staging_path, table, {()})

    def _move_in(self, change: TableChange, run: WriteRun, pool: Executor) -> list[str]:
        staged = {
            _parse_partition(folder): folder
            for folder in run.folders[change.table.name]
        }
        existing_writes = self._writes_of(change.table, {*staged, *change.replaces})

        def get_next_write_path(partition: Partition, effect: str) -> str:
            if partition not in existing_writes:
                return f"{staged[partition].split('/', 2)[2]}/write-no={1:08d}-{run.id}-{effect}"
            latest = existing_writes[partition][-1]
            return f"{dirname(latest)}/write-no={int(_WRITE_DIR_PATTERN.match(latest)['number']) + 1:08d}-{run.id}-{effect}"

        destinations = [
            get_next_write_path(
                partition, "replaces" if partition in change.replaces else "adds"
            )
            for partition in staged
        ]
        tombstones = [
            get_next_write_path(partition, "empties")
            for partition in existing_writes
            if partition not in staged
        ]
        for level in [
            *map(
                set, zip(*(_with_parents(dirname(folder)) for folder in destinations))
            ),
            tombstones,
        ]:
            self._own_folders.update(compress(level, pool.map(self.root.make, level)))
        list(pool.map(self.root.move, staged.values(), destinations))
        self._own_folders.update(destinations)
        return destinations


def _filter_active_writes(writes: Sequence[str]) -> list[str]:
    last_overwrite_index = max(
        (index for index, name in enumerate(writes) if not name.endswith("-adds")),
        default=0,
    )
    return [name for name in writes[last_overwrite_index:] if not _is_tombstone(name)]


def _with_parents(folder: str) -> list[str]:
    return list(accumulate(folder.split("/"), join))


def _is_tombstone(folder: str) -> bool:
    return folder.endswith("-empties")


def _partition_value_to_glob(text: str) -> str:
    """Build a glob that matches a partition value regardless of escaping. It may also match other values."""
    return re.sub(r"[^\w-]+", "*", text) or "*"


def _parse_partition(folder: str) -> Partition:
    values = re.findall(r"/\w+=([^/]*)", folder)
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )
