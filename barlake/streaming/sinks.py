"""Streaming sinks that write to a table in two steps: stage, then merge.

Each micro-batch is appended to a Parquet staging table under its batch number, at a cost proportional to the batch
size. A regular Spark batch job then merges the pending batches into the affected partitions of the target table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlake.errors import LakeError
from barlake.lake.store import TableChange, Partition, TableStore
from barlake.lake.tables import Table
from barlake.scratch import temporary_tables
from barlake.session import select_single_task_items


def build_stream_writer(
    stream: DataFrame, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers at an interval such as ``"1 minute"``, or uses ``availableNow`` if none is given."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def build_staging_table(
    name: str, schema: str, partition_by: Sequence[str] = ()
) -> Table:
    return Table(
        f"{name}_deliveries", f"{schema}, batch_no bigint", ("batch_no", *partition_by)
    )


class Sink(ABC):
    """Base class for streaming sinks that stage micro-batches in the ``deliveries`` table."""

    deliveries: Table

    @abstractmethod
    def reduce(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows to stage for the next merge."""

    @abstractmethod
    def plan(
        self, store: TableStore, pending: Collection[Partition]
    ) -> Sequence[TableChange]:
        """Return the changes that merge the ``pending`` staging partitions into the target."""

    def follow(
        self,
        stream: DataFrame,
        store: TableStore,
        trigger_interval: str | None = None,
        batches_per_merge: int | None = 1,
    ) -> StreamingQuery:
        """Start a query that keeps the target up to date, resuming from its checkpoint if one exists.

        By default each micro-batch is merged immediately. To reduce write amplification, increase
        ``batches_per_merge``, or set it to ``None`` and run :meth:`settle` on a schedule.
        """

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            self.append(store, batch, batch_no)
            if batches_per_merge and (batch_no + 1) % batches_per_merge == 0:
                self.settle(store)

        checkpoint = store.root.path(f"checkpoints/{self.deliveries.name}")
        return (
            build_stream_writer(stream, checkpoint, trigger_interval)
            .foreachBatch(process_batch)
            .start()
        )

    def append(self, store: TableStore, batch: DataFrame, batch_no: int) -> None:
        """Stage a micro-batch idempotently, since Spark may replay the last staged batch after a restart."""
        latest_batch_no = max(
            (int(number) for number, *_ in store.writes(self.deliveries)), default=-1
        )
        if batch_no < latest_batch_no:
            raise LakeError(
                f"the checkpoint of {self.deliveries.name} is older than what has been stored"
            )
        if batch_no > latest_batch_no:
            store.write(
                TableChange(
                    self.deliveries,
                    self.reduce(batch).withColumn("batch_no", F.lit(batch_no)),
                )
            )

    def settle(self, store: TableStore) -> None:
        """Merge all pending batches into the target and remove them from the staging table in the same commit.

        A previously read DataFrame stays valid until its partitions have been rewritten twice. Only then are its files
        deleted, and only if this store instance wrote them.
        """
        if pending := store.partitions(self.deliveries):
            store.remove_own_emptied(self.deliveries)
            with temporary_tables():
                run = store.stage(
                    *self.plan(store, pending),
                    TableChange(self.deliveries, None, pending),
                )
            for change in run.changes:
                store.remove_own_replaced(change.table, change.replaces)
            store.publish(run)
            store.remove_own_replaced(self.deliveries, pending)


def same_partitions(
    delivered: set[Partition], stored: set[Partition]
) -> set[Partition]:
    return delivered & stored


@dataclass(frozen=True)
class IncrementalTable(Sink):
    """A table updated by an order-independent merge, so late-arriving rows are handled correctly.

    ``summarize`` aggregates a micro-batch into table rows, and ``merge`` combines those into one row per key. ``reach``
    returns the stored partitions that the incoming partitions can affect. Reads return ``columns`` for the rows whose
    ``required`` columns are all non-null.
    """

    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    required: Sequence[str] = ()
    reach: Callable[[set[Partition], set[Partition]], set[Partition]] = same_partitions

    @property
    def deliveries(self) -> Table:
        return build_staging_table(
            self.table.name, self.table.schema, self.table.partition_by
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return self.summarize(batch)

    def plan(
        self, store: TableStore, pending: Collection[Partition]
    ) -> list[TableChange]:
        """Plan the merge of the ``pending`` staging partitions into the affected table partitions.

        A table clustered by its key is repartitioned first, so the merge and the write share one shuffle. Only
        partitions too large for a single task are sampled for range partitioning; the others are read just once.
        """
        candidates = self.reach(
            {partition[1:] for partition in pending}, store.partitions_ever(self.table)
        )
        affected = store.stored_among(self.table, candidates)
        if not self.table.cluster_by:
            return [
                TableChange(
                    self.table,
                    self.merge(self._rows(store, affected, pending)),
                    affected,
                    is_spread=True,
                )
            ]

        sizes = Counter(store.sizes(self.table, affected))
        for partition, n_bytes in store.sizes(self.deliveries, pending).items():
            sizes[partition[1:]] += n_bytes
        small_partitions = select_single_task_items(store.spark, sizes)
        merged = []
        for partitions, single_task in (
            (small_partitions, True),
            (set(sizes) - small_partitions, False),
        ):
            staged = {partition for partition in pending if partition[1:] in partitions}
            merged.append(
                self.merge(
                    self.table.spread(
                        self._rows(store, affected & partitions, staged), single_task
                    )
                )
            )
        return [
            TableChange(
                self.table, merged[0].unionByName(merged[1]), affected, is_spread=True
            )
        ]

    def _rows(
        self,
        store: TableStore,
        stored: Collection[Partition],
        delivered: Collection[Partition],
    ) -> DataFrame:
        return store.read(self.table, stored).unionByName(
            store.read(self.deliveries, delivered).drop("batch_no")
        )

    def read(self, store: TableStore) -> DataFrame:
        """Read the merged table with a plain scan. Pending batches are not included."""
        return (
            store.read(self.table)
            .dropna(subset=list(self.required))
            .select(*self.columns)
        )

    def unused_paths(self, store: TableStore) -> list[str]:
        """List superseded directories the stream has not deleted: the latest per day, and those from earlier runs."""
        return [
            *store.unused_folders(self.table),
            *store.unused_folders(self.deliveries),
        ]
