"""Export targets: a star schema with two dimensions and one fact table, stored in Parquet or in a database."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from posixpath import basename
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.lake.store import TableChange, TableStore
from barlake.lake.tables import Table, get_partition_period, with_period
from barlake.operators.selection import filter_time_range
from barlake.schemas import OHLCV_SCHEMA
from barlake.scratch import materialize, temporary_tables

DATA_SOURCE = Table("data_source", "id bigint, name string")
PRODUCT = Table("product", "id bigint, name string")
OHLCV_BAR = Table(
    "ohlcv_bar",
    f"id bigint, data_source_id bigint, product_id bigint, bar_type string, ts timestamp_ntz, {OHLCV_SCHEMA}",
)

# In Parquet, the fact table is partitioned by the same periods as the lake's bars.
_PARQUET_FACT_TABLE = replace(
    OHLCV_BAR,
    schema=f"{OHLCV_BAR.schema}, period date",
    partition_by=("data_source_id", "bar_type", "period"),
    cluster_by=("product_id", "ts"),
)


class Warehouse(Protocol):
    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Rows appended later do not appear in the returned DataFrame."""

    def has_facts(self) -> bool:
        """Return whether any fact rows have been exported."""

    def facts_between(self, start: datetime, end: datetime) -> DataFrame:
        """Like :meth:`read`, but return only the fact rows in a time range, avoiding a full table scan."""

    def add(self, table: Table, df: DataFrame, valid: Column | bool = True) -> int:
        """Append the rows matching ``valid``, assigning each an unused ``id``. Return the number of rejected rows."""


class ParquetWarehouse:
    """A star schema stored in a Parquet directory. Each append is atomic."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)

    def adopt(self, table: Table, df: DataFrame) -> ParquetWarehouse:
        """Initialize a table from rows that already have ids."""
        if self._store.partitions(_to_parquet_table(table)):
            raise ValueError(f"the table {table.name} has already been started")
        self._append(table, _repartition_for_write(table, df), valid=True)
        return self

    def read(self, table: Table) -> DataFrame:
        return self._store.read(_to_parquet_table(table)).drop("period")

    def has_facts(self) -> bool:
        return bool(self._store.partitions_ever(_PARQUET_FACT_TABLE))

    def facts_between(self, start: datetime, end: datetime) -> DataFrame:
        partitions = {
            (source_id, bar_type, period)
            for source_id, bar_type, period in self._store.partitions_ever(
                _PARQUET_FACT_TABLE
            )
            if get_partition_period(bar_type, start.date()).isoformat()
            <= period
            <= end.date().isoformat()
        }
        return filter_time_range(
            self._store.read(_PARQUET_FACT_TABLE, partitions), start, end
        ).drop("period")

    def add(self, table: Table, df: DataFrame, valid: Column | bool = True) -> int:
        """Append the valid rows. Each write task assigns ids from its own range, above all previously assigned ids."""
        max_id = max(
            (
                int(basename(path))
                for path in self._store.root.glob(f"highest_id/{table.name}/*")
            ),
            default=0,
        )
        numbered_df = _repartition_for_write(table, df).withColumn(
            "id", F.monotonically_increasing_id() + max_id + 1
        )
        return self._append(table, numbered_df, valid)

    def _append(self, table: Table, df: DataFrame, valid: Column | bool) -> int:
        """Stage the valid rows, record the id high-water mark as a directory name, then publish.

        A failure between the last two steps only leaves a gap in the ids.
        """
        df, observation = _filter_valid_with_metrics(
            df, valid, F.zeroifnull(F.max("id")).alias("highest")
        )
        run = self._store.stage(
            TableChange(_to_parquet_table(table), df, is_spread=True)
        )
        self._store.root.make(f"highest_id/{table.name}/{observation.get['highest']}")
        self._store.publish(run)
        return observation.get["n_left_out"]


class JdbcWarehouse:
    """A star schema in a database. All three tables must already exist and have auto-incrementing ids.

    ``connections`` limits the number of concurrent read or write tasks. Each append is atomic and uses its own
    staging table, so the database user needs permission to create tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._options = {
            "url": url,
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            **(options or {}),
        }
        self._connections = connections

    def read(self, table: Table) -> DataFrame:
        min_id, max_id = self._load(
            query=f"SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {table.name}"
        ).first()
        df = self._load(
            dbtable=table.name,
            partitionColumn="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self._connections,
        )
        return df.to(StructType.fromDDL(table.schema)).filter(
            F.col("id") <= F.lit(max_id)
        )

    def has_facts(self) -> bool:
        return not self.read(OHLCV_BAR).isEmpty()

    def facts_between(self, start: datetime, end: datetime) -> DataFrame:
        return filter_time_range(self.read(OHLCV_BAR), start, end)

    def add(self, table: Table, df: DataFrame, valid: Column | bool = True) -> int:
        """Write the valid rows to a staging table, then insert them into the target in a single statement.

        A task that is lost after committing is retried and stages its rows twice. Rows are therefore numbered and
        materialized first, then deduplicated by row number on insert, which preserves duplicates in the input.
        """
        target_columns = self._load(dbtable=table.name).columns
        columns_sql = ", ".join(
            f'"{name}"' for name in target_columns if name.lower() in df.columns
        )
        staging_table = f"{table.name}_{uuid4().hex}"
        schema_sql = (
            f"SELECT {columns_sql}, CAST(0 AS BIGINT) AS row_no FROM {table.name}"
        )
        dedup_sql = f"SELECT {columns_sql} FROM (SELECT DISTINCT * FROM {staging_table}) AS staged"
        df, observation = _filter_valid_with_metrics(df, valid)
        with temporary_tables():
            numbered_df = materialize(
                df.withColumn("row_no", F.monotonically_increasing_id())
            )
            self._execute(f"CREATE TABLE {staging_table} AS {schema_sql} WITH NO DATA")
            try:
                self._stage(staging_table, numbered_df)
                self._execute(f"INSERT INTO {table.name} ({columns_sql}) {dedup_sql}")
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        return observation.get["n_left_out"]

    def _load(self, **options) -> DataFrame:
        return (
            self._spark.read.format("jdbc").options(**self._options, **options).load()
        )

    def _stage(self, staging_table: str, df: DataFrame) -> None:
        writer = df.coalesce(self._connections).write.format("jdbc")
        writer.options(**self._options, dbtable=staging_table).mode("append").save()

    def _execute(self, statement: str) -> None:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        ) as connection:
            connection.createStatement().execute(statement)


def _to_parquet_table(table: Table) -> Table:
    return _PARQUET_FACT_TABLE if table == OHLCV_BAR else table


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance fact rows so the file count scales with data size: small partitions get one task, large ones several."""
    return (
        with_period(df).hint("rebalance", *_PARQUET_FACT_TABLE.partition_by)
        if table == OHLCV_BAR
        else df
    )


def _filter_valid_with_metrics(
    df: DataFrame, valid: Column | bool, *metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the valid rows and an observation over all input rows, collected during the write to avoid a second pass."""
    observation, valid = Observation(), F.lit(valid)
    return (
        df.observe(
            observation, F.count(F.when(~valid, 1)).alias("n_left_out"), *metrics
        ).filter(valid),
        observation,
    )
