"""Partition rows into shards: bounded-size groups that each task processes one at a time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from barlake.session import get_shuffle_partitions


def compute_num_shards(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return a shard count that keeps the average size within ``shard_size`` and divides evenly across partitions."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(total_size / shard_size / n_partitions))


def hash_shard_id(keys: Sequence[Column | str], n_shards: int) -> Column:
    """Hash ``keys`` to a deterministic shard ID, so that a retried task gets the same rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_shards)).cast("int")


def by_shard(df: DataFrame) -> GroupedData:
    """Group rows by ``shard``, assigning shards to partitions round-robin because hashing would leave some tasks idle."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "shard").groupBy(
        "shard"
    )
