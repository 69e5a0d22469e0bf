"""Salted joins for data with skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.session import get_shuffle_partitions

# Maximum number of keys to salt, which bounds the broadcast size. Any key past this limit has under 0.01% of the rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 100


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key``, salting hot keys to avoid skew.

    The ``size`` column of ``right`` holds the number of left rows per key. Left rows with a hot key are spread across
    salt buckets, and the matching right rows are replicated to each bucket. The key counts can instead come from a
    separate ``sizes`` DataFrame, which only needs to include the hot keys.
    """
    max_salts = 4 * get_shuffle_partitions(left.sparkSession)
    hot_keys = (
        (sizes or right)
        .filter(F.col(size) > ROWS_PER_SALT)
        .select(key, size)
        .distinct()
        .orderBy(F.desc(size), key)
    )
    n_salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(max_salts))
    hot_keys = F.broadcast(
        hot_keys.limit(HOT_KEYS).select(key, n_salts.alias("n_salts"))
    )
    n_buckets = F.coalesce("n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("salt", salt).drop("n_salts")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), n_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_left.join(replicated_right, [key, "salt"], how).drop("salt")
