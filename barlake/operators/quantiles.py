"""Approximate and exact quantiles for arbitrarily large groups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.ordered import with_range_partition, scan_in_slices, sum_before


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    rank_error: float,
    count_as: str,
) -> DataFrame:
    """Compute each group's exact row count and an approximate quantile column per level, using one sketch per task.

    Each estimate is a value from the group, with a rank error of at most ``rank_error`` times the group size.
    """
    estimates = F.percentile_approx(
        value, list(levels.values()), math.ceil(1 / rank_error)
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(levels)
    ]
    return df.groupBy(*keys).agg(F.count("*").alias(count_as), *quantile_columns)


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``group_size``, ``lowest``, ``highest`` and ``median``. Keys and values must not be null.

    Spark's built-in median collects a whole group in one task. To avoid that, this counts each distinct value before
    the shuffle, computes cumulative counts over balanced range partitions, and aggregates only the one or two middle
    values of each group.
    """
    counts = with_range_partition(
        df.groupBy(*keys, value).agg(F.count("*").alias("_n")), keys, [value]
    )
    group_stats = [
        F.sum("_n").alias("group_size"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    ]
    n_below = F.col("_below")
    return (
        scan_in_slices(
            counts, keys, [value], F.col("range_no"), _below=sum_before("_n")
        )
        .join(counts.groupBy(*keys).agg(*group_stats), list(keys))
        .filter(F.col("group_size").between(2 * n_below, 2 * (n_below + F.col("_n"))))
        .groupBy(*keys, "group_size", "lowest", "highest")
        .agg(F.median(value).alias("median"))
    )
