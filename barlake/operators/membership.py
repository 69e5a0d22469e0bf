"""Index membership, from member rows with ``index_name``, ``day``, ``path``, ``row_no``, ``ticker`` and ``sector``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import keep_latest
from barlake.operators.ordered import build_calendar


def get_current_members(members: DataFrame) -> DataFrame:
    """Return the rows of each index's latest snapshot. Spark drops older snapshots before the shuffle."""
    snapshot_rank = F.dense_rank().over(
        Window.partitionBy("index_name").orderBy(F.desc("day"))
    )
    return (
        members.withColumn("_age", snapshot_rank)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def get_latest_sectors(members: DataFrame) -> DataFrame:
    """Return each ticker's sector from its latest record across all indexes."""
    return keep_latest(members, ["ticker"], ["day", "path", "row_no"]).select(
        "ticker", "sector"
    )


def build_membership_periods(members: DataFrame) -> DataFrame:
    """Build one validity interval per run of consecutive index snapshots that contain a ticker.

    ``valid_to`` is the date of the first snapshot that no longer contains the ticker, or null for a current member.
    """
    memberships = members.select("index_name", "ticker", "day").distinct()
    # Gaps and islands: the snapshot position minus the ticker's row number is constant within a consecutive run.
    island_id = F.col("position") - F.row_number().over(
        Window.partitionBy("index_name", "ticker").orderBy("day")
    )
    return (
        memberships.join(
            build_calendar(memberships, ["index_name"], "day"), ["index_name", "day"]
        )
        .withColumn("run", island_id)
        .groupBy("index_name", "ticker", "run")
        .agg(
            F.min("day").alias("valid_from"),
            F.max_by("next_day", "day").alias("valid_to"),
        )
        .drop("run")
    )
