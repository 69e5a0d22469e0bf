"""Input helpers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.lake import Lake
from barlake.operators.selection import filter_by_values
from barlake.schemas import DAILY_VENDOR
from barlake.scratch import scratch_folder
from barlake.sources.landing import read_table
from barlake.sources.trades import zip_ticks


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"))


def create_seeded_lake(spark: SparkSession, folder: str) -> Lake:
    """Create a lake seeded with the folder's ``universe`` and ``lake_bars`` tables."""
    return create_empty_lake(spark).adopt(
        universe=read_table(spark, folder, "universe"),
        bars=read_stored_bars(spark, folder),
    )


def read_stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_bars")


def read_stock_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bars for the daily vendor's stocks."""
    return filter_by_values(
        read_stored_bars(spark, folder), source=DAILY_VENDOR, asset_type="stock"
    )


def read_zip_exchange_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return zip_ticks(read_table(spark, folder, "zip_trades"))
