"""Migrate legacy feature files so that screens referencing features by name keep working."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barlake.lake.lake import Lake
from barlake.lake.store import TableChange
from barlake.lake.tables import FAILED_FILES
from barlake.operators.bars import keep_latest
from barlake.schemas import INSTRUMENT_COLUMNS
from barlake.scratch import materialize, temporary_tables
from barlake.session import run_concurrently
from barlake.sources import legacy
from barlake.sources.files import select_decoded_rows, failed_files


def migrate_features(lake: Lake, files: DataFrame) -> DataFrame:
    """Store the features of all ``LAKE/SOURCE/_index.parquet`` files in their sources' feature tables.

    A row belongs to every registered instrument whose symbol is its ticker. Of several values, that of the greatest
    path wins, then of its last row, even if it is null. A feature keeps its name as written, even if it has no value,
    and features that the lake has under other names stay.

    Returns the ``path`` and ``error`` of what was left out: damaged files and unregistered tickers.
    """
    with temporary_tables():
        decoded = materialize(legacy.decode_features(files))
        feature_rows = select_decoded_rows(decoded).withColumnRenamed(
            "ticker", "symbol"
        )
        instruments = lake.universe().select(*INSTRUMENT_COLUMNS).distinct()
        joined = feature_rows.dropna(subset="symbol").join(
            instruments, ["source", "symbol"], "left"
        )
        is_registered = F.col("asset_type").isNotNull()
        latest = keep_latest(
            joined.filter(is_registered),
            [*INSTRUMENT_COLUMNS, "feature"],
            ["path", "row_no"],
        )
        feature_map = F.map_from_entries(
            F.collect_list(F.struct("feature", F.struct("value", "is_flag")))
        )
        features = materialize(
            latest.groupBy(*INSTRUMENT_COLUMNS).agg(feature_map.alias("cells"))
        )

        def write_features(source: str) -> None:
            lake.store_features(
                source,
                features.select(
                    *INSTRUMENT_COLUMNS, *map(_build_feature_column, schemas[source])
                ),
                keep_all=True,
            )

        schemas = _collect_feature_schemas(
            feature_rows.filter(F.col("source").isin(lake.sources()))
        )
        run_concurrently(lake.spark, write_features, list(schemas))
        unregistered = joined.filter(~is_registered).select(
            "path", F.concat(F.lit("unregistered ticker: "), "symbol")
        )
        run = lake.store.write(
            TableChange(
                FAILED_FILES, failed_files(decoded).union(unregistered.distinct())
            )
        )
    return lake.store.read_runs(FAILED_FILES, run)


def _collect_feature_schemas(feature_rows: DataFrame) -> dict[str, list[Row]]:
    """Collect each source's feature names and whether each feature is boolean in ``all`` or ``any`` of the files."""
    feature_types = feature_rows.groupBy("source", "feature").agg(
        F.every("is_flag").alias("all"), F.some("is_flag").alias("any")
    )
    schemas = defaultdict(list)
    for row in sorted(feature_types.collect()):
        schemas[row.source].append(row)
    return schemas


def _build_feature_column(declared: Row) -> Column:
    """Build a boolean or numeric feature column. Mixed types use a struct because screens distinguish false from 0."""
    entry = F.try_element_at("cells", F.lit(declared.feature))
    flag = F.when(entry.is_flag, entry.value != 0)
    number = F.when(~entry.is_flag, entry.value)
    mixed_struct = F.struct(flag.alias("flag"), number.alias("number"))
    return (flag if declared.all else mixed_struct if declared.any else number).alias(
        declared.feature
    )
