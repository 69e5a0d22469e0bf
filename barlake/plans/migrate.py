"""Migrations from legacy file-per-instrument lakes. Input data is never modified or deleted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.errors import SourceExistsError, VerificationError
from barlake.lake import tables
from barlake.lake.lake import Lake
from barlake.lake.store import TableChange, TableStore
from barlake.lake.writes import INSERT, UNIT_EXISTS, plan_write
from barlake.operators.bars import keep_latest
from barlake.operators.selection import filter_by_values
from barlake.plans.migrate_features import migrate_features
from barlake.schemas import BAR_COLUMNS, BAR_KEY, INSTRUMENT_SCHEMA, SERIES_KEY
from barlake.scratch import materialize, temporary_tables, materialize_to_parquet
from barlake.session import run_concurrently
from barlake.sources import legacy
from barlake.sources.files import select_decoded_rows, failed_files

# Instrument menus imported from one or more legacy lakes.
LEGACY_MENUS = tables.Table(
    "legacy_menus",
    f"lake string, {INSTRUMENT_SCHEMA}, menu_pos bigint, flat_pos bigint",
    partition_by=("lake", "source"),
)


@dataclass(frozen=True)
class TaggingReport:
    """The tagging status of each CSV bar file, the renamed copies, and the files that remain untagged."""

    verdicts: DataFrame
    renamed: DataFrame
    untagged: DataFrame


def plan_tagging(files: DataFrame, universe: DataFrame) -> DataFrame:
    """Resolve each CSV bar file's asset type, and its target path if the filename is untagged. Only paths are read.

    A symbol must match exactly one asset type within its source. The file is marked ``ambiguous`` if there are
    multiple matches and ``unmatched`` if there are none.
    """
    paths = files.select("path")
    asset_type_lookup = universe.groupBy("source", "symbol").agg(
        F.min("asset_type").alias("listed_type"),
        (F.min("asset_type") != F.max("asset_type")).alias("ambiguous"),
    )
    status = (
        F.when(F.col("layout") == legacy.TAGGED_CSV, "already_tagged")
        .when(F.col("listed_type").isNull(), "unmatched")
        .when(F.col("ambiguous"), "ambiguous")
        .otherwise("tagged")
    )
    resolved_type = F.when(status == "tagged", F.col("listed_type"))
    parent_dir = F.substring_index("path", "/", 3)
    filename = F.substring_index("path", "/", -1)
    tagging_plan = (
        legacy.describe_files(paths)
        .filter(F.col("layout").isin(legacy.UNTAGGED_CSV, legacy.TAGGED_CSV))
        .join(asset_type_lookup, ["source", "symbol"], "left")
        .select(
            "path",
            "source",
            "symbol",
            status.alias("status"),
            F.coalesce("asset_type", resolved_type).alias("asset_type"),
            F.concat(parent_dir, F.lit("/"), resolved_type, F.lit("_"), filename).alias(
                "new_path"
            ),
        )
    )
    # Most files have a null new_path. Fall back to the current path to avoid skew from null join keys.
    joined = tagging_plan.join(
        paths.toDF("existing"),
        F.coalesce("new_path", "path") == F.col("existing"),
        "left",
    )
    target_exists = F.col("new_path").isNotNull() & F.col("existing").isNotNull()
    return joined.select(*tagging_plan.columns, target_exists.alias("target_exists"))


def tag_files(files: DataFrame, universe: DataFrame, output_dir: str) -> TaggingReport:
    """Write renamed copies of the taggable CSV files as a table of files in a new directory.

    A file whose target path already exists is skipped and reported as untagged.
    """
    tagging_plan = materialize_to_parquet(
        plan_tagging(files, universe), f"{output_dir}/verdicts"
    )
    outputs = {
        "files": _rename_files(files, tagging_plan).select("path", "content"),
        "untagged": _get_untagged_files(tagging_plan),
    }
    written = run_concurrently(
        files.sparkSession,
        lambda name: materialize_to_parquet(outputs[name], f"{output_dir}/{name}"),
        list(outputs),
    )
    return TaggingReport(tagging_plan, *written)


def import_csv_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Import and verify bars from tagged CSV files for registered instruments. Returns the failed files."""
    return _import_bars(
        lake,
        legacy.decode_csv_bars(
            legacy.select_bar_files(files, lake.universe(), legacy.TAGGED_CSV)
        ),
    )


def import_parquet_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Import and verify bars from Parquet files for registered instruments. Returns the failed files."""
    return _import_bars(
        lake,
        legacy.decode_parquet_bars(
            legacy.select_bar_files(files, lake.universe(), legacy.PARQUET)
        ),
    )


def verify_copy(expected: DataFrame, actual: DataFrame) -> None:
    """Raise ``VerificationError`` unless both DataFrames contain the same rows, including duplicate counts.

    Detects both missing and unexpected rows with a single shuffle.
    """
    signed = expected.withColumn("_sign", F.lit(1)).unionByName(
        actual.withColumn("_sign", F.lit(-1))
    )
    count_diffs = signed.groupBy(*expected.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    n_missing, n_unexpected = count_diffs.agg(
        F.count_if(F.col("_balance") > 0), F.count_if(F.col("_balance") < 0)
    ).first()
    if n_missing or n_unexpected:
        raise VerificationError(
            f"the copy lacks {n_missing} rows and has {n_unexpected} that it should not"
        )


def register_menus(
    store: TableStore, files: DataFrame, replace: bool = False
) -> DataFrame:
    """Write the YAML menus of legacy lakes to the ``LEGACY_MENUS`` table. Returns the skipped files.

    Raises ``SourceExistsError`` if a lake's source is already registered, unless ``replace`` is set to overwrite it.
    """
    with temporary_tables():
        decoded = materialize(legacy.decode_universe_files(files))
        existing_partitions = store.partitions_touched(
            LEGACY_MENUS, decoded.filter(F.col("error").isNull())
        )
        if existing_partitions and not replace:
            lake, source = min(existing_partitions)
            raise SourceExistsError(
                f"the source {source!r} of the lake {lake!r} is already registered"
            )
        change = TableChange(
            LEGACY_MENUS, select_decoded_rows(decoded), existing_partitions
        )
        run = store.write(
            change, TableChange(tables.FAILED_FILES, failed_files(decoded))
        )
    return store.read_runs(tables.FAILED_FILES, run)


def import_all_layouts(lake: Lake, files: DataFrame) -> DataFrame:
    """Tag, convert and import bar files without intermediate copies. Returns the failed and untagged files."""
    universe = lake.universe()
    files = files.select("path", "content")
    with temporary_tables():
        tagging_plan = materialize(plan_tagging(files, universe))
        untagged = _get_untagged_files(tagging_plan).select(
            "path", F.concat(F.lit("no asset type: "), "why").alias("error")
        )
        csv_files = legacy.select_bar_files(
            files, universe, legacy.TAGGED_CSV
        ).unionByName(_rename_files(files, tagging_plan))
        parquet_files = legacy.select_bar_files(files, universe, legacy.PARQUET)
        decoded = legacy.decode_csv_bars(csv_files).unionByName(
            legacy.decode_parquet_bars(parquet_files)
        )
        return _import_bars(
            lake, decoded.unionByName(untagged, allowMissingColumns=True)
        )


def migrate_lake(lake: Lake, files: DataFrame, legacy_root: str) -> DataFrame:
    """Migrate a legacy lake's menus, then its bars and features. Returns the path and error of each skipped input.

    ``legacy_root`` is the top-level directory in the file paths. Sources already in ``lake`` keep their existing menu.
    """
    files = files.filter(F.col("path").startswith(f"{legacy_root}/"))
    with temporary_tables():
        menus = materialize(legacy.decode_universe_files(files))
        new_menus = select_decoded_rows(menus).filter(
            ~F.col("source").isin(lake.sources())
        )
        run = lake.store.write(
            TableChange(tables.UNIVERSE, new_menus),
            TableChange(tables.FAILED_FILES, failed_files(menus)),
        )
    skipped_menus = lake.store.read_runs(tables.FAILED_FILES, run)
    return skipped_menus.union(import_all_layouts(lake, files)).union(
        migrate_features(lake, files)
    )


def _rename_files(files: DataFrame, tagging_plan: DataFrame) -> DataFrame:
    to_rename = filter_by_values(tagging_plan, status="tagged").filter(
        ~F.col("target_exists")
    )
    contents = legacy.describe_files(files).select("path", "bar_type", "content")
    return contents.join(to_rename, "path").select(
        F.col("new_path").alias("path"), *SERIES_KEY, "content"
    )


def _get_untagged_files(tagging_plan: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("target_exists"), "target_exists")
        .otherwise(F.col("status"))
        .alias("why")
    )
    return tagging_plan.filter(
        F.col("asset_type").isNull() | F.col("target_exists")
    ).select("path", reason)


def _import_bars(lake: Lake, decoded: DataFrame) -> DataFrame:
    """Stage bars from error-free files, then read them back and verify them before publishing.

    Deduplicates by bar key, keeping the highest ``(path, row_no)``. Units already in the lake are rejected.
    """
    store = lake.store
    with temporary_tables():
        decoded = materialize(decoded)
        failed = failed_files(decoded)
        valid_rows = decoded.filter(F.col("ts").isNotNull()).join(
            failed, "path", "left_anti"
        )
        bars = materialize(
            keep_latest(valid_rows, BAR_KEY, ["path", "row_no"]).select(*BAR_COLUMNS)
        )
        plan = plan_write(store, bars, INSERT)
        rejected = (
            None
            if plan.refused is None
            else plan.refused.withColumn("reason", F.lit(UNIT_EXISTS))
        )
        run = store.stage(
            plan.change,
            TableChange(tables.FAILED_FILES, failed),
            TableChange(tables.REJECTED_ROWS, rejected),
        )
        verify_copy(
            plan.change.rows.select(*BAR_COLUMNS),
            store.read_runs(tables.BARS, run).select(*BAR_COLUMNS),
        )
    return store.read_runs(tables.FAILED_FILES, store.publish(run))
