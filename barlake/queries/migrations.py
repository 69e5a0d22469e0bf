"""Queries that read and migrate legacy lake files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.features import evaluate_screens
from barlake.plans import migrate
from barlake.plans.migrate_features import migrate_features
from barlake.queries.common import create_seeded_lake, create_empty_lake
from barlake.queries.sql_parts import INSTRUMENT_KEY, OHLCV_COLUMNS
from barlake.schemas import DAY_BAR, INSTRUMENT_SCHEMA, OHLCV
from barlake.scratch import scratch_folder
from barlake.session import create_empty_df
from barlake.sources import legacy
from barlake.sources.landing import read_table


def inventory_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every legacy file with the instrument, day and layout parsed from its path."""
    return legacy.build_inventory(read_table(spark, folder, "legacy_files"))


INVENTORY_FILES_SQL = r"""
WITH named AS (
    SELECT path, string_split(path, '/') AS folders,
           regexp_extract(path, '^[^/]+/[^/]+/(min|hour|day)_bar/([^/]+)_historical_data\.(csv|parquet)$', 2) AS stem
    FROM legacy_files
), described AS (
    SELECT path, folders[2] AS source, folders[3] AS bar_type,
           nullif(regexp_extract(stem, '^(stock|fx|etf|perp|futures)_', 1), '') AS asset_type,
           regexp_replace(stem, '^(stock|fx|etf|perp|futures)_|_\d{4}-\d\d-\d\d$', '', 'g') AS symbol,
           try_cast(regexp_extract(stem, '_(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS day,
           CASE WHEN path LIKE '%.parquet' THEN 3 WHEN asset_type IS NULL THEN 1 ELSE 2 END AS layout
    FROM named WHERE stem <> ''
)
SELECT path, octet_length(content) AS n_bytes, described.* EXCLUDE (path)
FROM legacy_files LEFT JOIN (FROM described WHERE symbol <> '') AS described USING (path)
"""


def tag_legacy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Copy untagged CSV files to names prefixed with their asset type and return each CSV file's tagging status."""
    files = read_table(spark, folder, "legacy_files")
    universe = read_table(spark, folder, "universe")
    return migrate.tag_files(files, universe, scratch_folder(spark, "tagged")).verdicts


TAG_LEGACY_FILES_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN layout = 2 THEN 'already_tagged' WHEN len(types) = 1 THEN 'tagged'
                   WHEN len(types) > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
    FROM ({INVENTORY_FILES_SQL})
    LEFT JOIN (SELECT source, symbol, list(DISTINCT asset_type) AS types FROM universe GROUP BY ALL)
    USING (source, symbol)
    WHERE layout < 3
), renamed AS (
    SELECT path, source, symbol, status, CASE status WHEN 'tagged' THEN types[1] ELSE asset_type END AS asset_type,
           CASE status WHEN 'tagged' THEN parse_dirpath(path) || '/' || types[1] || '_' || parse_filename(path) END
               AS new_path
    FROM checked
)
SELECT *, coalesce(new_path IN (SELECT path FROM legacy_files), false) AS target_exists FROM renamed
"""


def tag_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the tagging and return the inferred asset type, if any, for each symbol with untagged files."""
    tagging_plan = migrate.plan_tagging(
        read_table(spark, folder, "legacy_files"), read_table(spark, folder, "universe")
    )
    untagged = tagging_plan.filter(F.col("status") != "already_tagged")
    return untagged.groupBy("source", "symbol", "status", "asset_type").agg(
        F.count("*").alias("n_files")
    )


TAG_ASSET_TYPE_SQL = f"""
SELECT source, symbol, status, asset_type, count(*) AS n_files FROM ({TAG_LEGACY_FILES_SQL})
WHERE status <> 'already_tagged' GROUP BY ALL
"""


def convert_legacy_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Import the registered instruments' CSV files into a new lake, verify the copy, and return its bars."""
    lake = create_empty_lake(spark).adopt(
        universe=read_table(spark, folder, "universe")
    )
    migrate.import_csv_files(lake, read_table(spark, folder, "legacy_files"))
    return lake.bars()


CONVERT_LEGACY_LAKE_SQL = rf"""
WITH files AS (
    SELECT path, {INSTRUMENT_KEY}, bar_type, string_split_regex(try(decode(content)), '\r?\n') AS lines
    FROM ({INVENTORY_FILES_SQL}) JOIN legacy_files USING (path) SEMI JOIN universe USING ({INSTRUMENT_KEY}) WHERE layout = 2
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS line_no
    FROM files WHERE lines[1] = 'ts,open,high,low,close,volume'
), parsed AS (
    SELECT *, try_strptime(split_part(line, ',', 1), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS ts,
           {", ".join(f"try_cast(split_part(line, ',', {n}) AS DOUBLE) AS {name}" for n, name in enumerate(OHLCV, 2))}
    FROM lines WHERE trim(line) <> ''
), good AS (
    SELECT * FROM parsed
    QUALIFY bool_and(
        ts IS NOT NULL AND regexp_full_match(line, '[^,]+(,([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?){{5}}')
    ) OVER (PARTITION BY path)
)
SELECT {INSTRUMENT_KEY}, bar_type, ts, {OHLCV_COLUMNS} FROM good
QUALIFY row_number() OVER (PARTITION BY {INSTRUMENT_KEY}, bar_type, ts ORDER BY path DESC, line_no DESC) = 1
"""


def import_parquet_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Import the registered instruments' small Parquet files into a new lake, verify the copy, and return its bars."""
    lake = create_empty_lake(spark).adopt(
        universe=read_table(spark, folder, "universe")
    )
    migrate.import_parquet_files(lake, read_table(spark, folder, "legacy_files"))
    return lake.bars()


def migrate_legacy_lakes(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate bar files from all three legacy layouts into one new lake, verify the copy, and return its bars."""
    lake = create_empty_lake(spark).adopt(
        universe=read_table(spark, folder, "universe")
    )
    migrate.import_all_layouts(lake, read_table(spark, folder, "legacy_files"))
    return lake.bars()


def register_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Write all legacy YAML menus to one table, preserving symbol order, and return the stored table."""
    store = create_empty_lake(spark).store
    migrate.register_menus(store, read_table(spark, folder, "legacy_files"))
    return store.read(migrate.LEGACY_MENUS)


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read all feature values stored in the legacy lakes."""
    return legacy.read_feature_files(read_table(spark, folder, "legacy_files"))


def migrate_legacy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate legacy features into a copy of the lake and return the screening results for each feature."""
    lake = create_seeded_lake(spark, folder)
    migrate_features(lake, read_table(spark, folder, "legacy_files"))
    feature_tables = [
        create_empty_df(spark, INSTRUMENT_SCHEMA),
        *map(lake.features, lake.sources()),
    ]
    return (
        evaluate_screens(feature_tables, lake.bars(bar_type=DAY_BAR))
        .dropna(subset="value")
        .drop("kind")
    )
