"""Queries that compute, store and screen by per-instrument features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics.indicators import last_close, longest_rise, max_drawdown
from barlake.functions.numbers import is_positive, nan_to_null
from barlake.operators import features
from barlake.operators.bars import filter_bar_type
from barlake.operators.features import Feature, aggregate_features
from barlake.operators.selection import filter_time_range, filter_by_values
from barlake.operators.universe import filter_registered
from barlake.queries.common import create_empty_lake, read_stored_bars
from barlake.queries.sql_parts import (
    INSTRUMENT_KEY,
    VALID_DAY_BARS,
    OHLCV_COLUMNS,
    nan_to_null_sql,
)
from barlake.schemas import DAILY_VENDOR, DAY_BAR, INSTRUMENT_COLUMNS
from barlake.scratch import materialize
from barlake.session import run_concurrently
from barlake.sources.landing import read_table

_REGISTERED_DAY_BARS_SQL = f"""(
    SELECT * FROM lake_bars SEMI JOIN universe USING ({INSTRUMENT_KEY}) WHERE source = 'daily_vendor' AND bar_type = 'day_bar'
)"""


def _read_registered_day_bars(
    spark: SparkSession, folder: str, *asset_types: str
) -> DataFrame:
    bars = filter_by_values(
        filter_bar_type(read_stored_bars(spark, folder), DAY_BAR), source=DAILY_VENDOR
    )
    return filter_registered(
        bars.filter(F.col("asset_type").isin(*asset_types)),
        read_table(spark, folder, "universe"),
    )


def compute_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's mean daily turnover, a feature defined as a Spark aggregate."""
    turnover = F.when(
        is_positive("close") & is_positive("volume"), F.col("close") * F.col("volume")
    )
    return aggregate_features(
        read_stored_bars(spark, folder), mean_turnover=F.avg(turnover)
    )


COMPUTE_FEATURE_SQL = f"""
SELECT {INSTRUMENT_KEY}, avg(close * volume) FILTER (isfinite(close * volume) AND close > 0 AND volume > 0) AS mean_turnover
FROM lake_bars WHERE bar_type = 'day_bar' GROUP BY ALL
"""


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply three Python functions to the daily bars of each registered stock and currency, and store the results."""
    feature_specs = [
        Feature("last_close", last_close, "double"),
        Feature("max_drawdown", max_drawdown, "double"),
        Feature("longest_rise", longest_rise, "int"),
    ]
    features_df = features.apply_features(
        _read_registered_day_bars(spark, folder, "stock", "fx"), feature_specs
    )
    return create_empty_lake(spark).store_features(DAILY_VENDOR, features_df)


BUILD_FEATURE_TABLE_SQL = f"""
WITH steps AS (
    SELECT *, 1 - close / max(close) OVER history AS drawdown, coalesce(close > lag(close) OVER history, false) AS rose
    FROM {VALID_DAY_BARS} WINDOW history AS (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts)
), runs AS (
    SELECT *, count_if(NOT rose) OVER (PARTITION BY {INSTRUMENT_KEY} ORDER BY ts) AS run FROM steps
), computed AS (
    SELECT {INSTRUMENT_KEY}, arg_max(close, ts) AS last_close, max(drawdown) AS max_drawdown, max(rise)::INT AS longest_rise
    FROM (SELECT *, count(*) OVER (PARTITION BY {INSTRUMENT_KEY}, run) - 1 AS rise FROM runs) GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT {INSTRUMENT_KEY} FROM {_REGISTERED_DAY_BARS_SQL} WHERE asset_type IN ('stock', 'fx'))
LEFT JOIN computed USING ({INSTRUMENT_KEY})
"""


def merge_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Create a feature table, add a second feature, then recompute the first. Each merge inner-joins on instrument."""
    lake = create_empty_lake(spark)
    max_close = F.max(nan_to_null("close"))
    bars = _read_registered_day_bars(spark, folder, "stock", "fx")
    bars_with_etfs = _read_registered_day_bars(spark, folder, "stock", "fx", "etf")
    older_bars = filter_time_range(bars, end="2024-01-01", closed="left")
    recent_bars = filter_time_range(bars, "2024-01-01")
    lake.store_features(DAILY_VENDOR, aggregate_features(older_bars, peak=max_close))
    lake.store_features(
        DAILY_VENDOR, aggregate_features(bars_with_etfs, n_bars=F.count("*"))
    )
    return lake.store_features(
        DAILY_VENDOR, aggregate_features(recent_bars, peak=max_close)
    )


MERGE_FEATURE_SQL = f"""
SELECT {INSTRUMENT_KEY}, count(*) AS n_bars, max({nan_to_null_sql("close")}) FILTER (ts >= '2024-01-01') AS peak
FROM {_REGISTERED_DAY_BARS_SQL} WHERE asset_type IN ('stock', 'fx')
GROUP BY ALL HAVING min(ts) < '2024-01-01' AND max(ts) >= '2024-01-01'
"""


def screen_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Store a flag for stocks whose last valid close exceeds their first, and return their bars from 2023 onward."""
    bars = _read_registered_day_bars(spark, folder, "stock")
    valid_close_ts = F.when(is_positive("close"), F.col("ts"))
    is_rising = F.max_by("close", valid_close_ts) > F.min_by("close", valid_close_ts)
    features_df = create_empty_lake(spark).store_features(
        DAILY_VENDOR, aggregate_features(bars, rising=is_rising)
    )
    return features.screen_by_feature(
        filter_time_range(bars, "2023-01-01"), features_df, "rising"
    ).drop("bar_type")


SCREEN_BY_FEATURE_SQL = f"""
SELECT {INSTRUMENT_KEY}, ts, {OHLCV_COLUMNS} FROM {_REGISTERED_DAY_BARS_SQL}
SEMI JOIN (SELECT {INSTRUMENT_KEY} FROM {VALID_DAY_BARS} GROUP BY ALL HAVING arg_max(close, ts) > arg_min(close, ts))
USING ({INSTRUMENT_KEY})
WHERE asset_type = 'stock' AND ts >= '2023-01-01'
"""


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store features one at a time under names that are unsafe for columns, and summarize each one's screen results."""
    bars = filter_bar_type(read_stored_bars(spark, folder), DAY_BAR).filter(
        F.col("asset_type").isin("stock", "fx")
    )
    close, ts = (F.when(is_positive("close"), F.col(name)) for name in ("close", "ts"))
    feature_specs = [
        ("Range", F.max(close) - F.min(close)),
        ("range", F.min(close)),
        ("symbol", F.nullifzero(F.count(close))),
        ("source", F.max_by(close, ts) > F.min_by(close, ts)),
        ("Ø close (approx.)", F.avg(close)),
        ("range", F.max(close) / F.min(close)),
    ]
    agg_exprs = {f"value{index}": expr for index, (_, expr) in enumerate(feature_specs)}
    features_df = materialize(
        filter_registered(
            aggregate_features(bars, **agg_exprs), read_table(spark, folder, "universe")
        )
    )
    lake = create_empty_lake(spark)

    def store_source_features(source: str) -> None:
        for column, (name, _) in zip(agg_exprs, feature_specs):
            lake.store_features(
                source,
                features_df.select(*INSTRUMENT_COLUMNS, F.col(column).alias(name)),
            )

    run_concurrently(
        spark,
        store_source_features,
        [row.source for row in features_df.select("source").distinct().collect()],
    )
    return lake.feature_catalog(bars)


FEATURE_CATALOG_SQL = f"""
WITH histories AS (
    SELECT {INSTRUMENT_KEY}, count(*) AS n_bars FROM lake_bars SEMI JOIN universe USING ({INSTRUMENT_KEY})
    WHERE bar_type = 'day_bar' AND asset_type IN ('stock', 'fx') GROUP BY ALL
), computed AS (
    SELECT {INSTRUMENT_KEY}, [max(close) - min(close), max(close) / min(close), count(*),
                   (arg_max(close, ts) > arg_min(close, ts))::INT, avg(close)] AS numbers
    FROM {VALID_DAY_BARS} GROUP BY ALL
), cells AS (
    SELECT source, n_bars, unnest(['Range', 'range', 'symbol', 'source', 'Ø close (approx.)']) AS feature,
           unnest(numbers) AS number
    FROM histories LEFT JOIN computed USING ({INSTRUMENT_KEY})
)
SELECT source, feature, if(feature = 'source', 'boolean', 'number') AS kind, count(*) AS n_instruments,
       coalesce(sum(number), 0) AS total, count(*) FILTER (selected) AS n_selected,
       coalesce(sum(n_bars) FILTER (selected), 0)::BIGINT AS n_bars
FROM (SELECT *, if(feature = 'source', number = 1, number IS NOT NULL) AS selected FROM cells) GROUP BY ALL
"""
