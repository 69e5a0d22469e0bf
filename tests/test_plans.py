"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import pytest
from pyspark.sql import functions as F

from barlake.functions.calendars import DayRange
from barlake.lake.tables import BARS
from barlake.lake.writes import plan_write
from barlake.operators.universe import get_distinct_instruments
from barlake.plans.feeds import resolve_feed
from barlake.queries import bars, feeds, planning, quality, reads, research
from barlake.queries.common import read_stored_bars
from barlake.schemas import BAR_SCHEMA, SERIES_KEY
from barlake.scratch import materialize
from barlake.sources.archives import select_daily_archives
from barlake.sources.landing import Landing, read_files
from tests.support import (
    make_bar,
    data_folder,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
)

JVM_ONLY_TRANSFORMS = [
    bars.ticks_to_bars,
    bars.turnover_bars,
    bars.fill_empty_bars,
    feeds.normalize_ticks,
    feeds.scan_futures_bars,
    planning.backfill_manifest,
    quality.audit_trade_files,
    quality.find_missing_days,
    quality.flag_price_spikes,
    quality.match_trades_asof,
    reads.order_by_time,
    reads.read_bars_multi,
    research.aligned_close_panel,
    research.consolidate_daily_bars,
    research.market_beta,
    research.momentum_ranks,
]


@pytest.fixture
def tables():
    return data_folder("sf0.001")


@pytest.mark.parametrize("query", JVM_ONLY_TRANSFORMS)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, configure, tables, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(query(spark, tables))
    for forbidden in (
        "Python",
        "InArrow",
        "InPandas",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
    ):
        assert forbidden not in plan


def test_ticks_to_bars_uses_one_column_pruned_scan_and_no_sort(spark, tables):
    plan = get_physical_plan(bars.ticks_to_bars(spark, tables))
    assert plan.count("ReadSchema") == 1
    assert "Sort" not in plan and "quote_qty" not in plan


def test_backfill_manifest_does_not_read_archive_content(spark, tables):
    assert "content" not in get_physical_plan(planning.backfill_manifest(spark, tables))


def operators(df, name):
    """Return the physical plan subtrees, as strings, whose root operator name contains `name`."""

    def walk(node):
        if name in node.nodeName():
            yield node.treeString()
        for child_idx in range(node.children().size()):
            yield from walk(node.children().apply(child_idx))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("mode", ["merge", "replace"])
def test_small_write_does_not_shuffle_unchanged_bars(
    spark, configure, lake, tables, mode
):
    configure("spark.sql.adaptive.enabled", "false")
    stored_df = read_stored_bars(spark, tables).where("source = 'broker'")
    correction_df = materialize(stored_df.limit(1).withColumn("volume", F.lit(0.125)))
    change = plan_write(lake.adopt(bars=stored_df).store, correction_df, mode).change
    assert change.is_spread and len(change.replaces) == 1
    assert any("batch_id" in scan for scan in operators(change.rows, "Scan"))
    assert not any(
        "batch_id" in exchange for exchange in operators(change.rows, "Exchange")
    )


@pytest.mark.parametrize("mode", ["merge", "replace"])
def test_write_too_large_to_broadcast_preserves_file_layout(
    spark, configure, lake, tables, mode
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    stored_df = read_stored_bars(spark, tables).withColumn("volume", F.lit(0.0))
    lake.adopt(universe=stored_df.select(*SERIES_KEY), bars=stored_df)
    n_files = len(lake.bars().inputFiles())
    is_updated = F.xxhash64(*SERIES_KEY) % 3 == 0
    lake.write(stored_df.where(is_updated).withColumn("volume", F.lit(1.0)), mode)

    expected_df = stored_df.withColumn("volume", is_updated.cast("double"))
    assert (
        lake.bars().exceptAll(expected_df).isEmpty()
        and lake.bars().count() == stored_df.count()
    )
    assert len(lake.bars().inputFiles()) <= 1.2 * n_files
    files_df = (
        lake.bars()
        .select(*SERIES_KEY, F.to_date("ts").alias("day"), F.input_file_name())
        .distinct()
    )
    assert (
        files_df.groupBy(*SERIES_KEY, "day").count().agg(F.max("count")).first()[0] <= 2
    )


@pytest.mark.parametrize("mode", ["merge", "replace"])
def test_late_corrections_in_large_batch_do_not_shuffle_historical_partitions(
    spark, configure, lake, mode
):
    def make_bars_for_day(day, close, symbols=range(40)):
        return [
            make_bar(f"S{n}", f"2024-01-0{day} 09:3{minute}", close)
            for n in symbols
            for minute in range(2)
        ]

    history = [row for day in range(1, 5) for row in make_bars_for_day(day, 1.0)]
    # Day 1 gets a correction, day 2 gets a new symbol and day 3 is unchanged. Most of day 4 is restated; day 5 is new.
    late_rows = [*make_bars_for_day(1, 2.0, [0]), *make_bars_for_day(2, 2.0, [40])]
    incoming = [
        *late_rows,
        *make_bars_for_day(4, 2.0, range(30)),
        *make_bars_for_day(5, 2.0),
    ]
    lake.adopt(bars=make_df(spark, BAR_SCHEMA, history))
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    configure("spark.sql.maxMetadataStringLength", "10000")
    change = plan_write(
        lake.store, materialize(make_df(spark, BAR_SCHEMA, incoming)), mode
    ).change

    assert {period for *_, period in change.replaces} == {"2024-01-01", "2024-01-04"}
    exchange_plans = "".join(operators(change.rows, "Exchange"))
    assert [
        day for day in range(1, 5) if f"period=2024-01-0{day}" in exchange_plans
    ] == [4]
    lake.store.write(change)
    assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(
        {row[:5]: row for row in history + incoming}.values()
    )


def test_repeated_download_rewrites_only_changed_year_partitions(spark, lake):
    def make_history(*volumes):
        days = [f"{2020 + offset}-01-02" for offset in range(len(volumes))]
        return [
            make_bar("A", day, 1.0, bar_type="day_bar", volume=volume)
            for day, volume in zip(days, volumes)
        ]

    def merge_and_get_written_years(rows):
        run = lake.store.write(
            plan_write(lake.store, make_df(spark, BAR_SCHEMA, rows), "merge").change
        )
        assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(rows)
        return {
            period.year
            for (period,) in collect_sorted_rows(
                lake.store.read_runs(BARS, run), "period"
            )
        }

    lake.adopt(bars=make_df(spark, BAR_SCHEMA, make_history(None, 1.0, 1.0, 1.0)))
    incoming = [
        *make_history(None, 1.0, None, 1.0, 1.0),
        make_bar("A", "2023-01-03", 1.0, bar_type="day_bar"),
    ]
    assert merge_and_get_written_years(incoming) == {2022, 2023, 2024}
    assert merge_and_get_written_years(incoming) == set()


def test_large_merge_uses_one_shuffle_and_no_join(spark, configure, lake, tables):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored_df = read_stored_bars(spark, tables).where("source = 'broker'")
    plan = get_physical_plan(
        plan_write(lake.adopt(bars=stored_df).store, stored_df, "merge").change.rows
    )
    assert plan.count(") Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("source", "table"),
    [
        ("zip_exchange", "zip_trades"),
        ("gzip_exchange", "gzip_trades"),
        ("futures_adjusted", "futures_lines"),
        ("broker", "broker_bars"),
        ("daily_vendor", "daily_quotes"),
    ],
)
def test_feed_filters_instruments_before_aggregating(
    spark, configure, monkeypatch, tables, source, table
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr("barlake.plans.feeds.materialize", lambda df: df)
    landing = Landing(spark, tables, unpacked_trades=True)
    fetched = resolve_feed(source).fetch(
        landing,
        get_distinct_instruments(landing.table("universe")),
        DayRange.of(end="2024-06-01"),
    )
    aggregates = [
        subtree for subtree in operators(fetched.bars, "Aggregate") if table in subtree
    ]
    assert aggregates and all("LeftSemi" in subtree for subtree in aggregates)


def test_time_coverage_scans_and_shuffles_bars_once(spark, monkeypatch, tables):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("barlake.operators.coverage.materialize", materialize_spy)
    assert "lake_bars" not in get_physical_plan(reads.time_coverage(spark, tables))
    assert [(plan.count("ReadSchema"), plan.count(") Exchange")) for plan in plans] == [
        (1, 1)
    ]


@pytest.mark.parametrize(
    ("query", "table", "n_scans"),
    [
        (bars.turnover_bars, "zip_trades", 2),
        (quality.match_trades_asof, "zip_trades", 2),
        (quality.audit_trade_files, "zip_trades", 2),
        (quality.quote_revisions, "daily_quotes", 1),
    ],
)
def test_running_aggregates_avoid_redundant_scans(
    spark, monkeypatch, tables, query, table, n_scans
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("barlake.operators.ordered.materialize", materialize_spy)
    plans.append(get_physical_plan(query(spark, tables)))
    assert sum(plan.count(f"/{table}.parquet") for plan in plans) == n_scans


@pytest.mark.parametrize(
    "query", [research.adjust_for_splits, research.backtest_walk_forward]
)
def test_full_daily_history_jobs_use_one_shuffle(spark, tables, query):
    assert get_physical_plan(query(spark, tables)).count(") Exchange") == 1


def test_single_instrument_day_is_written_by_multiple_tasks(
    spark, configure, lake, tables
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    predicate = (
        "source = 'zip_exchange' AND symbol = 'OVIQ_USD' AND date(ts) = '2024-03-01'"
    )
    lake.adopt(bars=read_stored_bars(spark, tables).where(predicate))
    assert len(lake.store.partitions(BARS)) == 1 and len(lake.bars().inputFiles()) > 1


def test_filtered_out_loose_files_are_never_opened(spark, configure, tmp_path):
    configure("spark.sql.sources.binaryFile.maxLength", "10")
    files = {
        "trading/V/V2024-01-01.csv.gz": b"small",
        "trading/V/V2024-01-02.csv.gz": b"too large to be opened",
    }
    archives_df = select_daily_archives(
        read_files(spark, write_files(tmp_path, files)), "gzip_exchange"
    )
    assert collect_sorted_rows(archives_df.where("day = '2024-01-01'"), "content") == [
        (b"small",)
    ]
