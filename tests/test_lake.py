"""Tests for a lake's instrument universe, writes, reads and features."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barlake import Feature, Lake
from barlake.errors import (
    LakeError,
    SourceExistsError,
    UnknownFeatureError,
    UnknownSourceError,
)
from barlake.operators.features import aggregate_features, feature_column
from barlake.plans.derive import derive_bars
from barlake.schemas import BAR_SCHEMA, INSTRUMENT_SCHEMA
from tests.support import (
    NAN,
    at,
    make_bar,
    make_df,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
)

STORED_BARS = [
    make_bar("AAA", "2024-01-02 09:30", 10.0),
    make_bar("AAA", "2024-01-02 09:31", 11.0),
    make_bar("AAA", "2024-01-03 00:00", 12.0),
    make_bar("AAA", "2024-01-03 09:30", 13.0),
    make_bar("BBB", "2024-01-02 09:30", 50.0),
    make_bar("AAA", "2024-01-02 09:30", 70.0, asset_type="futures"),
    make_bar("AAA", "2022-06-01", 1.0, bar_type="day_bar"),
    make_bar("AAA", "2024-01-02", 2.0, bar_type="day_bar"),
    make_bar("BBB", "2024-01-02", 3.0, bar_type="day_bar"),
    make_bar("AAA", "2024-01-02 09:30", 90.0, source="other"),
]
UNIVERSE_ROWS = [
    ("broker", "stock", symbol, n)
    for n, symbol in enumerate(["AAA", "BBB", "AAA", "CCC"])
]
UNIVERSE_ROWS += [("broker", "futures", "AAA", 0), ("other", "stock", "AAA", 0)]

CORRECTIONS = [
    (1, 1, *make_bar("AAA", "2024-01-02 09:31", NAN)),
    (1, 2, *make_bar("AAA", "2024-01-02 09:32", 12.0)),
    (1, 3, *make_bar("AAA", "2024-01-02 09:32", 13.0)),
    (1, 3, *make_bar("AAA", "2024-01-02 09:32", 13.0)),
]
CORRECTED_BARS = [
    make_bar("AAA", "2024-01-02 09:31", None),
    make_bar("AAA", "2024-01-02 09:32", 13.0),
]


@pytest.fixture
def lake(spark, lake):
    return lake.adopt(
        universe=make_df(spark, "universe", UNIVERSE_ROWS),
        bars=make_df(spark, BAR_SCHEMA, STORED_BARS),
    )


@pytest.mark.parametrize(
    ("mode", "survivors"), [("merge", [STORED_BARS[0]]), ("replace", [])]
)
def test_merge_and_replace_are_idempotent_and_preserve_unrelated_bars(
    spark, lake, mode, survivors
):
    for _ in range(2):
        assert lake.write(
            make_df(spark, "incoming_bars", CORRECTIONS), mode
        ).rejected.isEmpty()
        assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(
            [*survivors, *CORRECTED_BARS, *STORED_BARS[2:]]
        )


def test_insert_rejects_existing_units_and_conflicting_later_batches_without_rewriting_files(
    spark, lake
):
    new_day_bar = make_bar("AAA", "2024-01-04 09:30", 1.0)
    incoming_rows = [
        *CORRECTIONS,
        (2, 1, *new_day_bar),
        (3, 1, *make_bar("AAA", "2024-01-04 09:31", 2.0)),
        (3, 2, *make_bar("BBB", "2019-01-01", 2.0, bar_type="day_bar")),
    ]
    files_before = set(lake.bars().inputFiles())
    report = lake.write(make_df(spark, "incoming_bars", incoming_rows), "insert")
    assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(
        [*STORED_BARS, new_day_bar]
    )
    assert files_before < set(lake.bars().inputFiles())
    assert collect_sorted_rows(report.refused_units, "symbol", "day", "batch_id") == [
        ("AAA", date(2024, 1, 2), 1),
        ("AAA", date(2024, 1, 4), 3),
        ("BBB", None, 3),
    ]


def test_replace_overwrites_daily_history_across_all_years(spark, lake):
    batches = [
        (n, 1, *make_bar("AAA", f"2023-05-0{n}", 5.0, bar_type="day_bar"))
        for n in (2, 1)
    ]
    lake.write(make_df(spark, "incoming_bars", batches), "replace")
    assert collect_sorted_rows(lake.bars(bar_type="day_bar")) == collect_sorted_rows(
        [batches[0][2:], STORED_BARS[8]]
    )


def test_write_rewrites_only_partitions_with_deleted_bars(spark, lake):
    files_before = set(lake.bars().inputFiles())
    lake.write(
        make_df(
            spark, BAR_SCHEMA, [make_bar("BBB", "2024-01-03", 4.0, bar_type="day_bar")]
        )
    )
    assert files_before < set(lake.bars().inputFiles())
    lake.write(
        make_df(
            spark, BAR_SCHEMA, [make_bar("BBB", "2022-01-03", 4.0, bar_type="day_bar")]
        ),
        "replace",
    )
    assert {
        Path(path).parents[1].name
        for path in files_before - set(lake.bars().inputFiles())
    } == {"period=2024-01-01"}
    assert collect_sorted_rows(lake.read("broker", "BBB", columns=["ts"])) == [
        (at("2022-01-03"),)
    ]


def test_derived_bars_are_opt_in_and_do_not_overwrite_vendor_bars(lake):
    derive_bars(lake)
    assert collect_sorted_rows(lake.read("broker", "BBB", columns=["close"])) == [
        (3.0,)
    ]
    assert collect_sorted_rows(
        lake.read("broker", "BBB", columns=["close"], derived=True)
    ) == [(50.0,)]
    hourly_df = lake.read_many(
        "broker", ["AAA"], bar_type="hour_bar", start="2024-01-03 01:00", derived=True
    )
    assert collect_sorted_rows(hourly_df, "ts", "close") == [
        (at("2024-01-03 09:00"), 13.0)
    ]


def test_write_keeps_rows_with_null_batch_ids(spark, lake):
    lake.write(
        make_df(spark, "incoming_bars", [(None, None, *row) for row in CORRECTED_BARS]),
        "replace",
    )
    assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(
        [*CORRECTED_BARS, *STORED_BARS[2:]]
    )


def test_replace_clears_specified_units_without_incoming_rows(spark, lake):
    units = [
        ("broker", "stock", "AAA", "min_bar", date(2024, 1, 3)),
        ("broker", "stock", "AAA", "day_bar", None),
    ]
    units_to_clear_df = make_df(
        spark, f"{INSTRUMENT_SCHEMA}, bar_type string, day date", units
    )
    lake.write(make_df(spark, BAR_SCHEMA, []), "replace", units_to_clear_df)
    assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(
        [*STORED_BARS[:2], *STORED_BARS[4:6], *STORED_BARS[8:]]
    )


def test_merge_rewrites_only_affected_partitions(spark, lake):
    files_before = set(lake.bars().inputFiles())
    lake.write(make_df(spark, BAR_SCHEMA, CORRECTED_BARS))
    replaced_files = files_before - set(lake.bars().inputFiles())
    assert replaced_files and all(
        "source=broker/bar_type=min_bar/period=2024-01-02" in path
        for path in replaced_files
    )


def test_invalid_rows_are_reported_and_not_written(spark, lake):
    incoming_rows = [
        make_bar("aaa", "2024-01-02", 1.0),
        make_bar("BBB", "2024-01-02", 1.0, asset_type="futures"),
        make_bar("AAA", "2024-01-02", 1.0, bar_type="week_bar"),
        make_bar("AAA", None, 1.0),
    ]
    rejected_df = lake.write(make_df(spark, BAR_SCHEMA, incoming_rows)).rejected
    assert collect_sorted_rows(rejected_df, "reason") == [
        ("missing_ts",),
        ("unknown_bar_type",),
        ("unregistered",),
        ("unregistered",),
    ]
    assert collect_sorted_rows(lake.rejected_rows()) == collect_sorted_rows(rejected_df)
    assert collect_sorted_rows(lake.bars()) == collect_sorted_rows(STORED_BARS)


def test_rejects_unknown_write_modes_and_bar_types(spark, lake):
    with pytest.raises(ValueError, match="unknown write mode"):
        lake.write(make_df(spark, BAR_SCHEMA, []), "append")
    with pytest.raises(ValueError, match="unknown bar type"):
        lake.read("broker", "AAA", bar_type="week_bar")


@pytest.mark.parametrize(
    ("bounds", "closes"),
    [
        ({"start": "2024-01-02", "end": "2024-01-03"}, [10.0, 11.0, 12.0]),
        ({"start": "2024-01-02 09:31"}, [11.0, 12.0, 13.0]),
        ({"end": at("2024-01-02 09:30")}, [10.0]),
        (
            {"day": date(2024, 1, 3), "start": "2020-01-01", "end": "2020-01-02"},
            [12.0, 13.0],
        ),
        ({"day": "2024-01-09"}, []),
    ],
)
def test_read_filters_by_time_range_or_day(lake, bounds, closes):
    bars_df = lake.read(
        "broker", "AAA", bar_type="min_bar", columns=["close"], ordered=True, **bounds
    )
    assert bars_df.collect() == list(enumerate(closes, 1))


def test_read_prunes_partitions_and_columns(lake):
    bars_df = lake.read("broker", "AAA", start="2024-01-02", columns=["close", "ts"])
    assert collect_sorted_rows(bars_df) == [(2.0, at("2024-01-02"))]
    assert all(
        "source=broker/bar_type=day_bar/period=2024-01-01" in path
        for path in bars_df.inputFiles()
    )
    plan = get_physical_plan(bars_df)
    assert (
        "EqualTo(symbol,AAA)" in plan
        and "GreaterThanOrEqual(ts" in plan
        and "volume" not in plan
    )


@pytest.mark.parametrize("n_others", [0, 500])
def test_read_many_handles_short_and_long_symbol_lists(lake, n_others):
    bars_df = lake.read_many(
        "broker", ["BBB", "BBB", *map(str, range(n_others))], columns=["close"]
    )
    assert collect_sorted_rows(bars_df) == [("broker", "stock", "BBB", 3.0)]


def test_registers_replaces_and_extends_universe(spark, lake):
    with pytest.raises(SourceExistsError):
        lake.register("broker", {"stock": ["ZZZ"]})
    with pytest.raises(UnknownSourceError):
        lake.replace_menu("new", {"stock": ["ZZZ"]})
    lake.register("new", {"stock": ["X"], "fx": []})
    lake.replace_menu("new", {"stock": ["Y", "Y"]})
    requested_rows = [
        ("new", "stock", "Z", 3),
        ("new", "stock", "Y", 0),
        ("new", "etf", "Y", 2),
        ("new", "stock", "A", 4),
    ]
    for n_added in (3, 0):
        assert (
            lake.extend_menus(
                make_df(spark, f"{INSTRUMENT_SCHEMA}, n int", requested_rows * 2), ["n"]
            ).count()
            == n_added
        )
    entries = collect_sorted_rows(
        lake.universe("new"), "asset_type", "menu_pos", "symbol"
    )
    assert entries == [
        ("etf", 0, "Y"),
        ("stock", 0, "Y"),
        ("stock", 1, "Y"),
        ("stock", 2, "Z"),
        ("stock", 3, "A"),
    ]
    assert lake.sources() == ["broker", "new", "other"]
    assert lake.universe("broker").count() == 5


def test_summary_filters_by_source_and_bar_type(lake):
    period = (at("2022-06-01"), at("2024-01-02"))
    assert collect_sorted_rows(lake.summary("broker", "day_bar")) == [
        ("broker", "futures", "day_bar", 1, 1, *period),
        ("broker", "stock", "day_bar", 4, 3, *period),
    ]


def test_drop_source_requires_confirmation_and_deletes_files(lake):
    with pytest.raises(LakeError, match="confirmed"):
        lake.drop_source("broker")
    with pytest.raises(UnknownSourceError):
        lake.drop_source("Broker", confirm=True)
    assert lake.drop_source("broker", confirm=True) == []
    assert (lake.sources(), collect_sorted_rows(lake.bars())) == (
        ["other"],
        [STORED_BARS[-1]],
    )
    assert not list(Path(lake.store.root.location).rglob("source=broker"))


def test_drop_source_from_earlier_session_returns_orphaned_dirs_without_deleting_them(
    spark, lake
):
    root = lake.store.root.location
    files_before = list_parquet_files(root)
    orphaned_dirs = Lake(spark, root).drop_source("other", confirm=True)
    assert list_parquet_files(root) == files_before
    assert set(map(Path, orphaned_dirs)) == {
        file.parent for file in files_before if "source=other" in str(file)
    }
    assert Lake(spark, root).sources() == ["broker"]


def test_features_can_be_stored_merged_and_used_as_filters(lake):
    assert lake.feature_names("broker") == []
    with pytest.raises(UnknownFeatureError):
        lake.read_many("broker", ["AAA"], screen="rose")

    close_increased = Feature(
        "rose",
        lambda daily_bars: daily_bars.close.iloc[-1] > daily_bars.close.iloc[0],
        "boolean",
    )
    close_variance = Feature(
        "spread", lambda daily_bars: daily_bars.close.var(), "double"
    )
    features_df = lake.create_features("broker", close_increased, close_variance)
    assert collect_sorted_rows(features_df, "symbol", "rose", "spread") == [
        ("AAA", True, 0.5),
        ("BBB", False, None),
    ]
    assert collect_sorted_rows(features_df.drop("rose")) == collect_sorted_rows(
        aggregate_features(lake.bars(), spread=F.var_samp("close"))
    )
    for screen, expected_symbol in [
        ("rose", "AAA"),
        ("spread", "AAA"),
        (~F.col("rose"), "BBB"),
    ]:
        assert set(
            collect_sorted_rows(
                lake.read_many("broker", ["AAA", "BBB"], screen=screen), "symbol"
            )
        ) == {(expected_symbol,)}

    bbb_features_df = aggregate_features(
        lake.bars().filter("symbol = 'BBB'"), spread=F.count("*")
    )
    assert collect_sorted_rows(lake.store_features("broker", bbb_features_df)) == [
        ("broker", "stock", "BBB", False, 1)
    ]
    assert lake.feature_names("broker") == ["rose", "spread"]


def test_empty_feature_table_stays_empty_when_features_are_added(lake):
    for name, symbol in [("a", "AAA"), ("b", "BBB"), ("c", "AAA")]:
        new_feature_df = aggregate_features(
            lake.bars().filter(F.col("symbol") == symbol), **{name: F.count("*")}
        )
        features_df = lake.store_features("broker", new_feature_df)
    assert features_df.isEmpty() and lake.feature_names("broker") == ["a", "b", "c"]
    assert collect_sorted_rows(
        lake.feature_catalog(), "feature", "n_instruments", "n_bars"
    ) == [(name, 0, 0) for name in "abc"]


def test_feature_names_are_preserved_exactly(lake):
    names = [
        "Beta",
        "beta",
        "beta_",
        "symbol",
        "Source",
        "Ø close (ca.)",
        "_ close _ca__",
        "a.`b`",
        "write",
        "",
    ]
    lake.create_features("broker", *(Feature(name, len, "int") for name in names[:5]))
    lake.store_features(
        "broker",
        aggregate_features(lake.bars(), **dict.fromkeys(names[5:], F.count("*"))),
    )
    lake.store_features(
        "broker", aggregate_features(lake.bars(), Beta=F.max("close") > 2)
    )
    reopened_lake = Lake(lake.spark, lake.store.root.location)
    assert reopened_lake.feature_names("broker") == [*names[1:], "Beta"]

    def read_screened_symbols(screen):
        return collect_sorted_rows(
            reopened_lake.read_many("broker", ["AAA", "BBB"], screen=screen), "symbol"
        )

    assert read_screened_symbols("Beta") == [("BBB",)]
    assert (
        read_screened_symbols("beta")
        == read_screened_symbols("symbol")
        == [("AAA",), ("AAA",), ("BBB",)]
    )
    assert read_screened_symbols(
        feature_column(reopened_lake.features("broker"), "symbol") == 2
    ) == [("AAA",), ("AAA",)]
    for unknown_name in ("BETA", "symbol_", "source"):
        with pytest.raises(UnknownFeatureError):
            read_screened_symbols(unknown_name)
    assert collect_sorted_rows(
        reopened_lake.feature_catalog().drop("source")
    ) == sorted(
        [
            ("Beta", "boolean", 2, 1.0, 1, 1),
            *((name, "number", 2, 3.0, 2, 3) for name in names[1:]),
        ]
    )
    with pytest.raises(ValueError, match="twice"):
        lake.create_features("broker", *[Feature("again", len, "int")] * 2)
