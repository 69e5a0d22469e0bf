"""Tests for legacy lake migrations. All file contents, including corrupt files, are synthetic."""

import pyarrow as pa
import pytest

from barlake.errors import SourceExistsError, VerificationError
from barlake.operators.features import feature_column
from barlake.plans import migrate
from barlake.plans.migrate_features import migrate_features
from barlake.queries.migrations import migrate_legacy_features
from barlake.schemas import INSTRUMENT_SCHEMA, OHLCV
from barlake.sources.landing import read_files
from tests.support import (
    NAN,
    at,
    make_bar,
    make_files_df,
    make_df,
    parquet_bytes,
    collect_sorted_rows,
    write_files,
    write_tables,
)

HEADER = b"ts,open,high,low,close,volume\r\n"


def path(name, lake_name="old", ending="csv"):
    return f"{lake_name}/s/day_bar/{name}_historical_data.{ending}"


def make_bars_parquet(ts, close):
    return parquet_bytes(**dict.fromkeys(OHLCV, close), ts=ts)


def test_tagging_matches_exact_symbols_and_never_overwrites(spark, tmp_path):
    universe_rows = [
        ("s", "stock", "ES", 0),
        ("s", "futures", "ES", 0),
        *[("s", "futures", "MES", n) for n in (1, 2)],
    ]
    universe_df = make_df(
        spark,
        "universe",
        [*universe_rows, ("s", "fx", "AB", 0), ("other", "stock", "ZZ", 0)],
    )
    files_df = make_files_df(
        spark,
        {path(name): name.encode() for name in ("ES", "MES", "ZZ", "AB", "fx_AB")},
    )
    report = migrate.tag_files(files_df, universe_df, str(tmp_path))
    assert collect_sorted_rows(report.renamed) == [(path("futures_MES"), b"MES")]
    expected_reasons = {
        path("AB"): "target_exists",
        path("ES"): "ambiguous",
        path("ZZ"): "unmatched",
    }
    assert dict(collect_sorted_rows(report.untagged)) == expected_reasons


def test_csv_import_is_atomic_per_file_and_deduplicates_by_greatest_path(spark, lake):
    lake.register("s", {"stock": ["A"]})
    malformed_files = {
        path("stock_A", "x"): HEADER + b"2020-01-01,9,9,9,9,9\n2020-01",
        path("stock_A", "y"): b"2020-01-01,9,9,9,9,9\n",
        path("stock_A", "z"): b"",
        path("stock_A", "zz"): HEADER + b"\xff\xfe\n",
    }
    files = {
        path("stock_A", "a"): HEADER + b"2020-01-01,1,1,1,1,1\n2020-01-02,1,1,1,1,1\n",
        path("stock_A", "b"): HEADER
        + b"2020-01-02,2,2,2,2,2\r\n\r\n2020-01-02 00:00:00,3,3,3,,3",
        path("stock_A", "c"): HEADER,
        path("stock_B"): b"not registered",
        path("A"): b"not tagged",
    }
    failed_df = migrate.import_csv_files(
        lake, make_files_df(spark, files | malformed_files)
    )
    assert collect_sorted_rows(failed_df, "path") == [
        (file_path,) for file_path in malformed_files
    ]
    assert collect_sorted_rows(lake.bars(), "ts", "open", "close") == [
        (at("2020-01-01"), 1.0, 1.0),
        (at("2020-01-02"), 3.0, None),
    ]

    migrate.import_csv_files(lake, make_files_df(spark, files))
    assert (lake.bars().count(), lake.rejected_rows().count()) == (2, 2)


def test_parquet_import_preserves_local_time_and_truncates_to_microseconds(spark, lake):
    lake.register("s", {"stock": ["A", "B"]})
    nanosecond_ts = pa.array([1_001, 1_999, None, -1], pa.timestamp("ns"))
    tz_aware_ts = pa.array([0], pa.timestamp("us", "Asia/Tokyo"))
    files = {
        path("stock_A", ending="parquet"): make_bars_parquet(
            nanosecond_ts, [1.0, NAN, 3.0, 4.0]
        ),
        path("stock_B", ending="parquet"): make_bars_parquet(tz_aware_ts, [5]),
        path("stock_B", "y", "parquet"): make_bars_parquet(tz_aware_ts, [6.0])[:-9],
        path("stock_B", "z", "parquet"): parquet_bytes(ts=tz_aware_ts, close=[7.0]),
    }
    assert migrate.import_parquet_files(lake, make_files_df(spark, files)).count() == 2
    assert collect_sorted_rows(lake.bars(), "symbol", "ts", "close") == [
        ("A", at("1969-12-31 23:59:59.999999"), 4.0),
        ("A", at("1970-01-01 00:00:00.000001"), None),
        ("B", at("1970-01-01 09:00"), 5.0),
    ]


@pytest.mark.parametrize("written", [[1.0], [1.0, None, None], [2.0, None]])
def test_verification_detects_missing_duplicate_and_changed_rows(spark, written):
    expected_df = make_df(spark, "close double", [(1.0,), (None,)])
    migrate.verify_copy(expected_df, expected_df)
    with pytest.raises(VerificationError):
        migrate.verify_copy(expected_df, make_df(spark, "close double", zip(written)))


def test_legacy_universes_register_once_and_are_replaced_individually(spark, lake):
    universe_files = {
        f"{name}_data_menu.yaml": b"stock: [A]" for name in ("a/s", "a/t", "b/s")
    }
    skipped_df = migrate.register_menus(
        lake.store,
        make_files_df(spark, universe_files | {"c/s_data_menu.yaml": b"text"}),
    )
    assert collect_sorted_rows(skipped_df, "path") == [("c/s_data_menu.yaml",)]
    updated_files_df = make_files_df(
        spark, {"a/s_data_menu.yaml": b"fx: [B]", "a/t_data_menu.yaml": b"text"}
    )
    with pytest.raises(SourceExistsError):
        migrate.register_menus(lake.store, updated_files_df)
    migrate.register_menus(lake.store, updated_files_df, replace=True)
    entries = collect_sorted_rows(
        lake.store.read(migrate.LEGACY_MENUS), "lake", "source", "symbol"
    )
    assert entries == [("a", "s", "B"), ("a", "t", "A"), ("b", "s", "A")]


def test_migrates_mixed_layout_legacy_lake_without_modifying_source_files(
    spark, lake, tmp_path
):
    files = {
        "old/s_data_menu.yaml": b"stock: [A, B]\nfx: [C]\nbond: [E]",
        path("A"): HEADER + b"2020-01-01,1,1,1,1,1",
        path("stock_B"): HEADER + b"2020-01-01,2,2,2,2,2",
        path("fx_C", ending="parquet"): make_bars_parquet([at("2020-01-01")], [3.0]),
        "old/s/_index.parquet": parquet_bytes(ticker=["A", "B"], watched=[False, True]),
        path("D"): HEADER,
        path("E"): HEADER + b"2020-01-01,4,4,4,4,4",
        path("stock_A", "older"): HEADER + b"2019-01-01,9,9,9,9,9",
    }
    input_dir = write_files(tmp_path / "in", files)
    failed_df = migrate.migrate_lake(lake, read_files(spark, input_dir), "old")
    assert collect_sorted_rows(failed_df, "path", "error") == [
        (path("D"), "no asset type: unmatched")
    ]
    bars = collect_sorted_rows(lake.bars(), "symbol", "asset_type", "close")
    assert bars == [
        ("A", "stock", 1.0),
        ("B", "stock", 2.0),
        ("C", "fx", 3.0),
        ("E", "bond", 4.0),
    ]
    assert collect_sorted_rows(
        lake.read_many("s", ["A", "B"], screen="watched"), "symbol"
    ) == [("B",)]
    assert dict(collect_sorted_rows(read_files(spark, input_dir))) == files


FEATURE_FILES = {
    "a/s/_index.parquet": parquet_bytes(
        ticker=["A", "B", "b"], n=[5, 0, 1], ok=[True, False, True], mix=[False] * 3
    ),
    "b/s/_index.parquet": parquet_bytes(
        ticker=["A", "A", None], n=[7.0, NAN, 1.0], mix=[0] * 3, Symbol=[1] * 3
    ),
    "c/s/_index.parquet": parquet_bytes(
        **{"ticker": pa.array([], pa.string()), "p.`e`": pa.array([], pa.bool_())}
    ),
    "d/s/_index.parquet": b"damaged",
    "e/s/_index.parquet": parquet_bytes(ticker=["B"], N=[False], symbol=[3]),
}


def test_feature_migration_preserves_names_and_types_and_reports_skipped_data(
    spark, lake
):
    lake.register("s", {"stock": ["A", "B", "C"]})
    lake.store_features(
        "s",
        make_df(
            spark, f"{INSTRUMENT_SCHEMA}, own int, n int", [("s", "stock", "C", 1, 1)]
        ),
    )
    errors = collect_sorted_rows(
        migrate_features(lake, make_files_df(spark, FEATURE_FILES)), "path", "error"
    )
    assert errors[0][1] == "unregistered ticker: b"
    assert [file_path[0] for file_path, _ in errors] == ["a", "d"]
    assert lake.feature_names("s") == [
        "own",
        "N",
        "Symbol",
        "mix",
        "n",
        "ok",
        "p.`e`",
        "symbol",
    ]
    features_df = lake.features("s")
    dtypes = features_df.select(
        *(feature_column(features_df, name) for name in ("n", "N", "ok", "p.`e`"))
    ).dtypes
    assert [dtype for _, dtype in dtypes] == ["double", "boolean", "boolean", "boolean"]
    values = collect_sorted_rows(
        features_df.select("symbol", "own", feature_column(features_df, "n"))
    )
    assert values == [("A", None, None), ("B", None, 0.0), ("C", 1, None)]
    assert "n" not in map(str.lower, features_df.columns)


def test_migrated_feature_filters_keep_zero_but_exclude_false(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        legacy_files=FEATURE_FILES.items(),
        universe=[
            ("s", "stock", "A", 0),
            ("s", "stock", "A", 1),
            ("s", "fx", "A", 0),
            ("s", "stock", "B", 2),
        ],
        lake_bars=[
            make_bar(symbol, f"2024-01-0{n}", None, source="s", bar_type="day_bar")
            for n, symbol in enumerate("AAB", 1)
        ],
    )
    assert collect_sorted_rows(
        migrate_legacy_features(spark, input_dir).drop("source")
    ) == [
        ("fx", "A", "Symbol", 1.0, True, 0),
        ("fx", "A", "mix", 0.0, True, 0),
        ("fx", "A", "ok", 1.0, True, 0),
        ("stock", "A", "Symbol", 1.0, True, 2),
        ("stock", "A", "mix", 0.0, True, 2),
        ("stock", "A", "ok", 1.0, True, 2),
        ("stock", "B", "N", 0.0, False, 0),
        ("stock", "B", "mix", 0.0, False, 0),
        ("stock", "B", "n", 0.0, True, 1),
        ("stock", "B", "ok", 0.0, False, 0),
        ("stock", "B", "symbol", 3.0, True, 1),
    ]
