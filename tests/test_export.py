"""Tests for Parquet and JDBC exports. JDBC tests use Spark's bundled Derby as an embedded in-memory database."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from barlake.plans.export import export_bars, read_facts
from barlake.plans.export_audit import COUNT_COLUMNS, audit_export
from barlake.plans.warehouse import (
    DATA_SOURCE,
    OHLCV_BAR,
    PRODUCT,
    JdbcWarehouse,
    ParquetWarehouse,
)
from barlake.queries.common import read_stored_bars
from barlake.schemas import BAR_SCHEMA
from tests.support import (
    NAN,
    at,
    make_bar,
    data_folder,
    make_df,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
)

PRODUCTS = [(9, "AAA"), (7, "AAA"), (3, "bbb"), (4, None)]
UNIVERSE_ROWS = [
    ("broker", "stock", "AAA", 0),
    ("broker", "stock", "AAA", 1),
    ("broker", "futures", "AAA", 0),
    ("other", "stock", "BBB", 0),
]
ID_COLUMN_DDL = "id INT GENERATED BY DEFAULT AS IDENTITY (START WITH 100) PRIMARY KEY"
STAR_SCHEMA = [
    f"CREATE TABLE data_source ({ID_COLUMN_DDL}, name VARCHAR(64) UNIQUE)",
    f"CREATE TABLE product ({ID_COLUMN_DDL}, name VARCHAR(64))",
    f"""CREATE TABLE ohlcv_bar ({ID_COLUMN_DDL}, ts TIMESTAMP NOT NULL, "OPEN" DOUBLE NOT NULL, high DOUBLE NOT NULL,
        low DOUBLE NOT NULL, "CLOSE" DOUBLE NOT NULL, volume DOUBLE, bar_type VARCHAR(16) NOT NULL,
        product_id INT REFERENCES product, data_source_id INT REFERENCES data_source)""",
    "INSERT INTO product VALUES (9, 'AAA'), (7, 'AAA'), (3, 'bbb'), (4, NULL)",
]


@pytest.fixture(params=["parquet", "jdbc"])
def warehouse(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetWarehouse(spark, str(tmp_path)).adopt(
            PRODUCT, make_df(spark, "db_products", PRODUCTS)
        )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in STAR_SCHEMA:
        connection.createStatement().execute(statement)
    connection.close()
    return JdbcWarehouse(spark, url, connections=2)


@pytest.fixture
def export(spark, warehouse):
    def run_export(bars, **filters):
        return export_bars(
            make_df(spark, BAR_SCHEMA, bars),
            make_df(spark, "universe", UNIVERSE_ROWS),
            warehouse,
            **filters,
        )

    return run_export


def test_export_preserves_ids_skips_empty_bars_and_is_idempotent(warehouse, export):
    bars = [
        make_bar("AAA", "2024-03-10 02:30", 1.0, volume=NAN),
        make_bar("AAA", "2024-03-10 02:31", NAN),
        make_bar("ZZZ", "2024-03-10 02:31", None),
        make_bar("BBB", "2024-01-02", 2.0, source="other", bar_type="day_bar"),
    ]
    assert export(bars, source="broker", bar_type="min_bar") == 1
    assert collect_sorted_rows(warehouse.read(DATA_SOURCE), "name") == [("broker",)]
    initial_facts = collect_sorted_rows(warehouse.read(OHLCV_BAR))
    assert collect_sorted_rows(read_facts(warehouse), "product_id", "ts", "volume") == [
        (7, at("2024-03-10 02:30"), None)
    ]

    export(bars)
    export(bars, source="other")
    assert collect_sorted_rows(read_facts(warehouse), "source", "product") == [
        ("broker", "AAA"),
        ("other", "BBB"),
    ]
    assert collect_sorted_rows(warehouse.read(OHLCV_BAR))[:1] == initial_facts
    products = collect_sorted_rows(warehouse.read(PRODUCT))
    assert products[:-1] == sorted(PRODUCTS) and products[-1][1] == "BBB"


def test_resumed_export_writes_facts_for_both_asset_types_of_a_symbol(
    warehouse, export
):
    stock_bars = [
        make_bar("AAA", "2024-01-02 09:30", 1.0),
        make_bar("AAA", "2024-01-02 09:31", 2.0),
    ]
    futures_bars = [
        make_bar("AAA", f"2024-01-02 09:3{minute}", 1.0, asset_type="futures")
        for minute in (0, 1)
    ]
    export(stock_bars)
    export(stock_bars + futures_bars)
    facts = collect_sorted_rows(warehouse.read(OHLCV_BAR), "ts", "close", "id")
    assert sorted((ts.minute, close) for ts, close, _ in facts) == [
        (30, 1.0),
        (30, 1.0),
        (31, 1.0),
        (31, 2.0),
    ]
    assert len({fact_id for *_, fact_id in facts if fact_id < 1000}) == 4


def test_corrected_bar_is_not_reexported(warehouse, export):
    export([make_bar("AAA", "2024-01-02 09:30", 1.0)])
    export([make_bar("AAA", "2024-01-02 09:30", 5.0)])
    assert collect_sorted_rows(warehouse.read(OHLCV_BAR), "close") == [(1.0,)]


def test_audit_distinguishes_missing_stale_and_orphaned_facts(spark, warehouse, export):
    def run_audit(bars, **filters):
        report = audit_export(
            make_df(spark, BAR_SCHEMA, bars),
            make_df(spark, "universe", UNIVERSE_ROWS),
            warehouse,
            **filters,
        )
        return {
            month.month: counts
            for month, *counts in collect_sorted_rows(report, "month", *COUNT_COLUMNS)
        }

    def make_minute_bar(month, minute_offset, close, **options):
        return make_bar(
            "AAA", f"2024-0{month}-02 09:3{minute_offset}", close, **options
        )

    assert run_audit([]) == {}
    unchanged_bars = [
        make_minute_bar(1, 0, 1.0, volume=NAN),
        make_minute_bar(1, 1, None),
        make_bar("ZZZ", "2024-01-02", 1.0),
        make_minute_bar(3, 0, 1.0),
    ]
    futures_bar = make_minute_bar(3, 0, 1.0, asset_type="futures")
    export(
        [
            *unchanged_bars,
            make_minute_bar(2, 0, 1.0),
            make_minute_bar(2, 1, 2.0),
            futures_bar,
            make_minute_bar(4, 0, 1.0),
            make_minute_bar(6, 0, 1.0),
        ]
    )
    swapped_bars = [make_minute_bar(2, 0, 2.0), make_minute_bar(2, 1, 1.0)]
    current_bars = [
        *unchanged_bars,
        *swapped_bars,
        make_minute_bar(3, 1, 1.0),
        make_minute_bar(5, 0, 1.0),
        make_minute_bar(6, 0, 1.0, volume=None),
    ]
    assert run_audit(current_bars) == {
        1: [1, 1, 0, 0, 0],
        2: [2, 2, 0, 2, 0],
        3: [2, 2, 1, 0, 1],
        4: [0, 1, 0, 0, 1],
        5: [1, 0, 1, 0, 0],
        6: [1, 1, 0, 1, 0],
    }
    assert run_audit(current_bars, source="other") == {}


def test_incremental_export_reads_only_facts_in_its_time_range(warehouse, export):
    minute_bars = [
        make_bar("AAA", f"2024-03-{day:02d} 02:30", 1.0) for day in (8, 9, 10, 11)
    ]
    day_bars = [
        make_bar("AAA", day, 1.0, bar_type="day_bar")
        for day in ("2023-03-11", "2024-03-11")
    ]
    export([*minute_bars[:3], *day_bars])
    export([*minute_bars[2:], day_bars[1]])
    assert collect_sorted_rows(warehouse.read(OHLCV_BAR), "bar_type", "ts") == sorted(
        row[3:5] for row in minute_bars + day_bars
    )

    recent_facts = warehouse.facts_between(at("2024-03-10 02:30"), at("2024-03-11"))
    assert collect_sorted_rows(recent_facts, "ts") == [
        (at("2024-03-10 02:30"),),
        (at("2024-03-11"),),
    ]
    if isinstance(warehouse, ParquetWarehouse):
        assert {path.split("/")[-3] for path in recent_facts.inputFiles()} == {
            f"period={day}" for day in ("2024-01-01", "2024-03-10", "2024-03-11")
        }
    else:
        assert "GreaterThanOrEqual(TS" in get_physical_plan(recent_facts)


@pytest.mark.parametrize("warehouse", ["parquet"], indirect=True)
def test_append_does_not_read_other_period_partitions(warehouse, export, tmp_path):
    old_bar = make_bar("AAA", "2024-03-08 02:30", 1.0)
    new_bars = [make_bar("AAA", f"2024-03-11 02:3{n}", 1.0) for n in range(2)]
    export([old_bar, new_bars[0]])
    (file,) = (
        path for path in list_parquet_files(tmp_path) if "2024-03-08" in str(path)
    )
    content = file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    file.write_bytes(b"x" * len(content))
    export(new_bars)
    file.write_bytes(content)
    assert (
        len(set(collect_sorted_rows(warehouse.read(OHLCV_BAR), "id")))
        == warehouse.read(OHLCV_BAR).count()
        == 3
    )


def test_fact_file_count_depends_on_size_not_input_partitioning(
    spark, configure, tmp_path
):
    bars = (
        read_stored_bars(spark, data_folder("sf0.001"))
        .filter("bar_type = 'day_bar'")
        .repartition(8, "symbol")
    )

    def measure_files_per_partition(dir_name):
        warehouse = ParquetWarehouse(spark, str(tmp_path / dir_name))
        n_skipped = export_bars(bars, bars, warehouse)
        assert (
            warehouse.read(OHLCV_BAR).select(F.count_distinct("id")).first()[0]
            + n_skipped
            == bars.count()
        )
        files = list_parquet_files(tmp_path / dir_name / OHLCV_BAR.name)
        return len(files) / len({file.parent for file in files})

    assert measure_files_per_partition("small") == 1
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert measure_files_per_partition("large") > 1


@pytest.mark.parametrize("warehouse", ["jdbc"], indirect=True)
def test_repeated_task_commits_do_not_duplicate_facts(warehouse, export, monkeypatch):
    original_stage = warehouse._stage
    monkeypatch.setattr(
        warehouse,
        "_stage",
        lambda staging_table, df: [original_stage(staging_table, df) for _ in range(2)],
    )
    export(
        [
            make_bar("AAA", "2024-01-02 09:30", 1.0, asset_type=asset_type)
            for asset_type in ("stock", "futures")
        ]
    )
    assert (
        collect_sorted_rows(read_facts(warehouse), "source", "product", "close")
        == [("broker", "AAA", 1.0)] * 2
    )
    assert collect_sorted_rows(warehouse.read(DATA_SOURCE), "name") == [
        ("broker",),
        ("other",),
    ]


@pytest.mark.parametrize("warehouse", ["jdbc"], indirect=True)
def test_failed_append_writes_no_facts_and_drops_staging_table(
    warehouse, export, monkeypatch
):
    original_stage = warehouse._stage

    def stage_and_fail(staging_table, df):
        original_stage(staging_table, df)
        if staging_table.startswith(OHLCV_BAR.name):
            raise ConnectionError

    monkeypatch.setattr(warehouse, "_stage", stage_and_fail)
    with pytest.raises(ConnectionError):
        export([make_bar("AAA", "2024-01-02 09:30", 1.0)])
    assert warehouse.read(OHLCV_BAR).isEmpty()
    tables = warehouse._load(
        query="SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_sorted_rows(tables) == [
        ("DATA_SOURCE",),
        ("OHLCV_BAR",),
        ("PRODUCT",),
    ]


def test_export_rejects_unknown_bar_type(export):
    with pytest.raises(ValueError, match="unknown bar type"):
        export([], bar_type="week_bar")
