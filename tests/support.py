"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import gzip
import io
import math
import os
import zipfile
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from barlake.schemas import BAR_SCHEMA
from barlake.sources.landing import TABLE_SCHEMAS

NAN = math.nan


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of a landing table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all landing tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    """Write raw files under ``folder`` from a mapping of relative paths to bytes."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_files_df(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    return make_df(spark, "path string, content binary", contents.items())


def list_parquet_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def make_zip_trade(
    seq: int,
    time: str | None,
    price: float | None,
    qty: float = 1.0,
    day: date | None = None,
) -> dict:
    """Build a trade for symbol V at a UTC time. The file date defaults to the trade date."""
    time_ms = (
        None
        if time is None
        else (at(time) - at("1970-01-01")) // timedelta(milliseconds=1)
    )
    file_date = day or at(time or "1970-01-01").date()
    return {
        "seq": seq,
        "vendor_symbol": "V",
        "file_date": file_date,
        "price": price,
        "qty": qty,
        "time_ms": time_ms,
    }


def make_load_request(
    request_id,
    start=None,
    end=None,
    *,
    command="update",
    source="broker",
    symbols=None,
    asset_type=None,
):
    """Build a load request submitted on 2024-03-12."""
    date_range = [day and date.fromisoformat(day) for day in (start, end)]
    return (
        request_id,
        at("2024-03-12 23:30"),
        command,
        source,
        *date_range,
        symbols,
        asset_type,
    )


def make_bar(
    symbol,
    ts,
    close,
    *,
    source="broker",
    asset_type="stock",
    bar_type="min_bar",
    volume=1.0,
) -> tuple:
    """Build a bar with all four OHLC prices set to ``close``."""
    return (
        source,
        asset_type,
        symbol,
        bar_type,
        at(ts) if isinstance(ts, str) else ts,
        *[close] * 4,
        volume,
    )


def make_day_bars(
    spark: SparkSession,
    closes: dict[str, Sequence[float | None]],
    start: str = "2023-01-01",
) -> DataFrame:
    """Build daily stock bars for consecutive days from ``start``. A close of ``None`` omits that day's bar."""
    rows = [
        make_bar(
            symbol,
            at(start) + timedelta(day),
            float(close),
            source="daily_vendor",
            bar_type="day_bar",
        )
        for symbol, history in closes.items()
        for day, close in enumerate(history)
        if close is not None
    ]
    return make_df(spark, BAR_SCHEMA, rows)


def zip_bytes(text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("trades.csv", text)
    return buffer.getvalue()


def gzip_bytes(text: str) -> bytes:
    return gzip.compress(text.encode())


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``folder`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(
                result.column(name).to_pylist()
                for name in columns or range(result.num_columns)
            )
        )
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(result, expected)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float values first, so rounding errors in doubles cannot reorder rows."""
    exact_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        (
            (1, value)
            if isinstance(value, float) and value == value
            else (0, value is None)
        )
        for value in row
    ]
    return exact_keys + float_keys
