"""Generate a heavily corrupted copy of a folder of landing tables. All corruption is synthetic, for testing.

Only the invariants the library may rely on are preserved: key columns are non-null, and keys are unique apart from
exact duplicate rows.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barlake.schemas import BAR_KEY

# Table name -> (key columns, other non-nullable columns).
RULES = {
    "zip_trades": (["seq"], ["vendor_symbol", "file_date"]),
    "gzip_trades": (["seq"], ["vendor_symbol", "file_date"]),
    "futures_lines": (["seq"], ["file_name"]),
    "broker_bars": (["seq"], ["chunk_id", "asset_type", "symbol"]),
    "daily_quotes": (["seq"], ["ticker", "fetched_at", "quote_date"]),
    "vendor_files": (["path"], ["landed_at", "content"]),
    "legacy_files": (["path"], ["content"]),
    "lake_bars": (BAR_KEY, []),
    "incoming_bars": (
        ["batch_id", "row_no"],
        ["source", "asset_type", "symbol", "bar_type"],
    ),
    "universe": (["source", "asset_type", "menu_pos"], ["symbol"]),
    "load_requests": (["request_id"], ["requested_at", "command", "source"]),
    "db_products": (["id"], []),
}
REDELIVERED = ("gzip_trades", "incoming_bars")
CATEGORICAL_COLUMNS = (
    "source",
    "asset_type",
    "symbol",
    "bar_type",
    "vendor_symbol",
    "ticker",
    "name",
    "side",
    "command",
)


def scramble(folder: str, target: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    for name, (key_columns, non_null_columns) in RULES.items():
        table = pq.read_table(f"{folder}/{name}.parquet")
        rows = table.to_pylist()
        for row in rng.sample(rows, len(rows) // 4):
            column = rng.choice(table.column_names)
            if column not in [*key_columns, *non_null_columns] and rng.random() < 0.3:
                row[column] = None
            else:
                row[column] = _mutate_value(
                    column, row[column], rng.choice(rows)[column], rng
                )
        rows = list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
        if name in REDELIVERED:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _mutate_value(column: str, value, sampled_value, rng: random.Random):
    """Return a replacement for ``value``. ``sampled_value`` comes from the same column of a random row, to create ties."""
    if value is None:
        return sampled_value
    if isinstance(value, float):
        return rng.choice([math.nan, math.inf, 0.0, -value])
    if column in CATEGORICAL_COLUMNS:
        return rng.choice(
            [sampled_value] * 30 + ["", f"{value} ", value.swapcase(), f"{value}é"]
        )
    if column in ("time_ms", "time_s"):
        return rng.choice([sampled_value, value - value % 60_000, value - value % 300])
    if column == "ts":
        return rng.choice([sampled_value or value, value + timedelta(seconds=30)])
    if column.endswith("_date"):
        return value + timedelta(rng.choice([-31, -1, 1]))
    if column == "symbols":
        return rng.choice([[], [None], [""], [*value, None, *value]])
    return value
