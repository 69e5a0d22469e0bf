"""The job that derives coarser bars from minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.lake.lake import Lake
from barlake.lake.store import TableChange
from barlake.lake.tables import DERIVED_BARS
from barlake.operators.bars import roll_up_minute_bars


def derive_bars(lake: Lake, bars: DataFrame | None = None) -> DataFrame:
    """Rebuild the derived hourly and daily bars, by default from the lake's minute bars, and return the stored table."""
    derived = roll_up_minute_bars(lake.bars() if bars is None else bars)
    lake.store.write(
        TableChange(DERIVED_BARS, derived, replaces=lake.store.partitions(DERIVED_BARS))
    )
    return lake.store.read(DERIVED_BARS)
