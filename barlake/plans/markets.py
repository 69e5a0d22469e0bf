"""Load multiple markets of the zip exchange.

The same symbol trades at different prices on the spot market and both futures markets. Each market is therefore stored
as a separate source, and is read, refreshed, exported and dropped like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import DateTimeLike
from barlake.lake.lake import Lake
from barlake.lake.store import WriteRun
from barlake.lake.tables import LOAD_LOG
from barlake.operators.selection import as_list
from barlake.plans.ingest import add_source, update_source
from barlake.session import run_concurrently
from barlake.sources.archives import (
    DEFAULT_MARKET,
    MARKET_FOLDERS,
    select_daily_archives,
    get_market_source,
)
from barlake.sources.landing import Landing


def load_markets(
    lake: Lake,
    landing: Landing,
    markets: Sequence[str] = (DEFAULT_MARKET,),
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
) -> DataFrame:
    """Add each market to the lake, or refresh it if already registered. Loads all landed days by default.

    Returns the outcome of each instrument-day with its ``market``; ``detail`` gives the reason an archive was skipped.
    """

    def load_source(source: str) -> WriteRun:
        min_day, max_day = (
            select_daily_archives(landing.table("vendor_files"), source)
            .agg(F.min("day"), F.max("day"))
            .first()
        )
        job = update_source if source in lake.sources() else add_source
        return job(
            lake, landing, source, start or min_day or date.today(), end or max_day
        ).run

    sources = [get_market_source(market) for market in dict.fromkeys(as_list(markets))]
    return with_market(
        lake.store.read_runs(
            LOAD_LOG, *run_concurrently(lake.spark, load_source, sources)
        )
    )


def with_market(df: DataFrame) -> DataFrame:
    """Prepend a ``market`` column derived from ``source``."""
    market_by_source = F.create_map(
        *(
            F.lit(name)
            for market in MARKET_FOLDERS
            for name in (get_market_source(market), market)
        )
    )
    return df.select(
        F.try_element_at(market_by_source, F.col("source")).alias("market"), "*"
    )
