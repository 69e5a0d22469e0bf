"""Single-source data-quality checks: invalid bars, trade file errors, price spikes and quote revisions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.clock import MINUTE_US, day_of_epoch, from_epoch
from barlake.functions.numbers import floor_to, is_finite, ohlcv_without_nan
from barlake.operators.ordered import (
    max_before,
    scan_in_slices,
    sequence_slice,
    with_previous,
)
from barlake.operators.quantiles import exact_medians
from barlake.schemas import OHLCV, PRICE_COLUMNS, SERIES_KEY
from barlake.scratch import materialize

_FILE_KEY = ["vendor_symbol", "day"]


def audit_bars(bars: DataFrame) -> DataFrame:
    """Count the bars failing each check, per series. A bar can fail several; comparisons with null are not failures."""
    high = F.col("high")
    low = F.col("low")
    volume = F.col("volume")
    n_missing = sum(F.col(name).isNull().cast("int") for name in PRICE_COLUMNS)
    violations = {
        "n_empty": n_missing == len(PRICE_COLUMNS),
        "n_incomplete": n_missing.between(1, len(PRICE_COLUMNS) - 1),
        "n_nonpositive": F.least(*PRICE_COLUMNS) <= 0,
        "n_inconsistent": (F.greatest(*PRICE_COLUMNS) > high)
        | (F.least(*PRICE_COLUMNS) < low),
        "n_bad_volume": volume.isNull() | (volume < 0),
    }
    return (
        bars.select(*SERIES_KEY, *ohlcv_without_nan())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_bars"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
            (F.count("*") - F.count_if(reduce(or_, violations.values()))).alias(
                "n_clean"
            ),
        )
    )


def audit_trade_files(ticks: DataFrame) -> DataFrame:
    """Count duplicate, missing, late, misdated and unpriced trades in each daily file.

    A trade is late if an earlier row in its file has a later timestamp. Missing trades are gaps between the file's
    minimum and maximum id. Ids are sequential, so packing them into bitmaps cuts the row count 64-fold before merging.
    """
    trades = ticks.select(
        *_FILE_KEY, "seq", "epoch_us", "trade_id", (F.col("price") > 0).alias("priced")
    )
    trade_id, n_rows = F.col("trade_id"), F.count("*")
    id_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), trade_id.bitwiseAND(63).cast("int")
    )
    n_ids = F.bit_count(F.zeroifnull(F.bit_or(id_mask)))
    counts = {
        "n_rows": n_rows,
        "n_ids": n_ids,
        "n_repeated": F.count(trade_id) - n_ids,
        "n_late": F.count_if(F.col("epoch_us") < F.col("latest")),
        "n_off_day": n_rows - F.count_if(day_of_epoch("epoch_us") == F.col("day")),
        "n_unpriced": n_rows - F.count_if("priced"),
    }
    id_range = [F.min(trade_id).alias("lowest"), F.max(trade_id).alias("highest")]
    n_missing_ids = F.zeroifnull(
        F.max("highest") - F.min("lowest") + 1 - F.sum("n_ids")
    )
    return (
        scan_in_slices(
            trades,
            _FILE_KEY,
            ["seq"],
            sequence_slice("seq"),
            latest=max_before("epoch_us"),
        )
        .groupBy(*_FILE_KEY, F.shiftright(trade_id, 6))
        .agg(*id_range, *[count.alias(name) for name, count in counts.items()])
        .groupBy(*_FILE_KEY)
        .agg(
            n_missing_ids.alias("n_missing_ids"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .select(
            *_FILE_KEY,
            "n_rows",
            "n_repeated",
            "n_missing_ids",
            "n_late",
            "n_off_day",
            "n_unpriced",
        )
    )


def flag_price_spikes(
    ticks: DataFrame,
    width_minutes: int = 5,
    min_trades: int = 5,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return trades priced more than a relative ``tolerance`` from the exact median of their symbol and time bucket.

    Only buckets that contain a spike are joined back to the trades. They are materialized first, so the planner can
    broadcast them when the result is small.
    """
    bucket_key = ["bucket_us", "vendor_symbol"]
    price = F.col("price")
    median = F.col("median")
    trades = ticks.filter(F.col("epoch_us").isNotNull() & is_finite(price)).select(
        "seq",
        "vendor_symbol",
        "epoch_us",
        "price",
        floor_to("epoch_us", width_minutes * MINUTE_US).alias("bucket_us"),
    )

    def is_outlier(col_name: str) -> Column:
        return F.abs(F.col(col_name) - median) > tolerance * median

    bucket_stats = exact_medians(trades, bucket_key, "price").filter(
        (F.col("group_size") >= min_trades) & (median > 0)
    )
    spike_buckets = materialize(
        bucket_stats.filter(is_outlier("lowest") | is_outlier("highest")).select(
            *bucket_key, "median"
        )
    )
    return (
        trades.join(spike_buckets, bucket_key)
        .filter(is_outlier("price"))
        .select(
            "seq",
            "vendor_symbol",
            from_epoch("epoch_us").alias("ts"),
            "price",
            median.alias("median_price"),
        )
    )


def find_quote_revisions(quotes: DataFrame) -> DataFrame:
    """Return one row per field that the daily vendor changed between consecutive deliveries of a ticker and date."""
    quote_key = ["ticker", "quote_date"]
    deliveries = quotes.select(
        *quote_key, "seq", "fetched_at", F.struct(*ohlcv_without_nan()).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in OHLCV
    ]
    return (
        with_previous(deliveries, quote_key, "seq", "new", name="old")
        .filter(old != new)
        .select("*", F.inline(F.array(*fields)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("seq", "field", *quote_key, "fetched_at", "old_value", "new_value")
    )
