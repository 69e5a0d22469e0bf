"""Tests for tick aggregation, gap filling, bar rollups and deduplication."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.operators.bars import (
    fill_empty_bars,
    roll_up_minute_bars,
    keep_latest,
    roll_up_day_bars,
)
from barlake.operators.ticks import build_daily_minute_bars, ticks_to_bars
from barlake.schemas import BAR_SCHEMA, OHLCV
from barlake.sources.trades import zip_ticks
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_bar,
    make_df,
    collect_sorted_rows,
    make_zip_trade,
)

TICK_SCHEMA = (
    "vendor_symbol string, seq bigint, epoch_us bigint, price double, size double"
)
EMPTY = (None, None, None, None, 0.0)


def test_minute_bars_order_ticks_by_time_then_sequence_and_fill_gaps(spark):
    raw_trades = [
        ("2024-01-02 00:00:10", 101.0, 1.0),
        ("2024-01-02 00:00:10", 103.0, 2.0),
        ("2024-01-02 00:00:59.999", 102.0, 0.5),
        ("2024-01-02 00:00:30", 99.0, 1.5),
        ("2024-01-02 00:01:00", NAN, 1.0),
        ("2024-01-02 00:01:10", 104.0, 2.0),
        ("2024-01-02 00:03:05", 100.0, 4.0),
        ("2024-01-02 00:04:00", None, NAN),
        ("2024-01-01 23:59:59", 1.0, 1.0),
        (None, 1.0, 1.0),
    ]
    trades = [
        make_zip_trade(seq, time, price, qty, day=date(2024, 1, 2))
        for seq, (time, price, qty) in enumerate(raw_trades)
    ]
    bars = build_daily_minute_bars(
        zip_ticks(make_df(spark, "zip_trades", trades)), ["vendor_symbol"]
    )
    assert collect_sorted_rows(bars, "ts", *OHLCV, "n_trades") == [
        (None, None, 1.0, 1.0, None, 2.0, 2),
        (at("2024-01-02 00:00"), 101.0, 103.0, 99.0, 102.0, 5.0, 4),
        (at("2024-01-02 00:01"), 104.0, 104.0, 104.0, 104.0, 3.0, 2),
        (at("2024-01-02 00:02"), *EMPTY, 0),
        (at("2024-01-02 00:03"), 100.0, 100.0, 100.0, 100.0, 4.0, 1),
        (at("2024-01-02 00:04"), *EMPTY, 1),
    ]


times = st.sampled_from(
    [
        -61_000_000,
        -1,
        0,
        1,
        44_999_999,
        45_000_000,
        59_999_999,
        60_000_000,
        7_200_000_000,
        None,
    ]
)
amounts = st.none() | st.integers(-2, 5).map(float)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.tuples(times, amounts, amounts),
        min_size=5,
        max_size=40,
    )
)
def test_bars_match_sort_based_reference_for_any_sequence_numbers(spark, ticks):
    buckets = defaultdict(list)
    for epoch_us, _, price, size in sorted(
        (t, seq, p, s) for seq, (t, p, s) in ticks.items() if t is not None
    ):
        for seconds in (45, 60, 3600):
            buckets[seconds, epoch_us // (seconds * 10**6) * seconds].append(
                (price, size)
            )
    expected = []
    for (seconds, start), trades in buckets.items():
        prices = [price for price, _ in trades if price is not None]
        ohlc = (
            (prices[0], max(prices), min(prices), prices[-1]) if prices else EMPTY[:4]
        )
        ts = datetime(1970, 1, 1) + timedelta(seconds=start)
        expected.append(
            (
                seconds,
                "A",
                ts,
                *ohlc,
                float(sum(size or 0 for _, size in trades)),
                len(trades),
            )
        )

    ticks_df = make_df(
        spark, TICK_SCHEMA, [("A", seq, *tick) for seq, tick in ticks.items()]
    )
    widths = [timedelta(seconds=seconds) for seconds in (45, 60, 3600)]
    assert_same_rows(ticks_to_bars(ticks_df, ["vendor_symbol"], widths), expected)


@pytest.mark.parametrize(
    "width",
    [
        timedelta(minutes=7),
        timedelta(0),
        timedelta(days=2),
        timedelta(milliseconds=500),
    ],
)
def test_rejects_invalid_bar_width(spark, width):
    with pytest.raises(ValueError, match="divide 24 hours"):
        ticks_to_bars(make_df(spark, TICK_SCHEMA, []), ["vendor_symbol"], [width])


def test_preserves_timestamps_in_dst_gap(spark):
    ticks = zip_ticks(
        make_df(spark, "zip_trades", [make_zip_trade(1, "2024-03-10 02:30:15", 5.0)])
    )
    assert collect_sorted_rows(ticks_to_bars(ticks, ["vendor_symbol"]), "ts") == [
        (at("2024-03-10 02:30"),)
    ]
    bars = make_df(
        spark,
        BAR_SCHEMA,
        [
            make_bar("A", "2024-03-10 01:59", 1.0),
            make_bar("A", "2024-03-10 02:01", 1.0),
        ],
    )
    assert collect_sorted_rows(fill_empty_bars(bars).filter("added"), "ts") == [
        (at("2024-03-10 02:00"),)
    ]
    assert [
        ts.hour for (ts,) in collect_sorted_rows(roll_up_minute_bars(bars), "ts")
    ] == [0, 1, 2]


def test_gap_filling_handles_unaligned_timestamps_and_stops_at_midnight(spark):
    timestamps = [
        "2024-01-02 23:55:30",
        "2024-01-02 23:55:40",
        "2024-01-02 23:57:10",
        "2024-01-03 00:02:00",
    ]
    filled = fill_empty_bars(
        make_df(
            spark,
            BAR_SCHEMA,
            [make_bar("A", ts, None, volume=None) for ts in timestamps],
        )
    )
    assert collect_sorted_rows(filled.filter("added"), "ts", *OHLCV) == [
        (at(f"2024-01-02 23:{m}"), *EMPTY) for m in (56, 57)
    ]
    assert collect_sorted_rows(filled.filter("not added"), "ts", "volume") == [
        (at(ts), None) for ts in timestamps
    ]
    assert fill_empty_bars(filled.drop("added")).filter("added").isEmpty()


def test_rollup_skips_missing_values_per_column(spark):
    series_key = ("s", "stock", "A", "day_bar")
    day_bars = [
        (*series_key, at("2024-02-29"), NAN, 5.0, 4.0, 4.5, -1.0),
        (*series_key, at("2024-03-01"), 4.0, NAN, 0.0, 6.0, 3.0),
        (*series_key, at("2024-03-03"), 7.0, 8.0, None, None, NAN),
        (*series_key, at("2024-03-04")),
    ]
    assert collect_sorted_rows(
        roll_up_day_bars(make_df(spark, BAR_SCHEMA, day_bars)),
        "period",
        "period_start",
        *OHLCV,
        "n_bars",
    ) == [
        ("month", date(2024, 2, 1), None, 5.0, 4.0, 4.5, -1.0, 1),
        ("month", date(2024, 3, 1), 4.0, 8.0, 0.0, 6.0, 3.0, 3),
        ("week", date(2024, 2, 26), 4.0, 8.0, 0.0, 6.0, 2.0, 3),
        ("week", date(2024, 3, 4), *EMPTY, 1),
    ]


def test_keep_latest_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "k string, batch int, n int, a int, b int",
        [("x", 1, 9, 1, 1), *[("x", 2, 1, None, 2)] * 2],
    )
    assert collect_sorted_rows(
        keep_latest(df.repartition(3), ["k"], ["batch", "n"])
    ) == [("x", 2, 1, None, 2)]
    assert collect_sorted_rows(keep_latest(df, ["k"], ["n"])) == [("x", 1, 9, 1, 1)]
