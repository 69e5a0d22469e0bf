"""Test index tracking, bracket orders and minimum-variance portfolios against hand-computed and Python references."""

import math
import random
from bisect import bisect_right
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from barlake.analytics.brackets import (
    STOP_LOSS_RATIO,
    TAKE_PROFIT_RATIO,
    simulate_bracket_orders,
)
from barlake.analytics.index_tracking import track_indexes
from barlake.models.portfolio import minimum_variance_portfolio
from barlake.queries import models, research
from barlake.queries.sql_parts import PRICED_ZIP_TICKS, VALID_DAY_BARS
from barlake.sources.index_pages import read_members
from barlake.sources.landing import read_table
from barlake.sources.trades import zip_ticks
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_day_bars,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
    make_zip_trade,
)


def read_stock_closes(folder):
    sql = f"SELECT symbol, ts, close FROM {VALID_DAY_BARS} WHERE source = 'daily_vendor' AND asset_type = 'stock'"
    by_symbol = groupby(collect_sorted_rows(run_sql(folder, sql)), lambda row: row[0])
    return {symbol: [row[1:] for row in rows] for symbol, rows in by_symbol}


def test_index_levels_match_hand_computed_values(spark):
    bars_df = make_day_bars(
        spark,
        {
            "A": [10, 20, None, 20, 10, 10],
            "B": [10, 10],
            "C": [None, 5, None, 10, 10, 20],
        },
    )
    snapshots = {1: "AABCZ", 3: "BC", 5: "Z"}
    members = [
        ("I", date(2023, 1, day), ticker)
        for day, tickers in snapshots.items()
        for ticker in tickers
    ]
    levels_df = track_indexes(
        make_df(spark, "index_name string, day date, ticker string", members), bars_df
    )
    assert [
        (day.day, level, rebalance_day.day, n_held)
        for _, day, level, rebalance_day, n_held in collect_sorted_rows(levels_df)
    ] == [
        (2, 150.0, 1, 2),
        (4, 225.0, 3, 2),
        (5, 225.0, 3, 2),
        (6, 225.0, 5, 0),
    ]


def test_index_levels_match_reference_portfolio(spark, folder):
    closes = read_stock_closes(folder)
    snapshots_by_index = defaultdict(lambda: defaultdict(set))
    expected = []
    members_df = read_members(read_table(spark, folder, "vendor_files"))
    for index_name, day, ticker in collect_sorted_rows(
        members_df, "index_name", "day", "ticker"
    ):
        snapshots_by_index[index_name][day].add(ticker)
    closes_by_day = defaultdict(dict)
    for symbol, history in closes.items():
        for ts, close in history:
            closes_by_day[ts.date()][symbol] = close
    for index_name, snapshots in snapshots_by_index.items():
        prices, shares, portfolio_value, rebalance_day = {}, {}, 100.0, None
        for day in sorted({*closes_by_day, *snapshots}):
            prices |= closes_by_day.get(day, {})
            portfolio_value = (
                sum(n * prices[symbol] for symbol, n in shares.items())
                or portfolio_value
            )
            if rebalance_day and day in closes_by_day:
                expected.append(
                    (index_name, day, portfolio_value, rebalance_day, len(shares))
                )
            if day in snapshots:
                constituents, rebalance_day = snapshots[day] & prices.keys(), day
                shares = {
                    symbol: portfolio_value / len(constituents) / prices[symbol]
                    for symbol in constituents
                }
    assert expected
    assert_same_rows(research.replicate_index(spark, folder), expected)


def simulate_positions(
    trades, target=TAKE_PROFIT_RATIO, stop=STOP_LOSS_RATIO, time_limit=timedelta(days=1)
):
    """Simulate bracket orders in plain Python over sorted (symbol, time, seq, price) rows."""
    for symbol, rows in groupby(trades, lambda row: row[0]):
        _, times, seqs, prices = zip(*rows)
        for entry_idx, entry_time in enumerate(times):
            if entry_idx and times[entry_idx - 1] >= entry_time.replace(
                second=0, microsecond=0
            ):
                continue
            window_end = bisect_right(times, entry_time + time_limit)
            exit_idx, outcome = window_end - 1, (
                "expired" if window_end < len(times) else "open"
            )
            for idx in range(entry_idx + 1, window_end):
                if not stop <= (ratio := prices[idx] / prices[entry_idx]) <= target:
                    exit_idx, outcome = idx, "target" if ratio > 1 else "stop"
                    break
            entry_exit_fields = [
                column[idx]
                for idx in (entry_idx, exit_idx)
                for column in (seqs, times, prices)
            ]
            yield symbol, *entry_exit_fields, outcome, exit_idx - entry_idx, max(
                prices[entry_idx : exit_idx + 1]
            ), min(prices[entry_idx : exit_idx + 1])


def test_bracket_orders_match_hand_computed_values(spark):
    trades = [
        make_zip_trade(9, "2024-01-01 10:00:10", 100.0),
        make_zip_trade(2, "2024-01-01 10:00:20", 101.0),
        make_zip_trade(3, "2024-01-01 10:00:30", NAN),
        make_zip_trade(4, "2024-01-02 10:00:10", 99.5),
        make_zip_trade(6, "2024-01-02 10:00:10.001", 90.0),
        make_zip_trade(5, "2024-01-02 10:00:10.001", 110.0),
        make_zip_trade(7, "2024-01-02 10:01:00", 90.0),
        make_zip_trade(8, "2024-01-02 23:00:00", 89.0),
    ]
    positions_df = simulate_bracket_orders(
        zip_ticks(make_df(spark, "zip_trades", trades))
    )
    assert collect_sorted_rows(
        positions_df, "entry_seq", "exit_seq", "outcome", "n_trades", "high", "low"
    ) == [
        (4, 5, "target", 1, 110.0, 99.5),
        (7, 8, "stop", 1, 90.0, 89.0),
        (8, 8, "open", 0, 89.0, 89.0),
        (9, 4, "expired", 2, 101.0, 99.5),
    ]


def test_custom_brackets_on_random_walk_with_tied_timestamps_and_large_sequence_numbers(
    spark,
):
    rng, price, traded_at, trades = random.Random(4), 100.0, at("1969-12-31 22:00"), []
    for seq in rng.sample(range(-(1 << 40), 1 << 40), 3000):
        price, traded_at = price * math.exp(rng.gauss(0, 0.002)), traded_at + timedelta(
            seconds=rng.choice([0, 0, 5, 30, 90])
        )
        trades.append(("V", traded_at, seq, price))
    ticks_df = zip_ticks(
        make_df(
            spark,
            "zip_trades",
            [make_zip_trade(seq, str(ts), price) for _, ts, seq, price in trades],
        )
    )
    bracket_args = 1.01, 0.99, timedelta(minutes=7)
    assert_same_rows(
        simulate_bracket_orders(ticks_df, *bracket_args),
        simulate_positions(sorted(trades), *bracket_args),
        tolerance=0,
    )
    with pytest.raises(ValueError, match="whole minutes"):
        simulate_bracket_orders(ticks_df, limit=timedelta(seconds=90))


def test_bracket_orders_match_reference_simulation(spark, folder):
    trades = collect_sorted_rows(
        run_sql(
            folder,
            f"SELECT vendor_symbol, traded_at, seq, price FROM {PRICED_ZIP_TICKS}",
        )
    )
    assert_same_rows(
        research.simulate_bracket_orders(spark, folder),
        simulate_positions(trades),
        tolerance=0,
    )


def test_stocks_without_overlapping_days_get_inverse_variance_weights(spark):
    closes = {
        "CALM": [1, 2, 1],
        "WILD": [None] * 3 + [1, 4, 1],
        "FLAT": [1, 1, 1],
        "NEW": [1, 2],
    }
    variance = 2 * math.log(2) ** 2
    assert_same_rows(
        minimum_variance_portfolio(make_day_bars(spark, closes), min_returns=2),
        [
            ("CALM", 2, math.sqrt(variance), 0.8, 0.8 * variance, 0.8 * variance),
            ("WILD", 2, math.sqrt(4 * variance), 0.2, 0.8 * variance, 0.8 * variance),
        ],
    )


def assert_minimum_variance(portfolio_df, closes):
    """Assert that the weights minimize variance under the full covariance matrix, and return them."""
    returns = {
        symbol: {curr[0]: math.log(curr[1] / prev[1]) for prev, curr in pairwise(rows)}
        for symbol, rows in closes.items()
    }
    returns = {
        symbol: series
        for symbol, series in sorted(returns.items())
        if len(series) >= 60 and len(set(series.values())) > 1
    }
    days = set().union(*returns.values())
    matrix = np.array(
        [[series.get(ts, NAN) for ts in days] for series in returns.values()]
    )
    counts = np.sum(~np.isnan(matrix), axis=1)
    scaled = (
        np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        / np.sqrt(counts - 1)[:, None]
    )
    covariances = 0.9 * scaled @ scaled.T + 0.1 * np.diag(
        np.nanvar(matrix, axis=1, ddof=1)
    )

    symbols, n_returns, volatility, weights, marginal_risks, variance = map(
        np.array, zip(*collect_sorted_rows(portfolio_df))
    )
    assert (symbols.tolist(), n_returns.tolist()) == (list(returns), counts.tolist())
    assert volatility == pytest.approx(np.sqrt(np.diag(covariances)))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert marginal_risks == pytest.approx(
        covariances @ weights
    ) and variance == pytest.approx(weights @ marginal_risks)
    assert marginal_risks.min() >= 0.999999 * variance[0]
    return weights


def test_portfolio_of_stored_stocks_has_minimum_variance(spark, folder):
    assert_minimum_variance(
        models.minimum_variance_portfolio(spark, folder), read_stock_closes(folder)
    )


def test_weights_are_sparse_with_far_more_stocks_than_days(spark):
    rng = np.random.default_rng(0)
    log_returns = rng.uniform(0.3, 2, (600, 1)) * rng.normal(0, 0.01, 70) + rng.normal(
        0, 0.01, (600, 70)
    )
    closes = {
        f"S{n:03d}": history
        for n, history in enumerate(np.exp(log_returns.cumsum(axis=1)))
    }
    portfolio_df = minimum_variance_portfolio(make_day_bars(spark, closes))
    weights = assert_minimum_variance(
        portfolio_df,
        {symbol: list(enumerate(history)) for symbol, history in closes.items()},
    )
    assert 5 < np.count_nonzero(weights) < 100


@pytest.mark.parametrize(
    "query",
    [
        research.replicate_index,
        research.simulate_bracket_orders,
        models.minimum_variance_portfolio,
    ],
)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()
