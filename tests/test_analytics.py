"""Tests for indicators, correlation searches, approximate aggregates and models on synthetic price histories."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barlake.analytics import activity, indicators
from barlake.analytics.correlation import (
    _HashTables,
    correlated_pairs,
    cluster_by_correlation,
    similar_stocks,
)
from barlake.analytics.returns import estimate_tail_quantiles
from barlake.errors import ConvergenceWarning
from barlake.models.factor import leading_return_factor
from barlake.models.regimes import detect_market_regimes
from barlake.models.risk_groups import cluster_instruments
from barlake.models.trade_side import (
    extract_trade_features,
    fit_side_model,
    predict_sides,
)
from barlake.models.volatility import fit_garch_models, fit_least_squares
from barlake.operators.membership import (
    get_current_members,
    get_latest_sectors,
    build_membership_periods,
)
from barlake.schemas import BAR_SCHEMA
from barlake.scratch import materialize
from barlake.sources.trades import zip_ticks
from tests.formulas import (
    compute_ema_and_rsi,
    compute_garch_likelihoods,
    compute_first_component_loadings,
)
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_bar,
    make_day_bars,
    make_df,
    collect_sorted_rows,
    make_zip_trade,
)


def returns_to_closes(returns):
    return list(100 * np.exp(np.cumsum([0, *returns])))


def closes_to_log_returns(closes: dict) -> pd.DataFrame:
    valid_closes = {
        symbol: pd.Series(history, dtype=float)[lambda close: close > 0]
        for symbol, history in closes.items()
    }
    return pd.DataFrame(
        {
            symbol: np.log(close / close.shift())
            for symbol, close in valid_closes.items()
        }
    )


@pytest.fixture
def rng():
    return np.random.default_rng(7)


@pytest.fixture
def odd_market(rng):
    """Closes for a chain of correlated stocks, plus gaps, short histories, constant prices and an early outlier."""
    noise = rng.normal(0, 0.02, (14, 150))
    closes = {
        f"C{n}": returns_to_closes(noise[n : n + 8].mean(axis=0)) for n in range(7)
    }
    base = closes["C0"]
    return closes | {
        "copy": base,
        "gaps": [
            [None, NAN, 0.0][day % 3] if day % 31 == 30 else close
            for day, close in enumerate(base)
        ],
        "late": [None] * 90 + base[90:],
        "too late": [None] * 91 + base[91:],
        "frozen": [5.0] * 151,
        "frozen later": base[:80] + [base[80]] * 71,
        "éarly jump": [1e-200, *base[1:]],
        "single": [1.0],
    }


def test_exponential_indicators_carry_state_across_blocks_slices_and_gaps(spark, rng):
    start = at("2024-01-07 23:59")
    timestamps = {
        "dense": [start + timedelta(seconds=60 + n) for n in range(5000)],
        "second bar in a new week": [start + timedelta(minutes=n) for n in range(1200)],
        "sparse": [start + timedelta(days=5 * n) for n in range(40)],
        "single": [start],
    }
    closes = {
        symbol: returns_to_closes(rng.normal(0, 0.01, len(times) - 1))
        for symbol, times in timestamps.items()
    }
    timestamps["flat"], closes["flat"] = timestamps["sparse"], [3.0] * 40
    rows = [
        make_bar(symbol, ts, float(close))
        for symbol in timestamps
        for ts, close in zip(timestamps[symbol], closes[symbol])
    ]
    invalid_rows = [
        make_bar("sparse", start + timedelta(hours=n), close)
        for n, close in enumerate([NAN, 0.0, None, np.inf], 1)
    ]
    expected = [
        (s, ts, *values)
        for s in timestamps
        for ts, values in zip(timestamps[s], compute_ema_and_rsi(closes[s]))
    ]
    result = indicators.compute_exponential_indicators(
        make_df(spark, BAR_SCHEMA, rows + invalid_rows)
    )
    assert_same_rows(
        result.drop("source", "asset_type", "bar_type"), expected, tolerance=1e-11
    )


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([4, 5, NAN, 8, 0, 2, 2, 3, -1], (3, 0.75, 2)),
        ([7], (7, 0, 0)),
        ([NAN, np.inf], (None, None, None)),
    ],
)
def test_history_features_skip_invalid_closes(closes, expected):
    history = pd.DataFrame({"close": closes}, dtype=float)
    features = (indicators.last_close, indicators.max_drawdown, indicators.longest_rise)
    assert tuple(feature(history) for feature in features) == expected


@pytest.mark.parametrize("block_size", [2, 1024])
def test_correlated_pairs_match_brute_force(spark, odd_market, block_size):
    returns = closes_to_log_returns(odd_market)
    expected = []
    for pair in combinations(sorted(returns), 2):
        overlap = returns[list(pair)].dropna()
        if (
            len(overlap) >= 60
            and (overlap.nunique() > 1).all()
            and (correlation := overlap.corr().iloc[0, 1]) >= 0.8
        ):
            expected.append((*pair, len(overlap), correlation))
    assert ("late", "éarly jump", 60) in [row[:3] for row in expected]
    assert_same_rows(
        correlated_pairs(make_day_bars(spark, odd_market), block_size=block_size),
        expected,
    )


def test_correlation_clusters_are_connected_components(spark, odd_market):
    isolated = ["frozen", "frozen later", "too late"]
    connected = set(odd_market) - {*isolated, "single"}
    expected = [(symbol, "C0", len(connected)) for symbol in connected] + [
        (symbol, symbol, 1) for symbol in isolated
    ]
    assert_same_rows(
        cluster_by_correlation(make_day_bars(spark, odd_market), block_size=3), expected
    )


def test_lsh_finds_correlated_pairs_with_many_buckets_and_duplicate_series(spark, rng):
    closes = dict.fromkeys(
        [f"copy{n}" for n in range(100)], returns_to_closes(rng.normal(0, 0.02, 250))
    )
    for n in range(100):
        common_factor = rng.normal(0, 0.02, 250)
        listing_day = rng.choice([0, 0, 100])
        closes[f"a{n}"] = returns_to_closes(common_factor + rng.normal(0, 0.007, 250))
        closes[f"b{n}"] = [None] * listing_day + returns_to_closes(
            common_factor + rng.normal(0, 0.007, 250)
        )[listing_day:]
    bars = make_day_bars(
        spark, closes | {"frozen": [1.0] * 251, "short": closes["a0"][:60]}
    )
    matches = {row.symbol: row for row in similar_stocks(bars, block_size=64).collect()}

    assert set(matches) == {*closes, "frozen"} and matches["frozen"][1:] == (None, None)
    assert sum(matches[f"a{n}"].peer == f"b{n}" for n in range(100)) >= 95
    assert all(matches[f"copy{n}"].correlation == pytest.approx(1) for n in range(100))


def make_stock_bars(spark, returns):
    """Build day bars for symbols 0, 1, ... from a returns matrix, omitting bars where the return is NaN."""
    stocks, days = np.nonzero(~np.isnan(returns))
    closes = 100 * np.exp(np.nancumsum(returns, axis=1))[stocks, days]
    closes_df = spark.createDataFrame(
        pa.table({"symbol": stocks.astype(str), "day": days, "close": closes})
    )
    ts_expr = "timestamp_ntz '2000-01-01' + make_dt_interval(int(day)) AS ts"
    return closes_df.selectExpr(
        "'v' AS source",
        "'stock' AS asset_type",
        "symbol",
        "'day_bar' AS bar_type",
        ts_expr,
        "close",
    )


def make_correlated_pair_returns(rng, n_stocks, n_closes):
    """Generate returns where stocks 2n and 2n + 1 have a correlation of about 0.84."""
    common_factor = np.repeat(
        rng.normal(0, 0.02 * 0.84**0.5, (n_stocks // 2, n_closes)), 2, axis=0
    )
    return common_factor + rng.normal(0, 0.02 * 0.16**0.5, common_factor.shape)


def compute_pair_recall(matches):
    return np.mean(
        [
            peer == str(int(symbol) ^ 1)
            for symbol, peer, _ in collect_sorted_rows(matches)
        ]
    )


def test_lsh_maintains_recall_on_16000_short_histories(spark, rng):
    assert (
        compute_pair_recall(
            similar_stocks(
                materialize(
                    make_stock_bars(
                        spark, make_correlated_pair_returns(rng, 16_000, 65)
                    )
                )
            )
        )
        >= 0.95
    )


def test_lsh_matches_long_histories_with_minimal_overlap(spark, rng):
    returns = make_correlated_pair_returns(rng, 600, 500)
    for pair, listing_day in enumerate(rng.integers(150, 300, 300)):
        returns[2 * pair, :listing_day] = returns[2 * pair + 1, listing_day + 65 :] = (
            NAN
        )
    assert compute_pair_recall(similar_stocks(make_stock_bars(spark, returns))) >= 0.9


def count_shuffled_vectors(df):
    """Execute the query and count shuffled rows that have a vector column. Requires AQE to be disabled."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange" and "vector" in node.schema().fieldNames():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(child_index))

    df.collect()
    return sum(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("search", [similar_stocks, correlated_pairs])
def test_shuffled_vectors_grow_at_most_linearly_with_stock_count(
    spark, configure, rng, search
):
    configure("spark.sql.adaptive.enabled", "false")
    small_count, large_count = (
        count_shuffled_vectors(
            search(
                make_stock_bars(spark, make_correlated_pair_returns(rng, n, 65)),
                block_size=32,
            )
        )
        for n in (600, 1800)
    )
    assert 0 < large_count <= 3 * small_count


def test_lsh_candidates_have_high_recall_and_low_false_positive_rate(rng):
    returns = make_correlated_pair_returns(rng, 4000, 480)
    for pair, listing_day in enumerate(rng.integers(150, 300, 1000)):
        returns[2 * pair, :listing_day] = returns[2 * pair + 1, listing_day + 65 :] = (
            NAN
        )
    is_candidate = _HashTables.of(200_000, 0.8, 0.98, 60, 0).candidates(
        returns[::2], returns[1::2]
    )
    short_overlap_hits, full_overlap_hits = np.split(is_candidate.diagonal(), 2)
    assert (
        short_overlap_hits.mean() >= 0.9
        and full_overlap_hits.mean() >= 0.95
        and is_candidate.mean() < 0.02
    )


def test_lsh_finds_best_peer_in_sparse_and_skewed_buckets(spark, rng):
    returns = np.repeat(rng.normal(0, 0.02, (1500, 121)), 2, axis=0)
    returns[2000:] = returns[2000]
    matches = similar_stocks(
        make_stock_bars(spark, returns), threshold=0.99, block_size=16
    )
    expected = [(str(n), str(n ^ 1 if n <= 2000 else 2000)) for n in range(3000)]
    assert_same_rows(matches.select("symbol", "peer"), expected)


def test_exact_searches_handle_blocks_requiring_multiple_matrix_products(spark, rng):
    bars = make_stock_bars(spark, np.repeat(rng.normal(0, 0.02, (60, 121)), 5, axis=0))
    groups = [sorted(map(str, range(start, start + 5))) for start in range(0, 300, 5)]
    expected_pairs = [
        (*pair, 120, 1.0) for group in groups for pair in combinations(group, 2)
    ]
    expected_clusters = [(symbol, group[0], 5) for group in groups for symbol in group]
    assert_same_rows(correlated_pairs(bars, block_size=4), expected_pairs)
    assert_same_rows(cluster_by_correlation(bars, block_size=4), expected_clusters)


def test_correlation_is_numerically_stable_for_near_constant_returns(spark, rng):
    closes = {
        symbol: returns_to_closes(0.001 + noise * 1e-7)
        for symbol, noise in zip("AB", make_correlated_pair_returns(rng, 2, 100))
    }
    expected = closes_to_log_returns(closes).corr().iloc[0, 1]
    assert_same_rows(
        similar_stocks(make_day_bars(spark, closes)),
        [("A", "B", expected), ("B", "A", expected)],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("block_width", [2, 64, 1000])
def test_leading_factor_matches_pca_for_any_block_width(spark, odd_market, block_width):
    loadings = leading_return_factor(
        make_day_bars(spark, odd_market), block_width=block_width
    )
    assert_same_rows(
        loadings, compute_first_component_loadings(closes_to_log_returns(odd_market))
    )


def test_leading_factor_matches_pca_on_ten_years_of_uncorrelated_returns(spark, rng):
    closes = {
        f"S{n}": returns_to_closes(history)
        for n, history in enumerate(rng.normal(0, 0.01, (30, 2600)))
    }
    assert_same_rows(
        leading_return_factor(make_day_bars(spark, closes)),
        compute_first_component_loadings(closes_to_log_returns(closes)),
    )


@pytest.mark.parametrize(
    ("fit", "max_steps"), [(cluster_instruments, 0), (detect_market_regimes, 1)]
)
def test_fit_warns_when_not_converged(spark, odd_market, fit, max_steps):
    with pytest.warns(ConvergenceWarning):
        fit(make_day_bars(spark, odd_market), max_steps=max_steps)


@pytest.mark.parametrize(
    ("volatilities", "groups"),
    [
        ([0.01, 0.0101, 0.03, 0.0301, 0.06, 0.0601, 0.5], [0, 0, 1, 1, 2, 2, 3]),
        ([0.01, 0.01, 0.0100001, 0.0100003, 0.5], [0, 0, 1, 2, 3]),
        ([0.01, 0.01, 0.01], [0, 0, 0]),
        ([0.01], [0]),
    ],
)
def test_risk_groups_with_outliers_near_ties_and_too_few_points(
    spark, rng, volatilities, groups
):
    base_returns = rng.normal(0.1, 1, 70)
    closes = {
        f"S{n}": returns_to_closes(base_returns * volatility)
        for n, volatility in enumerate(volatilities)
    }
    result = cluster_instruments(
        make_day_bars(spark, closes | {"short": [1.0, 2.0, NAN]})
    )
    assert (
        list(
            pd.Series(
                [label for _, label in collect_sorted_rows(result, "symbol", "cluster")]
            ).factorize()[0]
        )
        == groups
    )


@pytest.mark.parametrize(
    ("second_input", "prediction"),
    [([1, 0, 4, 2], 9.0), ([0, 2, 4, 6], None), ([0.1] * 4, None), ([1, 0], None)],
    ids=["independent", "collinear", "constant", "too few"],
)
def test_least_squares_requires_unique_solution(spark, second_input, prediction):
    rows = [(float(a), float(b), 1.0 + 2 * a - b) for a, b in enumerate(second_input)]
    model = fit_least_squares(
        make_df(spark, "a double, b double, y double", rows), ["a", "b"], "y"
    )
    assert_same_rows(
        make_df(spark, "a double, b double", [(5.0, 2.0)]).select(model),
        [(prediction,)],
    )


def test_garch_recovers_parameters_from_long_history(spark, rng):
    variance, returns = 1e-4, []
    for shock in rng.normal(size=4000):
        returns.append(shock * variance**0.5)
        variance = 0.05 * 1e-4 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    closes = {
        "A": [NAN, *returns_to_closes(returns), 0.0],
        "frozen": [1.0] * 200,
        "short": returns_to_closes(returns[:99]),
    }
    (fit,) = fit_garch_models(make_day_bars(spark, closes)).collect()
    assert (fit.n_returns, fit.alpha, fit.beta) == pytest.approx(
        (4000, 0.15, 0.8), abs=0.05
    )
    assert fit[-2:] == pytest.approx(
        compute_garch_likelihoods(np.array(returns), fit.alpha, fit.beta)
    )


def test_regimes_detect_high_volatility_period_and_ignore_single_stock_split(
    spark, rng
):
    stress_mask = np.isin(np.arange(200), range(120, 150))
    returns = rng.normal(0, 0.01, (20, 200)) * np.where(stress_mask, 3, 1)
    returns[0, 40] = -2
    closes = {
        f"S{n}": returns_to_closes(history) for n, history in enumerate(returns)
    } | {"frozen": [1.0, NAN, 1.0]}
    states = collect_sorted_rows(
        detect_market_regimes(make_day_bars(spark, closes)), "day", "state"
    )
    assert [state == "stressed" for _, state in states] == list(stress_mask)


def test_regimes_detect_stress_present_only_in_minute_bars(spark, rng):
    stress_mask = np.isin(np.arange(100), range(60, 80))
    calm_day_bars = make_day_bars(
        spark,
        {
            f"S{n}": returns_to_closes(history)
            for n, history in enumerate(rng.normal(0, 0.01, (10, 100)))
        },
    )
    minute_bars = [
        make_bar(f"M{n}", at("2023-01-01") + timedelta(day, minutes=minute), price)
        for n, history in enumerate(
            rng.normal(0, 0.01, (30, 100)) * np.where(stress_mask, 5, 1)
        )
        for day, close in enumerate(returns_to_closes(history))
        for minute, price in enumerate([100.0, float(close), NAN])
    ]
    regimes = detect_market_regimes(
        calm_day_bars.union(make_df(spark, BAR_SCHEMA, minute_bars))
    )
    daily_states = collect_sorted_rows(regimes, "day", "n_instruments", "state")
    assert [row[1:] for row in daily_states] == [
        (40, "stressed" if is_stressed else "calm") for is_stressed in stress_mask
    ]


def test_side_model_corrects_tick_rule_misclassifications(spark, rng):
    price_changes = rng.choice([-1, 0, 0, 1], 1200)
    last_move_down = pd.Series(price_changes).replace(0, np.nan).ffill() < 0
    is_sell = np.where(price_changes == 0, ~last_move_down, last_move_down)
    times = [str(at("2024-01-01") + timedelta(minutes=2 * n)) for n in range(1200)]
    rows = [
        make_zip_trade(n, time, float(price))
        | {"is_buyer_maker": None if n % 50 == 0 else bool(side)}
        for n, (time, price, side) in enumerate(
            zip(times, 500 + price_changes.cumsum(), is_sell)
        )
    ]
    invalid_rows = [
        make_zip_trade(-1, times[900], NAN),
        make_zip_trade(-2, None, 1.0, day=date(2024, 1, 2)),
    ]
    trades = extract_trade_features(
        zip_ticks(make_df(spark, "zip_trades", rows + invalid_rows))
    )
    model = fit_side_model(trades.where("day = '2024-01-01'"))
    predictions = collect_sorted_rows(
        predict_sides(trades.where("day = '2024-01-02'"), model), "seq", "probability"
    )
    assert [probability >= 0.5 for _, probability in predictions] == list(is_sell[720:])


def test_estimates_ignore_invalid_values_and_count_distinct_values(spark):
    rows = [
        make_zip_trade(seq, f"2024-01-0{day} 10:00:00", value, value)
        | {"trade_id": trade_id}
        for seq, (day, trade_id, value) in enumerate(
            [
                (1, 1, 2.0),
                (1, 1, 2.0),
                (1, 2, 5.0),
                (2, 2, 5.0),
                (2, None, NAN),
                (3, None, 0.0),
                (3, None, np.inf),
            ]
        )
    ]
    ticks = zip_ticks(make_df(spark, "zip_trades", rows))
    counts = activity.estimate_distinct_trades(
        activity.build_daily_trade_sketches(ticks)
    ).drop("vendor_symbol")
    assert collect_sorted_rows(counts) == [
        ("2024-01-01", 3, 2, 2),
        ("2024-01-02", 2, 1, 1),
        ("2024-01-03", 2, 0, 0),
        ("all", 7, 2, 2),
    ]
    assert collect_sorted_rows(
        activity.estimate_trade_size_quantiles(ticks), "n_trades", "p50", "p99"
    ) == [(1, 5.0, 5.0), (3, 2.0, 5.0)]
    tail_quantiles = estimate_tail_quantiles(
        make_day_bars(spark, {"A": [4, NAN, 2, 0, 6], "B": [1]}, start="2023-12-30")
    )
    assert collect_sorted_rows(tail_quantiles, "n_returns", "p01", "p99") == [
        (2, -0.5, 2.0)
    ]


def test_distinct_estimates_ignore_order_partitioning_and_duplicates(spark):
    ticks = spark.range(60_000, numPartitions=1).selectExpr(
        "'V' AS vendor_symbol",
        "date_from_unix_date(int(id / 30000)) AS day",
        "id AS trade_id",
        "id % 9000 + 0.5D AS price",
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            activity.estimate_distinct_trades(
                activity.build_daily_trade_sketches(df)
            ).drop("n_rows")
        )
        for df in (ticks, ticks.union(ticks).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[-1][2:] == pytest.approx((60_000, 9_000), rel=0.05)


def test_membership_handles_duplicates_and_index_reentry(spark):
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    constituents = [
        (0, "A", "old"),
        (0, "A", "old"),
        (0, "B", "x"),
        (1, "B", "x"),
        (2, "A", "first"),
        (2, "A", "last"),
    ]
    rows = [
        ("i", days[n], f"p{n}", row_no, ticker, sector)
        for row_no, (n, ticker, sector) in enumerate(constituents)
    ]
    members = make_df(
        spark,
        "index_name string, day date, path string, row_no int, ticker string, sector string",
        rows,
    )
    expected_periods = [
        ("i", "A", days[0], days[1]),
        ("i", "A", days[2], None),
        ("i", "B", days[0], days[2]),
    ]
    assert collect_sorted_rows(build_membership_periods(members)) == expected_periods
    assert collect_sorted_rows(get_latest_sectors(members)) == [
        ("A", "last"),
        ("B", "x"),
    ]
    assert collect_sorted_rows(get_current_members(members), "ticker") == [
        ("A",),
        ("A",),
    ]
