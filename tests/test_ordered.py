"""Tests that operators which partition large ordered groups match a single pass over each group."""

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from barlake.functions.numbers import floor_div
from barlake.operators.asof import asof_join
from barlake.operators.components import connected_components
from barlake.operators.joins import salted_join
from barlake.operators.ordered import (
    with_range_partition,
    last_before,
    max_before,
    merge_intervals,
    number_rows,
    scan_in_slices,
    scan_in_time,
    sum_before,
    with_previous,
)
from barlake.operators.quantiles import exact_medians
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_running_aggregates_are_independent_of_slice_width(spark, slice_width):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaab"),
            rng.randint(-30, 30),
            seq,
            rng.choice([None, None, -3, 1, 8]),
        )
        for seq in range(200)
    ]
    expected = []
    for key, *sort_key, value in rows:
        preceding_values = [
            row[3]
            for row in sorted(rows)
            if row[0] == key and list(row[1:3]) < sort_key and row[3] is not None
        ]
        expected.append(
            (
                key,
                *sort_key,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
                (preceding_values or [None])[-1],
            )
        )

    scanned_df = scan_in_slices(
        make_df(spark, "k string, t bigint, seq bigint, v bigint", rows),
        ["k"],
        ["t", "seq"],
        floor_div("t", slice_width),
        total=sum_before("v"),
        highest=max_before("v"),
        latest=last_before("v"),
    )
    assert_same_rows(scanned_df, expected)


def test_numbers_rows_across_range_partitions_when_most_values_are_tied(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("hot", 1.0 if n % 10 else float(n), f"s{n:03d}") for n in range(300)] + [
        ("cold", 2.0, "x")
    ]
    partitioned_df = with_range_partition(
        make_df(spark, "k string, v double, name string", rows), ["k"], ["v", "name"]
    )
    assert (
        max(count for _, count in partitioned_df.groupBy("range_no").count().collect())
        < 100
    )
    expected = [(*row, n) for n, row in enumerate(sorted(rows[:-1]), 1)] + [
        (*rows[-1], 1)
    ]
    assert_same_rows(
        number_rows(partitioned_df, ["k"], ["v", "name"], F.col("range_no"), "n").drop(
            "range_no"
        ),
        expected,
    )


def test_scan_splits_skewed_timestamp_and_preserves_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("hot", 50 if seq % 3 else seq, seq) for seq in range(600)]
    preceding_count = sum_before(F.lit(1))
    aggregates = {
        "earlier": preceding_count,
        "in_slice": replace(
            preceding_count,
            combine=lambda _, local_count: F.zeroifnull(local_count) + 1,
        ),
    }
    ticks_df = make_df(spark, "k string, epoch_us bigint, seq bigint", rows)
    scanned_df = scan_in_time(
        ticks_df, ["k"], ["epoch_us", "seq"], 100, max_rows=99, **aggregates
    )
    assert scanned_df.agg(F.max("in_slice")).first()[0] <= 99
    assert_same_rows(
        scanned_df.drop("in_slice"), [(*row, n) for n, row in enumerate(sorted(rows))]
    )


@pytest.mark.parametrize("step", [1, 30_000, 10**9])
def test_finds_previous_value_within_and_across_slices(spark, step):
    rng = random.Random(4)
    rows = [
        (rng.choice(["a", "a", "b", None]), n * step, rng.randint(0, 3))
        for n in range(-40, 40)
    ]
    expected, latest_by_key = [], {}
    for key, seq, value in rows:
        expected.append((key, seq, value, latest_by_key.get(key)))
        latest_by_key[key] = value
    assert_same_rows(
        with_previous(
            make_df(spark, "k string, seq long, v int", rows), ["k"], "seq", "v", "old"
        ),
        expected,
    )


def test_merges_intervals_when_nested_touching_or_within_max_gap(spark):
    rows = [
        ("a", 0, 20, 1),
        ("a", 0, 1, 1),
        ("a", 3, 4, 1),
        ("a", 22, 23, 1),
        ("a", 26, 26, 1),
        ("a", 26, 27, 1),
    ]
    intervals_df = make_df(
        spark, "k string, lo int, hi int, n int", [*rows, (None, 1, 2, 1)]
    )
    merged_df = merge_intervals(
        intervals_df, ["k"], "lo", "hi", max_gap=2, totals=["n"]
    )
    assert collect_sorted_rows(merged_df) == [
        (None, 1, 2, 1),
        ("a", 0, 23, 4),
        ("a", 26, 27, 2),
    ]


@pytest.mark.parametrize(
    ("tolerance", "width_us", "max_rows"),
    [(0, 1, 99), (5, 5, 99), (5, 12, 8), (30, 4, 2)],
)
def test_asof_join_matches_brute_force_search(
    spark, configure, tolerance, width_us, max_rows
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    left_rows = [(rng.choice("abc"), rng.randint(-60, 60), n) for n in range(150)] + [
        (None, 0, -1),
        ("a", None, -2),
    ]
    right_rows = [(rng.choice("aab"), rng.randint(-60, 60), seq) for seq in range(60)]
    expected = []
    for key, time, n in left_rows:
        candidates = [
            row[1:] for row in right_rows if row[0] == key and time is not None
        ]
        matches = [
            candidate
            for candidate in candidates
            if 0 <= time - candidate[0] <= tolerance
        ]
        expected.append((key, time, n, *max(matches, default=(None, None))))

    schema = "k string, epoch_us bigint, seq bigint"
    right_df = make_df(spark, schema, [*right_rows, (None, 0, 98), ("a", None, 99)])
    joined_df = asof_join(
        make_df(spark, schema, left_rows),
        right_df,
        ["k"],
        tolerance,
        width_us=width_us,
        max_rows=max_rows,
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("n_ranges", [1, 8, 40])
def test_exact_medians_of_groups_with_duplicates(spark, configure, n_ranges):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(n_ranges))
    groups = {
        "one": [3.0],
        "even": [1.0, 1.0, 4.0, 9.0],
        "odd": [-1.0, 0.0, 0.0, 0.0, 7.0],
        "same": [2.0] * 6,
    }
    groups["large"] = [float(n * 37 % 101) for n in range(100)]
    groups["zeros"] = [-0.0, 0.0, 0.0, 5.0]
    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = [
        (key, len(values), min(values), max(values), median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_medians(make_df(spark, "k string, v double", rows), ["k"], "v"), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(3).sample(range(150), 150)
    star_edges = [(299, leaf) for leaf in range(200, 260)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        (301, 302),
        (302, 303),
        (303, 301),
        (302, 302),
    ]
    expected = [(node, 0) for node in chain_nodes] + [
        (node, 200) for node in [*range(200, 260), 299]
    ]
    expected += [(node, 301) for node in (301, 302, 303)]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize("hub", [0, 1500, 99_999])
def test_high_degree_node_does_not_cause_partition_skew(
    spark, configure, monkeypatch, hub
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    max_partition_sizes = []

    def spy_on_salted_join(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        max_partition_sizes.append(
            max(
                Counter(
                    collect_sorted_rows(
                        joined_df.withColumn("task", F.spark_partition_id()), "task"
                    )
                ).values()
            )
        )
        return joined_df

    monkeypatch.setattr("barlake.operators.components.salted_join", spy_on_salted_join)
    edges = [(hub, leaf) for leaf in range(1, 3001)] + [
        (n, n + 1) for n in range(10_000, 22_000, 2)
    ]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert components_df.filter(F.col("component") == min(hub, 1)).count() == len(
        {hub, *range(1, 3001)}
    )
    assert max(max_partition_sizes, default=0) < len(edges) / 5
