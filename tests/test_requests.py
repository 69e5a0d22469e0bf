"""Tests for date ranges and load requests."""

from datetime import date

from pyspark.sql import functions as F

from barlake.functions.calendars import DayRange, contract_month
from barlake.operators.requests import (
    expand_days,
    expand_months,
    resolve_requests,
    split_date_ranges,
)
from tests.support import make_df, make_load_request, collect_sorted_rows


def test_day_range_applies_default_start_and_splits_into_chunks():
    assert DayRange.of(end="2024-01-31") == DayRange(
        date(2014, 2, 2), date(2024, 1, 31)
    )
    assert DayRange.of("2024-02-28", "2024-03-01").split(2) == [
        DayRange(date(2024, 2, 28), date(2024, 2, 29)),
        DayRange(date(2024, 3, 1), date(2024, 3, 1)),
    ]
    assert DayRange.of("2024-03-02", "2024-03-01").split(2) == []


def test_expands_days_and_months_for_normal_reversed_and_default_ranges(spark):
    ranges = [("2024-01-31", "2024-03-01"), ("2024-03-05", "2024-03-02"), (None, None)]
    requests_df = make_df(
        spark,
        "load_requests",
        [make_load_request(n, *bounds) for n, bounds in enumerate(ranges)],
    )
    assert collect_sorted_rows(
        expand_days(requests_df).groupBy("request_id").count()
    ) == [(0, 31), (2, 3651)]
    assert collect_sorted_rows(expand_months(requests_df.filter("request_id < 2"))) == [
        (0, "2024-01"),
        (0, "2024-02"),
        (0, "2024-03"),
    ]


def test_chunks_are_contiguous_and_stop_at_range_end(spark):
    requests = [
        make_load_request(1, "2024-01-01", "2024-03-05", symbols=["A", "", None, "A"]),
        make_load_request(2, "2024-01-01", "2024-01-31", symbols=[""]),
        make_load_request(3, "2024-01-01", "2024-01-01"),
    ]
    assert collect_sorted_rows(
        split_date_ranges(make_df(spark, "load_requests", requests))
    ) == [
        (1, "A", 1, date(2024, 1, 1), date(2024, 1, 31), "30 D", "20240131-00:00:00"),
        (1, "A", 2, date(2024, 1, 31), date(2024, 3, 1), "30 D", "20240301-00:00:00"),
        (1, "A", 3, date(2024, 3, 1), date(2024, 3, 5), "4 D", "20240305-00:00:00"),
        (2, "*", 1, date(2024, 1, 1), date(2024, 1, 31), "30 D", "20240131-00:00:00"),
    ]


def test_request_resolves_to_first_matching_status(spark):
    cases = [
        ("unknown_command", {"command": "Update", "source": "nowhere"}),
        ("unknown_source", {"source": "broker "}),
        ("unsupported_option", {"command": "add", "symbols": [None]}),
        ("unsupported_option", {"source": "daily_vendor", "asset_type": "etf"}),
        ("source_exists", {"command": "add", "symbols": []}),
        ("source_missing", {"source": "daily_vendor"}),
        ("empty_range", {"start": "2030-01-01"}),
        ("ok", {"symbols": ["A"], "asset_type": "etf"}),
        ("ok", {"command": "add", "source": "daily_vendor"}),
    ]
    requests_df = make_df(
        spark,
        "load_requests",
        [make_load_request(n, **options) for n, (_, options) in enumerate(cases)],
    )
    resolved_df = resolve_requests(
        requests_df,
        make_df(spark, "universe", [("broker", "stock", "A", n) for n in range(2)]),
    )
    assert collect_sorted_rows(resolved_df, "request_id", "status") == [
        (n, status) for n, (status, _) in enumerate(cases)
    ]


def test_contracts_do_not_roll_during_contract_month(spark):
    days = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 12, 31)]
    months_df = spark.range(1).select(*[contract_month(F.lit(day)) for day in days])
    assert months_df.first() == ("202403", "202406", "202412")
