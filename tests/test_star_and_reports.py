"""Tests for the star schema and reports against hand-calculated results for six bars."""

from datetime import date

import pytest

from quotemill.operators import reports, star
from tests.support import make_bars_df, table, collect_tuples, collect_sorted

WEDNESDAY = date(2024, 2, 28)
LEAP_DAY = date(2024, 2, 29)
FRIDAY = date(2024, 3, 1)

COMPANIES = [
    (10, "ZED", "Zed Corp"),
    (25, "ACE", "Ace Inc"),
    (30, "OLD", "Old Ltd"),
    (41, "NIL", "Nil Co"),
    (99, "GON", "Gone SA"),
]
SECTORS = [
    ("ZED", "Tech"),
    ("ACE", "Tech"),
    ("OLD", "Energy"),
    ("GON", "Energy"),
    ("nil", "Tech"),
]
BARS = [
    ("ZED", WEDNESDAY, 10.0, 11.5, 9.5, 11.0, 100),
    ("ZED", LEAP_DAY, 20.0, 22.0, 19.0, 22.0, 200),
    ("ZED", FRIDAY, 100.0, 104.0, 99.0, 103.125, 300),
    ("ACE", FRIDAY, 1.0, 1.01, 1.0, 1.004, 3_000_000_000),
    ("OLD", WEDNESDAY, 50.0, 50.0, 48.0, 49.0, 10),
    ("NIL", FRIDAY, None, 8.0, 7.0, 7.5, None),
]
EXPECTED_REPORTS = {
    reports.latest_close: [
        ("ZED", "Zed Corp", FRIDAY, 103.125),
        ("NIL", "Nil Co", FRIDAY, 7.5),
        ("ACE", "Ace Inc", FRIDAY, 1.004),
    ],
    reports.monthly_returns: [
        ("ACE", 2024, 3, 0.0, 1.0),
        ("NIL", 2024, 3, None, 7.5),
        ("OLD", 2024, 2, -2.0, 49.0),
        ("ZED", 2024, 2, 10.0, 16.5),
        ("ZED", 2024, 3, 3.12, 103.13),
    ],
    reports.volatility_ranking: [
        ("ZED", "Zed Corp", 3.33, 7.71, 5.0),
        ("OLD", "Old Ltd", 2.0, 2.0, 2.0),
        ("ACE", "Ace Inc", 0.01, 0.0, 0.01),
        ("NIL", "Nil Co", 1.0, None, 1.0),
    ],
    reports.best_day: [
        ("ZED", WEDNESDAY, 10.0),
        ("ZED", LEAP_DAY, 10.0),
        ("ACE", FRIDAY, 0.0),
        ("OLD", WEDNESDAY, -2.0),
    ],
    reports.sector_performance: [
        ("Tech", 2, 5.78, 34.28),
        ("Energy", 1, -2.0, 49.0),
        ("Unknown", 1, None, 7.5),
    ],
}


@pytest.fixture(scope="module")
def inputs(spark):
    registry = table(spark, "companies", COMPANIES), table(spark, "sectors", SECTORS)
    return make_bars_df(spark, BARS), *registry


@pytest.fixture(scope="module")
def tables(inputs):
    return star.build_star(*inputs)


def test_dim_company_assigns_surrogate_keys_in_registry_order(tables):
    assert collect_sorted(tables.dim_company, "symbol_id", "symbol", "sector") == [
        (1, "ZED", "Tech"),
        (2, "ACE", "Tech"),
        (3, "OLD", "Energy"),
        (4, "NIL", "Unknown"),
        (5, "GON", "Energy"),
    ]


def test_dim_date_has_surrogate_keys_and_calendar_attributes(tables):
    assert collect_sorted(tables.dim_date) == [
        (1, WEDNESDAY, 2024, 2, 28, 1, "Wednesday", 0),
        (2, LEAP_DAY, 2024, 2, 29, 1, "Thursday", 1),
        (3, FRIDAY, 2024, 3, 1, 1, "Friday", 0),
    ]


def test_fact_table_has_foreign_keys_and_measures(tables):
    assert collect_sorted(
        tables.fact_stock_prices.drop("open", "high", "low", "close")
    ) == [
        (1, 1, 100, 1.0, 10.0, 2.0),
        (1, 3, 10, -1.0, -2.0, 2.0),
        (2, 1, 200, 2.0, 10.0, 3.0),
        (3, 1, 300, 3.12, 3.12, 5.0),
        (3, 2, 3_000_000_000, 0.0, 0.0, 0.01),
        (3, 4, None, None, None, 1.0),
    ]


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_from_star_schema(tables, report):
    assert (
        collect_tuples(report(tables.dated_facts(), tables.dim_company, "symbol_id"))
        == EXPECTED_REPORTS[report]
    )
    assert (
        collect_tuples(reports.build_standard_reports(tables)[report.__name__])
        == EXPECTED_REPORTS[report]
    )


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_from_source_tables(inputs, report):
    bars_df, companies_df, sectors_df = inputs
    assert (
        collect_tuples(report(bars_df, star.with_sector(companies_df, sectors_df)))
        == EXPECTED_REPORTS[report]
    )
