"""Test jobs against hand-calculated results for small inputs."""

from datetime import date

import pytest
from pytest import approx

from quotemill.plans import history, market, quality, reports, series, warehouse
from tests.support import make_timestamp, day, collect_sorted, write_tables

COMPANIES = [(1, "A", "Ace"), (2, "B", "Bee"), (3, "C", "Sea")]
SECTORS = [("A", "Tech"), ("B", "Tech")]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, **tables):
        data_dir = write_tables(
            tmp_path, **{"companies": COMPANIES, "sectors": SECTORS} | tables
        )
        return collect_sorted(job(spark, data_dir))

    return run_job


def bars(symbol, closes, days=None, spread=2.0, volumes=None):
    """Build price bars that open at 100, so a close of 103 is a 3% return."""
    days, volumes = days or range(len(closes)), volumes or [10] * len(closes)
    high = spread and 100 + spread
    return [
        (symbol, day(n), 100, high, 100, *rest)
        for n, *rest in zip(days, closes, volumes)
    ]


def update(update_id, fetched_at, close, volume=10):
    return (
        update_id,
        "A",
        day(0),
        fetched_at,
        fetched_at,
        100,
        102,
        100,
        close,
        volume,
    )


def test_dashboard_reports_match_expected_rows(result):
    prices = bars("A", [110, 101, 102], days=[0, 31, 60]) + bars(
        "B", [97, None], days=[31, 91]
    )
    prices += bars("C", [100], spread=None) + bars(
        "UNLISTED", [1], days=[91], spread=9.0
    )
    assert result(reports.close_series, price_bars=prices)[:3] == [
        (day(0), "A", 110),
        (day(0), "C", 100),
        (day(31), "A", 101),
    ]
    assert result(reports.return_by_company, price_bars=prices) == [
        ("all", "A", 3, 4.333),
        ("all", "B", 2, -3),
        ("all", "C", 1, 0),
        ("recent", "A", 2, 1.5),
        ("recent", "B", 2, -3),
    ]
    assert result(reports.latest_close_kpi, price_bars=prices) == [
        ("A", "Ace", day(60), 102, True),
        ("B", "Bee", day(91), None, False),
        ("C", "Sea", day(0), 100, True),
    ]
    ranking = [("A", "Ace", 2, 1), ("B", "Bee", 2, 1), ("C", "Sea", None, 3)]
    assert result(reports.range_ranking, price_bars=prices) == ranking


def test_period_volume_is_null_only_when_final_sum_overflows(result):
    prices = bars("A", [1] * 3, volumes=[2**63 - 1, 5, -10])
    prices += bars("B", [1] * 2, volumes=[2**62] * 2)
    totals = {
        (row[0], row[-2]) for row in result(series.period_bars, price_bars=prices)
    }
    assert totals == {("A", 2**63 - 6), ("B", None)}


def test_market_beta_uses_mean_return_as_benchmark(result):
    prices = bars("A", [104, 98] * 15) + bars("B", [100, 98] * 15)
    actual = result(market.market_beta, price_bars=prices)
    assert actual == [approx(("A", 30, 1.5, 1, 1)), approx(("B", 30, 0.5, -1, 1))]


def test_computes_correlation_between_two_sectors(result):
    prices = (
        bars("A", [102, 104, 106])
        + bars("B", [100] * 3)
        + bars("C", [101, 103, 102, 150])
    )
    actual = result(market.sector_correlation, price_bars=prices)
    assert actual == [approx(("Tech", "Unknown", 3, 0.5))]


def test_sector_index_compounds_mean_growth(result):
    prices = bars("A", [10, 20, 10]) + bars("B", [8, 0, 16])
    actual = result(market.sector_index, price_bars=prices)
    assert actual == [
        approx(("Tech", day(1), 1, 2, 200)),
        approx(("Tech", day(2), 2, 1.25, 250)),
    ]


def test_momentum_deciles_include_next_month_returns(result):
    prices = bars("A", [10, 20, 10], days=[0, 31, 60]) + bars(
        "B", [8, 10], days=[0, 31]
    )
    assert result(market.momentum_deciles, price_bars=prices) == [
        (date(2024, 2, 1), 1, 1, 25, 0, None),
        (date(2024, 2, 1), 6, 1, 100, 1, -50),
        (date(2024, 3, 1), 1, 1, -50, 0, None),
    ]


def test_calendar_effects_and_best_company_per_month(result):
    prices = bars("A", [101, 98, 104], days=[0, 7, 30]) + bars("B", [101])
    assert result(market.calendar_effects, price_bars=prices) == [
        ("Tech", "day_of_week", "Monday", 3, 2, 0),
        ("Tech", "day_of_week", "Wednesday", 1, 1, 4),
        ("Tech", "is_month_end", "0", 3, 2, 0),
        ("Tech", "is_month_end", "1", 1, 1, 4),
    ]
    top_companies = result(
        market.best_company_per_month, price_bars=prices + bars("C", [99])
    )
    assert top_companies == [
        (2024, 1, "A", "Ace", 1, 3, 3),
        (2024, 1, "B", "Bee", 1, 1, 3),
    ]


def test_price_outliers_must_exceed_six_deviations(result):
    prices = bars("A", [99, 101] * 14 + [94, 106.01])
    assert result(quality.price_outliers, price_bars=prices) == [
        ("A", day(29), 6.01, 0, 1)
    ]


def test_volume_spike_threshold_is_three_times_trailing_median(result):
    prices = bars("A", [100] * 22, volumes=[10, 20] * 10 + [45, 59])
    assert result(series.volume_spikes, price_bars=prices) == [
        ("A", day(20), 45, 15, 3)
    ]


def test_detects_moving_average_crossovers_in_both_directions(result):
    actual = result(
        series.moving_average_signals, price_bars=bars("A", [100] * 50 + [110, 80])
    )
    assert [row[2:] for row in actual[-4:]] == [
        (100, None, None),
        (100, 100, None),
        (100.5, 100.2, "up"),
        (99.5, 99.8, "down"),
    ]


def test_trend_backtest_trades_at_next_open(result):
    days = [(100, 100)] * 50 + [(100, 110), (50, 80), (40, 200), (20, 60)]
    prices = [
        ("A", day(n), open_, 0, 0, close, 0) for n, (open_, close) in enumerate(days)
    ]
    actual = result(
        series.backtest_trend_rules, price_bars=prices + bars("B", [100] * 50)
    )
    assert actual == [
        approx(("A", fast, 50, 2, 1, 40 / 50 * 60 / 20, 0.6)) for fast in (5, 10, 20)
    ]


def test_rsi_and_atr_after_steady_rise_then_drop(result):
    closes = [*range(100, 115), 101]
    prices = [
        ("A", day(n), None, close, close, close, None) for n, close in enumerate(closes)
    ]
    actual = result(series.strength_and_true_range, price_bars=prices)
    assert actual == [
        approx(("A", day(14), 100, 1)),
        approx(("A", day(15), 50, 26 / 14)),
    ]


def test_unions_bar_versions_and_logs_revisions(result):
    updates = [
        update(9, make_timestamp(0), 5),
        update(2, make_timestamp(1), 5),
        *[update(1, make_timestamp(0, on=1), 6, None)] * 2,
    ]
    unioned = result(
        history.union_series, price_bars=bars("A", [1, 2]), bar_updates=updates
    )
    assert [(row[1], row[4]) for row in unioned] == list(
        enumerate([None, 9, 2, 1, 1, None], 1)
    )
    changes = result(history.bar_revision_log, bar_updates=updates)
    assert changes == [(1, "A", day(0), 3, 2, 5, 6, "close,volume", True)]


def test_registry_edits_determine_validity_periods_and_as_of_sectors(result):
    edits = [
        (1, "A", make_timestamp(1), False, "Ace", "Tech"),
        (3, "A", make_timestamp(0, on=1), False, "Ace", "Oil"),
        (2, "A", make_timestamp(0, on=1), True, None, None),
        (4, "A", make_timestamp(1, on=2), True, None, None),
    ]
    assert result(history.company_history, registry_edits=edits) == [
        ("A", 1, "Ace", "Tech", None, make_timestamp(0, on=1)),
        ("A", 2, "Ace", "Oil", make_timestamp(0, on=1), make_timestamp(1, on=2)),
        ("B", 1, "Bee", "Tech", None, None),
        ("C", 1, "Sea", "Unknown", None, None),
    ]
    prices = bars("A", [101, 102, 105, 190])
    actual = result(
        history.sector_performance_as_of, registry_edits=edits, price_bars=prices
    )
    assert actual == [("Oil", 1, 2, 3.5, 103.5), ("Tech", 1, 1, 1, 101)]


def test_star_schema_audit_reports_all_issue_types(result):
    prices = bars("A", [1, 1]) + bars("B", [1]) + bars("a", [1])
    sectors = [*SECTORS, ("Z", "Oil")]
    assert result(quality.star_integrity_audit, price_bars=prices, sectors=sectors) == [
        ("B", "stale", 1, day(0)),
        ("C", "no_bars", 0, None),
        ("C", "no_sector", 0, None),
        ("Z", "stray_sector", 0, None),
        ("a", "unregistered", 1, day(0)),
    ]


def test_reconciliation_compares_only_latest_parseable_backfill_entry(result):
    entries = [
        (1, "A", "2024-01-01", "100", "102", "100", "999", "10"),
        (2, "A", "2024-01-01", "100", "102", "100", "n/a", "10"),
        (3, "A", "2024-01-02", "100", "103", "100", "1", "11"),
    ]
    (actual,) = result(
        quality.reconcile_backfill, price_bars=bars("A", [1, 1]), text_bars=entries
    )
    assert actual[:4] == ("A", day(1), 3, "high,volume")
