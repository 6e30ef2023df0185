"""Test market statistics on price histories short enough to verify by hand."""

import random

import pytest

from quotemill.operators import market, quality, series, smoothing
from tests.support import (
    make_bars_df,
    make_bars_with_returns,
    day,
    settings,
    table,
    collect_tuples,
    collect_sorted,
)


def make_bars_with_closes(spark, closes):
    """Build bars for symbol A from a mapping of day offsets to closing prices."""
    return make_bars_df(
        spark, [("A", day(n), x, x, x, x, 1) for n, x in closes.items()]
    )


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    bars = make_bars_with_closes(
        spark, dict(enumerate([10.0, 10.0, 5.0, 0.0, 20.0, 10.0]))
    )
    assert collect_tuples(series.compute_max_drawdown(bars)) == [
        ("A", 50.0, day(1), day(2), day(4))
    ]


def test_streak_ends_on_flat_day_but_not_on_missing_day(spark):
    bars = make_bars_with_returns(spark, {"A": [1.0, None, 1.0, 0.0, 1.0, 1.0, -1.0]})
    assert collect_sorted(series.find_longest_streaks(bars)) == [
        ("A", "down", 1, day(6), day(6), 1),
        ("A", "up", 2, day(0), day(2), 2),
    ]


def test_trailing_high_uses_364_day_lookback(spark):
    bars = make_bars_with_closes(spark, {0: 50.0, 364: 10.0, 365: 20.0})
    actual = collect_sorted(
        series.compute_trailing_extremes(bars), "date", "prior_high", "is_new_high"
    )
    assert actual == [
        (day(0), None, False),
        (day(364), 50.0, False),
        (day(365), 10.0, True),
    ]


@pytest.mark.parametrize("days", [1, 30, 364])
def test_trailing_extremes_match_brute_force_with_gaps_and_invalid_prices(spark, days):
    rng = random.Random(days)

    def sample_price():
        return rng.choice([None, 0.0, -1.0, *map(float, rng.sample(range(1, 200), 5))])

    rows, expected = [], []
    for symbol, n_bars in (("A", 900), ("B", 60), ("a", 3)):
        prices = {
            n: (sample_price(), sample_price())
            for n in rng.sample(range(1_200), n_bars)
        }
        for n, (high, low) in prices.items():
            window = [
                prices[prior_day]
                for prior_day in range(n - days, n)
                if prior_day in prices
            ]
            prior_high = max((x for x, _ in window if x and x > 0), default=None)
            prior_low = min((x for _, x in window if x and x > 0), default=None)
            is_new_high = None not in (high, prior_high) and high > prior_high
            is_new_low = None not in (low, prior_low) and 0 < low < prior_low
            rows.append((symbol, day(n), 1.0, high, low, 1.0, 1))
            expected.append(
                (symbol, day(n), prior_high, prior_low, is_new_high, is_new_low)
            )
    assert collect_sorted(
        series.compute_trailing_extremes(make_bars_df(spark, rows), days)
    ) == sorted(expected)


def test_non_trading_day_does_not_create_or_split_gap(spark):
    returns = {"A": [1.0, None, None, None, 1.0], "B": [1.0, 1.0, None, 1.0, 1.0]}
    gaps = quality.find_missing_trading_days(make_bars_with_returns(spark, returns))
    assert collect_tuples(gaps) == [("A", day(1), day(3), 2)]


def test_value_at_risk_uses_two_worst_of_21_returns(spark):
    bars = make_bars_with_returns(
        spark, {"A": [-9.0, -3.0, *[1.0] * 19], "short": [-5.0] * 19}
    )
    assert collect_tuples(series.compute_value_at_risk(bars)) == [
        ("A", 21, 3.0, 6.0, -9.0)
    ]


def test_ema_preserves_state_across_arrow_batches(spark):
    bars = make_bars_with_closes(spark, dict(enumerate([8.0, 16.0, 4.0, 12.0, 2.0])))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        ema_rows = collect_sorted(
            smoothing.compute_ema_macd(bars, fast=3), "date", "ema_3"
        )
    assert [ema for _, ema in ema_rows] == pytest.approx([8, 12, 8, 10, 6])


def test_volume_overflow_returns_null_without_affecting_other_groups(spark):
    volumes = [("A", 0, 2**63 - 1), ("A", 1, 1), ("B", 0, 1), ("B", 40, 7)]
    bars = make_bars_df(
        spark, [(s, day(n), 1.0, 2.0, 1.0, 2.0, volume) for s, n, volume in volumes]
    )
    companies = table(spark, "companies", [(1, "A", None), (2, "B", None)])

    monthly_bars = series.resample_bars(bars, ("month",))
    assert collect_sorted(monthly_bars, "symbol", "volume") == [
        ("A", None),
        ("B", 1),
        ("B", 7),
    ]
    breadth = market.compute_market_breadth(bars, companies)
    assert collect_sorted(breadth, "date", "up_volume") == [
        (day(0), None),
        (day(1), 1),
        (day(40), 7),
    ]
    totals = market.build_sector_calendar_rollup(
        bars, companies, table(spark, "sectors")
    )
    assert set(collect_tuples(totals.dropna(), "period", "total_volume")) == {
        ("2024-02", 7)
    }
