"""Tests that the backtest buffers few rows per task and matches a sequential reference."""

import math
import random
from itertools import product

from quotemill.operators.backtest import evaluate_trend_rules
from tests.support import make_bars_df, day, settings, collect_tuples


def get_executed_plan_nodes(df):
    """Execute ``df`` and return its physical plan nodes, ordered from the scan to the root."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes[-1].children().nonEmpty():
        nodes.append(nodes[-1].children().head())
    return nodes[::-1]


def make_rising_bars(spark):
    return make_bars_df(
        spark, [("A", day(n), n + 1.0, None, None, n + 2.0, 1) for n in range(1_000)]
    )


def run_reference_backtest(bars, fast, slow):
    """Return the trade count, win count, strategy growth and buy-and-hold growth for one rule.

    ``bars`` holds (date, open, close) tuples in chronological order.
    """
    closes = [close for *_, close in bars]
    fill_prices = []
    for n in range(slow, len(bars)):
        is_long = sum(closes[n - fast : n]) * slow > sum(closes[n - slow : n]) * fast
        if is_long != len(fill_prices) % 2:
            fill_prices.append(bars[n][1])
    dated_bars = [bar for bar in bars[slow:] if bar[0]]
    gains = [
        sell_price / buy_price
        for buy_price, sell_price in zip(
            fill_prices[::2], [*fill_prices[1::2], closes[-1]]
        )
    ]
    return (
        len(gains),
        sum(gain > 1 for gain in gains),
        math.prod(gains),
        closes[-1] / dated_bars[0][1],
    )


def test_only_entry_and_exit_bars_are_aggregated(spark):
    nodes = get_executed_plan_nodes(evaluate_trend_rules(make_rising_bars(spark)))
    agg_index = next(
        i for i, node in enumerate(nodes) if "Aggregate" in node.nodeName()
    )
    *_, agg_input = (
        node for node in nodes[:agg_index] if node.metrics().contains("numOutputRows")
    )
    # Each of the nine rules buys on its first bar and sells on the last.
    assert agg_input.metrics().apply("numOutputRows").value() == 9 * 2


def test_bars_are_shuffled_and_sorted_once_without_derived_columns(spark):
    nodes = get_executed_plan_nodes(evaluate_trend_rules(make_rising_bars(spark)))
    node_columns = [
        node.schema().fieldNames()
        for node in nodes
        if node.nodeName() in ("Exchange", "Sort")
    ]
    assert [list(names) for names in node_columns] == [
        ["symbol", "date", "open", "close"]
    ] * 2


def test_rules_match_reference_with_nulls_duplicates_and_invalid_prices(spark):
    rng = random.Random(7)

    def make_random_bars(dates):
        return [
            (date, float(rng.randint(1, 50)), float(rng.randint(1, 50)))
            for date in dates
        ]

    bars_by_symbol = {
        "plain": make_random_bars(map(day, range(0, 240, 3))),
        None: make_random_bars(map(day, range(40))),
        "copies": [
            bar for bar in make_random_bars(map(day, range(30))) for _ in range(2)
        ],
        "undated at first": make_random_bars([None]) * 12
        + make_random_bars(map(day, range(20))),
        "flat": [(day(n), n + 1.0, 5.0) for n in range(20)],
        "just long enough": make_random_bars(map(day, range(7))),
        "too short": make_random_bars(map(day, range(6))),
    }
    invalid_bars = [(day(300), None, 1.0), (day(301), 1.0, None), (day(302), 0.0, -1.0)]
    rows = [
        (symbol, date, open_price, None, None, close, None)
        for symbol, bars in bars_by_symbol.items()
        for date, open_price, close in bars + invalid_bars
    ]
    rng.shuffle(rows)

    fast_windows, slow_windows = (2, 4), (6, 10)
    expected = [
        (symbol, fast, slow, *run_reference_backtest(bars, fast, slow))
        for (symbol, bars), fast, slow in product(
            bars_by_symbol.items(), fast_windows, slow_windows
        )
        if len(bars) > slow
    ]
    actual = collect_tuples(
        evaluate_trend_rules(make_bars_df(spark, rows), fast_windows, slow_windows)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert not collect_tuples(evaluate_trend_rules(make_bars_df(spark, [])))
