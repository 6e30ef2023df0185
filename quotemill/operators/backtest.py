"""Backtest moving-average crossover rules, with one shuffle for the whole parameter grid."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quotemill.functions.means import ticks
from quotemill.operators.series import history, rolling_window


def evaluate_trend_rules(
    bars: DataFrame,
    fast_periods: Sequence[int] = (5, 10, 20),
    slow_periods: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Compute trade counts, strategy growth and buy-and-hold growth for each symbol and rule.

    A rule is long while the ``fast`` moving average of the close exceeds the ``slow`` one. Trades
    execute at the next open, and any remaining position is sold at the last close. Only bars with
    a positive open and close are used, and a symbol needs more than ``slow`` of them.
    """
    valid_bars = bars.filter((col("open") > 0) & (col("close") > 0))
    sums = _with_trailing_sums(
        valid_bars.select("symbol", "date", "open", "close"),
        {*fast_periods, *slow_periods},
    )

    def build_signal(fast: int, slow: int) -> Column:
        fast_above_slow = col(f"sum_{fast}") * slow > col(f"sum_{slow}") * fast
        is_long = (col("age") > max(fast, slow)) & fast_above_slow
        is_trade = (is_long != lag(is_long, default=False).over(history())).alias(
            "trades"
        )
        return struct(lit(fast).alias("fast"), lit(slow).alias("slow"), is_trade)

    signals = sums.withColumn(
        "rules",
        array(*(build_signal(*pair) for pair in product(fast_periods, slow_periods))),
    )
    fills = sort_array(collect_list(when(col("trades"), struct("date", "open"))))
    last_close = max_by("close", "date")
    trade_histories = (
        _select_execution_bars(signals)
        .groupBy("symbol", "fast", "slow")
        .agg(
            array_append(fills["open"], last_close).alias("prices"),
            (last_close / min_by("open", "date")).alias("hold_growth"),
        )
    )

    # Buys and sells alternate, so the last close is used only to exit an open position.
    prices = col("prices")
    gains = array_compact(
        transform(prices, lambda price, i: when(i % 2 == 1, price / get(prices, i - 1)))
    )
    return trade_histories.select(
        "symbol",
        "fast",
        "slow",
        size(gains).cast("bigint").alias("n_trades"),
        size(F.filter(gains, lambda gain: gain > 1)).cast("bigint").alias("n_wins"),
        aggregate(gains, lit(1.0), lambda acc, gain: acc * gain).alias(
            "strategy_growth"
        ),
        "hold_growth",
    )


def _select_execution_bars(bars: DataFrame) -> DataFrame:
    """Select the first tradable bar, the last bar and the trade bars for each entry in ``rules``.

    Other bars are dropped because Spark sorts all rows when collecting lists for many groups.
    Bars with the same date are kept together, and a null date never counts as first or last.
    """
    window = history().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_boundary = col("date").isin(
        F.min("date").over(window), F.max("date").over(window)
    )
    ranked = bars.withColumns(
        {"date_rank": rank().over(history()), "is_end": is_boundary}
    )
    is_start = col("date_rank") <= col("slow") + 1
    return (
        ranked.select("*", inline("rules"))
        .filter(col("age") > col("slow"))
        .filter(col("trades") | is_start | col("is_end"))
        .select("symbol", "fast", "slow", "date", "open", "close", "trades")
    )


def _with_trailing_sums(bars: DataFrame, periods: set[int]) -> DataFrame:
    """Add ``age`` (row number per symbol) and ``sum_<n>`` (sum of the prior ``n`` closes in ticks).

    Spark recomputes a sliding frame for every row, so long sums are built from partial sums.
    """
    step = math.gcd(*periods)
    # Repartition and sort first, or the window's shuffle and sort would carry both close and ticks.
    ordered = bars.repartition("symbol").sortWithinPartitions("symbol", "date")
    sums = ordered.withColumn(
        "short_sum", F.sum(ticks(col("close"))).over(rolling_window(step))
    )
    lags = [
        lag("short_sum", 1 + n).over(history()) for n in range(0, max(periods), step)
    ]
    lagged = sums.withColumns(
        {"parts": array(*lags), "age": row_number().over(history())}
    )
    return lagged.withColumns(
        {f"sum_{n}": sum(col("parts")[i] for i in range(n // step)) for n in periods}
    )
