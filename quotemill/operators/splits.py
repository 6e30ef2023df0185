"""Detect stock splits in unadjusted prices and back-adjust for them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lit,
    product,
    struct,
    when,
)

from quotemill.operators.series import prior_history_window, history
from quotemill.schemas import PRICES

# New shares per old share; below 1 is a reverse split.
SPLIT_FACTORS = (2.0, 3.0, 4.0, 5.0, 10.0, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10)

# Maximum relative price change expected over two days of normal trading.
_TWO_DAY_DRIFT = 0.25


def find_suspected_splits(bars: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return the bars whose ratio of previous close to open is near a common split factor."""
    overnight_ratios = bars.filter(_has_positive_prices()).select(
        "symbol",
        "date",
        lag("date").over(history()).alias("previous_date"),
        (lag("close").over(history()) / col("open")).alias("ratio"),
    )
    factor = _match_split_factor(col("ratio"), tolerance)
    return overnight_ratios.withColumn("split_factor", factor).dropna(
        subset="split_factor"
    )


def adjust_for_splits(bars: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Back-adjust prices and volumes; ``adjustment`` is the product of all later split factors.

    A single erroneous close can look like an overnight split, so a split is confirmed only if the
    preceding open and the following close show the same level shift.
    """
    with_previous = bars.withColumn(
        "today", when(_has_positive_prices(), struct("open", "close"))
    ).withColumn("before", last("today", ignorenulls=True).over(prior_history_window()))
    overnight_ratio = col("before.close") / col("today.open")
    drift = col("before.open") / col("today.close") / col("factor") - 1
    confirmed_factor = when(F.abs(drift) <= _TWO_DAY_DRIFT, col("factor"))

    date_desc_window = Window.partitionBy("symbol").orderBy(desc("date"))
    later_bars_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_factor = product(confirmed_factor).over(later_bars_window)
    adjustment = col("adjustment")
    return (
        with_previous.withColumn(
            "factor", _match_split_factor(overnight_ratio, tolerance)
        )
        .withColumn("adjustment", coalesce(cumulative_factor, lit(1.0)))
        .select(
            "symbol",
            "date",
            adjustment,
            *((col(name) / adjustment).alias(name) for name in PRICES),
            (col("volume") * adjustment).alias("volume"),
        )
    )


def _has_positive_prices() -> Column:
    return (col("open") > 0) & (col("close") > 0)


def _match_split_factor(ratio: Column, tolerance: float) -> Column:
    matches = (
        when(F.abs(ratio / factor - 1) <= tolerance, factor) for factor in SPLIT_FACTORS
    )
    return coalesce(*matches)
