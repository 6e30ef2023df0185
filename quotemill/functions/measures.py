"""Derived measures stored with every bar: change, percent change and range."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, try_divide


def round_measure(value: Column) -> Column:
    """Round to cents, half to even on the double ``value * 100``, and normalize negative zero.

    ``round`` and ``bround`` use the double's decimal representation instead, which gives different
    results for half-cent prices: 307.13 - 304.005 must round to 3.12.
    """
    return rint(value * 100) / 100 + 0.0


def daily_measures() -> dict[str, Column]:
    """Compute change, percent change and range from ``open``, ``high``, ``low`` and ``close``.

    Percent change is based on the rounded open-to-close change, and is null when the open is
    zero.
    """
    change = round_measure(col("close") - col("open"))
    return {
        "daily_change": change,
        "daily_change_pct": round_measure(try_divide(change, col("open")) * 100),
        "daily_range": round_measure(col("high") - col("low")),
    }
