"""Data quality checks for missing, inconsistent and implausible market data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    median,
    struct,
    when,
)

from quotemill.functions.means import TICKS_PER_UNIT, ticks
from quotemill.operators.reports import latest_date
from quotemill.operators.series import get_daily_returns, history
from quotemill.operators.star import build_trading_calendar
from quotemill.operators.versions import BAR_KEY, get_latest_entries
from quotemill.schemas import BAR_VALUES, PRICES


def violated_rules() -> Column:
    """Return the names of the price and volume rules a row violates; empty for a valid bar."""
    high, low = col("high"), col("low")
    is_out_of_range = (greatest("open", "close") > high) | (
        least("open", "close") < low
    )
    return _matching_condition_names(
        missing_value=greatest(*(col(name).isNull() for name in BAR_VALUES)),
        nonpositive_price=least(*PRICES) <= 0,
        negative_volume=col("volume") < 0,
        high_below_low=high < low,
        outside_range=(high >= low) & is_out_of_range,
    )


def audit_integrity(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return one row per symbol and issue that makes the star schema drop it or use a default."""
    bar_stats = bars.groupBy("symbol").agg(
        count("*").alias("n_bars"), F.max("date").alias("last_date")
    )
    symbols = (
        bar_stats.join(
            companies.select("symbol", lit(True).alias("listed")), "symbol", "full"
        )
        .join(sectors.withColumn("filed", lit(True)), "symbol", "full")
        .fillna({"n_bars": 0, "listed": False, "filed": False})
        .withColumn("is_behind", col("last_date") < latest_date(bars))
    )
    is_listed = col("listed")
    has_bars = col("n_bars") > 0
    issues = _matching_condition_names(
        unregistered=~is_listed & has_bars,
        stray_sector=~is_listed & col("filed"),
        no_bars=is_listed & ~has_bars,
        no_sector=is_listed & col("sector").isNull(),
        stale=is_listed & col("is_behind"),
    )
    return symbols.select(
        "symbol", explode(issues).alias("issue"), "n_bars", "last_date"
    )


def find_missing_trading_days(bars: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each symbol's first and last bar."""
    by_date = Window.orderBy("date")
    calendar = build_trading_calendar(bars).withColumns(
        {
            "day_before": lag("date").over(by_date),
            "day_after": lead("date").over(by_date),
        }
    )
    gaps = bars.join(broadcast(calendar), "date").select(
        "symbol",
        lag("day_after").over(history()).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("date_id") - lag("date_id").over(history()) - 1).alias("n_days"),
    )
    return gaps.filter(col("n_days") > 0)


def find_backfill_mismatches(
    extract_bars: DataFrame, price_bars: DataFrame
) -> DataFrame:
    """Return stored bars that differ from their latest backfill entry, with the differing fields.

    Unparseable backfill values are ignored, but a value missing from the stored bar is a mismatch.
    """
    stored = price_bars.select(*BAR_KEY, struct(*BAR_VALUES).alias("stored"))
    differing_fields = [
        when(col(name).isNotNull() & ~col(name).eqNullSafe(col("stored")[name]), name)
        for name in BAR_VALUES
    ]
    return (
        get_latest_entries(extract_bars)
        .join(stored, list(BAR_KEY))
        .select(
            *BAR_KEY,
            "entry_id",
            concat_ws(",", *differing_fields).alias("differing_fields"),
            col("stored.close").alias("stored_close"),
            col("close").alias("extract_close"),
        )
        .filter(col("differing_fields") != "")
    )


def find_price_outliers(
    bars: DataFrame, min_days: int = 30, mad_threshold: int = 6
) -> DataFrame:
    """Find returns over ``mad_threshold`` median absolute deviations from the symbol's median.

    Arithmetic in ticks is exact, so a return exactly at the threshold is never flagged.
    """
    by_symbol = Window.partitionBy("symbol")
    deviations = (
        get_daily_returns(bars)
        .withColumn("ticks", ticks(col("pct")))
        .withColumns(
            {"n": count("*").over(by_symbol), "median": median("ticks").over(by_symbol)}
        )
        .filter(col("n") >= min_days)
        .withColumn("distance", F.abs(col("ticks") - col("median")))
        .withColumn("mad", median("distance").over(by_symbol))
    )
    is_outlier = (col("mad") > 0) & (col("distance") > mad_threshold * col("mad"))
    return deviations.filter(is_outlier).select(
        "symbol",
        "date",
        "pct",
        (col("median") / TICKS_PER_UNIT).alias("median_pct"),
        (col("mad") / TICKS_PER_UNIT).alias("mad"),
    )


def _matching_condition_names(**conditions: Column) -> Column:
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")
