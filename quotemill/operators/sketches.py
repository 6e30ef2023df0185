"""Statistics for very large groups, built from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    lit,
    month,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2**14 retained hashes give a standard error of 0.8%, and exact counts below that cardinality.
_LOG2_SKETCH_SIZE = 14


def estimate_return_quantiles(sector_returns: DataFrame) -> DataFrame:
    """Estimate percentiles of ``pct`` per sector and month, without interpolation."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    monthly_quantiles = sector_returns.groupBy(
        "sector", year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("n_bars"),
        percentile_approx("pct", probabilities, _QUANTILE_ACCURACY).alias("found"),
    )
    percentile_cols = {
        f"p{percentile:02d}": col("found")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return monthly_quantiles.withColumns(percentile_cols).drop("found")


def estimate_feed_coverage(updates: DataFrame) -> DataFrame:
    """Estimate distinct symbol and bar counts per fetch date, per fetch month and overall.

    Daily sketches are built in one pass and merged for longer periods. A theta sketch depends
    only on the set of input values, so duplicates and row order do not affect the estimates.
    """
    key_hashes = {
        "symbols": xxhash64("symbol"),
        "bars": xxhash64("symbol", "trade_date"),
    }
    daily_sketches = updates.groupBy(col("fetched_at").cast("date").alias("day")).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(key, _LOG2_SKETCH_SIZE).alias(name)
            for name, key in key_hashes.items()
        ),
    )
    periods = array(
        col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _LOG2_SKETCH_SIZE)).alias(
            f"approx_{name}"
        )
        for name in key_hashes
    ]
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def find_heavy_hitters(updates: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return the symbols with at least ``1 / support_denominator`` of a month's fetched rows.

    The counts are exact. Partial aggregation already reduces each task's output to one count per
    symbol and month, so a sketch would save little.
    """
    month_cols = [year("fetched_at").alias("year"), month("fetched_at").alias("month")]
    counts = updates.groupBy(*month_cols, "symbol").agg(count("*").alias("approx_rows"))
    totals = counts.groupBy("year", "month").agg(
        F.sum("approx_rows").alias("total_rows")
    )
    return counts.join(broadcast(totals), ["year", "month"]).filter(
        col("approx_rows") * support_denominator >= col("total_rows")
    )
