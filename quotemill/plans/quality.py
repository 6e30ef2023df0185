"""Data quality checks for missing, inconsistent or anomalous data, and feed monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from quotemill.loads.quarantine import validate_updates
from quotemill.operators import quality, sketches, splits, versions
from quotemill.operators.responses import parse_bars
from quotemill.sources.scratch import resolve_output_dir
from quotemill.sources.tables import (
    read_bars,
    read_bars_and_tables,
    read_table,
    read_tables,
)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols the star schema would drop, assign defaults or omit from the latest snapshot."""
    return quality.audit_integrity(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )


def validate_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split updates into clean and quarantine tables and return one row per rule violation."""
    updates = read_table(spark, data_dir, "bar_updates")
    validated = validate_updates(
        updates, f"{resolve_output_dir(spark, output_dir)}/validated_updates"
    )
    return validated.quarantine.select(
        "update_id", explode("rules").alias("rule"), "symbol", "trade_date"
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each symbol's history as date ranges to backfill."""
    return quality.find_missing_trading_days(read_bars(spark, data_dir))


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overnight gaps that suggest stock splits, which distort unadjusted price averages."""
    return splits.find_suspected_splits(read_bars(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each symbol's daily returns to detect bad prices and market shocks."""
    return quality.find_price_outliers(read_bars(spark, data_dir))


def reconcile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between stored bars and backfill extracts, which a backfill won't report."""
    text_bars, price_bars = read_tables(spark, data_dir, "text_bars", "price_bars")
    return quality.find_backfill_mismatches(parse_bars(text_bars), price_bars)


def feed_latency(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 60
) -> DataFrame:
    """Compute daily feed latency and counts of late and duplicate updates."""
    return versions.compute_feed_latency(
        read_table(spark, data_dir, "bar_updates"), late_after_seconds
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct symbol and bar counts per day, per month and overall."""
    return sketches.estimate_feed_coverage(read_table(spark, data_dir, "bar_updates"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter symbols that use the most polling quota each month."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "bar_updates"))
