"""Market analytics jobs that compare companies and sectors."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import market, sketches
from quotemill.operators.series import get_daily_returns
from quotemill.sources.tables import read_bars_and_tables


def best_company_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies with the highest mean daily return in each month."""
    return market.find_best_company_per_month(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def sector_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sector and market totals by month, quarter, year and all time."""
    return market.build_sector_calendar_rollup(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's returns across weekdays, and between month ends and other days."""
    return market.compute_calendar_effects(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trading day's ten biggest gainers and ten biggest losers."""
    return market.find_daily_top_movers(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers and decliners, with their volumes and the advance-decline line."""
    return market.compute_market_breadth(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, equal-weighted price index for each sector."""
    return market.compute_sector_index(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of sectors."""
    return market.compute_sector_correlation(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's beta and alpha relative to the market."""
    return market.compute_market_beta(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies into deciles by monthly return and compute each decile's next-month return."""
    return market.compute_momentum_deciles(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily returns for each sector and month."""
    bars, companies, sectors = read_bars_and_tables(
        spark, data_dir, "companies", "sectors"
    )
    return sketches.estimate_return_quantiles(
        market.join_registered_sectors(get_daily_returns(bars), companies, sectors)
    )
