"""Standard reports and dashboard datasets computed directly from the price history."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import dashboard, reports
from quotemill.operators.market import join_registered_sectors
from quotemill.operators.star import with_sector
from quotemill.sources.tables import read_bars_and_tables


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's close on the latest date across all symbols."""
    return reports.latest_close(*read_bars_and_tables(spark, data_dir, "companies"))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's mean daily percent change and mean close for every month."""
    return reports.monthly_returns(*read_bars_and_tables(spark, data_dir, "companies"))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by mean absolute daily percent change."""
    return reports.volatility_ranking(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def best_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's best trading day by percent change, keeping all ties."""
    return reports.best_day(*read_bars_and_tables(spark, data_dir, "companies"))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sectors by number of companies, mean daily percent change and mean close."""
    bars, companies, sectors = read_bars_and_tables(
        spark, data_dir, "companies", "sectors"
    )
    return reports.sector_performance(bars, with_sector(companies, sectors))


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's closing price time series for the line chart."""
    return dashboard.close_series(*read_bars_and_tables(spark, data_dir, "companies"))


def return_by_company(
    spark: SparkSession, data_dir: str, recent_months: int = 3
) -> DataFrame:
    """Compute mean daily percent change over 'all' and 'recent' months for the bar chart."""
    bars, companies = read_bars_and_tables(spark, data_dir, "companies")
    selections = {
        "all": None,
        "recent": dashboard.get_latest_months(bars, recent_months),
    }
    return dashboard.return_by_company(bars, companies, selections)


def latest_close_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's most recent close, with a staleness flag, for the KPI cards."""
    return dashboard.latest_close_kpi(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def range_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by mean daily price range for the volatility table."""
    return dashboard.range_ranking(*read_bars_and_tables(spark, data_dir, "companies"))


def sample_dashboard_extract(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample stratified by sector and month, sized for a desktop dashboard."""
    sector_bars = join_registered_sectors(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )
    return dashboard.build_stratified_sample(sector_bars, seed=seed)
