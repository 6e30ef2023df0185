"""Clustering, factor, forecasting and regime models fitted on the price history."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    comovement,
    factors,
    forecasts,
    garch,
    peers,
    regimes,
    risk_profiles,
    sectors,
)
from quotemill.sources.scratch import resolve_output_dir
from quotemill.sources.tables import read_bars, read_bars_and_tables


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated symbols to avoid double counting them in comparisons."""
    return comovement.comovement_groups(read_bars(spark, data_dir))


def similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most similar peers by daily returns."""
    return peers.similar_stocks(read_bars(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three factors that explain the most common variance in daily returns."""
    return factors.return_factors(read_bars(spark, data_dir))


def cluster_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five groups by volatility and liquidity."""
    return risk_profiles.cluster_risk_profiles(read_bars(spark, data_dir))


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day variance."""
    return garch.fit_volatility_models(read_bars(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every trading day as calm or stressed, for the market and for each sector."""
    return regimes.market_regimes(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )


def forecast_next_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next-day price ranges on held-out dates and write model and baseline errors."""
    evaluation = forecasts.forecast_next_range(read_bars(spark, data_dir))
    return evaluation.report(
        f"{resolve_output_dir(spark, output_dir)}/scores/forecast_next_range"
    )


def predict_big_move(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict 2% price moves on held-out dates and write model and baseline errors."""
    evaluation = forecasts.predict_big_move(read_bars(spark, data_dir))
    return evaluation.report(
        f"{resolve_output_dir(spark, output_dir)}/scores/predict_big_move"
    )


def infer_sector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each company's sector from its prices and write model and baseline accuracy."""
    evaluation = sectors.infer_sector(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )
    return evaluation.report(
        f"{resolve_output_dir(spark, output_dir)}/scores/infer_sector"
    )
