"""Per-symbol time series statistics and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import backtest, series, smoothing, splits, versions
from quotemill.sources.tables import read_bars, read_bars_and_tables, read_table


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly, monthly and quarterly bars."""
    return series.resample_bars(read_bars(spark, data_dir))


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars from the feed's intraday price updates."""
    return versions.build_hourly_bars(read_table(spark, data_dir, "bar_updates"))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes so they are comparable across stock splits."""
    return splits.adjust_for_splits(read_bars(spark, data_dir))


def close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overnight gaps, close-to-close returns and rebased closes."""
    return series.compute_close_to_close_returns(read_bars(spark, data_dir))


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day and 50-day moving averages of the close and flag crossovers."""
    return series.compute_moving_average_signals(read_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility over a rolling window of 20 trading days."""
    return series.compute_rolling_volatility(read_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return series.compute_max_drawdown(read_bars(spark, data_dir))


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing 52-week high and low, and flag new highs and lows."""
    return series.compute_trailing_extremes(read_bars(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's longest streaks of consecutive up days and down days."""
    return series.find_longest_streaks(read_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a symbol's volume was at least three times its trailing median."""
    return series.find_volume_spikes(read_bars(spark, data_dir))


def filled_close_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all companies to the trading calendar and forward-fill missing closes."""
    return series.forward_fill_closes(
        *read_bars_and_tables(spark, data_dir, "companies")
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's one-day historical value at risk and expected shortfall at 95%."""
    return series.compute_value_at_risk(read_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and MACD from closing prices."""
    return smoothing.compute_ema_macd(read_bars(spark, data_dir))


def strength_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and average true range (ATR)."""
    return smoothing.compute_rsi_and_atr(read_bars(spark, data_dir))


def backtest_trend_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies per symbol against buy-and-hold."""
    return backtest.evaluate_trend_rules(read_bars(spark, data_dir))
