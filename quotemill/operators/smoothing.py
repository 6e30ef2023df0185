"""Recursive technical indicators (EMA, MACD, RSI, ATR) over a symbol's full history.

Window functions cannot reference their own previous result. Spark therefore partitions, sorts and
numbers the bars, and each task streams them through NumPy, carrying one state value per recurrence
across Arrow batches.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least

from quotemill.operators.series import history, filter_positive_closes
from quotemill.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def compute_ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    return _map_symbol_history(
        filter_positive_closes(bars).select("symbol", "date", "close"),
        partial(_compute_macd_batches, fast, slow, signal),
        f"ema_{fast} DOUBLE, ema_{slow} DOUBLE, macd DOUBLE, macd_signal DOUBLE",
    )


def compute_rsi_and_atr(bars: DataFrame, days: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range after a warm-up of ``days`` price changes."""
    high, low, close, previous_close = (
        col(name) for name in ("high", "low", "close", "previous")
    )
    price_changes = (
        bars.filter((close > 0) & (low > 0) & (high >= low))
        .withColumn("previous", lag("close").over(history()))
        .filter(previous_close.isNotNull())
        .select(
            "symbol",
            "date",
            (close - previous_close).alias("move"),
            (greatest(high, previous_close) - least(low, previous_close)).alias(
                "true_range"
            ),
        )
    )
    return _map_symbol_history(
        price_changes, partial(_compute_wilder_batches, days), "rsi DOUBLE, atr DOUBLE"
    )


def _map_symbol_history(
    df: DataFrame, map_fn: Callable[[Batches], Batches], indicator_schema: str
) -> DataFrame:
    numbered = df.withColumn("age", F.row_number().over(history()))
    return numbered.sortWithinPartitions("symbol", "date").mapInArrow(
        map_fn, f"symbol STRING, date DATE, {indicator_schema}"
    )


class _ExponentialSmoother:
    """Applies ``level += weight * (value - level)`` across batches; a weight of 1 resets it."""

    def __init__(self):
        self._level = 0.0

    def advance(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the smoothed level after each value, using a recursive-doubling prefix scan."""
        levels, decay = weights * values, 1.0 - weights
        levels[0] += decay[0] * self._level
        offset = 1
        while decay[offset:].any():
            levels[offset:] += decay[offset:] * levels[:-offset]
            decay[offset:] = decay[offset:] * decay[:-offset]
            offset *= 2
        self._level = levels[-1]
        return levels


def _compute_macd_batches(
    fast: int, slow: int, signal: int, batches: Batches
) -> Batches:
    fast_smoother = _ExponentialSmoother()
    slow_smoother = _ExponentialSmoother()
    signal_smoother = _ExponentialSmoother()
    for batch in batches:
        close, is_first = batch["close"].to_numpy(), batch["age"].to_numpy() == 1
        weights = {
            days: np.where(is_first, 1.0, 2 / (days + 1))
            for days in (fast, slow, signal)
        }
        fast_ema = fast_smoother.advance(close, weights[fast])
        slow_ema = slow_smoother.advance(close, weights[slow])
        macd = fast_ema - slow_ema
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "date": batch["date"],
                f"ema_{fast}": fast_ema,
                f"ema_{slow}": slow_ema,
                "macd": macd,
                "macd_signal": signal_smoother.advance(macd, weights[signal]),
            }
        )


def _compute_wilder_batches(days: int, batches: Batches) -> Batches:
    gain_smoother = _ExponentialSmoother()
    loss_smoother = _ExponentialSmoother()
    range_smoother = _ExponentialSmoother()
    for batch in batches:
        price_change = batch["move"].to_numpy()
        row_number = batch["age"].to_numpy()
        # Weights of 1, 1/2, 1/3, ... produce the simple average that seeds the recurrence.
        weights = 1.0 / np.minimum(row_number, days)
        avg_gain = gain_smoother.advance(np.maximum(price_change, 0.0), weights)
        avg_abs_change = avg_gain + loss_smoother.advance(
            np.maximum(-price_change, 0.0), weights
        )
        indicators = {
            "symbol": batch["symbol"],
            "date": batch["date"],
            "rsi": 100
            * np.divide(
                avg_gain,
                avg_abs_change,
                out=np.full_like(avg_gain, 0.5),
                where=avg_abs_change > 0,
            ),
            "atr": range_smoother.advance(batch["true_range"].to_numpy(), weights),
        }
        yield pa.record_batch(indicators).filter(row_number >= days)
