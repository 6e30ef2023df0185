"""Next-day volatility forecasts for each symbol.

Volatility clusters, so both models combine a symbol's recent moves with its long-run mean. Each
model is pooled across all symbols, trained on the earlier dates and tested on the latest 20%.
Features use only preceding bars to avoid look-ahead bias.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    exp,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    row_number,
    try_divide,
)

from quotemill.models.evaluation import EvaluationResult, mean_scores
from quotemill.operators.series import get_daily_returns, prior_history_window, history
from quotemill.operators.star import collect_trading_dates
from quotemill.sources.scratch import checkpoint

MIN_EARLIER_BARS = 20


def forecast_next_range(
    bars: DataFrame, credible_pct: float = 100.0
) -> EvaluationResult:
    """Forecast each test day's high-low range as a percentage of its open.

    Fitting in log space targets the median, which minimises absolute error. Ranges above
    ``credible_pct`` are mostly bad prices, so features and training labels are capped at that
    value; pass infinity to disable the cap. Results and errors always use the uncapped range.
    """
    high, low = col("high"), col("low")
    ranges = bars.filter((col("open") > 0) & (low > 0) & (high >= low)).select(
        "symbol", "date", (100 * (high - low) / col("open")).alias("range_pct")
    )
    examples = ranges.withColumn("baseline_pct", lag("range_pct").over(history()))
    training, test = _split_examples(bars, examples, col("range_pct"), credible_pct)

    if training.isEmpty():
        log_prediction = element_at("features", -1)
    else:
        regression = LinearRegression(labelCol="size", solver="normal", regParam=1e-6)
        log_prediction = _linear_score(regression.fit(_vectorize_features(training)))
    predictions = test.select(
        *examples.columns,
        greatest(expm1(log_prediction), lit(0.0)).alias("predicted_pct")
    )
    errors = (
        F.abs(col(name) - col("range_pct"))
        for name in ("predicted_pct", "baseline_pct")
    )
    return EvaluationResult(
        predictions, mean_scores(predictions, "mean_absolute_error", *errors)
    )


def predict_big_move(
    bars: DataFrame, threshold: float = 2.0, credible_pct: float = 100.0
) -> EvaluationResult:
    """Predict each test day's probability of an open-to-close move of ``threshold`` percent or more.

    Features cap moves at ``credible_pct``; pass infinity to disable the cap.
    """
    label = col("big_move").cast("double")
    examples = (
        get_daily_returns(bars)
        .withColumn("big_move", F.abs("pct") >= threshold)
        .withColumn("baseline", _rolling_mean(_sum_preceding(label), MIN_EARLIER_BARS))
    )
    training, test = _split_examples(bars, examples, F.abs("pct"), credible_pct)

    if training.isEmpty():
        probability = col("baseline")
    else:
        regression = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
        model = regression.fit(_vectorize_features(training).withColumn("label", label))
        probability = 1 / (1 + exp(-_linear_score(model)))
    predictions = test.select(
        "symbol", "date", "big_move", "baseline", probability.alias("probability")
    )
    errors = ((col(name) - label) ** 2 for name in ("probability", "baseline"))
    return EvaluationResult(
        predictions, mean_scores(predictions, "mean_squared_error", *errors)
    )


def _split_examples(
    bars: DataFrame, examples: DataFrame, move_pct: Column, credible_pct: float
) -> tuple[DataFrame, DataFrame]:
    """Build features and split the examples chronologically into training and test sets.

    ``size`` is ``log1p`` of the capped ``move_pct``, and the features are its trailing means.
    """
    log_move = log1p(least(move_pct, lit(credible_pct)))
    n_earlier = col("n_earlier")
    total = col("total")
    cumulative_columns = {
        "n_earlier": row_number().over(history()) - 1,
        "total": _sum_preceding(col("size")),
    }
    rolling_means = [
        _rolling_mean(total, window_size) for window_size in (1, 5, MIN_EARLIER_BARS)
    ]
    features_df = (
        examples.withColumn("size", log_move)
        .withColumns(cumulative_columns)
        .withColumn("features", array(*rolling_means, try_divide(total, n_earlier)))
        .filter(n_earlier >= MIN_EARLIER_BARS)
        .drop(*cumulative_columns)
    )
    dates = collect_trading_dates(bars)
    checkpointed = checkpoint(features_df)
    is_test = col("date") >= (dates[-math.ceil(len(dates) / 5)] if dates else None)
    return checkpointed.filter(~is_test), checkpointed.filter(is_test)


def _sum_preceding(value: Column) -> Column:
    return coalesce(F.sum(value).over(prior_history_window()), lit(0.0))


def _rolling_mean(running_total: Column, window_size: int) -> Column:
    """Compute a rolling mean by differencing a running total; numerically safe for small values."""
    return (
        running_total - lag(running_total, window_size).over(history())
    ) / window_size


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _linear_score(model) -> Column:
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))
