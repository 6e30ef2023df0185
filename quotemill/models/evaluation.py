"""Evaluate model predictions against a baseline."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit

from quotemill.sources.outputs import write_parquet

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Held-out ``predictions``, and one row of ``scores``: metric, n_rows, model and baseline."""

    predictions: DataFrame
    scores: DataFrame

    def report(self, path: str) -> DataFrame:
        """Write and log the scores, and return the predictions."""
        log.info(
            "held-out scores: %s", write_parquet(self.scores, path).first().asDict()
        )
        return self.predictions


def mean_scores(
    df: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    """Average the per-row scores of the model and its baseline."""
    return df.agg(
        lit(metric).alias("metric"),
        count("*").alias("n_rows"),
        avg(model.cast("double")).alias("model"),
        avg(baseline.cast("double")).alias("baseline"),
    )
