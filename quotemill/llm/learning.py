"""Shared classifier utilities: the holdout split, bounded sampling and a linear SVM."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

_SAMPLE_HASH_RANGE = 1 << 40
_NEWTON_STEPS, _TOLERANCE = 30, 1e-4
# Maximum number of labels per classifier, which bounds the per-label data that is collected.
MAX_LABELS = 1_000


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set; null ids are always held out."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(True))


def sample_per_label(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Deterministically sample distinct ``text`` values for each non-null ``label``.

    Rows are selected by a hash of ``doc_id``, returned as ``draw``, so only about ``max_rows`` per
    label are shuffled. A label's sample stops at ``max_rows`` rows or once it reaches
    ``max_bytes``; the text that crosses the byte limit is included in full.
    """
    labelled = examples.filter(col("label").isNotNull())
    counts = labelled.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    hash_thresholds = map_from_arrays(
        lit([label for label, _ in counts]),
        lit(
            [
                min(_SAMPLE_HASH_RANGE * max_rows // count, _SAMPLE_HASH_RANGE)
                for _, count in counts
            ]
        ),
    ).cast(f"MAP<{examples.schema['label'].dataType.simpleString()}, BIGINT>")
    sampled = (
        labelled.withColumn("draw", pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)))
        .filter(col("draw") < hash_thresholds[col("label")])
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
    )
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    bytes_before = F.sum(octet_length("text")).over(label_window) - octet_length("text")
    within_limits = (row_number().over(label_window) <= max_rows) & (
        bytes_before < max_bytes
    )
    return sampled.withColumn("fits", within_limits).filter("fits").drop("fits")


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss with per-row costs.

    Uses Newton's method (Keerthi and DeCoste, 2005). Each step solves a ridge regression on the
    rows that violate the margin, in the dual or the primal form, whichever is smaller.
    """
    rows = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    signs = np.where(is_positive, 1.0, -1.0)
    sqrt_costs = np.sqrt(costs).astype(features.dtype)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (rows @ weights.astype(rows.dtype)), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slack(weights) ** 2

    weights = np.zeros(rows.shape[1])
    for _ in range(_NEWTON_STEPS):
        active = slack(weights) > 0
        scaled = rows[active] * sqrt_costs[active, None]
        targets = (signs * sqrt_costs)[active]
        if len(scaled) < len(weights):
            dual_coefs = np.linalg.solve(
                scaled @ scaled.T + np.eye(len(scaled)), targets
            )
            solution = dual_coefs.astype(rows.dtype) @ scaled
        else:
            rhs = targets.astype(rows.dtype) @ scaled
            solution = np.linalg.solve(scaled.T @ scaled + np.eye(len(weights)), rhs)
        prev_loss = loss(weights)
        weights = min(
            [weights, *(weights + (solution - weights) / 3**n for n in range(5))],
            key=loss,
        )
        if loss(weights) > (1 - _TOLERANCE) * prev_loss:
            break
    return weights[:-1], float(weights[-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(np.asarray(values, np.float64) / 2)
