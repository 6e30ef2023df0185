"""Extract common market factors from daily returns by principal component analysis."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.vectors import (
    Batches,
    ReturnVectors,
    build_return_vectors,
    to_matrix,
)
from quotemill.session import (
    register_module_by_value,
    get_shuffle_partitions,
    create_small_dataframe,
)

register_module_by_value(__name__)

# Tracking extra eigenvectors makes the requested ones converge in fewer iterations.
_N_OVERSAMPLES = 29
# Residual tolerances for convergence: relative to the factor's eigenvalue, and for rounding error.
_SETTLED, _ROUNDING = 1e-4, 1e-13


def return_factors(bars: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute the top principal components of the return vectors, one row per factor and date.

    Each factor's sign is chosen so that its largest-magnitude loading is positive.
    """
    vectors, rows = build_return_vectors(bars), []
    if vectors.count >= n_factors:
        eigvals, eigvecs = _compute_top_eigenpairs(vectors, n_factors)
        for factor, (eigval, eigvec) in enumerate(zip(eigvals, eigvecs), start=1):
            loadings = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
            share = max(float(eigval), 0.0) / vectors.count
            rows += [
                (factor, day, x, share)
                for day, x in zip(vectors.dates, loadings.tolist())
            ]
    schema = "factor INT, date DATE, loading DOUBLE, explained_share DOUBLE"
    return create_small_dataframe(bars.sparkSession, rows, schema)


def _compute_top_eigenpairs(
    vectors: ReturnVectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues of the Gram matrix, descending, and their eigenvectors.

    Uses LOBPCG (Knyazev, 2001): each iteration searches the span of the current eigenvector
    estimates, their residuals and the previous estimates, so no date-by-date matrix is built.
    """
    n_dates = len(vectors.dates)
    block_size = k + _N_OVERSAMPLES
    subspace = np.random.default_rng(0).normal(size=(n_dates, 3 * block_size))
    prev_eigvecs = np.zeros((n_dates, 0))
    while True:
        basis = np.linalg.qr(subspace)[0]
        gram_product = _multiply_gram_matrix(vectors.rows, basis)
        eigvals, rotations = np.linalg.eigh(basis.T @ gram_product)
        eigvals = eigvals[::-1][:block_size]
        rotations = rotations[:, ::-1][:, :block_size]
        eigvecs = basis @ rotations
        residuals = gram_product @ rotations - eigvecs * eigvals
        tolerances = _SETTLED * eigvals + _ROUNDING * vectors.count
        if (np.linalg.norm(residuals, axis=0) <= tolerances)[:k].all():
            return eigvals[:k], eigvecs.T[:k]
        subspace = np.hstack([eigvecs, residuals, prev_eigvecs])
        prev_eigvecs = eigvecs


def _multiply_gram_matrix(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix by ``basis``. The result size is independent of the symbol count."""
    coalesced = vectors.select("vector").coalesce(
        get_shuffle_partitions(vectors.sparkSession)
    )
    partials = coalesced.mapInArrow(
        partial(_partial_product, basis), "cell BIGINT, value DOUBLE"
    )
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _partial_product(basis: np.ndarray, batches: Batches) -> Batches:
    total = np.zeros(basis.shape)
    for batch in batches:
        matrix = to_matrix(batch["vector"])
        total += matrix.T @ (matrix @ basis)
    yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})
