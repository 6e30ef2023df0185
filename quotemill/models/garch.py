"""Fit a GARCH(1,1) volatility model for each symbol (Bollerslev, 1986).

Spark collects each symbol's returns into an array bounded by the number of trading days. Each
task then fits many symbols at once: the arrays below have one row per day and one column per symbol.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from quotemill.models.vectors import Batches, split_batch
from quotemill.operators.series import get_daily_returns
from quotemill.session import register_module_by_value

register_module_by_value(__name__)

# Initial values of (omega, alpha, beta), with omega as a fraction of the mean squared return.
_INITIAL_PARAMS = (
    (0.05, 0.05, 0.90),
    (0.01, 0.02, 0.97),
    (0.10, 0.15, 0.75),
    (0.50, 0.25, 0.25),
)
_CONSTANT_VARIANCE_PARAMS = (1.0, 0.0, 0.0)
_MAX_ITERATIONS = 30
# Keeps omega above 0 and alpha + beta below 1 in floating point.
_MAX_LOG_PARAM = 15.0
_ARRAYS_PER_FIT = 8


class _Fit(NamedTuple):
    log_likelihood: np.ndarray
    next_variance: np.ndarray
    gradient: np.ndarray
    information: np.ndarray


def fit_volatility_models(bars: DataFrame, min_days: int = 100) -> DataFrame:
    """Fit each symbol's percent returns by maximum likelihood and forecast next-day variance."""
    series = (
        get_daily_returns(bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            F.max(F.abs("pct")).alias("greatest_move"),
            sort_array(collect_list(struct("date", "pct")))["pct"].alias("returns"),
        )
        .filter((col("n_days") >= min_days) & (col("greatest_move") > 0))
    )
    return series.mapInArrow(
        _fit_batches,
        "symbol STRING, n_days BIGINT, omega DOUBLE, alpha DOUBLE, beta DOUBLE, "
        "log_likelihood DOUBLE, next_variance DOUBLE",
    )


def _fit_batches(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in split_batch(
            batch, _ARRAYS_PER_FIT * batch["n_days"].to_numpy().max()
        ):
            n_days = chunk["n_days"].to_numpy()
            observed = np.arange(n_days.max())[:, None] < n_days
            sq_returns = np.zeros(observed.shape)
            sq_returns.T[observed.T] = chunk["returns"].flatten().to_numpy() ** 2
            scale = sq_returns.sum(axis=0) / n_days
            (omega, alpha, beta), fit = _maximise_likelihood(
                sq_returns / scale, observed
            )
            yield pa.record_batch(
                {
                    "symbol": chunk["symbol"],
                    "n_days": chunk["n_days"],
                    "omega": omega * scale,
                    "alpha": alpha,
                    "beta": beta,
                    "log_likelihood": fit.log_likelihood - 0.5 * n_days * np.log(scale),
                    "next_variance": fit.next_variance * scale,
                }
            )


def _maximise_likelihood(
    sq_returns: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, _Fit]:
    """Run damped Fisher scoring from the best initial parameters.

    A step is accepted only for the symbols whose log-likelihood it improves.
    """
    n_symbols = sq_returns.shape[1]

    def repeat_per_symbol(params: tuple[float, ...]) -> np.ndarray:
        return np.repeat(np.array(params)[:, None], n_symbols, axis=1)

    def accept_if_improved(candidate_params: np.ndarray) -> np.ndarray:
        nonlocal best_params, fit
        candidate_fit = _evaluate_likelihood(candidate_params, sq_returns, observed)
        improved = candidate_fit.log_likelihood > fit.log_likelihood
        best_params = np.where(improved, candidate_params, best_params)
        fit = _Fit(
            *(np.where(improved, new, old) for new, old in zip(candidate_fit, fit))
        )
        return improved

    best_params = repeat_per_symbol(_INITIAL_PARAMS[0])
    fit = _evaluate_likelihood(best_params, sq_returns, observed)
    for initial_params in _INITIAL_PARAMS[1:]:
        accept_if_improved(repeat_per_symbol(initial_params))
    damping = np.ones(n_symbols)
    for _ in range(_MAX_ITERATIONS):
        damping *= np.where(
            accept_if_improved(_fisher_scoring_step(best_params, fit, damping)),
            0.4,
            5.0,
        )
    accept_if_improved(repeat_per_symbol(_CONSTANT_VARIANCE_PARAMS))
    return best_params, fit


def _evaluate_likelihood(
    params: np.ndarray, sq_returns: np.ndarray, observed: np.ndarray
) -> _Fit:
    """Evaluate the log-likelihood and its derivatives, starting the variance recursion at 1."""
    omega, alpha, beta = params
    n_days, n_symbols = sq_returns.shape
    # Per day: the variance, then its derivatives with respect to omega, alpha and beta.
    state = np.zeros((n_days + 1, 4, n_symbols))
    state[0, 0], state[1:, 0], state[1:, 1], state[1:, 2] = (
        1,
        omega + alpha * sq_returns,
        1,
        sq_returns,
    )
    for current_state, next_state in zip(state, state[1:]):
        next_state += beta * current_state
        next_state[3] += current_state[0]
    variance = state[:-1, 0]
    sq_std_residuals = sq_returns / variance
    log_variance_grads = state[:-1, 1:] * (observed / variance)[:, None]
    return _Fit(
        log_likelihood=-0.5
        * np.sum(np.log(variance) + sq_std_residuals, axis=0, where=observed),
        next_variance=state[observed.sum(axis=0), 0, np.arange(n_symbols)],
        gradient=0.5
        * np.einsum("ts,tps->ps", sq_std_residuals - 1, log_variance_grads),
        information=0.5
        * np.einsum("tps,tqs->pqs", log_variance_grads, log_variance_grads),
    )


def _fisher_scoring_step(
    params: np.ndarray, fit: _Fit, damping: np.ndarray
) -> np.ndarray:
    """Take one step in unconstrained space: log(omega) and the log odds of alpha and beta."""
    weights = params[1:]
    jacobian = np.eye(3)[:, :, None] * params
    jacobian[1:, 1:] -= weights[:, None] * weights
    gradient = np.einsum("pqs,ps->sq", jacobian, fit.gradient)
    curvature = np.einsum("pis,pqs,qjs->sij", jacobian, fit.information, jacobian)
    step = np.linalg.solve(
        curvature + damping[:, None, None] * np.eye(3), gradient[:, :, None]
    )

    log_params = np.log(params)
    log_params[1:] -= np.log1p(-weights.sum(axis=0))
    new_params = np.exp(
        np.clip(log_params + step[:, :, 0].T, -_MAX_LOG_PARAM, _MAX_LOG_PARAM)
    )
    new_params[1:] /= 1 + new_params[1:].sum(axis=0)
    return new_params
