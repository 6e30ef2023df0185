"""Detect calm and stressed volatility regimes for the market and each sector.

Spark aggregates the bars to one typical move per sector and day. A two-state hidden Markov model
is then fitted to each daily series with the Baum-Welch algorithm (Rabiner, 1989). Unlike a
threshold, it learns regime persistence, so a single volatile day does not end a calm regime.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, lag, log1p, when

from quotemill.operators.market import join_registered_sectors, with_market_scope
from quotemill.operators.series import get_daily_returns
from quotemill.session import register_module_by_value

register_module_by_value(__name__)

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3
# Pseudocounts added to the daily transition counts: a prior that regimes last about ten days.
_PRIOR_TRANSITIONS = np.array([[9.0, 1.0], [1.0, 9.0]])


def market_regimes(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return the regime, its start date and the stress probability per scope, sector and day.

    ``typical_move_pct`` is a geometric mean of the absolute percent changes. Labels use the full
    history, so they are retrospective and should not be used as a trading signal.
    """
    sector_totals = (
        join_registered_sectors(get_daily_returns(bars), companies, sectors)
        .groupBy("sector", "date")
        .agg(count("*").alias("n"), F.sum(log1p(F.abs("pct"))).alias("total"))
    )
    daily_levels = (
        with_market_scope(sector_totals)
        .groupBy("scope", "sector", "date")
        .agg(
            F.sum("n").alias("n_companies"),
            (F.sum("total") / F.sum("n")).alias("level"),
        )
    )
    scored = daily_levels.groupBy("scope", "sector").applyInArrow(
        _with_stress_probability,
        f"{daily_levels.schema.toDDL()}, stress_probability DOUBLE",
    )
    date_window = Window.partitionBy("scope", "sector").orderBy("date")
    regime = when(col("stress_probability") > 0.5, "stressed").otherwise("calm")
    transition_date = when(
        ~regime.eqNullSafe(lag(regime).over(date_window)), col("date")
    )
    return scored.withColumn("turn_date", transition_date).select(
        *("scope", "sector", "date", "n_companies"),
        expm1("level").alias("typical_move_pct"),
        "stress_probability",
        regime.alias("regime"),
        F.max("turn_date").over(date_window).alias("spell_start"),
    )


def _with_stress_probability(days: pa.Table) -> pa.Table:
    days = days.sort_by("date")
    return days.append_column(
        "stress_probability", [_compute_stress_probabilities(days["level"].to_numpy())]
    )


def _compute_stress_probabilities(levels: np.ndarray) -> np.ndarray:
    """Return each day's posterior probability of the higher-mean state; 0 for a constant series."""
    if not levels.std() > 1e-9:
        return np.zeros(len(levels))
    levels = ((levels - levels.mean()) / levels.std())[:, None]
    posteriors = np.hstack([levels <= 0, levels > 0]).astype(float)
    counts = _PRIOR_TRANSITIONS
    for _ in range(_MAX_ITERATIONS):
        means = (posteriors * levels).sum(axis=0) / (posteriors.sum(axis=0) + 1e-9)
        # Both states share one variance, so "stressed" means a higher level, not a noisier one.
        variance = max((posteriors * (levels - means) ** 2).sum() / len(levels), 1e-3)
        log_emissions = -0.5 * (levels - means) ** 2 / variance
        prev_posteriors = posteriors
        posteriors, expected_transitions = _forward_backward(
            np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True)),
            counts / counts.sum(axis=1, keepdims=True),
        )
        counts = expected_transitions + _PRIOR_TRANSITIONS
        if np.abs(posteriors - prev_posteriors).max() < _CONVERGENCE_TOLERANCE:
            break
    return posteriors[:, means.argmax()]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's smoothed state probabilities and the expected transition counts."""
    forward = _forward_filter(emissions, transitions)
    backward = _forward_filter(emissions[::-1], transitions.T)[::-1]
    joint_probs = forward[:-1, :, None] * transitions * backward[1:, None, :]
    joint_probs /= joint_probs.sum(axis=(1, 2), keepdims=True)
    return np.vstack([joint_probs.sum(axis=2), forward[-1]]).clip(
        0, 1
    ), joint_probs.sum(axis=0)


def _forward_filter(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    filtered_probs = np.empty_like(emissions)
    prior = np.ones(2)
    for day, likelihood in enumerate(emissions):
        posterior = prior * likelihood
        filtered_probs[day] = posterior = posterior / (posterior[0] + posterior[1])
        prior = posterior @ transitions
    return filtered_probs
