"""Deterministic means that do not depend on how Spark partitions the rows.

A mean of prices often falls exactly on a rounding tie, where the order of a floating-point sum
would decide the result. Values are therefore summed as whole numbers of ticks (0.0001).

Per-symbol sums use doubles, which are several times faster than decimals and exact below 2**52
ticks (a century of daily prices of around 18 million). Above that, the mean falls back to double
precision, so an extreme price cannot overflow and fail the job. Cross-symbol sums grow with the
number of symbols, so they use decimals to combine one partial aggregate per symbol.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    lit,
    nullif,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

TICKS_PER_UNIT = 10_000
_MAX_EXACT_TICKS = 2.0**52


def ticks(value: Column) -> Column:
    """Convert ``value`` to the nearest whole number of ticks (0.0001), stored as a double."""
    return _round_half_away_from_zero(value * TICKS_PER_UNIT)


def round_report(value: Column, decimals: int) -> Column:
    """Round ``value`` to four decimal places, then to ``decimals``, half away from zero."""
    return _rounded_ratio(ticks(value), lit(1), decimals)


def exact_mean(value: Column) -> Column:
    """Aggregate the non-null values into an unrounded mean."""
    return try_divide(F.sum(ticks(value)), count(value) * TICKS_PER_UNIT)


def rounded_mean(value: Column, decimals: int) -> Column:
    """Aggregate one symbol's non-null values into a mean, rounded half away from zero."""
    return _rounded_ratio(F.sum(ticks(value)), count(value), decimals)


def tally(value: Column) -> Column:
    """Compute one symbol's partial aggregate (tick sum and count) for :func:`pooled_mean`."""
    return struct(F.sum(ticks(value)).alias("ticks"), count(value).alias("n"))


def pooled_mean(partials: Column, decimals: int) -> Column:
    """Merge partial aggregates into an overall mean, rounded half away from zero."""
    sums, n = partials["ticks"], F.sum(partials["n"])
    total = F.sum(
        when(F.abs(sums) < _MAX_EXACT_TICKS, sums).cast("bigint").cast("decimal(20,0)")
    )
    divisor = nullif(n, lit(0)) * (TICKS_PER_UNIT // 10**decimals)
    scaled_mean = call_function("div", 2 * F.abs(total) + divisor, 2 * divisor)
    return when(
        F.max(F.abs(sums)) < _MAX_EXACT_TICKS,
        signum(total) * scaled_mean / 10**decimals + 0.0,
    ).otherwise(_rounded_ratio(F.sum(sums), n, decimals))


def _rounded_ratio(total_ticks: Column, n: Column, decimals: int) -> Column:
    scaled_ratio = try_divide(total_ticks, n * (TICKS_PER_UNIT // 10**decimals))
    return _round_half_away_from_zero(scaled_ratio) / 10**decimals + 0.0


def _round_half_away_from_zero(value: Column) -> Column:
    """Round like Spark's ``round(value)``, but without the per-row conversion to decimal."""
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) * 0.5).otherwise(
        nearest
    )
