"""Cluster symbols by volatility and liquidity, as an alternative to sectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    floor,
    lit,
    log,
    stddev_pop,
)

from quotemill.operators.ordering import with_global_row_number

FEATURES = ("avg_move", "avg_range", "avg_log_volume")

# Relative tolerance for floating-point differences in means caused by summation order.
_EPSILON = 1e-12

Centroids = list[list[float]]


def compute_risk_features(bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Average the relative move, relative range and log volume of symbols with enough valid bars."""
    open_price, high, low, close = (
        col(name) for name in ("open", "high", "low", "close")
    )
    is_valid = (
        (open_price > 0) & (close > 0) & (low > 0) & (high >= low) & (col("volume") > 0)
    )
    means = (
        bars.filter(is_valid)
        .groupBy("symbol")
        .agg(
            avg(F.abs(close - open_price) / open_price).alias("avg_move"),
            avg((high - low) / open_price).alias("avg_range"),
            avg(log("volume")).alias("avg_log_volume"),
            F.count("*").alias("n_bars"),
        )
    )
    return means.filter(col("n_bars") >= min_bars).drop("n_bars")


def cluster_risk_profiles(
    bars: DataFrame, n_clusters: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Cluster symbols with k-means on their standardised risk features.

    Iteration stops once the fraction of symbols that would be reassigned is at most ``tolerance``.
    Clusters are initialised from ``avg_move`` quantiles and no iteration increases the cost, so the
    result is deterministic and never worse than that baseline. Spark ML's k-means is not used
    because it does not accept initial centroids.
    """
    profiles = with_global_row_number(
        compute_risk_features(bars), ["avg_move", "symbol"], "place"
    )
    n_symbols, scaled_features = _standardise_features(profiles)
    points = profiles.withColumn("point", scaled_features)
    cluster = floor((col("place") - 1) * n_clusters / max(n_symbols, 1)).cast("int")

    centroids, _ = _update_centroids(points, cluster, cluster, n_clusters)
    while n_symbols:
        nearest = _nearest_cluster(centroids)
        centroids, n_reassigned = _update_centroids(
            points, nearest, cluster, n_clusters
        )
        if n_reassigned <= tolerance * n_symbols:
            break
        cluster = nearest
    return points.select("symbol", *FEATURES, cluster.alias("cluster"))


def _standardise_features(profiles: DataFrame) -> tuple[int, Column]:
    """Return the row count and an array column of feature z-scores (0 for constant features)."""
    moments = [array(avg(name), stddev_pop(name)) for name in FEATURES]
    count, *stats = profiles.agg(F.count("*"), *moments).first()
    scaled = [
        (
            (col(name) - mean) / stddev
            if count and stddev > _EPSILON * abs(mean)
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    return count, array(*scaled)


def _update_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column, n_clusters: int
) -> tuple[Centroids, int]:
    """Return the new centroids (infinite for empty clusters) and the count of reassigned points."""
    stats = (
        points.groupBy(cluster.alias("cluster"))
        .agg(
            array(*(avg(col("point")[axis]) for axis in range(len(FEATURES)))).alias(
                "mean"
            ),
            count_if(cluster != previous_cluster).alias("n_moved"),
        )
        .collect()
    )
    means = {row.cluster: row.mean for row in stats}
    sentinel = [float("inf")] * len(FEATURES)
    centroids = [means.get(index, sentinel) for index in range(n_clusters)]
    return centroids, sum(row.n_moved for row in stats)


def _nearest_cluster(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to ``point``, breaking ties by lowest index."""

    def squared_distance(centroid: list[float]) -> Column:
        diffs = [
            f"(point[{axis}] - double('{mean!r}'))"
            for axis, mean in enumerate(centroid)
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
