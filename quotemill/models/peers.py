"""Approximate nearest-neighbour search for each symbol's peers by daily return correlation.

Return vectors are clustered into cells with k-means. Each symbol probes its nearest cell, then
progressively more cells, until an expansion finds no better peer. Symbols in tight clusters
therefore stop early, while outliers, whose peers may be in any cell, keep searching.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, row_number

from quotemill.models.tiles import Tile, compute_block_size, build_cross_join_tiles
from quotemill.models.vectors import (
    MAX_MATRIX_CELLS,
    ReturnVectors,
    limit_duplicate_vectors,
    build_return_vectors,
    with_buckets,
)
from quotemill.session import register_module_by_value, create_small_dataframe
from quotemill.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)
log = logging.getLogger(__name__)

# Each expansion multiplies the total number of cells probed per symbol by this factor.
_SEARCH_EXPANSION_FACTOR = 4
_PEER_SCHEMA = "symbol STRING, peer STRING, correlation DOUBLE"


def similar_stocks(bars: DataFrame, n_peers: int = 5, seed: int = 0) -> DataFrame:
    """Return ``n_peers`` peers per symbol (all others if there are fewer) with exact correlations.

    The search is approximate: early stopping occasionally misses a better peer in a distant cell.
    """
    vectors = build_return_vectors(bars)
    top_peers = _select_top_peers(
        create_small_dataframe(bars.sparkSession, [], f"{_PEER_SCHEMA}, reach INT"),
        n_peers,
    )
    if vectors.count == 0:
        return top_peers.drop("reach")

    centroids = _fit_centroids(vectors, seed)
    # Further duplicates of a series can never be selected, since ties are broken by symbol order.
    indexed_vectors = _assign_to_cells(
        limit_duplicate_vectors(vectors.rows, n_peers + 1), centroids, slice(0, 1)
    )
    queries, n_probed = vectors.rows, 0
    while n_probed < len(centroids) and (n_queries := queries.count()):
        probe_limit = min(max(_SEARCH_EXPANSION_FACTOR * n_probed, 1), len(centroids))
        log.info(
            "%d symbols search %d more of %d cells",
            n_queries,
            probe_limit - n_probed,
            len(centroids),
        )
        probes = _assign_to_cells(queries, centroids, slice(n_probed, probe_limit))
        new_peers = build_cross_join_tiles(
            probes, indexed_vectors, compute_block_size(vectors)
        ).applyInArrow(lambda table: _find_tile_peers(table, n_peers), _PEER_SCHEMA)
        candidates = top_peers.drop("place").union(
            new_peers.withColumn("reach", lit(probe_limit))
        )
        top_peers = checkpoint_to_parquet(_select_top_peers(candidates, n_peers))
        n_probed = probe_limit
        retained_counts = (
            top_peers.filter(col("reach") < probe_limit).groupBy("symbol").count()
        )
        queries = vectors.rows.join(
            retained_counts.filter(col("count") == n_peers), "symbol", "anti"
        )
    return top_peers.drop("reach")


def _fit_centroids(vectors: ReturnVectors, seed: int) -> np.ndarray:
    n_cells = max(
        2, min(math.isqrt(vectors.count) // 2, MAX_MATRIX_CELLS // len(vectors.dates))
    )
    kmeans = KMeans(
        k=n_cells, initMode="random", maxIter=5, distanceMeasure="cosine", seed=seed
    )
    model = kmeans.fit(vectors.rows.select(array_to_vector("vector").alias("features")))
    return np.array(model.clusterCenters())


def _assign_to_cells(
    vectors: DataFrame, centroids: np.ndarray, ranks: slice
) -> DataFrame:
    """Emit one row per vector for each cell in ``ranks``, where rank 0 is its nearest cell."""
    assigned = with_buckets(
        vectors, centroids, partial(_column_indices_at_ranks, ranks)
    )
    return assigned.select("symbol", "vector", explode("buckets").alias("bucket"))


def _column_indices_at_ranks(places: slice, products: np.ndarray) -> np.ndarray:
    return np.argsort(-products.round(9), axis=1, kind="stable")[:, places]


def _select_top_peers(candidates: DataFrame, n_peers: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    ranked = candidates.select(
        "symbol",
        row_number().over(rank_window).alias("place"),
        "peer",
        "correlation",
        "reach",
    )
    return ranked.filter(col("place") <= n_peers)


def _find_tile_peers(table: pa.Table, n_peers: int) -> pa.Table:
    """Return the top ``n_peers`` from a tile's right side for each symbol on its left side."""
    tile = Tile.of(table)
    symbol_codes = tile.symbols.combine_chunks().dictionary_encode().indices.to_numpy()
    peer_indices = np.zeros((len(tile.symbols), n_peers), dtype=np.int64)
    peer_correlations = np.full(peer_indices.shape, -np.inf)
    for query_indices, correlations in tile.correlations():
        correlations[symbol_codes[query_indices, None] == symbol_codes[tile.right]] = (
            -np.inf
        )
        for rank in range(n_peers):
            max_indices = np.arange(len(query_indices)), correlations.argmax(axis=1)
            peer_indices[query_indices, rank] = tile.right[max_indices[1]]
            peer_correlations[query_indices, rank] = correlations[max_indices]
            correlations[max_indices] = -np.inf
    has_peer = np.isfinite(peer_correlations)
    return pa.table(
        {
            "symbol": tile.symbols.take(np.nonzero(has_peer)[0]),
            "peer": tile.symbols.take(peer_indices[has_peer]),
            # Round so that identical series tie despite floating-point error.
            "correlation": peer_correlations[has_peer].round(12),
        }
    )
