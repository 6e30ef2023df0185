"""Find groups of highly correlated symbols, such as share classes and index trackers.

Random-hyperplane locality-sensitive hashing (LSH) assigns each symbol hash buckets and a compact
signature (Charikar, 2002). Only the signatures are shuffled to the buckets, where near matches
are linked into candidate groups. The full return series are then joined back for those
candidates and used to verify every link.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, max_by, xxhash64

from quotemill.models.tiles import (
    Tile,
    compute_block_size,
    build_cross_join_tiles,
    build_diagonal_tiles,
    build_self_join_tiles,
)
from quotemill.models.vectors import (
    MAX_MATRIX_CELLS,
    Batches,
    limit_duplicate_vectors,
    split_batch,
    build_return_vectors,
    to_list_array,
    to_matrix,
)
from quotemill.operators.components import connected_components
from quotemill.operators.skew import salted_join
from quotemill.session import register_module_by_value
from quotemill.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)

SIGNATURE_BITS = 1024

# Smaller buckets would need so many more bands that shuffling the signatures would cost more.
_SYMBOLS_PER_BUCKET = 64
# Probability that two unrelated stocks fall on the same side of a random hyperplane.
_CHANCE_AGREEMENT = 0.58
# This many bands are enough to connect most of a large group.
_PROBE_BANDS = 4


class LSHParams(NamedTuple):
    """LSH banding parameters and the maximum Hamming distance between signatures.

    Vectors share a bucket if they agree on all ``bits`` random hyperplanes of any band. Within a
    bucket, they are a candidate pair if their signatures differ in at most ``differences`` bits.
    """

    bits: int
    bands: int
    differences: int


def choose_lsh_params(
    n_symbols: int, threshold: float, false_negative_rate: float
) -> LSHParams:
    """Choose LSH parameters that keep the expected bucket size roughly constant.

    A pair at ``threshold`` is missed with probability at most ``false_negative_rate``. This error
    budget is split evenly between banding and signature comparison.
    """
    if not (0 < false_negative_rate < 1 and 0 < threshold < 1):
        raise ValueError(
            "the threshold and the chance of a miss must lie between 0 and 1"
        )
    collision_prob = 1 - math.acos(threshold) / math.pi
    bits = max(
        1,
        math.ceil(math.log(_SYMBOLS_PER_BUCKET / max(n_symbols, 1), _CHANCE_AGREEMENT)),
    )
    bands = math.ceil(math.log(false_negative_rate / 2, 1 - collision_prob**bits))

    max_distance, tail_prob = SIGNATURE_BITS + 1, 0.0
    while tail_prob <= false_negative_rate / 2:
        max_distance -= 1
        log_combinations = math.log(math.comb(SIGNATURE_BITS, max_distance))
        log_odds = max_distance * math.log((1 - collision_prob) / collision_prob)
        tail_prob += math.exp(
            log_combinations + log_odds + SIGNATURE_BITS * math.log(collision_prob)
        )
    return LSHParams(bits, bands, max_distance)


def comovement_groups(
    bars: DataFrame,
    threshold: float = 0.9,
    false_negative_rate: float = 1e-9,
    seed: int = 0,
) -> DataFrame:
    """Group symbols into connected components linked by correlations of at least ``threshold``.

    Every link is verified on the full series. A true link is missed with probability at most
    ``false_negative_rate``, regardless of the number of symbols.
    """
    vectors = build_return_vectors(bars)
    hashing = choose_lsh_params(vectors.count, threshold, false_negative_rate)
    block_size = compute_block_size(vectors)
    # Deduplicate identical vectors, which would otherwise skew every bucket they hash to.
    unique_vectors = checkpoint_to_parquet(limit_duplicate_vectors(vectors.rows, 1))

    signatures = unique_vectors.mapInArrow(
        partial(_compute_signatures, hashing, len(vectors.dates), seed),
        "symbol STRING, vector BINARY, buckets ARRAY<BIGINT>",
    )
    signature_threshold = 1 - (2 * hashing.differences + 1) / SIGNATURE_BITS
    candidates = _find_component_roots(
        checkpoint_to_parquet(signatures),
        min(block_size, MAX_MATRIX_CELLS // SIGNATURE_BITS),
        signature_threshold,
    )
    candidate_groups = candidates.union(
        candidates.select("root", "root").distinct()
    ).select("symbol", array(xxhash64("root")).alias("buckets"))
    roots = _find_component_roots(
        checkpoint_to_parquet(unique_vectors.join(candidate_groups, "symbol")),
        block_size,
        threshold,
    )

    groups = unique_vectors.join(roots, "symbol", "left").select(
        "digest", coalesce("root", "symbol").alias("group_symbol")
    )
    members = checkpoint_to_parquet(
        salted_join(vectors.rows.select("symbol", "digest"), groups, "digest")
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, "group_symbol").select(
        "symbol", *group_sizes.columns
    )


def _compute_signatures(
    hashing: LSHParams, n_dates: int, seed: int, batches: Batches
) -> Batches:
    """Compute each vector's bit signature and LSH buckets.

    Hyperplanes are generated from the seed one band at a time, so they are never all in memory.
    """
    for batch in batches:
        for chunk in split_batch(batch, SIGNATURE_BITS + hashing.bands):
            matrix, rng = to_matrix(chunk["vector"]), np.random.default_rng(seed)
            plane_blocks = (
                rng.normal(size=(n_dates, 64)) for _ in range(SIGNATURE_BITS // 64)
            )
            sign_bits = [matrix @ planes > 0 for planes in plane_blocks]
            buckets = np.empty((len(matrix), hashing.bands), np.int64)
            for band in range(hashing.bands):
                band_bits = matrix @ rng.normal(size=(n_dates, hashing.bits)) > 0
                buckets[:, band] = band_bits @ (1 << np.arange(hashing.bits)) + (
                    band << hashing.bits
                )
            signatures = list(map(bytes, np.packbits(np.hstack(sign_bits), axis=1)))
            yield pa.record_batch(
                {
                    "symbol": chunk["symbol"],
                    "vector": signatures,
                    "buckets": to_list_array(buckets),
                }
            )


def _find_component_roots(
    hashed: DataFrame, block_size: int, threshold: float
) -> DataFrame:
    """Map each non-root symbol to the smallest symbol reachable through within-bucket links."""
    links = _find_bucket_links(
        hashed, block_size, partial(_find_group_links, threshold=threshold)
    )
    return connected_components(links).toDF("symbol", "root")


def _find_bucket_links(
    hashed: DataFrame, block_size: int, find_links: Callable[[GroupedData], DataFrame]
) -> DataFrame:
    """Return enough links to connect every matching pair that shares one of its ``buckets``.

    A large component, such as the trackers of one index, creates a hot bucket in every band. These
    components are detected first, at linear cost. Members of a bucket's dominant component are
    already connected, so they are compared only with its other symbols, never with each other.
    """
    probe_bucket = explode(F.slice("buckets", 1, _PROBE_BANDS)).alias("bucket")
    probe_tiles = build_diagonal_tiles(
        hashed.select("symbol", "vector", probe_bucket), block_size
    )
    components = connected_components(find_links(probe_tiles)).toDF("symbol", "crowd")
    large_components = (
        components.groupBy("crowd").count().filter(col("count") > block_size)
    )
    large_component_members = checkpoint_to_parquet(
        salted_join(components, large_components, "crowd", "left_semi")
    )
    members = hashed.join(large_component_members, "symbol", "left").select(
        "symbol", "vector", "crowd", explode("buckets").alias("bucket")
    )
    if large_component_members.isEmpty():
        return find_links(build_self_join_tiles(members, block_size))

    member_counts = members.dropna(subset="crowd").groupBy("bucket", "crowd").count()
    dominant_components = checkpoint_to_parquet(
        member_counts.groupBy("bucket").agg(max_by("crowd", "count").alias("leader"))
    )
    joined = salted_join(members, dominant_components, "bucket", "left")
    is_dominant = (col("crowd") == col("leader")).eqNullSafe(True)
    other_members = joined.filter(~is_dominant)
    dominant_members = joined.filter(is_dominant)
    other_links = find_links(build_self_join_tiles(other_members, block_size))
    cross_links = find_links(
        build_cross_join_tiles(
            other_members.dropna(subset="leader"), dominant_members, block_size
        )
    )
    return components.union(other_links).union(cross_links)


def _find_group_links(grouped: GroupedData, threshold: float) -> DataFrame:
    def find_tile_links(table: pa.Table) -> pa.Table:
        return _find_spanning_links(Tile.of(table), threshold)

    return grouped.applyInArrow(find_tile_links, "a STRING, b STRING")


def _find_spanning_links(tile: Tile, threshold: float) -> pa.Table:
    """Link each symbol to the smallest symbol in its component within a tile, using union-find.

    Emits one link per non-root symbol rather than every matching pair.
    """
    indices = np.arange(len(tile.symbols))
    root = indices.copy()
    for left, correlations in tile.correlations():
        row, column = np.nonzero(correlations >= threshold)
        a, b = root[left[row]], root[tile.right[column]]
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
    non_root = root != indices
    return pa.table(
        {"a": tile.symbols.filter(non_root), "b": tile.symbols.take(root[non_root])}
    )
