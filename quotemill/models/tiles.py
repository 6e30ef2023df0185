"""Blockwise comparison of the vectors in a bucket, without materialising a row per pair.

Each bucket is split into blocks of bounded size. A *tile* pairs two blocks in one task, which
compares them by matrix multiplication. This spreads a skewed bucket over many normal-sized tasks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quotemill.models.vectors import MAX_MATRIX_CELLS, ReturnVectors, to_matrix
from quotemill.operators.skew import salted_join
from quotemill.session import register_module_by_value, get_shuffle_partitions
from quotemill.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)

# Smaller blocks would take longer to transfer than to compare.
_SMALLEST_PART = 256


class Tile(NamedTuple):
    """Sorted symbols, their vectors, and the row indices of the left and right blocks."""

    symbols: pa.ChunkedArray
    vectors: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Tile":
        """Build a tile from one group of rows. Runs on an executor."""
        rows = rows.sort_by("symbol")
        side_indices = (
            np.flatnonzero(rows[side].to_numpy()) for side in ("is_left", "is_right")
        )
        return cls(rows["symbol"], to_matrix(rows["vector"]), *side_indices)

    def correlations(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of left row indices with their correlations against the right block."""
        if len(self.right) == 0:
            return
        right_t = self.vectors[self.right].T
        step = max(1, MAX_MATRIX_CELLS // len(self.right))
        for start in range(0, len(self.left), step):
            left_indices = self.left[start : start + step]
            yield left_indices, self.vectors[left_indices] @ right_t


def compute_block_size(vectors: ReturnVectors) -> int:
    """Return the target number of vectors per block.

    Each vector is replicated once per block in its bucket, so blocks are as large as memory
    allows, unless that would produce fewer tiles than shuffle partitions.
    """
    target_blocks = math.sqrt(2 * get_shuffle_partitions(vectors.rows.sparkSession))
    target_size = max(_SMALLEST_PART, math.ceil(vectors.count / target_blocks))
    return max(1, min(target_size, MAX_MATRIX_CELLS // max(len(vectors.dates), 1)))


def build_diagonal_tiles(vectors: DataFrame, size: int) -> GroupedData:
    """Build tiles that compare each block of a ``bucket`` only with itself, at linear cost."""
    blocked = _with_block_counts(vectors, size, parts=lit(True))
    side_flags = dict.fromkeys(["is_left", "is_right"], lit(True))
    return blocked.withColumns({"part": _block_id("parts"), **side_flags}).groupBy(
        "bucket", "part"
    )


def build_self_join_tiles(vectors: DataFrame, size: int) -> GroupedData:
    """Build tiles that cover every pair of ``vectors`` within a ``bucket``."""
    return _group_block_pairs(_with_block_counts(vectors, size, parts=lit(True)))


def build_cross_join_tiles(left: DataFrame, right: DataFrame, size: int) -> GroupedData:
    """Build tiles that pair each ``left`` row with each ``right`` row in its ``bucket`` once."""
    is_left = col("is_left")
    other_block = col("other")
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    blocked = _with_block_counts(combined, size, rows=is_left, columns=~is_left)
    n_other_blocks = when(is_left, col("columns")).otherwise(col("rows"))
    replicated = blocked.withColumn("other", _explode_block_ids(n_other_blocks)).select(
        *("bucket", "symbol", "vector"),
        when(is_left, _block_id("rows")).otherwise(other_block).alias("row"),
        when(is_left, other_block).otherwise(_block_id("columns")).alias("column"),
        is_left,
        (~is_left).alias("is_right"),
    )
    return replicated.groupBy("bucket", "row", "column")


def _group_block_pairs(blocked: DataFrame) -> GroupedData:
    """Group rows into one tile per unordered pair of blocks in a bucket, including self-pairs."""
    own_block = _block_id("parts")
    other_block = col("other")
    replicated = blocked.withColumn("other", _explode_block_ids("parts")).select(
        *("bucket", "symbol", "vector"),
        least(own_block, other_block).alias("row"),
        greatest(own_block, other_block).alias("column"),
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
    )
    return replicated.groupBy("bucket", "row", "column")


def _with_block_counts(vectors: DataFrame, size: int, **sides: Column) -> DataFrame:
    """Add the bucket's block count for each named side; null if every side fits in one block."""
    counts = [ceil(count_if(side) / size).alias(name) for name, side in sides.items()]
    large_buckets = (
        vectors.groupBy("bucket").agg(*counts).filter(greatest(*sides, lit(1)) > 1)
    )
    return salted_join(vectors, checkpoint_to_parquet(large_buckets), "bucket", "left")


def _block_id(parts: Column | str) -> Column:
    return pmod(xxhash64("symbol", "bucket"), greatest(parts, lit(1)))


def _explode_block_ids(parts: Column | str) -> Column:
    return explode(sequence(lit(0), greatest(parts, lit(1)) - 1))
