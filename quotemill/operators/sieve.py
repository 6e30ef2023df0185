"""Bitmap pre-filtering to avoid shuffling wide rows when few of them match in a join.

The filter is a fixed-size bitmap in which each key sets one bit (a single-hash Bloom filter). It
has no false negatives. False positives increase as it fills, affecting performance but not results.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from quotemill.session import register_module_by_value
from quotemill.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)

# Bitmap size in 64-bit words. Caps the amount of data that is broadcast or collected.
_BITMAP_WORDS = 1 << 19


def split_by_bitmap_filter(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``key`` into possible matches and definite non-matches in ``lookup_keys``.

    ``lookup_keys`` must have one column, of the same type as ``key``. Neither side is shuffled.
    """
    bitmap = checkpoint_to_parquet(_build_bitmap(lookup_keys, xxhash64(lookup_keys[0])))
    key_hash = xxhash64(key)
    packed = rows.select(
        struct("*").alias("row"), _word(key_hash), _bit_mask(key_hash).alias("bit")
    )
    joined = packed.join(broadcast(bitmap), "word", "left")
    might_match = coalesce(col("bits").bitwiseAND(col("bit")) != 0, lit(False))
    return joined.filter(might_match).select("row.*"), joined.filter(
        ~might_match
    ).select("row.*")


class BitmapFilter:
    """In-memory bitmap filter built from a column of 64-bit hashes, for use on executors."""

    def __init__(self, rows: DataFrame, hashes: str):
        bitmap = _build_bitmap(rows, col(hashes)).toArrow()
        self._words = np.zeros(_BITMAP_WORDS, np.int64)
        self._words[bitmap["word"].to_numpy()] = bitmap["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that may be in the source column."""
        return (
            self._words[(hashes >> 6) & (_BITMAP_WORDS - 1)] >> (hashes & 63)
        ) & 1 == 1


def _build_bitmap(rows: DataFrame, key_hash: Column) -> DataFrame:
    return rows.groupBy(_word(key_hash)).agg(bit_or(_bit_mask(key_hash)).alias("bits"))


def _word(key_hash: Column) -> Column:
    return shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")


def _bit_mask(key_hash: Column) -> Column:
    bit_index = key_hash.bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
