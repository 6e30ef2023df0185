"""Word shingle sets, sorted by ascending corpus-wide frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm.blocks import (
    to_list_array,
    blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from quotemill.llm.words import (
    WHITESPACE_FOLD_TABLE,
    GOLDEN_RATIO_64,
    hash_ngrams,
    hash_words,
    mix64,
)

# Shingles are counted in a fixed-size table that is shuffled between tasks in slices.
_COUNTER_BITS = 21
_N_SLICES = 1024
# A token packs a shingle's frequency level above this many bits of its hash.
_HASH_BITS = 52


@dataclass
class ShingleSets:
    """Each text's sorted, distinct ``tokens`` in one flat array, with offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Number of tokens in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.tokens[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        prefix_sums = np.zeros(len(self.tokens) + 1, np.uint64)
        np.cumsum(mix64(self.tokens + np.uint64(seed)), out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds]).view(np.int64)

    def leading_steps(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, first token and set index of each token pair used for prefix filtering.

        Each token is paired with the next in its set, wrapping around at the end. A token missing
        from the other set breaks two pairs, and a token found only in the other set breaks one.
        Sets that are at least ``percent`` similar must therefore share a pair in their prefixes.
        """
        lengths = np.minimum(self.sizes, 2 * (100 - percent) * self.sizes // 100 + 1)
        set_ids = offsets_to_parent_indices(sizes_to_offsets(lengths))
        idx = concat_ranges(self.bounds[:-1], lengths)
        next_idx = np.where(
            idx + 1 < self.bounds[set_ids + 1], idx + 1, self.bounds[set_ids]
        )
        hashes = mix64(
            mix64(self.tokens[idx]) * GOLDEN_RATIO_64 + self.tokens[next_idx]
        )
        return hashes.view(np.int64) & ~1, self.tokens[idx], set_ids


class ShingleOrder:
    """Ranks shingles of ``width`` words by corpus frequency.

    Hash collisions can overestimate a rare shingle's frequency. This affects only performance: a
    similarity join is exact under any ordering, as long as all sets use the same one.
    """

    def __init__(self, docs: DataFrame, width: int):
        schema = "slice INT, counts ARRAY<FLOAT>"
        partial_counts = docs.select("text").mapInArrow(
            partial(_count_shingles, width), schema
        )
        totals = (
            partial_counts.repartition("slice")
            .mapInArrow(_merge_slices, schema)
            .toArrow()
        )
        counts = _sum_counts(totals.to_batches())[0].ravel()
        unique_counts, ranks = np.unique(counts, return_inverse=True)
        self.width = width
        self.n_occurrences = int(counts.sum())
        self._levels = ((ranks << 64 - _HASH_BITS) // len(unique_counts)).astype(
            np.uint16
        )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return the sorted, deduplicated shingle set of each text."""
        hashes, offsets = _shingle_hashes(texts, self.width)
        levels = self._levels[_counter_index(hashes)].astype(np.uint64)
        tokens = levels << np.uint64(_HASH_BITS) | hashes & np.uint64(
            (1 << _HASH_BITS) - 1
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        is_first = is_run_start(tokens)
        is_first[offsets[offsets < len(tokens)]] = True
        duplicate_indices = np.flatnonzero(~is_first)
        return ShingleSets(
            tokens[is_first], offsets - np.searchsorted(duplicate_indices, offsets)
        )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_offsets = hash_words(texts, WHITESPACE_FOLD_TABLE)
    n_words = np.diff(word_offsets)
    hashes = np.append(hash_ngrams(word_hashes, width), np.zeros(width, np.uint64))
    for length in range(1, width):
        starts = word_offsets[:-1][n_words == length]
        short_text_words = word_hashes[(starts[:, None] + np.arange(length)).ravel()]
        hashes[starts] = hash_ngrams(short_text_words, length)[::length]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return hashes[concat_ranges(word_offsets[:-1], counts)], sizes_to_offsets(counts)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).view(np.int64)


def _count_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _COUNTER_BITS, np.uint32)
    for block in blocks(batches):
        np.add.at(
            counts,
            _counter_index(_shingle_hashes(block["text"], width)[0]),
            np.uint32(1),
        )
    table = counts.reshape(_N_SLICES, -1)
    yield _to_slice_batch(table, np.flatnonzero(table.any(axis=1)))


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _to_slice_batch(*_sum_counts(batches))


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = np.zeros((_N_SLICES, (1 << _COUNTER_BITS) // _N_SLICES))
    seen = np.zeros(_N_SLICES, bool)
    for batch in batches:
        counts = batch["counts"].flatten().to_numpy().reshape(-1, table.shape[1])
        for slice_id, row in zip(batch["slice"].to_pylist(), counts):
            table[slice_id] += row
            seen[slice_id] = True
    return table, np.flatnonzero(seen)


def _to_slice_batch(table: np.ndarray, slice_ids: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(slice_ids) + 1) * table.shape[1]
    counts = to_list_array(table[slice_ids].astype(np.float32).ravel(), offsets)
    return pa.record_batch({"slice": slice_ids.astype(np.int32), "counts": counts})
