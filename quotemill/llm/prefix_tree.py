"""A trie of ordered sets for batched set similarity search."""

from collections.abc import Iterator

import numpy as np

from quotemill.llm.blocks import sizes_to_offsets, offsets_to_parent_indices
from quotemill.llm.shingles import ShingleSets


class PrefixTree:
    """A compressed trie of the ``stored`` sets, with single-child chains merged into one edge.

    Paths are sorted lexicographically, so each subtree is a contiguous range. Tokens that occur in
    only one of the ``sets`` cannot contribute to an overlap and are omitted, which lets
    near-duplicates share most of their paths.
    """

    def __init__(self, sets: ShingleSets, stored: np.ndarray):
        _, ranks, counts = np.unique(
            sets.tokens, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[ranks]
        labels = (np.cumsum(counts > 1) - 1)[ranks[is_shared]]
        set_ids = offsets_to_parent_indices(sets.bounds)[is_shared]
        self._sizes = sets.sizes
        self._lengths = np.bincount(set_ids, minlength=len(self._sizes))

        # Store each set as a bitmap of labels, with the label count in or after each 64-bit word.
        self._bitmaps = np.zeros(
            (len(self._sizes), labels.max(initial=0) // 64 + 1), np.uint64
        )
        bits = np.uint64(1) << (labels % 64).astype(np.uint64)
        np.add.at(
            self._bitmaps.ravel(), set_ids * self._bitmaps.shape[1] + labels // 64, bits
        )
        popcounts = np.bitwise_count(self._bitmaps)
        self._remaining = np.cumsum(popcounts[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]

        paths = np.split(labels, sizes_to_offsets(self._lengths)[1:-1])
        sorted_rows = sorted(stored, key=lambda row: paths[row].astype(">u4").tobytes())
        self._leaves = np.array(sorted_rows, np.int64)
        self._paths = [paths[row] for row in sorted_rows]
        self._forks = np.array(
            list(map(_common_prefix_length, self._paths, self._paths[1:])), np.int64
        )

    def matches(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each stored set with the probes whose Jaccard similarity is at least ``percent``.

        All probes traverse the trie together, so an edge's overlap is computed once for its whole
        subtree. A probe is pruned when the tokens remaining on either side cannot reach the overlap
        required by the subtree's smallest set. A pair of stored probes is reported only once.
        """
        positions = np.full(len(self._sizes), len(self._leaves))
        positions[self._leaves] = np.arange(len(self._leaves))
        root = (0, len(self._leaves), 0, probes, np.zeros(len(probes), np.int64))
        stack = [root] if len(self._leaves) else []
        while stack:
            start, end, parent_depth, active, overlaps = stack.pop()
            leaves = self._leaves[start:end]
            branch_depths = self._forks[start : end - 1]
            depth = branch_depths.min(initial=len(self._paths[start]))
            edge = self._paths[start][parent_depth:depth]
            remaining = self._lengths[leaves].max() - depth
            if len(edge):
                overlaps = overlaps + self._overlaps(leaves[0], edge, active)
                remaining = np.minimum(
                    remaining, self._remaining[active, edge[-1] // 64]
                )

            required = percent * (self._sizes[active] + self._sizes[leaves].min())
            may_match = ((100 + percent) * (overlaps + remaining) >= required) & (
                positions[active] > start
            )
            active, overlaps = active[may_match], overlaps[may_match]
            if len(active) and len(leaves) == 1:
                yield leaves[0], active
            elif len(active):
                bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(branch_depths == depth)),
                    end,
                ]
                stack += [
                    (*child, depth, active, overlaps)
                    for child in zip(bounds, bounds[1:])
                ]

    def _overlaps(
        self, set_id: int, edge: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Count the labels each probe shares with ``edge``, a segment of the path of ``set_id``."""
        low, high = int(edge[0]), int(edge[-1])
        words = slice(low // 64, high // 64 + 1)
        mask = self._bitmaps[set_id, words].copy()
        mask[0] &= np.uint64((1 << 64) - (1 << low % 64))
        mask[-1] &= np.uint64((2 << high % 64) - 1)
        return np.bitwise_count(self._bitmaps[probes, words] & mask).sum(
            axis=1, dtype=np.int64
        )


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(one), len(other))
    return int(np.append(one[:min_length] != other[:min_length], True).argmax())
