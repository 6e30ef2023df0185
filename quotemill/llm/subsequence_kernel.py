"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002), with Nystroem approximation.

Similarity is based on shared character subsequences, contiguous or not. Each skipped character
scales the weight by ``DECAY``, so an insertion weakens a match without eliminating it. Word
boundary markers count as characters, and the kernel is normalised so that self-similarity is 1.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.blocks import concat_ranges, is_run_start

SUBSEQUENCE_LENGTHS = (3, 4)
DECAY = 0.7
# A subsequence is identified by its length and a hash of this many bits.
_HASH_BITS = 22

# Each pattern lists the steps between selected characters; a step skips at most one character.
_PATTERNS = [
    steps
    for length in SUBSEQUENCE_LENGTHS
    for steps in product((1, 2), repeat=length - 1)
]
_GAP_BITS = max(SUBSEQUENCE_LENGTHS).bit_length()
_GAP_WEIGHTS = (DECAY ** np.arange(1 << _GAP_BITS)).astype(np.float32)
_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_PER_BATCH = 1 << 14


class WordSubsequences:
    """Subsequence features of non-empty words, recomputed in batches on demand."""

    def __init__(self, words: pa.Array):
        self.words = words
        delimited = pc.binary_join_element_wise(
            "\x02", words.cast(pa.string()), "\x03", ""
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(delimited)], delimited), ""
        )[0].as_py()
        self._letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._lengths = pc.utf8_length(delimited).to_numpy().astype(np.int64)
        self._norms = np.ones(len(words), np.float32)
        for rows, features, gaps in self._subsequences():
            self._norms[rows] = _norms(features, gaps)

    def __len__(self) -> int:
        return len(self.words)

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (word indices, feature hashes, weights), with one column per word."""
        for rows, features, gaps in self._subsequences():
            yield rows, features, _GAP_WEIGHTS[gaps][:, None] / self._norms[rows]

    def dot(self, hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each word's dot product with the sparse vector of ``values`` at ``hashes``."""
        dense_vector = np.zeros(len(SUBSEQUENCE_LENGTHS) << _HASH_BITS, np.float32)
        dense_vector[hashes] = values
        products = np.zeros(len(self), np.float32)
        for rows, features, gaps in self._subsequences():
            products[rows] = _GAP_WEIGHTS[gaps] @ dense_vector.take(features)
        return products / self._norms

    def _subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        starts = np.cumsum(self._lengths) - self._lengths
        for length in np.unique(self._lengths).tolist():
            word_indices = np.flatnonzero(self._lengths == length)
            batch_size = max(_LETTERS_PER_BATCH // length, 1)
            for rows in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                code_points = self._letters[np.arange(length)[:, None] + starts[rows]]
                yield rows, *_hash_patterns(code_points)


class NystroemEmbedding:
    """Maps words to low-dimensional vectors whose inner products approximate the kernel."""

    def __init__(self, landmarks: pa.Array):
        coo_batches = [
            (
                np.broadcast_to(rows, features.shape).ravel(),
                features.ravel(),
                weights.ravel(),
            )
            for rows, features, weights in WordSubsequences(landmarks).entries()
        ]
        landmark_ids, features, weights = map(np.concatenate, zip(*coo_batches))
        sort_order = np.argsort(features, kind="stable")
        self._owners = landmark_ids[sort_order]
        self._features = features[sort_order]
        self._weights = weights[sort_order]
        self._count = len(landmarks)

        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(np.float64))
        above_tol = eigvals > 1e-4
        self._whitening = (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])).astype(
            np.float32
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        result = np.zeros((len(words), self._count), np.float32)
        for rows, features, weights in WordSubsequences(words).entries():
            starts = np.searchsorted(self._features, features.ravel())
            counts = np.searchsorted(self._features, features.ravel(), "right") - starts
            match_indices = concat_ranges(starts, counts)
            word_indices = np.repeat(np.arange(features.size) % len(rows), counts)
            products = np.repeat(weights.ravel(), counts) * self._weights[match_indices]
            flat_indices = word_indices * self._count + self._owners[match_indices]
            sums = np.bincount(flat_indices, products, len(rows) * self._count)
            result[rows] = sums.reshape(len(rows), -1)
        return result

    def embed(self, words: pa.Array) -> np.ndarray:
        """Return the Nystroem embedding of each word."""
        return self.kernel(words) @ self._whitening

    def unfold(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert linear weights over embeddings to arguments for :meth:`WordSubsequences.dot`.

        Scores are unchanged, but their cost no longer depends on the number of landmarks.
        """
        contributions = (self._whitening @ weights)[self._owners] * self._weights
        run_starts = np.flatnonzero(is_run_start(self._features))
        sums = np.add.reduceat(contributions, run_starts).astype(np.float32)
        return self._features[run_starts].astype(np.int64), sums


def _hash_patterns(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return subsequence hashes and gap counts for equal-length words, one word per column."""
    hashes = {(): code_points * _MULTIPLIER}
    for steps in sorted(
        {
            pattern[:n]
            for pattern in _PATTERNS
            for n in range(1, max(SUBSEQUENCE_LENGTHS))
        }
    ):
        last_chars = code_points[sum(steps) :]
        prefix_hash = hashes[steps[:-1]][: len(last_chars)]
        hashes[steps] = (
            (prefix_hash ^ prefix_hash >> np.uint32(15)) + last_chars
        ) * _MULTIPLIER
    features = np.vstack([hashes[steps] for steps in _PATTERNS])
    sizes = [len(hashes[steps]) for steps in _PATTERNS]
    length_tags = [
        SUBSEQUENCE_LENGTHS.index(len(steps) + 1) << _HASH_BITS for steps in _PATTERNS
    ]
    features >>= np.uint32(32 - _HASH_BITS)
    features |= np.repeat(length_tags, sizes).astype(np.uint32)[:, None]
    return features, np.repeat([sum(steps) - len(steps) for steps in _PATTERNS], sizes)


def _norms(features: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's vector, summing the weights of repeated subsequences."""
    keys = (features << np.uint32(_GAP_BITS) | gaps.astype(np.uint32)[:, None]).T.copy()
    keys.sort()
    is_first = is_run_start(keys.ravel() >> np.uint32(_GAP_BITS))
    is_first[:: len(gaps)] = True
    duplicate_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))

    weights = _GAP_WEIGHTS[
        keys.ravel()[duplicate_indices] & np.uint32((1 << _GAP_BITS) - 1)
    ]
    run_ids = np.cumsum(is_first[duplicate_indices]) - 1
    pair_products = weights * (np.bincount(run_ids, weights)[run_ids] - weights)
    cross_terms = np.bincount(duplicate_indices // len(gaps), pair_products, len(keys))
    return np.sqrt(np.square(_GAP_WEIGHTS[gaps]).sum() + cross_terms)
