"""Tokenize a block of texts and compute 64-bit hashes of its words and word n-grams."""

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Longer words are rare, and cheaper to hash individually than in vectorized 8-byte chunks.
_LONG_WORD_BYTES = 48


def build_fold_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_FOLD_TABLE = build_fold_table(b" \t\n\v\f\r")
PUNCTUATION_FOLD_TABLE = build_fold_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
NON_LETTER_FOLD_TABLE = build_fold_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def folded_bytes(texts: pa.Array, fold_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, translated with ``fold_table``, and the text offsets.

    Each text is padded with a space on both sides. The buffer ends with eight more spaces, so
    any word can be read in full 64-bit chunks.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    _, offsets_buffer, data = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1).astype(np.int64)
    folded = bytes(memoryview(data)[: offsets[-1]]).translate(fold_table) + b" " * 8
    return np.frombuffer(folded, np.uint8), offsets


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a :func:`folded_bytes` buffer."""
    is_space = data == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2] + 1, boundaries[1::2] + 1


def hash_words(texts: pa.Array, fold_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and each text's offsets into that array."""
    data, text_offsets = folded_bytes(texts, fold_table)
    starts, ends = word_spans(data)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        digest = blake2b(data[starts[index] : ends[index]], digest_size=8).digest()
        hashes[index] = int.from_bytes(digest, "little")
    return hashes, np.searchsorted(starts, text_offsets)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every sliding window of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
