"""Word tokenization that is robust to obfuscation by spacing, punctuation or repeated letters."""

import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.blocks import (
    blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    release_memory,
)
from quotemill.llm.words import (
    NON_LETTER_FOLD_TABLE,
    WHITESPACE_FOLD_TABLE,
    folded_bytes,
    word_spans,
)

# Longer words are split into overlapping chunks to bound the cost per word.
MAX_WORD_LENGTH = 64
_OVERLAP = 16

_SPACE = 0x20
# Byte length of a UTF-8 character, indexed by its lead byte.
_UTF8_LENGTH_BY_LEAD_BYTE = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10]).astype(
    np.uint8
)
_REPEATED_LETTER = re.compile(r"([a-z])\1{2,}")
# Equivalent check for Arrow's regex engine, which does not support backreferences.
_TRIPLE_LETTER = "|".join(letter * 3 for letter in string.ascii_lowercase)


class BagOfWords:
    """A sparse bag of words: ``vocabulary[words[i]]`` occurs in the text at index ``texts[i]``.

    Every run of letters, in any script, is a word. Runs not separated by ASCII whitespace are also
    joined into a word, as are consecutive single letters. Words are lowercased and NFKC-normalized,
    and three or more repeats of a letter from a to z are collapsed into one.
    """

    def __init__(self, texts: pa.Array):
        batches, row_offset = [], 0
        for block in blocks([pa.record_batch({"text": texts})]):
            for candidates in _extract_candidate_words(block["text"]):
                words, rows = _split_long_words(*candidates)
                batches.append(
                    (words.dictionary_encode(), (rows + row_offset).astype(np.int32))
                )
            row_offset += block.num_rows
        raw_words = pa.chunked_array(
            [encoded.dictionary for encoded, _ in batches], pa.string()
        )
        self.vocabulary, vocab_ids = _normalize_words(raw_words.combine_chunks())
        release_memory()

        size = 0
        pairs = np.empty((2, sum(len(encoded) for encoded, _ in batches)), np.int32)
        for encoded, rows in batches:
            words = vocab_ids[encoded.indices.to_numpy()]
            vocab_ids = vocab_ids[len(encoded.dictionary) :]
            valid_indices = np.flatnonzero(words >= 0)
            pairs[:, size : size + len(valid_indices)] = (
                words[valid_indices],
                rows[valid_indices],
            )
            size += len(valid_indices)
        self.words, self.texts = pairs[:, :size]


def _extract_candidate_words(texts: pa.Array) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the letter runs, then the words formed by joining runs, each with row indices."""
    data, bounds = folded_bytes(texts, NON_LETTER_FOLD_TABLE)
    data = _replace_non_ascii_separators(data)
    starts, ends = word_spans(data)
    rows = offsets_to_parent_indices(np.searchsorted(starts, bounds))
    offsets = sizes_to_offsets(ends - starts)
    letters = pa.py_buffer(data[data != _SPACE])

    def build_words(word_bounds: np.ndarray) -> pa.Array:
        buffer = pa.py_buffer(offsets[word_bounds].astype(np.int32))
        return pa.Array.from_buffers(
            pa.string(), len(word_bounds) - 1, [None, buffer, letters]
        )

    space_counts = np.cumsum(
        folded_bytes(texts, WHITESPACE_FOLD_TABLE)[0] == _SPACE, dtype=np.int32
    )
    is_single_letter = ends - starts == _UTF8_LENGTH_BY_LEAD_BYTE[data[starts]]
    is_spelt_out = (
        is_single_letter[1:] & is_single_letter[:-1] & (rows[1:] == rows[:-1])
    )
    continues_word = (
        space_counts[starts[1:]] == space_counts[starts[:-1]]
    ) | is_spelt_out
    word_bounds = np.flatnonzero(
        np.concatenate([[True], ~continues_word, [True]])[: len(starts) + 1]
    )
    is_joined = np.diff(word_bounds) > 1
    return [
        (build_words(np.arange(len(offsets))), rows),
        (build_words(word_bounds).filter(is_joined), rows[word_bounds[:-1][is_joined]]),
    ]


def _replace_non_ascii_separators(data: np.ndarray) -> np.ndarray:
    """Replace non-ASCII characters other than letters and combining marks with space bytes."""
    starts = np.flatnonzero(data >= 0xC0)
    sizes = _UTF8_LENGTH_BY_LEAD_BYTE[data[starts]].astype(np.int64)
    codes = (
        np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[starts]
        & (1 << 8 * sizes) - 1
    )
    separator_mask = np.isin(
        codes, [code for code in np.unique(codes).tolist() if _is_separator(code)]
    )
    if separator_mask.any():
        data = data.copy()
        data[concat_ranges(starts[separator_mask], sizes[separator_mask])] = _SPACE
    return data


def _is_separator(code: int) -> bool:
    return unicodedata.category(code.to_bytes(4, "little").decode()[0])[0] not in "LM"


def _split_long_words(words: pa.Array, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each word longer than ``MAX_WORD_LENGTH`` letters into overlapping chunks."""
    may_be_long = pc.binary_length(words).to_numpy() > MAX_WORD_LENGTH
    if not may_be_long.any():
        return words, rows
    chunks = pa.array(
        map(_pieces, words.filter(may_be_long).to_pylist()), pa.list_(pa.string())
    )
    chunk_rows = rows[may_be_long][pc.list_parent_indices(chunks).to_numpy()]
    return (
        pa.concat_arrays([words.filter(~may_be_long), chunks.flatten()]),
        np.concatenate([rows[~may_be_long], chunk_rows]),
    )


def _pieces(word: str) -> list[str]:
    starts = range(0, max(len(word) - _OVERLAP, 1), MAX_WORD_LENGTH - _OVERLAP)
    return [word[start : start + MAX_WORD_LENGTH] for start in starts]


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized vocabulary and each word's index in it (-1 if no letters remain)."""
    raw = words.dictionary_encode()
    release_memory()
    terms = pc.utf8_lower(raw.dictionary)

    # Only the few words with combining marks, ligatures, or full-width or styled letters need NFKC.
    decomposed = pc.utf8_normalize(terms, "NFD")
    needs_nfkc = pc.not_equal(decomposed, pc.utf8_normalize(terms, "NFKD"))
    needs_nfkc = pc.or_(needs_nfkc, pc.invert(pc.utf8_is_alpha(terms)))
    normalized = [
        unicodedata.normalize("NFKC", word)
        for word in terms.filter(needs_nfkc).to_pylist()
    ]
    letters = pc.replace_substring_regex(
        pc.utf8_lower(pa.array(normalized, pa.string())), r"\PL+", ""
    )
    terms = pc.replace_with_mask(terms, needs_nfkc, letters)

    has_repeats = pc.match_substring_regex(terms, _TRIPLE_LETTER)
    collapsed = [
        _REPEATED_LETTER.sub(r"\1", word)
        for word in terms.filter(has_repeats).to_pylist()
    ]
    terms = pc.replace_with_mask(terms, has_repeats, pa.array(collapsed, pa.string()))

    encoded = pc.if_else(pc.equal(terms, ""), None, terms).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.fill_null(-1).take(raw.indices).to_numpy(),
    )
