"""A semi-Markov conditional random field over tokens (Sarawagi and Cohen, 2004).

A text is split into segments. Each is either a single non-entity token, or an entity of up to
``MAX_TOKENS`` tokens scored on span-level features: shape, digit count, boundary tokens and
context. Dynamic programming decodes boundaries and entity labels jointly. Non-entity tokens
score 0, and transition scores apply only between adjacent entities.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa

from quotemill.llm.blocks import sizes_to_offsets
from quotemill.llm.pii_patterns import Span
from quotemill.llm.words import GOLDEN_RATIO_64, mix64

MAX_TOKENS = 15
# Number of left-context tokens available to a span's features.
CONTEXT = 3

_TOKEN = re.compile(r"\s*(?:[^\W_]+|\S)")
_MAX_DIGITS = 40
# Weight matrix row ranges for token features and for span shape, outline and size features.
# Disjoint ranges give a tight upper bound on what the last three can add to a score.
_OF_TOKENS = range(4 << 16)
_OF_SHAPES = range(4 << 16, 5 << 16)
_OF_OUTLINES = range(5 << 16, 11 << 15)
_OF_SIZES = range(11 << 15, 6 << 16)
# A feature id is its weight row plus this many extra hash bits. They guard against unseen words
# colliding with known ones, which over millions of words would make some act as honorifics.
_CHECK_BITS = 6
_TOKENS_AT_ONCE, _CHARS_AT_ONCE = 2_048, 1 << 18
_BLANKS = np.array([(-1,) + (0,) * 7] * (MAX_TOKENS + CONTEXT), np.int64)
_EXAMPLES_AT_ONCE = 32
_EPOCHS = 2
_LEARNING_RATE = 0.4
# Base score of every entity, so that spans unseen in training are not tagged as PII.
_PRIOR = -5.0
_NEVER = -1e4
# Margin for rounding error, so that score bounds also hold in floating point.
_ROUNDING = 1e-3


class Tokens:
    """Consecutive rows from :func:`_token_rows`, stored as right-padded columns."""

    def __init__(self, rows: np.ndarray):
        self.size = len(rows)
        table = np.concatenate([rows, _BLANKS]).T.copy()
        self.texts, self.starts, self.ends = table[:3]
        table[3, self.texts < 0] = 1
        self._spacing, self._word, self._shape, self._outline, self._digits = table[
            3:
        ].view("u8")

    def features(self, starts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the features and validity mask of the spans at consecutive ``starts``.

        The four feature groups cover a span's first token, its last token, each token after the
        first, and the span as a whole.
        """
        span_features, valid_mask = self.whole_features(starts)
        return [*self.token_features(starts), span_features], valid_mask

    def token_features(self, starts: np.ndarray) -> list[np.ndarray]:
        """Return the first three groups of :meth:`features`, shared by spans of all lengths."""
        window = np.arange(starts[0], starts[-1] + MAX_TOKENS)
        word = self._word
        shape = self._shape
        gap = np.minimum(self._spacing, 1)
        groups = [
            [
                (shape[starts],),
                (shape[starts - 1], gap[starts]),
                (word[starts - 1],),
                (word[starts - 2], word[starts - 1]),
                (word[starts - 3], word[starts - 2], word[starts - 1]),
            ],
            [
                (shape[window],),
                (gap[window + 1], shape[window + 1]),
                (gap[window + 1], self._outline[window + 1], gap[window + 2]),
            ],
            [(word[window],), (shape[window - 1], gap[window], shape[window])],
        ]
        return [
            np.stack(
                [
                    _hash_features(_OF_TOKENS, 8 * g + f, *parts)
                    for f, parts in enumerate(group)
                ]
            )
            for g, group in enumerate(groups)
        ]

    def whole_features(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the span-level features and validity mask for arbitrary ``starts``."""
        last_idx = starts[:, None] + np.arange(MAX_TOKENS)
        inner_gaps = np.minimum(self._spacing[last_idx], 1) * (
            last_idx > starts[:, None]
        )
        multipliers = mix64(np.arange(1, MAX_TOKENS + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        span_shape = np.cumsum(
            (self._shape[last_idx] * 2 + inner_gaps) * multipliers, axis=1
        )
        span_outline = np.cumsum(
            (self._outline[last_idx] * 2 + inner_gaps) * multipliers, axis=1
        )
        n_digits = np.minimum(np.cumsum(self._digits[last_idx], axis=1), _MAX_DIGITS)
        n_tokens = (last_idx - starts[:, None]).astype(np.uint64)
        hashed = [
            _hash_features(_OF_SHAPES, 0, span_shape),
            _hash_features(_OF_OUTLINES, 0, span_outline),
            _hash_features(_OF_SIZES, 0, n_digits, n_tokens),
        ]
        breaks = (self.texts[last_idx] < 0) | (self._spacing[last_idx] == 2) & (
            last_idx > starts[:, None]
        )
        return np.stack(hashed), np.cumsum(breaks, axis=1) == 0


class SemiCRF:
    """Span tagger for the entity ``kinds`` seen in training; ``word_classes`` override shapes."""

    def __init__(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        word_classes: Mapping[str, str],
    ):
        """Fit the model with AdaGrad, maximising the likelihood of the labelled spans."""
        self.kinds = sorted({label for _, spans in examples for label, _, _ in spans})
        self._word_classes = word_classes
        # The last row stays 0 and is used for features unseen in training.
        self._weights = np.zeros((_OF_SIZES.stop + 1, len(self.kinds)), np.float32)
        self._known = np.zeros(_OF_SIZES.stop, np.int64)
        self._transitions = np.zeros((len(self.kinds), len(self.kinds)), np.float32)

        batch_starts = range(0, len(examples) if self.kinds else 0, _EXAMPLES_AT_ONCE)
        batches = [
            examples[start : start + _EXAMPLES_AT_ONCE] for start in batch_starts
        ]
        rows = (
            list(_token_rows((text for text, _ in batch), word_classes))
            for batch in batches
        )
        tokenized_batches = list(zip(map(Tokens, map(np.concatenate, rows)), batches))
        accumulators = np.full_like(self._weights, 0.01), np.full_like(
            self._transitions, 0.01
        )
        for tokens, batch in tokenized_batches * _EPOCHS:
            if (tokens.texts >= 0).any():
                self._learn(tokens, self._segments(tokens, batch), *accumulators)
        self._whole_bound = self._most_of_whole_features()

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring segmentation, in order."""
        # Prune entities that cannot beat non-entity tokens (0) even with the best transitions.
        min_score = -2 * self._transitions.max(initial=0)
        candidates, char_spans = [], {}
        for offset, tokens in _iter_windows(_token_rows(texts, self._word_classes)):
            starts = np.arange(CONTEXT, min(CONTEXT + _TOKENS_AT_ONCE, tokens.size))
            start_scores, end_scores = self._end_scores(tokens.token_features(starts))
            viable = self._viable_starts(start_scores, end_scores, min_score)
            if not len(starts := starts[viable]):
                continue
            scores = self._scores_from(
                viable, start_scores, end_scores, *tokens.whole_features(starts)
            )
            start, length_idx, label = np.nonzero(scores > min_score)
            first = starts[start]
            last = starts[start] + length_idx
            token_bounds = offset + first, offset + last + 1
            candidates += _iter_rows(
                *token_bounds, label, scores[start, length_idx, label]
            )
            locations = _iter_rows(
                tokens.texts[first], tokens.starts[first], tokens.ends[last]
            )
            char_spans.update(zip(_iter_rows(*token_bounds), locations))

        entities = [[] for _ in texts]
        for start, end, label in viterbi_decode(candidates, self._transitions.tolist()):
            text_idx, *span = char_spans[start, end]
            entities[text_idx].append((self.kinds[label], *span))
        return entities

    def span_scores(
        self, features: list[np.ndarray], valid_mask: np.ndarray
    ) -> np.ndarray:
        """Return the score of every span, indexed by start, length and label."""
        start_scores, end_scores = self._end_scores(features[:3])
        return self._scores_from(
            np.arange(len(start_scores)),
            start_scores,
            end_scores,
            features[3],
            valid_mask,
        )

    def _weight_of(self, features: np.ndarray) -> np.ndarray:
        rows, check_masks = _rows_and_checks(features)
        rows = np.where(self._known.take(rows) & check_masks, rows, _OF_SIZES.stop)
        return self._weights.take(rows, axis=0).sum(axis=0)

    def _end_scores(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Decompose span scores, excluding span-level features, into start and end terms."""
        first, last, inside = map(self._weight_of, features)
        prefix_sums = np.cumsum(inside, axis=0, dtype=np.float64)
        return first - prefix_sums[: len(first)] + _PRIOR, last + prefix_sums

    def _scores_from(
        self,
        starts: np.ndarray,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
        span_features: np.ndarray,
        valid_mask: np.ndarray,
    ) -> np.ndarray:
        scores = (
            start_scores[starts, None]
            + end_scores[starts[:, None] + np.arange(MAX_TOKENS)]
        )
        scores += self._weight_of(span_features)
        scores[~valid_mask] = _NEVER
        return scores

    def _viable_starts(
        self, start_scores: np.ndarray, end_scores: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the start indices whose score upper bound exceeds ``min_score``."""
        rolling_max, width = end_scores, 1
        while step := min(width, MAX_TOKENS - width):
            rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
            width = width + step
        return np.flatnonzero(
            (start_scores + rolling_max + self._whole_bound > min_score).any(axis=1)
        )

    def _most_of_whole_features(self) -> np.ndarray:
        """Return a per-label upper bound on the score from span shape, outline and size."""
        row_ranges = (_OF_SHAPES, _OF_OUTLINES, _OF_SIZES)
        return _ROUNDING + sum(
            self._weights[rows].max(axis=0, initial=0) for rows in row_ranges
        )

    def _segments(
        self, tokens: Tokens, examples: Sequence[tuple]
    ) -> list[tuple[int, int, int]]:
        """Align labelled spans to token boundaries, splitting those longer than ``MAX_TOKENS``."""
        segments = []
        for text_idx, (_, spans) in enumerate(examples):
            for label, start, end in spans:
                in_span = (
                    (tokens.texts == text_idx)
                    & (tokens.ends > start)
                    & (tokens.starts < end)
                )
                token_indices = np.flatnonzero(in_span)
                for first in token_indices[::MAX_TOKENS]:
                    end = min(first + MAX_TOKENS, token_indices[-1] + 1)
                    segments.append((first, end, self.kinds.index(label)))
        return sorted(segments)

    def _learn(
        self,
        tokens: Tokens,
        gold: list[tuple],
        grad_sq_sum: np.ndarray,
        trans_sq_sum: np.ndarray,
    ) -> None:
        features, valid_mask = tokens.features(np.arange(CONTEXT, tokens.size))
        scores = self.span_scores(features, valid_mask)
        span_grad, trans_grad = compute_marginals(
            scores, self._transitions, tokens.texts[CONTEXT:]
        )
        for start, end, label in gold:
            span_grad[start - CONTEXT, end - start - 1, label] -= 1
        for (_, end, label), (start, _, next_label) in zip(gold, gold[1:]):
            trans_grad[label, next_label] -= end == start

        first_grad = span_grad.sum(axis=1)
        last_grad = np.zeros((len(span_grad) + MAX_TOKENS - 1, len(self.kinds)))
        for length_idx in range(MAX_TOKENS):
            last_grad[length_idx : length_idx + len(span_grad)] += span_grad[
                :, length_idx
            ]
        deltas = np.pad(first_grad, ((0, MAX_TOKENS - 1), (0, 0))) - last_grad
        inside_grad = np.cumsum(deltas, axis=0) - deltas

        # Nearly all spans have negligible probability, so skip their updates.
        rows, row_grads = [], []
        for group, group_grad in zip(
            features, (first_grad, last_grad, inside_grad, span_grad)
        ):
            needs_update = np.abs(group_grad).max(axis=-1) > 1e-3
            rows += list(group[:, needs_update])
            row_grads += [group_grad[needs_update]] * len(group)
        rows, check_masks = _rows_and_checks(np.concatenate(rows))
        np.bitwise_or.at(self._known, rows, check_masks)
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        gradient = np.zeros((len(unique_rows), len(self.kinds)))
        np.add.at(gradient, inverse, np.concatenate(row_grads))
        grad_sq_sum[unique_rows] += gradient**2
        self._weights[unique_rows] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[unique_rows])
        )
        trans_sq_sum += trans_grad**2
        self._transitions -= _LEARNING_RATE * trans_grad / np.sqrt(trans_sq_sum)


def viterbi_decode(
    candidates: Sequence[tuple[int, int, int, float]],
    transitions: Sequence[Sequence[float]],
) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through (start, end, label, score) candidates sorted by start."""
    # A path is a (score, last segment, backpointer) tuple.
    best, paths_by_end = (0.0, None, None), {}
    for start, end, label, score in [*candidates, (np.inf, np.inf, None, 0.0)]:
        for position in [position for position in paths_by_end if position < start]:
            best = max(
                [best, *paths_by_end.pop(position).values()], key=lambda path: path[0]
            )
        backpointer, total = best, best[0] + score
        for prev_label, path in paths_by_end.get(start, {}).items():
            if (
                extended_score := path[0] + transitions[prev_label][label] + score
            ) > total:
                backpointer, total = path, extended_score
        best_by_label = paths_by_end.setdefault(end, {})
        if label not in best_by_label or total > best_by_label[label][0]:
            best_by_label[label] = (total, (start, end, label), backpointer)

    segments = []
    while best[1]:
        _, segment, best = best
        segments.append(segment)
    return segments[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's marginal probability and each transition's expected count.

    ``text_ids`` holds the text index of each start, or -1 for padding. The forward-backward
    algorithm is vectorised across texts.
    """
    valid = np.flatnonzero(text_ids >= 0)
    positions = valid - valid[np.searchsorted(text_ids[valid], text_ids[valid])]
    columns = text_ids[valid]
    max_len = positions.max() + 1
    n_texts = columns.max() + 1
    n_labels = len(transitions)
    spans = np.full((max_len, MAX_TOKENS, n_texts, n_labels), _NEVER)
    spans[positions, :, columns] = scores[valid]
    factors = np.exp(transitions.astype(np.float64))

    # Forward pass: sum the paths before each token that end outside, end an entity or enter one.
    outside = np.zeros(n_texts)
    alpha_end = np.full((max_len + 1, n_texts, n_labels), _NEVER)
    alpha_start = np.zeros((max_len, n_texts, n_labels))
    for t in range(max_len):
        shift = np.maximum(outside, alpha_end[t].max(axis=1))[:, None]
        exp_outside = np.exp(outside[:, None] - shift)
        exp_end = np.exp(alpha_end[t] - shift)
        alpha_start[t] = shift + np.log(exp_outside + exp_end @ factors)
        outside = (shift + np.log(exp_outside + exp_end.sum(axis=1, keepdims=True)))[
            :, 0
        ]
        starts = np.arange(max(t + 1 - MAX_TOKENS, 0), t + 1)
        alpha_end[t + 1] = _logsumexp(alpha_start[starts] + spans[starts, t - starts])
    log_z = np.logaddexp(outside, _logsumexp(alpha_end[max_len].T))[:, None]

    # Backward pass: sum the paths from each token that follow a non-entity token or an entity.
    outside = np.zeros(n_texts)
    beta_end = np.zeros((max_len + MAX_TOKENS, n_texts, n_labels))
    transition_counts = np.zeros_like(factors)
    for t in reversed(range(max_len)):
        suffix_scores = spans[t] + beta_end[t + 1 : t + 1 + MAX_TOKENS]
        beta_start = _logsumexp(suffix_scores)
        spans[t] = np.exp(np.maximum(alpha_start[t] + suffix_scores - log_z, -50))
        shift = np.maximum(outside, beta_start.max(axis=1))[:, None]
        exp_outside = np.exp(outside[:, None] - shift)
        exp_start = np.exp(beta_start - shift)
        transition_counts += (
            np.exp(alpha_end[t] + shift - log_z).T @ exp_start * factors
        )
        beta_end[t] = shift + np.log(exp_outside + exp_start @ factors.T)
        outside = (shift + np.log(exp_outside + exp_start.sum(axis=1, keepdims=True)))[
            :, 0
        ]

    probabilities = np.zeros_like(scores)
    probabilities[valid] = spans[positions, :, columns]
    return probabilities, transition_counts


def _token_rows(
    texts: Iterable[str], word_classes: Mapping[str, str]
) -> Iterator[np.ndarray]:
    """Yield chunks of (text index, start, end, spacing, *features) rows, left-padding each text."""
    texts = list(texts)
    joined = " ".join(["", *texts]).rstrip()
    text_offsets = sizes_to_offsets([len(t) + 1 for t in texts]) + 1
    yield _BLANKS[:CONTEXT]
    offset = prev_text_id = 0
    while offset < len(joined):
        last_token = _TOKEN.match(joined, min(offset + _CHARS_AT_ONCE, len(joined) - 1))
        starts, ends, *columns = _token_columns(
            joined[offset : last_token.end()], word_classes
        )
        text_ids = np.searchsorted(text_offsets, offset + starts, "right") - 1
        row_indices = np.arange(len(starts)) + CONTEXT * (text_ids - prev_text_id)
        shift = offset - text_offsets[text_ids]
        table = np.repeat(_BLANKS[:1], row_indices[-1] + 1, axis=0)
        table[row_indices] = np.column_stack(
            [text_ids, starts + shift, ends + shift, *columns]
        )
        yield table
        offset = last_token.end()
        prev_text_id = text_ids[-1]


def _token_columns(
    text: str, word_classes: Mapping[str, str]
) -> tuple[np.ndarray, ...]:
    """Return token starts, ends, spacing and features. ``text`` must end with a token."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_nonspace, is_alnum = (table.take(codes) for table in _character_classes())
    is_continuation = np.pad(is_alnum[1:] & is_alnum[:-1], 1)
    starts = np.flatnonzero(is_nonspace & ~is_continuation[:-1])
    ends = np.flatnonzero(is_nonspace & ~is_continuation[1:]) + 1
    spacing = np.minimum(starts - np.append(0, ends[:-1]), 1)
    spacing[np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))] = 2

    buffers = map(
        pa.py_buffer,
        (sizes_to_offsets(ends - starts) * codes.itemsize, codes[is_nonspace]),
    )
    encoded = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, *buffers])
    token_ids = encoded.dictionary_encode().indices.to_numpy()
    sample_idx = np.zeros(token_ids.max() + 1, np.int64)
    sample_idx[token_ids] = np.arange(len(token_ids))
    vocab = [
        text[start:end]
        for start, end in _iter_rows(starts[sample_idx], ends[sample_idx])
    ]
    return (
        starts,
        ends,
        spacing,
        _featurize_tokens(vocab, word_classes).take(token_ids, axis=0),
    )


@cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return non-whitespace and alphanumeric lookup tables, indexed by code point."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return ~np.strings.isspace(characters), np.strings.isalnum(characters)


def _iter_windows(tables: Iterable[np.ndarray]) -> Iterator[tuple[int, Tokens]]:
    """Yield (row offset, window) pairs that overlap by the longest span plus its context."""
    rows = _BLANKS[:0]
    offset = 0
    window_size = _TOKENS_AT_ONCE + MAX_TOKENS + 2 * CONTEXT
    for table in tables:
        rows = np.concatenate([rows, table])
        while len(rows) >= window_size:
            yield offset, Tokens(rows[:window_size])
            rows = rows[_TOKENS_AT_ONCE:]
            offset = offset + _TOKENS_AT_ONCE
    for start in range(0, len(rows) - CONTEXT, _TOKENS_AT_ONCE):
        yield offset + start, Tokens(rows[start:])


def _iter_rows(*columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(column.tolist() for column in columns))


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    shift = log_values.max(axis=0)
    return shift + np.log(np.exp(np.maximum(log_values - shift, -50)).sum(axis=0))


def _rows_and_checks(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features >> _CHECK_BITS, 1 << (features & (1 << _CHECK_BITS) - 1)


def _hash_features(rows: range, template_id: int, *parts: np.ndarray) -> np.ndarray:
    hashed = np.full(parts[0].shape, template_id + 1, np.uint64)
    for part in parts:
        hashed = hashed * GOLDEN_RATIO_64 + part
    n_bits = (len(rows) - 1).bit_length() + _CHECK_BITS
    return (mix64(hashed) >> np.uint64(64 - n_bits)).view(np.int64) + (
        rows.start << _CHECK_BITS
    )


def _featurize_tokens(
    tokens: Sequence[str], word_classes: Mapping[str, str]
) -> np.ndarray:
    """Batch :func:`_featurize_token`. Plain lowercase words differ only in the word hash."""
    rows = np.tile(np.array(_featurize_token("a", {}), np.int64), (len(tokens), 1))
    rows[:, 0] = np.fromiter(map(crc32, map(str.encode, tokens)), np.int64, len(tokens))
    special_indices = [
        i
        for i, token in enumerate(tokens)
        if not (token.islower() and token.isalpha()) or token in word_classes
    ]
    if special_indices:
        rows[special_indices] = [
            _featurize_token(tokens[i], word_classes) for i in special_indices
        ]
    return rows


def _featurize_token(
    token: str, word_classes: Mapping[str, str]
) -> tuple[int, int, int, int]:
    """Return a token's word, shape and outline (coarse shape) hashes, and its digit count."""
    n_digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    if not token.isalnum():
        shape = outline = token
    elif n_digits == len(token):
        shape = f"digits {min(len(token), 20)}"
        outline = "digits"
    elif n_digits:
        shape = f"mixed {min(len(token).bit_length(), 6)}"
        if token[:2].isalpha() and token.isupper():
            shape += " prefixed number" if n_digits > 0.8 * len(token) else " code"
        outline = "long mix" if len(token) >= 16 else "short mix"
    else:
        case = "lower" if token.islower() else "title" if token.istitle() else "upper"
        shape = outline = word_classes.get(token, case)
    return (
        crc32(token.lower().encode()),
        crc32(shape.encode()),
        crc32(outline.encode()),
        n_digits,
    )
