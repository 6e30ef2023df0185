"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state with a self-loop for every base symbol, then applies each
merge of ``left`` and ``right`` in order:

- an arc for the merged token is added parallel to every path ``left``, ``right``;
- ``left`` is redirected to a new copy of its target state without the arc for ``right``.

All arcs for a token lead to the same state, so a state only stores which arcs are missing. Columns
of the transition table are ordered so that ``right`` and all tokens that later merges form by
appending to it occupy a contiguous range. Each state's row is a sorted array of the bounds of its
missing ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence


class TokenAutomaton:
    """DFA compiled from ``merges`` and a ``vocabulary`` with end-of-word marker ``suffix``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        columns, targets = _compile(vocabulary, merges)
        # Token text -> (id, column, target state), for word-internal and word-final tokens.
        self._inner, self._final = {}, {}
        for token, target in targets.items():
            arcs = self._final if token.endswith(suffix) else self._inner
            arcs[token.removesuffix(suffix)] = vocabulary[token], columns[token], target
        self._longest_final = max(map(len, self._final), default=0)
        self._longest_inner = {
            token[:2]: len(token) for token in sorted(self._inner, key=len)
        }

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique accepting path for ``word``.

        Tries the longest match first and backtracks on failure. Only one path leads to each
        position, so none is visited twice and the running time is linear in the word length.
        """
        inner_arcs = self._inner
        final_arcs = self._final
        max_len_by_prefix = self._longest_inner
        ids, stack = [], []
        size, start, end, state = len(word), 0, None, ()
        while True:
            if end is None:
                arc = (
                    final_arcs.get(word[start:])
                    if size - start <= self._longest_final
                    else None
                )
                if arc and not bisect_right(state, arc[1]) & 1:
                    return [*ids, arc[0]]
                end = min(
                    size - 1, start + max_len_by_prefix.get(word[start : start + 2], 1)
                )
            while end > start:
                arc = inner_arcs.get(word[start:end])
                if arc and not bisect_right(state, arc[1]) & 1:
                    ids.append(arc[0])
                    stack.append((start, end - 1, state))
                    start, end, state = end, None, arc[2]
                    break
                end -= 1
            else:
                if not stack:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                ids.pop()
                start, end, state = stack.pop()


def _compile(
    vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
) -> tuple[dict[str, int], dict[str, array]]:
    """Return each token's transition table column and, for tokens with arcs, its target state."""
    # Count the tokens derived from each token by merges that append to it.
    descendant_counts = Counter()
    for left, right in reversed(merges):
        descendant_counts[left] += 1 + descendant_counts[left + right]

    # The range [column, limit) covers a token and its descendants from merges not yet applied.
    columns, limits, targets = {}, {}, {}
    merged_tokens = {left + right for left, right in merges}
    offset = 0
    start_state = array("I")
    for symbol in (token for token in vocabulary if token not in merged_tokens):
        columns[symbol], targets[symbol] = offset, start_state
        limits[symbol] = offset = offset + 1 + descendant_counts[symbol]

    for left, right in merges:
        merged = left + right
        if left not in columns or right not in columns or merged in columns:
            raise ValueError(
                f"{merged!r} must be merged once, from tokens that exist by then"
            )
        excluded = columns[right], limits[right]
        limits[merged] = limits[left]
        columns[merged] = limits[left] = limits[left] - 1 - descendant_counts[merged]
        if (
            left in targets
            and right in targets
            and not bisect_right(targets[left], excluded[0]) & 1
        ):
            targets[merged] = targets[right]
            targets[left] = _remove_arcs(targets[left], *excluded)
    return columns, targets


def _remove_arcs(state: array, low: int, high: int) -> array:
    """Return a copy of ``state`` with the arcs in columns ``[low, high)`` removed."""
    low_idx = bisect_left(state, low)
    high_idx = bisect_right(state, high)
    bounds = [low] * (low_idx % 2 == 0) + [high] * (high_idx % 2 == 0)
    return state[:low_idx] + array("I", bounds) + state[high_idx:]
