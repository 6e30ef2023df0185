"""Tests for word extraction against a brute-force reference. All text is synthetic."""

import random
import re
import unicodedata
from itertools import groupby

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.readings import MAX_WORD_LENGTH, BagOfWords


def extract_words(texts):
    bags = BagOfWords(pa.array(texts, pa.string()))
    word_sets = [set() for _ in texts]
    for word, text_index in zip(
        bags.vocabulary.take(bags.words).to_pylist(), bags.texts
    ):
        word_sets[text_index].add(word)
    return word_sets


def by_brute_force(text):
    runs = list(regex.finditer(r"[\p{L}\p{M}]+", text))
    group_id = 0
    grouped_runs = []
    for prev_run, run in zip([None, *runs], runs):
        if prev_run and re.search(r"[ \t-\r]", text[prev_run.end() : run.start()]):
            group_id += len(prev_run[0]) > 1 or len(run[0]) > 1
        grouped_runs.append((group_id, run[0]))
    joined_words = [
        "".join(run for _, run in group)
        for _, group in groupby(grouped_runs, lambda pair: pair[0])
    ]
    normalized_words = (
        unicodedata.normalize("NFKC", word)
        for word in joined_words + [run[0] for run in runs]
    )
    alphabetic_words = (
        regex.sub(r"\PL", "", word.lower()) for word in normalized_words
    )
    return {re.sub(r"([a-z])\1\1+", r"\1", word) for word in alphabetic_words} - {""}


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aaAbé́ßя漢ｂﬁ𝐚  \n.7—\xa0​😀", max_size=20), min_size=1, max_size=4
    )
)
def test_word_extraction_matches_brute_force(texts):
    assert extract_words(texts) == list(map(by_brute_force, texts))


def test_long_word_is_split_into_overlapping_chunks():
    word = "".join(random.Random(0).choices("äöüéèêñç漢字", k=3_001))
    _, chunks = extract_words(["short", word])
    assert max(map(len, chunks)) == MAX_WORD_LENGTH
    assert all(
        word[start : start + 16] in " ".join(chunks) for start in range(len(word) - 15)
    )
