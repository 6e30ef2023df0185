"""Test the BPE automaton against sequential merging and the tokenizers library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotemill.llm import bpe, plans
from quotemill.llm.bpe_automaton import TokenAutomaton
from quotemill.llm.tables import read_text_table
from quotemill.session import create_small_dataframe
from tests.llm.support import make_docs_df, generate_prose
from tests.support import collect_tuples, collect_sorted

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's we'LL 'tis ''s 12,5%",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|>",
    "ΟΔΟΣ İstanbul STRAẞE é ́ Å 한글 하",
    "a\xa0b\x85c\x1cd​e f\x00g\xadh",
    "👩‍👩‍👧 日本語のテキスト ½ ² </w> x</w>",
    "a" * 5_001,
    "ha" * 3_000 + "!" * 777,
    generate_prose(30_000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.WordTokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    )


def tokenize_with_reference(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        reference.decode(ids, skip_special_tokens=False),
    )


def apply_merges_sequentially(word, merges):
    tokens = [*word[:-1], f"{word[-1]}$"]
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


def test_automaton_matches_sequential_merging_for_random_merges():
    rng = random.Random(0)
    for _ in range(150):
        tokens, merges = ["a", "b", "a$", "b$"], []
        for _ in range(40):
            left, right = (min(rng.sample(tokens, 3), key=len) for _ in range(2))
            if "$" not in left and left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        automaton = TokenAutomaton(
            {token: n for n, token in enumerate(tokens)}, merges, "$"
        )
        for _ in range(40):
            word = "".join(rng.choices("aab", k=rng.randint(1, 16)))
            assert [
                tokens[n] for n in automaton.encode(word)
            ] == apply_merges_sequentially(word, merges)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="exist by then"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")], "$")


def test_unicode_characters_match_reference(tokenizer, library):
    rng = random.Random(0)
    code_points = [
        *range(0x400),
        *rng.sample(range(0xD800), 2_000),
        *range(0x1F600, 0x1F610),
    ]
    text = " ".join(f"{char} A{char}s '{char}{char}1" for char in map(chr, code_points))
    assert (
        tokenizer.encoder()(text.encode()) == tokenize_with_reference(library, text)[1]
    )


def test_edge_case_rows_match_reference(spark, tokenizer, library):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    encoded = bpe.encode(make_docs_df(spark, rows), tokenizer, with_decoded=True)
    expected = [
        (doc_id, *tokenize_with_reference(library, text)) for doc_id, text in rows
    ]
    assert collect_sorted(encoded) == expected
    assert collect_sorted(bpe.decode(encoded, tokenizer)) == [
        (row[0], row[3]) for row in expected
    ]


def test_decode_skips_unknown_and_null_ids(spark, tokenizer):
    rows = [(1, np.array([0, 4_000_000_000, 1], "<u4").tobytes()), (2, None)]
    decoded = bpe.decode(
        create_small_dataframe(spark, rows, "doc_id BIGINT, ids BINARY"), tokenizer
    )
    assert collect_sorted(decoded) == [(1, '! "'), (2, "")]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode(make_docs_df(spark, []), tokenizer).count() == 0


def test_token_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_tuples(
        read_text_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        n_tokens, ids, decoded = tokenize_with_reference(library, text)
        expected.append(
            (
                doc_id,
                n_tokens,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert collect_sorted(plans.token_digests(spark, sample_dir)) == sorted(expected)
