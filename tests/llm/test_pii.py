"""Tests for PII pattern matching, semi-CRF inference, and detection of held-out entities.

All personal data and credentials in these tests are synthetic.
"""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import plans, semi_crf
from quotemill.llm.pii import (
    find_personal_data,
    redact_personal_data,
    train_personal_data_model,
)
from quotemill.llm.pii_examples import generate_synthetic_examples
from quotemill.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from quotemill.llm.semi_crf import MAX_TOKENS, viterbi_decode, compute_marginals
from quotemill.llm.tables import read_text_table
from tests.llm.support import make_docs_df, generate_prose
from tests.support import collect_sorted


def find_pii_with_regex(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(digits):
        checksum = sum(
            sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_valid_card(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(start, n_tokens, n_kinds):
    if start == n_tokens:
        yield []
        return
    yield from enumerate_segmentations(start + 1, n_tokens, n_kinds)
    for end in range(start + 1, n_tokens + 1):
        for rest in enumerate_segmentations(end, n_tokens, n_kinds):
            yield from ([(start, end, kind), *rest] for kind in range(n_kinds))


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(
        make_docs_df(spark, [(1, generate_prose(5_000)), (2, None)])
    )


TEXT_FRAGMENTS = [
    *"a_@.+- (é٣0",
    "@b.c",
    "255",
    "256",
    "1.2.",
    "0000",
    "4111 1111 ",
    "+49 30 1234",
]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == find_pii_with_regex(text)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_path_and_marginals_match_brute_force(seed):
    rng, n_tokens = np.random.default_rng(seed), 5
    scores = rng.normal(size=(n_tokens, MAX_TOKENS, 2))
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(range(n_tokens), range(MAX_TOKENS)) >= n_tokens] = -1e4

    def count_features(path):
        span_counts = np.zeros_like(scores)
        transition_counts = np.zeros_like(transitions)
        for (start, end, kind), next_span in zip(path, [*path[1:], (None, None, 0)]):
            span_counts[start, end - start - 1, kind] += 1
            transition_counts[kind, next_span[2]] += next_span[0] == end
        return span_counts, transition_counts

    paths = list(enumerate_segmentations(0, n_tokens, 2))
    span_counts, transition_counts = map(np.array, zip(*map(count_features, paths)))
    path_weights = np.exp(
        np.tensordot(span_counts, scores, 3)
        + np.tensordot(transition_counts, transitions, 2)
    )
    marginals = compute_marginals(scores, transitions, np.zeros(n_tokens, int))
    for actual, path_counts in zip(marginals, (span_counts, transition_counts)):
        np.testing.assert_allclose(
            actual, np.average(path_counts, 0, path_weights), atol=1e-9
        )
    candidates = [
        (s, s + n + 1, k, score) for (s, n, k), score in np.ndenumerate(scores)
    ]
    assert viterbi_decode(candidates, transitions) == paths[path_weights.argmax()]


def test_precision_and_recall_on_held_out_entities(model):
    examples = generate_synthetic_examples(
        [generate_prose(3_000, 5, syllables="pro an is gu".split())], 900, 5
    )
    pattern_results, crf_results = model.find(pa.array(text for text, _ in examples))
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    crf_spans = {(n, *span) for n, spans in enumerate(crf_results) for span in spans}
    all_spans = crf_spans | {
        (n, *span) for n, spans in enumerate(pattern_results) for span in spans
    }
    assert len(expected & all_spans) > 0.95 * len(expected)
    assert len(expected & crf_spans) > 0.95 * len(crf_spans) > 300


@pytest.mark.parametrize("window", [1, 7, 100_000])
def test_spans_are_independent_of_token_window_size(model, monkeypatch, window):
    snippets = [
        text for text, _ in generate_synthetic_examples([generate_prose(500, 6)], 90, 6)
    ]
    texts = pa.array([" ".join(snippets), "", *snippets[:20]])
    expected = model.find(texts)
    monkeypatch.setattr(semi_crf, "_TOKENS_AT_ONCE", window)
    assert model.find(texts) == expected and len(expected[1][0]) > 20


@pytest.mark.parametrize(
    ("phrase", "redacted"),
    [
        ("My Name Is Ravi Kumar", "My Name Is [NAME]"),
        ("DR. Okafor", "DR. [NAME]"),
        ("Dr.\nOkafor", "Dr.\n[NAME]"),
        ("bob [AT] example [DOT] com", "[EMAIL]"),
    ],
)
def test_redacts_entities_without_nearby_digits_or_common_names(
    model, phrase, redacted
):
    # The names and the email address are synthetic.
    template = f"{generate_prose(300, 1)} ba %s ke {generate_prose(300, 2)}"
    assert model.redact(pa.array([template % phrase])).to_pylist() == [
        template % redacted
    ]


def test_no_false_positives_in_plain_prose_or_short_sentences(model):
    texts = [
        generate_prose(300_000, 9, syllables="pro an is gu th er on ly".split()),
        "Eran. " * 40,
    ]
    assert model.find(pa.array(texts)) == ([[], []], [[], []])


def test_score_bound_pruning_preserves_all_spans(model, monkeypatch):
    snippets = [
        text
        for text, _ in generate_synthetic_examples([generate_prose(500, 7)], 600, 7)
    ]
    texts = pa.array([generate_prose(30).join(snippets), *snippets])
    pruned_result = model.find(texts)
    monkeypatch.setattr(model._crf, "_whole_bound", np.inf)
    assert model.find(texts) == pruned_result and any(pruned_result[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aZé1٣²_.\0 \n\x1c\u2003👋") | st.text(), max_size=4),
    st.integers(1, 30),
)
def test_tokenization_matches_regex_for_any_chunk_size(texts, chunk_size):
    classes = {"a": "given"}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(semi_crf, "_CHARS_AT_ONCE", chunk_size)
        rows = np.concatenate(list(semi_crf._token_rows(texts, classes)))
    assert np.delete(rows[rows[:, 0] >= 0], 3, axis=1).tolist() == [
        [text_index, *token.span(), *semi_crf._featurize_token(token[0], classes)]
        for text_index, text in enumerate(texts)
        for token in re.finditer(r"[^\W_]+|\S", text)
    ]


def test_redaction_handles_edge_cases(spark, model):
    long_text = generate_prose(80_000)
    non_pii_text = "Version 2.0 of 2024-03-08 costs $12.50, 999.1.1.1"
    cases = [
        (None, "👋 to jo.1@mail.example.org, 10.0.0.1", "👋 to [EMAIL], [IP]"),
        (1, None, None),
        (2, "", ""),
        (3, non_pii_text, non_pii_text),
        (4, "ask Sarah Kemoli on (212) 555-0187 now", "ask [NAME] on [PHONE] now"),
        (5, f"{long_text} 4111 1111 1111 1111", f"{long_text} [CARD]"),
        (6, f'token = "{"3fa9" * 10}" ba', 'token = "[SECRET]" ba'),
        (7, "7" * 20_000 + " " + "a" * 200_000, "7" * 20_000 + " " + "a" * 200_000),
        *[(8, "ba 1.2.3.4@a.example ke", "ba [EMAIL] ke")] * 2,
        (9, "10.0.0.1 4111111111111111", "[IP] [CARD]"),
    ]
    docs_df = make_docs_df(spark, [case[:2] for case in cases])
    expected_df = make_docs_df(spark, [case[::2] for case in cases])
    assert collect_sorted(redact_personal_data(docs_df, model)) == collect_sorted(
        expected_df
    )
    first, second, *_ = collect_sorted(find_personal_data(docs_df, model))
    assert (first, second) == (
        (None, [("email", 5, 26), ("ip", 28, 36)], []),
        (1, [], []),
    )


def test_handles_empty_input(spark):
    docs_df = make_docs_df(spark, [])
    assert (
        find_personal_data(
            docs_df, train_personal_data_model(docs_df, n_planted=50)
        ).count()
        == 0
    )


def test_job_returns_all_pattern_spans_and_secrets(spark, sample_dir):
    docs_df = read_text_table(spark, sample_dir, "documents")
    for row in (
        plans.personal_data_spans(spark, sample_dir).join(docs_df, "doc_id").collect()
    ):
        base_spans = find_pii_with_regex(row.text)
        secrets = re.finditer(r'(?i)token = "(\w{40})"', row.text)
        formatted_spans = [
            "%s:%d:%d" % span
            for span in base_spans + [("secret", *m.span(1)) for m in secrets]
        ]
        assert row.spans == ",".join(formatted_spans)
        assert (
            row.base_sha256
            == sha256(",".join(formatted_spans[: len(base_spans)]).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in base_spans)
            for kind in PATTERN_KINDS
        )
