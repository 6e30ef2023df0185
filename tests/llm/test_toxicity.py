"""Tests for the subsequence kernel and SVM detection of obfuscated insults.

The insulting and misspelt sentences in these tests are synthetic.
"""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import plans
from quotemill.llm.subsequence_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    NystroemEmbedding,
    WordSubsequences,
)
from quotemill.llm.tables import read_text_table
from quotemill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    make_docs_df,
    generate_prose,
    generate_words,
    make_text_table,
)
from tests.support import collect_sorted

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
WORDS = ["a", "banana", "bandana", "idiot", "idxiot", "aaaaaaa", "größe"]


def compute_reference_kernel(word_a, word_b):
    def featurize(word):
        padded, weights = f"^{word}$", Counter()
        for length in SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), length):
                if all(b - a <= 2 for a, b in pairwise(indices)):
                    gaps = indices[-1] - indices[0] + 1 - length
                    weights["".join(padded[i] for i in indices)] += DECAY**gaps
        norm = np.linalg.norm(list(weights.values()))
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    return sum(
        weight * featurize(word_b).get(key, 0)
        for key, weight in featurize(word_a).items()
    )


def train_model(spark, examples):
    docs_df = make_docs_df(spark, enumerate(text for text, _ in examples))
    labels = [(doc_id, None, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    return train_toxicity_model(
        docs_df, make_text_table(spark, "labels", [*labels, (None, 0, 1)] * 2)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [(None, 1), ("idiot", None), ("", 0)]
    for i in range(500):
        words = generate_words(9, i)
        toxic = int(i % 4 == 0)
        words.insert(rng.randrange(9), rng.choice(INSULTS) if toxic else "student")
        prefix = generate_prose(30, i) if i % 3 == 0 else ""
        examples.append((f"{prefix} {' '.join(words)}.", toxic))
    return train_model(spark, examples)


def test_kernel_and_nystroem_embedding_match_reference():
    embedding = NystroemEmbedding(pa.array(WORDS))
    expected = [
        [compute_reference_kernel(word_a, word_b) for word_b in WORDS]
        for word_a in WORDS
    ]
    np.testing.assert_allclose(embedding.kernel(pa.array(WORDS)), expected, atol=1e-5)
    vectors = embedding.embed(pa.array(WORDS))
    np.testing.assert_allclose(vectors @ vectors.T, expected, atol=1e-4)

    unseen_words = pa.array(["bananas", "idiots", "zzz"])
    weights = np.arange(vectors.shape[1])
    scores = WordSubsequences(unseen_words).dot(*embedding.unfold(weights))
    np.testing.assert_allclose(
        scores, embedding.embed(unseen_words) @ weights, atol=1e-4
    )


def test_detects_insults_with_gaps_and_inserted_characters(model):
    obfuscated = [
        "IDIOT!!",
        "i.d.i.o.t",
        "s t u p i d",
        "idxiot",
        "stuupid",
        "wor7thless",
    ]
    obfuscated += ["patqhetic", "“pa​thetic”", "ba,idiot", "worthlessly"]
    assert (
        min(
            model.scores(
                pa.array(f"Ke mo {word} ra" for word in obfuscated)
            ).to_pylist()
        )
        > 0.5
    )
    assert (
        max(model.scores(pa.array(["student", "path", "less", "radio"])).to_pylist())
        < 0.5
    )


@pytest.mark.parametrize(
    "text",
    [
        "ke—idiot—mo",
        "ke\xa0idiot\xa0mo",
        "ke，stupid。mo",
        "ke😀idiot😀mo",
        "ｉｄｉｏｔ",
        "stuuuuupiiid",
    ],
)
def test_detects_insults_with_typographic_variations(model, text):
    assert model.scores(pa.array([text]))[0].as_py() > 0.9


def test_training_handles_very_long_words(spark):
    examples = [
        (f"{generate_prose(8, n)[:-1]} {'idiot' * (n % 2)}", n % 2) for n in range(40)
    ]
    model = train_model(spark, [*examples, ("ab" * 100_000, 0), ("cd" * 100_000, 1)])
    clean_score, toxic_score = model.scores(
        pa.array(["ab" * 100_000, "idiot"])
    ).to_pylist()
    assert clean_score < 0.5 < toxic_score


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    long_text = generate_prose(100_000, seed=999)
    clean_rows = [
        (None, "ba ke"),
        (1, None),
        (2, ""),
        (3, "123 !"),
        (4, long_text),
        (5, "b" * 50_000),
    ]
    docs_df = make_docs_df(
        spark, [*clean_rows, (6, f"{long_text} idiot"), (7, "stupid"), (7, "stupid")]
    )
    scores = [score for _, score in collect_sorted(score_toxicity(docs_df, model))]
    assert scores[1:4] == [0, 0, 0] and max(scores[:6]) < 0.5 < min(scores[6:]) <= 1
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        make_docs_df(spark, clean_rows)
    )
    assert score_toxicity(make_docs_df(spark, []), model).count() == 0


@pytest.mark.parametrize("examples", [[], [("idiot", 1)], [("ba ke", 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, examples):
    assert (
        max(train_model(spark, examples).scores(pa.array(["idiot", ""])).to_pylist())
        < 0.5
    )


def test_job_predicts_held_out_labels(spark, sample_dir):
    labels_df = read_text_table(spark, sample_dir, "labels")
    held_out_df = (
        plans.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, predicted = np.array(collect_sorted(held_out_df, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.05
