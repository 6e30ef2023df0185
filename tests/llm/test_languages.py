"""Test language identification on held-out texts, including closely related languages."""

import numpy as np

from quotemill.llm import plans
from quotemill.llm.languages import identify_languages, train_language_model
from quotemill.llm.learning import fit_linear_svm, sample_per_label
from quotemill.llm.tables import read_text_table
from quotemill.session import create_small_dataframe
from tests.llm.support import make_docs_df, generate_prose, make_text_table
from tests.support import collect_sorted

# Synthetic languages: two families whose members differ by one syllable, and one unrelated language.
SYLLABLES = {
    "n1": "ba ke li mo nu sk",
    "n2": "ba ke li mo nu øy",
    "n3": "ba ke li mo nu tt",
    "s1": "za ro vi pe lu ção",
    "s2": "za ro vi pe lu ñe",
    "solo": "ка не ли мо ру",
}
FAMILIES = {"north": ("n1", "n2", "n3"), "south": ("s1", "s2")}


def generate_multilingual_texts(seeds):
    return [
        (generate_prose(40, seed, syllables=syllables.split()), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


def train_model(spark, labeled_texts):
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, (text, lang) in enumerate(labeled_texts)
    ]
    return train_language_model(make_text_table(spark, "documents", rows), FAMILIES)


def test_distinguishes_languages_within_a_family(spark):
    model = train_model(
        spark, [*generate_multilingual_texts(range(40)), ("ba ke", None), (None, "xx")]
    )
    assert [len(classifier.weights) for classifier in model.of_languages] == [3, 1, 0]

    long_text = generate_prose(80_000, syllables=SYLLABLES["s2"].split())
    cases = [*generate_multilingual_texts(range(100, 120)), (long_text.upper(), "s2")]
    cases += [(None, "und"), ("", "und"), ("12 + 3 € 👋", "und")]
    rows = [
        (None, cases[0][0]),
        (0, cases[0][0]),
        *enumerate(text for text, _ in cases),
    ]
    predictions = collect_sorted(identify_languages(make_docs_df(spark, rows), model))
    assert [row[2] for row in predictions] == ["n1", "n1", *(lang for _, lang in cases)]
    assert {row[1] for row in predictions} == {"north", "south", "solo", "und"}
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, _, lang, score in predictions
    )


def test_single_language_and_untrained_models(spark):
    docs = make_docs_df(spark, [(1, "words")])
    monolingual = train_model(spark, [("ba", "n1")])
    untrained = train_model(spark, [])
    assert collect_sorted(identify_languages(docs, monolingual)) == [
        (1, "north", "n1", 1.0)
    ]
    assert collect_sorted(identify_languages(docs, untrained)) == [
        (1, "und", "und", 0.0)
    ]
    assert identify_languages(make_docs_df(spark, []), monolingual).count() == 0


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_text_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        plans.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert np.mean([row.lang == row.lang_pred for row in predictions.collect()]) > 0.98


def test_sampling_respects_limits_and_keeps_rare_labels(spark):
    rows = [(n, "common", f"{n:04d}") for n in range(2_000)] + [(1, "rare", "r")] * 3
    rows += [(n, "long", f"{n:0400d}") for n in range(20)]
    examples = create_small_dataframe(
        spark, rows, "doc_id BIGINT, label STRING, text STRING"
    )
    label_counts = dict(
        collect_sorted(sample_per_label(examples, 50, 1_000).groupBy("label").count())
    )
    assert 30 < label_counts.pop("common") <= 50 and label_counts == {
        "long": 3,
        "rare": 1,
    }


def test_svm_converges_to_minimum_loss():
    features = np.random.default_rng(0).normal(size=(200, 5))
    is_positive = features[:, 0] + features[:, 1] > 0.5
    weights, bias = fit_linear_svm(features, is_positive, np.ones(200))
    signs = np.where(is_positive, 1, -1)
    slack = np.maximum(1 - signs * (features @ weights + bias), 0)
    np.testing.assert_allclose(weights, (slack * signs) @ features, atol=0.2)
