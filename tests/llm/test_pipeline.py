"""Tests that the corpus pipeline removes injected bad data and preserves clean documents.

All text in these tests, including the insults and the email address, is synthetic.
"""

import pytest

import corpus_pipeline
from quotemill.llm.bpe import WordTokenizer
from quotemill.llm.tables import TEXT_TABLES
from quotemill.session import create_small_dataframe
from quotemill.sources.scratch import checkpoint_to_parquet
from tests.llm.support import generate_prose, make_text_table
from tests.support import collect_sorted

BENCHMARK_ITEM = "what is the airspeed of a small bird that carries no load at all"
CLEAN_DOCS = {doc_id: generate_prose(120, doc_id) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"{generate_prose(60, doc_id)} You idiot." for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: f"{CLEAN_DOCS[1]} And more."}
CONTAMINATED_DOCS = {400: f"{generate_prose(50, 400)} {BENCHMARK_ITEM.upper()}?"}
PII_DOCS = {500: "Ba ke jo@mail.example.org mo nu."}
BLANK_DOCS = {600: None, 601: ""}


def documents(texts):
    return [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | PII_DOCS
            | BLANK_DOCS
        ),
        "labels": [
            (doc_id, None, int(doc_id in TOXIC_DOCS))
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
        ],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, TEXT_TABLES[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_end_to_end(spark, data_dir):
    encoder = WordTokenizer.from_file().encoder()
    expected_docs = CLEAN_DOCS | {500: "Ba ke [EMAIL] mo nu."} | BLANK_DOCS
    expected = [
        (doc_id, encoder((text or "").encode()))
        for doc_id, text in expected_docs.items()
    ]
    assert (
        collect_sorted(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [{}, BLANK_DOCS | {None: CLEAN_DOCS[0], 7: CLEAN_DOCS[7]}],
    ids=["empty", "odd"],
)
def test_stages_preserve_clean_rows_and_schema(spark, data_dir, texts):
    docs_df = input_df = make_text_table(spark, "documents", documents(texts))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes and collect_sorted(
            docs_df
        ) == collect_sorted(input_df)
    assert encode(spark, docs_df, data_dir).count() == len(texts)
