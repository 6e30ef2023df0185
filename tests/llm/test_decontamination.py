"""Test that winnowing flags exactly the same words as brute-force n-gram matching."""

import random
import re

import pytest

from quotemill.llm import plans, plans_sql
from quotemill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_docs_df,
    generate_words,
    run_text_sql,
    make_text_table,
)
from tests.support import assert_same_rows, collect_sorted

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def brute_force_contamination(doc_id, text, items):
    def extract_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = extract_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(len(item := extract_words(item)), 10)
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("gram", [2, 5, 10])
def test_matches_brute_force_on_repetitive_texts(spark, gram):
    rng = random.Random(gram)
    sizes = [4, 6, 7, 9, 10, 11, 15, 40, 0]
    items = [(n, " ".join(rng.choices("ab", k=size))) for n, size in enumerate(sizes)]
    items += [(20, "a " * 30), (21, "Rare"), (22, None)]
    texts = [", ".join(rng.choices("aAb", k=rng.randint(0, 60))) for _ in range(200)]
    texts += [
        None,
        "",
        "rare",
        "rarest é-RARE_",
        " ".join(generate_words(30_000) + ["a"] * 12),
    ]
    actual = find_contamination(
        make_docs_df(spark, enumerate(texts)),
        make_text_table(spark, "benchmark", items),
        gram=gram,
    )
    expected = [
        brute_force_contamination(doc_id, text, items)
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(actual.drop("spans")) == expected


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    nine_words = BENCHMARK_ITEM.rsplit(" ", 3)[0]
    docs = make_docs_df(
        spark,
        [
            (None, f"x {BENCHMARK_ITEM} y {BENCHMARK_ITEM}"),
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (1, nine_words),
        ],
    )
    items = make_text_table(
        spark,
        "benchmark",
        [(7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
    )
    assert collect_sorted(
        find_contamination(docs, items), "doc_id", "spans", "item_ids"
    ) == [
        (None, [(1, 13), (14, 26)], [7]),
        (1, [], []),
        (1, [(0, 12)], [7]),
        (1, [(0, 12)], [7]),
    ]
    assert collect_sorted(drop_contaminated(docs, items)) == collect_sorted(
        make_docs_df(spark, [(1, nine_words)])
    )


def test_detects_passage_shared_by_many_documents(spark):
    docs = make_docs_df(spark, [(n, f"{n} {BENCHMARK_ITEM}") for n in range(3_000)])
    actual = find_contamination(
        docs, make_text_table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    )
    assert collect_sorted(actual.groupBy("n_hit").count()) == [(12, 3_000)]


def test_empty_tables(spark):
    no_items = make_text_table(spark, "benchmark")
    items = make_text_table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    assert collect_sorted(
        find_contamination(make_docs_df(spark, [(1, BENCHMARK_ITEM)]), no_items),
        "n_hit",
    ) == [(0,)]
    assert find_contamination(make_docs_df(spark, []), items).count() == 0


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    actual = plans.benchmark_overlap(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_text_sql(plans_sql.BENCHMARK_OVERLAP, sample_dir))
