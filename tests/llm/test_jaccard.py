"""Test the prefix-tree similarity join against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm import jaccard, plans, plans_sql
from quotemill.llm.blocks import sizes_to_offsets
from quotemill.llm.prefix_tree import PrefixTree
from quotemill.llm.shingles import ShingleSets
from tests.llm.support import make_docs_df, generate_words, run_text_sql
from tests.support import assert_same_rows, collect_sorted


def are_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(texts, width, percent):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    sets = list(map(extract_shingles, texts))
    roots, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if are_similar(sets[i], sets[j], percent):
            degrees[i] += 1
            degrees[j] += 1
            if len(pair_roots := {roots[i], roots[j]}) > 1:
                roots = [
                    min(pair_roots) if root in pair_roots else root for root in roots
                ]
    return [(n, len(sets[n]), roots[n], degrees[n]) for n in range(len(texts))]


def generate_near_duplicates(seed):
    """Generate groups of texts by small successive edits, so many pairs are near a threshold."""
    rng, texts = random.Random(seed), []
    for group_id, n_words in enumerate([1, 2, 4, 7, 12, 22, 40, 60, 150, 400]):
        versions = [generate_words(n_words, 100 * seed + group_id)]
        for _ in range(90 if n_words == 150 else 18):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice([rng.randint(0, len(words)), len(words)])
                words[pos : pos + rng.randint(0, 1)] = rng.sample(
                    "xyz", rng.randint(0, 1)
                )
            versions.append(words)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return texts


def to_shingle_sets(sets):
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    return ShingleSets(tokens, sizes_to_offsets([len(token_set) for token_set in sets]))


def overlapping_sets():
    diffs_strategy = st.lists(
        st.sets(st.integers(0, 200), max_size=25), min_size=2, max_size=12
    )
    return st.builds(
        lambda size, diffs: [set(range(size)) ^ diff | {0} for diff in diffs],
        st.integers(1, 180),
        diffs_strategy,
    )


@settings(deadline=None, max_examples=200)
@given(overlapping_sets(), st.integers(51, 100))
def test_prefix_tree_matches_each_similar_pair_once(sets, percent):
    rows = np.arange(len(sets))
    matches = PrefixTree(to_shingle_sets(sets), rows).matches(rows, percent)
    actual = sorted(
        tuple(sorted((leaf, probe))) for leaf, probes in matches for probe in probes
    )
    expected = [
        (a, b)
        for a, b in combinations(rows, 2)
        if are_similar(sets[a], sets[b], percent)
    ]
    assert actual == expected


@settings(deadline=None, max_examples=200)
@given(overlapping_sets(), st.integers(51, 100))
def test_similar_sets_share_a_prefix_key(sets, percent):
    prefix_keys, _, set_indices = to_shingle_sets(sets).leading_steps(percent)
    for i, j in combinations(range(len(sets)), 2):
        if are_similar(sets[i], sets[j], percent):
            assert set(prefix_keys[set_indices == i]) & set(
                prefix_keys[set_indices == j]
            )


@pytest.mark.parametrize(("width", "percent", "tile_sets"), [(3, 90, 1000), (5, 80, 8)])
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, width, percent, tile_sets
):
    monkeypatch.setattr(jaccard, "TILE_SETS", tile_sets)
    long_text = " ".join(generate_words(60_000))
    nine_trigrams = "a b c d e f g h i j k"
    edge_cases = [None, "", " \t\n", "One  TWO", "one\vtwo", "É", "é", "a\xa0b", "a b"]
    edge_cases += ["w" * 99, "w" * 100]
    texts = [
        *generate_near_duplicates(width),
        *edge_cases,
        nine_trigrams,
        f"{nine_trigrams} l",
        long_text,
        long_text[900:],
        None,
    ]
    actual = jaccard.jaccard_groups(
        make_docs_df(spark, enumerate(texts)).repartition(3), width, percent
    )
    assert collect_sorted(actual) == brute_force_clusters(texts, width, percent)


def test_hot_prefix_key_is_distributed_across_buckets():
    set_ids = np.random.default_rng(0).integers(0, 1 << 62, 9_000)
    buckets = jaccard._pack_steps_by_bucket(np.full(9_000, 42), set_ids, 30)
    assert max(map(len, buckets["steps"])) < 400


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = " ".join(generate_words(200))
    other_text = " ".join(generate_words(200, seed=1))
    expected = [
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
        (4, f"{text} more"),
        (8, other_text),
    ]
    docs = make_docs_df(
        spark,
        [*expected, (5, text), (6, text.upper()), (8, other_text), (8, other_text)],
    )
    actual = jaccard.drop_near_duplicates(docs)
    assert actual.dtypes == docs.dtypes
    assert collect_sorted(actual) == collect_sorted(make_docs_df(spark, expected))


def test_large_cluster_is_deduplicated_exactly_while_skipping_most_tiles(
    spark, monkeypatch
):
    template = " ".join(generate_words(60, seed=7))
    input_sizes = []
    original_search = jaccard._search
    texts = [*(f"{template} {i}" for i in range(600)), *generate_near_duplicates(1)]
    texts += [" ".join(template.split()[start:]) + " end" for start in (8, 16, 23)]

    def search_spy(*args):
        input_sizes.append(args[-2].agg(F.sum(F.size(args[-1]))).first()[0])
        return original_search(*args)

    monkeypatch.setattr(jaccard, "TILE_SETS", 10)
    monkeypatch.setattr(jaccard, "_search", search_spy)
    deduplicated = jaccard.drop_near_duplicates(make_docs_df(spark, enumerate(texts)))
    assert collect_sorted(deduplicated, "doc_id") == sorted(
        {row[2:3] for row in brute_force_clusters(texts, 5, 80)}
    )
    assert sum(input_sizes) < 10 * len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.jaccard_groups(make_docs_df(spark, [])).count() == 0


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    actual = plans.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_text_sql(plans_sql.NEAR_DUPLICATE_GROUPS, sample_dir))
