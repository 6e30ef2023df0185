"""Test that MinHash fingerprints give unbiased Jaccard estimates and run entirely in the JVM."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemill.llm.fingerprints import MinHash, fingerprint_documents
from quotemill.session import create_small_dataframe
from tests.llm.support import make_docs_df, generate_prose
from tests.support import collect_tuples, collect_sorted


@pytest.mark.parametrize("bits", [1, 8])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits):
    minhash = MinHash(bits=bits)
    cases = [(6, 4), (40, 20), (600, 450)]

    def make_text_pair(pair_id, size, overlap):
        words = [f"w{pair_id}x{i}" for i in range(2 * size - overlap + 4)]
        return size, " ".join(words[: size + 4]), " ".join(words[-size - 4 :])

    rows = [make_text_pair(pair_id, *case) for case in cases for pair_id in range(150)]
    pairs = create_small_dataframe(
        spark, rows, "size INT, one STRING, other STRING"
    ).repartition(4)
    similarity = minhash.likeness(
        *(minhash.fingerprint(col(name)) for name in ("one", "other"))
    )
    results = np.array(collect_tuples(pairs, "size", similarity))
    for size, overlap in cases:
        estimates = results[results[:, 0] == size, 1]
        assert estimates.mean() == pytest.approx(
            overlap / (2 * size - overlap), abs=0.02
        )
        assert estimates.std() < (0.06 if bits == 8 else 0.1)


def test_fingerprints_edge_case_rows(spark):
    long_text = generate_prose(100_000)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "words two",
        long_text,
        long_text,
    ]
    rows = [*enumerate(texts), (None, "two words")]
    null_id_fp, *fingerprints = (
        row[1]
        for row in collect_sorted(fingerprint_documents(make_docs_df(spark, rows)))
    )
    assert [fingerprints.index(fp) for fp in (*fingerprints, null_id_fp)] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        3,
    ]
    assert {len(fp) for fp in fingerprints} == {256}


def test_similarity_of_identical_unrelated_and_null_fingerprints(spark):
    rows = [("00" * 128, other) for other in ("00" * 128, "80" * 128, None)]
    pairs = create_small_dataframe(spark, rows, "one STRING, other STRING")
    assert collect_tuples(pairs, MinHash().likeness(pairs.one, pairs.other)) == [
        (1.0,),
        (0.0,),
        (None,),
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(make_docs_df(spark, [])).count() == 0
