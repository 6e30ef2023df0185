"""Test that stratified sampling is capped per label, is deterministic and needs no join."""

import pytest
from pyspark.sql.functions import col, lit, when

from quotemill.llm.learning import sample_per_label
from tests.llm.support import make_docs_df
from tests.support import collect_sorted

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(400)]


@pytest.mark.parametrize("kind", ["boolean", "int", "string"])
def test_keeps_minority_class_and_downsamples_majority_class(spark, kind):
    label = when(col("doc_id") > 0, col("doc_id") > 5).cast(kind)
    examples = make_docs_df(spark, ROWS).withColumn("label", label)
    sample = sample_per_label(examples, 40, 10_000)
    (_, n_minority), (_, n_majority) = collect_sorted(sample.groupBy("label").count())
    assert n_minority == 5 and 20 < n_majority <= 40
    assert collect_sorted(
        sample_per_label(examples.repartition(7), 40, 10_000)
    ) == collect_sorted(sample)
    assert sample_per_label(examples.filter("doc_id = 0"), 40, 10_000).count() == 0


def test_constant_label_needs_no_join(spark, capsys):
    sample = sample_per_label(
        make_docs_df(spark, ROWS).withColumn("label", lit(0)), 40, 10_000
    )
    sample.explain()
    assert "Join" not in capsys.readouterr().out
    assert 20 < sample.count() <= 40
