"""The stages that turn raw documents into clean token ids.

Each takes a session, the documents that the stage before it kept, and the folder of input tables.
All but the last return the columns that they were given, whatever those are. None fails on null
ids or texts, repeated rows or an empty table; the operators say what becomes of each.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from quotemill.llm import bpe
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.jaccard import drop_near_duplicates
from quotemill.llm.learning import is_held_out
from quotemill.llm.pii import redact_personal_data, train_personal_data_model
from quotemill.llm.tables import read_text_table
from quotemill.llm.toxicity import drop_toxic, train_toxicity_model
from quotemill.sources.scratch import checkpoint_to_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    train_labels = read_text_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    raw_docs = read_text_table(spark, data_dir, "documents")
    return drop_toxic(docs, train_toxicity_model(raw_docs, train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80 percent Jaccard similarity over five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram or a whole item with the benchmark."""
    return drop_contaminated(docs, read_text_table(spark, data_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII, replacing each span with its entity type."""
    return redact_personal_data(docs, train_personal_data_model(docs))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents, adding checksums to verify the token ids and the decoded text."""
    return bpe.encode(docs, bpe.WordTokenizer.from_file(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        "ids",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to ``documents`` in order, checkpointing to Parquet after each."""
    docs = read_text_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
    return docs
