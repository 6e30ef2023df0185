"""Text processing jobs. Each applies one operator to a full table in the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from quotemill.llm import bpe, warc
from quotemill.llm.chat import rotate_perspectives
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.fingerprints import fingerprint_documents
from quotemill.llm.jaccard import jaccard_groups
from quotemill.llm.languages import identify_languages, train_language_model
from quotemill.llm.learning import is_held_out
from quotemill.llm.pii import find_personal_data, train_personal_data_model
from quotemill.llm.pii_patterns import PATTERN_KINDS
from quotemill.llm.site_style import extract_main_text
from quotemill.llm.tables import read_text_table
from quotemill.llm.toxicity import score_toxicity, train_toxicity_model
from quotemill.sources.scratch import resolve_output_dir


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, percent: int = 90
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_groups(read_text_table(spark, data_dir, "documents"), width, percent)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 20% of the labels held out of training."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(col("doc_id"))
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_text_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, bpe.WordTokenizer.from_file(tokenizer), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    texts = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss mask."""
    return rotate_perspectives(read_text_table(spark, data_dir, "conversations"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    pages = read_text_table(spark, data_dir, "pages")
    archives = warc.write_archives(
        pages, f"{resolve_output_dir(spark, output_dir)}/warc"
    )
    return warc.read_archives(archives, with_payload=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with benchmark passages."""
    docs, items = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document and count the pattern matches by kind."""
    docs = read_text_table(spark, data_dir, "documents")
    detections = find_personal_data(docs, train_personal_data_model(docs))
    return detections.select(
        "doc_id",
        *(_count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(_format_spans(col("pattern_spans")), 256).alias("base_sha256"),
        _format_spans(concat("pattern_spans", "learned_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with 20% of them held out of training."""
    docs = read_text_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint for every document."""
    return fingerprint_documents(read_text_table(spark, data_dir, "documents"))


def _count_pattern_spans(kind: str) -> Column:
    return size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
        "bigint"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as ``kind:start:end``, sorted by kind (pattern kinds first), then by start."""

    def to_sort_key(span: Column) -> Column:
        kind = span["kind"]
        rank = array_position(array(*map(lit, PATTERN_KINDS), kind), kind)
        entry = concat_ws(":", kind, span["start"], span["end"]).alias("entry")
        return struct(rank, kind, span["start"], entry)

    return array_join(sort_array(transform(spans, to_sort_key))["entry"], ",")
