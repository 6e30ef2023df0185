"""Text table schemas and reader. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

TEXT_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# By default, Spark lets an Arrow batch grow to 64 MB and keeps several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema.

    Also sets an Arrow batch size suited to full documents, unless the session already has one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.schema(TEXT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
