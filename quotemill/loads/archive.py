"""The archive of raw documents: each symbol's last good one, exactly as it was sent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from quotemill.operators.groups import newest
from quotemill.schemas import RESPONSE_ORDER
from quotemill.sources.incremental import MergedTable

_SCHEMA = (
    "symbol STRING, response_id BIGINT, run_date DATE, fetched_at TIMESTAMP_NTZ, body STRING, "
    "archived_at TIMESTAMP"
)


def open_document_archive(spark: SparkSession, root: str) -> MergedTable:
    """Open the archive table. Merges upsert by symbol, replacing documents from older runs.

    Documents are stored as table rows, because a file or directory per symbol would overload the
    file system for a large market.
    """
    deduplicate = partial(
        newest, keys=["symbol"], order=["run_date", *RESPONSE_ORDER, "archived_at"]
    )
    return MergedTable(spark, root, _SCHEMA, ["symbol"], deduplicate)


def add_archive_timestamp(documents: DataFrame) -> DataFrame:
    """Add ``archived_at``, so a repaired document supersedes the archived one with the same id."""
    return documents.withColumn("archived_at", current_timestamp())
