"""Shared building blocks for streaming jobs.

The input streams contain duplicates and corrections that arrive months late. No row may be
dropped, which rules out watermarks. Jobs with fixed-size state per key use Spark's state store.
The others keep state in time-partitioned tables, from which each micro-batch reads only the
minutes around its rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.groups import newest
from quotemill.sources.incremental import MergedTable, TimePartitioning


class StreamJob(ABC):
    """A job that maintains a result from a stream, with tables and checkpoint under ``root``."""

    def __init__(self, root: str):
        self._progress_dir = f"{root}/progress"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the updated groups."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one transformed micro-batch into the stored tables.

        Spark replays the unfinished batch after a restart, so this must be idempotent, even after
        a partial write.
        """

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result over all data stored so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its last checkpoint; ``trigger`` goes to ``writeStream.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress_dir)
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.current()


class SummaryTable:
    """Materialized results that are derived from other state and recomputed when it changes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        period: TimePartitioning,
    ):
        resolve = partial(newest, keys=keys, order=["as_of"])
        self._table = MergedTable(
            spark, root, f"{schema}, as_of BIGINT", keys, resolve, period
        )

    def renew(self, df: DataFrame, as_of: int) -> None:
        """Upsert ``df``, which was derived from version ``as_of`` of the source state."""
        self._table.merge_resolved(df.withColumn("as_of", lit(as_of)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("as_of")
