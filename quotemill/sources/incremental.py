"""Parquet tables that are updated incrementally and support concurrent readers.

Plain Parquet cannot be overwritten from a query that reads it, and a failure midway would lose
rows. Here each write goes to a new folder, and a commit lists the folders that make up the table.
Updates are therefore atomic, and their cost is limited to the affected partitions.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from quotemill.session import run_concurrently
from quotemill.sources.files import CommitLog, Folder, unique_name
from quotemill.sources.scratch import persisted

# Maps each partition's start date to its folders of Parquet files.
PartitionFolders = dict[str, list[str]]

_PARTITION_COLUMN = "period"
_UNPARTITIONED = "all"
# Compact a folder once the newer folders add up to at least this fraction of its size.
_FAIR_SHARE = 0.25


class TimePartitioning(NamedTuple):
    """Partitions a table by the day, month or year of a date or timestamp column."""

    grain: Literal["day", "month", "year"]
    column: str

    def start(self) -> Column:
        """Return the start date of each row's partition as a string column."""
        day = col(self.column).cast("date")
        return (day if self.grain == "day" else trunc(day, self.grain)).cast("string")


class AppendTable:
    """An append-only Parquet table backed by a commit log."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        period: TimePartitioning | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._log = CommitLog(self._folder)
        self._schema = StructType.fromDDL(schema)
        self._period = period

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist yet."""
        return self._latest()["version"]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self.scan(self._latest()["folders"])

    def scan(self, folders: PartitionFolders) -> DataFrame:
        """Read the given folders, such as those returned by a write."""
        paths = [
            f"{self._folder.path}/{name}"
            for names in folders.values()
            for name in names
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def append(self, df: DataFrame, batch_id: int | None = None) -> PartitionFolders:
        """Append ``df`` and return the folders written.

        A micro-batch replayed with the same ``batch_id`` after a restart is committed only once.
        """
        base_entry = self._latest()
        new_folders = self._write(self._gathered(df))
        if batch_id is None or batch_id != base_entry.get("batch_id"):
            self._commit_addition(base_entry | {"batch_id": batch_id}, new_folders)
        return new_folders

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> PartitionFolders:
        """Append the rows whose keys do not already exist in the affected partitions."""
        folders = self._latest()["folders"]
        if not folders:
            return self.append(df)
        with persisted(df.to(self._schema)) as incoming_df:
            if self._period:
                partitions = (
                    incoming_df.select(self._period.start()).distinct().collect()
                )
                folders = _filter_partitions(
                    folders, {partition for (partition,) in partitions}
                )
            return self.append(
                incoming_df.join(self.scan(folders), list(keys), "left_anti")
            )

    def _latest(self) -> dict:
        partition_spec = " of ".join(self._period) if self._period else "nothing"
        entry = {"divided_by": partition_spec, "folders": {}} | self._log.latest()
        if entry["divided_by"] != partition_spec:
            raise ValueError(
                f"{self._folder.path} is divided by {entry['divided_by']}, not by {partition_spec}"
            )
        return entry

    def _commit_addition(self, base_entry: dict, new_folders: PartitionFolders) -> None:
        updated_folders = {
            partition: base_entry["folders"].get(partition, []) + names
            for partition, names in new_folders.items()
        }
        self._log.commit(base_entry, folders=base_entry["folders"] | updated_folders)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are split across tasks.

        Yearly partitions skip the shuffle: there are so few that every task can write a file to
        each.
        """
        if self._period is None or self._period.grain == "year":
            return df
        return df.withColumn(_PARTITION_COLUMN, self._period.start()).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def _write(self, df: DataFrame) -> PartitionFolders:
        """Write ``df`` to uncommitted folders, one per partition."""
        write_dir = f"data/{unique_name()}"
        df = df.to(self._schema)
        path = f"{self._folder.path}/{write_dir}"
        if self._period:
            df.withColumn(_PARTITION_COLUMN, self._period.start()).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
        else:
            df.write.parquet(f"{path}/{_PARTITION_COLUMN}={_UNPARTITIONED}")
        names = self._folder.matching(f"{write_dir}/{_PARTITION_COLUMN}=*")
        return {name.rpartition("=")[2]: [name] for name in names}


class MergedTable(AppendTable):
    """A merge-on-read table in which ``resolve`` reconciles rows with the same ``keys``.

    The partitioning column must be one of the keys, and ``resolve`` must return the same result
    when its input is reordered, duplicated or resolved in parts. This makes late and replayed
    batches safe.

    Merge cost scales with the batch rather than the table: up to ``max_pending`` batches per
    partition are stored separately and resolved on read. Beyond that they are compacted. The
    partition's older data is rewritten with them only once the batches reach ``_FAIR_SHARE`` of
    its size.
    """

    max_pending = 15

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        period: TimePartitioning | None = None,
    ):
        if period and period.column not in keys:
            raise ValueError(
                f"{period.column} must be a key, or rival rows would never meet"
            )
        super().__init__(spark, root, schema, period)
        self._keys = list(keys)
        self._resolve = resolve

    def read(self) -> DataFrame:
        """Read the current snapshot with all key conflicts resolved."""
        return self._resolved(self._latest()["folders"], lit(True))

    def read_near(self, new_folders: PartitionFolders, condition: Column) -> DataFrame:
        """Read the current rows that match ``condition`` in the partitions of ``new_folders``.

        The condition is pushed down to the scan to skip files that cannot match. It must match
        either all rows with a given key or none of them.
        """
        return self._resolved(
            _filter_partitions(self._latest()["folders"], new_folders), condition
        )

    def merge(self, df: DataFrame) -> PartitionFolders:
        """Upsert ``df``, resolving key conflicts within the batch and against stored rows."""
        return self.merge_resolved(self._resolve(df.to(self._schema)))

    def merge_resolved(self, df: DataFrame) -> PartitionFolders:
        """Upsert a batch that has no internal conflicts, skipping the shuffle in :meth:`merge`."""
        new_folders = self.append(df)
        self._combine_pending()
        return new_folders

    def merge_backlog(self, batches: Iterable[DataFrame]) -> None:
        """Merge already resolved batches, committing them in order.

        Uncommitted folders are invisible to readers, so the batches are written concurrently.
        """
        writes = [partial(self._write, self._gathered(df)) for df in batches]
        for new_folders in run_concurrently(self._spark, *writes):
            self._commit_addition(self._latest(), new_folders)
        self._combine_pending()

    def compact(self) -> None:
        """Compact every partition that has pending batches, so that reads need no shuffle."""
        base_entry = self._latest()
        self._rewrite(
            base_entry, _split_by_pending_batches(base_entry["folders"], tolerated=0)[1]
        )

    def _combine_pending(self) -> None:
        base_entry = self._latest()
        to_compact = _split_by_pending_batches(base_entry["folders"], self.max_pending)[
            1
        ]
        self._rewrite(
            base_entry,
            {
                partition: self._worth_rewriting(names)
                for partition, names in to_compact.items()
            },
        )

    def _worth_rewriting(self, names: list[str]) -> list[str]:
        sizes = [self._folder.size(name) for name in names]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _FAIR_SHARE * size
        )
        return names[next(eligible_indices, -2) :]

    def _rewrite(self, base_entry: dict, to_compact: PartitionFolders) -> None:
        """Compact the given trailing folders of each partition into a single folder."""
        if not to_compact:
            return
        df = self.scan(to_compact)
        if self._period:
            # One shuffle both co-locates rows by key and limits the partitions each task writes.
            other_keys = [key for key in self._keys if key != self._period.column]
            df = df.repartitionByRange(self._period.column, *other_keys)
        compacted_folders = self._write(self._resolve(df))
        updated_folders = {
            partition: base_entry["folders"][partition][: -len(names)]
            + compacted_folders.get(partition, [])
            for partition, names in to_compact.items()
        }
        self._log.commit(base_entry, folders=base_entry["folders"] | updated_folders)

    def _resolved(self, folders: PartitionFolders, condition: Column) -> DataFrame:
        compacted_folders, pending_folders = _split_by_pending_batches(
            folders, tolerated=0
        )
        if not pending_folders:
            return self.scan(compacted_folders).filter(condition)
        df = self._resolve(self.scan(pending_folders).filter(condition)).to(
            self._schema
        )
        return (
            df.union(self.scan(compacted_folders).filter(condition))
            if compacted_folders
            else df
        )


def _filter_partitions(
    folders: PartitionFolders, partitions: Collection[str]
) -> PartitionFolders:
    return {
        partition: names
        for partition, names in folders.items()
        if partition in partitions
    }


def _split_by_pending_batches(
    folders: PartitionFolders, tolerated: int
) -> tuple[PartitionFolders, PartitionFolders]:
    """Split partitions into those with at most ``tolerated`` pending batches and the rest."""
    over_limit = {
        partition for partition, names in folders.items() if len(names) > 1 + tolerated
    }
    return _filter_partitions(folders, folders.keys() - over_limit), _filter_partitions(
        folders, over_limit
    )
