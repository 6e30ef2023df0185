"""Persistent price histories, maintained incrementally through upserts, backfills and trimming."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from quotemill.operators.responses import accepted, document_bars
from quotemill.operators.versions import BAR_KEY, get_latest_entries, newest_versions
from quotemill.schemas import (
    BAR_VALUES,
    BAR_VALUES_DDL,
    INPUT_TABLES,
    RESPONSE_ORDER,
    UPDATE_ORDER,
)
from quotemill.sources.incremental import MergedTable, TimePartitioning
from quotemill.sources.outputs import write_split_tables

# The source of a stored bar: a version in the update feed, a backfill entry, or neither. For
# updates, ``replaced`` holds the values stored before the first update, if any.
_LINEAGE_COLUMNS = {
    "update_id": "BIGINT",
    "fetched_at": "TIMESTAMP_NTZ",
    "entry_id": "BIGINT",
    "replaced": f"STRUCT<{BAR_VALUES_DDL}>",
}


class BarHistory:
    """Price bars keyed by symbol and trade date. Writes touch only the affected month partitions."""

    def __init__(self, spark: SparkSession, root: str):
        schema = ", ".join(
            [INPUT_TABLES["price_bars"], *map(" ".join, _LINEAGE_COLUMNS.items())]
        )
        by_month = TimePartitioning("month", "trade_date")
        self._table = MergedTable(spark, root, schema, BAR_KEY, self._resolve, by_month)

    def read(self) -> DataFrame:
        """Return the stored bars with their lineage columns."""
        return self._table.read()

    def outcomes(self) -> DataFrame:
        """Return the stored bars with their upsert outcome: inserted, updated or unchanged."""
        is_unchanged = col("update_id").isNull() | col("replaced").eqNullSafe(
            struct(*BAR_VALUES)
        )
        outcome = (
            when(is_unchanged, "unchanged")
            .when(col("replaced").isNull(), "inserted")
            .otherwise("updated")
        )
        return self.read().select(
            *BAR_KEY, *BAR_VALUES, "update_id", outcome.alias("outcome")
        )

    def start_from(self, price_bars: DataFrame) -> None:
        """Load the initial bars, unless the history already exists."""
        if self._table.version() == 0:
            self._table.append(_add_missing_lineage_columns(price_bars))

    def upsert(self, *batches: DataFrame) -> None:
        """Upsert bars batch by batch. Stale or replayed versions never overwrite newer ones."""
        self._table.merge_backlog(
            _add_missing_lineage_columns(newest_versions(updates))
            for updates in batches
        )

    def backfill(self, bars: DataFrame) -> DataFrame:
        """Insert and return the latest typed entry for each key that has no stored bar."""
        inserted = self._table.insert_missing(
            _add_missing_lineage_columns(get_latest_entries(bars)), BAR_KEY
        )
        return self._table.scan(inserted)

    @staticmethod
    def _resolve(bars: DataFrame) -> DataFrame:
        is_update = col("update_id").isNotNull()
        version = struct(*BAR_VALUES, *UPDATE_ORDER, "entry_id")
        original = when(is_update, col("replaced")).otherwise(struct(*BAR_VALUES))
        return (
            bars.groupBy(*BAR_KEY)
            .agg(
                max_by(version, struct(*UPDATE_ORDER)).alias("newest"),
                F.max(original).alias("original"),
            )
            .select(*BAR_KEY, "newest.*", "original")
            .withColumn("replaced", when(is_update, col("original")))
        )


class RunHistory:
    """The latest version of every bar ingested by any run."""

    _SCHEMA = (
        f"symbol STRING, date DATE, {BAR_VALUES_DDL}, first_run_date DATE, last_run_date DATE, "
        "fetched_at TIMESTAMP_NTZ, response_id BIGINT"
    )

    def __init__(self, spark: SparkSession, root: str):
        keys = ("symbol", "date")
        by_year = TimePartitioning("year", "date")
        self._table = MergedTable(
            spark, root, self._SCHEMA, keys, self._resolve, by_year
        )

    def read(self) -> DataFrame:
        """Return the stored bars with the dates of the first and last runs that ingested each."""
        return self._table.read().drop(*RESPONSE_ORDER)

    def merge(self, *runs: DataFrame) -> None:
        """Upsert the bars from each run's responses. Runs may be replayed or arrive out of order."""
        run_dates = dict.fromkeys(["first_run_date", "last_run_date"], col("run_date"))
        bars = (
            document_bars(accepted(responses)).withColumns(run_dates)
            for responses in runs
        )
        self._table.merge_backlog(map(self._resolve, bars))

    @staticmethod
    def _resolve(bars: DataFrame) -> DataFrame:
        order_columns = ["last_run_date", *RESPONSE_ORDER]
        return (
            bars.groupBy("symbol", "date")
            .agg(
                F.min("first_run_date").alias("first_run_date"),
                max_by(
                    struct(*BAR_VALUES, *order_columns), struct(*order_columns)
                ).alias("newest"),
            )
            .select("symbol", "date", "first_run_date", "newest.*")
        )


def split_by_arrival_time(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into roughly equal batches, ordered by ``received_at``."""
    quantiles = [index / n_batches for index in range(1, n_batches + 1)]
    cutoffs = updates.agg(
        percentile_approx("received_at", quantiles).cast("array<string>")
    ).first()[0]
    cutoff_filters = [
        col("received_at") <= lit(cutoff).cast("timestamp_ntz")
        for cutoff in cutoffs or []
    ]
    predicates = [lit(False), *cutoff_filters[:-1], lit(True)]
    return [
        updates.filter(~up_to_start & up_to_end)
        for up_to_start, up_to_end in pairwise(predicates)
    ]


def trim_to_window(
    price_bars: DataFrame, path: str, window_size: int = 100
) -> list[DataFrame]:
    """Write each symbol's latest bars to ``<path>/serving`` and the rest to ``<path>/history``.

    Returns both tables as stored, with a ``recency`` rank that is 1 for a symbol's latest bar.
    """
    recency = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    ranked = price_bars.select(*BAR_KEY, recency.alias("recency"), *BAR_VALUES)
    return write_split_tables(
        ranked, path, col("recency") <= window_size, ("serving", "history")
    )


def _add_missing_lineage_columns(bars: DataFrame) -> DataFrame:
    missing = {
        name: dtype
        for name, dtype in _LINEAGE_COLUMNS.items()
        if name not in bars.columns
    }
    return bars.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )
