"""Nightly refresh of the archive, star schema, reports and exports from one run's responses."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, xxhash64

from quotemill.functions.measures import daily_measures
from quotemill.loads.archive import add_archive_timestamp, open_document_archive
from quotemill.loads.quarantine import cast_and_validate_entries
from quotemill.loads.star import StarLoad, export_star, write_reports
from quotemill.operators.responses import (
    document_bars,
    explode_entries,
    get_latest_documents,
)
from quotemill.operators.runs import filter_by_run, row_counts
from quotemill.operators.star import Star, filter_registered
from quotemill.schemas import BAR_VALUES, MEASURES
from quotemill.session import run_concurrently
from quotemill.sources.scratch import checkpoint_to_parquet
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class EmptyRunError(RuntimeError):
    """Raised when a run produces no bars. The warehouse is left unchanged."""


@dataclass(frozen=True)
class Destinations:
    """Output directories for a refresh."""

    archive: str
    entries: str
    warehouse: str
    reports: str
    exports: str

    @classmethod
    def under(cls, root: str) -> "Destinations":
        """Return destinations with one subdirectory of ``root`` per output."""
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


@dataclass(frozen=True)
class Run:
    """A nightly run and its company dimension; ``responses`` may include other runs."""

    run_date: date
    responses: DataFrame
    dim_company: DataFrame

    def documents(self) -> DataFrame:
        """Return each company's latest document in this run, omitting companies that failed."""
        return filter_registered(
            get_latest_documents(filter_by_run(self.responses, self.run_date)),
            self.dim_company,
        )

    def bars(self) -> DataFrame:
        """Parse this run's documents into bars and checkpoint them to shared storage."""
        return checkpoint_to_parquet(
            document_bars(self.documents().select("symbol", "body"))
        )

    def load(self, bars: DataFrame, warehouse: Warehouse) -> StarLoad:
        """Build the load that replaces the warehouse contents with this run's bars.

        Raises :class:`EmptyRunError` if there are no bars, so an outage cannot empty the warehouse.
        """
        if bars.isEmpty():
            raise EmptyRunError(f"the run of {self.run_date} gave no bars")
        bars_with_measures = bars.withColumns(daily_measures())
        load_id = self._load_id(bars_with_measures)
        return StarLoad(
            warehouse, bars_with_measures, self.dim_company, load_id, self.run_date
        )

    def _load_id(self, bars: DataFrame) -> str:
        """Derive a deterministic load ID from the run date and a hash of the data to be stored.

        This lets a restart reuse its staged tables, while late or corrected responses or a
        changed registry start a new load instead of mixing with the old one.
        """
        fact_hashes = bars.select(
            xxhash64("symbol", "date", *_null_safe_hash_inputs(*BAR_VALUES, *MEASURES))
        )
        company_hashes = self.dim_company.select(
            xxhash64(*_null_safe_hash_inputs(*self.dim_company.columns))
        )
        hashes = fact_hashes.union(company_hashes).toDF("hash")
        checksum = hashes.agg(F.sum(col("hash").cast("decimal(28,0)"))).first()[0]
        return (
            f"{self.run_date}-{hashlib.sha256(str(checksum).encode()).hexdigest()[:16]}"
        )


class RefreshResult(NamedTuple):
    """The published star schema and the row count at each stage of a refresh."""

    star: Star
    row_counts: dict[str, int]


class RunOutcome(NamedTuple):
    """A run's counts and publish status, and the state of the warehouse afterwards."""

    run_date: date
    n_symbols: int
    n_bars: int
    published: bool
    served_run_date: date | None
    served_bars: int | None


def refresh(run: Run, destinations: Destinations) -> RefreshResult:
    """Rebuild the warehouse, reports and exports from a single run.

    Safe to retry with the same arguments after a failure at any point.
    """
    star, stages = refresh_star(run, destinations)
    ingest_counts, export_counts, _ = run_concurrently(
        run.responses.sparkSession,
        row_counts(stages).collect,
        partial(export_star, star, destinations.exports),
        partial(write_reports, star, destinations.reports),
    )
    counts = dict(ingest_counts) | export_counts
    log.info("published the run of %s with rows %s", run.run_date, counts)
    return RefreshResult(star, counts)


def refresh_star(
    run: Run, destinations: Destinations
) -> tuple[Star, dict[str, DataFrame]]:
    """Refresh without reports or exports, and return the star schema and its upstream stages."""
    spark = run.responses.sparkSession
    archive = open_document_archive(spark, destinations.archive)
    documents = archive.scan(
        archive.merge_resolved(add_archive_timestamp(run.documents()))
    )

    entries = explode_entries(documents.select("response_id", "symbol", "body"))
    bars, rejected = cast_and_validate_entries(
        entries, f"{destinations.entries}/{run.run_date}"
    )
    star = run.load(bars, Warehouse(spark, destinations.warehouse)).publish()
    return star, {"documents": documents, "quarantined": rejected}


def load_in_order(runs: Sequence[Run], warehouse: Warehouse) -> list[RunOutcome]:
    """Publish each run's star schema in order. Runs without bars are reported and skipped.

    Staged tables are not visible to readers, so the runs are staged concurrently.
    """
    staged_runs = run_concurrently(
        warehouse.spark, *(partial(_stage_run, run, warehouse) for run in runs)
    )
    outcomes = []
    for run, (n_symbols, n_bars, load) in zip(runs, staged_runs):
        if load:
            load.publish()
        else:
            log.warning(
                "the run of %s gave no bars; the warehouse stays as it is", run.run_date
            )
        served_bars = (
            warehouse.read().fact_stock_prices.count() if warehouse.load_id() else None
        )
        served_state = warehouse.run_date(), served_bars
        outcomes.append(
            RunOutcome(run.run_date, n_symbols, n_bars, load is not None, *served_state)
        )
    return outcomes


def _stage_run(run: Run, warehouse: Warehouse) -> tuple[int, int, StarLoad | None]:
    """Stage a run and return its symbol count, bar count and load (``None`` if it is empty)."""
    bars = run.bars()
    n_symbols, n_bars = bars.agg(count_distinct("symbol"), count("*")).first()
    if n_bars == 0:
        return 0, 0, None
    load = run.load(bars, warehouse)
    load.stage()
    return n_symbols, n_bars, load


def _null_safe_hash_inputs(*column_names: str) -> list[Column]:
    """Pair each column with a null indicator for hashing.

    Spark's hash functions skip nulls, so they would miss a value moving to an adjacent null column.
    """
    return [expr for name in column_names for expr in (col(name), isnull(name))]
