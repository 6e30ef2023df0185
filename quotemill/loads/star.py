"""Full and incremental loads of the star schema, and its reports and exports."""

from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from quotemill.functions.measures import daily_measures
from quotemill.operators import star
from quotemill.operators.reports import build_standard_reports
from quotemill.operators.versions import newest_versions
from quotemill.session import run_concurrently
from quotemill.sources.files import unique_name
from quotemill.sources.outputs import write_csv, write_parquet
from quotemill.sources.warehouse import Warehouse

_EXPORT_ORDER = {
    "dim_company": ["symbol_id"],
    "dim_date": ["date_id"],
    "fact_stock_prices": ["symbol_id", "date_id"],
}


@dataclass(frozen=True)
class StarLoad:
    """A full load that replaces the stored star schema with one built from ``bars``.

    Reusing the ``load_id`` of an interrupted load resumes from the tables it already staged,
    so the same ID must always be used with the same inputs.
    """

    warehouse: Warehouse
    bars: DataFrame
    dim_company: DataFrame
    load_id: str = field(default_factory=unique_name)
    run_date: date | None = None

    def stage_companies(self) -> DataFrame:
        """Stage the company dimension without publishing it.

        Raises ``ValueError`` on a duplicate symbol, which would duplicate that symbol's fact rows.
        """
        staged = self.warehouse.stage(self.load_id, "dim_company", self.dim_company)
        if (
            duplicate := staged.groupBy("symbol")
            .count()
            .filter(col("count") > 1)
            .first()
        ):
            raise ValueError(f"the registry lists {duplicate.symbol!r} more than once")
        return staged

    def stage_dates(self) -> DataFrame:
        """Stage the date dimension without publishing it."""
        return self.warehouse.stage(self.load_id, "dim_date", star.dim_date(self.bars))

    def stage(self) -> None:
        """Stage any of the three tables that are not yet staged, without publishing them."""
        if not self.warehouse.is_staged(self.load_id):
            dimensions = run_concurrently(
                self.warehouse.spark, self.stage_companies, self.stage_dates
            )
            facts = _cluster_by_date(star.fact_stock_prices(self.bars, *dimensions))
            self.warehouse.stage(self.load_id, "fact_stock_prices", facts)

    def publish(self) -> star.Star:
        """Stage any missing tables, then publish and return all three."""
        if self.warehouse.load_id() != self.load_id:
            self.stage()
            self.warehouse.publish(self.load_id, self.run_date)
        else:
            self.warehouse.update_names()
        return self.warehouse.read()


def append_new_dates(warehouse: Warehouse, updates: DataFrame) -> int:
    """Append the latest version of each registered company's bars after the last stored date.

    Existing keys stay valid. Dates and facts are committed atomically, so retries are idempotent.
    Returns the maximum ``date_id`` before the append.
    """
    base_id = warehouse.load_id()
    current_star = warehouse.read()
    last_id, last_date = current_star.dim_date.agg(
        count("*"), F.max("full_date")
    ).first()
    new_rows = updates.filter(col("trade_date") > last_date) if last_date else updates
    bars = (
        star.filter_registered(newest_versions(new_rows), current_star.dim_company)
        .withColumnRenamed("trade_date", "date")
        .withColumns(daily_measures())
    )
    load_id = unique_name()
    dates = warehouse.stage(load_id, "dim_date", star.dim_date(bars, after_id=last_id))
    if not dates.isEmpty():
        facts = _cluster_by_date(
            star.fact_stock_prices(bars, current_star.dim_company, dates)
        )
        warehouse.stage(load_id, "fact_stock_prices", facts)
        warehouse.extend(base_id, load_id, ["dim_date", "fact_stock_prices"])
    else:
        warehouse.update_names()
    return last_id


def sort_for_export(table_name: str, df: DataFrame) -> DataFrame:
    """Sort a dimension by its ID, or the fact table by company and then ascending date."""
    return df.orderBy(*(asc_nulls_last(name) for name in _EXPORT_ORDER[table_name]))


def export_tables(tables: star.Star, export_dir: str) -> dict[str, int]:
    """Overwrite the CSV exports at ``<export_dir>/<table>`` and return their row counts."""
    writes = {
        name: partial(write_csv, sort_for_export(name, df), f"{export_dir}/{name}")
        for name, df in tables.tables().items()
    }
    return dict(
        zip(writes, run_concurrently(tables.dim_company.sparkSession, *writes.values()))
    )


def export_star(tables: star.Star, export_dir: str) -> dict[str, int]:
    """Run :func:`export_tables` and also export the flat view of the same load."""
    counts, n_flat_rows = run_concurrently(
        tables.dim_company.sparkSession,
        partial(export_tables, tables, export_dir),
        partial(write_csv, star.flat_view(tables.joined()), f"{export_dir}/flat_view"),
    )
    return counts | {"flat_view": n_flat_rows}


def write_reports(tables: star.Star, reports_dir: str) -> dict[str, DataFrame]:
    """Overwrite the five standard reports at ``<reports_dir>/<report>``; return them as stored."""
    writes = {
        name: partial(write_parquet, df, f"{reports_dir}/{name}")
        for name, df in build_standard_reports(tables).items()
    }
    return dict(
        zip(writes, run_concurrently(tables.dim_company.sparkSession, *writes.values()))
    )


def _cluster_by_date(facts: DataFrame) -> DataFrame:
    """Cluster fact rows by date to enable data skipping in date-filtered scans."""
    return facts.hint("rebalance", "date_id").sortWithinPartitions(
        "date_id", "symbol_id"
    )
