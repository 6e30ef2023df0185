"""Jobs that update bars and companies and track their change history."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.loads import history
from quotemill.loads.companies import CompanyDimension
from quotemill.operators import registry, responses, runs, versions
from quotemill.schemas import BAR_VALUES
from quotemill.sources.outputs import write_parquet
from quotemill.sources.scratch import resolve_output_dir
from quotemill.sources.tables import read_bars_and_tables, read_table, read_tables

_REGISTRY = ("companies", "sectors", "registry_edits")


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history and the update feed into one series per symbol, oldest first."""
    return versions.union_history_and_feed(
        *read_tables(spark, data_dir, "price_bars", "bar_updates")
    )


def bar_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of bar revisions from the update feed."""
    return versions.build_revision_log(read_table(spark, data_dir, "bar_updates"))


def run_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added, dropped or restated between the two most recent runs."""
    raw_responses = read_table(spark, data_dir, "responses")
    previous_run_date, latest_run_date = [None, None, *runs.run_dates(raw_responses)][
        -2:
    ]
    return runs.diff_runs(raw_responses, previous_run_date, latest_run_date)


def upsert_bar_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert new and corrected bars into the stored history and return each bar's outcome."""
    price_bars, updates = read_tables(spark, data_dir, "price_bars", "bar_updates")
    bar_history = history.BarHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/bar_history"
    )
    bar_history.start_from(price_bars)
    bar_history.upsert(*history.split_by_arrival_time(updates, batches))
    return bar_history.outcomes()


def backfill_missing_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill gaps in the stored history from the extracts and return the inserted bars."""
    price_bars, entries = read_tables(spark, data_dir, "price_bars", "text_bars")
    base_dir = resolve_output_dir(spark, output_dir)
    bar_history = history.BarHistory(spark, f"{base_dir}/bar_history")
    bar_history.start_from(price_bars)
    write_parquet(responses.undated(entries), f"{base_dir}/undated_entries")
    inserted = bar_history.backfill(responses.parse_bars(entries))
    return inserted.select("symbol", "trade_date", "entry_id", *BAR_VALUES)


def accumulate_run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the overlapping date ranges of all runs, retaining older dates and failed symbols."""
    raw_responses = read_table(spark, data_dir, "responses")
    run_history = history.RunHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/run_history"
    )
    run_history.merge(
        *(
            runs.filter_by_run(raw_responses, run_date)
            for run_date in runs.run_dates(raw_responses)
        )
    )
    return run_history.read()


def trim_to_compact_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, window: int = 100
) -> DataFrame:
    """Keep each symbol's latest bars in a serving table, and move older ones to a history table."""
    path = f"{resolve_output_dir(spark, output_dir)}/trimmed_bars"
    serving, _ = history.trim_to_window(
        read_table(spark, data_dir, "price_bars"), path, window
    )
    return serving


def upsert_dim_company(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert registry edits into the stored company dimension, preserving surrogate keys."""
    companies, sectors, edits = read_tables(spark, data_dir, *_REGISTRY)
    dimension = CompanyDimension(
        spark, f"{resolve_output_dir(spark, output_dir)}/company_dimension"
    )
    dimension.start_from(companies, sectors)
    dimension.merge(edits)
    return dimension.read()


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company's name and sector."""
    return registry.build_company_history(*read_tables(spark, data_dir, *_REGISTRY))


def sector_performance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector performance using each company's sector as of each trading day."""
    bars, *tables = read_bars_and_tables(spark, data_dir, *_REGISTRY)
    return registry.compute_sector_performance_as_of(
        bars, registry.build_registry_states(*tables)
    )
