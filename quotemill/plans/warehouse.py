"""Jobs that build, load, refresh and export the star schema."""

from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from quotemill.loads import star as star_loads
from quotemill.loads.refresh import (
    Destinations,
    EmptyRunError,
    Run,
    load_in_order,
    refresh,
)
from quotemill.operators import runs, star
from quotemill.operators.skew import salted_join
from quotemill.schemas import BAR_VALUES, EXPORTS, MEASURES, STAR_TABLES
from quotemill.session import run_concurrently, create_small_dataframe
from quotemill.sources.outputs import read_csv, write_csv
from quotemill.sources.raw_files import read_as_responses
from quotemill.sources.scratch import resolve_output_dir, persisted
from quotemill.sources.tables import read_bars, read_table, read_tables
from quotemill.sources.warehouse import Warehouse

DATABASE = "quotemill"

_RUN_OUTCOMES = (
    "run_date DATE, n_symbols BIGINT, n_bars BIGINT, published BOOLEAN, served_run_date DATE, "
    "served_bars BIGINT"
)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension, with keys in registry order and a default sector."""
    return star.dim_company(*read_tables(spark, data_dir, "companies", "sectors"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the days on which any symbol has a bar."""
    return star.dim_date(read_bars(spark, data_dir))


def fact_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per bar, with surrogate keys and three measures."""
    bars = read_bars(spark, data_dir)
    companies = read_table(spark, data_dir, "companies")
    return star.fact_stock_prices(
        bars, star.assign_company_keys(companies), star.dim_date(bars)
    )


def flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise bars with company name, sector and date attributes for the dashboard."""
    companies, sectors = read_tables(spark, data_dir, "companies", "sectors")
    company_bars = read_bars(spark, data_dir).join(companies, "symbol")
    return star.flat_view(star.with_sector(company_bars, sectors))


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    documents_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the archive, star schema, reports and exports from a run, and return the facts.

    Defaults to the latest run. If ``documents_dir`` is set, its ``<symbol>_raw.json`` files are
    read instead of the responses table, and ``run_date`` defaults to today.
    """
    if documents_dir:
        run_date = run_date or date.today()
        responses = read_as_responses(spark, documents_dir, run_date)
    else:
        responses = read_table(spark, data_dir, "responses")
        run_date = run_date or runs.get_latest_run_date(responses)
    run = Run(run_date, responses, dim_company(spark, data_dir))
    destinations = Destinations.under(resolve_output_dir(spark, output_dir))
    result = refresh(run, destinations)
    _register_tables(Warehouse(spark, destinations.warehouse), output_dir, database)
    return result.star.fact_stock_prices


def refresh_empty_guard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all runs in order, keeping the last successful load when a run has no bars."""
    outcomes = load_in_order(
        _list_runs(spark, data_dir), _get_warehouse(spark, output_dir)
    )
    return create_small_dataframe(spark, outcomes, _RUN_OUTCOMES)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate interrupting the latest load, and report what readers see before and after restart.

    The simulation uses a separate scratch warehouse, seeded with the previous run.
    """
    warehouse = _get_warehouse(spark, None)

    def prepare_load(run: Run) -> star_loads.StarLoad | None:
        with suppress(EmptyRunError):
            return run.load(run.bars(), warehouse)
        return None

    loads = run_concurrently(
        spark, *(partial(prepare_load, run) for run in _list_runs(spark, data_dir)[-2:])
    )
    previous_load, latest_load = [None, None, *loads][-2:]
    if previous_load:
        previous_load.publish()
    if latest_load:
        latest_load.stage_dates()
    stopped_summary = _summarise_served_symbols(warehouse, "stopped")
    if latest_load:
        # Load progress is tracked only in the warehouse, so this resumes from the staged table.
        for _ in ("restart", "rerun"):
            latest_load.publish()
    return stopped_summary.unionByName(
        _summarise_served_symbols(warehouse, "restarted")
    )


def refresh_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run by counting rows at every stage, from responses to the flat view."""
    return runs.count_rows_by_stage(
        *read_tables(spark, data_dir, "responses", "companies")
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Load the star schema twice to show idempotency, then register and summarise its tables."""
    warehouse = _get_warehouse(spark, output_dir)
    companies = dim_company(spark, data_dir)
    for _ in ("load", "reload"):
        star_loads.StarLoad(warehouse, read_bars(spark, data_dir), companies).publish()
    warehouse.register(database)
    summaries = [
        _summarise_table(name, spark.table(f"{database}.{name}"))
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, summaries)


def scan_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the stored fact table, first loading the price history if nothing is stored yet."""
    return (
        _ensure_warehouse_loaded(spark, data_dir, output_dir).read().fact_stock_prices
    )


def append_new_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append the update feed's new trading days to the warehouse, and return the added facts."""
    warehouse = _ensure_warehouse_loaded(spark, data_dir, output_dir)
    last_date_id = star_loads.append_new_dates(
        warehouse, read_table(spark, data_dir, "bar_updates")
    )
    _register_tables(warehouse, output_dir, database)
    new_facts = warehouse.read().dated_facts().filter(col("date_id") > last_date_id)
    return new_facts.select(
        "date_id", "symbol_id", col("date").alias("full_date"), *BAR_VALUES, *MEASURES
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three star schema tables to CSV, then read and join them as a BI tool would."""
    export_dir = f"{resolve_output_dir(spark, output_dir)}/exports"
    registry = read_tables(spark, data_dir, "companies", "sectors")
    tables = star.build_star(read_bars(spark, data_dir), *registry)
    # Cache dim_date first so the facts look up their keys from it. The cached facts are scanned
    # twice for the sort, and once more to count join keys without parsing the exported CSV.
    with persisted(tables.dim_date), persisted(
        tables.fact_stock_prices
    ) as cached_facts:
        star_loads.export_tables(tables, export_dir)
        companies, dates, facts = (
            read_csv(spark, f"{export_dir}/{name}", schema)
            for name, schema in STAR_TABLES.items()
        )
        dated_facts = facts.join(broadcast(dates), "date_id")
        joined = salted_join(
            dated_facts, companies, "symbol_id", "left", counted=cached_facts
        )
    return joined.select(
        "date_id",
        "symbol_id",
        *dates.columns[1:],
        *companies.columns[1:],
        *BAR_VALUES,
        *MEASURES,
    )


def export_flat_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the flat view as CSV sorted by date and symbol, and read it back."""
    path = f"{resolve_output_dir(spark, output_dir)}/exports/flat_view"
    write_csv(flat_view(spark, data_dir), path)
    return read_csv(spark, path, EXPORTS["flat_view"])


def _list_runs(spark: SparkSession, data_dir: str) -> list[Run]:
    """Return all runs, oldest first."""
    responses = read_table(spark, data_dir, "responses")
    companies = dim_company(spark, data_dir)
    return [
        Run(run_date, responses, companies) for run_date in runs.run_dates(responses)
    ]


def _get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(
        spark, Destinations.under(resolve_output_dir(spark, output_dir)).warehouse
    )


def _register_tables(
    warehouse: Warehouse, output_dir: str | None, database: str | None
) -> None:
    """Register in ``database`` if given; unregistered persistent warehouses use the default."""
    if database or (output_dir and not warehouse.databases()):
        warehouse.register(database or DATABASE)


def _ensure_warehouse_loaded(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = _get_warehouse(spark, output_dir)
    if warehouse.load_id() is None:
        bars = read_bars(spark, data_dir)
        companies = dim_company(spark, data_dir)
        star_loads.StarLoad(warehouse, bars, companies).publish()
    return warehouse


def _summarise_served_symbols(warehouse: Warehouse, phase: str) -> DataFrame:
    if warehouse.load_id() is None:
        served_bars = create_small_dataframe(
            warehouse.spark, [], "symbol STRING, date DATE"
        )
    else:
        served_bars = warehouse.read().joined()
    return served_bars.groupBy(lit(phase).alias("phase"), "symbol").agg(
        count("*").alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _summarise_table(name: str, df: DataFrame) -> DataFrame:
    key_columns = [col(key) for key in ("date_id", "symbol_id") if key in df.columns]
    return df.agg(
        lit(name).alias("table_name"),
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("n_rows"),
        count_if(sum(key_columns).isNull()).alias("n_null_ids"),
    )
