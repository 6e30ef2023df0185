"""Serve reports, exports, dashboard datasets and catalog tables from a persisted warehouse.

If ``output_dir`` already contains a warehouse, ``report_stored_warehouse`` and ``serve_dashboard``
read no input tables and leave it unchanged. Otherwise they first build one from the latest run.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from quotemill.loads.refresh import Destinations, EmptyRunError, Run, refresh_star
from quotemill.loads.star import StarLoad, append_new_dates, export_star, write_reports
from quotemill.operators.dashboard import build_dashboard_datasets
from quotemill.operators.runs import get_latest_run_date
from quotemill.operators.star import Star
from quotemill.plans.warehouse import dim_company
from quotemill.schemas import EXPORTS, STAR_TABLES
from quotemill.session import create_small_dataframe
from quotemill.sources.outputs import read_csv
from quotemill.sources.scratch import resolve_output_dir, checkpoint_to_parquet
from quotemill.sources.tables import read_bars, read_table
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_stored_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the warehouse's five standard reports and return their measures in long format."""
    places = Destinations.under(resolve_output_dir(spark, output_dir))
    reports = write_reports(
        _get_or_refresh_star(spark, data_dir, places), places.reports
    )
    period_cols = {
        "latest_close": col("latest_date"),
        "monthly_returns": format_string("%04d-%02d", "year", "month"),
        "best_day": col("best_day"),
    }

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        subject_col = df[0].alias("subject")
        period_col = _period(period_cols.get(name))
        measure_cols = [
            column for column, dtype in df.dtypes if dtype in ("double", "bigint")
        ]
        return df.unpivot(
            [lit(name).alias("report"), subject_col, period_col],
            measure_cols,
            "measure",
            "value",
        )

    return reduce(DataFrame.unionByName, map(unpivot_report, reports, reports.values()))


def serve_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse as CSV and build the dashboard datasets from that export."""
    places = Destinations.under(resolve_output_dir(spark, output_dir))
    row_counts = export_star(
        _get_or_refresh_star(spark, data_dir, places), places.exports
    )
    log.info("exported rows %s", row_counts)
    flat_view = read_csv(spark, f"{places.exports}/flat_view", EXPORTS["flat_view"])
    # CSV reads empty strings back as null. Symbols are never null, so restore the empty string.
    datasets = build_dashboard_datasets(
        checkpoint_to_parquet(flat_view.fillna({"symbol": ""}))
    )
    dataset_cols = {
        "close_series": (col("date"), "close"),
        "return_by_company": (col("selection"), "avg_daily_return_pct"),
        "latest_close_kpi": (col("latest_date"), "latest_close"),
        "range_ranking": (None, "avg_daily_range", "range_rank"),
    }

    def project_dataset(name: str) -> DataFrame:
        period_col, value_col, *rank_cols = dataset_cols[name]
        key_cols = lit(name).alias("dataset"), "symbol", _period(period_col)
        return datasets[name].select(
            *key_cols, col(value_col).alias("value"), *rank_cols
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(project_dataset, dataset_cols),
    )


def serve_named_tables(
    spark: SparkSession, data_dir: str, database: str = "quotemill_rehearsal"
) -> DataFrame:
    """Run a trial load, append and refresh, querying the catalog tables after each phase.

    Uses an isolated warehouse and database.
    """
    places = Destinations.under(resolve_output_dir(spark, None))
    warehouse = Warehouse(spark, places.warehouse)

    StarLoad(
        warehouse, read_bars(spark, data_dir), dim_company(spark, data_dir)
    ).publish()
    warehouse.register(database)
    loaded = _query_named_tables(spark, database, "loaded")
    append_new_dates(warehouse, read_table(spark, data_dir, "bar_updates"))
    appended = _query_named_tables(spark, database, "appended")
    _refresh_from_latest_run(spark, data_dir, places)
    return loaded.union(appended).union(
        _query_named_tables(spark, database, "refreshed")
    )


def _refresh_from_latest_run(
    spark: SparkSession, data_dir: str, places: Destinations
) -> None:
    responses = read_table(spark, data_dir, "responses")
    run = Run(get_latest_run_date(responses), responses, dim_company(spark, data_dir))
    try:
        refresh_star(run, places)
    except EmptyRunError as exc:
        log.warning("%s; the warehouse stays as it is", exc)


def _get_or_refresh_star(
    spark: SparkSession, data_dir: str, places: Destinations
) -> Star:
    """Return the published star schema, falling back to the latest run, then to empty tables."""
    warehouse = Warehouse(spark, places.warehouse)
    if warehouse.load_id() is None:
        _refresh_from_latest_run(spark, data_dir, places)
    if warehouse.load_id() is None:
        return Star(
            *(
                create_small_dataframe(spark, [], schema)
                for schema in STAR_TABLES.values()
            )
        )
    return warehouse.read()


def _query_named_tables(spark: SparkSession, database: str, phase: str) -> DataFrame:
    """Summarize bars per symbol in one statement, so all three tables come from the same load."""
    return spark.sql(
        f"""SELECT :phase AS phase, symbol, count(*) AS n_bars, min(full_date) AS first_date,
            max(full_date) AS last_date, max_by(close, full_date) AS last_close
        FROM {database}.fact_stock_prices
        JOIN {database}.dim_date USING (date_id) JOIN {database}.dim_company USING (symbol_id)
        GROUP BY symbol""",
        {"phase": phase},
    )


def _period(value: Column | None) -> Column:
    return (lit("all") if value is None else value.cast("string")).alias("period")
