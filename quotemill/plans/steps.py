"""Individual refresh and report steps, each applied to a full table.

Use these to inspect the intermediate rows after a given step when debugging a result. They run
the same operators as the full jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, desc_nulls_last, size

from quotemill.functions import dates, means, measures
from quotemill.functions import documents as json
from quotemill.loads.star import sort_for_export
from quotemill.operators import reports, responses, runs, star
from quotemill.operators.groups import filter_to_group_max
from quotemill.schemas import BAR_VALUES, MEASURES, PRICES
from quotemill.sources.tables import (
    read_bars,
    read_bars_and_tables,
    read_table,
    read_tables,
)


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response ID and entry count of each symbol's latest document."""
    return _count_entries(
        responses.get_latest_documents(read_table(spark, data_dir, "responses"))
    )


def drop_empty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out documents whose time series is missing or empty."""
    return _count_entries(_read_documents(spark, data_dir)).filter(col("n_entries") > 0)


def unnest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document into one row per distinct date key, including invalid keys."""
    entries = responses.explode_entries(_read_documents(spark, data_dir))
    return entries.select("response_id", "date_text")


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's five string fields under normalised names, before casting."""
    entries = responses.explode_entries(_read_documents(spark, data_dir))
    return entries.select("response_id", "date_text", *responses.VALUE_TEXT_COLUMNS)


def tag_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested symbol assigned to each bar and the symbol from its metadata."""
    meta_symbol = json.parse_metadata(col("body"))[json.METADATA_FIELDS["meta_symbol"]]
    bars = responses.document_bars(
        _read_documents(spark, data_dir).withColumn("meta_symbol", meta_symbol)
    )
    return bars.select("response_id", "date", "symbol", "meta_symbol")


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed prices from the backfill extracts."""
    return _parse_text_columns(spark, data_dir, *PRICES)


def parse_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed volumes from the backfill extracts."""
    return _parse_text_columns(spark, data_dir, "volume")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed dates from the backfill extracts."""
    return _parse_text_columns(spark, data_dir, "date")


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's change from open to close."""
    return read_bars(spark, data_dir).select(
        "symbol", "date", "open", "close", "daily_change"
    )


def daily_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's rounded change as a percentage of its open."""
    bars = read_bars(spark, data_dir)
    return bars.select("symbol", "date", "open", "daily_change", "daily_change_pct")


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's range from low to high."""
    return read_bars(spark, data_dir).select(
        "symbol", "date", "high", "low", "daily_range"
    )


def abs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's absolute percent change, which the volatility ranking averages."""
    abs_change_pct = F.abs("daily_change_pct").alias("abs_change_pct")
    return read_bars(spark, data_dir).select("symbol", "date", abs_change_pct)


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each close to cents using measure rounding (half to even, on doubles)."""
    rounded = measures.round_measure(col("close")).alias("rounded")
    return read_bars(spark, data_dir).select("symbol", "date", "close", rounded)


def round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each close to cents using report rounding (half away from zero)."""
    rounded = means.round_report(col("close"), 2).alias("rounded")
    return read_bars(spark, data_dir).select("symbol", "date", "close", rounded)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which any symbol has a bar."""
    return date_keys(spark, data_dir).select("date")


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each trading day."""
    return star.build_trading_calendar(read_bars(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day of each trading day."""
    return _select_date_attributes(spark, data_dir, "year", "month", "day")


def date_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar quarter of each trading day."""
    return _select_date_attributes(spark, data_dir, "quarter")


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each trading day."""
    return _select_date_attributes(spark, data_dir, "day_of_week")


def is_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trading days that fall on the last calendar day of a month."""
    return _select_date_attributes(spark, data_dir, "is_month_end")


def format_export_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trading day using the CSV export date format."""
    formatted_date = date_format("full_date", dates.EXPORT_DATE_FORMAT)
    return _select_date_attributes(spark, data_dir).withColumn(
        "exported", formatted_date
    )


def company_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked symbols in registry order, with their names and sectors."""
    registry = star.with_sector(*read_tables(spark, data_dir, "companies", "sectors"))
    return registry.orderBy("list_position")


def lookup_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each company's sector."""
    registry = star.with_sector(*read_tables(spark, data_dir, "companies", "sectors"))
    return registry.select("symbol", "sector")


def company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's surrogate key, derived from its registry position."""
    return star.assign_company_keys(
        read_table(spark, data_dir, "companies").drop("company_name")
    )


def lookup_symbol_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each bar's company key, which is null for an unregistered symbol."""
    keyed_bars = star.with_symbol_id(
        read_bars(spark, data_dir), company_keys(spark, data_dir)
    )
    return keyed_bars.select("symbol", "date", "symbol_id")


def lookup_date_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each bar's date key."""
    bars = read_bars(spark, data_dir)
    return star.with_date_id(bars, star.dim_date(bars)).select(
        "symbol", "date", "date_id"
    )


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each bar onto the fact schema: two keys, OHLCV values and three measures."""
    return _build_star_from_inputs(spark, data_dir).fact_stock_prices


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the facts in export order: by company, then ascending date."""
    return sort_for_export("fact_stock_prices", project_fact(spark, data_dir))


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each run is loadable; a refresh requires at least one bar."""
    counts = runs.count_rows_by_stage(
        *read_tables(spark, data_dir, "responses", "companies")
    )
    return counts.filter(col("stage") == "fact_stock_prices").select(
        "run_date",
        col("n_rows").alias("n_bars"),
        (col("n_rows") > 0).alias("is_loadable"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table and the flat view, built from the price history."""
    tables = _build_star_from_inputs(spark, data_dir)
    return runs.row_counts({**tables.tables(), "flat_view": tables.joined()})


def join_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to the company dimension, adding symbol, name and sector."""
    tables = _build_star_from_inputs(spark, data_dir)
    return tables.fact_stock_prices.join(tables.dim_company, "symbol_id")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to both dimensions, keeping the surrogate and natural keys."""
    joined = _build_star_from_inputs(spark, data_dir).joined()
    return joined.select(
        "date_id", "symbol_id", "date", "symbol", "sector", *BAR_VALUES, *MEASURES
    )


def max_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of date of the latest-close report."""
    return spark.range(1).select(
        reports.latest_date(read_bars(spark, data_dir)).alias("date")
    )


def filter_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars for the latest date, including unregistered symbols."""
    return reports.filter_to_latest_date(read_bars(spark, data_dir))


def semi_join_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with each symbol's highest percent change, including unregistered symbols."""
    return filter_to_group_max(
        read_bars(spark, data_dir), ["symbol"], "daily_change_pct"
    )


def grouped_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly means and bar counts for each symbol."""
    return reports.compute_monthly_means(read_bars(spark, data_dir))


def grouped_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily range for each symbol."""
    return reports.compute_volatility_stats(read_bars(spark, data_dir)).select(
        "symbol", "max_single_day_range"
    )


def grouped_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct companies with bars in each sector."""
    bars, companies, sectors = read_bars_and_tables(
        spark, data_dir, "companies", "sectors"
    )
    partial_aggs = bars.groupBy("symbol").agg(*reports.company_partial_aggregates())
    sector_means = reports.compute_sector_means(
        star.with_sector(star.filter_registered(partial_aggs, companies), sectors)
    )
    return sector_means.select("sector", "num_companies", "n_bars")


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all bars by descending percent change, nulls last."""
    changes = read_bars(spark, data_dir).select("symbol", "date", "daily_change_pct")
    return changes.orderBy(desc_nulls_last("daily_change_pct"), "symbol", "date")


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all bars in flat view order: by date, then symbol."""
    return read_bars(spark, data_dir).orderBy("date", "symbol")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_distinct_documents(read_table(spark, data_dir, "responses"))


def _count_entries(documents: DataFrame) -> DataFrame:
    n_entries = size(json.date_keys(col("body"))).cast("bigint")
    return documents.select(
        "symbol", "response_id", "run_date", n_entries.alias("n_entries")
    )


def _parse_text_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    typed_bars = responses.with_typed_values(read_table(spark, data_dir, "text_bars"))
    return typed_bars.select("entry_id", *(f"{name}_text" for name in names), *names)


def _select_date_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return star.dim_date(read_bars(spark, data_dir)).select("full_date", *attributes)


def _build_star_from_inputs(spark: SparkSession, data_dir: str) -> star.Star:
    return star.build_star(
        *read_bars_and_tables(spark, data_dir, "companies", "sectors")
    )
