"""Build the star schema: a fact table of bars with company and date dimensions.

The date dimension has at most one row per calendar day, so it is numbered in a single task and
broadcast. The company registry grows with the market, so it is numbered in parallel and has no
broadcast hint: Spark broadcasts it only if its measured size is below the session's threshold.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, row_number

from quotemill.functions.dates import calendar_attributes
from quotemill.operators.ordering import with_global_row_number
from quotemill.schemas import BAR_VALUES, MEASURES

UNKNOWN_SECTOR = "Unknown"


class Star(NamedTuple):
    """The fact and dimension tables of one load. Surrogate keys are valid only within that load."""

    dim_company: DataFrame
    dim_date: DataFrame
    fact_stock_prices: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return self._asdict()

    def dated_facts(self) -> DataFrame:
        """Join the facts to the date dimension, adding ``date`` and its calendar attributes."""
        dates = self.dim_date.withColumnRenamed("full_date", "date")
        return self.fact_stock_prices.join(broadcast(dates), "date_id")

    def latest_day(self) -> "Star":
        """Return a copy with only the latest date's facts, filtered by ``date_id`` for pushdown."""
        is_latest = col("date_id") == self.dim_date.agg(F.max("date_id")).first()[0]
        return self._replace(fact_stock_prices=self.fact_stock_prices.filter(is_latest))

    def joined(self) -> DataFrame:
        """Inner join the facts to both dimensions, keeping all columns."""
        return self.dated_facts().join(self.dim_company, "symbol_id")


def filter_registered(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the rows whose symbol is in the registry."""
    return df.join(companies, "symbol", "left_semi")


def sector_or_unknown() -> Column:
    """Return the ``sector`` column with nulls replaced by the default label."""
    return coalesce("sector", lit(UNKNOWN_SECTOR)).alias("sector")


def with_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each symbol's ``sector``, or 'Unknown' if it has none."""
    return df.join(sectors, "symbol", "left").withColumn("sector", sector_or_unknown())


def assign_company_keys(companies: DataFrame) -> DataFrame:
    """Add the surrogate key ``symbol_id``, numbered from 1 in registry order."""
    return with_global_row_number(companies, ["list_position"], "symbol_id")


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return the distinct trading dates with a sequential ``date_id`` starting at 1."""
    date_id = row_number().over(Window.orderBy("date")).cast("bigint")
    return bars.select("date").distinct().select(date_id.alias("date_id"), "date")


def collect_trading_dates(bars: DataFrame) -> list[date]:
    """Collect the distinct trading dates to the driver, in ascending order."""
    return sorted(row[0] for row in bars.select("date").distinct().collect())


def dim_company(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Build the company dimension: one row per registered company, even if it has no bars."""
    return _build_company_dimension(assign_company_keys(companies), sectors)


def dim_date(bars: DataFrame, after_id: int = 0) -> DataFrame:
    """Build the date dimension: one row per trading day, with IDs starting at ``after_id + 1``."""
    dates = build_trading_calendar(bars).select(
        (col("date_id") + after_id).alias("date_id"), col("date").alias("full_date")
    )
    return dates.withColumns(calendar_attributes(col("full_date")))


def with_symbol_id(bars: DataFrame, keyed_companies: DataFrame) -> DataFrame:
    """Add ``symbol_id``, which is null for unregistered symbols."""
    return bars.join(keyed_companies.select("symbol", "symbol_id"), "symbol", "left")


def with_date_id(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``date_id``, which is null for dates missing from the date dimension."""
    date_keys = dates.select(col("full_date").alias("date"), "date_id")
    return bars.join(broadcast(date_keys), "date", "left")


def fact_stock_prices(
    bars: DataFrame, keyed_companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the fact table: one row per bar with surrogate keys, OHLCV values and measures."""
    keyed_bars = with_date_id(with_symbol_id(bars, keyed_companies), dates)
    return keyed_bars.select("date_id", "symbol_id", *BAR_VALUES, *MEASURES)


def build_star(bars: DataFrame, companies: DataFrame, sectors: DataFrame) -> Star:
    """Build the fact and dimension tables for ``bars`` without writing them."""
    # Look up company keys before the join with sectors, while Spark can still estimate their size.
    keyed_companies = assign_company_keys(companies)
    dates = dim_date(bars)
    return Star(
        _build_company_dimension(keyed_companies, sectors),
        dates,
        fact_stock_prices(bars, keyed_companies, dates),
    )


def flat_view(company_bars: DataFrame) -> DataFrame:
    """Build the denormalized 16-column dashboard view, sorted by date and symbol.

    ``company_bars`` must already include the company name and sector.
    """
    # A global sort evaluates its input twice and shuffles all of it, so add calendar columns after.
    return (
        company_bars.orderBy("date", "symbol")
        .withColumns(calendar_attributes(col("date")))
        .select(
            *("date", "symbol", "company_name", "sector"),
            *("year", "month", "quarter", "day_of_week"),
            *BAR_VALUES,
            *MEASURES,
        )
    )


def _build_company_dimension(
    keyed_companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    enriched = with_sector(keyed_companies, sectors)
    return enriched.select("symbol_id", "symbol", "company_name", "sector")
