"""The five standard reports.

Each takes ``bars`` (a date, values and measures) and ``companies`` (symbol, name and, where
needed, sector). The join key ``key`` is the symbol for input tables, or ``symbol_id`` for a
stored star schema. Bars are aggregated per company before the join, so only aggregates are
shuffled. Bars without a matching company are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, month, year

from quotemill.functions.means import pooled_mean, rounded_mean, tally
from quotemill.operators.groups import filter_to_group_max
from quotemill.operators.star import Star


def latest_date(bars: DataFrame) -> Column:
    """Return the latest bar date as a scalar subquery."""
    return bars.agg(F.max("date")).scalar()


def filter_to_latest_date(bars: DataFrame) -> DataFrame:
    """Filter to the table's latest date, which is collected first to enable data skipping."""
    return bars.filter(col("date") == bars.agg(F.max("date")).first()[0])


def latest_close(
    bars: DataFrame, companies: DataFrame, key: str = "symbol"
) -> DataFrame:
    """Return each company's close on the latest date, highest first, excluding stale companies."""
    return _closes(filter_to_latest_date(bars).join(companies, key))


def compute_monthly_means(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Compute counts, mean percent change and mean close per key and calendar month."""
    return bars.groupBy(
        key, year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("n_bars"),
        count("daily_change_pct").alias("n_returns"),
        rounded_mean(col("daily_change_pct"), 3).alias("avg_daily_return_pct"),
        rounded_mean(col("close"), 2).alias("avg_close"),
    )


def monthly_returns(
    bars: DataFrame, companies: DataFrame, key: str = "symbol"
) -> DataFrame:
    """Return each company's mean daily percent change (not compounded) and mean close per month."""
    return (
        compute_monthly_means(bars, key)
        .join(companies, key)
        .select("symbol", "year", "month", "avg_daily_return_pct", "avg_close")
        .orderBy("symbol", "year", "month")
    )


def compute_volatility_stats(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Compute the mean range, mean absolute percent change and maximum range per key."""
    return bars.groupBy(key).agg(
        rounded_mean(col("daily_range"), 2).alias("avg_daily_range"),
        rounded_mean(F.abs("daily_change_pct"), 2).alias("avg_abs_change_pct"),
        F.max("daily_range").alias("max_single_day_range"),
    )


def volatility_ranking(
    bars: DataFrame, companies: DataFrame, key: str = "symbol"
) -> DataFrame:
    """Rank companies by mean absolute daily percent change, most volatile first."""
    volatility_stats = compute_volatility_stats(bars, key)
    return (
        volatility_stats.join(companies, key)
        .select("symbol", "company_name", *volatility_stats.drop(key).columns)
        .orderBy(desc_nulls_last("avg_abs_change_pct"), "symbol")
    )


def best_day(bars: DataFrame, companies: DataFrame, key: str = "symbol") -> DataFrame:
    """Return all days tied for each company's highest percent change, even if it is negative."""
    return (
        filter_to_group_max(bars, [key], "daily_change_pct")
        .join(companies, key)
        .select(
            "symbol",
            col("date").alias("best_day"),
            col("daily_change_pct").alias("pct_gain"),
        )
        .orderBy(desc("pct_gain"), "symbol", "best_day")
    )


def company_partial_aggregates() -> list[Column]:
    """Return the per-company partial aggregates used by :func:`compute_sector_means`."""
    return [
        count("*").alias("n_bars"),
        tally(col("daily_change_pct")).alias("returns"),
        tally(col("close")).alias("closes"),
    ]


def compute_sector_means(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates, one row per sector and company, into bar-weighted sector means."""
    return partial_aggs.groupBy("sector").agg(
        count("*").alias("num_companies"),
        F.sum("n_bars").alias("n_bars"),
        pooled_mean(col("returns"), 3).alias("avg_daily_return_pct"),
        pooled_mean(col("closes"), 2).alias("avg_close_price"),
    )


def sector_performance(
    bars: DataFrame, companies: DataFrame, key: str = "symbol"
) -> DataFrame:
    """Rank sectors by mean daily percent change, with their company count and mean close."""
    partial_aggs = (
        bars.groupBy(key).agg(*company_partial_aggregates()).join(companies, key)
    )
    return (
        compute_sector_means(partial_aggs)
        .drop("n_bars")
        .orderBy(desc_nulls_last("avg_daily_return_pct"), "sector")
    )


def build_standard_reports(star: Star) -> dict[str, DataFrame]:
    """Build all five reports, keyed by name, from the stored measures of one load."""
    reports = {"latest_close": _closes(star.latest_day().joined())}
    for report in (monthly_returns, volatility_ranking, best_day, sector_performance):
        reports[report.__name__] = report(
            star.dated_facts(), star.dim_company, key="symbol_id"
        )
    return reports


def _closes(company_bars: DataFrame) -> DataFrame:
    return company_bars.select(
        "symbol",
        "company_name",
        col("date").alias("latest_date"),
        col("close").alias("latest_close"),
    ).orderBy(desc_nulls_last("latest_close"), "symbol")
