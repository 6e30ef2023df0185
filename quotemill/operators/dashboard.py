"""Datasets for the dashboard's charts, cards and tables."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_format,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    shiftrightunsigned,
    trunc,
    when,
    xxhash64,
)

from quotemill.functions.means import rounded_mean
from quotemill.operators.ordering import with_global_rank
from quotemill.operators.reports import compute_volatility_stats, latest_date
from quotemill.operators.star import filter_registered
from quotemill.sources.scratch import checkpoint_to_parquet

Months = Collection[tuple[int, int]]

_SAMPLE_BUCKET_BITS = 13


def close_series(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return closing prices for registered companies, ordered by date and symbol."""
    return (
        filter_registered(bars, companies)
        .select("date", "symbol", "close")
        .orderBy("date", "symbol")
    )


def get_latest_months(bars: DataFrame, count: int) -> Months:
    """Return the latest ``count`` (year, month) pairs that have at least one bar."""
    months = bars.select(trunc("date", "month").alias("start")).distinct()
    return [
        (start.year, start.month)
        for (start,) in months.orderBy(desc("start")).take(count)
    ]


def return_by_company(
    bars: DataFrame, companies: DataFrame, selections: Mapping[str, Months | None]
) -> DataFrame:
    """Compute each company's mean daily percent change for each named selection of months.

    A selection is a collection of (year, month) pairs, or None for all months. All selections are
    computed in a single pass over the bars.
    """
    labels = [when(_is_in_months(months), name) for name, months in selections.items()]
    means = _compute_mean_returns(bars, array(*labels))
    return means.join(companies, "symbol").select(*means.columns)


def latest_close_kpi(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest close, flagged as stale if any symbol has a later bar."""
    latest_bars = bars.groupBy("symbol").agg(
        F.max("date").alias("latest_date"),
        max_by("close", "date").alias("latest_close"),
    )
    is_stale = (col("latest_date") < latest_date(bars)).alias("is_stale")
    return latest_bars.join(companies, "symbol").select(
        "symbol", "company_name", "latest_date", "latest_close", is_stale
    )


def range_ranking(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank companies by descending mean daily range, with gaps after ties and nulls last."""
    columns = ["symbol", "company_name", "avg_daily_range"]
    means = compute_volatility_stats(bars).join(companies, "symbol").select(*columns)
    sort_order = [desc_nulls_last("avg_daily_range"), "symbol"]
    return with_global_rank(means, "avg_daily_range", sort_order, "range_rank")


def build_dashboard_datasets(flat_view: DataFrame) -> dict[str, DataFrame]:
    """Build all four named datasets from the flat view, with returns per month and overall."""
    companies = checkpoint_to_parquet(
        flat_view.select("symbol", "company_name").distinct()
    )
    periods = array(lit("all"), date_format("date", "yyyy-MM"))
    return {
        "close_series": close_series(flat_view, companies),
        "return_by_company": _compute_mean_returns(flat_view, periods),
        "latest_close_kpi": latest_close_kpi(flat_view, companies),
        "range_ranking": range_ranking(flat_view, companies),
    }


def build_stratified_sample(
    sector_bars: DataFrame,
    downsample_factor: int = 100,
    min_samples: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Build a deterministic weighted sample with an exact quota of bars per sector and month.

    The bars with the lowest key hashes in each stratum are selected. To avoid sorting a whole
    stratum, hashes are counted in buckets. The counts determine each bucket's quota, and only
    buckets with a positive quota are ranked. Hashes beyond twice the sampling fraction share one
    overflow bucket, which only small strata ever sample from.
    """
    stratum_keys = ["sector", "month"]
    key_hash = xxhash64(lit(seed), "symbol", "date")
    overflow_bucket = lit(2 * 2**_SAMPLE_BUCKET_BITS // downsample_factor)
    bucket = least(
        shiftrightunsigned(key_hash, 64 - _SAMPLE_BUCKET_BITS), overflow_bucket
    )
    hashed_bars = sector_bars.withColumns(
        {"month": trunc("date", "month"), "draw": key_hash, "bucket": bucket}
    )

    stratum_window = Window.partitionBy(*stratum_keys).orderBy("bucket")
    size = F.sum("count").over(Window.partitionBy(*stratum_keys))
    quota = greatest(ceil(size / downsample_factor), least(size, lit(min_samples)))
    preceding_count = F.sum("count").over(stratum_window) - col("count")
    bucket_quotas = checkpoint_to_parquet(
        hashed_bars.groupBy(*stratum_keys, "bucket")
        .count()
        .withColumns({"places": quota - preceding_count, "weight": size / quota})
        .filter(col("places") > 0)
    )

    bucket_window = Window.partitionBy(*stratum_keys, "bucket").orderBy(
        "draw", "symbol", "date"
    )
    return (
        hashed_bars.join(bucket_quotas, [*stratum_keys, "bucket"])
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place") <= col("places"))
        .select("symbol", "date", "sector", "close", "volume", "weight")
    )


def _compute_mean_returns(bars: DataFrame, selections: Column) -> DataFrame:
    return (
        bars.withColumn("selection", explode(selections))
        .filter(col("selection").isNotNull())
        .groupBy("selection", "symbol")
        .agg(
            F.count("*").alias("n_bars"),
            rounded_mean(col("daily_change_pct"), 3).alias("avg_daily_return_pct"),
        )
    )


def _is_in_months(months: Months | None) -> Column:
    if months is None:
        return lit(True)
    return trunc("date", "month").isin([date(year, month, 1) for year, month in months])
