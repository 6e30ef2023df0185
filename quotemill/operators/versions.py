"""Deduplicate, compare and aggregate the bar versions in the update feed.

Polling is unbounded, so the feed can be heavily skewed towards one symbol or even one bar. These
operators never sort a hot key's rows in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quotemill.functions.dates import floor_to_minutes
from quotemill.operators.groups import newest
from quotemill.operators.ordering import SkewAwareWindow
from quotemill.schemas import BAR_VALUES, PRICES, UPDATE_ORDER

BAR_KEY = ("symbol", "trade_date")


def newest_versions(updates: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each bar."""
    return newest(updates, BAR_KEY, UPDATE_ORDER)


def get_latest_entries(extract_bars: DataFrame) -> DataFrame:
    """Return the latest backfill entry for each bar, with ``date`` renamed to ``trade_date``."""
    return newest(
        extract_bars.withColumnRenamed("date", "trade_date"), BAR_KEY, ["entry_id"]
    )


def union_history_and_feed(price_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the history and the feed, numbering rows per symbol with each day's stored bar first."""
    combined = price_bars.withColumn("source", lit("price_bars")).unionByName(
        updates.drop("received_at").withColumn("source", lit("bar_updates")),
        allowMissingColumns=True,
    )
    order_by = ["trade_date", asc_nulls_first("fetched_at"), "update_id"]
    numbered = SkewAwareWindow(combined, ["symbol"]).scan(
        combined, order_by, totals={"seq": lit(1)}
    )
    return numbered.select(
        "symbol", "seq", "source", "trade_date", "update_id", "fetched_at", *BAR_VALUES
    )


def build_revision_log(updates: DataFrame) -> DataFrame:
    """Return one row per version that differs from the previous one, listing the changed fields."""
    versions = SkewAwareWindow(updates, BAR_KEY).scan(
        updates.drop("received_at"),
        UPDATE_ORDER,
        totals={"version": lit(1)},
        preceding={"previous": struct("update_id", *BAR_VALUES)},
        distinct=True,
    )
    previous = col("previous")
    changed_fields = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in BAR_VALUES
    ]
    revisions = versions.filter(col("version") > 1).select(
        "update_id",
        *BAR_KEY,
        "version",
        previous["update_id"].alias("previous_update_id"),
        previous["close"].alias("previous_close"),
        "close",
        concat_ws(",", *changed_fields).alias("changed_fields"),
        (_fetch_day() > col("trade_date")).alias("is_restatement"),
    )
    return revisions.filter(col("changed_fields") != "")


def build_hourly_bars(updates: DataFrame) -> DataFrame:
    """Resample closes polled on their trade date into hourly OHLCV bars per symbol.

    Polled volume is cumulative within a day, so hourly volume is the increase in that total.
    """
    sort_key = struct(*UPDATE_ORDER)
    hourly_bars = (
        updates.filter((_fetch_day() == col("trade_date")) & (col("close") > 0))
        .groupBy(*BAR_KEY, floor_to_minutes(col("fetched_at"), 60).alias("hour_start"))
        .agg(
            min_by("close", sort_key).alias("open"),
            F.max("close").alias("high"),
            F.min("close").alias("low"),
            max_by("close", sort_key).alias("close"),
            F.max(greatest("volume", lit(0))).alias("total"),
        )
    )
    intraday_window = Window.partitionBy(*BAR_KEY).orderBy("hour_start")
    volume = col("total") - lag("total", default=0).over(intraday_window)
    return hourly_bars.withColumn("total", F.max("total").over(intraday_window)).select(
        "symbol", "hour_start", *PRICES, volume.alias("volume")
    )


def compute_feed_latency(updates: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Compute delivery latency and counts of duplicate and late updates per fetch date."""
    deliveries = updates.groupBy("update_id", "fetched_at", "received_at").count()
    delay = (col("received_at") - col("fetched_at")).cast("bigint")
    return deliveries.groupBy(_fetch_day().alias("date")).agg(
        count("*").alias("n_updates"),
        F.sum(col("count") - 1).alias("n_repeats"),
        count_if(delay > late_after_seconds).alias("n_late"),
        avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _fetch_day() -> Column:
    return col("fetched_at").cast("date")
