"""Streaming jobs on the feed of bar updates."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    dayofmonth,
    inline,
    lag,
    lit,
    make_date,
    struct,
    trunc,
    when,
)

from quotemill.functions.dates import floor_to_minutes, seconds
from quotemill.functions.measures import daily_measures
from quotemill.operators.groups import newest
from quotemill.operators.reports import compute_monthly_means
from quotemill.operators.skew import salted_join
from quotemill.operators.star import with_sector
from quotemill.operators.versions import BAR_KEY
from quotemill.schemas import MEASURES, MEASURES_DDL, UPDATE_ORDER
from quotemill.sources.incremental import AppendTable, MergedTable, TimePartitioning
from quotemill.sources.scratch import persisted, checkpoint_to_parquet
from quotemill.streaming.job import StreamJob, SummaryTable

_FETCH_DAY_PARTITIONING = TimePartitioning("day", "fetched_at")


class EnrichedUpdates(StreamJob):
    """Deduplicate updates and enrich them with their sector and daily measures."""

    _SCHEMA = (
        "update_id BIGINT, symbol STRING, trade_date DATE, is_registered BOOLEAN, sector STRING, "
        f"close DOUBLE, {MEASURES_DDL}, fetched_at TIMESTAMP_NTZ"
    )

    def __init__(
        self, spark: SparkSession, root: str, companies: DataFrame, sectors: DataFrame
    ):
        super().__init__(root)
        self._registry = with_sector(companies.select("symbol"), sectors)
        self._updates = AppendTable(
            spark, f"{root}/updates", self._SCHEMA, _FETCH_DAY_PARTITIONING
        )

    @cached_property
    def _sectors(self) -> DataFrame:
        """Symbol-to-sector lookup table, materialized once and reused across micro-batches."""
        return checkpoint_to_parquet(self._registry)

    def transform(self, feed: DataFrame) -> DataFrame:
        return _select_version_measures(feed, "close", *MEASURES).dropDuplicates(
            ["update_id"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            joined = salted_join(batch, self._sectors, "symbol", "left")
            enriched = joined.withColumn("is_registered", col("sector").isNotNull())
            self._updates.append(enriched, batch_id)

    def current(self) -> DataFrame:
        return self._updates.read().drop("fetched_at")


class LatestCloses(StreamJob):
    """Track each company's latest close, ignoring corrections to earlier trade dates."""

    _SCHEMA = (
        "symbol STRING, latest_date DATE, latest_close DOUBLE, fetched_at TIMESTAMP_NTZ, "
        "update_id BIGINT"
    )

    def __init__(self, spark: SparkSession, root: str, companies: DataFrame):
        super().__init__(root)
        self._companies = companies.select("symbol", "company_name")
        keep_latest = partial(
            newest, keys=["symbol"], order=["latest_date", *UPDATE_ORDER]
        )
        self._closes = MergedTable(
            spark, f"{root}/closes", self._SCHEMA, ["symbol"], keep_latest
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        closes = feed.select(*BAR_KEY, "close", *UPDATE_ORDER).filter(
            col("close").isNotNull()
        )
        return closes.withColumnsRenamed(
            {"trade_date": "latest_date", "close": "latest_close"}
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._closes.merge(batch)

    def current(self) -> DataFrame:
        return self._companies.join(self._closes.read(), "symbol")


class MonthlyReturns(StreamJob):
    """Compute monthly means over the latest version of every bar.

    The state store has one row per symbol and month, holding the latest version for each day.
    A micro-batch recomputes the means only for the groups that received updates.
    """

    _REPORT = (
        "symbol STRING, month_start DATE, year INT, month INT, n_days BIGINT, "
        "avg_daily_return_pct DOUBLE, avg_close DOUBLE"
    )
    _GROUP = ("symbol", "month_start")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        by_month = TimePartitioning("month", "month_start")
        self._report = SummaryTable(
            spark, f"{root}/report", self._REPORT, self._GROUP, by_month
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        version = struct(*UPDATE_ORDER, "close", "daily_change_pct")
        latest_per_day = [
            F.max(when(col("day") == day, version)) for day in range(1, 32)
        ]
        return (
            _select_version_measures(feed, "close", "daily_change_pct")
            .withColumn("day", dayofmonth("trade_date"))
            .groupBy("symbol", trunc("trade_date", "month").alias("date"))
            .agg(array_compact(array(*latest_per_day)).alias("bars"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        means = (
            compute_monthly_means(batch.select("symbol", "date", inline("bars")))
            .withColumnRenamed("n_bars", "n_days")
            .withColumn("month_start", make_date("year", "month", lit(1)))
        )
        self._report.renew(means, as_of=batch_id)

    def current(self) -> DataFrame:
        return self._report.read().drop("month_start")


class MoveAlerts(StreamJob):
    """Raise one alert per bar that moved at least ``threshold`` percent from its open.

    Each alert also tracks the bar's latest change. The triggering version may arrive late, so the
    state store includes bars without alerts. Only alerts are written, keeping their table small.
    """

    _SCHEMA = (
        "symbol STRING, trade_date DATE, "
        "alert STRUCT<alert_at: TIMESTAMP_NTZ, update_id: BIGINT, alert_pct: DOUBLE>, "
        "newest STRUCT<fetched_at: TIMESTAMP_NTZ, update_id: BIGINT, last_pct: DOUBLE>"
    )

    def __init__(self, spark: SparkSession, root: str, threshold: float = 5.0):
        super().__init__(root)
        self._threshold = threshold
        self._alerts = MergedTable(
            spark, f"{root}/alerts", self._SCHEMA, BAR_KEY, self._per_bar
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        pct = col("daily_change_pct")
        alert = struct(
            col("fetched_at").alias("alert_at"), "update_id", pct.alias("alert_pct")
        )
        versions = feed.withColumns(daily_measures()).select(
            *BAR_KEY,
            when(F.abs(pct) >= self._threshold, alert).alias("alert"),
            struct(*UPDATE_ORDER, pct.alias("last_pct")).alias("newest"),
        )
        return self._per_bar(versions)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.merge_resolved(batch.filter(col("alert").isNotNull()))

    def current(self) -> DataFrame:
        return self._alerts.read().select(
            *BAR_KEY,
            "alert.update_id",
            "alert.alert_at",
            "alert.alert_pct",
            "newest.last_pct",
        )

    @staticmethod
    def _per_bar(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*BAR_KEY).agg(
            F.min("alert").alias("alert"), F.max("newest").alias("newest")
        )


class FeedSessions(StreamJob):
    """Sessionize each symbol's updates, starting a new session after a gap of more than an hour.

    Such a gap cannot occur within a clock hour, so updates are pre-aggregated by symbol and hour,
    and sessions are built from those aggregates. This bounds the rows per symbol to one per hour,
    regardless of polling frequency.
    """

    _HOURS = (
        "symbol STRING, hour TIMESTAMP_NTZ, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, "
        "n_updates BIGINT"
    )
    _GROUP = ("symbol", "hour")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        by_day = TimePartitioning("day", "hour")
        self._hours = SummaryTable(
            spark, f"{root}/hours", self._HOURS, self._GROUP, by_day
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        hour = floor_to_minutes(col("fetched_at"), 60).alias("hour")
        updates = feed.select("symbol", hour, *UPDATE_ORDER).dropDuplicates(
            ["update_id"]
        )
        return updates.groupBy(*self._GROUP).agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_updates"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.renew(batch, as_of=batch_id)

    def current(self) -> DataFrame:
        by_time = Window.partitionBy("symbol").orderBy("hour")
        is_same_session = col("first_at") <= lag("last_at").over(by_time) + seconds(
            3600
        )
        return (
            self._hours.read()
            .withColumn(
                "opened_at", when(is_same_session, None).otherwise(col("first_at"))
            )
            .withColumn("session_start", F.max("opened_at").over(by_time))
            .groupBy("symbol", "session_start")
            .agg(
                F.max("last_at").alias("session_end"),
                F.sum("n_updates").alias("n_updates"),
            )
        )


def _select_version_measures(feed: DataFrame, *value_cols: str) -> DataFrame:
    """Add daily measures, then select the bar key, version ordering columns and ``value_cols``."""
    return feed.withColumns(daily_measures()).select(
        *BAR_KEY, *UPDATE_ORDER, *value_cols
    )
