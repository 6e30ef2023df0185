"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output_dir``, a job resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.scratch import resolve_output_dir
from quotemill.sources.tables import read_table, read_tables, stream_table
from quotemill.streaming import responses, updates


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each symbol's stored bars as its documents arrive, ahead of the nightly refresh."""
    job = responses.IngestedBars(
        spark, _get_stream_root(spark, output_dir, "ingested_bars")
    )
    return job.catch_up(stream_table(spark, data_dir, "responses"))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor an extract by counting responses and symbols per status in ten-minute windows."""
    job = responses.FetchHealth(
        spark, _get_stream_root(spark, output_dir, "fetch_health")
    )
    return job.catch_up(stream_table(spark, data_dir, "responses"))


def stream_retry_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each throttled response to its first successful retry within ten minutes, if any."""
    job = responses.RetryMatches(
        spark, _get_stream_root(spark, output_dir, "retry_matches")
    )
    return job.catch_up(stream_table(spark, data_dir, "responses"))


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once update feed and enrich it with sector and measures."""
    registry = read_tables(spark, data_dir, "companies", "sectors")
    job = updates.EnrichedUpdates(
        spark, _get_stream_root(spark, output_dir, "enriched_updates"), *registry
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_latest_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each company's latest close for the dashboard from the update feed."""
    companies = read_table(spark, data_dir, "companies")
    job = updates.LatestCloses(
        spark, _get_stream_root(spark, output_dir, "latest_closes"), companies
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_monthly_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the monthly returns report using the latest version of each bar."""
    job = updates.MonthlyReturns(
        spark, _get_stream_root(spark, output_dir, "monthly_returns")
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert once per symbol and day on a move of at least 5%, and track the latest change."""
    job = updates.MoveAlerts(spark, _get_stream_root(spark, output_dir, "move_alerts"))
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each symbol's updates into sessions separated by inactivity gaps."""
    job = updates.FeedSessions(
        spark, _get_stream_root(spark, output_dir, "feed_sessions")
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def _get_stream_root(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/streams/{name}"
