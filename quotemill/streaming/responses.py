"""Streaming jobs that process quote service responses as they arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, desc, floor, lit, rank

from quotemill.functions.dates import floor_to_minutes
from quotemill.functions.documents import ACCEPTED, THROTTLED, has_bar
from quotemill.operators import responses
from quotemill.operators.groups import newest, without_repeats
from quotemill.schemas import BAR_VALUES_DDL, INPUT_TABLES, RESPONSE_ORDER
from quotemill.session import run_concurrently
from quotemill.sources.incremental import AppendTable, MergedTable, TimePartitioning
from quotemill.streaming.job import StreamJob, SummaryTable

_RUN_DATE_PARTITIONING = TimePartitioning("day", "run_date")


class IngestedBars(StreamJob):
    """Ingests bars from each symbol's latest non-empty document; quarantines rejected responses."""

    _BARS = f"symbol STRING, date DATE, response_id BIGINT, {BAR_VALUES_DDL}, fetched_at TIMESTAMP_NTZ"
    _REFUSED = f"{INPUT_TABLES['responses']}, status STRING"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self._bars = MergedTable(
            spark, f"{root}/bars", self._BARS, ["symbol"], self._resolve
        )
        self._refused = AppendTable(
            spark, f"{root}/refused", self._REFUSED, _RUN_DATE_PARTITIONING
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return responses.with_status(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == ACCEPTED
        documents_df = batch_df.filter(is_accepted & has_bar(col("body")))
        latest_df = newest(documents_df, ["symbol"], RESPONSE_ORDER)
        rejected_df = without_repeats(batch_df.filter(~is_accepted))
        run_concurrently(
            batch_df.sparkSession,
            partial(self._bars.merge_resolved, responses.document_bars(latest_df)),
            partial(self._refused.insert_missing, rejected_df, ["response_id"]),
        )

    def current(self) -> DataFrame:
        return self._bars.read().drop("fetched_at")

    def refused(self) -> DataFrame:
        """Return the deduplicated rejected responses with their ``status``."""
        return self._refused.read()

    @staticmethod
    def _resolve(bars_df: DataFrame) -> DataFrame:
        """Keep the latest document's bars. Each batch has at most one document per symbol."""
        latest_first = Window.partitionBy("symbol").orderBy(*map(desc, RESPONSE_ORDER))
        ranked_df = bars_df.withColumn("rank", rank().over(latest_first))
        return (
            ranked_df.filter(col("rank") == 1)
            .drop("rank")
            .dropDuplicates(["symbol", "date"])
        )


class FetchHealth(StreamJob):
    """Maintains exact response and symbol counts per status and ten-minute fetch window."""

    _SEEN = (
        "window_start TIMESTAMP_NTZ, response_id BIGINT, status STRING, symbol STRING"
    )
    _COUNTS = "window_start TIMESTAMP_NTZ, status STRING, n_responses BIGINT, n_symbols BIGINT"
    _GROUP = ("window_start", "status")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        dedup_keys = ("window_start", "response_id")
        daily_partitioning = TimePartitioning("day", "window_start")
        self._seen = MergedTable(
            spark,
            f"{root}/seen",
            self._SEEN,
            dedup_keys,
            without_repeats,
            daily_partitioning,
        )
        self._counts = SummaryTable(
            spark, f"{root}/counts", self._COUNTS, self._GROUP, daily_partitioning
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window_start = floor_to_minutes(col("fetched_at"), 10).alias("window_start")
        return responses.with_status(stream_df).select(
            window_start, "response_id", "status", "symbol"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_folders = self._seen.merge(batch_df)
        windows = _collect_distinct_times(
            self._seen.scan(new_folders), col("window_start").cast("string")
        )
        window_starts = [lit(start).cast("timestamp_ntz") for start in windows]
        affected_df = self._seen.read_near(
            new_folders, col("window_start").isin(window_starts)
        )
        counts_df = affected_df.groupBy(*self._GROUP).agg(
            count("*").alias("n_responses"), count_distinct("symbol").alias("n_symbols")
        )
        self._counts.renew(counts_df, as_of=self._seen.version())

    def current(self) -> DataFrame:
        return self._counts.read()


class RetryMatches(StreamJob):
    """Matches each throttled response to the first successful retry for its symbol and run.

    A retry must follow within ``max_wait_seconds``, so time is bucketed into slots of that length.
    A response can then affect only the throttled responses in its own slot and the previous one,
    and their matches depend on no slot beyond the next.
    """

    _SEEN = (
        "run_date DATE, slot BIGINT, response_id BIGINT, symbol STRING, fetched_at TIMESTAMP_NTZ, "
        "status STRING"
    )
    _MATCHES = "run_date DATE, response_id BIGINT, symbol STRING, recovered_by BIGINT, wait_seconds BIGINT"

    def __init__(self, spark: SparkSession, root: str, max_wait_seconds: int = 600):
        super().__init__(root)
        self._max_wait_seconds = max_wait_seconds
        match_keys = ("run_date", "response_id")
        dedup_keys = ("run_date", "slot", "response_id")
        self._seen = MergedTable(
            spark,
            f"{root}/seen",
            self._SEEN,
            dedup_keys,
            without_repeats,
            _RUN_DATE_PARTITIONING,
        )
        self._matches = SummaryTable(
            spark, f"{root}/matches", self._MATCHES, match_keys, _RUN_DATE_PARTITIONING
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        elapsed_seconds = (
            col("fetched_at") - lit("0001-01-01").cast("timestamp_ntz")
        ).cast("bigint")
        slot = floor(elapsed_seconds / max(self._max_wait_seconds, 1))
        classified_df = (
            responses.with_status(stream_df).drop("body").withColumn("slot", slot)
        )
        return classified_df.filter(col("status").isin(ACCEPTED, THROTTLED))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_folders = self._seen.merge(batch_df)
        slots = _collect_distinct_times(self._seen.scan(new_folders), col("slot"))
        in_affected_slots, in_lookup_slots = (
            col("slot").isin({slot + offset for slot in slots for offset in offsets})
            for offsets in ((-1, 0), (-1, 0, 1))
        )
        candidates_df = self._seen.read_near(
            new_folders,
            in_lookup_slots & (in_affected_slots | (col("status") == ACCEPTED)),
        )
        matches_df = responses.retry_matches(candidates_df, self._max_wait_seconds)
        self._matches.renew(matches_df, as_of=self._seen.version())

    def current(self) -> DataFrame:
        return self._matches.read().drop("run_date")


def _collect_distinct_times(df: DataFrame, time_bucket: Column) -> list:
    """Collect the distinct time buckets to the driver; the time range bounds their number."""
    return [row[0] for row in df.select(time_bucket).distinct().collect()]
