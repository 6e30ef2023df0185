"""Tests that streaming jobs match batch results regardless of arrival order or failure point."""

import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.plans import ingest_sql, streams
from quotemill.sources.files import CommitLog
from quotemill.sources.incremental import AppendTable, MergedTable
from quotemill.sources.tables import stream_table
from quotemill.streaming.responses import FetchHealth, IngestedBars, RetryMatches
from quotemill.streaming.updates import FeedSessions
from tests import awkward_market
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    crashing,
    day,
    get_reference_sql,
    table,
    collect_sorted,
    write_rows,
)

# (job, source feed, commits per micro-batch)
JOBS = [
    (streams.stream_ingest_responses, "responses", 2),
    (streams.stream_fetch_health, "responses", 2),
    (streams.stream_retry_matching, "responses", 2),
    (streams.stream_enrich_updates, "bar_updates", 1),
    (streams.stream_latest_close, "bar_updates", 1),
    (streams.stream_monthly_returns, "bar_updates", 1),
    (streams.stream_move_alerts, "bar_updates", 1),
    (streams.stream_feed_sessions, "bar_updates", 1),
]


def write_backdated_file(data_dir, feed, rows):
    """Add a feed file with an mtime a year before the previous file's to simulate a backfill."""
    folder = data_dir / f"{feed}.parquet"
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    staging_path = data_dir / "draft"
    write_rows(staging_path, feed, rows)
    os.utime(staging_path, (time.time() - file_index * 365 * 86_400,) * 2)
    staging_path.rename(folder / f"{file_index}.parquet")


def update(update_id, offset_seconds, close=10.0):
    return (
        update_id,
        "A",
        day(0),
        make_timestamp(offset_seconds),
        make_timestamp(offset_seconds),
        10.0,
        20.0,
        5.0,
        close,
        1,
    )


@pytest.mark.parametrize(("job", "feed", "commits"), JOBS)
def test_stream_matches_batch_after_out_of_order_data_crash_and_redelivery(
    spark, tmp_path, monkeypatch, job, feed, commits
):
    monkeypatch.setattr(MergedTable, "max_pending", 1)
    tables = awkward_market.tables()
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    rows = tables.pop(feed)
    for name, static_rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, static_rows)

    write_backdated_file(tmp_path, feed, rows[0::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir).toArrow(), get_reference_sql(job), data_dir
    )

    write_backdated_file(tmp_path, feed, rows[1::3])
    raises_crash = pytest.raises(StreamingQueryException, match="Crash")
    with crashing(CommitLog, "commit", commits), raises_crash:
        job(spark, data_dir, output_dir)

    write_backdated_file(tmp_path, feed, rows[2::3] + rows[0::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir).toArrow(), get_reference_sql(job), data_dir
    )


def test_late_update_merges_two_sessions_in_running_query(spark, tmp_path):
    write_backdated_file(
        tmp_path, "bar_updates", [update(1, 0), update(2, 7200), update(3, 10_801)]
    )
    job = FeedSessions(spark, f"{tmp_path}/sessions")
    query = job.start(
        stream_table(spark, str(tmp_path), "bar_updates"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        assert job.current().count() == 3
        write_backdated_file(tmp_path, "bar_updates", [update(4, 3600), update(1, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.current()) == [
        ("A", make_timestamp(0), make_timestamp(7200), 3),
        ("A", make_timestamp(10_801), make_timestamp(10_801), 1),
    ]


def test_alert_is_corrected_by_late_and_newer_updates(spark, tmp_path):
    versions = [
        update(1, 50, 10.1),
        update(2, 30, 11.0),
        update(3, 10, 9.5),
        update(4, 99, None),
    ]
    states = []
    for version in versions:
        write_backdated_file(tmp_path, "bar_updates", [version])
        alerts_df = streams.stream_move_alerts(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        states.append(collect_sorted(alerts_df, "update_id", "alert_pct", "last_pct"))
    assert states == [[], [(2, 10.0, 1.0)], [(3, -5.0, 1.0)], [(3, -5.0, None)]]


def test_batch_replay_does_not_duplicate_rejected_responses(
    spark, awkward_dir, tmp_path
):
    job = IngestedBars(spark, str(tmp_path))
    batch_df = job.transform(
        table(spark, "responses", awkward_market.tables()["responses"])
    )
    for _ in range(2):
        job.store(batch_df, batch_id=0)
    expected_sql = (
        f"SELECT response_id, status FROM ({ingest_sql.CLASSIFY_RESPONSES}) "
        "WHERE status <> 'accepted'"
    )
    rejected_df = job.refused().select("response_id", "status")
    assert_matches_sql(rejected_df.toArrow(), expected_sql, awkward_dir)


def test_correction_rewrites_only_affected_symbol_month_aggregate(spark, tmp_path):
    def run_and_count_written_rows():
        streams.stream_monthly_returns(spark, str(tmp_path), f"{tmp_path}/output")
        files = tmp_path.glob("output/streams/monthly_returns/report/data/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    rows = awkward_market.tables()["bar_updates"]
    write_backdated_file(tmp_path, "bar_updates", rows)
    count_before = run_and_count_written_rows()
    write_backdated_file(tmp_path, "bar_updates", [(10**7, *rows[0][1:])])
    assert run_and_count_written_rows() == count_before + 1 > 20


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_enrich_updates,
        streams.stream_monthly_returns,
        streams.stream_feed_sessions,
    ],
)
def test_batch_with_keyed_state_does_not_scan_stored_tables(spark, tmp_path, job):
    for name in ("companies", "sectors"):
        write_rows(tmp_path / f"{name}.parquet", name, [])
    for n in range(2):
        write_backdated_file(tmp_path, "bar_updates", [update(n, n)])
        # Allow a single scan, which reads the job's result.
        with crashing(AppendTable, "scan", on_call=2):
            job(spark, str(tmp_path), f"{tmp_path}/output")


@pytest.mark.parametrize(("kind", "n_read"), [(FetchHealth, 11), (RetryMatches, 21)])
def test_small_batch_reads_only_nearby_time_windows(
    spark, tmp_path, monkeypatch, capsys, kind, n_read
):
    throttled_rows = [
        (n, day(0), "A", make_timestamp(60 * n), 200, '{"Note": 1}')
        for n in range(1_000)
    ]
    job = kind(spark, str(tmp_path))
    captured_dfs = []
    read_near = MergedTable.read_near
    monkeypatch.setattr(
        MergedTable,
        "read_near",
        lambda *args: captured_dfs.append(read_near(*args)) or captured_dfs[-1],
    )
    for batch_id, rows in enumerate(
        [throttled_rows, [(-1, day(0), "A", make_timestamp(30_001), 200, "{}")]]
    ):
        job.store(job.transform(table(spark, "responses", rows)), batch_id)
    captured_dfs[-1].explain("formatted")
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\((slot|window)", capsys.readouterr().out
    )
    assert captured_dfs[-1].count() == n_read


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bar_updates"):
        streams.stream_feed_sessions(spark, str(tmp_path / "misspelt"))
