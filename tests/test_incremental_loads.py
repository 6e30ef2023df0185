"""Incremental loads must be idempotent and independent of batch order."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from quotemill.loads.archive import open_document_archive
from quotemill.loads.companies import CompanyDimension
from quotemill.loads.history import BarHistory, RunHistory, split_by_arrival_time
from quotemill.operators.responses import accepted
from quotemill.plans import history, history_sql, ingest_sql, quality
from quotemill.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, make_timestamp, day, table, collect_sorted


def make_out_of_order_batches(df, id_column):
    """Return three batches split by ID hash instead of time, followed by a replay of the first."""
    return [df.filter(pmod(F.hash(id_column), 3) == bucket) for bucket in (0, 1, 2, 0)]


def test_bar_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    price_bars, updates = read_tables(spark, awkward_dir, "price_bars", "bar_updates")
    bar_history = BarHistory(spark, str(tmp_path))
    batches = make_out_of_order_batches(updates, "update_id")
    for run_batches in (batches[:2], batches[2:]):
        bar_history.start_from(price_bars)
        bar_history.upsert(*run_batches)
    assert_matches_sql(
        bar_history.outcomes().toArrow(), history_sql.UPSERT_BAR_UPDATES, awkward_dir
    )


def test_one_update_writes_one_row(spark, tmp_path):
    bar_history = BarHistory(spark, str(tmp_path))
    bars = [(str(i), day(0), 1.0, 1.0, 1.0, 1.0, 1) for i in range(500)]
    bar_history.start_from(table(spark, "price_bars", bars))
    update = (
        1,
        "7",
        day(0),
        make_timestamp(0),
        make_timestamp(0),
        2.0,
        2.0,
        2.0,
        2.0,
        2,
    )
    bar_history.upsert(table(spark, "bar_updates", [update]))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 501
    )
    assert collect_sorted(
        bar_history.outcomes().filter("outcome = 'updated'"), "symbol"
    ) == [("7",)]


def test_split_by_arrival_time_preserves_all_updates_in_order(spark, awkward_dir):
    updates = read_table(spark, awkward_dir, "bar_updates")
    batches = [
        collect_sorted(batch, "received_at")
        for batch in split_by_arrival_time(updates, 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == collect_sorted(updates, "received_at")


def test_run_history_merge_is_order_independent(spark, awkward_dir, tmp_path):
    run_history = RunHistory(spark, str(tmp_path))
    batches = make_out_of_order_batches(
        read_table(spark, awkward_dir, "responses"), "response_id"
    )
    run_history.merge(*batches[:2])
    run_history.merge(*batches[2:])
    assert_matches_sql(
        run_history.read().toArrow(), history_sql.ACCUMULATE_RUN_HISTORY, awkward_dir
    )


def test_document_archive_merge_is_order_independent(spark, awkward_dir, tmp_path):
    archive = open_document_archive(spark, str(tmp_path))
    for batch in make_out_of_order_batches(
        read_table(spark, awkward_dir, "responses"), "response_id"
    ):
        archive.merge(accepted(batch))
    expected_sql = f"SELECT symbol, response_id FROM ({ingest_sql.ARCHIVE_PAYLOADS})"
    archived = archive.read().select("symbol", "response_id")
    assert_matches_sql(archived.toArrow(), expected_sql, awkward_dir)


def test_company_dimension_merge_is_incremental_and_idempotent(
    spark, awkward_dir, tmp_path
):
    *registry, edits = read_tables(
        spark, awkward_dir, "companies", "sectors", "registry_edits"
    )
    dimension = CompanyDimension(spark, str(tmp_path))
    for batch in (edits.filter("edit_id < 150"), edits.filter("edit_id >= 150"), edits):
        dimension.start_from(*registry)
        dimension.merge(batch)
    assert_matches_sql(
        dimension.read().toArrow(), history_sql.UPSERT_DIM_COMPANY, awkward_dir
    )


def test_soft_delete_arriving_before_insert_is_applied(spark, tmp_path):
    dimension = CompanyDimension(spark, str(tmp_path))
    dimension.merge(
        table(
            spark,
            "registry_edits",
            [(2, "NEW", make_timestamp(9), True, "ignored", None)],
        )
    )
    assert dimension.read().count() == 0
    dimension.merge(
        table(
            spark,
            "registry_edits",
            [(1, "NEW", make_timestamp(1), False, "New Co", None)],
        )
    )
    assert collect_sorted(dimension.read()) == [(1, "NEW", "New Co", "Unknown", False)]


def test_backfill_is_idempotent_and_preserves_existing_bars(
    spark, awkward_dir, tmp_path
):
    first, second = (
        history.backfill_missing_bars(spark, awkward_dir, str(tmp_path)) for _ in "12"
    )
    assert_matches_sql(first.toArrow(), history_sql.BACKFILL_MISSING_BARS, awkward_dir)
    assert second.count() == 0
    original = read_table(spark, awkward_dir, "price_bars")
    existing_bars = (
        BarHistory(spark, f"{tmp_path}/bar_history").read().filter("entry_id IS NULL")
    )
    assert collect_sorted(existing_bars, *original.columns) == collect_sorted(original)


def test_every_update_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    violations = quality.validate_bars(spark, awkward_dir, str(tmp_path))
    clean, quarantined = (
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/validated_updates/{name}"), "update_id"
        )
        for name in ("clean", "quarantine")
    )
    updates = read_table(spark, awkward_dir, "bar_updates").distinct()
    assert sorted(clean + quarantined) == collect_sorted(updates, "update_id")
    assert quarantined == collect_sorted(violations.select("update_id").distinct())


@pytest.mark.parametrize("window", [1, 100])
def test_serving_and_history_contain_each_bar_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path, window
):
    for _ in range(2):
        serving = history.trim_to_compact_window(
            spark, awkward_dir, str(tmp_path), window
        )
    archived = spark.read.parquet(f"{tmp_path}/trimmed_bars/history")
    original = read_table(spark, awkward_dir, "price_bars")
    assert collect_sorted(
        serving.unionByName(archived), *original.columns
    ) == collect_sorted(original)
    serving_counts, original_counts = (
        collect_sorted(bars.groupBy("symbol").count()) for bars in (serving, original)
    )
    assert serving_counts == [
        (symbol, min(n_bars, window)) for symbol, n_bars in original_counts
    ]
