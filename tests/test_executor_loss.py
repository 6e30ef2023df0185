"""Results must not depend on state that is lost when an executor fails."""

import threading
from contextlib import contextmanager

import pytest

from quotemill.operators import ordering
from quotemill.plans import history, market, models, streams, warehouse
from tests.support import assert_matches_sql, settings, get_reference_sql


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks of a local session's only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def executors_failing(spark, times=3, seconds_apart=0.4):
    """Simulate repeated executor loss during a block, staying below Spark's stage retry limit."""
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(times):
            if not stop_event.wait(seconds_apart):
                simulate_executor_loss(spark)

    failure_thread = threading.Thread(target=inject_failures)
    failure_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        failure_thread.join()


@pytest.mark.parametrize(
    "job",
    [
        warehouse.fact_stock_prices,
        warehouse.refresh_warehouse,
        history.union_series,
        history.backfill_missing_bars,
        market.momentum_deciles,
        models.comovement_groups,
        streams.stream_move_alerts,
    ],
)
def test_job_recovers_from_executor_loss_during_run_and_before_collect(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with executors_failing(spark):
            result = job(spark, awkward_dir)
        simulate_executor_loss(spark)
        assert_matches_sql(result.toArrow(), get_reference_sql(job), awkward_dir)
