"""Test the physical plan properties that determine whether a job scales to large datasets."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.cli import jobs
from quotemill.operators import responses
from quotemill.plans import market, reports, series, serving, steps, warehouse
from quotemill.sources.tables import read_table
from tests.support import assert_matches_sql, settings, get_reference_sql

# These jobs write nothing, so the plan of the returned DataFrame shows their work.
READ_ONLY_JOBS = [
    job
    for job in jobs().values()
    if "output_dir" not in inspect.signature(job).parameters
    and job.__module__.rpartition(".")[2] not in ("models", "steps")
    and job not in (warehouse.refresh_restart, serving.serve_named_tables)
]
WRITE_JOBS = [
    job
    for job in jobs().values()
    if job not in [*READ_ONLY_JOBS, *vars(steps).values()]
]


@pytest.fixture(autouse=True)
def large_market(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def find_plan_operators(plan, name_pattern):
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


def assert_no_large_gather_or_broadcast(plan):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    single_partition_exchanges = [
        node
        for node in find_plan_operators(plan, "Exchange")
        if "SinglePartition" in node
    ]
    for node in single_partition_exchanges + find_plan_operators(
        plan, "BroadcastExchange"
    ):
        assert not re.search(r"\b(symbol|symbol_id|update_id|response_id)#", node), node


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_read_only_jobs_avoid_large_gather_or_broadcast(
    spark, awkward_dir, plan_of, job
):
    assert_no_large_gather_or_broadcast(plan_of(job(spark, awkward_dir)))


def test_write_jobs_avoid_large_gather_or_broadcast(spark, awkward_dir, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def check_plan(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        assert_no_large_gather_or_broadcast(plan)
        plans.append(plan)
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(check_plan(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(check_plan(df)))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda job: check_plan(job(spark, awkward_dir)), WRITE_JOBS))
    assert len(plans) > 2 * len(WRITE_JOBS)


@pytest.mark.parametrize(
    "job",
    [
        series.period_bars,
        series.split_adjusted_bars,
        series.close_to_close_returns,
        series.moving_average_signals,
        series.rolling_volatility,
        series.max_drawdown,
        series.yearly_highs_lows,
        series.longest_streaks,
        series.volume_spikes,
        series.value_at_risk,
        series.ema_macd,
        series.strength_and_true_range,
    ],
)
def test_series_job_shuffles_once(spark, awkward_dir, plan_of, job):
    assert len(find_plan_operators(plan_of(job(spark, awkward_dir)), "Exchange")) == 1


def test_yearly_extremes_sort_once_without_duplicating_rows(
    spark, awkward_dir, plan_of
):
    plan = plan_of(series.yearly_highs_lows(spark, awkward_dir))
    assert len(find_plan_operators(plan, "Sort")) == 1
    assert not find_plan_operators(plan, "(?:Generate|Expand|Union)")


def test_flat_view_sorts_before_adding_calendar_columns(spark, awkward_dir, plan_of):
    exchanges = find_plan_operators(
        plan_of(warehouse.flat_view(spark, awkward_dir)), "Exchange"
    )
    (range_exchange,) = (node for node in exchanges if "rangepartitioning" in node)
    assert not re.search(
        r"\b(year|month|quarter|day_of_week|list_position)#", range_exchange
    )


@pytest.mark.parametrize("job", [reports.best_day, market.daily_top_movers])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, job):
    limits = find_plan_operators(plan_of(job(spark, awkward_dir)), "WindowGroupLimit")
    assert any("Partial" in node for node in limits)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    (scan,) = find_plan_operators(
        plan_of(series.max_drawdown(spark, awkward_dir)), "Scan parquet"
    )
    assert "GreaterThan(close,0.0)" in scan
    assert "struct<symbol:string,trade_date:date,close:double>" in scan
    (scan,) = find_plan_operators(
        plan_of(steps.parse_volume(spark, awkward_dir)), "Scan parquet"
    )
    assert "struct<entry_id:bigint,volume_text:string>" in scan


def test_document_bars_avoids_shuffle_and_redundant_json_parsing(
    spark, awkward_dir, plan_of
):
    documents = responses.accepted(read_table(spark, awkward_dir, "responses"))
    plan = plan_of(responses.document_bars(documents))
    assert not find_plan_operators(plan, "Exchange")
    assert (
        len([node for node in find_plan_operators(plan, r"\w+") if "from_json" in node])
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [warehouse.fact_stock_prices, reports.sector_performance, series.filled_close_grid],
)
def test_results_match_sql_without_auto_broadcast_aqe_or_ansi_mode(
    spark, awkward_dir, job
):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"}
    with settings(spark, {**conf, "spark.sql.shuffle.partitions": "13"}):
        assert_matches_sql(
            job(spark, awkward_dir).toArrow(), get_reference_sql(job), awkward_dir
        )
