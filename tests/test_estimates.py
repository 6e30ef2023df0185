"""Tests for sketch estimates and stratified sampling against exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from quotemill.operators.dashboard import build_stratified_sample
from quotemill.operators.sketches import (
    PERCENTILES,
    estimate_feed_coverage,
    estimate_return_quantiles,
)
from quotemill.plans import market, quality, reports, warehouse_sql
from quotemill.session import create_small_dataframe
from tests.support import day, run_sql, collect_sorted

SECTOR_BARS_SCHEMA = (
    "symbol STRING, date DATE, sector STRING, close DOUBLE, volume BIGINT"
)


def assert_quantiles(row, values):
    sorted_values = np.sort(values)
    assert row.n_bars == len(sorted_values)
    for percentile in PERCENTILES:
        ranks = 1 + np.flatnonzero(sorted_values == row[f"p{percentile:02d}"])
        assert (
            np.abs(ranks - percentile / 100 * len(sorted_values)).min()
            <= 0.002 * len(sorted_values) + 1
        )


def test_quantiles_for_small_and_edge_case_groups(spark, awkward_dir):
    bars = run_sql(warehouse_sql.FLAT_VIEW, awkward_dir).to_pandas()
    groups = bars.dropna(subset="daily_change_pct").groupby(["sector", "year", "month"])
    rows = market.approx_return_quantiles(spark, awkward_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert_quantiles(row, groups.get_group(row[:3]).daily_change_pct)


def test_quantiles_for_group_much_larger_than_sketch(spark):
    values = np.random.default_rng(6).standard_t(2, size=100_000)
    rows = [("Tech", day(0), value) for value in values.tolist()]
    returns_df = create_small_dataframe(
        spark, rows, "sector STRING, date DATE, pct DOUBLE"
    )
    (row,) = estimate_return_quantiles(returns_df).collect()
    assert_quantiles(row, values)


def test_small_feed_coverage_is_exact(spark, awkward_dir):
    expected = run_sql(
        """SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_date))
        FROM (SELECT *, unnest([strftime(fetched_at, '%Y-%m-%d'), strftime(fetched_at, '%Y-%m'),
            'all']) AS period FROM bar_updates)
        GROUP BY period ORDER BY period""",
        awkward_dir,
    )
    actual = collect_sorted(quality.approx_feed_coverage(spark, awkward_dir))
    assert actual == [tuple(row.values()) for row in expected.to_pylist()]


def test_large_feed_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    updates_df = spark.range(300_000).selectExpr(
        "string(id DIV 3) AS symbol",
        "date_add('2024-01-01', int(id % 3)) AS trade_date",
        "TIMESTAMP_NTZ '2024-01-31' + make_dt_interval(int(id DIV 150000)) AS fetched_at",
    )
    estimates = collect_sorted(estimate_feed_coverage(updates_df))
    assert len(estimates) == 5
    for _, n_rows, approx_symbols, approx_bars in estimates:
        assert (approx_symbols, approx_bars) == pytest.approx(
            (n_rows / 3, n_rows), rel=0.03
        )
    with_duplicates_df = estimate_feed_coverage(
        updates_df.union(updates_df.where("symbol LIKE '%7'")).repartition(3)
    )
    assert collect_sorted(with_duplicates_df.drop("n_rows")) == [
        (row[0], *row[2:]) for row in estimates
    ]


def test_sample_fills_each_stratum_quota_with_source_bars(spark, awkward_dir):
    bars = run_sql(warehouse_sql.FLAT_VIEW, awkward_dir).to_pylist()
    population = {
        tuple(bar[c] for c in ("symbol", "date", "sector", "close", "volume"))
        for bar in bars
    }
    sample = collect_sorted(reports.sample_dashboard_extract(spark, awkward_dir))
    stratum_sizes, sample_sizes = (
        Counter((row[2], f"{row[1]:%Y-%m}") for row in rows)
        for rows in (population, sample)
    )
    assert len(set(sample)) == len(sample) and {row[:5] for row in sample} <= population
    assert sample_sizes == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert math.isclose(sum(row[5] for row in sample), len(population))


def test_sample_is_uniform_and_depends_only_on_seed_and_rows(spark):
    rows = [(f"S{n}", day(d), "Tech", None, n) for n in range(4_001) for d in range(25)]

    def draw_sample(seed):
        return collect_sorted(
            build_stratified_sample(
                create_small_dataframe(spark, rows, SECTOR_BARS_SCHEMA), seed=seed
            )
        )

    baseline = draw_sample(seed=1)
    assert len(baseline) == 1_001 and {row[5] for row in baseline} == {100_025 / 1_001}
    for bin_counts in (
        Counter(row[1] for row in baseline),
        Counter(row[4] // 161 for row in baseline),
    ):
        assert (
            len(bin_counts) == 25
            and sum((n - 40) ** 2 / 40 for n in bin_counts.values()) < 52
        )
    random.Random(7).shuffle(rows)
    assert draw_sample(seed=1) == baseline
    assert len(set(draw_sample(seed=2)) & set(baseline)) < 30
