"""Skewed keys must be split across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    rank,
    spark_partition_id,
    when,
)

from quotemill.operators import ordering, skew
from quotemill.operators.components import connected_components
from quotemill.plans import history, models, reports, streams, warehouse
from quotemill.session import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    settings,
    get_reference_sql,
    collect_tuples,
    collect_sorted,
)


@pytest.fixture(autouse=True)
def many_slices(spark, monkeypatch):
    """Force skew handling on small inputs, and disable partition coalescing and auto-broadcast."""
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 3)
    monkeypatch.setattr(skew, "SMALLEST_PIECE_ROWS", 3)
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(3).sample(range(-(10**15), 10**15), 5_000)
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], "value BIGINT"
    )
    numbered = ordering.with_global_row_number(df, [desc_nulls_last("value")], "n")
    assert collect_sorted(numbered, "n", "value") == list(
        enumerate([*sorted(values)[::-1], None], 1)
    )


def test_running_values_match_sequential_scan_per_key(spark):
    rng = random.Random(4)
    keys = ["hot"] * 30 + [None] * 10 + [f"cold {n}" for n in range(40)]
    rows = [
        (rng.choice(keys), n, n if rng.random() < 0.004 else None) for n in range(4_000)
    ]
    expected, totals, last_marks = {}, {}, {}
    for key, time, mark in reversed(rows):
        totals[key] = totals.get(key, 0) + time
        expected[time] = (totals[key], last_marks.get(key))
        last_marks[key] = last_marks.get(key) if mark is None else mark

    events = create_small_dataframe(spark, rows, "key STRING, time INT, mark INT")
    result = ordering.SkewAwareWindow(events, ["key"]).scan(
        events,
        [desc("time")],
        totals={"total": col("time")},
        preceding={"last": col("mark")},
    )
    assert collect_sorted(result, "time", "total", "last") == [
        (n, *expected[n]) for n in range(4_000)
    ]


def test_group_of_identical_rows_is_split_across_partitions(spark):
    duplicates = spark.range(30_000).select(
        lit("hot").alias("key"), lit(1).alias("time")
    )
    result = ordering.SkewAwareWindow(duplicates, ["key"]).scan(
        duplicates, ["time"], totals={"n": lit(1)}
    )
    row_numbers, partition_ids = zip(*collect_sorted(result, "n", spark_partition_id()))
    assert row_numbers == tuple(range(1, 30_001))
    assert (
        max(partition_ids.count(partition_id) for partition_id in set(partition_ids))
        < 15_000
    )


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_splits_hot_and_null_keys_across_partitions(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    left = spark.range(9_000).withColumn("key", join_key)
    right = spark.range(6_000).select(
        col("id").cast("int").alias("key"), lit(1).alias("one")
    )
    joined = skew.salted_join(left, right, "key", how).checkpoint()
    assert collect_sorted(joined) == collect_sorted(left.join(right, "key", how))
    assert get_max_partition_rows(joined) < 3_000


def test_global_rank_splits_large_tie_across_partitions(spark):
    value = when(col("id") % 3 == 0, 1_000).when(col("id") % 9 > 1, col("id") % 2_000)
    df = spark.range(9_000).withColumn("value", value)
    ranked = ordering.with_global_rank(
        df, "value", [desc("value"), "id"], "rank"
    ).checkpoint()
    expected = df.withColumn("rank", rank().over(Window.orderBy(desc("value"))))
    assert collect_sorted(ranked) == collect_sorted(expected)
    assert get_max_partition_rows(ranked) < 3_000


@pytest.mark.parametrize(
    "job",
    [
        history.union_series,
        history.bar_revision_log,
        history.company_history,
        streams.stream_retry_matching,
        streams.stream_enrich_updates,
        warehouse.export_tables_csv,
        reports.range_ranking,
        models.comovement_groups,
    ],
)
def test_skew_handling_preserves_results(spark, awkward_dir, job):
    assert_matches_sql(
        job(spark, awkward_dir).toArrow(), get_reference_sql(job), awkward_dir
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:])) + [(999, leaf) for leaf in range(500, 900)]
    edges += [
        (rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(100)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    roots = connected_components(create_small_dataframe(spark, edges, "a INT, b INT"))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert sorted(collect_tuples(roots)) == sorted(expected)
