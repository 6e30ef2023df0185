"""CSV exports must limit recomputation and preserve edge-case rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, udf

from quotemill.plans import warehouse
from tests.support import day, settings, collect_sorted, write_tables


@pytest.fixture(autouse=True)
def large_market(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def rows_from(spark, monkeypatch):
    """Return a function that patches the named reader to count its rows in an accumulator."""

    def instrument_reader(reader_name):
        n_rows = spark.sparkContext.accumulator(0)
        read = getattr(warehouse, reader_name)

        @udf("boolean")
        def count_row(_):
            n_rows.add(1)
            return True

        monkeypatch.setattr(
            warehouse,
            reader_name,
            lambda *args: read(*args).filter(count_row(F.hash("*"))),
        )
        return n_rows

    return instrument_reader


@pytest.fixture
def odd_dir(tmp_path):
    """Tables made up for the test, with null keys, repeated rows and missing texts."""
    duplicates = [make_bar("A", day(0))] * 2
    return write_tables(
        tmp_path,
        companies=[
            (1, "A", "Alpha"),
            (2, "B", None),
            (3, "B", ""),
            (4, None, "Nameless"),
        ],
        sectors=[("A", "Energy"), ("B", None), (None, "Lost")],
        price_bars=[
            make_bar("B", day(91), None),
            *duplicates,
            make_bar("C", day(1)),
            make_bar(None, day(0)),
        ],
    )


def make_bar(symbol, date, close=2.0):
    return (symbol, date, 1.0, 3.0, 0.5, close, 10)


def test_table_export_computes_dates_once_and_parses_files_once(
    spark, tmp_path, rows_from
):
    bars = [make_bar(symbol, day(n)) for symbol in "AB" for n in range(50)]
    data_dir = write_tables(tmp_path, companies=[(1, "A", "Alpha")], price_bars=bars)
    n_bars = rows_from("read_bars")
    n_lines = rows_from("read_csv")
    assert len(warehouse.export_tables_csv(spark, data_dir).collect()) == 100
    # One scan builds the dates and one the facts; the files contain facts, dates and one company.
    assert (n_bars.value, n_lines.value) == (2 * 100, 100 + 50 + 1)


def test_table_export_avoids_skew_on_unregistered_bars_and_leaves_no_cache(
    spark, tmp_path
):
    bars = [make_bar(f"S{i}", day(n)) for i in range(40) for n in range(50)]
    data_dir = write_tables(tmp_path, companies=[(1, "S0", "Alpha")], price_bars=bars)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    joined = warehouse.export_tables_csv(spark, data_dir)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2_000 and max(sizes) < 1_000


def test_table_export_keeps_duplicates_and_unregistered_bars(spark, odd_dir):
    joined = warehouse.export_tables_csv(spark, odd_dir)
    columns = (
        "date_id",
        "symbol_id",
        "full_date",
        "symbol",
        "company_name",
        "sector",
        "close",
    )
    assert collect_sorted(joined, *columns) == [
        (1, None, day(0), None, None, None, 2.0),
        *[(1, 1, day(0), "A", "Alpha", "Energy", 2.0)] * 2,
        (2, None, day(1), None, None, None, 2.0),
        (3, 2, day(91), "B", None, "Unknown", None),
        (3, 3, day(91), "B", None, "Unknown", None),
    ]


def test_flat_export_keeps_duplicates_and_drops_unregistered_bars(spark, odd_dir):
    exported = warehouse.export_flat_csv(spark, odd_dir)
    assert collect_sorted(exported, *exported.columns[:8], "daily_change") == [
        *[(day(0), "A", "Alpha", "Energy", 2024, 1, 1, "Monday", 1.0)] * 2,
        *[(day(91), "B", None, "Unknown", 2024, 4, 2, "Monday", None)] * 2,
    ]
