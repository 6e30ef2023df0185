"""Helpers for building small test inputs and comparing results."""

import itertools
import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from importlib import import_module
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.documents import BAR_FIELDS, METADATA_KEY, SERIES_KEY
from quotemill.functions.measures import daily_measures
from quotemill.schemas import INPUT_TABLES
from quotemill.session import create_small_dataframe


def day(number):
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_timestamp(seconds, on=0):
    """Return the timestamp that is ``seconds`` after the start of ``day(on)``."""
    return datetime(2024, 1, 1) + timedelta(days=on, seconds=seconds)


def entry(*values):
    """Build a quote document entry from strings in ``BAR_FIELDS`` order, starting with open."""
    return dict(zip(BAR_FIELDS.values(), values))


def make_quote_document(entries, metadata=None, indent=None):
    """Build a JSON quote document from (date string, entry) pairs, allowing duplicate keys."""
    members = (
        f"{json.dumps(key)}: {json.dumps(value, indent=indent)}"
        for key, value in entries
    )
    header = (
        ""
        if metadata is None
        else f'"{METADATA_KEY}": {json.dumps(metadata, indent=indent)}, '
    )
    return f'{{{header}"{SERIES_KEY}": {{{", ".join(members)}}}}}'


def make_closes_document(*closes, first_day=0):
    """Build a quote document with one bar per closing price, on consecutive days."""
    return make_quote_document(
        (str(day(first_day + offset)), entry("10", "20", "5", str(close), "100"))
        for offset, close in enumerate(closes)
    )


def table(spark, name, rows=()):
    """Create a DataFrame from rows using the named input table's schema."""
    return create_small_dataframe(spark, list(rows), INPUT_TABLES[name])


def make_bars_df(spark, rows):
    """Create a DataFrame of price bars with the columns that operators expect."""
    bars_df = table(spark, "price_bars", rows).withColumnRenamed("trade_date", "date")
    return bars_df.withColumns(daily_measures())


def make_bars_with_returns(spark, returns):
    """Create consecutive daily bars from each symbol's percent returns; None skips a day."""
    return make_bars_df(
        spark,
        [
            (symbol, day(offset), 100.0, 100.0 + abs(pct), 100.0, 100.0 + pct, 1000)
            for symbol, series in returns.items()
            for offset, pct in enumerate(series)
            if pct is not None
        ],
    )


def write_rows(path, name, rows):
    """Write rows of an input table to one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows):
    """Write all input tables to a directory; unspecified tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)


def collect_tuples(rows, *columns):
    """Collect a DataFrame, or only the given columns, as tuples, preserving row order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def collect_sorted(rows, *columns):
    """Like :func:`collect_tuples`, but sorted, with nulls first."""
    return sorted(
        collect_tuples(rows, *columns),
        key=lambda row: [(x is not None, x) for x in row],
    )


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(owner, method, on_call):
    """Patch a method so call number ``on_call`` (1-based) raises :class:`Crash` without running."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) == on_call:
            raise Crash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_crash):
        yield


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_reference_sql(job):
    """Return the job's DuckDB reference query, or None if it has none."""
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    assert_same_sequence(actual.sort_by(sort_keys), expected.sort_by(sort_keys))


def assert_same_sequence(actual, expected):
    """Assert that two Arrow tables have the same rows in the same order, with a float tolerance."""
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def assert_matches_sql(actual, sql, data_dir):
    """Assert that an Arrow table matches a query result; a final ORDER BY also checks row order."""
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual, expected)
    last_line = sql.splitlines()[-1]
    if last_line.startswith("ORDER BY "):
        sort_keys = [
            term.split()[0] for term in last_line.removeprefix("ORDER BY ").split(",")
        ]
        assert_same_sequence(actual.select(sort_keys), expected.select(sort_keys))
