"""Tests for table storage, exports, raw files and the shared checkpoint directory."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from quotemill.operators.groups import newest
from quotemill.plans import warehouse
from quotemill.session import create_small_dataframe
from quotemill.sources import scratch
from quotemill.sources.files import CommitLog, Folder
from quotemill.sources.incremental import AppendTable, MergedTable, TimePartitioning
from quotemill.sources.outputs import read_csv, write_csv, write_parquet
from quotemill.sources.raw_files import write_documents, read_documents
from quotemill.sources.retention import find_superseded_folders
from tests import awkward_market
from tests.support import (
    Crash,
    make_timestamp,
    crashing,
    day,
    settings,
    collect_sorted,
)

VERSIONS_SCHEMA = "day DATE, version INT"


def versions(spark, *rows):
    return create_small_dataframe(
        spark,
        [(day(day_offset), version) for day_offset, version in rows],
        VERSIONS_SCHEMA,
    )


def make_version_table(spark, root, period=TimePartitioning("month", "day")):
    return MergedTable(
        spark,
        str(root),
        VERSIONS_SCHEMA,
        ["day"],
        lambda df: newest(df, ["day"], ["version"]),
        period,
    )


def read_csv_export(folder):
    """Return an export's header and records, parsed with the csv module in file name order."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def test_compaction_preserves_merged_table_contents(spark, tmp_path):
    table = make_version_table(spark, tmp_path)
    assert table.read().count() == 0
    for batch in ([(0, 2), (0, 1), (40, 1)], [(0, 3), (1, 1)], [(0, 2)], []):
        table.merge(versions(spark, *batch))
    uncompacted_df = table.read()
    table.compact()
    assert (
        collect_sorted(uncompacted_df)
        == collect_sorted(table.read())
        == [(day(0), 3), (day(1), 1), (day(40), 1)]
    )
    assert len(list(tmp_path.glob("data/*/period=2024-02-01"))) == 1


def test_pending_batches_do_not_exceed_max_pending(spark, tmp_path):
    table = make_version_table(spark, tmp_path)
    table.max_pending = 2
    file_counts = []
    for version in range(5):
        table.merge(versions(spark, (0, version)))
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 3, 1, 2]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = make_version_table(spark, tmp_path)
    table.merge(versions(spark, (0, 1)))
    with crashing(CommitLog, "commit", on_call=1), pytest.raises(Crash):
        table.merge(versions(spark, (0, 2), (40, 2)))
    assert collect_sorted(table.read()) == [(day(0), 1)]


def test_read_near_reads_only_partitions_affected_by_batch(spark, tmp_path):
    table = make_version_table(spark, tmp_path)
    predicate = col("day") != day(1)
    table.merge(versions(spark, (0, 5), (1, 1), (40, 1)))
    new_batch = table.merge(versions(spark, (0, 2), (70, 1)))
    assert collect_sorted(table.read_near(new_batch, predicate)) == [
        (day(0), 5),
        (day(70), 1),
    ]
    table.compact()
    assert collect_sorted(table.read_near(new_batch, predicate)) == [
        (day(0), 5),
        (day(70), 1),
    ]


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = make_version_table(spark, tmp_path, period=None)
    table.max_pending = 2
    table.merge(versions(spark, *((day_offset, 0) for day_offset in range(30_000))))
    base_files = set(table.read().inputFiles())
    for version in range(1, 6):
        table.merge(versions(spark, (0, version)))
        assert (
            base_files < set(files := table.read().inputFiles())
            and len(files) <= len(base_files) + 2
        )
    assert collect_sorted(table.read().groupBy("version").count()) == [
        (0, 29_999),
        (5, 1),
    ]


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), VERSIONS_SCHEMA)
    for batch_id in (0, 0, 1):
        table.append(versions(spark, (0, batch_id)), batch_id)
    assert collect_sorted(table.read()) == [(day(0), 0), (day(0), 1)]


@pytest.mark.parametrize("period", [None, TimePartitioning("month", "day")])
def test_superseded_folders_match_unreferenced_folders(spark, tmp_path, period):
    table = make_version_table(spark, tmp_path, period)
    table.merge(versions(spark, (0, 1), (40, 1)))
    assert find_superseded_folders(spark, str(tmp_path)) == []
    table.merge(versions(spark, (0, 2)))
    table.compact()
    active_dirs = [
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    ]
    superseded_dirs = {
        Path(urlparse(path).path)
        for path in find_superseded_folders(spark, str(tmp_path))
    }
    assert len(superseded_dirs) == 2 and superseded_dirs == set(
        tmp_path.glob("data/*/*/")
    ) - set(active_dirs)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_log, second_log = (CommitLog(Folder(spark, str(tmp_path))) for _ in range(2))
    base_commit = second_log.latest()
    first_log.commit(first_log.latest(), writer="first")
    with pytest.raises(FileExistsError):
        second_log.commit(base_commit, writer="second")
    assert second_log.latest() == {"version": 1, "writer": "first"}


def test_table_rejects_mismatched_partitioning(spark, tmp_path):
    AppendTable(
        spark, str(tmp_path), VERSIONS_SCHEMA, TimePartitioning("month", "day")
    ).append(versions(spark))
    for partitioning in (None, TimePartitioning("day", "day")):
        with pytest.raises(ValueError, match="divided by"):
            AppendTable(spark, str(tmp_path), VERSIONS_SCHEMA, partitioning).read()


def test_output_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "notes.txt").write_text("keep")
    assert write_csv(spark.range(2), str(tmp_path / "empty")) == 2
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(2), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_output_is_fully_overwritten_on_success_and_preserved_on_failure(
    spark, tmp_path
):
    path = str(tmp_path / "folder with spaces" / "numbers")
    write_parquet(spark.range(5), path)
    write_parquet(spark.range(2), path)
    with pytest.raises(PySparkException):
        write_parquet(spark.range(3).select((1 / col("id")).alias("id")), path)
    assert collect_sorted(spark.read.parquet(path)) == [(0,), (1,)]


def test_csv_uses_standard_format_and_round_trips_special_strings(spark, tmp_path):
    texts = [
        *awkward_market.COMPANY_NAMES,
        "#hash",
        '"',
        '\\"',
        "\n",
        "\r",
        " ",
        "null",
        "x" * 50_000,
    ]
    rows = [(text, n, day(0)) for n, text in enumerate(texts)]
    schema = "text STRING, n INT, day DATE"
    path = str(tmp_path / "texts")
    write_csv(create_small_dataframe(spark, rows, schema), path)
    assert read_csv_export(path) == (
        ["text", "n", "day"],
        [[text or "", str(n), "2024-01-01 00:00:00"] for text, n, _ in rows],
    )
    actual = collect_sorted(read_csv(spark, path, schema), "n", "text", "day")
    assert actual == [(n, text or None, date) for text, n, date in rows]


def test_exports_are_globally_sorted_across_part_files(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.export_tables_csv(spark, awkward_dir, str(tmp_path))
        warehouse.export_flat_csv(spark, awkward_dir, str(tmp_path))
    sort_keys = {
        "dim_company": lambda record: int(record[0]),
        "dim_date": lambda record: int(record[0]),
        "fact_stock_prices": lambda record: (float(record[1] or "inf"), int(record[0])),
        "flat_view": lambda record: record[:2],
    }
    assert len(list(tmp_path.glob("exports/flat_view/*.csv"))) > 1
    for name, key in sort_keys.items():
        _, records = read_csv_export(tmp_path / "exports" / name)
        assert records and records == sorted(records, key=key), name


def test_raw_documents_and_symbols_round_trip_through_file_system(spark, tmp_path):
    symbols = [
        *awkward_market.REGISTERED_SYMBOLS,
        "..",
        "=",
        "a*b?",
        "x_raw.json",
        "C:\\",
    ]
    symbols += ["株" * 90, "a" * 200, "a" * 200 + "_b", "x.part~/y"]
    rows = sorted((symbol, f'{{\r\n "é": {n}\n}} ') for n, symbol in enumerate(symbols))
    folder = tmp_path / "raw documents"
    assert (
        write_documents(
            create_small_dataframe(spark, rows, "symbol STRING, body STRING"),
            str(folder),
        )
        == 21
    )
    assert (
        next(folder.glob("*/BRK.B_raw.json")).read_bytes()
        == dict(rows)["BRK.B"].encode()
    )
    assert collect_sorted(read_documents(spark, str(folder))) == rows


def test_scratch_output_defaults_to_configured_checkpoint_dir(spark):
    assert scratch.resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_restores_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert not list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
