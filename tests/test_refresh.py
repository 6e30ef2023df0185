"""End-to-end and failure-handling tests for the nightly refresh."""

import re
from pathlib import Path

import pytest

from quotemill.loads.archive import open_document_archive
from quotemill.loads.refresh import Destinations, EmptyRunError, Run, refresh
from quotemill.loads.star import StarLoad, append_new_dates
from quotemill.operators.reports import build_standard_reports
from quotemill.operators.star import dim_company
from quotemill.plans import serving
from quotemill.plans import warehouse as warehouse_jobs
from quotemill.schemas import EXPORTS
from quotemill.sources.files import Folder
from quotemill.sources.outputs import read_csv
from quotemill.sources.retention import find_superseded_folders
from quotemill.sources.warehouse import Warehouse
from tests.support import (
    Crash,
    make_timestamp,
    make_bars_df,
    make_closes_document,
    crashing,
    day,
    make_quote_document,
    entry,
    table,
    collect_tuples,
    collect_sorted,
    write_tables,
)

COMPANIES = [(7, "ZED", "Zed Corp"), (9, "ACE", "Ace Inc"), (11, "OLD", "Old Ltd")]
FIRST, OUTAGE, SECOND = day(10), day(11), day(12)
# Synthetic responses, some of them intentionally invalid.
BAD_DATE_DOCUMENT = make_quote_document(
    [("2024-01-03", entry("10", "20", "5", "9", "1")), ("soon", entry("1"))]
)
RESPONSES = [
    (1, FIRST, "ZED", make_timestamp(1), 200, make_closes_document(11, 12)),
    (2, FIRST, "OLD", make_timestamp(2), 200, make_closes_document(13)),
    (3, OUTAGE, "ZED", make_timestamp(3), 503, make_closes_document(14)),
    (4, OUTAGE, "ACE", make_timestamp(4), 200, "{}"),
    (
        5,
        SECOND,
        "ZED",
        make_timestamp(5),
        200,
        make_closes_document(15, 16, first_day=1),
    ),
    (6, SECOND, "ACE", make_timestamp(6), 200, BAD_DATE_DOCUMENT),
    (7, SECOND, "OLD", make_timestamp(7), 200, '{"Time Series (Daily)": {"2024'),
    (8, SECOND, "UNLISTED", make_timestamp(8), 200, make_closes_document(17)),
]
FIRST_BARS = [("OLD", day(0), 13.0), ("ZED", day(0), 11.0), ("ZED", day(1), 12.0)]
SECOND_BARS = [("ACE", day(2), 9.0), ("ZED", day(1), 15.0), ("ZED", day(2), 16.0)]


def make_run(spark, run_date, responses=RESPONSES, companies=COMPANIES):
    registry = table(spark, "companies", companies), table(
        spark, "sectors", [("ZED", "Tech")]
    )
    return Run(run_date, table(spark, "responses", responses), dim_company(*registry))


def publish(run, warehouse):
    run.load(run.bars(), warehouse).publish()


def read_warehouse_rows(warehouse):
    return collect_sorted(warehouse.read().joined(), "symbol", "date", "close")


def read_catalog_rows(spark, database):
    joined_df = spark.sql(
        f"SELECT symbol, full_date, close FROM {database}.fact_stock_prices "
        f"JOIN {database}.dim_date USING (date_id) JOIN {database}.dim_company USING (symbol_id)"
    )
    return collect_sorted(joined_df)


def files_in(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def after_two_refreshes(spark, tmp_path_factory):
    destinations = Destinations.under(str(tmp_path_factory.mktemp("refreshed")))
    refresh(make_run(spark, FIRST), destinations)
    return destinations, refresh(make_run(spark, SECOND), destinations)


def test_refresh_replaces_star_schema_and_returns_row_counts(
    spark, after_two_refreshes
):
    destinations, result = after_two_refreshes
    assert read_warehouse_rows(Warehouse(spark, destinations.warehouse)) == SECOND_BARS
    assert result.row_counts == {
        "documents": 2,
        "quarantined": 1,
        "dim_company": 3,
        "dim_date": 2,
        "fact_stock_prices": 3,
        "flat_view": 3,
    }


def test_archive_retains_previous_document_for_failed_symbol(
    spark, after_two_refreshes
):
    archived_df = open_document_archive(spark, after_two_refreshes[0].archive).read()
    expected = [(row[2], row[5]) for row in RESPONSES if row[0] in (2, 5, 6)]
    assert collect_sorted(archived_df, "symbol", "body") == sorted(expected)


def test_invalid_date_is_quarantined_with_response_id(spark, after_two_refreshes):
    quarantined_df = spark.read.parquet(
        f"{after_two_refreshes[0].entries}/{SECOND}/quarantine"
    )
    assert collect_tuples(quarantined_df, "response_id", "date_text", "open_text") == [
        (6, "soon", "1")
    ]


def test_reports_and_exports_contain_only_latest_run(spark, after_two_refreshes):
    destinations, result = after_two_refreshes
    expected_reports = {
        "latest_close": [
            ("ACE", "Ace Inc", day(2), 9.0),
            ("ZED", "Zed Corp", day(2), 16.0),
        ],
        "monthly_returns": [("ACE", 2024, 1, -10.0, 9.0), ("ZED", 2024, 1, 55.0, 15.5)],
        "volatility_ranking": [
            ("ACE", "Ace Inc", 15, 10, 15),
            ("ZED", "Zed Corp", 15, 55, 15),
        ],
        "best_day": [("ACE", day(2), -10.0), ("ZED", day(2), 60.0)],
        "sector_performance": [("Tech", 1, 55.0, 15.5), ("Unknown", 1, -10.0, 9.0)],
    }
    for name, expected in expected_reports.items():
        assert (
            collect_sorted(spark.read.parquet(f"{destinations.reports}/{name}"))
            == expected
        )
    exports = {
        name: read_csv(spark, f"{destinations.exports}/{name}", EXPORTS[name])
        for name in EXPORTS
    }
    for name, expected in result.star.tables().items():
        assert collect_sorted(exports[name]) == collect_sorted(expected)
    assert (
        collect_sorted(exports["flat_view"], "symbol", "date", "close") == SECOND_BARS
    )


def test_only_previous_run_output_is_superseded(spark, after_two_refreshes):
    root = str(Path(after_two_refreshes[0].warehouse).parent)
    exports_dir, reports_dir, load_dir = (
        path.split(f"{root}/")[1] for path in find_superseded_folders(spark, root)
    )
    assert (exports_dir, reports_dir) == ("exports/_superseded", "reports/_superseded")
    assert load_dir.startswith(f"warehouse/loads/{FIRST}")


def test_empty_run_leaves_published_outputs_unchanged(spark, after_two_refreshes):
    destinations, _ = after_two_refreshes
    folders = (destinations.warehouse, destinations.reports, destinations.exports)
    mtimes_before = list(map(files_in, folders))
    with pytest.raises(EmptyRunError):
        refresh(make_run(spark, OUTAGE), destinations)
    assert list(map(files_in, folders)) == mtimes_before


def test_latest_close_pushes_down_date_filter_to_fact_scan(
    spark, after_two_refreshes, capsys
):
    build_standard_reports(after_two_refreshes[1].star)["latest_close"].explain(
        "formatted"
    )
    (pushed_filters,) = re.findall(
        r"fact_stock_prices.*\nPushedFilters: (.*)", capsys.readouterr().out
    )
    assert "EqualTo(date_id,2)" in pushed_filters


def test_stored_warehouse_is_served_without_source_tables(spark, tmp_path):
    folder = Destinations.under(str(tmp_path)).warehouse
    publish(make_run(spark, FIRST), Warehouse(spark, folder))
    mtimes_before = files_in(folder)
    assert collect_sorted(serving.serve_dashboard(spark, "nowhere", str(tmp_path))) == [
        ("close_series", "OLD", "2024-01-01", 13.0, None),
        ("close_series", "ZED", "2024-01-01", 11.0, None),
        ("close_series", "ZED", "2024-01-02", 12.0, None),
        ("latest_close_kpi", "OLD", "2024-01-01", 13.0, None),
        ("latest_close_kpi", "ZED", "2024-01-02", 12.0, None),
        ("range_ranking", "OLD", "all", 15.0, 1),
        ("range_ranking", "ZED", "all", 15.0, 1),
        ("return_by_company", "OLD", "2024-01", 30.0, None),
        ("return_by_company", "OLD", "all", 30.0, None),
        ("return_by_company", "ZED", "2024-01", 15.0, None),
        ("return_by_company", "ZED", "all", 15.0, None),
    ]
    metrics = collect_sorted(
        serving.report_stored_warehouse(spark, "nowhere", str(tmp_path))
    )
    assert (
        len(metrics) == 19
        and ("best_day", "ZED", "2024-01-02", "pct_gain", 20.0) in metrics
    )
    assert files_in(folder) == mtimes_before


def test_corrected_body_with_same_id_updates_catalog_and_archive(spark, tmp_path):
    for close in (11, 99, 11):
        responses = [
            (1, FIRST, "ZED", make_timestamp(1), 200, make_closes_document(close))
        ]
        data_dir = write_tables(tmp_path, companies=COMPANIES, responses=responses)
        warehouse_jobs.refresh_warehouse(spark, data_dir, f"{data_dir}/output")
        assert read_catalog_rows(spark, warehouse_jobs.DATABASE) == [
            ("ZED", day(0), close)
        ]
        archived_df = open_document_archive(spark, f"{data_dir}/output/archive").read()
        assert collect_tuples(archived_df, "body") == [(make_closes_document(close),)]


def test_catalog_tables_pin_previous_load_until_repointed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    publish(make_run(spark, FIRST), warehouse)
    warehouse.register("stopped")
    with crashing(Warehouse, "update_names", on_call=1), pytest.raises(Crash):
        publish(make_run(spark, SECOND), warehouse)
    assert read_catalog_rows(spark, "stopped") == FIRST_BARS
    assert find_superseded_folders(spark, str(tmp_path)) == []

    publish(make_run(spark, SECOND), warehouse)
    assert read_catalog_rows(spark, "stopped") == SECOND_BARS
    (superseded_dir,) = find_superseded_folders(spark, str(tmp_path))
    assert f"/loads/{FIRST}" in superseded_dir
    assert all(
        "/dim_date/" in file for file in spark.table("stopped.dim_date").inputFiles()
    )


def test_refresh_accepts_raw_documents_instead_of_responses(spark, tmp_path):
    data_dir = write_tables(tmp_path, companies=COMPANIES)
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "ACE_raw.json").write_text('{"Note": "wait"}')
    for close in (11, 12):
        (raw_dir / "ZED_raw.json").write_text(make_closes_document(close))
        facts_df = warehouse_jobs.refresh_warehouse(
            spark, data_dir, data_dir, FIRST, str(raw_dir)
        )
        assert collect_tuples(facts_df, "symbol_id", "close") == [(1, close)]
    archived_df = open_document_archive(
        spark, Destinations.under(data_dir).archive
    ).read()
    assert collect_tuples(archived_df, "symbol", "body") == [
        ("ZED", make_closes_document(12))
    ]


@pytest.mark.parametrize(
    "failing_write", [1, 3, 4], ids=["dimension", "fact", "commit"]
)
def test_interrupted_load_is_not_visible_and_resumes_from_staged_tables(
    spark, tmp_path, failing_write
):
    warehouse = Warehouse(spark, str(tmp_path))
    publish(make_run(spark, FIRST), warehouse)
    with crashing(Folder, "write_text", failing_write), pytest.raises(Crash):
        publish(make_run(spark, SECOND), warehouse)
    snapshot = warehouse.read()

    publish(make_run(spark, SECOND), warehouse)
    assert collect_sorted(snapshot.joined(), "symbol", "date", "close") == FIRST_BARS
    assert read_warehouse_rows(warehouse) == SECOND_BARS
    assert len(list(tmp_path.glob(f"loads/{SECOND}*/*/*/_SUCCESS"))) == 3 + (
        failing_write < 4
    )


def test_duplicate_registry_symbol_blocks_publish(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    run = make_run(spark, FIRST, companies=[*COMPANIES, (20, "ZED", "Zed again")])
    for _ in ("attempt", "retry"):
        with pytest.raises(ValueError, match="'ZED' more than once"):
            publish(run, warehouse)
    assert warehouse.load_id() is None


def test_rerun_reloads_only_when_inputs_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    publish(make_run(spark, FIRST), warehouse)
    mtimes_before = files_in(tmp_path)
    publish(make_run(spark, FIRST, responses=RESPONSES[2::-1]), warehouse)
    assert files_in(tmp_path) == mtimes_before

    responses_with_retry = [
        *RESPONSES,
        (9, FIRST, "ACE", make_timestamp(60), 200, make_closes_document(18)),
    ]
    publish(make_run(spark, FIRST, responses_with_retry), warehouse)
    assert read_warehouse_rows(warehouse) == [("ACE", day(0), 18.0), *FIRST_BARS]
    publish(
        make_run(spark, FIRST, responses_with_retry, companies=COMPANIES[2:]), warehouse
    )
    assert read_warehouse_rows(warehouse) == FIRST_BARS[:1]


@pytest.mark.parametrize(
    ("run_dates", "phases"),
    [
        ([FIRST], ["restarted"]),
        ([FIRST, OUTAGE], ["restarted", "stopped"]),
        ([OUTAGE], []),
    ],
)
def test_refresh_restart_handles_missing_and_empty_runs(
    spark, tmp_path, run_dates, phases
):
    responses = [row for row in RESPONSES if row[1] in run_dates]
    data_dir = write_tables(tmp_path, responses=responses, companies=COMPANIES)
    actual = collect_sorted(
        warehouse_jobs.refresh_restart(spark, data_dir), "phase", "symbol", "n_bars"
    )
    assert actual == [
        (phase, *symbol_count)
        for phase in phases
        for symbol_count in (("OLD", 1), ("ZED", 2))
    ]


def test_append_new_dates_is_idempotent_and_visible_in_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's star"))
    run = make_run(spark, FIRST)
    history_df = make_bars_df(spark, [("ZED", day(1), 1.0, 1.0, 1.0, 1.0, 1)])
    StarLoad(warehouse, history_df, run.dim_company).publish()
    warehouse.register("appended")
    update_keys = [("ZED", 1), ("ACE", 5), ("ACE", 5), ("UNLISTED", 3)]
    rows = [
        (
            n,
            symbol,
            day(day_offset),
            make_timestamp(n),
            make_timestamp(0),
            1.0,
            1.0,
            1.0,
            n + 5.0,
            1,
        )
        for n, (symbol, day_offset) in enumerate(update_keys)
    ]
    updates_df = table(spark, "bar_updates", rows)
    with crashing(Warehouse, "stage", on_call=2), pytest.raises(Crash):
        append_new_dates(warehouse, updates_df)
    assert warehouse.read().dim_date.count() == 1

    assert [append_new_dates(warehouse, updates_df) for _ in range(2)] == [1, 2]
    facts_df = spark.sql(
        "SELECT date_id, symbol_id, full_date, close "
        "FROM appended.fact_stock_prices JOIN appended.dim_date USING (date_id)"
    )
    assert collect_sorted(facts_df) == [(1, 1, day(1), 1.0), (2, 2, day(5), 7.0)]


def test_append_fails_when_load_was_replaced_concurrently(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    publish(make_run(spark, FIRST), warehouse)
    first_load_id = warehouse.load_id()
    warehouse.stage("late", "dim_date", warehouse.read().dim_date)
    publish(make_run(spark, SECOND), warehouse)
    with pytest.raises(RuntimeError, match="was replaced"):
        warehouse.extend(first_load_id, "late", ["dim_date"])
    assert read_warehouse_rows(warehouse) == SECOND_BARS
