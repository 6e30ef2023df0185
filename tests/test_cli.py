"""Tests for the command-line interface."""

from datetime import date

import pytest

from quotemill import cli
from quotemill.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())


def test_prints_job_result(awkward_dir, capsys):
    cli.main(["sector_performance", awkward_dir])
    assert "avg_close_price" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    options = ["--output-dir", str(tmp_path), "--run-date", "2024-03-09"]
    cli.main(
        ["refresh_warehouse", awkward_dir, *options, "--parquet", f"{tmp_path}/result"]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert warehouse.run_date() == date(2024, 3, 9)
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == warehouse.read().joined().count()
        > 0
    )
