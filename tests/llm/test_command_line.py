"""Test the command-line interface for the text jobs."""

import runpy

from quotemill import cli


def test_job_writes_parquet_output(spark, sample_dir, tmp_path, monkeypatch):
    arguments = ["chat_perspectives", sample_dir, "--parquet", f"{tmp_path}/chats"]
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["quotemill.llm", *arguments])
    runpy.run_module("quotemill.llm", run_name="__main__")
    speakers = (
        spark.read.parquet(f"{tmp_path}/chats").select("speaker").distinct().collect()
    )
    assert sorted(speakers) == [("assistant",), ("user",)]
