"""Tests for running corpus queries from the command line."""

import pytest

from schoolrun.llm import __main__ as command_line


def test_writes_query_result_as_parquet(spark, small_data_dir, output, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["url_verdicts", "--data", small_data_dir, "--output", output])
    assert {row.verdict for row in spark.read.parquet(output).collect()} == {
        "allow",
        "block",
    }


def test_rejects_helper_function_as_query_name():
    with pytest.raises(SystemExit):
        command_line.main(["read_table", "--data", "tables"])
