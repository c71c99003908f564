"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest

from schoolrun import cli
from schoolrun.sinks.table import Table
from tests import golden
from tests.samples import Inbox, message, record


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *args: cli.main([*command.split(), *map(str, args)])


@pytest.fixture
def source(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    inbox.deliver([message(text) for text in golden.LINES * 2])
    return inbox.folder


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "week.csv").write_text("\n".join(["header", *golden.LINES]))
    return tmp_path / "exports"


@pytest.mark.parametrize(
    "wrong",
    ["--queries one", "--queries 1.0", "--hours 2_4", "--hours ２４", "--hours 0"],
)
def test_rejects_invalid_numeric_options_before_starting_spark(
    monkeypatch, capsys, wrong
):
    monkeypatch.setattr(cli, "build_session", lambda: pytest.fail("Spark was started"))
    with pytest.raises(SystemExit):
        cli.main(f"live --source in --output out {wrong}".split())
    assert f"{wrong.split()[1]!r} is not" in capsys.readouterr().err


def test_unknown_query_number_falls_back_to_borough_report(main, source, output):
    main("live --queries 7 --hours 24 --monitor --source", source, "--output", output)

    (report_path,) = Path(output).glob("*.txt")
    assert (report_path.name, report_path.read_text().splitlines()) == (
        "query1_24.txt",
        golden.DAILY_TEXT[1][:1],
    )
    assert Path(output, "runs", "000001", "metrics").is_dir()


def test_latency_writes_report_file(main, source, output):
    main(
        "latency --queries 3 --hours 24 --clock recorded --source",
        source,
        "--output",
        output,
    )
    assert Path(output, "query3_24_latency.txt").read_text() == "2015-09-02T00:00;0\n"


def test_stream_prints_output_table_path(spark, main, source, output, capsys):
    main("stream dedupe --source", source, "--output", output)
    assert Table(spark, capsys.readouterr().out.strip()).read().count() == 13


def test_backfill_reads_input_tables(
    spark, main, source, small_data_dir, output, capsys
):
    main(
        "stream backfill --data", small_data_dir, "--source", source, "--output", output
    )
    assert (
        Table(spark, capsys.readouterr().out.strip())
        .read()
        .filter("from_export > 0")
        .count()
    )


def test_stream_job_accepts_numeric_options(spark, main, tmp_path, output, capsys):
    inbox = Inbox(spark, tmp_path, "incident_archive")
    inbox.deliver([record(), record(company="BRAVO", delay_min=45)])
    main(
        "stream score-alerts --threshold 0.4 --source", inbox.folder, "--output", output
    )

    main("table", capsys.readouterr().out.strip())
    stdout = capsys.readouterr().out
    assert "BRAVO" in stdout and "ALFA" not in stdout


def test_live_reports_stream_from_export_files(main, exports, output):
    main(
        "live --queries 2 --hours 24 --source", f"exports:{exports}", "--output", output
    )
    assert (
        Path(output, "query2_24.txt").read_text().splitlines()
        == golden.DAILY_TEXT[2][:1]
    )


def test_table_copy_excludes_retired_rows(spark, main, tmp_path, output, capsys):
    table = (
        Table(spark, str(tmp_path / "table"))
        .replace(spark.range(5))
        .replace(spark.range(2))
    )

    main("table --output", output, table.path)
    main("table --retired", table.path)

    assert spark.read.parquet(output).count() == 2
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 5


def test_rejects_store_option_for_stateless_query(main):
    with pytest.raises(SystemExit, match="no tables of its own"):
        main("query rank_boroughs --data tables --store kept")


def test_report_matches_golden_output(main, exports, output):
    main("report --queries 3 --hours 24 --exports", exports, "--output", output)
    assert (
        Path(output, "query3_24.txt").read_text().splitlines() == golden.DAILY_TEXT[3]
    )


def test_load_prints_loaded_file_names(main, exports, output, capsys):
    main("load --exports", exports, "--output", output)
    assert "week.csv" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, main, small_data_dir, output, capsys):
    main("list")
    assert "company_scorecard: Every company's weekly score" in capsys.readouterr().out
    main("query company_scorecard --data", small_data_dir, "--output", output)
    assert spark.read.parquet(output).filter("rank = 1").count() > 0
