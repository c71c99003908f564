"""Test the three reports as batch jobs."""

from pathlib import Path

import pytest

from schoolrun.functions.scoring import ScoreRule
from schoolrun.operators.decoding import decode_lines
from schoolrun.operators.reports import BOROUGH_DELAY, REPORTS, TopCompanies, TopReasons
from schoolrun.plans.reports import (
    digest,
    report_lines,
    report_results,
    write_digest,
    write_export_report,
)
from schoolrun.sinks.table import Table
from schoolrun.sources.exports import scan_exports
from tests import golden
from tests.compare import to_sorted_rows
from tests.samples import at, make_dataframe, line, record, records


def export_lines(spark, lines):
    return make_dataframe(spark, [(text,) for text in lines], "line_text string")


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.key)
def test_writes_one_text_file_per_window_size(spark, output, report):
    write_export_report(export_lines(spark, golden.LINES), report, output)

    files = {
        path.name: path.read_text().splitlines() for path in Path(output).glob("*.txt")
    }
    assert set(files) == {
        f"query{report.query_no}_{hours}.txt" for hours in report.sizes
    }
    assert files[f"query{report.query_no}_24.txt"] == golden.DAILY_TEXT[report.query_no]
    week_starts = [text[:16] for text in files[f"query{report.query_no}_168.txt"]]
    assert week_starts == ["2015-08-27T00:00", "2015-09-03T00:00"]


def test_rerun_overwrites_report_and_quarantine(spark, output):
    write_export_report(export_lines(spark, golden.LINES), BOROUGH_DELAY, output, [24])
    write_export_report(
        export_lines(spark, [line(), "cut", "cut"]), BOROUGH_DELAY, output, [24]
    )

    assert (
        Path(output, "query1_24.txt").read_text() == "2024-01-04T00:00, North, 10.0\n"
    )
    quarantine = Table(spark, f"{output}/query1/quarantine")
    assert to_sorted_rows(quarantine.read()) == [("cut", "field_count")] * 2
    assert not list(Path(output).glob("_draft*"))


def test_empty_header_drops_no_incidents_and_blank_lines_are_quarantined(
    spark, tmp_path, output
):
    (tmp_path / "a.csv").write_text(
        f"\n{line(delay_text='10')}\n \n\n{line(delay_text='30')}\n"
    )
    write_export_report(scan_exports(spark, str(tmp_path)), BOROUGH_DELAY, output, [24])

    assert (
        Path(output, "query1_24.txt").read_text() == "2024-01-04T00:00, North, 20.0\n"
    )
    quarantine = Table(spark, f"{output}/query1/quarantine")
    assert to_sorted_rows(quarantine.read()) == [
        ("", "field_count"),
        (" ", "field_count"),
    ]


def test_plain_parquet_read_returns_only_latest_digest(spark, output):
    for company in ("ALFA", "BRAVO"):
        write_digest(records(spark, [record(company=company)]), output)
    assert to_sorted_rows(spark.read.parquet(output).select("companies")) == [
        (("BRAVO",),)
    ]


def test_weights_threshold_and_top_k_are_configurable(spark):
    incidents_df = decode_lines(export_lines(spark, golden.LINES))
    rule = ScoreRule(mechanical=1, traffic=1, other=8, long_over=44)

    companies_df = report_results(incidents_df, TopCompanies(k=2, rule=rule), [720])
    reasons_df = report_results(incidents_df, TopReasons(k=1), [720])

    assert [row[2:] for row in to_sorted_rows(companies_df)] == [
        (1, "BRAVO", 2.4),
        (2, "ALFA", 1.8),
    ]
    assert [row[2:] for row in to_sorted_rows(reasons_df)] == [
        ("AM", 1, "Flat Tire", 2),
        ("PM", 1, "Other", 4),
    ]


def test_score_rule_rejects_zero_weight():
    with pytest.raises(ValueError, match="at least one point"):
        ScoreRule(other=0)


def test_non_nested_window_sizes_match_separate_runs(spark):
    incidents_df = decode_lines(export_lines(spark, golden.LINES))
    separate_runs = [
        to_sorted_rows(report_lines(incidents_df, BOROUGH_DELAY, [hours]))
        for hours in (4, 6)
    ]
    assert (
        to_sorted_rows(report_lines(incidents_df, BOROUGH_DELAY, [4, 6]))
        == separate_runs[0] + separate_runs[1]
    )


def test_large_averages_use_scientific_notation(spark):
    lines_df = report_lines(
        records(spark, [record(delay_min=10_000_000)]), BOROUGH_DELAY, [24]
    )
    assert to_sorted_rows(lines_df.select("line")) == [
        ("2023-01-05T00:00, North, 1.0E7",)
    ]


def test_digest_arrays_are_empty_rather_than_null(spark):
    digest_df = digest(records(spark, [record(delay_min=-1)]))
    assert to_sorted_rows(digest_df) == [
        (at("2023-01-05").date(), (), ("Other",), ("Other",), ())
    ]
