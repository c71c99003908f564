"""Test streaming reports: window closing, late data handling and recovery after a restart."""

import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from schoolrun.catalog import load_sql_statements
from schoolrun.operators.closings import Clock
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_COMPANIES, TOP_REASONS
from schoolrun.sources.topic import from_kafka_records, read_messages
from schoolrun.streaming.latency import InstrumentedReport
from schoolrun.streaming.monitor import (
    live_latency_monitor,
    monitor,
    record_progress,
    summarise_metrics,
)
from schoolrun.streaming.reports import select_settings, start_reports, start_report
from schoolrun.streaming.run import Run
from tests import golden
from tests.compare import to_sorted_rows, run_sql
from tests.samples import Inbox, at, make_dataframe, line, message


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


@pytest.fixture
def daily_text(spark, inbox, output):
    """Return a helper that sends lines, runs the daily borough report and reads its output."""

    def run_report(*lines, fresh=False):
        if lines:
            inbox.deliver([message(text) for text in lines])
        with Run(spark, output, fresh) as run:
            start_report(inbox.stream(), run, BOROUGH_DELAY)
        return Path(output, "query1_24.txt").read_text().splitlines()

    return run_report


def test_filtered_incident_closes_window_one_second_after_window_end(daily_text):
    assert daily_text(line(), line("2024-01-05T00:00:00.999")) == []
    closing_line = line("2024-01-05T00:00:01.000", delay_text="unknown", borough="")
    assert daily_text(closing_line) == ["2024-01-04T00:00, North, 10.0"]


def test_resumed_job_drops_late_rows_and_fresh_job_reprocesses_them(daily_text):
    first_day = "2024-01-04T00:00, North, 10.0"
    second_day = "2024-01-05T00:00, North, 30.0"
    assert daily_text(line(), line("2024-01-05T08:00:00.0", delay_text="20")) == [
        first_day
    ]

    late = line(delay_text="500")
    out_of_order = line("2024-01-05T05:30:00.0", delay_text="40")
    assert daily_text(late, out_of_order, line("2024-01-06T08:00:00.0")) == [
        first_day,
        second_day,
    ]
    assert daily_text() == [first_day, second_day]
    assert daily_text(fresh=True) == ["2024-01-04T00:00, North, 255.0", second_day]


def test_cluster_mode_stores_window_state_on_disk(daily_text, output, monkeypatch):
    monkeypatch.setattr("schoolrun.streaming.run.is_local", lambda spark: False)
    assert daily_text(line()) == []
    assert daily_text(line("2024-01-05T08:00:00.0")) == [
        "2024-01-04T00:00, North, 10.0"
    ]
    assert list(Path(output).rglob("*.changelog"))


def test_fresh_start_without_closed_windows_truncates_output(daily_text, output):
    Path(output).mkdir()
    Path(output, "query1_24.txt").write_text("from an earlier run\n")
    assert daily_text(fresh=True) == []


def test_handles_min_and_max_years(daily_text):
    assert daily_text(line("0001-01-01T08:00:00.0"), line("9999-12-31T08:00:00.0")) == [
        "0001-01-01T00:00, North, 10.0"
    ]


def test_new_report_backfills_without_duplicating_rejects(spark, inbox, output):
    inbox.deliver([message(text) for text in golden.LINES])
    for query_nos in ([1], [1, 2, 3]):
        with Run(spark, output) as run:
            start_reports(inbox.stream(), run, select_settings(query_nos, [24]))

    for query_no, text in golden.DAILY_TEXT.items():
        assert (
            Path(output, f"query{query_no}_24.txt").read_text().splitlines() == text[:1]
        )
    rejects_df = run.rejects().select("reject_reason", "time_text")
    assert to_sorted_rows(rejects_df) == [("timestamp", "not-a-date")]


def test_rate_limited_backlog_is_not_dropped_as_late(spark, inbox, output):
    for day in ("09", "08", "07", "04"):
        inbox.deliver([message(line(f"2024-01-{day}T08:00:00.0"))])
    with Run(spark, output) as run:
        rate_limited_df = read_messages(
            spark, str(inbox.folder), {"maxFilesPerTrigger": "1"}
        )
        report = start_report(rate_limited_df, run, BOROUGH_DELAY)

    assert [start.day for start, *_ in to_sorted_rows(report.results())] == [4, 7, 8]


def test_max_ahead_prevents_future_incidents_from_closing_windows(spark, inbox, output):
    arrived_at = at("2024-01-04T08:00")
    event_times = [
        "2024-01-04T09:00:00.000",
        "2024-01-04T09:00:00.001",
        "2042-01-04T08:00:00.000",
    ]
    inbox.deliver([message(line(text), arrived_at) for text in event_times])
    with Run(spark, output) as run:
        start_reports(
            inbox.stream(), run, select_settings([1], [24]), max_ahead_s=3_600
        )

    assert Path(output, "query1_24.txt").read_text() == ""
    rejects_df = run.rejects().select("reject_reason", "time_text")
    assert to_sorted_rows(rejects_df) == [
        ("future", event_times[1]),
        ("future", event_times[2]),
    ]


def test_processing_time_trigger_publishes_as_messages_arrive(spark, inbox, output):
    report_path = Path(output, "query1_24.txt")
    with Run(spark, output, every="100 milliseconds") as run:
        start_report(inbox.stream(), run, BOROUGH_DELAY)
        inbox.deliver([message(text) for text in golden.LINES])
        deadline = time.monotonic() + 120
        while not report_path.read_text() and time.monotonic() < deadline:
            assert not run.wait(0)
        run.stop()
    assert report_path.read_text().splitlines() == golden.DAILY_TEXT[1][:1]


def test_select_settings():
    assert len(select_settings()) == 7
    assert select_settings([2]) == [(TOP_REASONS, 24), (TOP_REASONS, 168)]
    assert select_settings([9, 1, 3], [6, 6]) == [
        (BOROUGH_DELAY, 6),
        (TOP_COMPANIES, 6),
    ]


def test_instrumented_report_with_recorded_clock(spark, inbox, output):
    batches = [
        [message(line("2024-01-04T02:00:00.0"), at("2024-01-04T03:00"))],
        [
            message(line(delay_text="30"), at("2024-01-05T00:59:50")),
            message(line("2024-01-05T00:30:00.0"), at("2024-01-05T01:00")),
            message(line(delay_text="500"), at("2024-01-05T01:00:10")),
        ],
        [message(line(delay_text="700"), at("2024-01-06")), message("cut")],
    ]
    for batch in batches:
        inbox.deliver(batch)
        with Run(spark, output) as run:
            job = InstrumentedReport(inbox.stream(), run, BOROUGH_DELAY, 24)

    assert (
        Path(output, "query1_24_latency.txt").read_text() == "2024-01-04T00:00; 10000\n"
    )
    averages_df = job.windows.read().select("incidents", "entries.avg_delay_min")
    assert to_sorted_rows(averages_df) == [(2, (20.0,))]
    metrics_df = job.meter.read().drop("began_at", "ended_at")
    assert to_sorted_rows(metrics_df)[1] == (1, 3, 1, 0.15, 0.05)
    assert run.rejects().count() == 1


def test_instrumented_report_with_wall_clock(spark, inbox, output):
    inbox.deliver([message(text) for text in golden.LINES])
    start_time = time.monotonic()
    with Run(spark, output) as run:
        job = InstrumentedReport(inbox.stream(), run, TOP_COMPANIES, 24, Clock.WALL)

    ((_, incidents, latency_ms, text),) = to_sorted_rows(job.latencies())
    assert 0 < latency_ms < (time.monotonic() - start_time) * 1_000
    assert (incidents, text) == (10, f"2015-09-02T00:00;{latency_ms}")


def test_monitor_records_each_batch_once(spark, inbox, output):
    inbox.deliver([message(text) for text in golden.LINES])
    with Run(spark, output) as run:
        reports = start_reports(inbox.stream(), run, select_settings([1], [24, 720]))
        metrics = monitor(run, reports, every_s=0.1)
    record_progress(metrics, reports)

    daily, monthly = summarise_metrics(metrics.read()).orderBy("window_hours").collect()
    assert (daily.deliveries, daily.input_records, daily.emitted_windows) == (2, 13, 1)
    assert min(daily.mean_latency_ms, daily.input_per_s, daily.output_per_s) > 0
    assert (monthly.input_records, monthly.emitted_windows, monthly.max_latency_ms) == (
        13,
        0,
        None,
    )


def test_monitor_counts_input_records_and_emitted_windows(spark, awkward_data_dir):
    incidents, report_lines = (
        to_sorted_rows(run_sql(load_sql_statements()[name], awkward_data_dir))
        for name in ("decode_incidents", "report_launcher")
    )
    window_counts = Counter(row[:2] for row in report_lines)

    summary_df = live_latency_monitor(spark, awkward_data_dir)

    counts_df = summary_df.select(
        "query_no", "window_hours", "input_records", "emitted_windows"
    )
    assert to_sorted_rows(counts_df) == [
        (*key, len(incidents), n) for key, n in window_counts.items()
    ]


def test_converts_kafka_records_to_messages(spark):
    rows = [
        (b"op-1", b"a", 0, 5, at("2024-01-04")),
        (None, None, 1, 5, at("2024-01-05")),
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    assert to_sorted_rows(from_kafka_records(make_dataframe(spark, rows, schema))) == [
        (5, 0, 5, at("2024-01-04"), "op-1", b"a"),
        (2**48 + 5, 1, 5, at("2024-01-05"), None, None),
    ]


def test_reads_topic_from_earliest_offset_with_given_options(spark):
    session = Mock()
    read_messages(session, "kafka://one:9092/buses", {"maxOffsetsPerTrigger": "5"})

    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "buses",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }


def test_parses_servers_and_topic_from_kafka_url(spark, monkeypatch):
    monkeypatch.setattr("schoolrun.sources.topic.read_topic", lambda *args: args[1:3])
    assert read_messages(spark, "kafka://one:9092,two:9092/buses") == (
        "one:9092,two:9092",
        "buses",
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        read_messages(spark, "kafka://one:9092")
