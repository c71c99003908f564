"""Streaming jobs give the same result however their input is cut, even across failures."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from schoolrun.catalog import load_sql_statements
from schoolrun.functions.incidents import MECHANICAL
from schoolrun.operators.decoding import INCIDENT_VALUES, decode_messages
from schoolrun.operators.reports import TOP_COMPANIES, TOP_REASONS
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.sources.topic import read_messages
from schoolrun.streaming import alerts, landing, serving, windows
from schoolrun.streaming.latency import InstrumentedReport
from schoolrun.streaming.run import Run
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.samples import Inbox, at, line, message, record


def dedupe_feed_stream(stream, run, data_dir):
    table = landing.start_deduplication(stream, run)
    return lambda: table.read().select("incident_no", *INCIDENT_VALUES)


def topic_landing_stream(stream, run, data_dir):
    table = landing.start_landing(stream, run)
    return lambda: table.read().drop("arrived_at", "sender")


def company_score_upsert_stream(stream, run, data_dir):
    table = serving.start_score_table(stream, run)
    return lambda: serving.current_scores(table.read())


def backfill_then_stream(stream, run, data_dir):
    # After the first start the export is gone, so the stored cutover has to do.
    exported = tables.export_incidents(run.spark, data_dir).filter(
        f"{run.start_no} = 1"
    )
    table = serving.start_backfilled_averages(exported, stream, run)
    return lambda: serving.current_averages(table.read())


def reason_latency_report(stream, run, data_dir):
    return InstrumentedReport(stream, run, TOP_REASONS, 168).latencies


def silent_sender_stream(stream, run, data_dir):
    return alerts.start_silence_alerts(stream, run).read


def borough_baseline_alert_stream(stream, run, data_dir):
    return alerts.start_baseline_alerts(
        tables.archive(run.spark, data_dir), stream, run
    ).read


def company_score_alert_stream(stream, run, data_dir):
    return alerts.start_score_alerts(stream, run).read


def breakdown_follow_up_stream(stream, run, data_dir):
    return alerts.start_follow_up_alerts(stream, run).read


FEED = ("feed_messages", "arrived_at")
ARCHIVE = ("incident_archive", "ingested_at")


def in_time_order(rows, clock):
    """Two deliveries that part between rows of the same instant."""
    rows = sorted(rows, key=lambda row: row[clock])
    cut = next(
        n
        for n in range(len(rows) // 2, len(rows))
        if rows[n][clock] == rows[n - 1][clock]
    )
    return [rows[:cut], rows[cut:]]


def in_any_order(rows, clock):
    return [rows[::2], rows[1::2]]


@pytest.fixture
def fail_after_each_commit(monkeypatch):
    """Make a job fail whenever a delivery has committed to a table, so that it is replayed."""
    rewrite = Table.rewrite

    def rewrite_then_fail(table, partitions, rows, **notes):
        is_new = "position" in notes and not table.has_reached(notes["position"])
        rewrite(table, partitions, rows, **notes)
        if is_new:
            raise OSError("made-up failure")
        return table

    monkeypatch.setattr(Table, "rewrite", rewrite_then_fail)


@pytest.mark.usefixtures("fail_after_each_commit")
@pytest.mark.parametrize(
    ("job", "table", "clock", "cut"),
    [
        (dedupe_feed_stream, *FEED, in_any_order),
        (topic_landing_stream, *FEED, in_any_order),
        (company_score_upsert_stream, *FEED, in_any_order),
        (backfill_then_stream, *FEED, in_any_order),
        (borough_baseline_alert_stream, *FEED, in_any_order),
        (reason_latency_report, *FEED, in_time_order),
        (silent_sender_stream, *FEED, in_time_order),
        (company_score_alert_stream, *ARCHIVE, in_time_order),
        (breakdown_follow_up_stream, *ARCHIVE, in_any_order),
    ],
)
def test_nothing_is_lost_or_repeated(
    spark, awkward_data_dir, tmp_path, job, table, clock, cut
):
    inbox = Inbox(spark, tmp_path, table)
    rows = tables.read_table(spark, awkward_data_dir, table).toArrow().to_pylist()

    def run_until_done():
        try:
            with Run(spark, str(tmp_path / "output")) as run:
                return job(inbox.stream(), run, awkward_data_dir)
        except StreamingQueryException as failure:
            assert "made-up failure" in str(failure)
        return run_until_done()

    for delivery in cut(rows, clock):
        inbox.deliver(delivery)
        run_until_done()
    result = run_until_done()

    assert_matches_sql(result(), load_sql_statements()[job.__name__], awkward_data_dir)


@pytest.fixture
def after(spark, tmp_path, output):
    """Deliver some rows to a job, let it catch up, and read what it has stored."""
    inboxes = []

    def deliver(start, rows, **parameters):
        if not inboxes:
            inboxes.append(
                Inbox(spark, tmp_path, (FEED if "payload" in rows[0] else ARCHIVE)[0])
            )
        inboxes[0].deliver(rows)
        with Run(spark, output) as run:
            stored = start(inboxes[0].stream(), run, **parameters)
        return stored.read()

    return deliver


def test_an_episode_spans_deliveries_and_closes_after_a_quiet_hour(after):
    def episodes(*rows):
        return to_sorted_rows(after(windows.start_route_episodes, list(rows)))

    began = at("2023-01-05T08:00")
    ended = at("2023-01-05T09:00")
    assert episodes(record(began)) == []
    assert (
        episodes(record(ended, delay_min=-1), record(at("2023-01-05T10:00:00.999")))
        == []
    )
    assert episodes(record(at("2023-01-05T10:00:01"), route=None)) == [
        ("R1", began, ended, 2, 10)
    ]


def test_sliding_windows_are_appended_once_each(after):
    def averages(*lines):
        totals = after(windows.start_window_totals, list(map(message, lines)), hours=48)
        return to_sorted_rows(totals.select("window_start", "avg_delay_min"))

    first = (at("2024-01-03"), 10.0)
    second = (at("2024-01-04"), 20.0)
    assert averages(line(), line("2024-01-05T08:00:00.0", delay_text="30")) == [first]
    assert averages(line("2024-01-06T00:00:01.0")) == [first, second]


def test_a_silence_is_recorded_before_the_sender_returns(after):
    def silences(*arrivals):
        sent = [
            message(None, at(f"2024-01-04T{time}"), sender=sender)
            for sender, time in arrivals
        ]
        return to_sorted_rows(after(alerts.start_silence_alerts, sent, silent_hours=2))

    assert silences(("a", "08:00"), (None, "10:00")) == []
    assert silences((None, "10:01")) == [("a", at("2024-01-04T08:00"), None)]
    assert silences(("a", "11:00")) == [
        ("a", at("2024-01-04T08:00"), at("2024-01-04T11:00"))
    ]


def test_follow_ups_are_appended_once_despite_copies_and_nulls(after):
    def pairs(*rows):
        found = after(alerts.start_follow_up_alerts, list(rows))
        return to_sorted_rows(found.select("gap_s", "follow_up_reason"))

    evening, night, next_evening = (
        at(f"2023-01-{time}") for time in ("05T23", "06T01", "06T23")
    )
    unknown = [
        record(time, reason=MECHANICAL, **vehicle)
        for time in (evening, night)
        for vehicle in ({"company": None}, {"bus": None}, {"bus": ""})
    ]
    breakdown = record(evening, reason=MECHANICAL)
    follow_up = record(night, reason=None)

    assert pairs(*unknown) == []
    assert pairs(follow_up, follow_up, record(None, reason=MECHANICAL)) == []
    assert pairs(breakdown, breakdown, follow_up) == [(7200, None)]
    assert pairs(breakdown, follow_up) == [(7200, None)]
    assert pairs(record(next_evening)) == [(7200, None), (86400, "Other")]


def test_a_score_alert_is_raised_once_at_the_chosen_threshold(after):
    def raised(*hours):
        rows = [record(ingested_at=at(f"2023-01-05T{hour}:00")) for hour in hours]
        stored = after(alerts.start_score_alerts, rows, threshold=0.6)
        return to_sorted_rows(stored.select("alerted_at", "score", "incidents"))

    assert raised(10) == []
    assert raised(11, 12, 13) == raised(14) == [(at("2023-01-05T12:00"), 0.6, 3)]


def test_an_alert_counts_all_of_its_instant_wherever_deliveries_part(after):
    def raised(*hours):
        rows = [record(ingested_at=at(f"2023-01-05T{hour}:00")) for hour in hours]
        stored = after(alerts.start_score_alerts, rows, threshold=0.4)
        return to_sorted_rows(stored.select("alerted_at", "score", "incidents"))

    assert raised(10, 11) == [(at("2023-01-05T11:00"), 0.4, 2)]
    assert raised(11) == [(at("2023-01-05T11:00"), 0.6, 3)]
    assert raised(11, 12) == raised(12) == [(at("2023-01-05T11:00"), 0.8, 4)]


@pytest.mark.parametrize("early", [0, 1], ids=["no incident before", "one before"])
def test_a_window_counts_all_of_its_closing_instant(spark, tmp_path, output, early):
    inbox = Inbox(spark, tmp_path)
    closing = at("2024-01-11T09:00")
    deliveries = [
        [message(line(), at("2024-01-04T09:00"))] * early
        + [message(line(closing), closing)],
        [message(line(), closing)],
        [message(line(), closing), message(line(), at("2024-01-11T09:01"))],
        [message(line(), at("2024-01-11T09:01"))],
    ]
    for delivery in deliveries:
        inbox.deliver(delivery)
        with Run(spark, output) as run:
            job = InstrumentedReport(inbox.stream(), run, TOP_COMPANIES, 168)

    assert to_sorted_rows(job.latencies()) == [
        (at("2024-01-04"), 2 + early, 0, "2024-01-04T00:00;0")
    ]
    assert Path(output, "query3_168_latency.txt").read_text() == "2024-01-04T00:00;0\n"
    assert to_sorted_rows(job.meter.read().select("windows")) == [
        (0,),
        (0,),
        (0,),
        (1,),
    ]


def test_a_job_does_not_resume_with_another_window_size(after):
    assert after(serving.start_score_table, [message(line())], hours=24).count() == 1
    with pytest.raises(ValueError, match="needs a fresh start"):
        after(serving.start_score_table, [message(line())], hours=168)


def test_company_counters_stay_bounded_and_keep_the_frequent(after):
    for delivery in range(3):
        rare = [f"rare {delivery} {n}" for n in range(60)]
        names = ["BIG"] * 30 + [f"BURST {delivery}"] * 10 + rare
        sent = [message(line(company_text=name)) for name in names]
        summaries = after(serving.start_company_counters, sent, counters=9)
        assert summaries.count() <= 9 + 1

    frequent = serving.frequent_companies(summaries, share=0.3, counters=9)
    ((_, company, estimate, total),) = to_sorted_rows(frequent)
    assert (company, total) == ("BIG", 300)
    assert 90 - 300 / 10 <= estimate <= 90


def test_a_file_that_turns_up_with_an_old_date_is_not_skipped(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path)
    for age_days in (0, 400):
        inbox.deliver([message(line())])
        newest = max(inbox.folder.iterdir())
        dated = newest.stat().st_mtime - age_days * 86_400
        os.utime(newest, (dated, dated))
        with Run(spark, output) as run:
            landed = landing.start_landing(read_messages(spark, str(inbox.folder)), run)
    assert landed.read().count() == 2


def test_landed_messages_can_be_replayed(after):
    landed = after(landing.start_landing, [message(line(borough="Île")), message(None)])
    assert to_sorted_rows(decode_messages(landing.replay(landed), "borough")) == [
        ("Île",)
    ]
