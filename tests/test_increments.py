"""Test that incrementally built tables match a full recomputation."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from schoolrun.catalog import get_queries, load_sql_statements
from schoolrun.functions.scoring import ScoreRule
from schoolrun.operators.reports import BOROUGH_DELAY, TopCompanies
from schoolrun.plans.intake import IncidentStore
from schoolrun.plans.lateness import write_late_messages
from schoolrun.plans.rollup import DailyRollup, report_totals
from schoolrun.plans.versions import CurrentIncidents, IncidentHistory
from schoolrun.session import default_settings
from schoolrun.sources import tables
from tests.awkward import make_edge_case_tables
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.samples import (
    Inbox,
    at,
    line,
    message,
    messages,
    record,
    records,
    write_tables,
)

SQL = load_sql_statements()


def test_upsert_is_idempotent_and_order_independent(spark, awkward_data_dir, output):
    feed_rows = tables.feed(spark, awkward_data_dir).toArrow().to_pylist()
    random.Random(4).shuffle(feed_rows)
    first_df = messages(spark, feed_rows[:600])
    second_df = messages(spark, feed_rows[600:])

    CurrentIncidents(spark, output).merge_feed(second_df).merge_feed(first_df)
    current = CurrentIncidents(spark, output).merge_export(
        tables.export(spark, awkward_data_dir)
    )
    quarantined = to_sorted_rows(current.quarantine.read())
    current.merge_feed(second_df)

    assert_matches_sql(current.read(), SQL["incident_upsert"], awkward_data_dir)
    assert to_sorted_rows(current.quarantine.read()) == quarantined
    assert {row[3] for row in quarantined} == {"field_count", "timestamp", "no_number"}


def test_incremental_history_matches_full_recomputation(
    spark, awkward_data_dir, output
):
    feed_df = tables.feed(spark, awkward_data_dir)
    # With so few rows, AQE would otherwise coalesce all segments into one partition.
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for bucket in (0, 0, 2, 1, 2):
            increment_df = feed_df.filter(f"pmod(message_id, 3) = {bucket}")
            history = IncidentHistory(spark, output).extend(increment_df)
    assert_matches_sql(history.read(), SQL["incident_history"], awkward_data_dir)


def test_history_supports_point_in_time_queries(spark, output):
    feed_rows = [
        message(line(incident_no="7", delay_text=delay), at(f"2024-01-{day}"))
        for day, delay in [(10, "5"), (11, "5"), (12, "9"), (13, "5")]
    ]
    history = IncidentHistory(spark, output).extend(messages(spark, feed_rows))

    def read_as_of(day):
        timestamp = lit(f"2024-01-{day}T00:00:00Z").cast("timestamp")
        return to_sorted_rows(
            history.as_of(timestamp).select("version_no", "delay_min")
        )

    assert list(map(read_as_of, (9, 11, 12, 20))) == [[], [(1, 5)], [(2, 9)], [(3, 5)]]


def make_incident_message(incident_no, occurred_at, arrived_at, **fields):
    return message(
        line(at(occurred_at), incident_no=incident_no, **fields), at(arrived_at)
    )


def test_correction_updates_incident_without_rewriting_files(spark, output):
    initial = [
        make_incident_message("1", "2024-01-04", "2024-01-04"),
        make_incident_message("2", "2024-01-11", "2024-01-11"),
    ]
    current = CurrentIncidents(spark, output).merge_feed(messages(spark, initial))
    original_files = set(current.read().inputFiles())

    updates = [
        make_incident_message("2", "2024-01-18", "2024-02-01"),
        make_incident_message("3", "2024-01-05", "2024-02-01"),
    ]
    current.merge_feed(messages(spark, updates))

    event_times = dict(
        to_sorted_rows(current.read().select("incident_no", "occurred_at"))
    )
    assert event_times == {
        "1": at("2024-01-04"),
        "2": at("2024-01-18"),
        "3": at("2024-01-05"),
    }
    assert original_files < set(current.read().inputFiles())


def test_late_message_between_identical_updates_creates_versions(spark, output):
    days = ["2024-01-04", "2024-01-11", "2024-01-18"]
    feed_rows = [
        make_incident_message("7", days[0], day, delay_text=delay)
        for day, delay in zip(days, "595")
    ]
    history = IncidentHistory(spark, output).extend(messages(spark, feed_rows[::2]))
    assert history.read().count() == 1

    versions_df = (
        history.extend(messages(spark, feed_rows[1:2]))
        .read()
        .select("version_no", "valid_to")
    )
    assert to_sorted_rows(versions_df) == [
        (1, at(days[1])),
        (2, at(days[2])),
        (3, None),
    ]


def test_history_handles_skewed_key_with_duplicates_and_nulls(spark, output):
    start = at("2024-01-04")
    # Synthetic reports. The long run of unparseable delays fills a segment with unchanged rows.
    delays = ["5", "9", "9", *["soon"] * 80, "5", "5", "soon"]
    arrival_times = [start + timedelta(minutes=n) for n in range(len(delays))]
    feed_rows = [
        message(line(incident_no="7", delay_text=delay, company_text=""), arrived_at)
        for delay, arrived_at in zip(delays, arrival_times)
    ]
    null_arrivals = [
        message(line(incident_no="8", delay_text=delay), None) for delay in "12"
    ]
    edge_cases = [
        *null_arrivals,
        message(line(incident_no="8"), start),
        message(None),
        message(line()),
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for increment in (
            [],
            feed_rows[::2] * 2,
            feed_rows + edge_cases + feed_rows[:9],
        ):
            history = IncidentHistory(spark, output).extend(messages(spark, increment))

    assert to_sorted_rows(
        history.read().select("incident_no", "version_no", "valid_to", "delay_min")
    ) == [
        ("7", 1, arrival_times[1], 5),
        ("7", 2, arrival_times[3], 9),
        ("7", 3, arrival_times[83], None),
        ("7", 4, arrival_times[85], 5),
        ("7", 5, None, None),
        ("8", 1, None, 1),
        ("8", 2, start, 2),
        ("8", 3, None, 10),
    ]
    log_count = history.table.log().count()
    assert (
        history.extend(messages(spark, feed_rows + edge_cases)).table.log().count()
        == log_count
    )


def make_edge_case_batches():
    """Build batches: empty, without incidents, then valid messages with duplicates and nulls."""
    first = make_incident_message(
        "7", "2024-01-04", "2024-01-04", updated_text="2024-01-04T09:00:00.0"
    )
    # The boundary between the last batch's two increments falls between these two messages.
    at_boundary = make_incident_message(
        "8", "2024-01-04", "2024-01-05", company_text="", delay_text="soon"
    )
    after_boundary = make_incident_message(
        "8", "2024-01-04", "2024-01-05T00:00:00.000001", company_text=""
    )
    last = make_incident_message("7", "2024-01-04", "2024-01-06", delay_text="5")
    null_arrivals = [message(line(incident_no="9"), None), message("a;b", None)]
    rejects = [message(None), message(line()), message(line("never", incident_no="7"))]
    return (
        [],
        null_arrivals,
        rejects,
        [last, first, *null_arrivals, after_boundary, first, at_boundary, last],
    )


def test_history_catch_up_handles_edge_case_batches(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path)
    for batch in make_edge_case_batches():
        assert IncidentHistory(spark, output).read().isEmpty()
        inbox.deliver(batch)
        history = IncidentHistory(spark, output).catch_up(inbox.stream(), increments=2)

    assert to_sorted_rows(
        history.read().select("incident_no", "version_no", "valid_to", "delay_min")
    ) == [
        ("7", 1, at("2024-01-06"), 10),
        ("7", 2, None, 5),
        ("8", 1, at("2024-01-05T00:00:00.000001"), None),
        ("8", 2, None, 10),
    ]


def test_history_resumes_after_failure_between_increments(
    spark, tmp_path, output, monkeypatch
):
    inbox = Inbox(spark, tmp_path)
    original_extend = IncidentHistory.extend
    inbox.deliver(make_edge_case_batches()[-1])

    def extend_then_fail(history, df, **kwargs):
        original_extend(history, df, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncidentHistory, "extend", extend_then_fail)
        IncidentHistory(spark, output).catch_up(inbox.stream(), increments=2)
    assert IncidentHistory(spark, output).read().count() == 2
    assert (
        IncidentHistory(spark, output).catch_up(inbox.stream(), 3).read().count() == 4
    )


def test_upsert_catch_up_handles_edge_case_batches(
    spark, tmp_path, output, empty_data_dir
):
    inbox = Inbox(spark, tmp_path)
    export_stream = tables.export_stream(spark, empty_data_dir)
    for batch in make_edge_case_batches():
        inbox.deliver(batch)
        current = CurrentIncidents(spark, output).catch_up(
            export_stream, inbox.stream(), increments=2
        )

    assert to_sorted_rows(
        current.read().select("incident_no", "updated_at", "company", "delay_min")
    ) == [
        ("7", at("2024-01-04T09:00"), "ALFA", 10),
        ("8", None, None, 10),
    ]
    reject_reasons = to_sorted_rows(current.quarantine.read().select("reject_reason"))
    assert reject_reasons == [("field_count",), ("no_number",), ("timestamp",)]


def test_interrupted_upsert_is_readable_and_resumes(
    spark, tmp_path, output, monkeypatch
):
    *_, rejects, last_batch = make_edge_case_batches()
    feed_rows = [*last_batch, *rejects, message(line(incident_no="1"))]
    data_dir = write_tables(tmp_path, feed_messages=feed_rows)
    upsert = get_queries()["incident_upsert"]
    original_merge = CurrentIncidents.merge_feed

    def merge_then_fail(current, df, **kwargs):
        original_merge(current, df, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CurrentIncidents, "merge_feed", merge_then_fail)
        upsert(spark, data_dir, output)
    assert CurrentIncidents(spark, output).read().count() == 2
    assert upsert(spark, data_dir, output).count() == 3
    assert CurrentIncidents(spark, output).quarantine.read().count() == len(rejects)


@pytest.mark.parametrize(
    "name",
    [
        "company_score_upsert_stream",
        "daily_digest",
        "daily_rollup_refresh",
        "incident_history",
        "incident_upsert",
    ],
)
def test_incremental_query_processes_appended_source_rows(
    spark, tmp_path, output, name
):
    query = get_queries()[name]
    source_tables = make_edge_case_tables()
    # The second half includes rows with timestamps at or before those in the first half.
    for half in (0, 1):
        batch_tables = {table: rows[half::2] for table, rows in source_tables.items()}
        data_dir = write_tables(tmp_path / "tables", **batch_tables)
        result_df = query(spark, data_dir, store=output)
    assert_matches_sql(result_df, SQL[name], data_dir)


def test_rollup_resumes_after_failure_between_increments(
    spark, tmp_path, output, monkeypatch
):
    inbox = Inbox(spark, tmp_path, "incident_archive")
    original_add = DailyRollup.add
    inbox.deliver(
        [record(ingested_at=at(f"2023-01-05T{hour}")) for hour in range(10, 20)]
    )

    def add_then_fail(rollup, df, **kwargs):
        original_add(rollup, df, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DailyRollup, "add", add_then_fail)
        DailyRollup(spark, output).catch_up(inbox.stream(), increments=3)
    assert to_sorted_rows(
        DailyRollup(spark, output).table.read().select("incidents")
    ) == [(4,)]

    inbox.deliver([record(ingested_at=at("2023-01-05T19"))])
    rollup = (
        DailyRollup(spark, output).catch_up(inbox.stream(), 2).catch_up(inbox.stream())
    )
    assert to_sorted_rows(rollup.table.read().select("incidents")) == [(11,)]


def test_late_record_rewrites_only_its_date_partition(spark, output):
    monday = at("2023-01-02T08:00")
    tuesday = at("2023-01-03T08:00")
    on_time = [record(monday), record(tuesday)]
    rollup = DailyRollup(spark, output).add(records(spark, on_time))
    tuesday_files = rollup.table.read({"2023-01-03"}).inputFiles()

    late = record(monday, ingested_at=monday + timedelta(weeks=9))
    daily_df = rollup.add(records(spark, [late])).table.read()

    counts = dict(to_sorted_rows(daily_df.select("occurred_on", "incidents")))
    assert counts == {monday.date(): 2, tuesday.date(): 1}
    assert rollup.table.read({"2023-01-03"}).inputFiles() == tuesday_files
    with pytest.raises(ValueError, match="whole days"):
        report_totals(daily_df, BOROUGH_DELAY, [12])
    with pytest.raises(ValueError, match="do not hold"):
        report_totals(daily_df, TopCompanies(rule=ScoreRule(long_over=15)))


def test_reprocessing_quarantined_messages_is_idempotent(spark, output):
    payloads = [line(), line("2024-1-4T8:00:00.0"), line("never"), None]
    feed_df = messages(
        spark, [message(payload, message_id=n) for n, payload in enumerate(payloads)]
    )
    store = IncidentStore(spark, output).rebuild(feed_df).rebuild(feed_df)
    quarantined_df = store.quarantine()
    assert to_sorted_rows(quarantined_df.select("message_id", "payload"))[1] == (
        2,
        f"{payloads[2]}\n".encode(),
    )

    def reprocess():
        recovered_df = get_queries()["reprocess_rejected_times"](
            spark, "no feed is needed", output
        )
        return to_sorted_rows(recovered_df.select("message_id")), set(
            Path(output).rglob("*")
        )

    first_run = reprocess()
    assert reprocess() == first_run and first_run[0] == [(1,)]
    assert to_sorted_rows(store.incidents().select("message_id", "slot")) == [
        (0, "AM"),
        (1, "AM"),
    ]
    assert to_sorted_rows(store.quarantine().select("message_id")) == [(2,), (3,)]


def test_late_messages_are_stored_with_their_payload(spark, output):
    closing_message = message(line("2024-01-05T00:00:01.000"), at("2024-01-05T01:00"))
    on_time = message(line(), at("2024-01-05T01:00"))
    late = message(line(), at("2024-01-05T01:00:00.0025"))

    stored_df = write_late_messages(
        messages(spark, [closing_message, on_time, late]), output
    )

    result_df = stored_df.select(
        "message_id", "window_hours", "missed_by_ms", "payload"
    )
    assert to_sorted_rows(result_df) == [(late["message_id"], 24, 2, late["payload"])]
