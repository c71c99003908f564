"""Tests for the audit queries, using small synthetic datasets with injected anomalies."""

from datetime import timedelta

import pytest

from schoolrun.operators.decoding import INCIDENT_COLUMNS, decode_messages
from schoolrun.plans.companies import delays_near_threshold
from schoolrun.plans.corrections import corrections_by_company
from schoolrun.plans.lateness import compare_published_leaders
from schoolrun.plans.meters import meter_volumes
from schoolrun.plans.names import unscored_by_sender
from schoolrun.plans.partitions import detect_stalls
from schoolrun.sources.tables import SCHEMAS
from tests.compare import to_sorted_rows
from tests.samples import at, make_dataframe, line, message, messages, record, records

START = at("2024-01-04")


def make_incidents(spark, feed_rows):
    metadata_cols = ["message_id", "arrived_at", "sender"]
    return decode_messages(
        messages(spark, feed_rows), *metadata_cols, "incident_no", *INCIDENT_COLUMNS
    )


def test_detects_stalled_partition_but_ignores_idle_topic(spark):
    active_hours = [*range(10), *range(30, 40)]
    feed_rows = [
        message(
            None, START + timedelta(hours=hour, minutes=minute), partition_no=partition
        )
        for hour in active_hours
        for minute in range(5)
        for partition in (0, 1)
        if partition == 0 or hour not in (3, 4, 5, 6)
    ]
    assert to_sorted_rows(detect_stalls(messages(spark, feed_rows))) == [
        (1, at("2024-01-04T02:04"), at("2024-01-04T07:00"), 20, 16.0, 5)
    ]


def test_detects_stalled_partition_that_never_resumes(spark):
    feed_rows = [
        message(None, START + timedelta(hours=hour), partition_no=partition)
        for partition, hours in enumerate([48, 24])
        for hour in range(hours)
    ]
    assert to_sorted_rows(detect_stalls(messages(spark, feed_rows))) == [
        (1, at("2024-01-04T23"), None, 24, 12, None)
    ]


def test_detects_company_underreporting_delays_near_threshold(spark):
    delays = {
        "SHAVES": [30] * 39 + [35],
        "ALFA": [25, 35] * 20,
        "BRAVO": [21, 40, 20, 41] * 20,
    }
    rows = [
        record(company=name, delay_min=delay)
        for name in delays
        for delay in delays[name]
    ]

    by_company = {
        row.company: row
        for row in delays_near_threshold(records(spark, rows * 2)).collect()
    }

    assert by_company["SHAVES"][1:] == (
        39,
        1,
        0.975,
        0.5,
        pytest.approx(5.172, abs=1e-3),
    )
    assert (
        by_company["BRAVO"][1:] == by_company["ALFA"][1:]
        and by_company["ALFA"].z_score < 0
    )


def test_late_report_ranks_first_only_in_final_ranking(spark):
    feed_rows = [
        message(line(), START),
        message(line("2024-01-05T08:00:00.0"), START + timedelta(days=1)),
        message(line(company_text="TARDY", delay_text="45"), START + timedelta(days=2)),
    ]
    assert to_sorted_rows(
        compare_published_leaders(make_incidents(spark, feed_rows))
    ) == [
        (START, "ALFA", 1, 0.2, 2, 0.2),
        (START, "TARDY", None, None, 1, 0.4),
    ]


def test_corrections_compare_only_first_and_last_message(spark):
    delays = {
        "shrinks": ["45", "30"],
        "returns": ["10", "50", "10"],
        "resent": ["5", "5"],
    }
    feed_rows = [
        message(
            line(incident_no=incident_no, delay_text=delay),
            START + timedelta(hours=3 * i),
        )
        for incident_no in delays
        for i, delay in enumerate(delays[incident_no])
    ]
    corrections_df = corrections_by_company(make_incidents(spark, feed_rows))
    assert to_sorted_rows(corrections_df) == [("ALFA", 3, 1, 0, 0, 0, 1, 1, 0, 3.0)]


def test_blank_company_is_attributed_to_sender(spark):
    lines = [
        line(),
        line(),
        line(company_text=" ", reason="Heavy Traffic", delay_text="31"),
    ]
    feed_rows = [message(text, sender="op-1") for text in lines]
    unscored_df = unscored_by_sender(make_incidents(spark, feed_rows))
    assert to_sorted_rows(unscored_df) == [("op-1", "ALFA", 3, 1, 0.6, 0.6)]


def test_meter_volume_excludes_polling_gaps(spark):
    rates_by_second = {-1: 100, 0: 10, 1: '"NaN"', 2: 20, 62: 1_000, 63: 5}
    polls = [
        (7, 1, 24, START + timedelta(seconds=second), f'[{{"avg": {rate}}}]', None)
        for second, rate in rates_by_second.items()
    ]
    volumes_df = meter_volumes(make_dataframe(spark, polls * 2, SCHEMAS["meter_polls"]))
    assert to_sorted_rows(volumes_df) == [(7, 1, 24, "in", 4.0, 55.0, 1, 60.0)]
