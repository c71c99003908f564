"""Tests for parsing and cleaning manually entered fields. The malformed inputs are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, col, struct

from schoolrun.functions.text import split_distinct_items, decode_message_line
from schoolrun.functions.times import parse_time_leniently, window_label, window_start
from schoolrun.operators.cleaning import (
    with_company,
    with_delay,
    with_event_time,
    with_slot,
)
from schoolrun.operators.decoding import decode_messages, parse_messages
from tests.compare import to_sorted_rows
from tests.samples import at, make_dataframe, line, message, messages

DELAY_CASES = {
    "": (0, "blank"),
    " \t": (0, "blank"),
    "0": (0, "minutes"),
    "15-ott": (15, "minutes"),
    "\t20 MINS ": (20, "minutes"),
    "20-25": (20, "minutes"),
    "0" * 40 + "7": (7, "minutes"),
    "1:30": (1, "minutes"),
    "720": (720, "minutes"),
    "1 HR": (60, "hours"),
    "1/2 hour": (60, "hours"),
    "1.5h": (60, "hours"),
    "13h": (780, "hours"),
    "45min-1hr": (2_700, "hours"),
    "35791394h": (2_147_483_640, "hours"),
    "ott-15": (10, "month"),
    "ott--15": (10, "month"),
    "MAG-10": (5, "month"),
    "dic-": (12, "month"),
    "gen-h": (1, "month"),
    **dict.fromkeys(
        [
            "721",
            "35791395h",
            "9" * 30,
            "9" * 30 + "h",
            "ott---15",
            "ott",
            "oct-15",
            "ott -15",
        ]
        + ["n,f-", "half hour", "-5", "-", "--", "２０", "\xa09", None],
        (None, "invalid"),
    ),
}

COMPANY_CASES = {
    **dict.fromkeys(["", " \t\x00", None]),
    **dict.fromkeys([" ALFA ", "ALFA\t", "ALFA, INC."], "ALFA"),
    **dict.fromkeys(["ALFA(B2), X", "ALFA,,", "ALFA,\nX"], "ALFA"),
    "ALFA (B2)": "ALFA ",
    "ALFA, ": "ALFA,",
    "ALFA (": "ALFA (",
    "(B2) ALFA": "",
    ",": ",",
    "élan é": "élan é",
    "\xa0alfa": "\xa0alfa",
}

TIMESTAMP_CASES = {
    "2024-02-29T06:00:00.000": at("2024-02-29T06:00"),
    "2024-03-10T02:30:00.5": at("2024-03-10T02:30:00.500"),
    "1899-12-30T23:59:59.99": at("1899-12-30T23:59:59.990"),
    **dict.fromkeys(
        ["", "2024-01-02T06:00:00", "2023-02-29T06:00:00.0", "2024-13-02T06:00:00.0"]
        + ["2024-1-2T6:00:00.0", "2024-01-02T06:00:00.0Z", "2024-01-02T06:00:00.1234"]
        + ["2024-01-02T24:00:00.0", "2024-01-02T23:59:60.0", "2024-01-02T06:00:00.0\n"]
        + ["2024-01-02 06:00:00.0", "0000-01-02T06:00:00.0", "２024-01-02T06:00:00.0"]
    ),
}

LENIENT_TIMESTAMP_CASES = {
    "2024-1-2T6:0:0.5": at("2024-01-02T06:00:00.005"),
    "2023-13-02T06:00:00.000250": at("2024-01-02T06:00:00.250"),
    "2023-02-30T06:00:00.000Z": at("2023-03-02T06:00"),
    "2024-00-00T24:60:60.1000": at("2023-12-01T01:01:01"),
    **dict.fromkeys(
        ["", "2024-01-02T06:00:00", "2024-01-02T06:00:00.1234567", "01/02/2024 06:00"]
    ),
}

SLOT_CASES = {
    "05:00:00": "AM",
    "11:59:59.999": "AM",
    "12:00:00": "PM",
    "19:00:00": "PM",
    **dict.fromkeys(["00:00:00", "04:59:59.999", "19:00:00.000001", "23:59:59"]),
}


def make_text_df(spark, values):
    return make_dataframe(spark, [(value,) for value in values], "text string")


def test_parses_delays(spark):
    parsed_df = with_delay(make_text_df(spark, DELAY_CASES), "text")
    assert (
        dict(
            to_sorted_rows(parsed_df.select("text", struct("delay_min", "delay_rule")))
        )
        == DELAY_CASES
    )


def test_delay_cap_is_configurable(spark):
    parsed_df = with_delay(make_text_df(spark, ["60", "61", "2h"]), "text", cap=60)
    assert dict(to_sorted_rows(parsed_df.select("text", "delay_min"))) == {
        "60": 60,
        "61": None,
        "2h": 120,
    }


def test_normalizes_company_names(spark):
    assert (
        dict(to_sorted_rows(with_company(make_text_df(spark, COMPANY_CASES), "text")))
        == COMPANY_CASES
    )


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Europe/London"])
def test_parses_timestamps_regardless_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    assert (
        dict(
            to_sorted_rows(
                with_event_time(make_text_df(session, TIMESTAMP_CASES), "text")
            )
        )
        == TIMESTAMP_CASES
    )


def test_parses_timestamps_leniently(spark):
    parsed_df = make_text_df(spark, LENIENT_TIMESTAMP_CASES).withColumn(
        "time", parse_time_leniently(col("text"))
    )
    assert dict(to_sorted_rows(parsed_df)) == LENIENT_TIMESTAMP_CASES


@pytest.mark.parametrize("day", ["2024-03-10", "1969-12-31"])
def test_assigns_time_slots(spark, day):
    rows = [(text, at(f"{day}T{text}")) for text in SLOT_CASES]
    times_df = make_dataframe(spark, rows, "text string, occurred_at timestamp")
    assert (
        dict(to_sorted_rows(with_slot(times_df).select("text", "slot"))) == SLOT_CASES
    )


def test_windows_are_aligned_to_unix_epoch(spark):
    times_df = make_dataframe(
        spark, [(at("2024-01-01T13:30"),)], "occurred_at timestamp"
    )
    labels_df = times_df.select(
        array(*(window_label(window_start(h)) for h in (6, 24, 168, 720)))
    )
    assert to_sorted_rows(labels_df) == [
        (
            (
                "2024-01-01T12:00",
                "2024-01-01T00:00",
                "2023-12-28T00:00",
                "2023-12-19T00:00",
            ),
        )
    ]


def test_list_items_are_trimmed_and_deduplicated(spark):
    items_df = make_text_df(spark, [" a ,,\tb c,a,A, ", ""]).select(
        split_distinct_items("text")
    )
    assert to_sorted_rows(items_df) == [((),), (("a", "b c", "A"),)]


def test_only_one_line_ending_is_removed(spark):
    cases = {
        b"a\r\n": "a",
        b"a\n\n": "a\n",
        b"a\r": "a\r",
        b"\n": "",
        b"": "",
        None: None,
    }
    payloads_df = make_dataframe(
        spark, [(payload,) for payload in cases], "payload binary"
    )
    assert (
        dict(
            to_sorted_rows(
                payloads_df.withColumn("line", decode_message_line(col("payload")))
            )
        )
        == cases
    )


def test_malformed_utf8_replacement_follows_unicode_standard(spark):
    rng = random.Random(1)
    alphabet = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e2 ed ef f0 f4 f5 ff")
    byte_strings = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)
    ]
    template = line(borough="?").encode()
    feed_rows = [
        message(template.replace(b"?", raw), message_id=n)
        for n, raw in enumerate(byte_strings)
    ]
    decoded_df = decode_messages(messages(spark, feed_rows), "message_id", "borough")
    assert to_sorted_rows(decoded_df) == list(
        enumerate(raw.decode(errors="replace") for raw in byte_strings)
    )


def test_assigns_reject_reasons(spark):
    payloads = [line(), None, b"", line() + ";", line()[:-1], line("soon")]
    feed_rows = [message(payload, message_id=n) for n, payload in enumerate(payloads)]
    parsed_df = parse_messages(
        messages(spark, feed_rows), "message_id", "reject_reason", "field_count"
    )
    assert to_sorted_rows(parsed_df) == [
        (0, None, 21),
        (1, "field_count", 0),
        (2, "field_count", 1),
        (3, "field_count", 22),
        (4, "field_count", 20),
        (5, "timestamp", 21),
    ]
