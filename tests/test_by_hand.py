"""Boundary tests for each business rule, with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from schoolrun.catalog import get_queries
from schoolrun.functions.incidents import MECHANICAL, TRAFFIC
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import at, line, message, record, write_tables

WEEKS = [at("2023-01-05") + timedelta(weeks=i) for i in range(9)]
MORNING = timedelta(hours=8)


def make_export_rows(lines):
    return [
        ("week.csv", row_no, text) for row_no, text in enumerate(["header", *lines], 1)
    ]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, **tables):
        return to_sorted_rows(
            get_queries()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def test_cube_distinguishes_empty_values_from_totals(result):
    rows = [
        record(at("2023-01-05T19:00"), borough="", delay_min=30),
        record(at("2023-01-05T19:00:00.001"), borough="", delay_min=31),
        record(at("2023-01-05T11:59:59.999"), delay_min=-1),
    ]
    cube = result("delay_cube", incident_archive=rows)
    assert [
        (row[1], *row[3:]) for row in cube if row[0] is None and row[2] is None
    ] == [
        (None, None, 3, 2, 1, 30.5),
        (None, "AM", 1, 0, 0, None),
        (None, "OFF", 1, 1, 1, 31),
        (None, "PM", 1, 1, 0, 30),
        ("", None, 2, 2, 1, 30.5),
        ("", "OFF", 1, 1, 1, 31),
        ("", "PM", 1, 1, 0, 30),
        ("North", None, 1, 0, 0, None),
        ("North", "AM", 1, 0, 0, None),
    ]
    assert len(cube) == 4 * 9


def test_adjacent_delay_intervals_do_not_overlap(result):
    delays_by_start = {"22:00": 30, "22:30": 90, "23:50": 11, "23:55": 721}
    rows = [
        record(at(f"2023-01-05T{time}"), delay_min=delay)
        for time, delay in delays_by_start.items()
    ]
    assert result("peak_concurrent_delays", incident_archive=rows + rows[:1]) == [
        ("North", date(2023, 1, 5), 2, at("2023-01-05T23:50")),
        ("North", date(2023, 1, 6), 1, at("2023-01-06")),
    ]


def test_spike_must_exceed_median_by_more_than_three_mads(result):
    # The baseline has a median of 3 and a median absolute deviation (MAD) of 2.
    counts = {
        "North": [1, 0, 1, 2, 4, 5, 5, 20, 9],
        "South": [1, 0, 1, 2, 4, 5, 5, 20, 10],
    }
    rows = [
        record(week, borough=borough)
        for borough in counts
        for week, count in zip(WEEKS, counts[borough])
        for _ in range(count)
    ]
    assert result("disruption_spike_days", incident_archive=rows) == [
        ("North", WEEKS[8].date(), 9, 3, 2, False),
        ("South", WEEKS[8].date(), 10, 3, 2, True),
    ]


def test_scorecard_breaks_ties_by_name_and_has_null_previous_rank_after_gap(result):
    rows = [
        record(WEEKS[0] + MORNING, company="B", reason=TRAFFIC, delay_min=31),
        *[record(WEEKS[0] + timedelta(hours=19), company="", delay_min=30)] * 3,
        record(WEEKS[0] + MORNING, company=None, reason=MECHANICAL, delay_min=99),
        record(WEEKS[1] + MORNING, company="B", reason=MECHANICAL, delay_min=0),
        record(WEEKS[2] + MORNING, company=""),
    ]
    assert result("company_scorecard", incident_archive=rows) == [
        (WEEKS[0], "", 0, 0, 3, 0.6, 1, None),
        (WEEKS[0], "B", 0, 2, 0, 0.6, 2, None),
        (WEEKS[1], "B", 1, 0, 0, 0.5, 1, 2),
        (WEEKS[2], "", 0, 0, 1, 0.2, 1, None),
    ]


def test_streak_ends_outside_top_five_or_on_empty_week(result):
    weekly_companies = ["AZ", "ABCDZ", "ABCDEZ", "Z", "", "Z"]
    rows = [
        record(week + MORNING, company=c)
        for week, names in zip(WEEKS, weekly_companies)
        for c in names
    ]
    streaks = result("top_company_streaks", incident_archive=rows)
    assert [row[1:] for row in streaks if row[0] == "Z"] == [
        (WEEKS[0], WEEKS[1], 2, 2),
        (WEEKS[3], WEEKS[3], 1, 1),
        (WEEKS[5], WEEKS[5], 1, 1),
    ]


def test_top_company_depends_on_weights_and_threshold(result):
    rows = [record(company="A", reason=MECHANICAL)]
    rows += [record(company="B", reason=TRAFFIC, delay_min=30)]
    scenarios = result("score_weight_sensitivity", incident_archive=rows)
    leaders = {row[:4]: row[4] for row in scenarios if row[6]}
    cases = [(5, 3, 2, 30), (5, 3, 2, 15), (6, 3, 1, 15), (4, 4, 2, 60), (4, 5, 1, 60)]
    assert len(scenarios) == 2 * 108 and [leaders[case] for case in cases] == [*"ABAAB"]


def test_message_is_late_after_one_day_and_null_payloads_are_not_duplicates(result):
    day_later = at("2024-01-05T08:00")
    feed_rows = [
        message(line(), day_later, sender=""),
        message(line(), day_later, sender=None),
        message(line(delay_text="?"), day_later + timedelta(microseconds=1), sender=""),
        *(message(None, day_later, sender=None) for _ in range(2)),
    ]
    assert result("sender_quality_scorecard", feed_messages=feed_rows) == [
        (None, at("2024-01-04"), 3, 2, 1, 0, 0, 0),
        ("", at("2024-01-04"), 2, 0, 0, 1, 1, 0.5),
    ]


def test_partition_audit_tolerates_events_one_second_out_of_order(result):
    seconds_by_offset = {10: "05.000", 11: "04.000", 15: "03.999"}
    feed_rows = [
        message(line(f"2024-01-04T08:00:{s}"), log_offset=n)
        for n, s in seconds_by_offset.items()
    ]
    feed_rows += [
        message(line("2024-01-04T08:00:07.5"), partition_no=1),
        message("cut", partition_no=2),
    ]
    assert result("topic_partition_audit", feed_messages=feed_rows) == [
        (0, 3, 3, 3, 1, 1_001, 2_500),
        (1, 1, 0, 1, 0, 0, 0),
        (2, 1, 0, 0, 0, None, None),
    ]


def test_rate_requires_numeric_value_in_first_array_element(result):
    responses = [
        ('[{"avg": 6}, 1]', '[{"avg": "NaN"}]'),
        ('[{"avg":2}]', '{"avg":3}'),
        ("[]", None),
    ]
    polls = [(1, 2, 24, week, *pair) for week, pair in zip(WEEKS, responses)]
    assert result("throughput_run_summary", meter_polls=polls + polls[:1]) == [
        (1, 2, 24, "in", 3, 1, 4, 6, 2),
        (1, 2, 24, "out", 3, 3, None, None, None),
    ]


def test_output_throughput_excludes_arrivals_after_window_close(result):
    closed_at = at("2024-01-11")
    feed_rows = [
        message(line("2024-01-05T00:00:00.999"), at("2024-01-05")),
        message(line("2024-01-05T00:00:01.000"), closed_at),
        message(line(borough=""), closed_at),
        message(line(), closed_at + timedelta(microseconds=1)),
    ]
    expected = [(query_no, 24, closed_at, 1, 1, 1 / 604_800) for query_no in (2, 3)]
    assert_same_rows(result("output_throughput", feed_messages=feed_rows), expected)


def test_drift_includes_values_present_in_only_one_source(result):
    archive_rows = [
        record(company=None, delay_min=-1),
        *[record(borough="South", company="")] * 3,
    ]
    feed_rows = [
        message(line(company_text="", delay_text=delay)) for delay in ("19", "20")
    ]
    drift = result(
        "feed_drift_monitor", incident_archive=archive_rows, feed_messages=feed_rows
    )
    assert [row[1:] for row in drift] == [
        ("borough", 2, 0.75, 0),
        ("company", 2, 0.75, 0),
        ("delay", 2, 0.5, 0.5),
        ("hour", 2, 0, 0),
        ("reason", 2, 0, 0),
    ]


def test_reason_effects_sum_to_total_delay_change(result):
    delays = [(0, "a", 10), (0, "", 30), (1, "a", 20), (1, "new", 60), (3, "a", 5)]
    rows = [
        record(WEEKS[n] + MORNING, reason=name, delay_min=delay)
        for n, name, delay in delays
    ]
    assert result("delay_change_attribution", incident_archive=rows) == [
        (WEEKS[1], "North", "", 20, 0, 0),
        (WEEKS[1], "North", "a", 20, 0, 5),
        (WEEKS[1], "North", "new", 20, 15, 0),
    ]


def test_borough_ranking_breaks_ties_by_name_and_keeps_whitespace_names(result):
    delays = [("b", 10), ("b", 20), (" ", 15), ("B", 16), ("", 99), ("B", -1)]
    rows = [record(borough=borough, delay_min=delay) for borough, delay in delays]
    ranked = result("rank_boroughs", incident_archive=rows)
    assert [row[2:] for row in ranked] == [
        (1, "B", 1, 16),
        (2, " ", 1, 15),
        (3, "b", 2, 15),
    ] * 3
    assert ranked[-1][:2] == (720, at("2022-12-24"))


def test_empty_slot_has_null_shares(result):
    reasons_by_time = {"04:59:59.999": "night", "12:00": "", "19:00": "late"}
    rows = [
        record(at(f"2023-01-05T{t}"), reason=name, delay_min=-1)
        for t, name in reasons_by_time.items()
    ]
    counts = result("reason_slot_counts", incident_archive=rows)
    assert [row[2:] for row in counts] == [
        ("", 0, 1, None, 0.5),
        ("late", 0, 1, None, 0.5),
    ] * 2


def test_delay_trend_uses_seven_day_rolling_window(result):
    delays = [(0, 10), (0, 20), (6, 60), (7, 0)]
    rows = [
        record(WEEKS[0] + timedelta(day) + MORNING, delay_min=delay)
        for day, delay in delays
    ]
    assert [
        row[2:] for row in result("borough_delay_trend", incident_archive=rows)
    ] == [
        (2, 15, 15, None),
        *[(0, None, 15, None)] * 5,
        (1, 60, 30, None),
        (1, 0, 30, 15),
    ]


def test_percentiles_are_not_interpolated(result):
    rows = [
        record(delay_min=delay) for delay in (-1, 0, 1, 2, 3, 4, 20, 25, 30, 31, 900)
    ]
    expected = (WEEKS[0], "North", 10, 4, 31, 900, 900, 0.2)
    assert result("delay_distribution", incident_archive=rows) == [expected]


def test_daily_rate_includes_weekdays_without_records(result):
    rows = [record(reason=reason, delay_min=-1) for reason in ("a", "")]
    profile = result(
        "weekday_hour_profile", incident_archive=[*rows, record(WEEKS[3], borough="")]
    )
    assert profile == [("North", 4, 8, 2, 0.5, None, "")]


def test_monthly_statement_accumulates_score_across_months(result):
    rows = [
        record(at("2023-01-31T19:00"), reason=MECHANICAL, delay_min=31, bus=""),
        *(
            record(at("2023-02-01T05:00"), reason=TRAFFIC, delay_min=30, bus=bus)
            for bus in "vV"
        ),
        record(at("2023-02-01T05:00"), company=""),
    ]
    expected = [
        ("", date(2023, 2, 1), 1, 10, 0.2, 1, 0.2, 0.25, 0.2),
        ("ALFA", date(2023, 1, 1), 1, 31, 1.0, 0, None, 1.0, 1.0),
        ("ALFA", date(2023, 2, 1), 2, 60, 0.6, 2, 0.3, 0.75, 1.6),
    ]
    assert_same_rows(
        result("company_monthly_statement", incident_archive=rows), expected
    )


def test_routes_without_riders_are_ranked_by_name(result):
    incidents = [("b", 720, None), ("a", 5, -3), ("c", 2, 7), ("c", 721, 7), ("", 9, 9)]
    rows = [
        record(route=route, delay_min=delay, riders=riders)
        for route, delay, riders in incidents
    ]
    worst_routes = [
        row[2:] for row in result("worst_routes", incident_archive=rows * 2)
    ]
    assert worst_routes == [(1, "c", 1, 2, 14), (2, "a", 1, 5, 0), (3, "b", 1, 720, 0)]


def test_school_is_counted_once_per_distinct_line(result):
    duplicate_line = line(schools=" a,,a\t,A", company_text="", delay_text="?")
    lines = [
        duplicate_line,
        duplicate_line,
        *(line(schools="a", company_text=name) for name in "ZY"),
    ]
    impact = result("school_impact", export_lines=make_export_rows(lines))
    assert impact == [("A", 1, 1, 0, None), ("a", 3, 1, 20, "Y")]


def test_thirty_day_window_includes_twenty_nine_preceding_days(result):
    rows = [
        record(WEEKS[0] + timedelta(day), reason=MECHANICAL)
        for day in (0, 1, 1.5, 29, 30)
    ]
    buses = result("repeat_breakdown_buses", incident_archive=rows)
    assert buses == [("ALFA", "V1", 4, date(2023, 2, 4), 1, 10, 3)]


def test_reconciliation_requires_all_incident_versions_to_match(result):
    unchanged = line(incident_no="1", company_text="")
    original = line(incident_no="2")
    payloads = [
        unchanged,
        unchanged,
        original,
        line(at("2024-01-09"), incident_no="2"),
        line(incident_no="3"),
    ]
    export_rows = make_export_rows(
        [unchanged, original, line(incident_no="03"), line()]
    )
    counts = result(
        "feed_export_reconcile",
        feed_messages=[*map(message, payloads)],
        export_lines=export_rows,
    )
    assert counts == [(date(2024, 1, 4), 1, 1, 1, 1)]


def test_correction_to_outside_service_hours_retracts_score(result):
    correction = line("2024-01-04T19:00:00.001", incident_no="1")
    payloads = [
        line(incident_no="1", reason=MECHANICAL),
        correction,
        *[line(company_text="B")] * 2,
    ]
    restated = result(
        "top_companies_restatement", feed_messages=list(map(message, payloads))
    )
    assert [row[1:] for row in restated] == [
        ("ALFA", 1, 0.5, None, None),
        ("B", 2, 0.4, 1, 0.4),
    ]


def messages_around_window_close():
    closed_at = at("2024-01-05T01:00")
    after_close = at("2024-01-05T01:00:00.000001")
    return [
        message(line("2024-01-05T00:01:00.0"), closed_at),
        message(line(), closed_at),
        message(line(delay_text="30"), after_close),
        message(line(borough="South"), after_close),
    ]


def test_message_arriving_at_window_close_is_published(result):
    impact = result("late_data_impact", feed_messages=messages_around_window_close())
    assert [row[1:] for row in impact] == [
        ("North", 1, 10, 2, 20),
        ("South", 0, None, 1, 10),
    ]


def test_daily_window_closes_exactly_at_allowed_lateness(result):
    sweep = result(
        "lateness_allowance_sweep", feed_messages=messages_around_window_close()
    )
    assert len(sweep) == 18
    assert [row for row in sweep if row[2]] == [(1, 24, 2, 0.5, 1), (60, 24, 2, 0.5, 1)]


def test_exclusion_funnel_distinguishes_blank_from_missing(result):
    payloads = [
        line(borough=" ", company_text="(cut)", delay_text=""),
        line(borough="", delay_text="721"),
        line(company_text=" "),
        line("2024-01-04T19:00:00.001"),
    ]
    funnel = result(
        "report_exclusion_funnel", feed_messages=list(map(message, payloads))
    )
    assert funnel == [(date(2024, 1, 4), 4, 1, 1, 1, 1, 3, 2, 1)]


def test_explicit_zero_is_not_blank_and_twelve_hour_cap_is_inclusive(result):
    feed_rows = [message(line(delay_text=text)) for text in (" ", "0", "12h", "13h")]
    expected = (at("2023-12-19"), "North", 4, 1, 1, 375, 500, 240, 360)
    assert result("delay_rule_sensitivity", feed_messages=feed_rows) == [expected]


def test_field_profile_uses_code_point_length_and_ascii_digits(result):
    lines = [line(borough=text) for text in ("", "12", "٣", "𝔸𝔸𝔸", "a;b")]
    profile = result("line_field_profile", export_lines=make_export_rows(lines))
    assert [profile[0], profile[9]] == [
        (0, 4, 0, 0, 0, None, 0),
        (9, 1, 3, 1, 3, "12", 1),
    ]


def test_input_throughput_uses_arrival_time_regardless_of_service_hours(result):
    times = ["00:59:59", "00:59:59.999999", "01:00"]
    feed_rows = [
        message(line("2024-01-04T02:00:00.0"), at(f"2024-02-01T{time}"))
        for time in times
    ]
    assert result(
        "input_throughput", feed_messages=[*feed_rows, message(line(borough=""))]
    ) == [
        (1, at("2024-02-01T00:59:59"), 2, 2, 2),
        (1, at("2024-02-01T01:00"), 1, 3, 1),
        (3_600, at("2024-02-01T00:00"), 2, 2, 2 / 3_600),
        (3_600, at("2024-02-01T01:00"), 1, 3, 1 / 3_600),
    ]


def test_flags_all_keys_tied_for_latest_ingest_time(result):
    rows = [
        record(company=name, ingested_at=WEEKS[n])
        for name, n in [("", 2), ("A", 1), ("B", 2)]
    ]
    rows += [record(company="A", delay_min=-1, ingested_at=WEEKS[3])]
    assert [
        row[1:] for row in result("latest_ingest_per_key", incident_archive=rows)
    ] == [
        ("borough", "North", 3, WEEKS[2], True),
        ("company", "", 1, WEEKS[2], True),
        ("company", "A", 1, WEEKS[1], False),
        ("company", "B", 1, WEEKS[2], True),
        ("reason", "Other", 4, WEEKS[3], True),
    ]
