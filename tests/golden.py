"""Golden data: 14 synthetic input lines covering every report rule, and their expected output."""

from tests.samples import line

LINES = [
    line(
        event_time,
        borough=borough,
        reason=reason,
        company_text=company,
        delay_text=delay,
    )
    for event_time, borough, reason, company, delay in [
        ("2015-09-02T04:59:59.999", "Bronx", "Heavy Traffic", "ALFA", "10"),
        ("2015-09-02T05:00:00.000", "Bronx", "Heavy Traffic", "ALFA, INC.", "30 MINS"),
        ("2015-09-02T07:00:00.000", "Bronx", "Mechanical Problem", "ALFA", "31"),
        ("2015-09-02T08:00:00.000", "Queens", "Heavy Traffic", "ALFA (B2)", "1 hr"),
        ("2015-09-02T09:00:00.000", "Queens", "Flat Tire", "BRAVO", ""),
        ("2015-09-02T11:59:59.999", "", "Flat Tire", "BRAVO", "45"),
        ("2015-09-02T12:00:00.000", "Bronx", "Other", "CHARLIE", "unknown"),
        ("2015-09-02T15:00:00.000", "Queens", "Other", "", "ott-15"),
        ("2015-09-02T16:00:00.000", "Bronx", "Other", "DELTA", "20-25"),
        ("2015-09-02T17:00:00.000", "Bronx", "Other", "ECHO", "5"),
        ("2015-09-02T19:00:00.000", "Bronx", "Mechanical Problem", "FOXTROT", "15"),
        ("2015-09-02T19:00:00.001", "Bronx", "Other", "ALFA", "10"),
        ("2015-09-03T06:00:00.000", "Queens", "", "ALFA", "720"),
        ("not-a-date", "Bronx", "Other", "ALFA", "10"),
    ]
]

DAILY_TEXT = {
    1: [
        "2015-09-02T00:00, Bronx, 20.2, Queens, 23.333333333333332",
        "2015-09-03T00:00, Queens, 720.0",
    ],
    2: [
        "2015-09-02T00:00,  AM: Flat Tire, Heavy Traffic, Mechanical Problem; "
        "PM: Other, Mechanical Problem, Flat Tire",
        "2015-09-03T00:00,  AM: ; PM: ",
    ],
    3: [
        "2015-09-02T00:00, ALFA, 1.3, ALFA , 0.6, BRAVO, 0.6000000000000001, FOXTROT, 0.5, "
        "DELTA, 0.2",
        "2015-09-03T00:00, ALFA, 0.4",
    ],
}
