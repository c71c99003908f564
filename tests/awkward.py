"""Input tables covering edge cases: ties, boundaries, duplicates, hot keys and malformed text.

All data is synthetic, including the deliberately corrupted payloads.
"""

import random
from datetime import datetime, timedelta

from tests.samples import at, line, message, record

_FIRST_DAY = at("2024-02-01")
_TIMES_OF_DAY = [
    timedelta(hours=hours, milliseconds=millis)
    for hours, millis in [
        *((0, millis) for millis in (0, 999, 1_000, 1_001, 60_000)),
        *((hours, millis) for hours in (5, 6, 7, 12, 19) for millis in (-1, 0, 1)),
        (8, 0),
        (9, 0),
        (15, 500),
        (23.5, 0),
        (24, -1),
    ]
]
_BOROUGHS = ["North"] * 5 + [
    "South",
    "South",
    "north",
    "North ",
    " ",
    "",
    "Île",
    "ｚ",
    "𝔸",
]
_REASONS = ["Mechanical Problem", "Heavy Traffic"] * 3 + [
    "Other",
    "",
    " ",
    "heavy traffic",
]
_COMPANIES = [
    "ALFA"
] * 5 + "ALFA ,alfa,A.L.F.A.,ALFAS,BETA,BETA\t,ZETA,Éta,𝔸,ｚ,X,.,".split(",")
_COMPANY_TEXTS = _COMPANIES + [
    "ALFA, INC.",
    "ALFA (Y2)",
    "(Y2) ALFA",
    "ALFA,",
    " ",
    "\x01BETA (",
]
_DELAY_TEXTS = (
    "|  |0|5|10|15|16|30|31|60|61|720|721|13h|45min-1hr|ott-15|OTT---1|unknown|\t20 MINS |007|"
    "99999999999999999999|35791394H|35791395h|-5|２０"
).split("|")
_BAD_TIMES = [
    "",
    "2024-02-30T06:00:00.000",
    "2024-13-00T25:61:61.000250",
    "2024-2-3T6:00:00.5",
    "2024-02-03T06:00:00",
    "2024-02-03T06:00:00.000Z",
    "2024-02-03T06:00:00.1234567",
    " 2024-02-03T06:00:00.000",
    "2024-02-03T24:00:00.000",
]
_UPDATE_TIMES = ["", "2024-05-01", "2024-05-01T00:00:00.0", "2024-05-02T00:00:00.0"]
_REPLIES = [
    '[{"id":"rate","avg":1.5}]',
    ' [ {"avg": 7, "more": {"avg": 1}}, 3, "x"] ',
    '[{"avg":2e3},{"avg":1}]',
    '[{"avg":-0.25}]',
    '[{"avg":"NaN"}]',
    '[{"avg":"1.5"}]',
    '[{"avg":null}]',
    '[{"avg":true}]',
    '[{"avg":[1]}]',
    '[{"AVG":1}]',
    '[{"avg":1}',
    '[{"avg":1},{"avg"',
    '[{"avg":1}] trailing',
    "[{'avg':1}]",
    '[[{"avg":1}]]',
    '["{\\"avg\\":1}"]',
    '{"avg":1}',
    "[]",
    "",
    None,
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feed = make_edge_case_feed(rng)
    return {
        "feed_messages": feed,
        "export_lines": _make_export_lines(rng, feed),
        "incident_archive": make_edge_case_archive(rng),
        "meter_polls": _make_polls(rng),
    }


def make_edge_case_feed(rng: random.Random, size: int = 1_500) -> list[dict]:
    rows = []
    offsets = dict.fromkeys(range(3), -40_000)
    for _ in range(size):
        event_time = _random_timestamp(rng)
        text = _random_incident_line(rng, event_time)
        payload = rng.choice(
            [(text + rng.choice(["\n", "\r\n", "", "\r", "\n\n"])).encode()] * 25
            + [
                text.encode("latin-1", "replace"),
                text.encode().replace(b"A", b"\xed\xa0\x80"),
            ]
            + [text.encode()[:40], f"{text};".encode(), b"", None]
            + [row["payload"] for row in rows[:1] + rows[-2:]]
        )
        lag = timedelta(hours=rng.choice([0, 0, 0, 0, 1, 24, 24, 30, 200, 900, -20]))
        lag += timedelta(microseconds=rng.choice([0, 0, 700]))
        arrived_at = max(event_time, _FIRST_DAY) + lag
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 2, 5_000])
        sender = rng.choice(["a", "a", "a", "b", "c", "d", "", None])
        log_position = {"partition_no": partition, "log_offset": offsets[partition]}
        rows.append(message(payload, arrived_at, sender=sender, **log_position))
    return [*rows, message(None, _FIRST_DAY, partition_no=9, sender="once")]


def make_edge_case_archive(rng: random.Random, size: int = 1_500) -> list[dict]:
    rows = []
    for _ in range(size):
        event_time = max(_random_timestamp(rng), _FIRST_DAY)
        lag = timedelta(hours=rng.choice([0, 0, 1, 2, 400, -3]))
        lag += timedelta(microseconds=rng.choice([0, -1]))
        row = record(
            event_time,
            ingested_at=event_time + lag,
            borough=rng.choice(_BOROUGHS),
            delay_min=rng.choice(
                [-1, -7, 0, 1, 15, 16, 30, 30, 31, 60, 60, 61, 300, 720, 721]
            ),
            reason=rng.choice(_REASONS),
            company=rng.choice([*_COMPANIES, None]),
            route=rng.choice(["R0"] * 10 + [f"R{n}" for n in range(14)] + ["", None]),
            bus=rng.choice(["V1", "V1", "V1", "v1", "V2", " ", "", None]),
            riders=rng.choice([None, -3, 0, 5, 40, 2**31 - 1]),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 1, 2, 3])
    return rows + [rows[0]] * 200


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.004:
        return at(
            rng.choice(["1900-01-01T08:00", "1969-12-31T09:00", "1970-01-01T09:00"])
        )
    day = rng.choice([*range(30), *range(44, 75)])
    return _FIRST_DAY + timedelta(days=day) + rng.choice(_TIMES_OF_DAY)


def _random_incident_line(rng: random.Random, event_time: datetime) -> str:
    route = rng.randrange(30)
    school = f"S{route // 3}"
    return line(
        rng.choice(_BAD_TIMES) if rng.random() < 0.05 else event_time,
        incident_no=rng.choice(
            ["", "7", *(str(rng.randrange(600) * 997) for _ in range(4))]
        ),
        route=rng.choice([f"R{route}"] * 5 + [""]),
        schools=rng.choice(["", school, f" {school} ,,{school},\ts{route // 2}"]),
        reason=rng.choice(_REASONS),
        borough=rng.choice(_BOROUGHS),
        company_text=rng.choice(_COMPANY_TEXTS),
        delay_text=rng.choice(_DELAY_TEXTS),
        told_schools=rng.choice(["Y", "Y", "N", ""]),
        told_families=rng.choice(["Y", "N", "y"]),
        told_office=rng.choice(["Y", "N"]),
        informed_text=rng.choice(
            ["", _random_timestamp(rng).isoformat(timespec="milliseconds")]
        ),
        updated_text=rng.choice(_UPDATE_TIMES),
    )


def _make_export_lines(rng: random.Random, feed: list[dict]) -> list[dict]:
    payloads = filter(None, (row["payload"] for row in feed))
    feed_lines = [
        payload.decode(errors="replace").rstrip("\r\n") for payload in payloads
    ]
    early_lines = [text for text in feed_lines if "2024-04" not in text]
    rows = [{"file_name": "only header.csv", "line_no": 1, "line_text": "header"}]
    for name, header in [
        ("b.csv", "header"),
        ("_a/é+%20.csv", line(_FIRST_DAY)),
        ("c.csv", ""),
    ]:
        rows.append({"file_name": name, "line_no": 1, "line_text": header})
        for line_no in sorted(rng.sample(range(2, 300_000), 150)):
            export_only = _random_incident_line(
                rng, _FIRST_DAY + rng.choice(_TIMES_OF_DAY)
            )
            text = rng.choice(
                [
                    *rng.sample(early_lines, 8),
                    export_only,
                    f'"{export_only}',
                    f"#{export_only}",
                    "",
                    " ",
                ]
            )
            rows.append({"file_name": name, "line_no": line_no, "line_text": text})
    return rows


def _make_polls(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "query_no": 1 + run_id % 3,
            "window_hours": 24,
            "polled_at": _FIRST_DAY + timedelta(seconds=second),
            "reply_in": reply,
            "reply_out": rng.choice(_REPLIES),
        }
        for run_id, reply in enumerate(_REPLIES)
        for second in range(8)
    ]
    return rows + rng.sample(rows, 30)
