"""Test PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest

from schoolrun.llm import pii, queries, weak_labels
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents


def digits_of(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    doubled = (digit << pos % 2 for pos, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits_of(value)) <= 19
        and passes_luhn(digits_of(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(digits_of(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns(spark, random):
    parts = [*"..@@+ -()_a😀\n", "0", "00", "25", "255", "256", "1.2.3", "a@b.c"]
    parts += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "0000000",
        "099.",
        "199.",
        "0255.",
    ]
    texts = [
        "".join(random.choices(parts, k=40)) for _ in range(600)
    ] + EDGE_CASE_TEXTS[:-2]
    texts += ["a@b.c_d@e.f", "999.1.2.3.4", "1.2.3.4.5.6.7.8"]
    result = collect_by_id(pii.find_personal_data(documents(spark, texts)), "spans")
    expected = list(map(base_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert [[span[:3] for span in spans if span.base] for spans in result] == expected


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@ 1:",
        "x@y" + ".z" * 100_000,
        "a@b.c " * 20_000,
    ]
    result = collect_by_id(pii.find_personal_data(documents(spark, texts)), "spans")
    assert list(map(len, result)) == [0, 0, 1, 20_000]


def test_weak_supervision_detects_spans_missed_by_base_patterns(spark):
    cases = {
        "Please ask Dr. Okonkwo Adeyemi today": "Please ask Dr. [person] today",
        "Contact Maria Lopez at 12 Elm Tree Road": "Contact [person] at [address]",
        "call 415-555-0132 or (415) 555-0133": "call [local_phone] or [local_phone]",
        "tel +1 (415) 555-0132, kim@example.org": "tel [phone], [email]",
        "kim [at] example [dot] org": "[spelled_email]",
        "SSN: 219-09-9998": "SSN: [national_id]",
        "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [iban] soon",
        "password=4f9ab17c03de88b2a1 from 2001:db8::7:1": "password=[credential] from [ipv6]",
    }
    non_pii_texts = [
        "the Apache License, Version 2.0 and the General Public License",
        "commit 4f9ab17c03de88b2a1 at 12:30:45",
        "order 415-555-0132 of DE00 3704 0044 0532 0130 00",
        "near Mary Hospital in New York",
    ]
    cases |= {text: text for text in non_pii_texts} | {None: ""}
    annotated = pii.find_personal_data(documents(spark, list(cases)))
    assert collect_by_id(
        annotated.withColumn("text", pii.redact_spans()), "text"
    ) == list(cases.values())


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        ("0123456789", [("a", 1, 8), ("b", 2, 3), ("c", 5, 6)], "0[a]89"),
        ("0123456789", [("a", 0, 4), ("b", 3, 6), ("c", 6, 10)], "[a][c]"),
        (
            "\ufeff😀x\ufeffé\x00y😀",
            [("a", 2, 3), ("b", 6, 7)],
            "\ufeff😀[a]\ufeffé\x00[b]😀",
        ),
        ("untouched", [], "untouched"),
    ]
    rows = [(doc_id, text, spans) for doc_id, (text, spans, _) in enumerate(cases)]
    schema = "doc_id long, text string, spans array<struct<kind string, start long, end long>>"
    redacted = spark.createDataFrame(rows, schema).withColumn(
        "text", pii.redact_spans()
    )
    assert collect_by_id(redacted, "text") == [expected for *_, expected in cases]


def test_long_email_list_is_fully_redacted(spark):
    annotated = pii.find_personal_data(
        documents(spark, ["é someone@example.org\n" * 50_000])
    )
    assert collect_by_id(annotated.withColumn("text", pii.redact_spans()), "text") == [
        "é [email]\n" * 50_000
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (20_000, 1))
    reliabilities = np.array([0.97, 0.8, 0.6, 0.55, 0.7])
    votes = np.where(rng.random((20_000, 5)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = weak_labels.estimate_reliabilities(patterns, counts)
    assert estimated == pytest.approx(reliabilities, abs=0.03)

    weights = weak_labels.fit_logistic(
        patterns, weak_labels.compute_soft_labels(patterns, estimated), counts
    )
    is_positive = true_labels[:, 0] > 0
    model_correct, majority_correct = (
        (votes @ w > 0) == is_positive for w in (weights, np.ones(5))
    )
    assert model_correct.mean() > majority_correct.mean() + 0.05


def test_query_counts_and_hashes_base_spans(spark, small_data_dir, sample_texts):
    result = queries.pii_spans(spark, small_data_dir)
    for text, (*counts, digest, actual_spans) in zip(
        sample_texts, collect_by_id(result, *result.columns[1:])
    ):
        spans = base_spans(text)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(actual_spans.split(","))
        assert re.search("[0-9@]|AKIA", text) or not actual_spans
