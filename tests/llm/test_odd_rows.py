"""Test that every operator handles empty tables, duplicate rows, null IDs and column name conflicts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from schoolrun.llm import (
    bpe,
    decontamination,
    language,
    lines,
    near_duplicates,
    pii,
    quality,
    queries,
    substrings,
    token_counts,
    urls,
)
from schoolrun.llm.piece_counters import load_counter
from schoolrun.llm.pretokens import vocabulary_path
from tests.llm.corpora import documents, random_text

CONFLICTING_COLUMNS = (
    "row computed key_id key_hash cuts common node kind ids key original a.b".split()
)


def languages(docs):
    model = language.train_language_model(docs.withColumn("lang", lit("en")))
    return language.identify_language(docs, model)


def counts(docs):
    counter = load_counter(vocabulary_path(queries.COUNTING_VOCABULARY))
    return token_counts.count_tokens(docs, counter)


def round_trips(docs):
    vocabulary = bpe.ByteVocabulary({bytes([byte]): byte for byte in range(256)})
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def verdicts(docs):
    labels = docs.withColumn("quality", lit(1))
    return quality.score_quality(docs, quality.train_quality_model(docs, labels))


def contamination(docs):
    return decontamination.flag_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    )


def addresses(docs):
    rules = urls.create_rule_table(docs.sparkSession, queries.URL_RULES)
    return urls.apply_url_rules(docs.withColumnRenamed("text", "url"), rules)


OPERATORS = [
    languages,
    counts,
    round_trips,
    substrings.remove_repeats,
    verdicts,
    lines.remove_common_lines,
    contamination,
    near_duplicates.near_duplicate_classes,
    addresses,
    pii.find_personal_data,
]


def check_empty_table(spark, operator):
    result = operator(documents(spark, []))
    assert result.collect() == [] and len(result.columns) > 2


def check_odd_rows(spark, operator):
    # Include a synthetic URL and email address so that every operator has something to match.
    text = f"http://example.com/en/ kim@example.org {random_text(Random(1), 60)}"
    ids = [1, 1, 1, None, None, 2, 3]
    docs = documents(spark, [text, text, "other", text, None, None, "broken"], ids)
    malformed = when(col("doc_id") == 3, lit(b"bad \xff\xc3 bytes").cast("string"))
    docs = docs.withColumn("text", coalesce(malformed, "text"))
    expected = operator(docs).drop("text", "url")
    extra_columns = [*CONFLICTING_COLUMNS, *expected.columns[1:]]
    result = operator(docs.withColumns(dict.fromkeys(extra_columns, lit("mine"))))

    rows = result.drop("text", "url").collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert len({repr(row) for row in rows if row.doc_id == 1}) <= 2
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name in result.columns
    )
    actual = [repr([row[name] for name in expected.columns]) for row in rows]
    assert sorted(actual) == sorted(repr(list(row)) for row in expected.collect())


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run all selected cases concurrently, as a single case on such small tables leaves most cores idle."""
    selected = (
        item.callspec
        for item in request.session.items
        if item.function is test_operator
    )
    cases = [(case.params["check"], case.params["operator"]) for case in selected]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (check, operator): pool.submit(check, spark.newSession(), operator)
            for check, operator in cases
        }


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("check", [check_empty_table, check_odd_rows])
def test_operator(checks, check, operator):
    checks[check, operator].result()
