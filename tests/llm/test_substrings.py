"""Test substring deduplication against a brute-force sliding window reference."""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from schoolrun.llm import queries, substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words_of,
)


def brute_force(texts, width=20):
    seen, results = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((len(words), len(removed_positions), " ".join(kept_words)))
    return results


def run_remove_repeats(spark, texts, *args):
    result = substrings.remove_repeats(documents(spark, texts), *args)
    return collect_by_id(result, "n_words", "n_removed", "kept_text")


def make_texts_with_shared_passages(random, count):
    """Generate skewed texts: one passage appears in most, while others are hot keys in only some tasks."""
    passages = [random_text(random, 45) for _ in range(5)]
    sampled = random.choices(passages, [10, 2, 2, 2, 0.2], k=count)
    return [
        f"{random_text(random, random.randrange(30))} {text} {random_text(random, 9)}"
        for text in sampled
    ]


def test_minimum_duplicate_length_is_twenty_words(spark, random):
    words = random_text(random, 20).split()
    texts = [
        " ".join(words),
        " ".join(words[:19]) + " end",
        "a\t" + "\n ".join(words) + " z",
    ]
    assert run_remove_repeats(spark, texts)[1:] == [(20, 0, texts[1]), (22, 20, "a z")]


def test_handles_edge_case_texts_and_shared_passages(spark, random):
    texts = (
        EDGE_CASE_TEXTS + make_texts_with_shared_passages(random, 400) + EDGE_CASE_TEXTS
    )
    assert run_remove_repeats(spark, texts) == brute_force(texts)


@pytest.mark.parametrize(
    ("width", "minimiser_words"), [(1, 4), (5, 1), (8, 3), (12, 12)]
)
def test_handles_small_vocabulary(spark, random, width, minimiser_words):
    texts = [
        random_text(random, random.randrange(150), vocabulary=3) for _ in range(60)
    ]
    assert run_remove_repeats(spark, texts, width, minimiser_words) == brute_force(
        texts, width
    )


def test_results_are_exact_when_buckets_exceed_memory_budget(
    spark, random, monkeypatch
):
    monkeypatch.setattr(substrings, "WORKING_BYTES", 2_000)
    texts = make_texts_with_shared_passages(random, 40)
    assert run_remove_repeats(spark, texts) == brute_force(texts)


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings, "gram_hashes", lambda values, width: np.zeros_like(values)
    )
    is_duplicate = substrings._flag_duplicate_windows(
        np.array([1, 2, 3, 1, 2, 3, 2]), np.arange(6), 2
    )
    assert is_duplicate.tolist() == [False, False, False, True, True, False]


def test_passage_in_every_document_does_not_skew_buckets(random):
    passage, count = random_text(random, 25), 3_000
    texts = [
        f"{random_text(random, 3)} {passage} {random_text(random, 3)}"
        for _ in range(count)
    ]
    docs = pa.record_batch(
        {"key_id": range(count), "key_hash": range(count), "text": texts}
    )
    # No single batch contains the passage often enough to detect it as a hot key.
    extract = partial(
        substrings._extract_super_kmers, 20, 4, 50, crowds=substrings._Crowds()
    )
    bucket_ids = [
        extract(docs[start : start + 10])["bucket"] for start in range(0, count, 10)
    ]
    bucket_sizes = np.bincount(np.concatenate(bucket_ids))
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_duplicate_rows_count_as_one_document(spark, random):
    text = random_text(random, 30)
    docs = documents(spark, [text] * 102, ids=[1] * 100 + [2, None])
    result = substrings.remove_repeats(docs).groupBy("doc_id", "n_removed").count()
    assert set(map(tuple, result.collect())) == {(1, 0, 100), (2, 30, 1), (None, 30, 1)}


def test_query_hashes_deduplicated_text(spark, small_data_dir, sample_texts):
    result = queries.repeated_passage_removal(spark, small_data_dir)
    assert collect_by_id(result, *result.columns[1:]) == [
        (n_words, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for n_words, n_removed, kept_text in brute_force(sample_texts)
    ]
