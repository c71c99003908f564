"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from schoolrun.llm import near_duplicates, queries
from schoolrun.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from schoolrun.llm.probminhash import Shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_words_replaced,
    words_of,
)


def shingle_counts(text, width=5):
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(left, right):
    x, y = np.array([(left[shingle], right[shingle]) for shingle in left | right]).T
    shared = x * y > 0
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def brute_force(texts):
    counts = list(map(shingle_counts, texts))
    class_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted(class_ids[[i, j]])
        if min_id != max_id and not counts[i].keys().isdisjoint(counts[j]):
            if probability_jaccard(counts[i], counts[j]) >= 0.8 - 1e-9:
                class_ids[class_ids == max_id] = min_id
    return class_ids.tolist()


def test_similarity_and_signatures_match_probability_jaccard(random):
    texts = [
        random_text(random, random.randrange(5, 300), vocabulary=4) for _ in range(8)
    ]
    shingles = Shingles(pa.array(texts), 2)
    signatures = shingles.signatures(4_000)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            shingle_counts(texts[i], 2), shingle_counts(texts[j], 2)
        )
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch(random):
    texts = [random_text(random, length) for length in (5, 6, 40, 3_000)]
    batched = Shingles(pa.array(["", *texts]), 5).signatures(125)[1:]
    unbatched = [Shingles(pa.array([text]), 5).signatures(125)[0] for text in texts]
    assert batched.all() and (batched == unbatched).all()


def test_threshold_is_inclusive_and_shingles_are_frequency_weighted(spark, random):
    first = random_text(random, 104).split()
    second = random_text(random, 104).split()
    phrase = random_text(random, 6)
    prefix = random_text(random, 100)
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    texts += [f"{prefix} {phrase} {phrase}", f"{prefix} {' '.join([phrase] * 30)}"]
    result = near_duplicate_classes(documents(spark, texts))
    expected = [
        (0, 2, False),
        (0, 2, True),
        *((doc_id, 1, False) for doc_id in range(2, 6)),
    ]
    assert collect_by_id(result, "class_id", "class_size", "is_duplicate") == expected


def test_finds_all_matches_in_large_buckets(spark, random, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 20_000)
    original = random_text(random, 120)
    passage = random_text(random, 60)
    chain = [random_text(random, 80)]
    for _ in range(25):
        chain.append(with_words_replaced(random, chain[-1], 1))
    # Heavily edited variants match their own near-duplicates, but not the original text.
    variants = [
        with_words_replaced(random, original, random.randrange(1, 6)) for _ in range(80)
    ]
    variants += [with_words_replaced(random, text, 2) for text in variants[:50]]
    overlapping = [
        f"{passage} {random_text(random, random.randrange(5, 40))}" for _ in range(60)
    ]
    texts = (
        chain
        + variants
        + overlapping
        + EDGE_CASE_TEXTS
        + [original.upper(), original + "\n", "ONE"]
    )
    random.shuffle(texts)
    assert collect_by_id(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == brute_force(texts)


def test_finds_pairs_dissimilar_to_rest_of_bucket(spark, random):
    passage = random_text(random, 150)
    texts = [f"{passage} {random_text(random, 30)}" for _ in range(12)]
    texts += [f"{text} end" for text in texts]
    result = near_duplicate_classes(
        documents(spark, texts), near_duplicates.SimilarityConfig(0.8, 5, 3, 1)
    )
    assert collect_by_id(result, "class_id") == [*range(12)] * 2


def test_finds_all_matches_with_varying_lengths_and_weights(spark, random):
    passages = [random_text(random, 40) for _ in range(5)]
    texts = [
        " ".join(sorted(random.choices(passages, k=random.randint(4, 9))))
        for _ in range(90)
    ]
    class_ids = collect_by_id(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    )
    assert class_ids == brute_force(texts) and 10 < len(set(class_ids)) < 80


def test_dedup_keeps_one_row_per_class(spark, random):
    text = random_text(random, 200)
    other = random_text(random, 200)
    texts = [text, text, with_words_replaced(random, text, 1), other, other, None, ""]
    deduplicated = drop_near_duplicates(
        documents(spark, texts, ids=[1, 1, 2, None, 3, 4, 5])
    )
    assert collect_by_id(deduplicated, "doc_id", "text") == [
        (1, text),
        (3, other),
        (4, None),
    ]


def test_query_matches_brute_force(spark, small_data_dir, sample_texts):
    result = queries.duplicate_clusters(spark, small_data_dir)
    assert collect_by_id(result, "class_id") == brute_force(sample_texts)
