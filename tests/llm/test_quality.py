"""Test document statistics against a Python reference, and boosted trees on held-out documents."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import expr

from schoolrun.llm import quality
from schoolrun.llm.boosting import fit_boosted_trees
from schoolrun.llm.corpus import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words_of,
)

COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_python_reference(spark, random, sample_texts):
    fuzz_texts = [
        "".join(random.choices("aé#  \n\r", k=random.randrange(200)))
        for _ in range(200)
    ]
    texts = EDGE_CASE_TEXTS + fuzz_texts + sample_texts
    stats = quality.with_statistics(documents(spark, texts))
    assert collect_by_id(stats, *COLUMNS) == list(map(statistics, texts))


def test_base_rules_at_threshold_boundaries(spark, random):
    repeated_text = " ".join([random_text(random, 25)] * 2)
    texts = [random_text(random, count) for count in (49, 50)]
    texts += [f"{repeated_text} {random_text(random, count)}" for count in (49, 50)]
    stats = quality.with_statistics(documents(spark, texts))
    assert collect_by_id(stats, "base_failed") == [True, False, True, False]


def test_predictions_match_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = quality.train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    scored = quality.score_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    by_label = scored.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(by_label.agg(expr("avg(int(kept))")).collect())
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_only_base_rules_apply_without_labels(spark, random):
    docs = documents(spark, [random_text(random, 60), "short", None])
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    assert collect_by_id(quality.filter_by_quality(docs, model), "doc_id") == [0]


def test_trees_learn_interactions_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((4_000, 3))
    # The target is non-monotonic: U-shaped in the first feature, with a dip in the second.
    x0, x1, x2 = features.T
    labels = (abs(x0 - 0.6) + x1 * x2 > 0.5) & (abs(x1 - 0.5) > 0.1)
    unconstrained = fit_boosted_trees(features[:3_000], labels[:3_000], [0, 0, 0])
    assert (
        (unconstrained.probabilities(features[3_000:]) > 0.5) == labels[3_000:]
    ).mean() > 0.93

    constrained = fit_boosted_trees(features, labels, [-1, 1, 0])
    for feature_index, direction in enumerate([-1, 1]):
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        curves = (
            model.probabilities(grid).reshape(50, 100)
            for model in (constrained, unconstrained)
        )
        slopes = [direction * np.diff(curve) for curve in curves]
        assert slopes[0].min() >= -1e-12 and slopes[0].max() > 0 > slopes[1].min()
