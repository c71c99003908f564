"""Quality filtering: two heuristic rules, then gradient-boosted trees on document statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from schoolrun.llm.arrays import (
    TokenizedTexts,
    factorize,
    coverage_mask,
    is_first_occurrence,
    sizes_to_offsets,
    slice_batches,
)
from schoolrun.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from schoolrun.llm.corpus import (
    broadcast_if_few,
    stored,
    sanitize_text,
    with_computed_columns,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The characters counted by each statistic.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Ratio features as (numerator, denominator, monotonic constraint). With a constraint of -1,
# increasing the feature never raises the score.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_STATISTICS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in STATISTICS) + ", base_failed boolean"
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words. Blank lines are ignored, and ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more
    than once in the text. ``base_failed`` is true if there are fewer than ``MIN_WORDS`` words, or
    if more than ``MAX_REPEAT_PERCENT`` of them are in repeated trigrams.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.Array],
    ) -> Iterator[pa.RecordBatch]:
        return map(_compute_statistics, slice_batches(batches))

    return with_computed_columns(
        docs, compute_batch_statistics, sanitize_text(), _STATISTICS_SCHEMA
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> GradientBoostedTrees:
    """Train a classifier for ``labels.quality`` (1 good, 0 bad), joined to ``docs`` on ``doc_id``.

    The trees are fitted on a sample of at most ``max_examples`` labelled documents, excluding those
    that fail the heuristic rules. Null labels are ignored. With no examples, every score is 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    sample_key = xxhash64("doc_id")
    sampled_labels = broadcast_if_few(
        stored(valid_labels.orderBy(sample_key, "good").limit(max_examples).distinct())
    )
    examples = with_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    ).drop("text")
    sample = (
        examples.distinct()
        .orderBy(sample_key, *examples.columns)
        .limit(max_examples)
        .toArrow()
    )
    sample = sample.filter(pc.invert(sample["base_failed"]))
    constraints = [constraint for *_, constraint in FEATURES]
    return fit_boosted_trees(
        _build_features(sample), sample["good"].to_numpy().astype(float), constraints
    )


def score_quality(
    docs: DataFrame, model: GradientBoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add the columns of ``with_statistics``, the model's ``quality_score``, and ``kept``.

    A document is kept if it passes the heuristic rules and scores at least ``min_score``. Null and
    empty texts fail the rules.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for batch in map(_compute_statistics, slice_batches(batches)):
            scores = model.probabilities(_build_features(batch))
            keep_mask = pc.and_not(scores >= min_score, batch["base_failed"])
            yield batch.append_column("quality_score", pa.array(scores)).append_column(
                "kept", keep_mask
            )

    schema = f"{_STATISTICS_SCHEMA}, quality_score double, kept boolean"
    return with_computed_columns(docs, score_batches, sanitize_text(), schema)


def filter_by_quality(
    docs: DataFrame, model: GradientBoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their original columns."""
    packed = docs.select(struct("*").alias("original"), "text")
    return score_quality(packed, model, min_score).filter("kept").select("original.*")


def _build_features(statistics: pa.RecordBatch | pa.Table) -> np.ndarray:
    counts = {name: statistics[name].to_numpy() for name in STATISTICS}
    return np.stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES], 1
    )


def _compute_statistics(texts: pa.Array) -> pa.RecordBatch:
    words = TokenizedTexts(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.strings).to_numpy()),
        **_repetition_counts(words),
        **_line_counts(texts),
        **_character_counts(texts),
    }
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
    return pa.record_batch(
        counts | {"base_failed": (words.counts < MIN_WORDS) | is_repetitive}
    )


def _repetition_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    codes = factorize(words.owners() * len(words) + factorize(words.strings))
    is_repeated = np.bincount(codes)[codes] > 1
    # A trigram can repeat only if all its words do, which prunes most candidates.
    starts = words.window_starts(3)
    starts = starts[
        is_repeated[starts] & is_repeated[starts + 1] & is_repeated[starts + 2]
    ]
    ngram_codes = codes[starts]
    for offset in (1, 2):
        ngram_codes = factorize(ngram_codes * len(words) + codes[starts + offset])
    starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    return {
        "n_distinct_words": words.totals(is_first_occurrence(codes)),
        "n_repeat_words": words.totals(coverage_mask(starts, starts + 3, len(words))),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    codes = factorize(
        text_indices * len(text_indices) + factorize(lines.flatten().filter(has_word))
    )
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_indices[~is_first_occurrence(codes)], minlength=len(texts)
        ),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters)] = class_id
    encoded = texts.cast(pa.binary()).to_pylist()
    class_ids = np.frombuffer(
        b"".join(encoded).translate(byte_to_class.tobytes()), np.uint8
    )
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
