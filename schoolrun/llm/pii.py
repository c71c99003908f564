"""PII detection by weak supervision. Texts and spans are processed only by Spark built-ins.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
Spark counts each combination of votes and shape features across the corpus. From that small table,
expectation-maximisation estimates labeler reliabilities, and a logistic regression is fitted to
the resulting soft labels. The model is applied to the candidates as a column expression.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    encode,
    exp,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from schoolrun.llm import pii_labelers, weak_labels
from schoolrun.llm.corpus import (
    KEY_COLUMNS,
    pack_with_key,
    stored,
    sanitize_text,
    unpack_rows,
)
from schoolrun.llm.pii_labelers import BASE_KINDS, PATTERNS
from schoolrun.scratch import broadcast_if_small

# Prior probability that a candidate is PII when every labeler abstains.
UNSUPPORTED_PRIOR = 0.3

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the span classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def score(self) -> Column:
        """Return a column expression for the probability that a candidate is PII."""
        margin = sum(
            feature * self.weights[name] for name, feature in _build_features().items()
        )
        return 1 / (1 + exp(-margin))


def vote_on_candidates(docs: DataFrame) -> DataFrame:
    """Apply the labelers to every candidate span and materialise the result.

    Each row has ``KEY_COLUMNS``, ``kind``, offsets, the ``base`` flag, votes and shape features.
    """
    candidates = _candidates(docs).withColumn("well_formed", pii_labelers.well_formed())
    signals = pii_labelers.labeler_votes() | pii_labelers.shape_features()
    return stored(
        candidates.select(
            *(*KEY_COLUMNS, "kind", "start", "end"),
            (col("kind").isin(*BASE_KINDS) & col("well_formed")).alias("base"),
            *(signal.alias(name) for name, signal in signals.items()),
        )
    )


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Train on the full output of ``vote_on_candidates``. If it is empty, every score is 0.5.

    The driver collects one count per combination of kind, votes and shape features, which is
    fewer than 20,000 rows.
    """
    labelers = list(pii_labelers.labeler_votes())
    features = _build_features()
    combinations = candidates.groupBy(
        "kind", *labelers, *pii_labelers.shape_features()
    ).count()
    rows = sorted(combinations.select("count", *labelers, *features.values()).collect())
    matrix = np.array(rows, float).reshape(len(rows), 1 + len(labelers) + len(features))
    counts = matrix[:, 0]
    votes = matrix[:, 1 : 1 + len(labelers)]
    inputs = matrix[:, 1 + len(labelers) :]
    reliabilities = weak_labels.estimate_reliabilities(votes, counts)
    soft_labels = weak_labels.compute_soft_labels(
        votes, reliabilities, UNSUPPORTED_PRIOR
    )
    weights = weak_labels.fit_logistic(inputs, soft_labels, counts).tolist()
    return SpanModel(
        dict(zip(labelers, reliabilities.tolist())), dict(zip(features, weights))
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add an array of PII ``spans``, each with ``kind``, ``start``, ``end``, ``score`` and ``base``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, then by kind in ``PATTERNS`` order. Null or empty text has no spans.

    Base spans are well-formed matches of ``BASE_KINDS`` and are always included. Candidates of
    other kinds are included if they score above ``min_score`` and overlap no base span. If
    ``model`` is omitted, one is trained on ``docs``.
    """
    candidates = vote_on_candidates(docs)
    is_base = col("base")
    score = (model or train_span_model(candidates)).score()
    accepted = candidates.withColumn("score", score).filter(
        is_base | (~col("kind").isin(*BASE_KINDS) & (col("score") > min_score))
    )
    doc_window = Window.partitionBy(*KEY_COLUMNS)
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )

    kind_rank = array_position(lit(list(PATTERNS)), col("kind"))
    span = struct("kind", "start", "end", "score", "base").alias("span")
    spans = (
        accepted.withColumn("overlaps", overlaps_base)
        .filter(is_base | ~col("overlaps"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("start", kind_rank, span))).span.alias(
                "spans"
            )
        )
    )
    joined = pack_with_key(docs).join(
        broadcast_if_small(stored(spans)), KEY_COLUMNS, "left"
    )
    return unpack_rows(joined, spans=coalesce("spans", array()))


def redact_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span in the text with ``[kind]``. Null text becomes an empty string.

    Overlapping spans are merged into one placeholder, which uses the kind of the first span.
    """
    # Use fixed-width UTF-32, since UTF-8 would need a scan from the start to locate each span.
    utf32_text = encode(sanitize_text(text_col), "UTF-32").alias("wide")
    # Span n overlaps no earlier span if and only if the n-th smallest end is at most its start.
    sorted_ends = array_prepend(sort_array(col(spans_col).end), 0).alias("ends")

    def redact_text(inputs: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = get(inputs.ends, index)
            gap_bytes = substring(
                inputs.wide, 4 * prev_end + 1, 4 * (span.start - prev_end)
            )
            gap_text = decode(concat(lit(BOM_UTF32_BE), gap_bytes), "UTF-32")
            return when(
                span.start >= prev_end, concat(gap_text, lit("["), span.kind, lit("]"))
            )

        suffix = substr(sanitize_text(text_col), array_max(inputs.ends) + 1)
        return concat(array_join(transform(spans_col, build_segment), ""), suffix)

    return transform(array(struct(utf32_text, sorted_ends)), redact_text)[0]


def _build_features() -> dict[str, Column]:
    signal_names = [*pii_labelers.labeler_votes(), *pii_labelers.shape_features()]
    one_hot_kinds = {kind: (col("kind") == kind).cast("int") for kind in PATTERNS}
    return {
        "intercept": lit(1),
        **one_hot_kinds,
        **{name: col(name) for name in signal_names},
    }


def _candidates(docs: DataFrame) -> DataFrame:
    """Extract the leftmost non-overlapping matches of each pattern, with offsets and context.

    Spark does not report match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """
    text = col("text")

    def extract_matches(kind: str, pattern: str) -> Column:
        match_struct = struct(
            lit(kind).alias("kind"),
            regexp_extract_all(text, lit(pattern), 0).alias("values"),
            split(text, pattern).alias("gaps"),
        )
        passes_prefilter = pii_labelers.may_contain(kind, text, col("has_digit"))
        return when(passes_prefilter & text.rlike(pattern), match_struct)

    def add_context(value: Column, index: Column) -> Column:
        gap = get("gaps", index)
        return struct(
            index.alias("number"),
            (length(gap) + length(value)).alias("advance"),
            right(gap, lit(_CONTEXT_CHARS)).alias("before"),
            value.alias("value"),
            left(get("gaps", index + 1), lit(2)).alias("after"),
        )

    matches = (
        pack_with_key(docs)
        .withColumn("has_digit", text.rlike("[0-9]"))
        .select(
            *KEY_COLUMNS,
            inline(array(*(extract_matches(*item) for item in PATTERNS.items()))),
        )
        .select(*KEY_COLUMNS, "kind", inline(transform("values", add_context)))
        .distinct()
    )
    end = F.sum("advance").over(
        Window.partitionBy(*KEY_COLUMNS, "kind").orderBy("number")
    )
    return matches.withColumns({"start": end - length("value"), "end": end})
