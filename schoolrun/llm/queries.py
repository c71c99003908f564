"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Texts and token ids are reported as digests, so that runs can be compared without keeping copies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from schoolrun.llm import (
    bpe,
    decontamination,
    language,
    lines,
    near_duplicates,
    pii,
    quality,
    substrings,
    token_counts,
    urls,
)
from schoolrun.llm.corpus import read_table
from schoolrun.llm.piece_counters import load_counter
from schoolrun.llm.pii_labelers import BASE_KINDS
from schoolrun.llm.pretokens import vocabulary_path

CONTEXT_TOKENS = 1024
COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", coalesce(is_held_out, lit(False)).alias("held_out")
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).drop("text", "lang")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counter = load_counter(vocabulary_path(COUNTING_VOCABULARY))
    counts = token_counts.count_tokens(_read_texts(spark, data_dir), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode it again."""
    vocabulary = bpe.ByteVocabulary.from_file(vocabulary_path(ENCODING_VOCABULARY))
    return bpe.round_trip(_read_texts(spark, data_dir), vocabulary, packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that already occurred earlier in the corpus."""
    cleaned = substrings.remove_repeats(_read_texts(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, then score and flag every document."""
    docs = _read_texts(spark, data_dir)
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    cleaned = lines.remove_common_lines(_read_texts(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _read_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("bigint").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("item_ids"),
        "min_edits",
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(_read_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of base spans, plus all spans as text."""

    def serialise_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    return pii.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialise_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(col("spans")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
