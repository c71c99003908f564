"""Pipeline that turns raw documents into token ids for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Quality
filtering runs first so that low-quality documents do not affect line frequencies. Line
deduplication precedes near-duplicate detection so that boilerplate causes neither false positives
nor false negatives.

Every stage except the last preserves its input columns, regardless of their names. All stages
accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from schoolrun.llm import bpe, decontamination, lines, near_duplicates, quality
from schoolrun.llm.corpus import read_table, sanitize_text, unpack_rows
from schoolrun.llm.pretokens import vocabulary_path
from schoolrun.llm.queries import ENCODING_VOCABULARY
from schoolrun.scratch import scratch_path, scratch_scope
from schoolrun.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    training_dfs = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return quality.filter_by_quality(docs, quality.train_quality_model(*training_dfs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents and update ``n_chars`` on affected rows.

    No rows are dropped. Text becomes empty if all its lines are removed, and null text stays null.
    """
    cleaned_df = lines.remove_common_lines(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    return unpack_rows(
        cleaned_df,
        **{
            name: when(col("n_dropped") > 0, value).otherwise(col("row")[name])
            for name, value in updates.items()
            if name in docs.columns
        },
    ).to(docs.schema.toNullable())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each near-duplicate cluster's first document. Empty texts share a cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens`` and whether decoding reproduces its text.

    Null text is encoded as an empty string.
    """
    vocabulary = bpe.ByteVocabulary.from_file(vocabulary_path(ENCODING_VOCABULARY))
    decoded_df = bpe.round_trip(docs.select("doc_id", "text"), vocabulary)
    round_trip_ok = col("decoded") == sanitize_text().cast("binary")
    return decoded_df.select(
        "doc_id", "token_ids", "n_tokens", round_trip_ok.alias("round_trip_ok")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
