"""Test the pipeline on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from schoolrun.llm import bpe
from schoolrun.llm.pretokens import vocabulary_path
from schoolrun.llm.queries import ENCODING_VOCABULARY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_words_replaced,
)

SCHEMAS = {
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def make_documents(spark, texts, ids=None):
    metadata_columns = {"lang": lit("en"), "source": lit(None).cast("string")}
    docs = documents(spark, texts, ids).withColumns(metadata_columns)
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def test_each_stage_consumes_previous_stage_output(spark, random, output):
    clean = [random_text(random, 100) for _ in range(12)]
    boilerplate = random_text(random, 80)
    item = random_text(random, 30)
    texts = [f"{boilerplate}\n{text}" for text in clean]
    # The edited text only becomes a near-duplicate after the boilerplate is removed.
    texts += [
        with_words_replaced(random, clean[0], 1),
        f"{random_text(random, 90)} {item}",
        "short",
        None,
    ]
    low_quality = [random_text(random, 100).replace(" ", "### ") for _ in range(8)]
    labels = [(i, 1) for i in range(8)] + [(16 + i, 0) for i in range(6)]
    make_documents(spark, texts + low_quality).write.parquet(
        f"{output}/documents.parquet"
    )
    for table, rows in {"labels": labels, "benchmark": [(0, item)]}.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(
            f"{output}/{table}.parquet"
        )

    vocabulary = bpe.ByteVocabulary.from_file(vocabulary_path(ENCODING_VOCABULARY))
    result = bpe.decode(corpus_pipeline.run(spark, output), vocabulary)
    assert collect_by_id(result, "decoded", "round_trip_ok") == [
        (text.encode(), True) for text in clean
    ]


def test_line_dedup_recomputes_n_chars(spark):
    docs = make_documents(spark, ["shared\né"] + ["shared"] * 9 + [None])
    result = corpus_pipeline.remove_common_lines(spark, docs, "unused")
    assert collect_by_id(result, "text", "n_chars") == [("é", 1)] + [("", 0)] * 9 + [
        (None, None)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, random, small_data_dir, sample_texts, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        sample_texts[1],
        sample_texts[1],
        random_text(random, 60),
    ]
    docs = make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99, None])
    docs = docs.withColumns(
        dict.fromkeys(["row", "kept", "kept_text", "key_id"], lit("mine"))
    )
    result, empty_result = (
        stage(spark, df, small_data_dir) for df in (docs, docs.limit(0))
    )
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    clean_rows = result.filter("doc_id = 99").collect()
    assert len(clean_rows) == (1 if name == "near_dedup" else 2)
    if name != "byte_bpe":
        assert (
            result.dtypes == docs.dtypes
            and clean_rows[0] == docs.filter("doc_id = 99").first()
        )
