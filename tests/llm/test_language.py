"""Test language identification on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from schoolrun.llm import language, queries
from schoolrun.llm.corpus import read_table
from tests.llm.corpora import collect_by_id, documents


@pytest.fixture(scope="module")
def sample(spark, small_data_dir):
    return read_table(spark, small_data_dir, "documents")


@pytest.fixture(scope="module")
def model(sample):
    return language.train_language_model(sample, steps=400)


def test_meets_accuracy_target_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    rows = queries.document_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(
    spark, sample, small_data_dir, output
):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    relabelled = sample.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled.write.parquet(f"{output}/documents.parquet")
    expected, actual = (
        queries.document_languages(spark, path) for path in (small_data_dir, output)
    )
    assert sorted(expected.collect()) == sorted(actual.collect())


def test_prediction_uses_full_text_not_prefix(spark, sample, model):
    docs_by_language = (sample.filter(col("lang") == code) for code in ("de", "fr"))
    german, french = (
        " ".join(collect_by_id(docs, "text")) for docs in docs_by_language
    )
    result = language.identify_language(
        documents(spark, [german[:20_000] + french * 40]), model
    )
    assert collect_by_id(result, "lang_pred") == ["fr"]


def test_texts_without_letters_are_undetermined(spark, model):
    result = language.identify_language(
        documents(spark, [None, "", " 12 ?😀", "字"]), model
    )
    *undetermined, cjk_prediction = collect_by_id(result, "lang_pred", "score")
    assert undetermined == [("und", 0)] * 3 and cjk_prediction[0] in model.languages


@pytest.mark.parametrize(("label", "expected"), [(None, ("und", 0)), ("en", ("en", 1))])
def test_training_with_zero_or_one_language(spark, label, expected):
    docs = documents(spark, ["some text"]).withColumn("lang", lit(label))
    result = language.identify_language(docs, language.train_language_model(docs))
    assert collect_by_id(result, "lang_pred", "score") == [expected]


def test_gradients_match_finite_differences(model, sample_texts):
    weights = {name: values.astype(float) for name, values in model.weights.items()}
    float64_model = language.LanguageModel(model.languages, weights)
    text = pa.array([sample_texts[0][:60]])
    data, starts, ends = language._encode_texts(text)
    gradients = float64_model.gradients(
        language._extract_windows(data, starts, ends), np.array([2])
    )
    for name, gradient in gradients.items():
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = -np.log(float64_model.probabilities(text)[0, 2])
        weights[name][max_index] += 1e-7
        numerical_gradient = (
            -np.log(float64_model.probabilities(text)[0, 2]) - base_loss
        ) / 1e-7
        assert numerical_gradient == pytest.approx(gradient[max_index], rel=1e-3)
