"""Impute missing boroughs on incident records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, trim, when

from schoolrun.catalog import query
from schoolrun.functions.incidents import indicator
from schoolrun.models.holdout import held_out, write_metrics
from schoolrun.operators.ranking import most_frequent
from schoolrun.operators.records import deduplicate_records
from schoolrun.scratch import cached, job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

# Columns used to predict the borough, from most to least informative.
PREDICTORS = ("route", "bus", "company")

_FALLBACK_PREDICTOR = "nothing"


def most_frequent_boroughs(train_df: DataFrame) -> DataFrame:
    """Return the most frequent borough per predictor value, plus the overall mode as a fallback."""
    return (
        train_df.unpivot(
            "borough",
            [*PREDICTORS, lit(_FALLBACK_PREDICTOR).alias(_FALLBACK_PREDICTOR)],
            "clue",
            "value",
        )
        .filter(col("value") != "")
        .groupBy("clue", "value", "borough")
        .count()
        .groupBy("clue", "value")
        .agg(most_frequent(col("borough"), col("count")).alias("usual"))
    )


def with_predicted_borough(records: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a prediction per predictor and coalesce them by priority into ``predicted_borough``."""
    for predictor in PREDICTORS:
        lookup_df = model_df.filter(col("clue") == predictor).select("value", "usual")
        records = records.join(
            lookup_df.toDF(predictor, f"by_{predictor}"), predictor, "left"
        )
    fallback = (
        model_df.filter(col("clue") == _FALLBACK_PREDICTOR).select("usual").scalar()
    )
    prediction = coalesce(
        *(f"by_{predictor}" for predictor in (*PREDICTORS, _FALLBACK_PREDICTOR))
    )
    return records.withColumn(f"by_{_FALLBACK_PREDICTOR}", fallback).withColumn(
        "predicted_borough", prediction
    )


def infer_boroughs(records: DataFrame, output: str) -> DataFrame:
    """Train on older records, then predict missing boroughs and evaluate on the holdout set.

    Writes ``model``, ``predictions`` and ``measures``. The baseline's only predictor is the route.
    """
    spark = records.sparkSession
    model_table = Table(spark, f"{output}/model")
    predictions_table = Table(spark, f"{output}/predictions")
    subset = when(trim("borough") == "", "missing").when(held_out(records), "test")
    with cached(
        deduplicate_records(records, "borough", *PREDICTORS, subset.alias("subset"))
    ) as deduped_df:
        model_table.replace(
            most_frequent_boroughs(deduped_df.filter(col("subset").isNull()))
        )
        inference_df = deduped_df.filter(col("subset").isNotNull())
        predicted_df = with_predicted_borough(inference_df, model_table.read())
        predictions_table.replace(
            predicted_df.filter(col("predicted_borough").isNotNull())
        )

    model_accuracy, baseline_accuracy = (
        avg(indicator(col("borough") == prediction))
        for prediction in (
            col("predicted_borough"),
            coalesce("by_route", f"by_{_FALLBACK_PREDICTOR}"),
        )
    )
    test_df = predictions_table.read().filter(col("subset") == "test")
    write_metrics(test_df, output, accuracy=(model_accuracy, baseline_accuracy))
    return predictions_table.read().select("record_id", "subset", "predicted_borough")


@query
def infer_missing_borough(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict the borough for archived incidents that lack one and for the holdout set."""
    return infer_boroughs(tables.archive(spark, data_dir), job_folder(spark, store))
