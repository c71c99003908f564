"""Streaming inference on the live feed using a model trained on the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from schoolrun.catalog import query
from schoolrun.models.delays import classify, delay_factors, train_classifier
from schoolrun.operators.decoding import decode_messages
from schoolrun.operators.records import deduplicate_records
from schoolrun.scratch import job_folder
from schoolrun.sources import tables
from schoolrun.streaming.run import ParquetAppendSink, Run


def start_long_delay_warnings(
    history: DataFrame, messages: DataFrame, run: Run, least_probability: float = 0.5
) -> ParquetAppendSink:
    """Append incidents predicted to have a long delay, regardless of the delay reported so far.

    The model is trained on all of ``history`` on the first run and reused after a restart.
    """
    model_table = run.table("long_delay_model")
    if not model_table.exists():
        training_df = history.filter(col("delay_min") > 0)
        train_classifier(
            deduplicate_records(training_df, *delay_factors(), "delay_min"), model_table
        )

    id_cols = ["message_id", "occurred_at", "route", "bus"]
    incidents = decode_messages(messages, *id_cols, "company", "borough", "reason")
    predictions = classify(model_table, incidents.select(*id_cols, *delay_factors()))
    likely_long_delays = predictions.filter(col("probability") >= least_probability)
    return run.append(
        likely_long_delays.select(*id_cols, "borough", "probability"),
        "long_delay_warnings",
    )


@query
def long_delay_warning_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag live incidents likely to need a spare bus, using a model trained on the archive."""
    history = tables.archive(spark, data_dir)
    with Run(spark, job_folder(spark, store)) as run:
        warnings = start_long_delay_warnings(
            history, tables.feed_stream(spark, data_dir), run
        )
    return warnings.read()
