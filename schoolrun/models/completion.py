"""Build the borough report with missing values imputed by the delay and borough models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, isnull, trim, when

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_known_delay, in_service_hours
from schoolrun.functions.times import WEEKLY, window_start
from schoolrun.models.boroughs import most_frequent_boroughs, with_predicted_borough
from schoolrun.models.delays import delay_factors, impute, train_imputer
from schoolrun.operators.decoding import INCIDENT_COLUMNS
from schoolrun.operators.records import deduplicate_records
from schoolrun.scratch import job_folder, materialize
from schoolrun.sinks.table import Table
from schoolrun.sources import tables


def compute_imputed_averages(
    records: DataFrame, output: str, window_hours: int = WEEKLY
) -> DataFrame:
    """Compute the average delay per window and borough, with and without imputed records.

    Only deduplicated records within service hours are counted. Missing boroughs are imputed first
    so they can be used to impute blank, unparseable or out-of-range delays. Each model trains on
    all records with a known target value and is written to ``output``.
    """
    borough_model = Table(records.sparkSession, f"{output}/boroughs")
    delay_model = Table(records.sparkSession, f"{output}/delays")
    deduped_df = materialize(
        deduplicate_records(records, *INCIDENT_COLUMNS, "route", "bus")
    )

    is_borough_missing = trim("borough") == ""
    borough_model.replace(
        most_frequent_boroughs(deduped_df.filter(~is_borough_missing))
    )
    imputed_boroughs_df = with_predicted_borough(
        deduped_df.filter(is_borough_missing), borough_model.read()
    )
    features_df = materialize(
        imputed_boroughs_df.select(*deduped_df.columns, "predicted_borough")
        .unionByName(deduped_df.filter(~is_borough_missing), allowMissingColumns=True)
        .withColumn("borough", coalesce("predicted_borough", "borough"))
        .select(
            "occurred_at", "slot", "delay_min", "predicted_borough", *delay_factors()
        )
    )

    train_imputer(features_df.filter(has_known_delay()), delay_model)
    imputed_delays_df = impute(delay_model, features_df.filter(~has_known_delay()))
    # With no known delays the model is untrained, so all records pass through unchanged.
    passthrough_df = features_df.filter(
        has_known_delay() | (not delay_model.notes["trained"])
    )
    known_delay = when(has_known_delay(), col("delay_min"))
    complete_case_delay = when(isnull("predicted_borough"), known_delay)
    return (
        imputed_delays_df.unionByName(passthrough_df, allowMissingColumns=True)
        .filter(in_service_hours() & ~is_borough_missing)
        .groupBy(window_start(window_hours), "borough")
        .agg(
            count("*").alias("incidents"),
            count("predicted_borough").alias("inferred_boroughs"),
            count("predicted_min").alias("estimated_delays"),
            avg(complete_case_delay).alias("stated_avg_min"),
            avg(coalesce(known_delay, "predicted_min")).alias("completed_avg_min"),
        )
    )


@query
def completed_borough_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the archive's weekly borough averages after imputing missing boroughs and delays."""
    return compute_imputed_averages(
        tables.archive(spark, data_dir), job_folder(spark, store)
    )
