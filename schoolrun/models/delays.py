"""Predict delays from an incident's company, borough, reason and hour.

Both models are stored as tables of additive effects and applied with joins, so per-company effects
scale to any number of companies. Each job writes ``model``, ``predictions`` and ``measures`` to its
output directory.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    DELAY_CAP_MIN,
    has_known_delay,
    has_long_delay,
    indicator,
)
from schoolrun.functions.text import normalize_name
from schoolrun.functions.times import HOUR, floor_div, time_of_day
from schoolrun.models.holdout import area_under_roc, held_out, write_metrics
from schoolrun.operators.effects import EffectsModel, fit_effects, aggregate_cells
from schoolrun.operators.records import deduplicate_records
from schoolrun.scratch import cached, job_folder, scratch_scope
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

FACTORS = ("company", "borough", "reason", "hour")

_REG_PARAM = 10.0

# Round predictions to this precision to remove floating-point noise caused by summation order.
_DECIMALS = 6


def delay_factors() -> list[Column | str]:
    """Return non-null column expressions for ``FACTORS``."""
    return [
        coalesce(normalize_name("company"), lit("")).alias("company"),
        "borough",
        "reason",
        floor_div(time_of_day("occurred_at"), HOUR).cast("string").alias("hour"),
    ]


def delay_features(records: DataFrame) -> DataFrame:
    """Return deduplicated records with their factors, delay and holdout flag."""
    return deduplicate_records(
        records, *delay_factors(), "delay_min", held_out(records)
    )


def _apply_model(model_table: Table, features_df: DataFrame) -> DataFrame:
    """Add the stored model's prediction as ``value``. Return no rows if the model is untrained."""
    effects = EffectsModel(FACTORS, model_table.notes["mean"], model_table.read())
    return effects.predict(
        features_df.filter(lit(model_table.notes["trained"])), "value"
    )


def train_imputer(train_df: DataFrame, model_table: Table) -> None:
    """Fit and save a log-delay model. The log scale makes effects additive and dampens outliers."""
    with scratch_scope(model_table.spark):
        median = train_df.agg(F.median("delay_min")).first()[0]
        effects = fit_effects(
            aggregate_cells(train_df, FACTORS, log("delay_min")), FACTORS, _REG_PARAM
        )
        model_table.replace(
            effects.table, mean=effects.mean, median=median, trained=median is not None
        )


def impute(model_table: Table, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_min``, the predicted delay clipped to between 1 and ``DELAY_CAP_MIN``."""
    minutes = greatest(lit(1.0), least(exp("value"), lit(float(DELAY_CAP_MIN))))
    return _apply_model(model_table, features_df).withColumn(
        "predicted_min", F.round(minutes, _DECIMALS)
    )


def impute_delays(records: DataFrame, output: str) -> DataFrame:
    """Train on older known delays, then impute unknown delays and evaluate on the holdout set."""
    spark = records.sparkSession
    model_table = Table(spark, f"{output}/model")
    predictions_table = Table(spark, f"{output}/predictions")
    subset = when(~has_known_delay(), "missing").when(col("held_out"), "test")
    with cached(delay_features(records).withColumn("subset", subset)) as features_df:
        train_imputer(features_df.filter(col("subset").isNull()), model_table)
        imputed_df = impute(model_table, features_df.filter(col("subset").isNotNull()))
        predictions_table.replace(
            imputed_df.select("record_id", "subset", "predicted_min", "delay_min")
        )

    model_mae, baseline_mae = (
        avg(F.abs(col("delay_min") - prediction))
        for prediction in (col("predicted_min"), lit(model_table.notes["median"]))
    )
    test_df = predictions_table.read().filter(col("subset") == "test")
    write_metrics(test_df, output, mean_absolute_error=(model_mae, baseline_mae))
    return predictions_table.read().drop("delay_min")


def train_classifier(train_df: DataFrame, model_table: Table) -> None:
    """Fit and save a long-delay risk model and its logistic probability calibration curve."""
    with scratch_scope(model_table.spark):
        cells_df = aggregate_cells(train_df, FACTORS, indicator(has_long_delay()))
        effects = fit_effects(cells_df, FACTORS, _REG_PARAM)
        # Calibration requires both classes to be present in the training data.
        calibration = (
            _fit_calibration_curve(effects.predict(cells_df, "value"))
            if 0 < effects.mean < 1
            else None
        )
        model_table.replace(
            effects.table,
            mean=effects.mean,
            curve=calibration,
            trained=not cells_df.isEmpty(),
        )


def _fit_calibration_curve(cells_df: DataFrame) -> dict[str, float]:
    positive_rates_df = cells_df.groupBy(F.round("value", 3).alias("value")).agg(
        (F.sum("total") / F.sum("records")).alias("label"),
        F.sum("records").alias("weight"),
    )
    train_df = positive_rates_df.withColumn("features", array_to_vector(array("value")))
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-5
    )
    model = estimator.fit(train_df)
    return {"slope": float(model.coefficients[0]), "intercept": model.intercept}


def classify(model_table: Table, features_df: DataFrame) -> DataFrame:
    """Add the ``probability`` that an incident's delay will be long."""
    probability = col("value")
    if calibration := model_table.notes["curve"]:
        probability = 1 / (
            1 + exp(-(calibration["intercept"] + calibration["slope"] * probability))
        )
    return _apply_model(model_table, features_df).withColumn(
        "probability", F.round(probability, _DECIMALS)
    )


def classify_long_delays(records: DataFrame, output: str) -> DataFrame:
    """Train on older records with a positive delay, then score and evaluate the holdout set."""
    spark = records.sparkSession
    model_table = Table(spark, f"{output}/model")
    predictions_table = Table(spark, f"{output}/predictions")
    with cached(delay_features(records).filter(col("delay_min") > 0)) as features_df:
        train_classifier(features_df.filter(~col("held_out")), model_table)
        scored_df = classify(model_table, features_df.filter("held_out"))
        is_long = has_long_delay().alias("is_long")
        predictions_table.replace(scored_df.select("record_id", is_long, "probability"))

    test_df = predictions_table.read().withColumn(
        "label", col("is_long").cast("double")
    )
    auc = area_under_roc(test_df, "probability")
    model_mse, baseline_mse = (
        avg((col("label") - prediction) ** 2)
        for prediction in (col("probability"), lit(model_table.notes["mean"]))
    )
    write_metrics(
        test_df,
        output,
        area_under_roc=(lit(auc), lit(0.5)),
        mean_squared_error=(model_mse, baseline_mse),
    )
    return predictions_table.read()


@query
def impute_missing_delay(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Impute blank, unparseable or out-of-range archived delays, and score the holdout set."""
    return impute_delays(tables.archive(spark, data_dir), job_folder(spark, store))


@query
def long_delay_classifier(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict the probability of a delay over 30 minutes, so a spare bus can be sent early."""
    return classify_long_delays(
        tables.archive(spark, data_dir), job_folder(spark, store)
    )
