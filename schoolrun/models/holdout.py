"""Time-based holdout evaluation: train on older records and test on the last four weeks."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, datediff, inline, lit, struct

from schoolrun.functions.times import occurred_on, utc_date
from schoolrun.operators.windows import date_span
from schoolrun.sinks.summary import publish_summary

HOLDOUT_DAYS = 28


def held_out(records: DataFrame) -> Column:
    """Return a boolean column flagging rows in the last ``HOLDOUT_DAYS`` days of ``records``."""
    _, end_date = date_span(records.select(occurred_on()))
    age_days = datediff(lit(end_date).cast("date"), utc_date("occurred_at"))
    return (age_days < HOLDOUT_DAYS).alias("held_out")


def area_under_roc(test_df: DataFrame, score_col: str) -> float:
    """Compute the exact ROC AUC of ``score_col`` against ``label``, giving ties half credit."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(test_df)


def write_metrics(
    test_df: DataFrame, output: str, **metrics: tuple[Column, Column]
) -> None:
    """Compute and write metrics, each given as a ``(model, baseline)`` pair of aggregates."""
    metric_structs = (
        struct(
            lit(name).alias("measure"),
            model_expr.cast("double").alias("model"),
            baseline_expr.cast("double").alias("baseline"),
            count("*").alias("tested"),
        )
        for name, (model_expr, baseline_expr) in metrics.items()
    )
    summary_df = test_df.agg(array(*metric_structs).alias("rows")).select(
        inline("rows")
    )
    publish_summary(summary_df, f"{output}/measures")
