"""Predict each bus's risk of mechanical failure in the next four weeks, to plan inspections.

Records are bucketed into four-week periods counting back from the archive's last date. Each bus
and period yields one logistic regression example, with features from the bus's history to date
and a label indicating whether it failed in the following period.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    inline,
    lead,
    lit,
    log,
    sequence,
    struct,
    var_pop,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import MECHANICAL, indicator
from schoolrun.functions.times import floor_div, occurred_on
from schoolrun.models.holdout import HOLDOUT_DAYS, area_under_roc, write_metrics
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.records import deduplicate_records
from schoolrun.operators.windows import add_up, date_span
from schoolrun.scratch import job_folder, materialize, scratch_scope
from schoolrun.sinks.summary import publish_summary
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

FEATURES = ("failure_rate", "incident_rate")

# Predict as of the end of the latest period, and backtest as of the end of the previous one.
_PRESENT, _BACKTEST = 0, 1


def build_bus_histories(records: DataFrame, end_date: date | None) -> DataFrame:
    """Build one feature row per bus and period, starting from the bus's first record.

    ``age`` is the number of periods before ``end_date``. The features are smoothed log ratios of
    the bus's cumulative failures and incidents to the fleet average at the end of the period.
    ``failed`` indicates a failure in the next period and is null for the latest period.
    """
    age = floor_div(
        datediff(lit(end_date).cast("date"), occurred_on()), HOLDOUT_DAYS
    ).alias("age")
    failure_flag = indicator(col("reason") == MECHANICAL).alias("failures")
    deduped_df = deduplicate_records(
        records.filter(col("bus") != ""), "bus", age, failure_flag
    )
    counts_df = deduped_df.select("bus", "age", "failures", lit(1).alias("incidents"))
    counts_df = materialize(add_up(counts_df, ["bus", "age"]))
    all_periods_df = counts_df.groupBy("bus").agg(
        explode(sequence(lit(0), F.max("age"))).alias("age")
    )
    counts_df = add_up(
        counts_df.union(all_periods_df.select("*", lit(0), lit(0))), ["bus", "age"]
    )

    bus_window = Window.partitionBy("bus").orderBy(desc("age"))
    running_totals = {
        name: F.sum(name).over(bus_window) for name in ("failures", "incidents")
    }
    history_df = counts_df.withColumns(
        {"failed": lead("failures").over(bus_window) > 0, **running_totals}
    )
    fleet_averages = {f"usual_{name}": avg(name) for name in running_totals}
    log_ratios = (
        log((col(name) + 1) / (col(f"usual_{name}") + 1)) for name in running_totals
    )
    with_averages_df = with_group_aggregates(
        materialize(history_df), ["age"], **fleet_averages
    )
    return with_averages_df.withColumns(dict(zip(FEATURES, log_ratios))).drop(
        *fleet_averages
    )


def predict_breakdowns(records: DataFrame, output: str) -> DataFrame:
    """Predict each bus's failure risk as of the last date and, as a backtest, four weeks earlier.

    Each model trains only on data available at its as-of date. Writes ``model``, ``predictions``
    and ``measures``. The baselines are a ranking by cumulative failures (AUC) and the optimal
    constant prediction (MSE). Without four weeks of training data, every probability is 0.5.
    """
    spark = records.sparkSession
    _, end_date = date_span(records.select(occurred_on()))
    predictions_table = Table(spark, f"{output}/predictions")
    with scratch_scope(spark):
        history_df = materialize(build_bus_histories(records, end_date))
        coefficients = array(*(_fit(history_df, age) for age in (_PRESENT, _BACKTEST)))
        model_df = publish_summary(
            spark.range(1).select(inline(coefficients)), f"{output}/model"
        )
        logit = col("intercept") + sum(
            col(name) * col(f"by_{name}") for name in FEATURES
        )
        offset_days = (col("age") * HOLDOUT_DAYS).cast("int")
        predictions_table.replace(
            history_df.join(broadcast(model_df), "age").select(
                date_sub(lit(end_date).cast("date"), offset_days).alias("as_of"),
                *("bus", "failed", "failures"),
                F.round(1 / (1 + exp(-logit)), 6).alias("probability"),
            )
        )

    test_df = (
        predictions_table.read()
        .withColumn("label", col("failed").cast("double"))
        .dropna()
    )
    test_df = test_df.withColumn("failures", col("failures").cast("double"))
    auc_exprs = (
        lit(area_under_roc(test_df, score_col))
        for score_col in ("probability", "failures")
    )
    mse_exprs = avg((col("label") - col("probability")) ** 2), var_pop("label")
    write_metrics(
        test_df, output, area_under_roc=tuple(auc_exprs), mean_squared_error=mse_exprs
    )
    return predictions_table.read().drop("failures")


def _fit(history_df: DataFrame, age: int) -> Column:
    """Fit on examples whose label was known ``age`` periods ago and return a coefficient struct."""
    examples_df = history_df.filter(col("age") > age).select(
        col("failed").cast("long"), *FEATURES
    )
    # One synthetic average bus per class keeps the coefficients finite even with little data.
    synthetic_df = history_df.sparkSession.range(2).select(
        "id", *(lit(0.0) for _ in FEATURES)
    )
    train_df = materialize(
        examples_df.union(synthetic_df).groupBy("failed", *FEATURES).count()
    )
    estimator = LogisticRegression(labelCol="failed", weightCol="count", regParam=1e-3)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    fields = {
        f"by_{name}": float(value) for name, value in zip(FEATURES, model.coefficients)
    }
    fields |= {"intercept": model.intercept, "age": age}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


@query
def bus_breakdown_risk(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict each bus's mechanical failure risk for the next four weeks, with a backtest."""
    return predict_breakdowns(tables.archive(spark, data_dir), job_folder(spark, store))
