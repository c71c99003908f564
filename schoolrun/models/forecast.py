"""Forecast daily incident counts per borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    median,
    sequence,
    when,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_borough
from schoolrun.models.holdout import HOLDOUT_DAYS, write_metrics
from schoolrun.operators.windows import date_span, fill_calendar
from schoolrun.plans.boroughs import daily_counts
from schoolrun.scratch import cached, job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables


def forecast_volumes(
    records: DataFrame, output: str, horizon_days: int = 7
) -> DataFrame:
    """Forecast ``horizon_days`` past the last record, and backtest on the last four weeks.

    The forecast is the borough's median count for that day of the week: the gap between weekends
    and school days dominates other effects, and the median is robust to holidays and storms. The
    backtest trains only on dates before the holdout period. Writes ``forecasts`` and ``measures``,
    using the borough's mean daily count as the baseline.
    """
    forecasts_table = Table(records.sparkSession, f"{output}/forecasts")
    with cached(daily_counts(records)) as daily_df:
        start_date, end_date = date_span(daily_df)
        as_of_date = lit(end_date).cast("date")
        series_df = fill_calendar(
            daily_df.filter(has_borough()), "borough", start_date, end_date
        )

        incident_count = col("incidents")
        forecast_date = col("forecast_on")
        training_count = when(
            datediff(as_of_date, "occurred_on") >= HOLDOUT_DAYS, incident_count
        )
        backtest_medians, forecast_medians = (
            array(
                *(
                    median(when(F.weekday("occurred_on") == weekday, counts))
                    for weekday in range(7)
                )
            )
            for counts in (training_count, incident_count)
        )
        profiles_df = series_df.groupBy("borough").agg(
            backtest_medians.alias("backtest"),
            forecast_medians.alias("outlook"),
            avg(training_count).alias("baseline"),
        )

        dates = sequence(
            date_sub(as_of_date, HOLDOUT_DAYS - 1), date_add(as_of_date, horizon_days)
        )
        medians = when(forecast_date > as_of_date, col("outlook")).otherwise(
            col("backtest")
        )
        prediction = coalesce(medians[F.weekday(forecast_date)], "baseline").alias(
            "predicted"
        )
        actuals_df = series_df.toDF("borough", "forecast_on", "actual")
        forecasts_table.replace(
            profiles_df.filter(col("baseline") > 0)
            .withColumn("forecast_on", explode(dates))
            .join(actuals_df, ["borough", "forecast_on"], "left")
            .select("borough", "forecast_on", "actual", prediction, "baseline")
        )

    model_error, baseline_error = (
        F.sum(F.abs(col("actual") - col(name))) for name in ("predicted", "baseline")
    )
    test_df = forecasts_table.read().filter(col("actual").isNotNull())
    write_metrics(test_df, output, total_absolute_error=(model_error, baseline_error))
    return forecasts_table.read().drop("baseline")


@query
def incident_volume_forecast(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Forecast each borough's incidents for the week after the archive ends, with a backtest."""
    return forecast_volumes(tables.archive(spark, data_dir), job_folder(spark, store))
