"""Analyze logged responses from the input and output meters, polled about once a second."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    from_json,
    lit,
    max_by,
    when,
    zeroifnull,
)

from schoolrun.catalog import query
from schoolrun.functions.times import HOUR, SECOND, elapsed, floor_time
from schoolrun.operators.running import previous_value, with_running_columns
from schoolrun.scratch import materialize
from schoolrun.sources import tables

_RUN_KEYS = ("run_id", "query_no", "window_hours")
_METER_KEYS = (*_RUN_KEYS, "direction")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def meter_readings(polls: DataFrame) -> DataFrame:
    """Deduplicate the polls and parse them into one row per poll and ``direction``.

    ``rate`` is the numeric ``avg`` field of the first object in a JSON array, or null for any
    other response.
    """
    reply, parts = col("reply"), col("parts")
    # The JSON parser ignores trailing content and returns partial results on error. Append an
    # empty array as a sentinel: both elements parse only if the response is well-formed.
    wrapped_json = when(
        reply.rlike(r"\A\s*\[\s*\{"), concat(lit("["), reply, lit(",[]]"))
    )
    first_object = when(F.slice(parts, 2, 2) == array(array()), parts[0][0])
    reply_columns = [
        col(f"reply_{direction}").alias(direction) for direction in ("in", "out")
    ]
    return (
        polls.distinct()
        .unpivot([*_RUN_KEYS, "polled_at"], reply_columns, "direction", "reply")
        .withColumn(
            "parts",
            from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "rate", from_json(first_object, "avg double", _STRICT_JSON_OPTIONS)["avg"]
        )
        .drop("reply", "parts")
    )


def meter_summary(polls: DataFrame) -> DataFrame:
    """Aggregate poll and failure counts and the mean, peak and last rate per run and direction."""
    rate = col("rate")
    return (
        meter_readings(polls)
        .groupBy(*_METER_KEYS)
        .agg(
            count("*").alias("polls"),
            count_if(rate.isNull()).alias("failed"),
            avg(rate).alias("mean_rate"),
            F.max(rate).alias("peak_rate"),
            max_by(rate, when(rate.isNotNull(), col("polled_at"))).alias("last_rate"),
        )
    )


def meter_volumes(polls: DataFrame, pause_threshold_s: int = 10) -> DataFrame:
    """Integrate rates into record counts and summarize logging pauses per run and direction.

    Each rate applies to the interval since the previous reading. An interval longer than
    ``pause_threshold_s`` seconds has unknown throughput and counts as a pause instead.
    """
    valid_readings = materialize(meter_readings(polls).filter(col("rate").isNotNull()))
    intervals = with_running_columns(
        valid_readings,
        keys=_METER_KEYS,
        order=["polled_at"],
        segment=[floor_time("polled_at", HOUR)],
        columns={"since": previous_value(col("polled_at"))},
    )
    interval_s = elapsed("since", "polled_at") / SECOND
    measured_s = when(interval_s <= pause_threshold_s, interval_s)
    pause_s = when(interval_s > pause_threshold_s, interval_s)
    return intervals.groupBy(*_METER_KEYS).agg(
        zeroifnull(F.sum(measured_s)).alias("measured_s"),
        zeroifnull(F.sum(measured_s * col("rate"))).alias("records"),
        count(pause_s).alias("pauses"),
        F.max(pause_s).alias("longest_pause_s"),
    )


@query
def meter_rate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and output rates of each instrumented run at every successful poll."""
    readings = meter_readings(tables.read_table(spark, data_dir, "meter_polls"))
    return readings.filter(col("rate").isNotNull())


@query
def throughput_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput per instrumented run, to compare reports and window sizes."""
    return meter_summary(tables.read_table(spark, data_dir, "meter_polls"))


@query
def meter_run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and output record counts and logging pauses of each instrumented run."""
    return meter_volumes(tables.read_table(spark, data_dir, "meter_polls"))
