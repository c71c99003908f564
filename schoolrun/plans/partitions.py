"""Topic partition health checks: offset gaps, out-of-order events, lag and stalls.

Windows close based on the maximum event time across all partitions, so the streaming reports drop
a lagging partition's messages as late.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    try_divide,
)

from schoolrun.catalog import query
from schoolrun.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    elapsed,
    floor_div,
    floor_time,
)
from schoolrun.operators.closings import ALLOWED_LATENESS_S
from schoolrun.operators.decoding import parse_messages
from schoolrun.operators.running import max_before, running_sum, with_running_columns
from schoolrun.scratch import materialize
from schoolrun.sources import tables

_OFFSETS_PER_SEGMENT = 2**15


def partition_health(
    messages: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Compute offset gaps, out-of-order events and event-time lag per topic partition."""
    event_times = materialize(
        parse_messages(messages, "partition_no", "log_offset", "occurred_at")
    )
    with_running_max = with_running_columns(
        event_times,
        keys=["partition_no"],
        order=["log_offset"],
        segment=[floor_div(col("log_offset"), _OFFSETS_PER_SEGMENT)],
        columns={"newest_before": max_before(col("occurred_at"))},
    )
    lateness_ms = elapsed(
        "occurred_at", greatest("newest_before", "occurred_at"), MILLISECOND
    )
    partition_stats = with_running_max.groupBy("partition_no").agg(
        count("*").alias("messages"),
        (F.max("log_offset") - F.min("log_offset") + 1 - count("*")).alias(
            "missing_offsets"
        ),
        count("occurred_at").alias("incidents"),
        count_if(lateness_ms > allowed_lateness_s * 1_000).alias("out_of_order"),
        F.max(lateness_ms).alias("max_disorder_ms"),
        F.max("occurred_at").alias("newest"),
    )
    max_event_time = event_times.agg(F.max("occurred_at")).scalar()
    lag_ms = elapsed("newest", max_event_time, MILLISECOND)
    return partition_stats.withColumn("lag_ms", lag_ms).drop("newest")


def detect_stalls(messages: DataFrame, min_expected_messages: float = 10) -> DataFrame:
    """Find spans of whole hours in which a partition was idle while the others were active.

    All partitions are quiet at night and on holidays, so gaps are measured in messages, not time:
    ``expected`` is the number the partition would have received at its usual ratio to the others.
    The probability of receiving none of ten expected messages by chance is about 1 in 20,000.
    ``resumed_at`` is null for an ongoing stall.
    """
    hourly_stats = materialize(
        messages.groupBy(
            "partition_no", floor_time("arrived_at", HOUR).alias("hour")
        ).agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
    )
    topic_totals = with_running_columns(
        hourly_stats.groupBy("hour").agg(F.sum("messages").alias("in_hour")),
        keys=[],
        order=["hour"],
        segment=[floor_time("hour", DAY)],
        columns={"so_far": running_sum(col("in_hour"))},
    )
    partition_window = Window.partitionBy("partition_no")
    ordered_window = partition_window.orderBy("hour")
    partition_total = F.sum("messages").over(partition_window)
    total = hourly_stats.agg(F.sum("messages")).scalar()
    total_before_resume = lead(col("so_far") - col("in_hour")).over(ordered_window)
    messages_in_gap = coalesce(total_before_resume, total) - col("so_far")
    return (
        hourly_stats.join(topic_totals, "hour")
        .select(
            "partition_no",
            col("last_at").alias("silent_from"),
            lead("first_at").over(ordered_window).alias("resumed_at"),
            messages_in_gap.alias("messages_elsewhere"),
            (
                messages_in_gap * try_divide(partition_total, total - partition_total)
            ).alias("expected"),
            lead("messages").over(ordered_window).alias("messages_on_return"),
        )
        .filter(col("expected") >= min_expected_messages)
    )


@query
def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, out-of-order events and lag for each topic partition."""
    return partition_health(tables.feed(spark, data_dir))


@query
def partition_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a topic partition stalled while the others kept receiving messages."""
    return detect_stalls(tables.feed(spark, data_dir))
