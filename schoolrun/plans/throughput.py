"""Throughput and latency metrics for the reports, computed from recorded timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, when

from schoolrun.catalog import query
from schoolrun.functions.times import (
    DAY,
    MILLISECOND,
    SECOND,
    WEEKLY,
    WINDOW_SIZES,
    elapsed,
    floor_time,
    window_start,
)
from schoolrun.operators.closings import earliest_arrivals, filter_closed_windows
from schoolrun.operators.decoding import INCIDENT_COLUMNS
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.reports import (
    BOROUGH_DELAY,
    REPORTS,
    TOP_COMPANIES,
    matching_query_nos,
)
from schoolrun.operators.running import running_sum, with_running_columns
from schoolrun.operators.windows import WINDOW_KEYS, explode_values
from schoolrun.scratch import materialize
from schoolrun.sources import tables

_SETTING_KEYS = ("query_no", "window_hours")


def compute_rates(
    events: DataFrame,
    time_col: str,
    intervals_s: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute count, running total and rate per key, interval length and non-empty time bucket."""
    series_keys = [*keys, "interval_s"]
    bucket = floor_time(time_col, col("interval_s").cast("long") * SECOND).alias(
        "bucket_start"
    )
    counts = materialize(
        events.withColumn("interval_s", explode_values(intervals_s))
        .groupBy(*series_keys, bucket)
        .agg(count("*").alias("records"))
    )
    return with_running_columns(
        counts,
        keys=series_keys,
        order=["bucket_start"],
        segment=[floor_time("bucket_start", DAY)],
        columns={"total_records": running_sum(col("records"))},
    ).withColumn("records_per_s", col("records") / col("interval_s"))


def _on_time_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return one row per arrival, report and window size, excluding late arrivals."""
    query_no, hours = map(col, _SETTING_KEYS)
    supported = (
        hours.isin(*report.sizes) & (query_no == report.query_no) for report in REPORTS
    )
    return (
        filter_closed_windows(materialize(arrivals), WINDOW_SIZES)
        .filter(col("arrived_at") <= col("closed_at"))
        .withColumn("query_no", explode("reports"))
        .filter(greatest(*supported))
    )


def emitted_lines(incidents: DataFrame) -> DataFrame:
    """Return the emit time per report and window, which depends only on the earliest arrivals."""
    arrivals = incidents.withColumn("reports", matching_query_nos())
    on_time = _on_time_arrivals(
        earliest_arrivals(arrivals, WINDOW_SIZES, by=["reports"])
    )
    return on_time.select("query_no", *WINDOW_KEYS, "closed_at").distinct()


def window_latencies(incidents: DataFrame) -> DataFrame:
    """Compute the latency from last input to window close, per report and emitted window."""
    arrivals = incidents.select(
        "occurred_at", "arrived_at", matching_query_nos().alias("reports")
    )
    latency_ms = elapsed(F.max("arrived_at"), "closed_at", MILLISECOND)
    return (
        _on_time_arrivals(arrivals)
        .groupBy("query_no", *WINDOW_KEYS, "closed_at")
        .agg(count("*").alias("incidents"), latency_ms.alias("latency_ms"))
    )


def last_ingests(records: DataFrame, window_hours: int = WEEKLY) -> DataFrame:
    """Return the latest ingest time per window and key (borough, reason or company).

    ``settled_last`` flags the keys of each kind that were updated last in their window.
    """
    key_columns = [
        when(BOROUGH_DELAY.usable(), col("borough")).alias("borough"),
        col("reason"),
        when(TOP_COMPANIES.usable(), col("company")).alias("company"),
    ]
    per_key = materialize(
        records.select(window_start(window_hours), "ingested_at", *key_columns)
        .unpivot(["window_start", "ingested_at"], None, "key_kind", "key_name")
        .filter(col("key_name").isNotNull())
        .groupBy("window_start", "key_kind", "key_name")
        .agg(
            count("*").alias("incidents"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    max_ingest = F.max("last_ingested_at")
    with_max = with_group_aggregates(
        per_key, ["window_start", "key_kind"], settled_at=max_ingest
    )
    is_latest = (col("last_ingested_at") == col("settled_at")).alias("settled_last")
    return with_max.select(*per_key.columns, is_latest)


@query
def input_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instrumented borough report's input throughput per second and per hour."""
    incidents = tables.feed_incidents(
        spark, data_dir, "arrived_at", "borough", "delay_min"
    )
    return compute_rates(
        incidents.filter(BOROUGH_DELAY.usable()), "arrived_at", [1, 3_600]
    )


@query
def output_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines emitted per week of the feed, for each report and window size."""
    incidents = tables.feed_incidents(spark, data_dir, "arrived_at", *INCIDENT_COLUMNS)
    weekly = compute_rates(
        emitted_lines(incidents), "closed_at", [WEEKLY * 3_600], _SETTING_KEYS
    )
    return weekly.drop("interval_s")


@query
def window_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report window's latency after its last input, using recorded arrival times."""
    return window_latencies(
        tables.feed_incidents(spark, data_dir, "arrived_at", *INCIDENT_COLUMNS)
    )


@query
def latest_ingest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's latest ingest time per week and key, flagging the keys updated last."""
    return last_ingests(tables.archive(spark, data_dir))
