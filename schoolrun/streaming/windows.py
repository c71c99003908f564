"""Streaming tumbling, sliding and session aggregations. Each window is appended once, on close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, zeroifnull

from schoolrun.catalog import query
from schoolrun.functions.incidents import in_service_hours, valid_delay
from schoolrun.functions.times import DAILY, WEEKLY
from schoolrun.operators.closings import ALLOWED_LATENESS_S
from schoolrun.operators.decoding import decode_messages
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_REASONS, Report
from schoolrun.operators.triage import validate_messages
from schoolrun.operators.windows import sum_measures
from schoolrun.scratch import job_folder
from schoolrun.session import ROCKSDB_STATE_CONF
from schoolrun.sources import tables
from schoolrun.streaming.event_time import aggregate_closed_windows, with_watermark
from schoolrun.streaming.run import ParquetAppendSink, Run

# A backlog has nearly as many episodes as records, so keep state on disk even in local mode.
_EPISODE_STATE_CONF = {
    **ROCKSDB_STATE_CONF,
    # Tracking the number of state rows would require a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition first to reduce the data shuffled for hot routes.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_window_totals(
    messages: DataFrame,
    run: Run,
    report: Report = BOROUGH_DELAY,
    hours: int = WEEKLY,
    slide_hours: int = DAILY,
    allowance_s: int = ALLOWED_LATENESS_S,
) -> ParquetAppendSink:
    """Append a report's metrics per key, over windows that start every ``slide_hours``."""
    name = f"{report.name(hours)}_every_{slide_hours}"
    run.fix(name, report=report)
    incidents = run.share_incidents(validate_messages(messages, *report.inputs), name)
    watermarked = with_watermark(incidents, report.counted(), allowance_s)
    totals = aggregate_closed_windows(
        watermarked, report.key, sum_measures(report.measures()), hours, slide_hours
    )
    return run.append(totals.withColumns(report.figures()), name)


def start_route_episodes(
    records: DataFrame,
    run: Run,
    quiet_min: int = 60,
    allowance_s: int = ALLOWED_LATENESS_S,
) -> ParquetAppendSink:
    """Sessionize incidents by route with a ``quiet_min``-minute gap and append closed sessions."""
    run.fix("episodes", quiet_min=quiet_min)
    episodes = (
        with_watermark(records, col("route") != "", allowance_s)
        .groupBy("route", session_window("event_time", f"{quiet_min} minutes"))
        .agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            count("*").alias("incidents"),
            F.sum(zeroifnull(valid_delay())).alias("delay_sum"),
        )
        .drop("session_window")
    )
    return run.append(episodes, "episodes", settings=_EPISODE_STATE_CONF)


def start_hourly_volumes(
    messages: DataFrame, run: Run, allowance_s: int = ALLOWED_LATENESS_S
) -> ParquetAppendSink:
    """Append incident counts per hour and time slot once the watermark has passed the hour."""
    incidents = decode_messages(messages, "occurred_at", "slot")
    watermarked = with_watermark(incidents, in_service_hours(), allowance_s)
    volumes = aggregate_closed_windows(
        watermarked, "slot", [count("*").alias("incidents")], hours=1
    )
    return run.append(volumes.drop("window_hours"), "hourly_volumes")


@query
def event_time_watermark(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return final incident counts for the service hours that the watermark has passed."""
    with Run(spark, job_folder(spark, store)) as run:
        volumes = start_hourly_volumes(tables.feed_stream(spark, data_dir), run)
    return volumes.read()


@query
def emit_closed_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return AM and PM counts per reason for each daily window closed by the watermark."""
    with Run(spark, job_folder(spark, store)) as run:
        totals = start_window_totals(
            tables.feed_stream(spark, data_dir), run, TOP_REASONS, DAILY
        )
    return totals.read().select("window_start", "reason", "am_count", "pm_count")


@query
def sliding_borough_delay_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the average delay per borough over a seven-day window that slides daily."""
    with Run(spark, job_folder(spark, store)) as run:
        totals = start_window_totals(tables.feed_stream(spark, data_dir), run)
    return totals.read().select("window_start", *BOROUGH_DELAY.outputs)


@query
def route_episodes_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return disruption episodes: per-route incident sessions with a one-hour inactivity gap."""
    with Run(spark, job_folder(spark, store)) as run:
        episodes = start_route_episodes(tables.archive_stream(spark, data_dir), run)
    return episodes.read()
