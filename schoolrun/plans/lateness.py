"""Measure the impact of late-arriving messages on the streaming reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, countDistinct, try_divide, when

from schoolrun.catalog import query
from schoolrun.functions.times import DAILY, MILLISECOND, WINDOW_SIZES, elapsed
from schoolrun.operators.closings import (
    filter_closed_windows,
    is_late,
    find_late_incidents,
)
from schoolrun.operators.decoding import decode_messages
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_COMPANIES, TopCompanies
from schoolrun.operators.windows import WINDOW_KEYS, explode_values
from schoolrun.plans.companies import compare_rankings
from schoolrun.scratch import job_folder, materialize
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

# A second, a minute, an hour, six hours, a day and a week.
CANDIDATE_ALLOWANCES_S = (1, 60, 3_600, 21_600, 86_400, 604_800)


def write_late_messages(
    messages: DataFrame, output_path: str, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Write each late message with its payload, once per window size for which it was late.

    The feed is decoded twice, which is cheaper than materializing all payloads.
    """
    incidents = decode_messages(
        messages, "message_id", "occurred_at", "arrived_at", "payload"
    )
    lateness_ms = elapsed("closed_at", "arrived_at", MILLISECOND).alias("missed_by_ms")
    late_messages = find_late_incidents(incidents, window_sizes).select(
        "message_id", *WINDOW_KEYS, "closed_at", lateness_ms, "payload"
    )
    return Table(messages.sparkSession, output_path).replace(late_messages).read()


def compare_published_averages(
    incidents: DataFrame, window_hours: int = DAILY
) -> DataFrame:
    """Compare each closed window's average delay per borough with and without late data."""
    delay = col("delay_min")
    published_delay = when(~is_late(), delay)
    return (
        filter_closed_windows(materialize(incidents), [window_hours])
        .filter(BOROUGH_DELAY.counted())
        .groupBy("window_start", "borough")
        .agg(
            count(published_delay).alias("published_incidents"),
            avg(published_delay).alias("published_avg_min"),
            count("*").alias("complete_incidents"),
            avg(delay).alias("complete_avg_min"),
        )
    )


def compare_published_leaders(
    incidents: DataFrame,
    report: TopCompanies = TOP_COMPANIES,
    window_hours: int = DAILY,
) -> DataFrame:
    """Compare each closed window's top companies with and without late data."""
    complete = filter_closed_windows(materialize(incidents), [window_hours])
    return compare_rankings(
        report, window_hours, published=complete.filter(~is_late()), complete=complete
    )


def late_incidents_by_allowance(
    incidents: DataFrame,
    allowances_s: Sequence[int] = CANDIDATE_ALLOWANCES_S,
    window_sizes: Sequence[int] = WINDOW_SIZES,
) -> DataFrame:
    """Count the incidents that would be dropped for each allowed lateness and window size."""
    grid_keys = ["allowance_s", "window_hours"]
    incidents = materialize(incidents.select("occurred_at", "arrived_at"))
    drop_counts = (
        find_late_incidents(incidents, window_sizes, allowances_s)
        .groupBy(grid_keys)
        .agg(
            count("*").alias("dropped"),
            countDistinct("window_start").alias("windows_affected"),
        )
    )
    param_grid = (
        incidents.agg(count("*").alias("incidents"))
        .withColumn("allowance_s", explode_values(allowances_s))
        .withColumn("window_hours", explode_values(window_sizes))
    )
    dropped_share = try_divide("dropped", "incidents").alias("dropped_share")
    results = param_grid.join(drop_counts, grid_keys, "left").fillna(0)
    return results.select(*grid_keys, "dropped", dropped_share, "windows_affected")


@query
def late_message_audit(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the messages that the streaming reports drop because their window has closed."""
    late_messages = write_late_messages(
        tables.feed(spark, data_dir), job_folder(spark, store)
    )
    return late_messages.drop("payload")


@query
def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published daily borough average with its final value including late data."""
    incidents = tables.feed_incidents(
        spark, data_dir, "arrived_at", *BOROUGH_DELAY.inputs
    )
    return compare_published_averages(incidents)


@query
def late_ranking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published and final daily top five to show who benefits from reporting late."""
    incidents = tables.feed_incidents(
        spark, data_dir, "arrived_at", *TOP_COMPANIES.inputs
    )
    return compare_published_leaders(incidents)


@query
def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the feed each candidate allowed lateness drops, to help choose one."""
    return late_incidents_by_allowance(
        tables.feed_incidents(spark, data_dir, "occurred_at", "arrived_at")
    )
