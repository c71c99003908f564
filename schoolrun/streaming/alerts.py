"""Alerts that are raised as the data arrives, without waiting for a window to close."""

from fractions import Fraction
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    unix_micros,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import MECHANICAL, has_vehicle
from schoolrun.functions.scoring import POINTS_PER_UNIT, points_to_score
from schoolrun.functions.times import (
    DAY,
    HOUR,
    SECOND,
    elapsed,
    floor_div,
    floor_time,
    occurred_on,
    week_start,
)
from schoolrun.operators.decoding import decode_messages
from schoolrun.operators.ranking import cumulative_histogram, percentile_of, top_k
from schoolrun.operators.records import deduplicate_records
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_COMPANIES, TopCompanies
from schoolrun.operators.windows import add_up
from schoolrun.scratch import broadcast_if_small, cached, job_folder, materialize
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.streaming.run import ParquetAppendSink, Run

_SCORE_ALERTS_SCHEMA = "company string, occurred_on date, alerted_at timestamp, score double, incidents bigint"
_DAILY_SCORES_SCHEMA = (
    "company string, occurred_on date, week date, points bigint, incidents bigint, "
    "last_at timestamp, last_points bigint"
)
_FOLLOW_UPS_SCHEMA = (
    "breakdown_id bigint, follow_up_id bigint, company string, bus string, "
    "follow_up_reason string, gap_s bigint"
)
_VEHICLE_RECORDS_SCHEMA = (
    "record_id bigint, company string, bus string, reason string, occurred_at timestamp, "
    "occurred_on date"
)
_SILENCES_SCHEMA = "sender string, silent_from timestamp, resumed_at timestamp"

# Bucket size for the range join of breakdowns to follow-ups. Must divide a day evenly.
_TIME_BUCKET_SIZE = 2 * HOUR


def start_score_alerts(
    records: DataFrame,
    run: Run,
    threshold: float = 1.5,
    report: TopCompanies = TOP_COMPANIES,
) -> Table:
    """Raise one alert at the ingest time when a company's daily score reaches ``threshold``.

    The alert is updated if a later micro-batch has more records with the same ingest timestamp.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    threshold_points = ceil(Fraction(str(threshold)) * POINTS_PER_UNIT)
    # Every ingest timestamp adds points, so a threshold crossing can only occur within this many
    # rows, starting from the stored score.
    max_steps = 1 + ceil(threshold_points / report.rule.least_points)
    run.fix("score_alerts", points=threshold_points, rule=report.rule)
    day_keys = ["company", "occurred_on", "week"]
    alerts = run.table("score_alerts", _SCORE_ALERTS_SCHEMA, key=day_keys[:2])
    scores = run.table(
        "day_scores", _DAILY_SCORES_SCHEMA, partition_by="week", key=day_keys
    )

    def find_threshold_crossings(timeline: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*day_keys).orderBy("ingested_at")
        running_points = col("reached")
        return (
            top_k(timeline, day_keys, ["ingested_at"], max_steps)
            .withColumn(
                "is_news", col("ingested_at").isNotNull() & (col("incidents") > 0)
            )
            .withColumn("reached", F.sum("points").over(running_window))
            .withColumn("incidents", F.sum("incidents").over(running_window))
            .filter(
                (running_points >= threshold_points)
                & (running_points - col("points") < threshold_points)
            )
            .filter("is_news")
            .withColumns(
                {
                    "alerted_at": col("ingested_at"),
                    "score": points_to_score(running_points),
                }
            )
            .select("company", "occurred_on", "alerted_at", "score", "incidents")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(add_up(batch_df, [*day_keys, "ingested_at"])) as increments:
            # Split each stored score into two rows: its last ingest timestamp, which may receive
            # more records, and the earlier total, which has a null timestamp so it sorts first.
            stored_scores = materialize(scores.lookup(increments, day_keys))
            earlier_points = col("points") - col("last_points")
            prior_state = stored_scores.select(
                *day_keys, "last_at", "last_points", lit(0)
            ).union(
                stored_scores.select(*day_keys, lit(None), earlier_points, "incidents")
            )
            timeline = add_up(increments.union(prior_state), [*day_keys, "ingested_at"])
            alerts.append(find_threshold_crossings(timeline), position=batch_id)
            totals = timeline.groupBy(day_keys).agg(
                *(F.sum(name).alias(name) for name in ("points", "incidents")),
                F.max("ingested_at").alias("last_at"),
                max_by("points", "ingested_at").alias("last_points"),
            )
            scores.append(totals, position=batch_id)

    scored = records.filter(report.counted()).select(
        "company",
        occurred_on(),
        week_start("occurred_at"),
        "ingested_at",
        report.rule.incident_points().alias("points"),
        lit(1).alias("incidents"),
    )
    run.handle(scored, "score_alerts", process_batch)
    return alerts


def delay_baselines(records: DataFrame, percent: int = 95) -> DataFrame:
    """Compute the baseline delay per borough and slot at the given percentile."""
    keys = ["borough", "slot"]
    delays = deduplicate_records(
        records.filter(BOROUGH_DELAY.counted()), *keys, "delay_min"
    )
    baseline = percentile_of("delay_min", percent).alias("baseline_min")
    return cumulative_histogram(delays, keys, "delay_min").groupBy(keys).agg(baseline)


def start_baseline_alerts(
    history: DataFrame, messages: DataFrame, run: Run, percent: int = 95
) -> ParquetAppendSink:
    """Flag delays above their borough and slot baseline. Baselines persist across restarts."""
    run.fix("baselines", percent=percent)
    baselines = run.table("baselines")
    if not baselines.exists():
        baselines.replace(delay_baselines(history, percent))
    columns = ["message_id", "occurred_at", "borough", "slot", "company", "delay_min"]
    outliers = (
        decode_messages(messages, *columns)
        .join(broadcast_if_small(baselines.read()), ["borough", "slot"])
        .filter(col("delay_min") > col("baseline_min"))
    )
    return run.append(outliers.select(*columns, "baseline_min"), "baseline_alerts")


def follow_ups(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Join breakdowns in ``earlier_df`` to the same vehicle's ``later_df`` records within a day.

    The range join runs once per distinct vehicle and breakdown timestamp, and covers only the
    time buckets overlapping the next 24 hours. This spreads a skewed vehicle's records across
    many tasks and keeps the cost proportional to the number of matches.
    """
    breakdown_keys = ["company", "bus", "broke_down_at"]
    breakdowns = earlier_df.filter(col("reason") == MECHANICAL).withColumnsRenamed(
        {"record_id": "breakdown_id", "occurred_at": "broke_down_at"}
    )
    start_bucket, record_bucket = (
        floor_div(unix_micros(name), _TIME_BUCKET_SIZE)
        for name in ("broke_down_at", "occurred_at")
    )
    matches = (
        breakdowns.select(breakdown_keys)
        .distinct()
        .withColumn(
            "stretch",
            explode(sequence(start_bucket, start_bucket + DAY // _TIME_BUCKET_SIZE)),
        )
        .join(
            later_df.withColumn("stretch", record_bucket), ["company", "bus", "stretch"]
        )
        .filter(elapsed("broke_down_at", "occurred_at").between(1, DAY))
    )
    return matches.join(
        breakdowns.select(*breakdown_keys, "breakdown_id"), breakdown_keys
    ).select(
        "breakdown_id",
        col("record_id").alias("follow_up_id"),
        "company",
        "bus",
        col("reason").alias("follow_up_reason"),
        elapsed("broke_down_at", "occurred_at", SECOND).alias("gap_s"),
    )


def start_follow_up_alerts(records: DataFrame, run: Run) -> Table:
    """Append each breakdown and follow-up pair as soon as both records have arrived.

    Records can arrive weeks late, so a stream-stream join would have to drop them or retain weeks
    of state. Past records are stored in a table instead, and each micro-batch looks up its own
    vehicles on the same and adjacent days.
    """
    alerts = run.table("follow_ups", _FOLLOW_UPS_SCHEMA)
    vehicle_history = run.table(
        "vehicle_records", _VEHICLE_RECORDS_SCHEMA, partition_by="occurred_on"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup_date = explode(
            array(*(date_add("occurred_on", offset) for offset in (-1, 0, 1)))
        )
        lookup_keys = batch_df.select(
            "company", "bus", lookup_date.alias("occurred_on")
        ).distinct()
        with cached(lookup_keys, StorageLevel.DISK_ONLY):
            existing_df = vehicle_history.fetch(lookup_keys, lookup_keys.columns)
        with cached(
            batch_df.distinct().join(existing_df, "record_id", "anti")
        ) as new_df:
            # This check also populates the cache. Otherwise both sides of each join would start
            # concurrently and race to populate it.
            if new_df.isEmpty() and vehicle_history.exists():
                return
            matches = follow_ups(new_df, new_df.unionByName(existing_df)).union(
                follow_ups(existing_df, new_df)
            )
            alerts.append(matches, position=batch_id)
            vehicle_history.append(new_df, position=batch_id)

    vehicle_records = records.filter(has_vehicle()).select(
        "record_id", "company", "bus", "reason", "occurred_at", occurred_on()
    )
    run.handle(vehicle_records, "follow_ups", process_batch)
    return alerts


def start_silence_alerts(
    messages: DataFrame, run: Run, silent_hours: int = 96
) -> Table:
    """Record each gap longer than ``silent_hours`` in a sender's messages.

    A gap is written as soon as other messages show that the timeout has passed, and ``resumed_at``
    is set when the sender resumes. No such gap fits inside a time bucket of that length, so only
    each sender's first and last arrival per bucket are needed. A micro-batch processes only its
    own senders and those that timed out during it.
    """
    run.fix("silences", silent_hours=silent_hours)
    timeout = silent_hours * HOUR
    silences = run.table("silences", _SILENCES_SCHEMA, key=["sender", "silent_from"])
    last_seen = run.table(
        "last_seen", "sender string, last_at timestamp", key=["sender"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = materialize(
            batch_df.groupBy("sender", floor_time("arrived_at", timeout))
            .agg(
                F.min("arrived_at").alias("first_at"),
                F.max("arrived_at").alias("last_at"),
            )
            .select("sender", "first_at", "last_at")
        )
        if (now := buckets.agg(unix_micros(F.max("last_at"))).first()[0]) is None:
            return
        buckets = buckets.filter(col("sender").isNotNull())
        deadline = unix_micros("last_at") + timeout
        timed_out = last_seen.log().filter(
            deadline.between(last_seen.notes.get("now", now), now)
        )
        affected_senders = buckets.select("sender").union(timed_out.select("sender"))
        prior_state = last_seen.lookup(affected_senders, ["sender"]).select(
            "sender", "last_at", "last_at"
        )

        sender_window = Window.partitionBy("sender").orderBy("first_at", "last_at")
        gaps = (
            buckets.union(prior_state)
            .withColumn("resumed_at", lead("first_at").over(sender_window))
            .filter(coalesce(unix_micros("resumed_at"), lit(now)) > deadline)
            .select("sender", col("last_at").alias("silent_from"), "resumed_at")
        )
        silences.append(gaps, position=batch_id)
        latest_arrivals = buckets.groupBy("sender").agg(
            F.max("last_at").alias("last_at")
        )
        last_seen.append(latest_arrivals, position=batch_id, now=now)

    run.handle(messages.select("sender", "arrived_at"), "silences", process_batch)
    return silences


@query
def company_score_alert_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report when each company's daily disruption score first reached 1.5."""
    with Run(spark, job_folder(spark, store)) as run:
        alerts = start_score_alerts(tables.archive_stream(spark, data_dir), run)
    return alerts.read()


@query
def borough_baseline_alert_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag live incidents whose delay exceeds the archive baseline for their borough and slot."""
    history = tables.archive(spark, data_dir)
    with Run(spark, job_folder(spark, store)) as run:
        alerts = start_baseline_alerts(
            history, tables.feed_stream(spark, data_dir), run
        )
    return alerts.read()


@query
def breakdown_follow_up_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find buses with another incident within a day of a breakdown, suggesting a poor repair."""
    with Run(spark, job_folder(spark, store)) as run:
        alerts = start_follow_up_alerts(tables.archive_stream(spark, data_dir), run)
    return alerts.read()


@query
def silent_sender_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find senders that stopped reporting for over four days, which understates their score."""
    with Run(spark, job_folder(spark, store)) as run:
        silences = start_silence_alerts(tables.feed_stream(spark, data_dir), run)
    return silences.read()
