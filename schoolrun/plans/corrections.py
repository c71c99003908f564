"""Correction analysis: source reconciliation, restated rankings and per-company statistics.

Records with the same non-empty incident number are versions of the same incident.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import LONG_DELAY_MIN, has_incident_number
from schoolrun.functions.times import HOUR, WEEKLY, elapsed, utc_date
from schoolrun.operators.decoding import INCIDENT_VALUES
from schoolrun.operators.ranking import latest
from schoolrun.operators.reports import TOP_COMPANIES, TopCompanies
from schoolrun.plans.companies import compare_rankings
from schoolrun.scratch import job_folder, materialize
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

_MATCH_STATUSES = ("matching", "differing", "export_only", "feed_only")
_ARRIVAL_ORDER = ("arrived_at", "message_id")


def compare_sources(export_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the earliest date and export/feed match status (``kind``) per incident number."""
    in_export = col("in_export")
    in_feed = col("in_feed")
    match_status = (
        when(~bool_or(in_feed), "export_only")
        .when(~bool_or(in_export), "feed_only")
        .when(bool_and(in_export & in_feed), "matching")
        .otherwise("differing")
    )
    return (
        export_df.withColumn("in_export", lit(True))
        .unionByName(feed_df.withColumn("in_export", lit(False)))
        .filter(has_incident_number())
        .groupBy("incident_no", *INCIDENT_VALUES)
        .agg(
            bool_or(in_export).alias("in_export"), bool_or(~in_export).alias("in_feed")
        )
        .groupBy("incident_no")
        .agg(
            utc_date(F.min("occurred_at")).alias("occurred_on"),
            match_status.alias("kind"),
        )
    )


def reconcile(export_df: DataFrame, feed_df: DataFrame, output_path: str) -> DataFrame:
    """Write export/feed mismatches to ``output_path`` and return daily counts per match status."""
    match_status = col("kind")
    compared = materialize(compare_sources(export_df, feed_df))
    Table(compared.sparkSession, output_path).replace(
        compared.filter(match_status != "matching")
    )
    counts = (
        count_if(match_status == status).alias(status) for status in _MATCH_STATUSES
    )
    return compared.groupBy("occurred_on").agg(*counts)


def restate_top_companies(
    incidents: DataFrame,
    report: TopCompanies = TOP_COMPANIES,
    window_hours: int = WEEKLY,
) -> DataFrame:
    """Compare the top companies ranked on all messages and on each incident's latest message."""
    incidents = materialize(incidents)
    latest_df = latest(
        incidents.filter(has_incident_number()), ["incident_no"], _ARRIVAL_ORDER
    )
    restated = latest_df.unionByName(incidents.filter(~has_incident_number()))
    return compare_rankings(report, window_hours, reported=incidents, restated=restated)


def corrections_by_company(incidents: DataFrame) -> DataFrame:
    """Summarize changes between each incident's first and last message, per company.

    Incidents are attributed to the company in their first message. A long delay is withdrawn if
    the last message has a short or unparseable delay, which removes half or all of the incident's
    points from a restated score.
    """
    payload = struct(*INCIDENT_VALUES)
    arrival_order = struct(*_ARRIVAL_ORDER)
    first, last = col("first"), col("last")
    is_corrected = first != last
    fields = {
        "time": "occurred_at",
        "borough": "borough",
        "reason": "reason",
        "delay": "delay_min",
    }
    was_long, is_long = (
        zeroifnull(msg["delay_min"]) > LONG_DELAY_MIN for msg in (first, last)
    )
    return (
        incidents.filter(has_incident_number())
        .groupBy("incident_no")
        .agg(
            min_by(payload, arrival_order).alias("first"),
            max_by(payload, arrival_order).alias("last"),
            (elapsed(F.min("arrived_at"), F.max("arrived_at")) / HOUR).alias(
                "open_hours"
            ),
        )
        .groupBy(first["company"].alias("company"))
        .agg(
            count("*").alias("incidents"),
            count_if(is_corrected).alias("corrected"),
            *(
                count_if(~first[field].eqNullSafe(last[field])).alias(f"{name}_changed")
                for name, field in fields.items()
            ),
            count_if(was_long & ~is_long).alias("long_delays_withdrawn"),
            count_if(is_long & ~was_long).alias("long_delays_admitted"),
            avg(when(is_corrected, col("open_hours"))).alias("avg_hours_to_settle"),
        )
    )


@query
def feed_export_reconcile(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count matching, differing, export-only and feed-only incidents per day."""
    columns = ["incident_no", *INCIDENT_VALUES]
    export_df = tables.export_incidents(spark, data_dir, *columns)
    feed_df = tables.feed_incidents(spark, data_dir, *columns)
    return reconcile(export_df, feed_df, job_folder(spark, store))


@query
def top_companies_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top five before and after applying corrections and dropping resends."""
    columns = ["incident_no", *_ARRIVAL_ORDER, *TOP_COMPANIES.inputs]
    return restate_top_companies(tables.feed_incidents(spark, data_dir, *columns))


@query
def correction_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields each company corrects and how often it withdraws long delays."""
    columns = ["incident_no", *_ARRIVAL_ORDER, *INCIDENT_VALUES]
    return corrections_by_company(tables.feed_incidents(spark, data_dir, *columns))
