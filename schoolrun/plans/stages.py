"""Queries that expose each intermediate stage of the reports, to trace a metric to its source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    has_borough,
    has_company,
    has_valid_delay,
    in_service_hours,
)
from schoolrun.functions.scoring import CAUSES
from schoolrun.functions.times import DAILY, HOUR, WINDOW_SIZES, shift_time
from schoolrun.operators.closings import Clock, with_ingest_time
from schoolrun.operators.decoding import FIELD_COUNT, INCIDENT_COLUMNS, parse_messages
from schoolrun.operators.reports import (
    BOROUGH_DELAY,
    TOP_COMPANIES,
    TOP_REASONS,
    Report,
)
from schoolrun.operators.windows import WINDOW_KEYS, collect_entries, window_totals
from schoolrun.plans.reports import report_lines, report_results
from schoolrun.scratch import job_folder
from schoolrun.sinks.text import publish_lines
from schoolrun.sources import tables


def _passing(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return tables.feed_incidents(
        spark, data_dir, "message_id", *INCIDENT_COLUMNS
    ).filter(condition)


def _read_report_input(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    return tables.feed_incidents(spark, data_dir, *report.inputs)


@query
def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed event time of each complete line. Invalid times parse to null."""
    columns = ["message_id", "time_text", "occurred_at"]
    parsed = parse_messages(tables.feed(spark, data_dir), *columns, "field_count")
    return parsed.filter(col("field_count") == FIELD_COUNT).select(columns)


@query
def repair_month_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and repaired delay where a spreadsheet turned a minute range into a date."""
    columns = ["message_id", "delay_text", "delay_min"]
    incidents = tables.feed_incidents(spark, data_dir, *columns, "delay_rule")
    return incidents.filter(col("delay_rule") == "month").select(columns)


@query
def assign_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's time slot: morning, afternoon, or none outside service hours."""
    return tables.feed_incidents(spark, data_dir, "message_id", "occurred_at", "slot")


@query
def filter_valid_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep incidents with a parseable delay, as required by the borough and company reports."""
    return _passing(spark, data_dir, has_valid_delay())


@query
def filter_has_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep incidents with a borough, as required by the borough report."""
    return _passing(spark, data_dir, has_borough())


@query
def filter_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep incidents within service hours, as required by all three reports."""
    return _passing(spark, data_dir, in_service_hours())


@query
def filter_has_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep incidents with a company, as required by the company report."""
    return _passing(spark, data_dir, has_company())


@query
def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrumented borough report's input with the ingest time used for latency."""
    columns = ["message_id", "occurred_at", "borough", "delay_min"]
    incidents = tables.feed_incidents(spark, data_dir, *columns, "arrived_at")
    timestamped = with_ingest_time(
        incidents.filter(BOROUGH_DELAY.usable()), Clock.RECORDED
    )
    return timestamped.select(*columns, "ingested_at")


@query
def keyed_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tumbling window's bounds and incident count per borough, before filtering."""
    incidents = tables.feed_incidents(spark, data_dir, "occurred_at", "borough")
    totals = window_totals(incidents, ["borough"], WINDOW_SIZES, {"incidents": lit(1)})
    window_end = shift_time("window_start", col("window_hours") * HOUR).alias(
        "window_end"
    )
    return totals.select(*WINDOW_KEYS, window_end, "borough", "incidents")


@query
def avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough report for the full feed as typed rows, including open windows."""
    return report_results(
        _read_report_input(spark, data_dir, BOROUGH_DELAY), BOROUGH_DELAY
    )


@query
def company_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's three cause counts per day and week. Long delays count twice."""
    totals = TOP_COMPANIES.totals(_read_report_input(spark, data_dir, TOP_COMPANIES))
    return totals.select(*WINDOW_KEYS, "company", *CAUSES)


@query
def company_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily and weekly disruption score in integer points and score units."""
    return (
        company_cause_counts(spark, data_dir)
        .withColumns(TOP_COMPANIES.figures())
        .drop(*CAUSES)
    )


@query
def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason report for the full feed as typed rows, including open windows."""
    return report_results(_read_report_input(spark, data_dir, TOP_REASONS), TOP_REASONS)


@query
def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company report for the full feed as typed rows, including open windows."""
    return report_results(
        _read_report_input(spark, data_dir, TOP_COMPANIES), TOP_COMPANIES
    )


@query
def collect_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the borough results into one row per window, ready for rendering."""
    return collect_entries(
        avg_delay(spark, data_dir), WINDOW_KEYS, BOROUGH_DELAY.outputs
    )


@query
def render_borough_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the borough report for the full feed as text lines."""
    return report_lines(
        _read_report_input(spark, data_dir, BOROUGH_DELAY), BOROUGH_DELAY
    )


@query
def render_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the reason report for the full feed as text lines."""
    return report_lines(_read_report_input(spark, data_dir, TOP_REASONS), TOP_REASONS)


@query
def render_company_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the company report for the full feed as text lines."""
    return report_lines(
        _read_report_input(spark, data_dir, TOP_COMPANIES), TOP_COMPANIES
    )


@query
def text_sink(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the daily borough report for the full feed to a text file and read it back."""
    lines = report_lines(
        _read_report_input(spark, data_dir, BOROUGH_DELAY), BOROUGH_DELAY, [DAILY]
    )
    output_dir = job_folder(spark, store)
    file_name = BOROUGH_DELAY.file_name(DAILY)
    publish_lines(lines, output_dir, {DAILY: file_name})
    return spark.read.text(f"{output_dir}/{file_name}", lineSep="\n").toDF("line")
