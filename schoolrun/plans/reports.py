"""Batch jobs for the three standard reports: text files from the export, and a daily digest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, coalesce, col, explode, lit, when

from schoolrun.catalog import query
from schoolrun.functions.times import DAILY, utc_date, window_start
from schoolrun.operators.decoding import is_accepted
from schoolrun.operators.reports import (
    BOROUGH_DELAY,
    REPORTS,
    TOP_COMPANIES,
    TOP_REASONS,
    Report,
    matching_query_nos,
)
from schoolrun.operators.triage import accepted, rejected, validate_lines
from schoolrun.operators.windows import WINDOW_KEYS, sum_measures
from schoolrun.scratch import cached, job_folder, materialize
from schoolrun.sinks.summary import publish_summary
from schoolrun.sinks.table import Table
from schoolrun.sinks.text import publish_lines
from schoolrun.sources import tables


def report_results(
    incidents: DataFrame, report: Report, window_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Compute a report as typed rows, defaulting to all of its configured window sizes."""
    return report.results(report.totals(incidents, window_sizes))


def report_lines(
    incidents: DataFrame, report: Report, window_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Render a report as one text ``line`` per window size and window."""
    return report.windows(report.totals(incidents, window_sizes)).select(
        *WINDOW_KEYS, "line"
    )


def write_export_report(
    lines: DataFrame,
    report: Report,
    output_dir: str,
    window_sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Write one report text file per window size from export lines, overwriting earlier output.

    The export is read and parsed once for all sizes. Malformed lines go to a quarantine table and
    are never shuffled. Returns the report lines.
    """
    spark = lines.sparkSession
    window_sizes = window_sizes or report.sizes
    report_dir = f"{output_dir}/query{report.query_no}"
    validated = validate_lines(lines, *report.inputs)
    with cached(validated.filter(report.counted() | ~is_accepted())) as filtered:
        Table(spark, f"{report_dir}/quarantine").replace(rejected(filtered))
        published = publish_summary(
            report_lines(accepted(filtered), report, window_sizes),
            f"{report_dir}/lines",
        )
    publish_lines(
        published,
        output_dir,
        {hours: report.file_name(hours) for hours in window_sizes},
    )
    return published


def daily_totals(incidents: DataFrame) -> DataFrame:
    """Compute daily totals for all three reports in one scan, tagging rows by ``query_no``."""
    query_no = col("query_no")
    keys = (
        when(query_no == report.query_no, col(report.key)).alias(report.key)
        for report in REPORTS
    )
    measures = {
        name: expr for report in REPORTS for name, expr in report.measures().items()
    }
    return (
        incidents.withColumn("query_no", explode(matching_query_nos()))
        .filter(query_no.isNotNull())
        .groupBy(query_no, lit(DAILY).alias("window_hours"), window_start(DAILY), *keys)
        .agg(*sum_measures(measures))
    )


def digest(incidents: DataFrame) -> DataFrame:
    """Combine the results of all three reports into one nested record per day."""
    totals = materialize(daily_totals(incidents))

    def select_report(report: Report, **columns: Column) -> DataFrame:
        windows = report.windows(totals.filter(col("query_no") == report.query_no))
        return windows.select(
            "window_start", *(expr.alias(name) for name, expr in columns.items())
        )

    averages = arrays_zip("entries.borough", "entries.avg_delay_min")
    # Left joins are safe: the reason report counts all service-hours incidents, so has every day.
    return (
        select_report(
            TOP_REASONS,
            am_reasons=TOP_REASONS.reasons_in("AM"),
            pm_reasons=TOP_REASONS.reasons_in("PM"),
        )
        .join(select_report(BOROUGH_DELAY, boroughs=averages), "window_start", "left")
        .join(
            select_report(TOP_COMPANIES, companies=col("entries.company")),
            "window_start",
            "left",
        )
        .select(
            utc_date("window_start").alias("occurred_on"),
            coalesce("boroughs", array()).alias("boroughs"),
            "am_reasons",
            "pm_reasons",
            coalesce("companies", array()).alias("companies"),
        )
    )


def write_digest(incidents: DataFrame, output_path: str) -> DataFrame:
    """Write the digest as plain Parquet for a dashboard, overwriting earlier output."""
    return publish_summary(digest(incidents), output_path)


@query
def daily_digest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish one dashboard record per archived day with the results of all three reports."""
    return write_digest(tables.archive(spark, data_dir), job_folder(spark, store))
