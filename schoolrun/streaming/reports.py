"""Streaming jobs for the three standard reports, from the source topic to text files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, inline, lit

from schoolrun.catalog import query
from schoolrun.functions.times import DAILY
from schoolrun.operators.closings import ALLOWED_LATENESS_S, Clock, with_ingest_time
from schoolrun.operators.decoding import INCIDENT_COLUMNS
from schoolrun.operators.reports import (
    BOROUGH_DELAY,
    TOP_COMPANIES,
    TOP_REASONS,
    Report,
    select_reports,
)
from schoolrun.operators.triage import validate_messages
from schoolrun.operators.windows import WINDOW_KEYS, sum_measures
from schoolrun.scratch import cached, job_folder
from schoolrun.sinks.table import empty_dataframe
from schoolrun.sinks.text import publish_lines, publish_empty_file
from schoolrun.sources import tables
from schoolrun.streaming.event_time import aggregate_closed_windows, with_watermark
from schoolrun.streaming.run import Run


def finalize_windows(
    report: Report, totals: DataFrame, *timestamp_cols: str
) -> DataFrame:
    """Return each window's results, output line, incident count and latest timestamps."""
    window_stats = totals.groupBy(*WINDOW_KEYS).agg(
        F.sum("incidents").alias("incidents"),
        *(F.max(name).alias(name) for name in ("last_ingested_at", *timestamp_cols)),
    )
    return report.windows(totals).join(window_stats, list(WINDOW_KEYS))


class LiveReport:
    """A streaming query that computes one report at one window size from a stream of incidents.

    The state store holds one row of totals per open window and key. When a window closes, its
    totals are ranked as a batch and appended to a table, from which the text file is published.
    Late incidents for a closed window are dropped.
    """

    def __init__(
        self,
        incidents: DataFrame,
        run: Run,
        report: Report,
        hours: int,
        allowance_s: int = ALLOWED_LATENESS_S,
    ):
        self.report = report
        self.hours = hours
        self._run = run
        run.fix(report.name(hours), report=report)
        self._table = run.table(report.name(hours))
        self._file_name = report.file_name(hours)
        if not self._table.exists():
            publish_empty_file(run.spark, run.output, self._file_name)

        timestamped = with_ingest_time(incidents, Clock.WALL)
        watermarked = with_watermark(timestamped, report.counted(), allowance_s)
        aggregates = [
            *sum_measures(report.measures()),
            F.max("ingested_at").alias("last_ingested_at"),
        ]
        self._totals = aggregate_closed_windows(
            watermarked, report.key, aggregates, hours
        )
        self.query = run.handle(self._totals, report.name(hours), self._publish)

    def windows(self) -> DataFrame:
        """Return one row per published window, with the start number and batch that closed it."""
        if self._table.exists():
            return self._table.read()
        return self._finish(
            empty_dataframe(self._run.spark, self._totals.schema), delivery=0
        )

    def results(self) -> DataFrame:
        """Return the published results as typed rows."""
        return self.windows().select("window_start", inline("entries")).drop("printed")

    def _publish(self, totals: DataFrame, delivery: int) -> None:
        with cached(totals):
            # count() evaluates every partition, which Spark needs in order to commit its state.
            if totals.count():
                self._table.append(self._finish(totals, delivery), position=delivery)
                publish_lines(
                    self._table.read(), self._run.output, {self.hours: self._file_name}
                )

    def _finish(self, totals: DataFrame, delivery: int) -> DataFrame:
        return finalize_windows(self.report, totals).withColumns(
            {
                "query_no": lit(self.report.query_no),
                "start_no": lit(self._run.start_no),
                "delivery": lit(delivery).cast("long"),
                "emitted_at": current_timestamp(),
            }
        )


def start_report(
    messages: DataFrame,
    run: Run,
    report: Report,
    hours: int = DAILY,
    allowance_s: int = ALLOWED_LATENESS_S,
) -> LiveReport:
    """Start one report on a feed, decoding only the columns it needs."""
    incidents = run.share_incidents(
        validate_messages(messages, *report.inputs), report.name(hours)
    )
    return LiveReport(incidents, run, report, hours, allowance_s)


def select_settings(
    query_nos: Sequence[int] | None = None, window_sizes: Sequence[int] | None = None
) -> list[tuple[Report, int]]:
    """Pair reports with window sizes. Defaults to all reports, each with its default sizes."""
    return [
        (report, hours)
        for report in select_reports(query_nos)
        for hours in dict.fromkeys(window_sizes or report.sizes)
    ]


def start_reports(
    messages: DataFrame,
    run: Run,
    settings: Sequence[tuple[Report, int]],
    allowance_s: int = ALLOWED_LATENESS_S,
    max_ahead_s: int | None = None,
) -> list[LiveReport]:
    """Start several reports on one feed. A report added on restart catches up on earlier data.

    ``max_ahead_s`` rejects future-dated incidents, which would advance the watermark and close
    all earlier windows.
    """
    validated = validate_messages(messages, *INCIDENT_COLUMNS, max_ahead_s=max_ahead_s)
    incidents = run.share_incidents(validated, "reports")
    return [
        LiveReport(incidents, run, report, hours, allowance_s)
        for report, hours in settings
    ]


def read_published_windows(reports: Sequence[LiveReport], *columns: str) -> DataFrame:
    """Union the published windows of several reports, selecting the given columns."""
    return reduce(
        DataFrame.union, (report.windows().select(*columns) for report in reports)
    )


def _daily_results(
    spark: SparkSession, data_dir: str, store: str | None, report: Report
) -> DataFrame:
    with Run(spark, job_folder(spark, store)) as run:
        live_report = start_report(
            tables.feed_stream(spark, data_dir), run, report, DAILY
        )
    return live_report.results()


@query
def borough_delay_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the average delay per borough for each closed daily window."""
    return _daily_results(spark, data_dir, store, BOROUGH_DELAY).drop("incidents")


@query
def top_reasons_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the three most frequent reasons per time slot for each closed daily window."""
    return _daily_results(spark, data_dir, store, TOP_REASONS)


@query
def top_companies_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the top five companies by disruption score for each closed daily window."""
    return _daily_results(spark, data_dir, store, TOP_COMPANIES)


@query
def report_launcher(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run all three reports at all their window sizes on one feed and return the output lines."""
    with Run(spark, job_folder(spark, store)) as run:
        reports = start_reports(
            tables.feed_stream(spark, data_dir), run, select_settings()
        )
    return read_published_windows(
        reports, "query_no", *WINDOW_KEYS, "incidents", "line"
    )
