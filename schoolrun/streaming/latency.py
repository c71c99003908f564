"""Instrumented reports that measure the latency from each window's last input to its result.

Spark's watermark advances only between micro-batches, so it cannot identify the message that
closed a window. These jobs derive that from the ingest timestamps within each micro-batch and
store the totals of open windows in a table. Unlike the standard reports, they count incidents at
any time of day, except for the reason report, which is based on slots.

Messages with the same ingest timestamp can span micro-batches. A window that closed at that
timestamp is emitted immediately and updated if the next micro-batch has more rows for it.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from schoolrun.catalog import query
from schoolrun.functions.times import (
    HOUR,
    MILLISECOND,
    SECOND,
    THIRTY_DAYS,
    WEEKLY,
    elapsed,
)
from schoolrun.operators.closings import (
    ALLOWED_LATENESS_S,
    Clock,
    compute_window_close_times,
    with_ingest_time,
)
from schoolrun.operators.reports import (
    BOROUGH_DELAY,
    TOP_COMPANIES,
    TOP_REASONS,
    Report,
)
from schoolrun.operators.triage import validate_messages
from schoolrun.operators.windows import WINDOW_KEYS, with_windows
from schoolrun.scratch import job_folder
from schoolrun.sinks.text import publish_lines, publish_empty_file
from schoolrun.sources import tables
from schoolrun.streaming.reports import finalize_windows
from schoolrun.streaming.run import Run

_STILL_OPEN, _AMENDABLE = "-1", "-2"
_LATENCIES_SCHEMA = (
    "window_start timestamp, incidents bigint, latency_ms bigint, line string"
)


class InstrumentedReport:
    """Run a report at one window size and measure its latency. Expects messages in arrival order.

    ``totals`` holds per-key aggregates, partitioned by the micro-batch that finalized them.
    ``windows`` holds the emitted results and output lines, and ``meter`` holds the counts and
    throughput of each micro-batch.
    """

    def __init__(
        self,
        messages: DataFrame,
        run: Run,
        report: Report,
        hours: int,
        clock: Clock = Clock.RECORDED,
        allowance_s: int = ALLOWED_LATENESS_S,
    ):
        self._run = run
        self._report = report
        self._hours = hours
        self._clock = clock
        self._allowance_s = allowance_s
        name = f"{report.name(hours)}_latency"
        run.fix(name, report=report, clock=str(clock), allowance_s=allowance_s)
        self._file_name = f"{name}.txt"
        self.totals = run.table(
            f"{name}_totals", partition_by="closed_in", regroup=False
        )
        self.windows = run.table(name, _LATENCIES_SCHEMA, key=["window_start"])
        self.meter = run.table(f"{name}_meter")
        if not self.windows.exists():
            publish_empty_file(run.spark, run.output, self._file_name)
        validated = validate_messages(
            with_ingest_time(messages, clock), "ingested_at", *report.inputs
        )
        run.handle_incidents(validated, name, self._deliver)

    def latencies(self) -> DataFrame:
        """Return one row per emitted window."""
        return self.windows.read().select(
            "window_start", "incidents", "latency_ms", "line"
        )

    def _deliver(self, incidents: DataFrame, batch_id: int) -> None:
        stats = incidents.agg(
            count_if(self._report.usable()).alias("records"),
            unix_micros(F.min("ingested_at")).alias("began"),
            unix_micros(F.max("ingested_at")).alias("ended"),
            unix_micros(F.max("occurred_at")).alias("newest"),
        ).first()
        if stats.newest is None:
            return
        if not self.totals.has_reached(batch_id):
            updated = self._updated_totals(incidents, stats, batch_id)
            progress = self._progress(incidents, stats)
            self.totals.rewrite(
                {_STILL_OPEN, _AMENDABLE}, updated, position=batch_id, **progress
            )
        closed_partitions = {str(batch_id), _AMENDABLE} & self.totals.partitions()
        closed_df = self.totals.read(closed_partitions)
        if closed_partitions:
            changed_df = closed_df.join(
                closed_df.filter("changed").select(*WINDOW_KEYS),
                list(WINDOW_KEYS),
                "semi",
            )
            self.windows.append(self._emit(changed_df), position=batch_id)
            publish_lines(
                self.windows.read(), self._run.output, {self._hours: self._file_name}
            )
        self.meter.append(
            self._meter_reading(stats, closed_df, batch_id), position=batch_id
        )

    def _progress(self, incidents: DataFrame, stats: Row) -> dict[str, int | None]:
        """Return the high-water marks to commit with the totals.

        ``instant`` is the latest ingest time, ``newest`` is the latest event time, and
        ``newest_before`` is the latest event time ingested before ``instant``.
        """
        prior_progress = self.totals.notes
        earlier_df = incidents.filter(unix_micros("ingested_at") < stats.ended)
        earlier_event_times = [
            earlier_df.agg(unix_micros(F.max("occurred_at"))).first()[0],
            prior_progress.get(
                "newest_before"
                if prior_progress.get("instant") == stats.ended
                else "newest"
            ),
        ]
        return {
            "instant": stats.ended,
            "newest": max(stats.newest, prior_progress.get("newest", stats.newest)),
            "newest_before": max(
                (ts for ts in earlier_event_times if ts is not None), default=None
            ),
        }

    def _updated_totals(
        self, incidents: DataFrame, stats: Row, batch_id: int
    ) -> DataFrame:
        """Merge on-time incidents into the non-final totals and reassign their partitions."""
        report = self._report
        measures = self._report.measures()
        closed_at = col("closed_at")
        windowed = with_windows(
            incidents.filter(report.usable()), [self._hours]
        ).select(
            *WINDOW_KEYS,
            report.key,
            *(expr.alias(name) for name, expr in measures.items()),
            col("ingested_at").alias("last_ingested_at"),
            lit(False).alias("carried"),
            lit(False).alias("emitted"),
        )
        arrivals = incidents.select(
            "occurred_at", col("ingested_at").alias("arrived_at")
        )
        if prior_progress := self.totals.notes:
            if prior_progress["newest_before"] is not None:
                open_duration = self._hours * HOUR + self._allowance_s * SECOND
                windowed = windowed.filter(
                    unix_micros("window_start") + open_duration
                    > prior_progress["newest_before"]
                )
            prior_state = self.totals.read({_STILL_OPEN, _AMENDABLE}).withColumns(
                {"carried": lit(True), "emitted": closed_at.isNotNull()}
            )
            windowed = windowed.union(prior_state.select(windowed.columns))
            high_water_marks = (
                timestamp_micros(lit(prior_progress[name]))
                for name in ("newest", "instant")
            )
            arrivals = arrivals.union(prior_state.select("window_start", lit(None)))
            arrivals = arrivals.union(
                self._run.spark.range(0, 1, 1, 1).select(*high_water_marks)
            )

        is_on_time = (
            closed_at.isNull() | col("carried") | (col("last_ingested_at") <= closed_at)
        )
        close_times = compute_window_close_times(
            arrivals, [self._hours], [self._allowance_s]
        )
        closed_in = (
            when(closed_at.isNull(), _STILL_OPEN)
            .when(unix_micros(closed_at) == stats.ended, _AMENDABLE)
            .otherwise(str(batch_id))
        )
        return (
            windowed.join(close_times, list(WINDOW_KEYS), "left")
            .filter(is_on_time)
            .groupBy(*WINDOW_KEYS, report.key, "closed_at")
            .agg(
                *(F.sum(name).alias(name) for name in measures),
                F.max("last_ingested_at").alias("last_ingested_at"),
                bool_or("emitted").alias("emitted"),
                bool_or(~col("emitted")).alias("changed"),
            )
            .withColumns(report.figures())
            .withColumn("closed_in", closed_in.cast("int"))
        )

    def _emit(self, closed_df: DataFrame) -> DataFrame:
        emitted_at = greatest(self._clock.reading("closed_at"), "last_ingested_at")
        latency_ms = elapsed("last_ingested_at", emitted_at, MILLISECOND)
        return finalize_windows(self._report, closed_df, "closed_at").withColumns(
            {
                "emitted_at": emitted_at,
                "latency_ms": latency_ms,
                "line": self._report.latency_line(latency_ms),
            }
        )

    def _meter_reading(
        self, stats: Row, closed_df: DataFrame, batch_id: int
    ) -> DataFrame:
        windows = closed_df.groupBy("window_start").agg(
            bool_or("emitted").alias("emitted")
        )
        metrics = windows.agg(
            lit(batch_id).cast("long").alias("delivery"),
            timestamp_micros(lit(stats.began)).alias("began_at"),
            timestamp_micros(lit(stats.ended)).alias("ended_at"),
            lit(stats.records).cast("long").alias("records"),
            count_if(~col("emitted")).alias("windows"),
        ).withColumn("ended_at", self._clock.reading("ended_at"))
        duration_s = elapsed("began_at", "ended_at") / SECOND
        return metrics.withColumns(
            {
                f"{name}_per_s": try_divide(name, duration_s)
                for name in ("records", "windows")
            }
        )


def _recorded_latencies(
    spark: SparkSession, data_dir: str, store: str | None, report: Report, hours: int
) -> DataFrame:
    with Run(spark, job_folder(spark, store)) as run:
        job = InstrumentedReport(
            tables.feed_stream(spark, data_dir), run, report, hours
        )
    return job.latencies()


@query
def borough_latency_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report the latency from last input to output for each 30-day window of borough averages."""
    return _recorded_latencies(spark, data_dir, store, BOROUGH_DELAY, THIRTY_DAYS)


@query
def reason_latency_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report each week's top reasons and the latency from last input to output."""
    return _recorded_latencies(spark, data_dir, store, TOP_REASONS, WEEKLY)


@query
def company_latency_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report the latency from last input to output for each weekly company ranking."""
    return _recorded_latencies(spark, data_dir, store, TOP_COMPANIES, WEEKLY)
