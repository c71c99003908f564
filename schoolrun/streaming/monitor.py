"""Record the wall-clock latency and throughput of running reports in a metrics table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide
from pyspark.sql.streaming.listener import StreamingQueryProgress

from schoolrun.catalog import query
from schoolrun.functions.times import MILLISECOND, elapsed
from schoolrun.scratch import job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.streaming.event_time import unshift_watermark
from schoolrun.streaming.reports import (
    LiveReport,
    read_published_windows,
    select_settings,
    start_reports,
)
from schoolrun.streaming.run import Run

_BATCH_KEYS = ["query_no", "window_hours", "delivery"]
_PROGRESS_SCHEMA = pa.schema(
    {
        "query_no": pa.int32(),
        "window_hours": pa.int32(),
        "delivery": pa.int64(),
        "began_at": pa.string(),
        "watermark": pa.string(),
        "duration_ms": pa.int64(),
        "input_records": pa.int64(),
        "state_rows": pa.int64(),
        "late_groups": pa.int64(),
    }
)


def monitor(run: Run, reports: Sequence[LiveReport], every_s: float = 30) -> Table:
    """Record each micro-batch's progress in the ``metrics`` table until the reports terminate.

    Spark retains only a query's last 100 progress updates, so poll before they are evicted.
    """
    metrics = run.table("metrics")
    terminated = False
    while not terminated:
        terminated = run.wait(every_s)
        record_progress(metrics, reports)
    return metrics


def record_progress(metrics: Table, reports: Sequence[LiveReport]) -> None:
    """Append one row for each completed micro-batch that has not been recorded yet."""
    last_batch_ids = dict(metrics.notes.get("recorded", {}))
    rows = []
    for live_report in reports:
        name = live_report.report.name(live_report.hours)
        for progress in live_report.query.recentProgress:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > last_batch_ids.get(name, -1)
            ):
                last_batch_ids[name] = progress.batchId
                rows.append(_progress_row(live_report, progress))
    if rows or not metrics.exists():
        progress_df = metrics.spark.createDataFrame(
            pa.Table.from_pylist(rows, _PROGRESS_SCHEMA)
        )
        metrics.append(
            _with_output_metrics(progress_df, reports).hint("rebalance"),
            recorded=last_batch_ids,
        )


def _progress_row(
    live_report: LiveReport, progress: StreamingQueryProgress
) -> dict[str, object]:
    (state_operator,) = progress.stateOperators
    return {
        "query_no": live_report.report.query_no,
        "window_hours": live_report.hours,
        "delivery": progress.batchId,
        "began_at": progress.timestamp,
        "watermark": progress.eventTime.get("watermark"),
        "duration_ms": progress.batchDuration,
        "input_records": progress.numInputRows,
        "state_rows": state_operator.numRowsTotal,
        "late_groups": state_operator.numRowsDroppedByWatermark,
    }


def _with_output_metrics(
    progress_df: DataFrame, reports: Sequence[LiveReport]
) -> DataFrame:
    latency_ms = elapsed("last_ingested_at", "emitted_at", MILLISECOND)
    output_metrics = (
        read_published_windows(reports, *_BATCH_KEYS, "last_ingested_at", "emitted_at")
        .groupBy(_BATCH_KEYS)
        .agg(
            count("*").alias("emitted_windows"),
            avg(latency_ms).alias("mean_latency_ms"),
            F.max(latency_ms).alias("max_latency_ms"),
        )
    )
    joined = progress_df.join(output_metrics, _BATCH_KEYS, "left").fillna(
        0, "emitted_windows"
    )
    began_at, watermark = (
        col(name).cast("timestamp") for name in ("began_at", "watermark")
    )
    timestamp_cols = {"began_at": began_at, "watermark": unshift_watermark(watermark)}
    return _with_rates(joined.withColumns(timestamp_cols))


def _with_rates(df: DataFrame) -> DataFrame:
    duration_s = col("duration_ms") / 1_000
    return df.withColumns(
        {
            "input_per_s": try_divide("input_records", duration_s),
            "output_per_s": try_divide("emitted_windows", duration_s),
        }
    )


def summarise_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate counts, latency and throughput over processing time by report and window size."""
    latency_sum = F.sum(col("mean_latency_ms") * col("emitted_windows"))
    totals = metrics.groupBy("query_no", "window_hours").agg(
        count("*").alias("deliveries"),
        *(
            F.sum(name).alias(name)
            for name in ("duration_ms", "input_records", "emitted_windows")
        ),
        try_divide(latency_sum, F.sum("emitted_windows")).alias("mean_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )
    return _with_rates(totals)


@query
def live_latency_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Measure wall-clock latency and throughput of all live reports as they process the feed."""
    with Run(spark, job_folder(spark, store)) as run:
        metrics = monitor(
            run,
            start_reports(tables.feed_stream(spark, data_dir), run, select_settings()),
        )
    return summarise_metrics(metrics.read())
