"""A daily rollup table that serves all three reports without rescanning the source records."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    LONG_DELAY_MIN,
    delay_measures,
    has_borough,
    has_company,
    indicator,
    slot_or_off,
)
from schoolrun.functions.scoring import counts_by_cause
from schoolrun.functions.times import start_of_day, occurred_on, require_whole_days
from schoolrun.operators.reports import (
    REPORTS,
    BoroughDelay,
    Report,
    TopCompanies,
    TopReasons,
)
from schoolrun.operators.windows import WINDOW_KEYS, add_up, window_totals
from schoolrun.scratch import job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.streaming.increments import load_new_rows

_DIMENSIONS = ("borough", "reason", "company")
_KEYS = ("occurred_on", "slot", *_DIMENSIONS)
_TOTALS_SCHEMA = (
    "occurred_on date, slot string, borough string, reason string, company string, "
    "incidents bigint, valid_delays bigint, delay_sum bigint, long_delays bigint"
)


class DailyRollup:
    """Totals per date, slot, borough, reason and company, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _TOTALS_SCHEMA, partition_by="occurred_on")

    def add(self, records: DataFrame, **notes: Any) -> "DailyRollup":
        """Merge records into the totals, with ``notes`` as commit metadata.

        Only the partitions for their event dates are rewritten, regardless of age.
        """
        measures = (
            expr.cast("long").alias(name) for name, expr in delay_measures().items()
        )
        updates = records.select(occurred_on(), slot_or_off(), *_DIMENSIONS, *measures)
        self.table.merge(updates, partial(add_up, keys=_KEYS), **notes)
        return self

    def catch_up(self, records: DataFrame, increments: int = 1) -> "DailyRollup":
        """Load a stream's new records in ``increments`` batches, split by ingestion time."""
        load_new_rows(records, self.table, self.add, "ingested_at", increments)
        return self


def report_totals(
    rollup: DataFrame, report: Report, window_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Derive the totals of ``report`` from the rollup. Window sizes must be whole days."""
    slot, count, valid_count = map(col, ("slot", "incidents", "valid_delays"))
    match report:
        case BoroughDelay():
            is_eligible = has_borough() & (valid_count > 0)
            measures = {"incidents": valid_count, "delay_sum": col("delay_sum")}
        case TopReasons():
            is_eligible = lit(True)
            am_count, pm_count = (
                count * indicator(slot == label) for label in ("AM", "PM")
            )
            measures = {"incidents": count, "am_count": am_count, "pm_count": pm_count}
        case TopCompanies(rule=rule) if rule.long_over == LONG_DELAY_MIN:
            is_eligible = has_company() & (valid_count > 0)
            measures = {
                "incidents": valid_count,
                **counts_by_cause(valid_count + col("long_delays")),
            }
        case _:
            raise ValueError(f"daily totals do not hold what {report} needs")
    daily_totals = rollup.filter(is_eligible & (slot != "OFF")).withColumn(
        "occurred_at", start_of_day("occurred_on")
    )
    return window_totals(
        daily_totals,
        [report.key],
        require_whole_days(window_sizes or report.sizes),
        measures,
    )


@query
def daily_rollup_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the archive's daily totals, updating past days as needed."""
    rollup = DailyRollup(spark, job_folder(spark, store))
    return rollup.catch_up(
        tables.archive_stream(spark, data_dir), increments=2
    ).table.read()


@query
def reports_from_rollup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Render all three reports as text using only the archive's daily rollup."""
    rollup = DailyRollup(spark, job_folder(spark, store))
    daily_totals = rollup.catch_up(tables.archive_stream(spark, data_dir)).table.read()

    def render_lines(report: Report) -> DataFrame:
        query_no = lit(report.query_no).alias("query_no")
        return report.windows(report_totals(daily_totals, report)).select(
            query_no, *WINDOW_KEYS, "line"
        )

    return reduce(DataFrame.union, map(render_lines, REPORTS))
