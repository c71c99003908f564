"""Event-time watermarks and windows based on when incidents occurred."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros, when

from schoolrun.functions.times import DAY, HOUR, shift_time
from schoolrun.operators.closings import ALLOWED_LATENESS_S
from schoolrun.operators.decoding import prevent_filter_pushdown

# Spark's watermark starts at 1970, so even the first micro-batch would drop earlier incidents.
# Event time is shifted forward 2,000 calendar years: query progress shows 2024-01-18 as 4024-01-18.
_EVENT_TIME_OFFSET = 730_485 * DAY


def with_watermark(
    incidents: DataFrame, condition: Column, allowance_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Add a watermarked ``event_time`` to all incidents, then filter by ``condition``.

    Filter pushdown is blocked so that excluded rows, such as night-time incidents, still advance
    the watermark and close the daily window.
    """
    shifted = incidents.withColumn(
        "event_time", shift_time("occurred_at", _EVENT_TIME_OFFSET)
    )
    watermarked = shifted.withWatermark("event_time", f"{allowance_s} seconds")
    return (
        prevent_filter_pushdown(watermarked.withColumn("counted", condition), "counted")
        .filter("counted")
        .drop("counted")
    )


def unshift_watermark(watermark: Column) -> Column:
    """Remove the event-time offset from a query progress watermark; null if not yet set."""
    return when(unix_micros(watermark) > 0, shift_time(watermark, -_EVENT_TIME_OFFSET))


def aggregate_closed_windows(
    incidents: DataFrame,
    key: str,
    aggregates: list[Column],
    hours: int,
    slide_hours: int | None = None,
) -> DataFrame:
    """Aggregate watermarked incidents by key and window, emitting each window once, on close."""
    slide_hours = slide_hours or hours
    durations = (hours, slide_hours, _EVENT_TIME_OFFSET // HOUR % slide_hours)
    window = F.window("event_time", *(f"{duration} hours" for duration in durations))
    totals = incidents.groupBy(window, key).agg(*aggregates)
    window_start = shift_time("window.start", -_EVENT_TIME_OFFSET).alias("window_start")
    return totals.select(
        lit(hours).alias("window_hours"), window_start, *totals.columns[1:]
    )
