"""Compute window close times from recorded arrival times.

A window closes on the arrival of the first incident whose event time is at or after the window end
plus the allowed lateness. An incident that closes one window also closes all earlier ones, so the
feed does not need to be replayed in arrival order. It is enough to find the earliest arrival per
event-time bucket and take a running minimum in descending event-time order.
"""

from collections.abc import Sequence
from enum import StrEnum
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    desc,
    inline,
    lit,
    struct,
)

from schoolrun.functions.times import HOUR, SECOND, floor_time, shift_time, window_start
from schoolrun.operators.windows import WINDOW_KEYS, explode_values, with_windows
from schoolrun.scratch import broadcast_if_small, materialize

# Watermark delay: seconds of event time that a window stays open for out-of-order incidents.
ALLOWED_LATENESS_S = 1


class Clock(StrEnum):
    """Time source for measuring latency: the feed's recorded arrival time or processing time."""

    RECORDED = "recorded"
    WALL = "wall"

    def reading(self, recorded_col: str) -> Column:
        """Return ``recorded_col`` for the recorded clock, otherwise the current timestamp."""
        return col(recorded_col) if self is Clock.RECORDED else current_timestamp()


def with_ingest_time(incidents: DataFrame, clock: Clock) -> DataFrame:
    """Add ``ingested_at``. With the wall clock, all rows in a micro-batch get its start time."""
    return incidents.withColumn("ingested_at", clock.reading("arrived_at"))


def is_late() -> Column:
    """Return a boolean column flagging incidents that arrived after their window closed."""
    return col("arrived_at") > col("closed_at")


def earliest_arrivals(
    incidents: DataFrame,
    window_sizes: Sequence[int],
    lateness_limits_s: Sequence[int] = (ALLOWED_LATENESS_S,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate incidents that belong to and close the same windows into a single row.

    Each row holds the group's earliest ``arrived_at``. The output size scales with the time range
    rather than the number of incidents.
    """
    time_buckets = [
        floor_time(
            shift_time("occurred_at", -lateness_s * SECOND), gcd(*window_sizes) * HOUR
        )
        for lateness_s in sorted({0, *lateness_limits_s})
    ]
    return (
        incidents.groupBy(*time_buckets, *by)
        .agg(
            F.min("occurred_at").alias("occurred_at"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .select("occurred_at", "arrived_at", *by)
    )


def compute_window_close_times(
    incidents: DataFrame,
    window_sizes: Sequence[int],
    lateness_limits_s: Sequence[int] = (ALLOWED_LATENESS_S,),
) -> DataFrame:
    """Compute ``closed_at`` per ``allowance_s`` and window, covering every non-empty closed window.

    The output size scales with the time range, so it can be broadcast when small to avoid shuffling
    the incidents in a join.
    """
    window_hours = col("window_hours")
    close_offset = window_hours * HOUR + col("allowance_s").cast("long") * SECOND
    event_window = struct(
        window_start(window_hours), lit(None).cast("timestamp").alias("arrived_at")
    )
    last_closed_window = struct(
        window_start(window_hours, shift_time("occurred_at", -close_offset)),
        "arrived_at",
    )
    descending_spec = Window.partitionBy("allowance_s", "window_hours").orderBy(
        desc("window_start")
    )
    close_times_df = materialize(
        earliest_arrivals(incidents, window_sizes, lateness_limits_s)
        .withColumn("window_hours", explode_values(window_sizes))
        .withColumn("allowance_s", explode_values(lateness_limits_s))
        .select(
            "allowance_s",
            "window_hours",
            inline(array(event_window, last_closed_window)),
        )
        .select(
            "allowance_s",
            *WINDOW_KEYS,
            F.min("arrived_at").over(descending_spec).alias("closed_at")
        )
        .filter(col("closed_at").isNotNull())
        .distinct()
    )
    return broadcast_if_small(close_times_df)


def filter_closed_windows(
    incidents: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per incident and window size for closed windows only, with ``closed_at``.

    ``incidents`` is scanned twice, so it should come from a materialized table.
    """
    return with_windows(incidents, window_sizes).join(
        compute_window_close_times(incidents, window_sizes), list(WINDOW_KEYS)
    )


def find_late_incidents(
    incidents: DataFrame,
    window_sizes: Sequence[int],
    lateness_limits_s: Sequence[int] = (ALLOWED_LATENESS_S,),
) -> DataFrame:
    """Return one row per late incident, window size and allowed lateness, with ``closed_at``.

    An incident that is on time for the smallest window and allowed lateness is on time for all of
    them, so only the few remaining candidates are exploded across every combination.
    ``incidents`` is scanned twice.
    """

    def filter_late(
        df: DataFrame, window_sizes: Sequence[int], close_times_df: DataFrame
    ) -> DataFrame:
        return (
            with_windows(df, window_sizes)
            .join(close_times_df, list(WINDOW_KEYS))
            .filter(is_late())
        )

    base_size = gcd(*window_sizes)
    close_times_df = compute_window_close_times(
        incidents, [base_size, *window_sizes], lateness_limits_s
    )
    earliest_close_times_df = close_times_df.filter(
        col("allowance_s") == min(lateness_limits_s)
    )
    candidates_df = filter_late(incidents, [base_size], earliest_close_times_df).select(
        incidents.columns
    )
    return filter_late(candidates_df, window_sizes, close_times_df)
