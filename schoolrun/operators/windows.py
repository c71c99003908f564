"""Tumbling window aggregations and calendar gap filling."""

from collections.abc import Mapping, Sequence
from datetime import date
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from schoolrun.functions.times import window_start

WINDOW_KEYS = ("window_hours", "window_start")


def explode_values(values: Sequence[int]) -> Column:
    """Explode a short list of literals into one row per distinct value."""
    return explode(array(*map(lit, dict.fromkeys(values))))


def sum_measures(measures: Mapping[str, Column]) -> list[Column]:
    """Build a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(expr).alias(name) for name, expr in measures.items()]


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals by summing every non-key column."""
    measures = {name: col(name) for name in totals.columns if name not in keys}
    return totals.groupBy(*keys).agg(*sum_measures(measures))


def with_windows(
    df: DataFrame, sizes: Sequence[int], time_col: str = "occurred_at"
) -> DataFrame:
    """Repeat each row once per window size, adding ``window_hours`` and ``window_start``."""
    return df.withColumn("window_hours", explode_values(sizes)).withColumn(
        "window_start", window_start(col("window_hours"), time_col)
    )


def window_totals(
    incidents: DataFrame,
    keys: Sequence[str],
    sizes: Sequence[int],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum the measures per key and tumbling window, for several window sizes in one scan.

    Incidents are pre-aggregated using the greatest common divisor of the sizes. Only those totals
    are repeated per size, and a hot key is reduced to one row per task before any shuffle.
    """
    base_totals = incidents.groupBy(window_start(gcd(*sizes)), *keys).agg(
        *sum_measures(measures)
    )
    if len(sizes) == 1:
        return base_totals.select(lit(sizes[0]).alias("window_hours"), "*")
    return roll_up(base_totals, keys, sizes)


def roll_up(totals: DataFrame, keys: Sequence[str], sizes: Sequence[int]) -> DataFrame:
    """Roll up totals to the given sizes, which must be multiples of the input window size."""
    return add_up(with_windows(totals, sizes, "window_start"), [*WINDOW_KEYS, *keys])


def collect_entries(
    results: DataFrame, window_keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect each window's final results into an ``entries`` array sorted by ``fields``."""
    entries = sort_array(collect_list(struct(*fields)))
    return results.groupBy(*window_keys).agg(entries.alias("entries"))


def date_span(daily_totals: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest ``occurred_on``, or ``(None, None)`` for empty input."""
    return tuple(daily_totals.agg(F.min("occurred_on"), F.max("occurred_on")).first())


def fill_calendar(
    daily_totals: DataFrame, key: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Zero-fill each key's missing dates from ``start_date`` to ``end_date``, inclusive."""
    dates = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    zeros = [
        lit(0).alias(name)
        for name in daily_totals.columns
        if name not in (key, "occurred_on")
    ]
    keys = daily_totals.select(key).distinct()
    calendar = keys.select(key, explode(dates).alias("occurred_on"), *zeros)
    return add_up(daily_totals.unionByName(calendar), [key, "occurred_on"])
