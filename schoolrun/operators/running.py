"""Running values over ordered groups of any size.

A window function sorts a whole group in one task, which fails when the data is heavily skewed
towards one file, partition or incident. Instead, the caller splits each group into consecutive
segments. Window functions run within each segment, and one summary row per segment carries over
the contribution of the other segments.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from schoolrun.scratch import materialize


@dataclass(frozen=True)
class RunningColumn:
    """A window calculation over ``value`` that can be evaluated segment by segment.

    ``scan`` applies the window function. ``summarise`` aggregates a segment's values, given their
    sort key, into a single summary value. ``combine`` merges a row's result within its segment
    with the carry-over from the other segments.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningColumn:
    """Define the cumulative sum of a non-null value, including the current row."""
    return RunningColumn(
        value,
        scan=lambda values, window: F.sum(values).over(_preceding_rows_frame(window)),
        summarise=lambda values, order: F.sum(values),
        combine=lambda local_sum, carry_over: value
        + zeroifnull(local_sum)
        + zeroifnull(carry_over),
    )


def max_before(value: Column) -> RunningColumn:
    """Define the running maximum over preceding rows, ignoring nulls."""
    return RunningColumn(
        value,
        scan=lambda values, window: F.max(values).over(_preceding_rows_frame(window)),
        summarise=lambda values, order: F.max(values),
        combine=greatest,
    )


def previous_value(value: Column) -> RunningColumn:
    """Define a one-row lag of ``value``, which must not be null."""
    return RunningColumn(
        value, lambda values, window: lag(values).over(window), max_by, coalesce
    )


def next_non_null(value: Column) -> RunningColumn:
    """Define a lead that returns the first non-null value after the current row."""
    return RunningColumn(
        value,
        scan=lambda values, window: _lead_ignoring_nulls(values).over(window),
        summarise=lambda values, order: min_by(values, when(values.isNotNull(), order)),
        combine=coalesce,
    )


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Sequence[Column | str],
    columns: Mapping[str, RunningColumn],
    boundary_groups: DataFrame | None = None,
) -> DataFrame:
    """Add running columns over each group of non-null ``keys``, in ascending ``order``.

    The ``segment`` expressions must be non-null and non-decreasing in the sort order. Omit them
    only for groups known to be small. With segments, ``df`` is read twice, so it should be
    materialized. Successive calls share one shuffle and sort if they pass the segment by column
    name.

    A group contained in one segment needs no carry-over. If ``boundary_groups`` holds the rows of
    all other groups (see ``get_boundary_groups``), only those are summarised and ``df`` is read
    once.
    """
    segment_cols = [
        expr if isinstance(expr, str) else f"_segment_{i}"
        for i, expr in enumerate(segment)
    ]
    segment_exprs = {
        name: expr
        for name, expr in zip(segment_cols, segment)
        if isinstance(expr, Column)
    }
    partition_cols = [*keys, *segment_cols]
    segment_window = Window.partitionBy(*partition_cols).orderBy(*order)

    def build_column(spec: RunningColumn, carry_over: Column) -> Column:
        return spec.combine(spec.scan(spec.value, segment_window), carry_over)

    if not segment_cols:
        return df.withColumns(
            {name: build_column(spec, lit(None)) for name, spec in columns.items()}
        )

    segmented = df.withColumns(segment_exprs)
    summary_input = (
        segmented
        if boundary_groups is None
        else boundary_groups.withColumns(segment_exprs)
    )
    summaries = summary_input.groupBy(*partition_cols).agg(
        *(
            spec.summarise(spec.value, struct(*order)).alias(name)
            for name, spec in columns.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(*segment_cols)
    carry_over_exprs = (
        spec.scan(col(name), summary_window).alias(name)
        for name, spec in columns.items()
    )
    carry_over = summaries.select(
        *partition_cols, struct(*carry_over_exprs).alias("_carried")
    )
    results = {
        name: build_column(spec, col("_carried")[name])
        for name, spec in columns.items()
    }
    if boundary_groups is None:
        # The window already requires a shuffle by segment, so the join shares that shuffle.
        joined = segmented.join(carry_over.hint("shuffle_hash"), partition_cols)
    else:
        # Safe to broadcast: only a segment's first and last groups have summaries, whatever its size.
        joined = segmented.join(carry_over.hint("broadcast"), partition_cols, "left")
    return joined.withColumns(results).select(*dict.fromkeys([*df.columns, *columns]))


def with_range_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``segment`` column by range partitioning, for sort keys with no natural boundaries.

    Range bounds are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("segment", spark_partition_id()))


def get_boundary_groups(segmented: DataFrame, key: str) -> DataFrame:
    """Return all rows of the groups that start a segment from ``with_range_segments``.

    Segments are ranges of ``key``, so no other group can span multiple segments.
    """
    boundary_keys = segmented.groupBy("segment").agg(F.min(key).alias(key))
    return segmented.join(boundary_keys.select(key).hint("broadcast"), key, "semi")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lead_ignoring_nulls(values: Column) -> Column:
    """Call SQL's ``lead(values) IGNORE NULLS``, which ``F.lead`` does not expose."""
    return call_function("lead", values, lit(1), lit(None), lit(True))
