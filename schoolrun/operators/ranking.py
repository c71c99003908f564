"""Rankings and order statistics that scale to heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, when

from schoolrun.operators.running import (
    with_range_segments,
    running_sum,
    with_running_columns,
)


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in a ``rank`` column.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row of each group by ``order``, treating null as the smallest value."""
    return top_k(df, keys, [desc(name) for name in order], 1).drop("rank")


def rank_all(
    df: DataFrame, keys: Sequence[str], points_col: str, name_col: str
) -> DataFrame:
    """Rank all rows in each group by integer ``points_col`` descending, then by ``name_col``.

    Rows are range-partitioned on the full sort key, so many tied scores cannot overload one task.
    """
    order = ["_behind", name_col]
    segmented = with_range_segments(
        df.withColumn("_behind", -col(points_col)), keys, order
    )
    ranked = with_running_columns(
        segmented, keys, order, [col("segment")], {"rank": running_sum(lit(1))}
    )
    return ranked.drop("_behind", "segment")


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties alphabetically."""
    return F.min(when(value.isNotNull(), struct(-count, value.alias("value"))))["value"]


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``frequency``, cumulative count ``at_most`` and ``group_size`` per group and value.

    This supports exact percentiles with one row per distinct value instead of one per record.
    """
    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    return histogram.withColumns(
        {
            "at_most": F.sum("frequency").over(group_window.orderBy(value_col)),
            "group_size": F.sum("frequency").over(group_window),
        }
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value covering ``percent`` of the rows."""
    return F.min(
        when(col("at_most") * 100 >= col("group_size") * percent, col(value_col))
    )
