"""Add group-level aggregates to each row, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Null keys are grouped like any other value.

    A window function would process each group in a single task. This aggregates first and joins
    the result back, so ``df`` is read twice and should be materialized.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    aggregated = (
        df.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumnsRenamed(key_aliases)
    )
    # A plain join would reuse the aggregation's shuffle, which prevents skew join optimisation.
    # A null-safe join reshuffles the aggregates if they are too large to broadcast.
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(aggregated, join_conditions).drop(*key_aliases.values())
