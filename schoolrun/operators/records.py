"""Deduplication of archived records."""

from pyspark.sql import Column, DataFrame


def deduplicate_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``record_id`` and the given columns, keeping one row per record.

    Rows with the same ID are exact duplicates, so a distinct on the selected columns is enough.
    Duplicates within a task are removed before the shuffle.
    """
    return df.select("record_id", *columns).distinct()
