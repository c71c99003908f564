"""Approximate percentiles and distinct counts using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_borough, has_company
from schoolrun.functions.times import (
    DAILY,
    MILLISECOND,
    THIRTY_DAYS,
    WINDOW_SIZES,
    elapsed,
    require_whole_days,
    window_start,
)
from schoolrun.operators.windows import WINDOW_KEYS, with_windows
from schoolrun.scratch import job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

# 2**14 registers take 16 KB at most and have a standard error of 0.8 percent.
_REGISTER_BITS = 14


def reporting_lag(
    records: DataFrame,
    window_hours: int = THIRTY_DAYS,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the lag from event time to ingestion, per company and window."""
    lag_ms = elapsed("occurred_at", "ingested_at", MILLISECOND)
    quantiles = percentile_approx(
        lag_ms, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        records.filter(has_company())
        .groupBy("company", window_start(window_hours))
        .agg(
            count("*").alias("incidents"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def daily_bus_sketches(records: DataFrame) -> DataFrame:
    """Compute the incident count and a HyperLogLog sketch of buses per day and borough."""
    return (
        records.filter(has_borough() & (col("bus") != ""))
        .groupBy(window_start(DAILY), "borough")
        .agg(
            count("*").alias("incidents"),
            hll_sketch_agg("bus", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_affected_buses(
    sketches: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Merge daily sketches to estimate distinct buses. Window sizes must be whole days."""
    return (
        with_windows(sketches, require_whole_days(window_sizes), "window_start")
        .groupBy(*WINDOW_KEYS, "borough")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buses"),
        )
    )


@query
def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's median and tail latency in reporting incidents."""
    return reporting_lag(tables.archive(spark, data_dir))


@query
def approx_affected_buses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct buses with incidents per borough and window from stored daily sketches."""
    sketch_table = Table(spark, job_folder(spark, store))
    sketch_table.replace(daily_bus_sketches(tables.archive(spark, data_dir)))
    return estimate_affected_buses(sketch_table.read())
