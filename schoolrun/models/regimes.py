"""Change point detection for multi-week shifts in a borough's mean delay."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_borough, has_known_delay
from schoolrun.functions.tasks import runs_in_tasks
from schoolrun.functions.times import occurred_on
from schoolrun.operators.records import deduplicate_records
from schoolrun.sources import tables

_REGIME_SCHEMA = "borough string, first_day date, last_day date, incidents bigint, avg_delay_min double"


def detect_delay_regimes(
    records: DataFrame, min_days: int = 14, strictness: float = 3.0
) -> DataFrame:
    """Split each borough's time series into the best-fitting segments of constant mean delay.

    A segment spans at least ``min_days`` dates with records. Each one adds a penalty of
    ``strictness * variance * log(record count)``, computed per borough, which the improvement in
    fit must outweigh. Records are pre-aggregated in Spark, so a task processes one row per date.
    """

    def detect_borough_regimes(daily_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = daily_pdf.sort_values("occurred_on")
        counts = daily_pdf["incidents"].to_numpy(float)
        totals = daily_pdf["total"].to_numpy(float)
        mean = totals.sum() / counts.sum()
        variance = max(daily_pdf["squares"].sum() / counts.sum() - mean**2, 0.0)
        penalty = strictness * variance * np.log(counts.sum())
        regimes_pdf = daily_pdf.groupby(
            best_periods(counts, totals - counts * mean, penalty, min_days)
        ).agg(
            borough=("borough", "first"),
            first_day=("occurred_on", "first"),
            last_day=("occurred_on", "last"),
            incidents=("incidents", "sum"),
            total=("total", "sum"),
        )
        return regimes_pdf.assign(
            avg_delay_min=regimes_pdf.pop("total") / regimes_pdf["incidents"]
        )

    delay = col("delay_min")
    valid_df = records.where(has_known_delay() & has_borough())
    return (
        deduplicate_records(valid_df, "borough", occurred_on(), "delay_min")
        .groupBy("borough", "occurred_on")
        .agg(
            count("*").alias("incidents"),
            F.sum(delay).alias("total"),
            F.sum(delay * delay).alias("squares"),
        )
        .groupBy("borough")
        .applyInPandas(detect_borough_regimes, _REGIME_SCHEMA)
    )


@runs_in_tasks
def best_periods(
    counts: np.ndarray, totals: np.ndarray, penalty: float, min_days: int
) -> np.ndarray:
    """Return the start index of each day's segment in the minimum-cost segmentation.

    Uses optimal partitioning (Jackson et al., 2005). The total sum of squares is the same for every
    segmentation, so a segment's cost is the penalty minus the sum of squares explained by its mean.
    """
    num_days = len(counts)
    cum_counts, cum_totals = (
        np.concatenate([[0.0], np.cumsum(values)]) for values in (counts, totals)
    )
    min_cost = np.concatenate([[0.0], np.full(num_days, np.inf)])
    last_start = np.zeros(num_days + 1, dtype=int)
    for end in range(min_days, num_days + 1):
        starts = slice(0, end - min_days + 1)
        explained_ss = (cum_totals[end] - cum_totals[starts]) ** 2 / (
            cum_counts[end] - cum_counts[starts]
        )
        candidate_costs = min_cost[starts] + penalty - explained_ss
        last_start[end], min_cost[end] = candidate_costs.argmin(), candidate_costs.min()

    segment_starts = np.empty(num_days, dtype=int)
    end = num_days
    while end:
        segment_starts[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return segment_starts


@query
def delay_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with a distinct mean delay in each borough, such as during road works."""
    return detect_delay_regimes(tables.archive(spark, data_dir))
