"""Feature drift between feed and archive, and attribution of weekly changes in borough delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import valid_delay
from schoolrun.functions.times import (
    HOUR,
    WEEKLY,
    floor_div,
    shift_time,
    time_of_day,
    window_start,
)
from schoolrun.operators.decoding import INCIDENT_VALUES
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.reports import BOROUGH_DELAY
from schoolrun.operators.windows import window_totals
from schoolrun.scratch import job_folder, materialize
from schoolrun.sinks.table import Table
from schoolrun.sources import tables

DELAY_STEP_MIN = 10


def value_shares(
    incidents: DataFrame, baseline: DataFrame, window_hours: int = WEEKLY
) -> DataFrame:
    """Compute each feature value's ``share`` per window, alongside its share of the baseline.

    Values absent from a window are omitted, so its baseline shares may sum to less than one.
    """
    expected = materialize(
        baseline.select(_explode_features()).groupBy("feature", "value").count()
    )
    expected = with_group_aggregates(expected, ["feature"], total=F.sum("count"))
    expected = expected.select(
        "feature", "value", (col("count") / col("total")).alias("usual")
    )
    observed = incidents.select(window_start(window_hours), _explode_features())
    observed = materialize(
        observed.groupBy(observed.columns).agg(count("*").alias("incidents"))
    )
    return (
        with_group_aggregates(
            observed, ["window_start", "feature"], total=F.sum("incidents")
        )
        .filter(lit(not baseline.isEmpty()))
        .join(expected, ["feature", "value"], "left")
        .select(
            "window_start",
            "feature",
            get("value", 0).alias("value"),
            "incidents",
            (col("incidents") / col("total")).alias("share"),
            zeroifnull("usual").alias("baseline_share"),
        )
    )


def compute_drift(shares: DataFrame) -> DataFrame:
    """Compute total variation distance and the share of unseen values per window and feature.

    Both distributions sum to one, so the distance is the sum of the positive share differences.
    """
    excess_share = greatest(col("share") - col("baseline_share"), lit(0.0))
    unseen_count = when(col("baseline_share") == 0, col("incidents")).otherwise(0)
    return shares.groupBy("window_start", "feature").agg(
        F.sum("incidents").alias("incidents"),
        least(F.sum(excess_share), lit(1.0)).alias("distance"),
        (F.sum(unseen_count) / F.sum("incidents")).alias("unseen_share"),
    )


def attribute_changes(incidents: DataFrame, window_hours: int = WEEKLY) -> DataFrame:
    """Decompose the window-over-window change in each borough's average delay by reason.

    Each reason has a frequency effect and a duration effect. Both are evaluated at the midpoint
    of the two windows (Kitagawa, 1955), so the effects sum exactly to the total change.
    """
    eligible = incidents.filter(BOROUGH_DELAY.counted())
    keys = ["window_start", "borough"]
    totals = window_totals(
        eligible, ["borough", "reason"], [window_hours], BOROUGH_DELAY.measures()
    )
    # Emit each total twice: as "now" in its own window and as "then" in the next window.
    target_windows = array(
        "window_start", shift_time("window_start", window_hours * HOUR)
    )
    exploded = totals.select("*", posexplode(target_windows).alias("age", "serves"))
    agg_exprs = {
        f"{name}_{period}": zeroifnull(F.sum(when(col("age") == lag, col(name))))
        for name in BOROUGH_DELAY.measures()
        for lag, period in enumerate(["now", "then"])
    }
    by_reason = exploded.groupBy(
        col("serves").alias("window_start"), "borough", "reason"
    )
    by_reason = materialize(
        by_reason.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    stats = with_group_aggregates(
        by_reason, keys, **{f"all_{name}": F.sum(name) for name in agg_exprs}
    )

    def period_ratios(num: str, denom: str) -> list[Column]:
        return [
            try_divide(f"{num}_{period}", f"{denom}_{period}")
            for period in ("then", "now")
        ]

    prev_overall, curr_overall = period_ratios("all_delay_sum", "all_incidents")
    prev_share, curr_share = period_ratios("incidents", "all_incidents")
    means = period_ratios("delay_sum", "incidents")
    prev_mean = coalesce(*means)
    curr_mean = coalesce(*reversed(means))
    centered_mean = (curr_mean + prev_mean - curr_overall - prev_overall) / 2
    return stats.select(
        *keys,
        "reason",
        (curr_overall - prev_overall).alias("change_min"),
        ((curr_share - prev_share) * centered_mean).alias("frequency_effect_min"),
        ((curr_mean - prev_mean) * (curr_share + prev_share) / 2).alias(
            "length_effect_min"
        ),
    ).filter(col("change_min").isNotNull())


def _explode_features() -> Column:
    """Generate one row per ``feature``, with ``value`` wrapped in an array for null-safe joins."""
    features = {
        **{name: col(name) for name in ("borough", "reason", "company")},
        "hour": floor_div(time_of_day("occurred_at"), HOUR),
        "delay": floor_div(valid_delay(), DELAY_STEP_MIN) * DELAY_STEP_MIN,
    }
    feature_structs = (
        struct(lit(name).alias("feature"), array(value.cast("string")).alias("value"))
        for name, value in features.items()
    )
    return inline(array(*feature_structs))


@query
def feed_drift_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Measure weekly feed drift against the archive that the models were trained on."""
    incidents = tables.feed_incidents(spark, data_dir, *INCIDENT_VALUES)
    shares = value_shares(incidents, tables.archive(spark, data_dir))
    return compute_drift(Table(spark, job_folder(spark, store)).replace(shares).read())


@query
def delay_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute weekly changes in borough average delay to each reason's frequency and duration."""
    return attribute_changes(tables.archive(spark, data_dir))
