"""Borough-level delay analytics: rankings, time series and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    delay_measures,
    has_borough,
    has_known_delay,
    has_long_delay,
    slot_or_off,
)
from schoolrun.functions.times import (
    HOUR,
    MINUTE,
    THIRTY_DAYS,
    WEEKLY,
    floor_div,
    occurred_on,
    time_of_day,
    utc_date,
    window_start,
)
from schoolrun.operators.ranking import (
    cumulative_histogram,
    most_frequent,
    percentile_of,
)
from schoolrun.operators.records import deduplicate_records
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_REASONS
from schoolrun.operators.windows import (
    WINDOW_KEYS,
    date_span,
    fill_calendar,
    sum_measures,
)
from schoolrun.scratch import materialize
from schoolrun.sources import tables


def borough_ranking(
    incidents: DataFrame, window_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Rank all boroughs in each window by average delay, descending."""
    averages = BOROUGH_DELAY.results(BOROUGH_DELAY.totals(incidents, window_sizes))
    rank_window = Window.partitionBy(*WINDOW_KEYS).orderBy(
        desc("avg_delay_min"), "borough"
    )
    rank = row_number().over(rank_window).cast("long").alias("rank")
    return averages.select(*WINDOW_KEYS, rank, *BOROUGH_DELAY.outputs)


def reason_shares(
    incidents: DataFrame, window_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Compute each reason's incident count and share within each window and time slot."""

    def share(count_col: str) -> Column:
        return try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy(*WINDOW_KEYS))
        )

    counts = TOP_REASONS.totals(incidents, window_sizes).drop("incidents")
    return counts.withColumns(
        {"am_share": share("am_count"), "pm_share": share("pm_count")}
    )


def delay_trend(incidents: DataFrame) -> DataFrame:
    """Build a gap-filled series of daily, 7-day and previous 7-day average delays per borough."""
    eligible = incidents.filter(BOROUGH_DELAY.counted())
    daily = materialize(
        eligible.groupBy("borough", occurred_on()).agg(
            *sum_measures(BOROUGH_DELAY.measures())
        )
    )

    def rolling_avg(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("borough").orderBy("occurred_on").rowsBetween(start, end)
        )
        return try_divide(
            F.sum("delay_sum").over(window), F.sum("incidents").over(window)
        )

    return fill_calendar(daily, "borough", *date_span(daily)).select(
        "borough",
        "occurred_on",
        "incidents",
        rolling_avg(0, 0).alias("avg_delay_min"),
        rolling_avg(-6, 0).alias("avg_7d_min"),
        rolling_avg(-13, -7).alias("previous_7d_min"),
    )


def subtotals(incidents: DataFrame, window_hours: int = THIRTY_DAYS) -> DataFrame:
    """Build a cube over window, borough, reason and slot. Null marks a rolled-up dimension.

    The 16 grouping sets are computed from pre-aggregated totals rather than individual incidents.
    """
    grouped = incidents.groupBy(
        window_start(window_hours), "borough", "reason", slot_or_off()
    )
    return (
        grouped.agg(*sum_measures(delay_measures()))
        .cube("window_start", "borough", "reason", "slot")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("incidents", "valid_delays", "long_delays")
            ),
            try_divide(F.sum("delay_sum"), F.sum("valid_delays")).alias(
                "avg_delay_min"
            ),
        )
    )


def delay_percentiles(
    incidents: DataFrame,
    window_hours: int = WEEKLY,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact delay percentiles and the share of long delays per window and borough."""
    keys = ["window_start", "borough"]
    eligible = incidents.filter(BOROUGH_DELAY.counted()).select(
        "*", window_start(window_hours)
    )
    long_delays = F.sum(when(has_long_delay(), col("frequency")).otherwise(0))
    return (
        cumulative_histogram(eligible, keys, "delay_min")
        .groupBy(keys)
        .agg(
            F.sum("frequency").alias("incidents"),
            *(
                percentile_of("delay_min", pct).alias(f"p{pct}_min")
                for pct in percentiles
            ),
            F.max("delay_min").alias("max_min"),
            (long_delays / F.sum("frequency")).alias("long_share"),
        )
    )


def hour_of_week_profile(records: DataFrame) -> DataFrame:
    """Compute incident frequency, average delay and top reason per borough, weekday and hour."""
    day = utc_date("occurred_at")
    weekday_no = col("weekday_no")
    keys = ["borough", "weekday_no", "hour_no"]
    eligible = records.filter(has_borough())
    profile = (
        deduplicate_records(eligible, "borough", "occurred_at", "reason", "delay_min")
        .withColumn("weekday_no", weekday(day) + 1)
        .withColumn("hour_no", floor_div(time_of_day("occurred_at"), HOUR).cast("int"))
        .groupBy(*keys, "reason")
        .agg(*sum_measures(delay_measures()))
        .groupBy(keys)
        .agg(
            F.sum("incidents").alias("incidents"),
            try_divide(F.sum("delay_sum"), F.sum("valid_delays")).alias(
                "avg_delay_min"
            ),
            most_frequent(col("reason"), col("incidents")).alias("top_reason"),
        )
    )
    start, end = (
        lit(bound).cast("date") for bound in date_span(records.select(occurred_on()))
    )
    weekday_offset = pmod(weekday_no - 1 - weekday(start), lit(7))
    weekday_count = floor_div(datediff(end, start) - weekday_offset, 7) + 1
    per_day = (col("incidents") / weekday_count).alias("incidents_per_day")
    return profile.select(*keys, "incidents", per_day, "avg_delay_min", "top_reason")


def concurrency_peaks(records: DataFrame) -> DataFrame:
    """Find peak concurrent delays per borough and date, and when the peak was first reached.

    Delay intervals are split into hourly buckets. A sweep line runs over each bucket separately,
    with one net change per timestamp, to avoid skew from busy boroughs or storm days.
    """
    eligible = records.filter(has_known_delay() & has_borough())
    start = unix_micros("occurred_at")
    end = start + col("delay_min") * MINUTE
    hour_buckets = sequence(floor_div(start, HOUR) * HOUR, end - 1, lit(HOUR))
    hour = col("hour")
    start_event = struct(greatest(start, hour).alias("instant"), lit(1).alias("change"))
    end_event = struct(end.alias("instant"), lit(-1).alias("change"))
    cumulative_window = Window.partitionBy("borough", "hour").orderBy("instant")
    peak = F.max(struct("in_progress", (-col("instant")).alias("earliness")))
    return (
        deduplicate_records(eligible, "borough", "occurred_at", "delay_min")
        .withColumn("hour", explode(hour_buckets))
        .select("borough", "hour", inline(array(start_event, end_event)))
        .filter(col("instant") < hour + HOUR)
        .groupBy("borough", "hour", "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("in_progress", F.sum("change").over(cumulative_window))
        .groupBy("borough", utc_date(timestamp_micros(hour)).alias("active_on"))
        .agg(
            peak["in_progress"].alias("peak_delays"),
            timestamp_micros(-peak["earliness"]).alias("peak_at"),
        )
    )


def daily_counts(records: DataFrame) -> DataFrame:
    """Count distinct records per borough and date, including those with an empty borough."""
    deduplicated = deduplicate_records(records, "borough", occurred_on())
    return deduplicated.groupBy("borough", "occurred_on").agg(
        F.count("*").alias("incidents")
    )


def detect_daily_spikes(
    records: DataFrame, weeks: int = 8, mad_multiplier: float = 3
) -> DataFrame:
    """Flag spikes in daily borough counts relative to the same weekday in the previous ``weeks``.

    Uses the median and median absolute deviation (MAD) so a past outlier does not mask a new one.
    """

    def median(values: Column | str) -> Column:
        sorted_values = sort_array(values)
        return (
            get(sorted_values, (weeks - 1) // 2) + get(sorted_values, weeks // 2)
        ) / 2

    daily = materialize(daily_counts(records))
    weekday_window = Window.partitionBy("borough", weekday("occurred_on")).orderBy(
        "occurred_on"
    )
    history = collect_list("incidents").over(weekday_window.rowsBetween(-weeks, -1))
    baseline = col("usual")
    threshold = baseline + mad_multiplier * greatest("spread", lit(1.0))
    return (
        fill_calendar(daily.filter(has_borough()), "borough", *date_span(daily))
        .withColumn("history", history)
        .filter(array_size("history") == weeks)
        .withColumn("usual", median("history"))
        .withColumn(
            "spread",
            median(transform("history", lambda count: F.abs(count - baseline))),
        )
        .withColumn("is_spike", col("incidents") > threshold)
        .drop("history")
    )


@query
def rank_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by average delay for each daily, weekly and 30-day window in the archive."""
    return borough_ranking(tables.archive(spark, data_dir))


@query
def reason_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full morning and afternoon reason breakdown underlying the top-three report."""
    return reason_shares(tables.archive(spark, data_dir))


@query
def borough_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 7-day average delays per borough, for charting."""
    return delay_trend(tables.archive(spark, data_dir))


@query
def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archive subtotals by 30-day window, borough, reason and slot, for drill-down."""
    return subtotals(tables.archive(spark, data_dir))


@query
def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly median and tail delay percentiles per borough, which are robust to outliers."""
    return delay_percentiles(tables.archive(spark, data_dir))


@query
def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's incident profile by weekday and hour."""
    return hour_of_week_profile(tables.archive(spark, data_dir))


@query
def peak_concurrent_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent delays per borough and day, for sizing the reserve fleet."""
    return concurrency_peaks(tables.archive(spark, data_dir))


@query
def disruption_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a borough's incident count far exceeded its baseline for that weekday."""
    return detect_daily_spikes(tables.archive(spark, data_dir))
