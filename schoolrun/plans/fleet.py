"""Fleet analytics: delay impact on routes and schools, repeat breakdowns and linked routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    DELAY_CAP_MIN,
    MECHANICAL,
    has_borough,
    has_vehicle,
)
from schoolrun.functions.text import fingerprint, split_distinct_items
from schoolrun.functions.times import THIRTY_DAYS, occurred_on, window_start
from schoolrun.operators.decoding import decode_lines
from schoolrun.operators.graph import linked_components
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.ranking import most_frequent, top_k
from schoolrun.operators.records import deduplicate_records
from schoolrun.scratch import materialize
from schoolrun.sources import tables


def costliest_routes(
    records: DataFrame, k: int = 10, window_hours: int = THIRTY_DAYS
) -> DataFrame:
    """Return the top ``k`` routes by rider-minutes of delay per window and borough."""
    delay = col("delay_min")
    eligible = records.filter(
        delay.between(0, DELAY_CAP_MIN) & has_borough() & (col("route") != "")
    )
    totals = (
        deduplicate_records(
            eligible,
            window_start(window_hours),
            "borough",
            "route",
            "delay_min",
            "riders",
        )
        .groupBy("window_start", "borough", "route")
        .agg(
            count("*").alias("incidents"),
            F.sum(delay).alias("delay_sum"),
            F.sum(delay * greatest("riders", lit(0))).alias("rider_minutes"),
        )
    )
    return top_k(
        totals, ["window_start", "borough"], [desc("rider_minutes"), "route"], k
    ).select(
        "window_start",
        "borough",
        "rank",
        "route",
        "incidents",
        "delay_sum",
        "rider_minutes",
    )


def delays_by_school(lines: DataFrame) -> DataFrame:
    """Compute incident count, days affected, total delay and most frequent company per school.

    Duplicate export lines are counted once.
    """
    hashed_lines = lines.withColumn("digest", fingerprint("line_text"))
    school = explode(split_distinct_items("schools")).alias("school")
    school_incidents = (
        decode_lines(
            hashed_lines, "digest", "schools", "occurred_at", "company", "delay_min"
        )
        .distinct()
        .select(school, occurred_on(), "company", "delay_min")
    )
    is_daily_total = col("occurred_on").isNotNull()
    return (
        school_incidents.groupingSets(
            [["school", "occurred_on"], ["school", "company"]],
            "school",
            "occurred_on",
            "company",
        )
        .agg(count("*").alias("incidents"), F.sum("delay_min").alias("delay_sum"))
        .groupBy("school")
        .agg(
            F.sum(when(is_daily_total, col("incidents"))).alias("incidents"),
            count_if(is_daily_total).alias("days_affected"),
            zeroifnull(F.sum(when(is_daily_total, col("delay_sum")))).alias(
                "delay_sum"
            ),
            most_frequent(col("company"), col("incidents")).alias("top_company"),
        )
    )


def repeated_failures(records: DataFrame) -> DataFrame:
    """Find vehicles with mechanical failures on multiple days, and the gaps between those days."""
    epoch_day = unix_date("occurred_on")
    vehicle_window = Window.partitionBy("company", "bus").orderBy(epoch_day)
    return (
        records.filter((col("reason") == MECHANICAL) & has_vehicle())
        .select("company", "bus", occurred_on())
        .distinct()
        .withColumns(
            {
                "gap": epoch_day - lag(epoch_day).over(vehicle_window),
                "recent": count("*").over(vehicle_window.rangeBetween(-29, 0)),
            }
        )
        .groupBy("company", "bus")
        .agg(
            count("*").alias("failure_days"),
            F.max("occurred_on").alias("last_failure"),
            F.min("gap").alias("min_gap_days"),
            avg("gap").alias("mean_gap_days"),
            F.max("recent").alias("most_in_30_days"),
        )
        .filter(col("failure_days") > 1)
    )


def route_groups(incidents: DataFrame) -> DataFrame:
    """Group routes into connected components, linking routes that serve the same school."""
    counts = materialize(
        incidents.filter(col("route") != "").groupBy("route", "schools").count()
    )
    edges = (
        counts.select("route", explode(split_distinct_items("schools")))
        .distinct()
        .toDF("node", "link")
    )
    components = linked_components(edges).withColumnRenamed("node", "route")
    routes = (
        counts.groupBy("route")
        .agg(F.sum("count").alias("incidents"))
        .join(components, "route", "left")
        .withColumn("component", coalesce("component", "route"))
    )
    return with_group_aggregates(
        routes,
        ["component"],
        group_route=F.min("route"),
        group_routes=count("*"),
        group_incidents=F.sum("incidents"),
    ).drop("component", "incidents")


@query
def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by rider-minutes of delay per borough and 30-day window."""
    return costliest_routes(tables.archive(spark, data_dir))


@query
def school_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and total duration of bus delays for each school in the export."""
    return delays_by_school(tables.export(spark, data_dir))


@query
def repeat_breakdown_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buses with repeated breakdowns as candidates for inspection."""
    return repeated_failures(tables.archive(spark, data_dir))


@query
def linked_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of routes that are linked by shared schools and need rescheduling together."""
    return route_groups(tables.feed_incidents(spark, data_dir, "route", "schools"))
