"""Profile input data quality and the effect of the cleaning rules and filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count_if,
    greatest,
    length,
    posexplode,
    when,
    zeroifnull,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    DELAY_CAP_MIN,
    has_borough,
    has_company,
    in_service_hours,
)
from schoolrun.functions.text import fingerprint
from schoolrun.functions.times import (
    DAY,
    THIRTY_DAYS,
    WEEKLY,
    elapsed,
    occurred_on,
    window_start,
)
from schoolrun.operators.cleaning import with_company, with_delay
from schoolrun.operators.decoding import (
    FIELD_COUNT,
    is_accepted,
    parse_messages,
    prevent_filter_pushdown,
    split_fields,
)
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.ranking import most_frequent, top_k
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_COMPANIES, TOP_REASONS
from schoolrun.operators.windows import add_up
from schoolrun.scratch import materialize
from schoolrun.sources import tables


def profile_delay_texts(incidents: DataFrame) -> DataFrame:
    """Parse each distinct ``delay_text`` once and return its minutes, matched rule and count."""
    text_counts = incidents.groupBy("delay_text").agg(F.count("*").alias("incidents"))
    return with_delay(text_counts).select(
        "delay_text", "delay_min", "delay_rule", "incidents"
    )


def company_spellings(incidents: DataFrame) -> DataFrame:
    """Map each distinct ``company_text`` to its canonical name and that name's spelling count."""
    text_counts = incidents.groupBy("company_text").agg(F.count("*").alias("incidents"))
    cleaned = materialize(
        with_company(text_counts).select("company_text", "company", "incidents")
    )
    return with_group_aggregates(cleaned, ["company"], spellings=F.count("*"))


def exclusion_funnel(incidents: DataFrame) -> DataFrame:
    """Count the incidents excluded by each filter and included in each report, per day."""
    return incidents.groupBy(occurred_on()).agg(
        F.count("*").alias("incidents"),
        count_if(col("delay_min").isNull()).alias("invalid_delay"),
        count_if(~has_borough()).alias("no_borough"),
        count_if(~has_company()).alias("no_company"),
        count_if(~in_service_hours()).alias("off_hours"),
        count_if(TOP_REASONS.counted()).alias("in_reason_report"),
        count_if(BOROUGH_DELAY.counted()).alias("in_borough_report"),
        count_if(TOP_COMPANIES.counted()).alias("in_company_report"),
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Compute statistics per field position over the lines with the expected field count."""
    value, count = col("value"), col("count")
    non_empty_value = when(value != "", value)
    return (
        prevent_filter_pushdown(
            lines.select(split_fields("line_text").alias("fields")), "fields"
        )
        .filter(array_size("fields") == FIELD_COUNT)
        .select(posexplode("fields").alias("field_no", "value"))
        .groupBy("field_no", "value")
        .count()
        .groupBy("field_no")
        .agg(
            F.sum(when(value == "", count).otherwise(0)).alias("empty_values"),
            F.count(non_empty_value).alias("distinct_values"),
            F.sum(when(value.rlike(r"\A[0-9]+\z"), count).otherwise(0)).alias(
                "digit_values"
            ),
            F.max(length(value)).alias("max_length"),
            most_frequent(non_empty_value, count).alias("top_value"),
            F.max(when(value != "", count).otherwise(0)).alias("top_count"),
        )
    )


def sender_scorecard(
    messages: DataFrame, window_hours: int = WEEKLY, late_threshold: int = DAY
) -> DataFrame:
    """Count malformed, duplicate, invalid-delay and late messages per sender and arrival window.

    Duplicates are counted by subtraction instead of individual lookups: every message with a
    payload other than its first occurrence is a resend, however often that payload repeats.
    """
    hashed = messages.withColumn("digest", fingerprint("payload"))
    metadata_columns = ["sender", "arrived_at", "message_id", "digest"]
    flagged = materialize(
        parse_messages(
            hashed, *metadata_columns, "reject_reason", "occurred_at", "delay_min"
        ).select(
            *metadata_columns,
            (~is_accepted()).alias("rejected"),
            (is_accepted() & col("delay_min").isNull()).alias("invalid_delay"),
            (
                is_accepted() & (elapsed("occurred_at", "arrived_at") > late_threshold)
            ).alias("tardy"),
        )
    ).withColumn("window_start", window_start(window_hours, "arrived_at"))

    keys = ["sender", "window_start"]
    error_flags = ["rejected", "invalid_delay", "tardy"]
    message_counts = flagged.groupBy(keys).agg(
        F.count("*").alias("messages"),
        F.count("digest").alias("with_payload"),
        *(count_if(flag).alias(flag) for flag in error_flags),
    )
    with_payload = flagged.filter(col("digest").isNotNull())
    deduplicated_counts = (
        top_k(with_payload, ["digest"], ["arrived_at", "message_id"], 1)
        .groupBy(keys)
        .agg(
            F.count("*").alias("first_copies"),
            count_if(~greatest(*error_flags)).alias("clean"),
        )
    )
    return add_up(
        message_counts.unionByName(deduplicated_counts, allowMissingColumns=True), keys
    ).select(
        *keys,
        "messages",
        "rejected",
        (col("with_payload") - zeroifnull("first_copies")).alias("resent"),
        "invalid_delay",
        "tardy",
        (zeroifnull("clean") / col("messages")).alias("clean_share"),
    )


def averages_by_delay_rule(
    incidents: DataFrame, window_hours: int = THIRTY_DAYS
) -> DataFrame:
    """Compute borough averages with and without blank delays and hour values above the cap."""
    delay = col("delay_min")
    is_blank = col("delay_rule") == "blank"
    exceeds_cap = delay > DELAY_CAP_MIN
    return (
        incidents.filter(BOROUGH_DELAY.counted())
        .groupBy(window_start(window_hours), "borough")
        .agg(
            F.count("*").alias("incidents"),
            count_if(is_blank).alias("blank_delays"),
            count_if(exceeds_cap).alias("over_cap"),
            avg(delay).alias("avg_delay_min"),
            avg(when(~is_blank, delay)).alias("avg_without_blank"),
            avg(when(~exceeds_cap, delay)).alias("avg_within_cap"),
            avg(when(~is_blank & ~exceeds_cap, delay)).alias("avg_strict"),
        )
    )


@query
def normalize_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value and frequency of each free-text delay in the feed."""
    return profile_delay_texts(tables.feed_incidents(spark, data_dir, "delay_text"))


@query
def canonical_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company spelling in the feed and export to the canonical name used for scoring."""
    feed_names = tables.feed_incidents(spark, data_dir, "company_text")
    export_names = tables.export_incidents(spark, data_dir, "company_text")
    return company_spellings(feed_names.unionByName(export_names))


@query
def report_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily incident counts excluded per filter and included per report."""
    return exclusion_funnel(tables.feed_incidents(spark, data_dir))


@query
def line_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field position in the export to detect shifted or degraded fields."""
    return field_profile(tables.export(spark, data_dir))


@query
def sender_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly data quality metrics for each sender."""
    return sender_scorecard(tables.feed(spark, data_dir))


@query
def delay_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the 30-day borough averages to two debatable cleaning rules."""
    incidents = tables.feed_incidents(
        spark, data_dir, *BOROUGH_DELAY.inputs, "delay_rule"
    )
    return averages_by_delay_rule(incidents)
