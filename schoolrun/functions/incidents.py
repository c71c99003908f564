"""Service time slots and incident filters shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from schoolrun.functions.times import HOUR, time_of_day

# Service hours in UTC. The afternoon's upper bound, 19:00:00.000, is inclusive.
MORNING_START = 5 * HOUR
AFTERNOON_START = 12 * HOUR
AFTERNOON_END = 19 * HOUR

# Thresholds in minutes above which a delay is considered long or implausible, respectively.
LONG_DELAY_MIN = 30
DELAY_CAP_MIN = 720

# The two reasons that have their own weights in the disruption score.
MECHANICAL = "Mechanical Problem"
TRAFFIC = "Heavy Traffic"


def time_slot(timestamp: Column | str) -> Column:
    """Return ``AM`` or ``PM`` during service hours, otherwise null."""
    micros_of_day = time_of_day(timestamp)
    slot = when(micros_of_day < AFTERNOON_START, "AM").otherwise("PM")
    return when(micros_of_day.between(MORNING_START, AFTERNOON_END), slot)


def slot_or_off() -> Column:
    """Return the slot, or ``OFF`` outside service hours, for tables that include all incidents."""
    return coalesce("slot", lit("OFF")).alias("slot")


def in_service_hours() -> Column:
    """Check whether the incident occurred in the morning or afternoon slot."""
    return col("slot").isNotNull()


def has_valid_delay() -> Column:
    """Check whether the delay parsed. Failures are null when decoded and negative when archived."""
    return col("delay_min") >= 0


def has_known_delay() -> Column:
    """Check whether the delay is positive and within the cap, excluding blank or invalid values."""
    return col("delay_min").between(1, DELAY_CAP_MIN)


def has_long_delay(threshold: int = LONG_DELAY_MIN) -> Column:
    """Check whether the delay is strictly longer than ``threshold`` minutes."""
    return col("delay_min") > threshold


def has_borough() -> Column:
    """Check whether the borough is non-empty. Whitespace-only values count as present."""
    return col("borough") != ""


def has_company() -> Column:
    """Check whether the company is non-null, even if it is empty after suffix removal."""
    return col("company").isNotNull()


def has_incident_number() -> Column:
    """Check whether the incident number is non-empty."""
    return col("incident_no") != ""


def has_vehicle() -> Column:
    """Check whether the company and bus code, which together identify a vehicle, are present."""
    return has_company() & (col("bus") != "")


def valid_delay() -> Column:
    """Return the delay, or null if it is invalid so that aggregates skip it."""
    return when(has_valid_delay(), col("delay_min"))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0, for counting in multi-stage aggregations."""
    return when(condition, 1).otherwise(0)


def delay_measures() -> dict[str, Column]:
    """Return additive per-incident measures for totals over all incidents, regardless of delay."""
    return {
        "incidents": lit(1),
        "valid_delays": indicator(has_valid_delay()),
        "delay_sum": zeroifnull(valid_delay()),
        "long_delays": indicator(has_long_delay()),
    }
