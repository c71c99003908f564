"""Cleaning steps for manually entered fields. Each adds columns to a batch or streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    find_in_set,
    lit,
    nullifzero,
    octet_length,
    regexp_extract,
    substring_index,
    when,
)

from schoolrun.functions.incidents import DELAY_CAP_MIN, time_slot
from schoolrun.functions.text import ascii_lower, trim_text
from schoolrun.functions.times import parse_time

# Italian month abbreviations, January to December. Spreadsheets can auto-convert a range such as
# "10-15" to a date and save it as "ott-15".
MONTHS = (
    "gen",
    "feb",
    "mar",
    "apr",
    "mag",
    "giu",
    "lug",
    "ago",
    "set",
    "ott",
    "nov",
    "dic",
)

# Largest number of hours that converts to minutes without overflowing a 32-bit integer.
MAX_HOURS = (2**31 - 1) // 60


def with_event_time(rows: DataFrame, source: str = "time_text") -> DataFrame:
    """Parse ``source`` into ``occurred_at``, which is null for invalid timestamps."""
    return rows.withColumn("occurred_at", parse_time(col(source)))


def with_slot(rows: DataFrame) -> DataFrame:
    """Add ``slot``: ``AM``, ``PM``, or null outside service hours."""
    return rows.withColumn("slot", time_slot("occurred_at"))


def with_delay(
    rows: DataFrame, source: str = "delay_text", cap: int = DELAY_CAP_MIN
) -> DataFrame:
    """Parse ``source`` into ``delay_min`` and record the matching rule in ``delay_rule``.

    * ``blank``: empty text is treated as zero delay.
    * ``hours``: a leading number with an "h" anywhere in the text. The cap does not apply.
    * ``minutes``: a leading number up to ``cap``, so a range yields its lower bound.
    * ``month``: a range that was auto-converted to a date yields the month number.
    * ``invalid``: anything else yields a null delay.
    """
    text, number = col("_text"), col("_number")
    starts_with_digit = (text >= "0") & (text < ":")
    leading_number = regexp_extract(text, "^[0-9]+", 0).try_cast("long")
    is_date_like = (text.substr(4, 1) == "-") & ~text.contains("---")
    month_number = find_in_set(ascii_lower(text.substr(1, 3)), lit(",".join(MONTHS)))
    has_hour_unit = text.contains("h") | text.contains("H")
    minutes = (
        when(text == "", 0)
        .when(number.isNull(), when(is_date_like, nullifzero(month_number)))
        .when(has_hour_unit, when(number <= MAX_HOURS, number * 60))
        .when(number <= cap, number)
    )
    rule = (
        when(col("delay_min").isNull(), "invalid")
        .when(text == "", "blank")
        .when(number.isNull(), "month")
        .when(has_hour_unit, "hours")
        .otherwise("minutes")
    )
    return (
        rows.withColumn("_text", trim_text(col(source)))
        .withColumn("_number", when(starts_with_digit, leading_number))
        .withColumn("delay_min", minutes)
        .withColumn("delay_rule", rule)
        .drop("_text", "_number")
    )


def with_company(rows: DataFrame, source: str = "company_text") -> DataFrame:
    """Add ``company``: the name with any legal form or yard suffix removed, or null if blank.

    The suffix starts at the first comma or opening parenthesis, unless that is the last character.
    The result is not trimmed again, so "ALFA (Y2)" and "ALFA" remain distinct.
    """
    name, base_name = col("_name"), col("_stem")
    has_suffix = octet_length(name) > octet_length(base_name) + 1
    return (
        rows.withColumn("_name", trim_text(col(source)))
        .withColumn("_stem", substring_index(substring_index(name, ",", 1), "(", 1))
        .withColumn("company", when(has_suffix, base_name).when(name != "", name))
        .drop("_name", "_stem")
    )
