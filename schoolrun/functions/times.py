"""Timestamp arithmetic in UTC.

All calculations use microseconds since the Unix epoch, so results are independent of the session
time zone. Windows are epoch-aligned: weeks start on Thursday and a "month" is a fixed 30 days.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    make_date,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Report window sizes in hours.
DAILY = 24
WEEKLY = 168
THIRTY_DAYS = 720
WINDOW_SIZES = (DAILY, WEEKLY, THIRTY_DAYS)

_STRICT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}\z"
)
_LENIENT_TIME_PATTERN = (
    r"\A(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)\.(\d{1,6})(?!\d)"
)


def require_whole_days(window_sizes: Sequence[int]) -> Sequence[int]:
    """Return the window sizes, raising if any cannot be rolled up from daily aggregates."""
    if any(hours % DAILY for hours in window_sizes):
        raise ValueError(f"windows must be whole days, not {list(window_sizes)} hours")
    return window_sizes


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def floor_time(timestamp: Column | str, interval: Column | int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval)))


def window_start(
    hours: Column | int, timestamp: Column | str = "occurred_at"
) -> Column:
    """Return the start of the half-open tumbling window of ``hours`` containing ``timestamp``."""
    return floor_time(timestamp, hours * HOUR).alias("window_start")


def shift_time(timestamp: Column | str, micros: Column | int) -> Column:
    """Shift ``timestamp`` by a fixed duration, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def elapsed(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the time from ``start`` to ``end`` in whole units (microseconds by default)."""
    micros = unix_micros(end) - unix_micros(start)
    return micros if unit == 1 else floor_div(micros, unit)


def time_of_day(timestamp: Column | str) -> Column:
    """Return the number of microseconds since UTC midnight."""
    return pmod(unix_micros(timestamp), lit(DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def start_of_day(date: Column | str) -> Column:
    """Convert a date to a timestamp at UTC midnight."""
    return timestamp_micros(unix_date(date) * DAY)


def occurred_on() -> Column:
    """Return the UTC date of an incident."""
    return utc_date("occurred_at").alias("occurred_on")


def week_start(timestamp: Column | str) -> Column:
    """Return the start date of the timestamp's weekly window, used to partition growing tables."""
    return utc_date(floor_time(timestamp, WEEKLY * HOUR)).alias("week")


def window_label(start: Column | str = "window_start") -> Column:
    """Format a window start for text reports, e.g. ``2023-09-07T00:00``."""
    hour = floor_div(time_of_day(start), HOUR)
    return format_string("%sT%02d:00", utc_date(start).cast("string"), hour)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.f`` as UTC. Return null for other formats and invalid dates."""
    return when(
        text.rlike(_STRICT_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_time_leniently(text: Column) -> Column:
    """Parse a timestamp, allowing unpadded fields and trailing text. Out-of-range values roll over.

    Digits after the decimal point are read as a millisecond count, not as a fraction of a second.
    """
    year, month, day, hour, minute, second, millis = (
        regexp_extract(text, _LENIENT_TIME_PATTERN, group).cast("long")
        for group in range(1, 8)
    )
    year_start = make_date(year.cast("int"), lit(1), lit(1))
    days = unix_date(add_months(year_start, (month - 1).cast("int"))) + day - 1
    micros = (
        days * DAY
        + hour * HOUR
        + minute * MINUTE
        + second * SECOND
        + millis * MILLISECOND
    )
    return when(text.rlike(_LENIENT_TIME_PATTERN), timestamp_micros(micros))
