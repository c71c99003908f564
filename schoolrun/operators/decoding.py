"""Parse raw lines into typed incidents, for both batch and streaming DataFrames.

Only the requested columns are computed. Callers can request the input columns, the raw fields in
``FIELD_POSITIONS``, the cleaned ``INCIDENT_COLUMNS``, ``delay_rule``, ``field_count`` and
``reject_reason``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    contains,
    get,
    inline,
    isnull,
    lit,
    split,
    struct,
    when,
    zeroifnull,
)

from schoolrun.functions.text import decode_utf8
from schoolrun.operators.cleaning import (
    with_company,
    with_delay,
    with_event_time,
    with_slot,
)

# A line has 21 unquoted fields. These are the zero-based positions of the fields that jobs read.
SEPARATOR = ";"
FIELD_COUNT = 21
FIELD_POSITIONS = {
    "incident_no": 1,
    "bus": 3,
    "route": 4,
    "reason": 5,
    "schools": 6,
    "time_text": 7,
    "borough": 9,
    "company_text": 10,
    "delay_text": 11,
    "told_schools": 13,
    "told_families": 14,
    "told_office": 15,
    "informed_text": 16,
    "updated_text": 18,
}

# An incident's core values. INCIDENT_COLUMNS adds the slot to cover all report inputs.
INCIDENT_VALUES = ("occurred_at", "borough", "reason", "company", "delay_min")
INCIDENT_COLUMNS = ("occurred_at", "borough", "delay_min", "reason", "company", "slot")

# Maps each cleaned column computed on demand to its source field and cleaning function.
_CLEANING_STEPS = {
    "delay_min": ("delay_text", with_delay),
    "delay_rule": ("delay_text", with_delay),
    "company": ("company_text", with_company),
    "slot": ("time_text", with_slot),
}


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, keeping trailing empty fields."""
    return split(line, SEPARATOR)


def is_accepted() -> Column:
    """Return whether the row is a valid incident, i.e. has no ``reject_reason``."""
    return col("reject_reason").isNull()


def prevent_filter_pushdown(df: DataFrame, *computed_cols: str) -> DataFrame:
    """Prevent filters on ``computed_cols`` from being pushed below this point in the plan.

    Predicate pushdown inlines the column's expression, so each line would be split and parsed
    again for every condition. A generator that emits one row per input row blocks this within
    the same codegen stage, while filters on other columns still reach the scan.
    """
    if not computed_cols:
        return df
    other_cols = [name for name in df.columns if name not in computed_cols]
    return df.select(*other_cols, inline(array(struct(*computed_cols)))).select(
        df.columns
    )


def parse_lines(df: DataFrame, line: Column | str, columns: Sequence[str]) -> DataFrame:
    """Parse each line into the requested columns, keeping rejected rows.

    ``reject_reason`` is ``field_count`` or ``timestamp``, or null for a valid incident. Fields are
    null on lines with the wrong field count, since their positions are unreliable.
    """
    cleaning_steps = dict(
        _CLEANING_STEPS[name] for name in columns if name in _CLEANING_STEPS
    )
    required_cols = {"time_text", *cleaning_steps, *columns}
    fields = col("_fields")
    complete_fields = col("_complete")
    field_count = zeroifnull(array_size(fields))
    raw_fields = {
        name: get(complete_fields, pos)
        for name, pos in FIELD_POSITIONS.items()
        if name in required_cols
    }
    reject_reason = when(complete_fields.isNull(), "field_count").when(
        isnull("occurred_at"), "timestamp"
    )
    parsed = (
        df.withColumn("_fields", split_fields(line))
        .withColumns(
            {
                "field_count": field_count,
                "_complete": when(field_count == FIELD_COUNT, fields),
            }
        )
        .withColumns(raw_fields)
        .transform(with_event_time)
        .withColumn("reject_reason", reject_reason)
    )
    for clean in cleaning_steps.values():
        parsed = clean(parsed)
    output_cols = list(dict.fromkeys(columns))
    return prevent_filter_pushdown(
        parsed.select(output_cols),
        *(name for name in output_cols if name not in df.columns)
    )


def parse_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse each topic message into the requested columns, keeping rejected rows."""
    return parse_lines(messages, _payload_text(), columns)


def decode_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse topic messages and return only the valid incidents."""
    return _decode_incidents(messages, _payload_text(), columns or INCIDENT_COLUMNS)


def decode_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse the ``line_text`` of export files and return only the valid incidents."""
    return _decode_incidents(lines, "line_text", columns or INCIDENT_COLUMNS)


def _payload_text() -> Column:
    # Splitting already replaces malformed UTF-8. It deviates from the standard only for encoded
    # surrogates, so only payloads containing their lead byte (0xED) need a separate decoding pass.
    payload = col("payload")
    has_lead_byte = contains(payload, lit(b"\xed"))
    return when(has_lead_byte, decode_utf8(payload)).otherwise(payload.cast("string"))


def _decode_incidents(
    df: DataFrame, line: Column | str, columns: Sequence[str]
) -> DataFrame:
    parsed = parse_lines(df, line, [*columns, "reject_reason"])
    return parsed.filter(is_accepted()).drop("reject_reason")
