"""Parse and validate input, keeping rejected rows so one pass feeds both output and quarantine.

A validated row is either accepted or rejected. Rejected rows have a ``reject_reason`` and an
``evidence`` struct with the details the sender needs to fix them. Both are null for accepted rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, struct, when

from schoolrun.functions.times import SECOND, elapsed
from schoolrun.operators.decoding import is_accepted, parse_lines, parse_messages

# Columns retained for a rejected row: its source, the validation error and the raw content.
MESSAGE_REJECT_COLUMNS = (
    "message_id",
    "sender",
    "arrived_at",
    "reject_reason",
    "field_count",
    "time_text",
    "payload",
)
LINE_REJECT_COLUMNS = ("line_text", "reject_reason")

_VALIDATION_COLUMNS = ("reject_reason", "evidence")


def validate_messages(
    messages: DataFrame, *columns: str, max_ahead_s: int | None = None
) -> DataFrame:
    """Validate topic messages and parse the requested ``columns``, keeping rejected rows.

    If ``max_ahead_s`` is set, messages whose event time is more than that many seconds after their
    arrival are rejected as ``future``.
    """
    parsed = parse_messages(messages, *columns, "occurred_at", *MESSAGE_REJECT_COLUMNS)
    if max_ahead_s is not None:
        future_reason = when(
            elapsed("arrived_at", "occurred_at") > max_ahead_s * SECOND, "future"
        )
        parsed = parsed.withColumn(
            "reject_reason", coalesce("reject_reason", future_reason)
        )
    return _with_reject_details(parsed, columns, MESSAGE_REJECT_COLUMNS)


def validate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Validate export lines and parse the requested ``columns``, keeping rejected rows."""
    parsed = parse_lines(lines, "line_text", [*columns, *LINE_REJECT_COLUMNS])
    return _with_reject_details(parsed, columns, LINE_REJECT_COLUMNS)


def group_incidents(
    validated: DataFrame, condition: Column, *keys: Column | str
) -> GroupedData:
    """Group incidents matching ``condition`` by ``keys``, keeping rejected rows in separate groups.

    The aggregate retains the validation columns and is much smaller than the input, so it is cheap
    to read twice.
    """
    return validated.filter(condition | ~is_accepted()).groupBy(
        *keys, *_VALIDATION_COLUMNS
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted rows without the validation columns."""
    return validated.filter(is_accepted()).drop(*_VALIDATION_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the ``evidence`` fields of rejected rows, matching the quarantine schema."""
    return validated.filter(~is_accepted()).select("evidence.*")


def _with_reject_details(
    parsed: DataFrame, columns: Sequence[str], reject_cols: Sequence[str]
) -> DataFrame:
    reject_details = when(~is_accepted(), struct(*reject_cols)).alias("evidence")
    return parsed.select(*columns, "reject_reason", reject_details)
