"""Column expressions for raw bytes and free-form text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    endswith,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

# Space and all control characters below it.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def decode_message_line(payload: Column) -> Column:
    """Decode a message, stripping at most one trailing LF or CRLF."""
    newline_length = (
        when(endswith(payload, lit(b"\r\n")), 2)
        .when(endswith(payload, lit(b"\n")), 1)
        .otherwise(0)
    )
    return decode_utf8(substring(payload, 1, octet_length(payload) - newline_length))


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    # Most values need no trimming, and checking the first and last bytes is much cheaper.
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= lit(b"!"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(_TRIM_CHARS)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Uppercase ASCII letters and remove spaces, commas and periods."""
    return translate(name, ascii_lowercase + " ,.", ascii_uppercase)


def split_distinct_items(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty items."""
    item_pattern = r"[^,\x00-\x20](?:[^,]*[^,\x00-\x20])?"
    return array_distinct(regexp_extract_all(text, lit(item_pattern), 0))


def fingerprint(value: Column | str) -> Column:
    """Hash the full value with SHA-256, so long values can be compared without shuffling them."""
    return unhex(sha2(value, 256))
