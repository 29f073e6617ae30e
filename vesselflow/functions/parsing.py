"""Scalar column functions that turn archive and event text into typed values.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vesselflow.schemas import DATE_PATTERN, TIME_PATTERN

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A decimal or exponent number, or NaN / Infinity in any letter case.
FLOAT_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity))\z"

# Characters trimmed around an id before it is read.
BLANKS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_id(c: Column | str) -> Column:
    """Vessel id text to a long.

    Blanks around the text are trimmed; the text must then be a plain decimal
    number, whose whole part (toward zero) is the id. '007' gives 7, '12.7'
    gives 12, 'abc', 'NaN', exponent text and values beyond a long give NULL.
    """
    text = F.btrim(_col(c), F.lit(BLANKS))
    whole = F.substring_index(text, ".", 1)
    # '.5' and '-.5' have an empty whole part, which is zero.
    return F.when(
        text.rlike(DECIMAL_TEXT),
        F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint")),
    )


def text_to_double(c: Column | str) -> Column:
    """Number text to a double: decimal or exponent text, or NaN / Infinity in any
    case. Anything else, including padded text, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT), c.try_cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become NULL, as a missing value does in an exported event."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def payload_text(value: Column | str) -> Column:
    """Kafka value bytes as text. Invalid UTF-8 bytes each become U+FFFD, so the
    conversion never fails; a NULL value stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (NULL for a NULL value)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def utc_time_from_text(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC time, whatever the session time
    zone. Any other text (ISO 'T', fractions, padding) gives NULL."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(TIME_PATTERN + "X"))


def utc_text_from_time(c: Column | str) -> Column:
    """A timestamp as UTC wall-clock text 'yyyy-MM-dd HH:mm:ss', fractions of a
    second truncated, whatever the session time zone."""
    # Counted from 1970 without a time zone, since the session's zone may skip or repeat the hour.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    time = F.timestamp_add("SECOND", F.unix_seconds(_col(c)), epoch)
    return F.substring(time.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def strict_date(c: Column | str) -> Column:
    """Text that is exactly a valid 'yyyy-MM-dd' day, as a DATE; else NULL."""
    return F.try_to_date(_col(c), DATE_PATTERN)
