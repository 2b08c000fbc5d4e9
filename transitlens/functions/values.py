"""Scalar column expressions: text cleanup, typed parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in text: optional sign, digits, optional fraction,
# surrounded by optional white space.  Groups: sign, whole part.
DECIMAL_TEXT = r"^\s*([+-]?)(?=\.?[0-9])([0-9]*)(?:\.[0-9]*)?\s*$"

# An optionally signed whole number surrounded by optional white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# An ISO-8601 UTC instant with optional seconds and fraction, e.g.
# 2026-03-01T10:00Z, 2026-03-01T10:00:00.000Z or 2026-03-01T10:00:00+00:00.
# Groups: date and minutes, seconds, fraction up to the microsecond.
UTC_INSTANT_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(?:(:[0-9]{2})(?:(\.[0-9]{1,6})[0-9]*)?)?"
                    r"(?:Z|[+-]00(?::?00)?)$")


def blank_to_null(c: Column) -> Column:
    """The empty string becomes NULL; anything else is kept exactly."""
    return F.nullif(c, F.lit(""))


def decimal_text_to_int(c: Column) -> Column:
    """Text holding a decimal number -> INT truncated toward zero.

    '3.7' gives 3 and '-3.7' gives -3; '', 'n/a', exponents and values
    outside the INT range give NULL.
    """
    whole = F.concat(F.regexp_extract(c, DECIMAL_TEXT, 1), F.lit("0"), F.regexp_extract(c, DECIMAL_TEXT, 2))
    return F.when(c.rlike(DECIMAL_TEXT), whole.try_cast("int"))


def text_to_bool(c: Column) -> Column:
    """'true'/'false' in any case -> BOOLEAN; anything else -> NULL."""
    lowered = F.lower(c)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def integer_text_to_long(c: Column) -> Column:
    """An optionally signed whole number within 64 bits -> BIGINT, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), F.regexp_extract(c, INTEGER_TEXT, 1).try_cast("bigint"))


def utc_text_to_timestamp(c: Column) -> Column:
    """An ISO-8601 UTC instant -> its UTC wall-clock time as TIMESTAMP_NTZ,
    cut to the microsecond, independent of the session time zone; NULL if
    the text is absent or not such an instant."""
    parts = [F.regexp_extract(c, UTC_INSTANT_TEXT, i) for i in (1, 2, 3)]
    return F.when(c.rlike(UTC_INSTANT_TEXT), F.concat(*parts).try_cast("timestamp_ntz"))


def round2(c: Column) -> Column:
    """Round to two decimals, halves away from zero (Spark's ROUND)."""
    return F.round(c, 2)


def pct(part: Column, total: Column) -> Column:
    """100 * part / total as DOUBLE; 0.0 when total is 0 or NULL."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part, total), F.lit(0.0))
