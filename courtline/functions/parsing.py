"""Strict parsers for delivered text.

Every parser returns NULL for text that does not fit, never raises, and stays a
built-in Column expression so it runs inside whole-stage code generation.
Surrounding spaces are ignored; NULL, empty or all-space text is *missing*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid text, checked before conversion.
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"   # dd/MM/yyyy
INTEGER_TEXT = r"^[+-]?[0-9]+\z"                    # optional sign, digits
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"         # optional sign, digits, optional fraction
DATE_FORMAT = "dd/MM/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without surrounding spaces."""
    return F.trim(_col(c))


def is_missing(c) -> Column:
    """True for NULL, empty or all-space text."""
    t = trimmed(c)
    return t.isNull() | (t == F.lit(""))


def strict_date(c, fmt: str = DATE_FORMAT) -> Column:
    """A real calendar day written as two-digit day, two-digit month, four-digit year."""
    t = trimmed(c)
    return F.when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, fmt))


def strict_timestamp(c, fmt: str = DATE_FORMAT) -> Column:
    """strict_date at midnight, as a zone-free timestamp."""
    return strict_date(c, fmt).cast("timestamp_ntz")


def trimmed_int(c) -> Column:
    """An integer written with digits and an optional sign, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def decimal_number(c) -> Column:
    """A decimal number (optional sign, digits, optional fraction) as double, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def fails_date(c, fmt: str = DATE_FORMAT) -> Column:
    """True when present text is not a strict date."""
    return ~is_missing(c) & strict_date(c, fmt).isNull()


def fails_int(c) -> Column:
    return ~is_missing(c) & trimmed_int(c).isNull()


def fails_decimal(c) -> Column:
    return ~is_missing(c) & decimal_number(c).isNull()


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
