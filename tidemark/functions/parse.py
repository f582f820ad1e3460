"""Lenient text-to-value parsing: a field that does not parse becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional sign and digits.
INTEGER_TEXT = r"^[+-]?\d+$"
#: An optional sign and a decimal fraction (digits on at least one side of the point).
DECIMAL_TEXT = r"^[+-]?(\d+\.\d*|\.\d+)$"
#: A decimal number with an optional exponent, or a word for a value that is no number.
FLOAT_TEXT = r"(?i)^([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)$"
#: Date and time of day, separated by a space or T, no zone.
LOCAL_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
#: ISO-8601 instant: date, T, time with optional fraction, and Z or a +hh:mm offset.
ISO_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def lenient_int(col: Column) -> Column:
    """Integer from text: digits, or a decimal text truncated toward zero (12.5 -> 12).

    Exponent forms (1e2), blanks-only and other text give null, as does overflow.
    """
    t = F.trim(col)
    # the fraction is cut off as text, so that no rounding can reach the whole part
    whole = F.regexp_replace(F.regexp_replace(t, r"\.\d*$", ""), r"^[+-]?$", "0")
    # the integer cast accepts exactly a sign and ASCII digits; only its failures
    # need the decimal test
    return F.coalesce(t.try_cast("int"),
                      F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("int")))


def lenient_float(col: Column) -> Column:
    """32-bit float from text; ``nan`` gives NaN, unparseable text gives null."""
    t = F.trim(col)
    # the cast also takes a few other forms, all of which hold other characters than these
    return F.when(~t.rlike("[^0-9.eE+-]") | t.rlike(FLOAT_TEXT), t.try_cast("float"))


def local_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or T) read as UTC in any session; else null."""
    t = F.trim(col)
    return F.when(t.rlike(LOCAL_DATETIME_TEXT), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def iso_instant(col: Column) -> Column:
    """An ISO-8601 instant with Z or an offset, fractions kept to microseconds; else null."""
    return F.when(col.rlike(ISO_INSTANT_TEXT), col.try_cast("timestamp"))


def percent_text(ratio: Column, decimals: int = 2) -> Column:
    """A ratio as percentage text with fixed decimals, e.g. 1/32 -> ``3.12%``."""
    return F.concat(F.format_number(ratio * 100, decimals), F.lit("%"))
