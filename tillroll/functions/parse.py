"""Strict readers for numbers and dates that arrive as text.

A number is readable when, after outer spaces are removed, it is an optional sign, digits and
optionally a point followed by digits.  Exponents, thousands separators, ``NaN`` and
``Infinity`` are unreadable.  A date is readable as ``yyyy-MM-dd``, optionally followed by
`` HH:mm:ss``.  Every reader returns NULL for unreadable input instead of raising, so ANSI
mode never aborts a load because of one bad row.  The patterns end with the text itself, so a line
break after a number or date makes it unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _text(c: Column) -> Column:
    return F.trim(c.cast("string"))


def is_readable_number(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number; NULL input gives NULL."""
    return _text(c).rlike(NUMBER_PATTERN)


def is_whole_number(c: Column) -> Column:
    """True when the trimmed text is readable and has no fractional part (``3.0`` is whole)."""
    return _text(c).rlike(WHOLE_PATTERN)


def parse_whole(c: Column) -> Column:
    """The integer value of readable whole text as BIGINT; NULL otherwise (or on overflow)."""
    t = _text(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_decimal(c: Column, scale: int = 4) -> Column:
    """The value of readable text rounded half-up to ``scale`` places, as a decimal."""
    t = _text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal(38,{scale})"))


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` (after trimming) as a DATE; NULL otherwise.

    The pattern fixes the shape; the cast to a zone-less timestamp then rejects impossible
    dates and times (such as a 30th of February) without a per-row formatter.
    """
    t = _text(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("timestamp_ntz").cast("date"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
