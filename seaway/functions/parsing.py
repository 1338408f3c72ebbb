"""Reading report text into typed values without failing on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report time is exactly 'yyyy-MM-dd HH:mm:ss', with a space or 'T' between date and time.
REPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Decimal numbers as the feed writes them; casts alone also read '5d', '0x1p3' and 'Infinity'.
NUMBER_PATTERN = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$"

# Daily files are named 'ais-YYYY-MM-DD.csv' (letter case varies).
FILE_DATE_PATTERN = r"^ais-([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: str | Column) -> Column:
    """Text to double; surrounding spaces ignored, 'NaN' is NaN, other junk is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_int(c: str | Column) -> Column:
    """Text to int; only whole numbers read, so '5.0' and '--' become NULL."""
    return F.trim(_col(c)).try_cast("int")


def report_time(c: str | Column) -> Column:
    """Parse a report time as a zone-less timestamp; anything else gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(REPORT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def report_date(c: str | Column) -> Column:
    """Date of a parsed report time, NULL when the time is NULL."""
    return F.to_date(_col(c))


def file_date(c: str | Column) -> Column:
    """The date in a daily file name after 'ais-', letter case ignored."""
    day = F.regexp_extract(F.lower(_col(c)), FILE_DATE_PATTERN, 1)
    return F.when(day != "", day.try_cast("date"))


def missing(c: str | Column, is_double: bool) -> Column:
    """NULL, or NaN for a double column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def not_nan(c: str | Column) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
