"""Scalar column expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of an action before it is compared.
WHITESPACE = " \t\n\r\f\u000b"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_action(c: str | Column = "action") -> Column:
    """Action trimmed of white space and lower-cased, so 'VIEW ' and 'view' are the same."""
    return F.lower(F.btrim(col(c), F.lit(WHITESPACE)))


def is_view(c: str | Column = "action") -> Column:
    return clean_action(c) == F.lit("view")


def is_like(c: str | Column = "action") -> Column:
    return clean_action(c) == F.lit("like")


def ratio(num: str | Column, den: str | Column) -> Column:
    """Float division that gives NULL, not an error or infinity, for a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even, as NumPy does for floats (0.575 gives 0.57)."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def quarter_hour_start(ts: str | Column) -> Column:
    """Start of the 15-minute interval [hh:00, hh:15), ... holding ``ts``; zone-less in, zone-less out."""
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t) - F.minute(t) % 15, F.lit(0)
    )


def iso_week_monday(day: str | Column) -> Column:
    """The Monday that starts the ISO week of ``day``."""
    return F.next_day(F.date_sub(col(day), 7), "Mon")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both any day in their month)."""
    a, b = col(later), col(earlier)
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, floored (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", col(start), col(end))


def weekday_name(ts: str | Column) -> Column:
    """English full weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(col(ts), "EEEE")


def days_in_month(day: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(day)))


def truncated_percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole truncated toward zero (both non-negative counts), as an int."""
    x = col(part).cast("long") * F.lit(100)
    w = col(whole).cast("long")
    return ((x - F.pmod(x, w)) / w).cast("int")
