"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def week_label(d: Column | str) -> Column:
    """Monday-based ``yyyy-Www`` label of a date.

    Week number is floor((day of year + 6 - weekday) / 7) with Monday = 0, so
    days before the year's first Monday fall in W00 and a week is split at
    New Year.
    """
    d = _col(d)
    num = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7))
    return F.format_string("%04d-W%02d", F.year(d), num.cast("int"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))
