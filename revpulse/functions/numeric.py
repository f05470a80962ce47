"""Exact rounding of ratios and the spike label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_up(num: Column, den: Column, digits: int,
                        scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` places.

    Computed in integer arithmetic from the non-negative integer numerator and
    positive denominator, so ties such as 23/40 round exactly as decimals do
    rather than as their binary approximation.  NULL when ``den`` is 0 or NULL.
    """
    factor = scale * 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    a = F.lit(2 * factor) * n + d
    b = F.lit(2) * d
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d > 0, q / F.lit(float(10 ** digits)))


def format_increase(latest: Column, prev: Column) -> Column:
    """'+N%' with N = (latest / prev - 1) * 100 rounded half to even."""
    pct = F.rint((latest.cast("double") / prev.cast("double") - F.lit(1.0))
                 * F.lit(100.0))
    return F.format_string("+%d%%", pct.cast("long"))
