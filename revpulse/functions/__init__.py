"""Column expressions shared by the operators; all run inside the JVM."""

from revpulse.functions.dates import month_label, utc_date, week_label, week_start
from revpulse.functions.numeric import format_increase, round_ratio_half_up
from revpulse.functions.text import (
    fold_ascii_lower,
    has_hangul,
    hangul_runs,
    link_review_id,
    parse_postdate,
    regex_tokens,
    strip_markup,
    trim_unicode,
)

__all__ = [
    "fold_ascii_lower", "format_increase", "hangul_runs", "has_hangul",
    "link_review_id", "month_label", "parse_postdate", "regex_tokens",
    "round_ratio_half_up", "strip_markup", "trim_unicode", "utc_date",
    "week_label", "week_start",
]
