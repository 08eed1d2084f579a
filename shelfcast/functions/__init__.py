"""Column expressions shared by every job.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and need no Python at execution time.
"""

from shelfcast.functions.calendar import (
    iso_week,
    month_end,
    month_label,
    week_ending,
    weekday_name,
)
from shelfcast.functions.numbers import clip, safe_ratio, wape
from shelfcast.functions.parsing import (
    is_strict_iso_date_text,
    parse_iso_date,
    parse_money,
    parse_plain_decimal,
    parse_whole_number,
    strip_space,
)

__all__ = [
    "clip",
    "is_strict_iso_date_text",
    "iso_week",
    "month_end",
    "month_label",
    "parse_iso_date",
    "parse_money",
    "parse_plain_decimal",
    "parse_whole_number",
    "safe_ratio",
    "strip_space",
    "wape",
    "week_ending",
    "weekday_name",
]
