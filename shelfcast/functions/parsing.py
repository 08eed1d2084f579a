"""Lenient parsing of the text columns of a sales extract.

The extract stores dates, quantities and money as text. A value either parses
by a strict rule or becomes NULL; nothing raises, so one bad line never stops a
load. The strict loader uses ``is_strict_iso_date_text`` to refuse a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a value before parsing: space, tab, CR, LF, form feed, vertical tab.
EDGE_SPACE_CHARS = " \t\r\n\f\v"
# A calendar date written yyyy-MM-dd with a four-digit year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits, optional fraction, no grouping.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain decimal number whose fraction, if any, is zero.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed text as a DATE when it is a real yyyy-MM-dd calendar date, else NULL."""
    text = strip_space(c)
    # The pattern fixes the layout; the cast rejects impossible days (2023-02-30).
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_strict_iso_date_text(c: Column | str) -> Column:
    """True when the text, untrimmed, is a real yyyy-MM-dd date; NULL input gives NULL."""
    text = _col(c)
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(
            text.rlike(ISO_DATE_PATTERN) & text.try_cast("date").isNotNull(),
            F.lit(False),
        )
    )


def parse_plain_decimal(c: Column | str) -> Column:
    """Trimmed text as DECIMAL(38,10) when it is a plain decimal number, else NULL."""
    text = strip_space(c)
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("decimal(38,10)")
    )


def parse_whole_number(c: Column | str) -> Column:
    """Plain decimal text as BIGINT when it has no fractional part ('2.0' is 2), else NULL."""
    text = strip_space(c)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_money(c: Column | str) -> Column:
    """Plain decimal text rounded half away from zero to cents, as DECIMAL(18,2).

    Three decimals decide the rounding; more would first be rounded themselves.
    """
    text = strip_space(c)
    point = F.instr(text, ".")
    return F.round(parse_plain_decimal(F.when(point > 0, F.substring(text, F.lit(1), point + 3)).otherwise(text)), 2).try_cast("decimal(18,2)")
