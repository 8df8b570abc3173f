"""Column expressions shared by the analyses.

All of these build Catalyst expressions, so they run inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers written as text: an optional sign followed by ASCII digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c) -> Column:
    """Read a count held as text as a 64-bit whole number.

    Spaces around the number are ignored, blank text counts as 0, and text
    that is not an optional sign followed by digits (or overflows 64 bits)
    becomes NULL instead of aborting the query.  NULL stays NULL.
    Numeric input is passed through as a 64-bit integer.
    """
    c = _col(c)
    trimmed = F.trim(c.cast("string"))
    return (F.when(trimmed == "", F.lit(0).cast("long"))
            .when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast("long"))
            .otherwise(F.lit(None).cast("long")))


def is_readable_count(c) -> Column:
    """True when ``c`` is NULL, blank or a signed whole number after trimming."""
    c = _col(c)
    trimmed = F.trim(c)
    return c.isNull() | (trimmed == "") | trimmed.rlike(WHOLE_NUMBER_PATTERN)


def percent(numerator, denominator) -> Column:
    """numerator / denominator * 100 as a double; NULL when the divisor is 0.

    The division is done first and then scaled, in floating point.
    """
    return F.try_divide(_col(numerator).cast("double"),
                        _col(denominator).cast("double")) * F.lit(100.0)


def date_only(c) -> Column:
    """Calendar date of a timestamp without a time-zone shift."""
    return F.to_date(_col(c))


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def date_literal(text: str) -> Column:
    """An ISO date string as a DATE literal."""
    return F.lit(_dt.date.fromisoformat(text))


def split_first(c, sep: str = ","):
    """Split text at the first ``sep``.

    Returns (before, after).  The part after keeps its leading spaces and any
    later separators.  Without a separator the whole text is the first part
    and the second part is NULL; NULL input gives two NULLs.
    """
    parts = F.split(_col(c), F.lit(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def part_from_right(c, n: int, max_parts: int = 4) -> Column:
    """The n-th dot-separated part of ``c`` counted from the right.

    A missing or empty part is NULL, and text with more than ``max_parts``
    parts yields NULL for every position.
    """
    parts = F.split(_col(c), r"[.]")
    picked = F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
    return F.when(F.size(parts) <= max_parts, picked)


def owner_address_parts(c):
    """(street, city, state) of an owner address written 'street, city, ST'.

    Commas are turned into dots and parts are taken from the right, so dots
    already present also separate parts.
    """
    dotted = F.replace(_col(c), F.lit(","), F.lit("."))
    return (part_from_right(dotted, 3), part_from_right(dotted, 2),
            part_from_right(dotted, 1))


def recode(c, mapping: dict) -> Column:
    """Replace exact values by ``mapping``; other values and NULL pass through."""
    c = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def bucket_label(value, edges_and_labels, default: str) -> Column:
    """First matching ``(condition, label)`` wins; NULL conditions fall through."""
    expr = None
    for cond, label in edges_and_labels:
        expr = (F.when(cond, F.lit(label)) if expr is None
                else expr.when(cond, F.lit(label)))
    return expr.otherwise(F.lit(default))


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def week_start(c) -> Column:
    """The Monday on or before a date."""
    return F.to_date(F.date_trunc("week", _col(c)))
