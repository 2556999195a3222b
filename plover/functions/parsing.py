"""Parsing dirty text into typed values, as column expressions.

All functions return Spark ``Column`` objects built from JVM-side functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day, optionally followed by one space and a wall-clock time.
DAY_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
DAY_ONLY_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove outer white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_label(c: str | Column) -> Column:
    """Label text without outer white space, lower-cased."""
    return F.lower(strip_ws(c))


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes SQL NULL."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def parse_year(c: str | Column) -> Column:
    """Year typed as text: stripped, read as a number, kept if whole.

    ``' 1999'`` and ``'1999.0'`` give 1999; ``'n/a'``, ``'1999.5'`` and null
    give null.
    """
    text = strip_ws(c)
    value = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), text.try_cast("double"))
    return F.when(F.floor(value) == value, value.try_cast("int"))


def parse_day(c: str | Column, allow_time: bool = True) -> Column:
    """ISO calendar day from text, or null.

    Accepts ``YYYY-MM-DD`` (and, with ``allow_time``, a following space and
    ``HH:MM:SS``) naming a real calendar day; ``'2021-02-30'``, ``'unknown'``,
    empty text and null give null.
    """
    text = _col(c)
    pattern = DAY_TEXT if allow_time else DAY_ONLY_TEXT
    return F.when(text.rlike(pattern),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
