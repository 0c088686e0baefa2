"""Scalar column helpers.

Each helper returns a ``Column`` made only of built-in functions, so it stays
inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that CSV exports use for a missing value; such a field loads as NULL.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(c: str | Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 text, untrimmed and case-sensitive; NULL stays NULL."""
    return F.md5(_col(c))


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into NULL so that sums skip it instead of becoming NaN."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def null_missing_tokens(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL for an empty field or one of the missing-value tokens; other text unchanged."""
    x = _col(c)
    return F.when((x != F.lit("")) & ~x.isin(*tokens), x)


def trimmed_length(c: str | Column) -> Column:
    """Characters (code points) after dropping trailing spaces only.

    Warehouse text limits ignore trailing padding but count leading spaces.
    """
    return F.length(F.rtrim(_col(c)))


def day_of(c: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone (UTC for every job)."""
    return F.to_date(_col(c))


def month_of(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_of(c: str | Column) -> Column:
    """Timestamp truncated to the whole hour."""
    return F.date_trunc("hour", _col(c))


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date (start of its ISO week)."""
    return F.trunc(_col(c), "week")


# The white-space characters stripped from both ends of text: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: str | Column) -> Column:
    """Text with surrounding white space removed (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def level_key(c: str | Column) -> Column:
    """Level text with surrounding white space removed and upper-cased; NULL stays NULL."""
    return F.upper(strip_ws(c))
