"""Cleaning and strict typing of raw export text.

Exports spell a blank value ``--``, ``-`` or empty, and carry a few unparsable
numbers and dates. Typing is strict and never throws under ANSI mode: a value that
is not exactly of the expected form becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field spellings of "no value" in the ticket export.
TICKET_BLANKS = ("--", "-", "")

_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A-?[0-9]+\z"
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str, blanks=TICKET_BLANKS) -> Column:
    """NULL when the whole value is one of ``blanks``; otherwise the value as is."""
    c = col_of(c)
    return F.when(~c.isin(*blanks), c)


def is_digits(c: Column | str) -> Column:
    """TRUE when the value is one or more ASCII digits; FALSE for NULL."""
    return F.coalesce(col_of(c).rlike(_DIGITS), F.lit(False))


def digits_to_long(c: Column | str) -> Column:
    """ASCII digits as a bigint, else NULL (also NULL on overflow)."""
    c = col_of(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("long"))


def strict_int(c: Column | str) -> Column:
    """An optional minus sign and ASCII digits as an int, else NULL ('3.0', ' 4', 'P3')."""
    c = col_of(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def strict_datetime(c: Column | str) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' value as timestamp_ntz, else NULL.

    The form is checked first, so partial or padded text never parses; the cast then
    rejects impossible calendar values such as 2026-02-30 or 25:61.
    """
    c = col_of(c)
    return F.when(c.rlike(_DATETIME), c.try_cast("timestamp_ntz"))


def to_number(c: Column | str) -> Column:
    """A decimal number written with optional thousands commas as double, else NULL.

    The form is checked first: a cast alone also takes ``NaN``, ``Infinity`` and ``1d``.
    """
    plain = F.replace(col_of(c), F.lit(","), F.lit(""))
    return F.when(plain.rlike(_DECIMAL), plain.try_cast("double"))


def as_timestamp(c: Column | str) -> Column:
    """A zone-less landing time as a session-zone timestamp (sessions run in UTC)."""
    return col_of(c).cast("timestamp")
