"""Strict parsers and text cleaners, all built from JVM-side expressions.

Every parser here returns NULL for text it does not accept instead of raising,
so the same code behaves identically whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Exactly four digits, a dash, two digits, a dash, two digits; nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_INT_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: ColumnOrName) -> Column:
    """Date of text that is exactly ``YYYY-MM-DD`` and a real calendar date.

    ``2019-3-7``, ``03/07/2019``, `` 2019-03-07`` and ``2021-02-30`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def iso_date_text(c: ColumnOrName) -> Column:
    """True when the text has the ``YYYY-MM-DD`` shape (calendar not checked)."""
    return _col(c).rlike(ISO_DATE_PATTERN)


def plain_int(c: ColumnOrName, to: str = "int") -> Column:
    """Integer of text that is an optional minus sign and digits only.

    ``1,234``, ``N/A``, ``12.7`` and padded text give NULL, as do values
    outside the target type's range.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT_PATTERN), c.try_cast(to))


def digits_int(c: ColumnOrName, to: str = "bigint") -> Column:
    """Integer of text made of digits only (identifier lists use this)."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast(to))


def float32_round1(c: ColumnOrName) -> Column:
    """Rate text read as a 32-bit float, rounded half up to one decimal at
    float precision, then widened to the double nearest that decimal.

    ``6.45`` is stored as a float slightly below 6.45, so it becomes 6.4;
    ``2.25`` is exact in binary and becomes 2.3.  Non-numeric text is NULL, as
    are infinities.
    """
    return F.round(_col(c).try_cast("float"), 1).try_cast("decimal(38,1)").cast("double")


def county_stripped(c: ColumnOrName) -> Column:
    """Removes every literal `` County`` from a county name.

    ``Parish``, ``Borough`` and ``Census Area`` stay, as in the production
    tables.
    """
    return F.replace(_col(c), F.lit(" County"), F.lit(""))


def trim_ws(c: ColumnOrName) -> Column:
    """Trims white space of any kind (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def name_key(c: ColumnOrName) -> Column:
    """Matching key for a person's name: trimmed, inner white-space runs
    collapsed to one space, lower-cased by Unicode rules."""
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | \z", ""))


def utc_date(c: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def monday_of(d: ColumnOrName) -> Column:
    """Monday starting the ISO week of a date."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
