"""Prices stored as text, read as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with at most one decimal point and at least one digit; no sign,
# spaces or exponent.
PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The same with an optional leading minus sign.
SIGNED_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def usable_nav(col: str | Column) -> Column:
    """The NAV as a double when it is a plain decimal number above 0, else NULL."""
    c = _c(col)
    v = c.try_cast("double")
    return F.when(c.rlike(PLAIN_DECIMAL) & (v > 0), v)


def is_bad_nav(col: str | Column) -> Column:
    """True when the NAV text is null or not a plain decimal number above 0."""
    return usable_nav(col).isNull()


def price_decimal(col: str | Column) -> Column:
    """Text price as decimal(18,4), rounded half away from zero; NULL if not a number."""
    c = _c(col)
    return F.when(c.rlike(SIGNED_DECIMAL), c.try_cast("decimal(18,4)"))
