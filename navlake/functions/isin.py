"""ISIN format and check-digit validation as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two upper-case letters, nine upper-case letters or digits, one digit.
ISIN_SHAPE = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def isin_well_formed(col: str) -> Column:
    """True when the text has the ISIN shape (NULL text gives false)."""
    return F.coalesce(F.col(col).rlike(ISIN_SHAPE), F.lit(False))


def _digit_string_sql(col: str) -> str:
    # Letters become 10..35 (A=10), digits stay as they are.
    return (
        f"array_join(transform(split(substr(`{col}`, 1, 11), ''), "
        "ch -> CASE WHEN ch RLIKE '[A-Z]' THEN CAST(ascii(ch) - 55 AS STRING) ELSE ch END), '')"
    )


def isin_check_digit(col: str) -> Column:
    """The standard check digit of the first eleven characters of ``col``.

    In the digit string, every other digit starting from the rightmost one
    is doubled (products above 9 reduced by 9); the check digit brings the
    digit sum to a multiple of 10.
    """
    rev = f"reverse({_digit_string_sql(col)})"
    d = "CAST(substr(r, i + 1, 1) AS INT)"
    total = (
        f"aggregate(sequence(0, length(r) - 1), 0, (acc, i) -> acc + "
        f"CASE WHEN i % 2 = 0 THEN CASE WHEN 2 * {d} > 9 THEN 2 * {d} - 9 ELSE 2 * {d} END ELSE {d} END)"
    )
    # Bind the reversed digit string once through a one-element transform.
    return F.expr(f"element_at(transform(array({rev}), r -> (10 - {total} % 10) % 10), 1)")


def isin_check_ok(col: str) -> Column:
    """Well formed and the last digit equals the check digit."""
    return isin_well_formed(col) & F.coalesce(
        F.substring(F.col(col), 12, 1).cast("int") == isin_check_digit(col), F.lit(False)
    )
