"""Table-safe column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def sanitize_name(name: str) -> str:
    """Replace each run of non-word characters with one underscore.

    Case and existing underscores are kept and the ends are not trimmed:
    ``ISIN Div Payout/ISIN Growth`` gives ``ISIN_Div_Payout_ISIN_Growth``.
    """
    return re.sub(NON_WORD_RUN, "_", name)


def sanitize_name_col(col: str | Column) -> Column:
    """The same rule as :func:`sanitize_name`, as a column expression."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, NON_WORD_RUN, "_")


class ColumnNameCollision(ValueError):
    """Two column names clean to the same name."""


def sanitized_names(names: Iterable[str]) -> list[str]:
    """Clean every name; raise :class:`ColumnNameCollision` on a clash."""
    names = list(names)
    out = [sanitize_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, clean in zip(names, out):
        if clean in seen:
            raise ColumnNameCollision(f"columns {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
    return out


def sanitize_columns(df):
    """Rename every top-level column of ``df`` with one projection."""
    return df.toDF(*sanitized_names(df.columns))
