"""Quote date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from navlake.schemas import QUOTE_DATE_FORMAT

# A two-digit day, a three-letter month, a four-digit year, nothing around it.
QUOTE_DATE_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"


def parse_quote_date(col: str | Column) -> Column:
    """Parse ``dd-MMM-yyyy`` text (month in any case) into a date.

    Text of any other shape or naming no real day gives NULL instead of an
    error, so one bad date never fails a batch.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(QUOTE_DATE_SHAPE), F.try_to_date(c, QUOTE_DATE_FORMAT))


def date_parts(date_col: str | Column) -> dict[str, Column]:
    """Integer Year, Month and Day of a date column (NULL when it is NULL)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return {"Year": F.year(d).cast("int"), "Month": F.month(d).cast("int"), "Day": F.dayofmonth(d).cast("int")}


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(t) / _MICROS_PER_DAY).cast("int"))


def utc_micros(instant) -> int:
    """Microseconds since the epoch of a naive-UTC or aware ``datetime``."""
    import datetime as dt

    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
