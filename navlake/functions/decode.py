"""Record value decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: str | Column) -> Column:
    """Binary as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    Nothing else changes (no trimming or normalisation) and NULL stays NULL.
    Unlike ``decode``, this never fails on bad bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
