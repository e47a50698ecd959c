"""Splits and bounded samples by hash, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """crc32 of the doc_id's text modulo ``folds``; a null doc_id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def even_sample(rows: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` of ``rows``, chosen by the hash of doc_id, or all of them if there are fewer."""
    share = most_rows / max(most_rows, rows.count())
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
