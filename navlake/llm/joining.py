"""Joining whole documents with small facts about some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows without a doc_id are ordered after all others.
LAST_ID = (1 << 63) - 1

BROADCAST_BYTES = 32 << 20


def ordered_id() -> Column:
    """The doc_id as a key that is never null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))


def plain_id(column: str) -> Column:
    """Undo ``ordered_id``."""
    return F.nullif(F.col(column), F.lit(LAST_ID))


def join_facts(documents: DataFrame, facts: DataFrame, on: list[str], how: str, bytes_per_row: Column | int = 40) -> DataFrame:
    """Join ``documents`` with ``facts``, which should be a checkpointed table with unique keys.

    The facts are measured first.  Up to BROADCAST_BYTES they go to every
    executor, so the texts stay where they are; beyond that both sides are
    shuffled by the key.  The result is the same either way.
    """
    size = facts.agg(F.sum(F.lit(bytes_per_row) if isinstance(bytes_per_row, int) else bytes_per_row)).first()[0] or 0
    return documents.join(F.broadcast(facts) if size <= BROADCAST_BYTES else facts, on, how)
