"""How many rows at a time Python workers get."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Within this context the jobs of the session send Python workers no more than ``rows`` rows at a time.

    Whole texts are large rows, and every batch exists several times on its way, so
    the usual 10,000 cost each task hundreds of megabytes.  Results are the same.
    """
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)
