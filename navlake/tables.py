"""Where a data folder keeps each table.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``nav_feed`` (input-topic records), ``nav_landed`` (the NAV table as landed),
``nav_rejects`` (error-topic records), ``nav_trackers`` (quotes of index trackers),
``nav_runs`` and ``nav_run_partitions`` (the NAV table's versions and their partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navlake.sources.feed import read_record_stream, read_records
from navlake.sources.table import read_error_records, read_nav_table

FEED = "nav_feed"
LANDED = "nav_landed"
REJECTS = "nav_rejects"
TRACKERS = "nav_trackers"
RUNS = "nav_runs"
RUN_PARTITIONS = "nav_run_partitions"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, FEED))


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_nav_table(spark, table_path(data_dir, LANDED))


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_error_records(spark, table_path(data_dir, REJECTS))


def stream_path(data_dir: str, table: str) -> str:
    """Where a stream finds a table, which may be one file or a folder of files.

    A stream takes a plain path for a folder and a pattern for either, so the last letter is
    written as a pattern that only this letter fits.
    """
    return f"{table_path(data_dir, table)[:-1]}[t]"


def stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A record table (``nav_feed`` or ``nav_rejects``) read as a stream."""
    return read_record_stream(spark, stream_path(data_dir, table), max_files_per_trigger=max_files_per_trigger)
