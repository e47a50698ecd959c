"""Queries that run the ingest and the streaming monitors end to end.

Each query writes to a fresh folder under the cluster's shared checkpoint
root (``spark.checkpoint.dir``), runs its stream until the available input
is processed, and returns the result read back from what the sinks wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake import tables
from navlake.functions.dates import utc_micros
from navlake.operators.dead_letter import error_records, unwrap_envelopes
from navlake.operators.republish import feed_messages
from navlake.operators.salvage import salvaged_quotes
from navlake.operators.validate import classify_records, rejected_records
from navlake.plans.error_reports import DEFAULT_EXTRA_QUOTE_KEYS, reason_counts, replayable_quotes
from navlake.plans.feed_reports import DAILY_CUTOVER, late_quotes
from navlake.schemas import DEFAULT_SOURCE_TAG, ERROR_TOPIC, INPUT_TOPIC, RECORD_SCHEMA, TABLE_COLUMNS
from navlake.sinks.error_topic import write_error_records
from navlake.sinks.feed_topic import read_messages, write_messages
from navlake.sinks.nav_table import append_partitioned, attach_table
from navlake.sources.feed import in_many_tasks
from navlake.sources.table import in_few_tasks, read_whole_table
from navlake.streaming import monitors
from navlake.streaming.ingest import IngestSettings, run_available, write_batch
from navlake.streaming.returns import ReturnsTable, run_refresh
from navlake.workspace import fresh_dir


def _table_name(work: str) -> str:
    return "nav_" + work.rsplit("-", 1)[-1]


def ingest_settings(spark: SparkSession, data_dir: str, name: str = "ingest", **kw) -> IngestSettings:
    """Ingest settings reading the data folder's feed, writing to a fresh work folder."""
    work = fresh_dir(spark, name)
    base = dict(
        source_path=tables.stream_path(data_dir, tables.FEED),
        table_path=f"{work}/table",
        error_path=f"{work}/errors",
        checkpoint=f"{work}/checkpoint",
        table_name=_table_name(work),
    )
    base.update(kw)
    return IngestSettings(**base)


def feed_record_read(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The input topic read as a stream from the start: every record once, unchanged."""
    work = fresh_dir(spark, "feed-read")
    q = (
        tables.stream(spark, data_dir, tables.FEED, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{work}/records")


def nav_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed as a stream into a named table; the table read back.

    The rows are read from the table's folder, whose partitions are
    discovered from the directory names in one parallel listing.
    """
    s = ingest_settings(spark, data_dir)
    run_available(spark, s)
    return read_whole_table(spark, s.table_path)


def nav_table_register(spark: SparkSession, data_dir: str, split: dt.datetime = dt.datetime(2024, 5, 1)) -> DataFrame:
    """Two appends through the named table, then the table read from a new session."""
    s = ingest_settings(spark, data_dir, name="register")
    recs = tables.feed(spark, data_dir)
    early = F.unix_micros("timestamp") < F.lit(utc_micros(split))
    write_batch(recs.where(early), 0, s)
    write_batch(recs.where(~early), 1, s)
    other = spark.newSession()
    attach_table(other, s.table_name, s.table_path)
    return in_few_tasks(other.table(s.table_name))


def error_topic_publish(
    spark: SparkSession,
    data_dir: str,
    topic: str = ERROR_TOPIC,
    source: str = DEFAULT_SOURCE_TAG,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Envelopes of rejected records written to the offline error topic, read back."""
    work = fresh_dir(spark, "errors")
    rej = rejected_records(classify_records(tables.feed(spark, data_dir)))
    write_error_records(error_records(rej, clock=clock, source=source, topic=topic), f"{work}/errors")
    return spark.read.schema("value string, topic string").parquet(f"{work}/errors").select("value", "topic")


def partitioned_quote_append(spark: SparkSession, data_dir: str, times: int = 2) -> DataFrame:
    """The landed rows appended ``times`` times to an empty partitioned path, read back."""
    work = fresh_dir(spark, "append")
    landed = tables.landed(spark, data_dir)
    for _ in range(times):
        append_partitioned(landed, f"{work}/table")
    return read_whole_table(spark, f"{work}/table")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, extra_quote_keys: Sequence[str] = DEFAULT_EXTRA_QUOTE_KEYS
) -> DataFrame:
    """Quotes recovered from the error topic, appended to a NAV table and read back."""
    work = fresh_dir(spark, "replay")
    rows = replayable_quotes(unwrap_envelopes(in_many_tasks(tables.rejects(spark, data_dir))), extra_quote_keys)
    append_partitioned(rows, f"{work}/table")
    return read_whole_table(spark, f"{work}/table")


def reject_quote_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good quotes of rejected messages, appended to a NAV table; each with its place in the error topic."""
    rows = salvaged_quotes(unwrap_envelopes(in_many_tasks(tables.rejects(spark, data_dir)))).checkpoint()
    append_partitioned(rows.select(*TABLE_COLUMNS), f"{fresh_dir(spark, 'salvage')}/table")
    return rows


def nav_topic_republish(
    spark: SparkSession,
    data_dir: str,
    topic: str = INPUT_TOPIC,
    time: str = "2024-07-01T00:00:00.000",
    source: str = "nav-republish",
    quotes_per_message: int = 12,
) -> DataFrame:
    """The stored table as messages of the input topic, written to its offline copy and read back."""
    path = f"{fresh_dir(spark, 'republish')}/topics"
    write_messages(feed_messages(tables.landed(spark, data_dir), time, source, quotes_per_message, topic), path)
    return read_messages(spark, path)


def _run_monitor(spark: SparkSession, name: str, agg: DataFrame, keys: Sequence[str], fold_every: int | None = 100) -> DataFrame:
    work = fresh_dir(spark, name)
    monitors.run_monitor(agg, f"{work}/current", f"{work}/checkpoint", keys, fold_every)
    return monitors.read_current(spark, f"{work}/current", keys)


def _classified_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_records(tables.stream(spark, data_dir, tables.FEED))


def feed_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, rejects and quotes per one-minute arrival window."""
    agg = monitors.window_counts(_classified_stream(spark, data_dir), "1 minute")
    out = _run_monitor(spark, "throughput", agg, ["window"])
    return out.select(F.col("window.start").alias("window_start"), "records", "rejected", "quotes")


def stream_reject_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected messages per hour of arrival."""
    agg = monitors.window_counts(_classified_stream(spark, data_dir), "1 hour")
    out = _run_monitor(spark, "reject-rate", agg, ["window"])
    return out.select(
        F.col("window.start").alias("window_start"),
        "records",
        "rejected",
        (F.col("rejected") / F.col("records")).alias("reject_share"),
    )


def stream_family_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quote counts per fund family and quote date."""
    agg = monitors.family_day_counts(_classified_stream(spark, data_dir))
    return _run_monitor(spark, "family-day", agg, ["Mutual_Fund_Family", "Date"])


def stream_latest_nav_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's newest usable NAV, in a table that every batch upserts by scheme."""
    agg = monitors.latest_nav_state(_classified_stream(spark, data_dir))
    return _run_monitor(spark, "latest-nav", agg, ["Scheme_Code"], fold_every=1)


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quotes with their first arrival, as the stream arrives."""
    agg = monitors.distinct_quotes(_classified_stream(spark, data_dir))
    return _run_monitor(spark, "dedup", agg, list(monitors.QUOTE_FIELDS), fold_every=None)


def nav_returns_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table's daily returns, kept current while the feed arrives as a stream."""
    work = fresh_dir(spark, "returns")
    returns = ReturnsTable(f"{work}/table")
    returns.create(tables.landed(spark, data_dir))
    run_refresh(tables.stream(spark, data_dir, tables.FEED), returns, f"{work}/checkpoint")
    return returns.read(spark)


def stream_error_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of the error topic per job instance and reason."""
    agg = reason_counts(unwrap_envelopes(tables.stream(spark, data_dir, tables.REJECTS)))
    return _run_monitor(spark, "error-reasons", agg, ["parseable", "source", "reason"])


def stream_late_quote_alerts(
    spark: SparkSession, data_dir: str, cutover: dt.datetime = DAILY_CUTOVER, lag_days: int = 2
) -> DataFrame:
    """Alerts for daily-feed quotes arriving more than ``lag_days`` late, each emitted once."""
    work = fresh_dir(spark, "late-alerts")
    alerts = late_quotes(_classified_stream(spark, data_dir), cutover, lag_days)
    q = (
        alerts.writeStream.format("parquet")
        .option("path", f"{work}/alerts")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{work}/alerts")
