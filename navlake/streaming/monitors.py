"""Running aggregates over the feed and the error topic.

Each monitor is a streaming aggregation in *update* mode with no watermark:
no record is ever dropped as late, and every micro-batch emits only the keys
it changed, which ``current_rows`` keeps.  State lives in the query checkpoint; on a cluster the RocksDB state
store keeps it off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.functions.prices import usable_nav
from navlake.functions.dates import parse_quote_date
from navlake.operators.shape import to_table_rows
from navlake.operators.validate import accepted_quotes
from navlake.streaming.current_rows import CurrentRows


def run_monitor(
    agg: DataFrame,
    out_path: str,
    checkpoint: str,
    keys: Sequence[str],
    fold_every: int | None = 100,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Run a streaming aggregation and keep its current rows, one per key, under ``out_path``.

    ``fold_every`` is the number of batches between snapshots.  With 1 each
    batch upserts the table by key; with None the log is never folded, which
    suits rows that are written once and do not change.
    """
    rows = CurrentRows(out_path, keys, fold_every)
    w = agg.writeStream.outputMode("update").foreachBatch(rows.write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def read_current(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """Current row of every key that a monitor has written under ``out_path``."""
    return CurrentRows(out_path, keys).read(spark)


def window_counts(classified: DataFrame, duration: str) -> DataFrame:
    """Records, rejects and quotes per tumbling window of arrival time."""
    rejected = F.col("reason").isNotNull()
    return classified.groupBy(F.window("timestamp", duration)).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(rejected).alias("rejected"),
        F.coalesce(F.sum(F.col("n_quotes").cast("long")), F.lit(0)).alias("quotes"),
    )


def family_day_counts(classified: DataFrame) -> DataFrame:
    """Ingested quotes per (family, quote date), as the table would store them."""
    rows = to_table_rows(accepted_quotes(classified))
    return rows.groupBy("Mutual_Fund_Family", "Date").agg(F.count(F.lit(1)).alias("quotes"))


def latest_nav_state(classified: DataFrame) -> DataFrame:
    """Per scheme, the newest usable quote: latest date, then latest arrival."""
    q = accepted_quotes(classified, id_columns=("partition", "offset", "timestamp"))
    u = q.select(
        "Scheme_Code",
        parse_quote_date("Date").alias("Date"),
        usable_nav("Net_Asset_Value").alias("nav"),
        "timestamp",
        "partition",
        "offset",
        "pos",
    ).where((F.col("Scheme_Code") != 0) & F.col("Date").isNotNull() & F.col("nav").isNotNull())
    best = F.max(F.struct("Date", "timestamp", "partition", "offset", "pos", "nav"))
    return u.groupBy("Scheme_Code").agg(best.alias("best")).select(
        "Scheme_Code", F.col("best.Date").alias("Date"), F.col("best.nav").alias("nav")
    )


QUOTE_FIELDS = (
    "Scheme_Code",
    "Scheme_Name",
    "ISIN_Div_Payout_ISIN_Growth",
    "ISIN_Div_Reinvestment",
    "Net_Asset_Value",
    "Scheme_Type",
    "Scheme_Category",
    "Repurchase_Price",
    "Sale_Price",
    "Date",
    "Mutual_Fund_Family",
)


def distinct_quotes(classified: DataFrame) -> DataFrame:
    """Each distinct quote (all 11 fields, nulls equal) with its first arrival.

    On a stream a quote is emitted once, when it first appears.  Repetitions
    emit nothing, unless one carries an earlier arrival time than all before it.
    """
    q = accepted_quotes(classified, id_columns=("timestamp",)).withColumn("batch_time", F.current_timestamp())
    first = F.min(F.struct(F.col("timestamp").isNull().alias("unknown"), "timestamp", "batch_time")).alias("first")
    new = q.groupBy(*QUOTE_FIELDS).agg(first).where(F.col("first.batch_time") == F.current_timestamp())
    return new.select(*QUOTE_FIELDS, F.col("first.timestamp").alias("first_arrival"))
