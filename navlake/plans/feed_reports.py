"""Batch reports over the input topic's records.

Every report reads the records once and parses each message once (see
:func:`navlake.operators.validate.classify_records`); grouping reports use
partial (map-side) aggregation so a hot producer key or partition costs one
pre-aggregated row per task in the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake import tables
from navlake.functions.dates import parse_quote_date, utc_date, utc_micros
from navlake.functions.decode import decode_utf8
from navlake.functions.names import sanitize_name_col
from navlake.functions.prices import usable_nav
from navlake.operators.dead_letter import error_records
from navlake.operators.restatements import restated_valuations
from navlake.operators.validate import accepted_quotes, classify_records, quote_objects, rejected_records
from navlake.operators.timeseries import daily_nav
from navlake.schemas import DEFAULT_SOURCE_TAG, METADATA_KEYS, QUOTE_KEYS, ROOT_KEYS, BODY_KEYS

# Arrival instant from which the feed carries daily quotes rather than history.
DAILY_CUTOVER = dt.datetime(2024, 4, 1, 1, 0, 0)


def feed_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return tables.feed(spark, data_dir).select("partition", "offset", decode_utf8("value").alias("text"))


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's outcome: NULL reason when accepted, else one reason code."""
    return classify_records(tables.feed(spark, data_dir)).select("partition", "offset", "reason", "n_quotes")


def message_json_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per quote of every accepted record."""
    return accepted_quotes(classify_records(tables.feed(spark, data_dir)))


def rejected_message_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with their raw text and reason code."""
    return rejected_records(classify_records(tables.feed(spark, data_dir)))


def error_envelope_build(
    spark: SparkSession,
    data_dir: str,
    clock: dt.datetime | None = None,
    source: str = DEFAULT_SOURCE_TAG,
) -> DataFrame:
    """The error envelope of each rejected record."""
    rej = rejected_records(classify_records(tables.feed(spark, data_dir)))
    return error_records(rej, clock=clock, source=source).select(
        "partition", "offset", F.col("value").alias("envelope")
    )


def column_name_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote key seen in the feed with its table-safe column name.

    ``collides`` flags keys whose cleaned names clash with another key's.
    """
    keys = (
        quote_objects(tables.feed(spark, data_dir))
        .select(F.explode("quote_keys").alias("keys"))
        .select(F.explode("keys").alias("quote_key"))
        .groupBy("quote_key")
        .agg(F.count(F.lit(1)).alias("quotes"))
        .withColumn("column_name", sanitize_name_col("quote_key"))
    )
    # Distinct keys are few; the clash check is a small grouped count.
    clashes = keys.groupBy("column_name").agg((F.count(F.lit(1)) > 1).alias("collides"))
    return keys.join(clashes, "column_name").select("quote_key", "column_name", "quotes", "collides")


def quote_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of accepted quotes, parsed, with its quote count."""
    q = message_json_bind(spark, data_dir)
    counted = q.where(F.col("Date").isNotNull()).groupBy(F.col("Date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("quotes")
    )
    d = parse_quote_date("date_text")
    return counted.select(
        "date_text",
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        "quotes",
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input partition: records read, accepted, rejected and quotes written."""
    c = classify_records(tables.feed(spark, data_dir))
    acc = F.col("reason").isNull()
    return c.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(acc).alias("accepted"),
        F.count_if(~acc).alias("rejected"),
        F.count_if(acc & (F.col("n_quotes") == 0)).alias("empty_payload"),
        F.coalesce(F.sum(F.col("n_quotes").cast("long")), F.lit(0)).alias("quotes"),
    )


def source_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upstream fetcher (``metadata.source``): records, outcomes, quotes."""
    c = classify_records(tables.feed(spark, data_dir))
    acc = F.col("reason").isNull()
    return c.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(acc).alias("accepted"),
        F.count_if(~acc).alias("rejected"),
        F.coalesce(F.sum(F.col("n_quotes").cast("long")), F.lit(0)).alias("quotes"),
    )


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the strict schema does not know, per nesting level, with record counts."""
    o = quote_objects(tables.feed(spark, data_dir))

    def unknown(keys_col, allowed):
        return F.array_except(F.coalesce(keys_col, F.array().cast("array<string>")), F.array(*map(F.lit, allowed)))

    quote_keys = F.flatten(F.coalesce(F.col("quote_keys"), F.array().cast("array<array<string>>")))
    per_record = o.select(
        F.array_distinct(
            F.concat(
                F.transform(unknown(F.col("root_keys"), ROOT_KEYS), lambda k: F.struct(F.lit("root").alias("level"), k.alias("key"))),
                F.transform(
                    unknown(F.col("metadata_keys"), METADATA_KEYS),
                    lambda k: F.struct(F.lit("metadata").alias("level"), k.alias("key")),
                ),
                F.transform(unknown(F.col("body_keys"), BODY_KEYS), lambda k: F.struct(F.lit("body").alias("level"), k.alias("key"))),
                F.transform(unknown(quote_keys, QUOTE_KEYS), lambda k: F.struct(F.lit("quote").alias("level"), k.alias("key"))),
            )
        ).alias("found")
    )
    return (
        per_record.select(F.inline("found"))
        .groupBy("level", "key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once: first arrival, copies, last arrival.

    Two passes keep the shuffle small: records are first grouped by a 64-bit
    hash and length of their value (16 bytes per record), and only records
    whose fingerprint repeats are shuffled with their full bytes and grouped
    exactly.
    """
    rec = tables.feed(spark, data_dir).where(F.col("value").isNotNull())
    fp = rec.select("partition", "offset", "timestamp", "value",
                    F.xxhash64("value").alias("h"), F.length("value").alias("n"))
    repeated = fp.groupBy("h", "n").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("h", "n")
    candidates = fp.join(repeated, ["h", "n"], "left_semi")
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        candidates.groupBy("value")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_timestamp"))
        .where("copies > 1")
        .select(
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "copies",
            "last_timestamp",
        )
    )


def late_quotes(classified: DataFrame, cutover: dt.datetime = DAILY_CUTOVER, lag_days: int = 2) -> DataFrame:
    """Accepted quotes of the daily feed that arrived more than ``lag_days`` after their date."""
    q = accepted_quotes(classified, id_columns=("partition", "offset", "timestamp"))
    d = parse_quote_date("Date")
    lag = F.datediff(utc_date("timestamp"), d)
    return (
        q.select("partition", "offset", "pos", "Scheme_Code", d.alias("quote_date"),
                 F.col("timestamp").alias("arrival"), lag.alias("lag_days"))
        .where((F.unix_micros("arrival") >= F.lit(utc_micros(cutover))) & (F.col("lag_days") > lag_days))
    )


def late_quote_report(
    spark: SparkSession, data_dir: str, cutover: dt.datetime = DAILY_CUTOVER, lag_days: int = 2
) -> DataFrame:
    """Quotes that arrived days after their quote date, landing in published partitions."""
    return late_quotes(classify_records(tables.feed(spark, data_dir)), cutover, lag_days)


def feed_arrival_lag_by_family(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per family and arrival day (UTC): accepted quotes with a parsed date, and their lag.

    ``lag_days`` is the arrival date minus the quote date.  The median uses a
    fixed-memory sketch because the history load puts most quotes of a family
    into one arrival day; ``max_lag_days`` and ``late_quotes`` (lag above two
    days) are exact.
    """
    q = accepted_quotes(classify_records(tables.feed(spark, data_dir)), id_columns=("timestamp",))
    d = parse_quote_date("Date")
    lag = F.datediff(utc_date("timestamp"), d)
    rows = q.select(
        F.when(F.col("Mutual_Fund_Family") != "", F.col("Mutual_Fund_Family")).alias("Mutual_Fund_Family"),
        utc_date("timestamp").alias("arrival_date"),
        lag.alias("lag_days"),
    ).where(F.col("lag_days").isNotNull())
    return rows.groupBy("Mutual_Fund_Family", "arrival_date").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > 2).alias("late_quotes"),
    )


def feed_key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How records spread over producer keys and topic partitions."""
    rec = tables.feed(spark, data_dir)
    per_key = rec.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("partition").alias("partitions")
    ).checkpoint()
    total = F.lit(per_key.agg(F.sum("records")).first()[0])
    return per_key.select(
        decode_utf8("key").alias("key_text"),
        "records",
        (F.col("records") / total).alias("share"),
        "partitions",
    )


def latest_feed_quotes(classified: DataFrame) -> DataFrame:
    """Per (scheme, date), the usable NAV of the latest-arriving feed quote."""
    q = accepted_quotes(classified, id_columns=("partition", "offset", "timestamp"))
    u = q.select(
        "Scheme_Code",
        parse_quote_date("Date").alias("Date"),
        usable_nav("Net_Asset_Value").alias("nav"),
        F.struct("timestamp", "partition", "offset", "pos").alias("arrival_order"),
    ).where((F.col("Scheme_Code") != 0) & F.col("Date").isNotNull() & F.col("nav").isNotNull())
    # Usable rows sharing a key first collapse per record batch order.
    return u.groupBy("Scheme_Code", "Date").agg(F.max_by("nav", "arrival_order").alias("feed_nav"))


def nav_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAVs the feed revised against the stored table, per scheme and date."""
    feed_navs = latest_feed_quotes(classify_records(tables.feed(spark, data_dir)))
    landed = daily_nav(tables.landed(spark, data_dir)).withColumnRenamed("nav", "landed_nav")
    return (
        landed.join(feed_navs, ["Scheme_Code", "Date"])
        .where(F.col("landed_nav") != F.col("feed_nav"))
        .select("Scheme_Code", "Date", "landed_nav", "feed_nav", (F.col("feed_nav") - F.col("landed_nav")).alias("diff"))
    )


def valuation_restatements(spark: SparkSession, data_dir: str, first_date: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Evenings on which a scheme's newest known NAV was not the one that late or revised quotes give today."""
    arrival = ("timestamp", "partition", "offset")
    quotes = accepted_quotes(classify_records(tables.feed(spark, data_dir)), id_columns=arrival)
    dated = quotes.select("Scheme_Code", parse_quote_date("Date").alias("Date"), usable_nav("Net_Asset_Value").alias("nav"), *arrival, "pos")
    return restated_valuations(dated.where("Scheme_Code != 0 AND Date IS NOT NULL AND nav IS NOT NULL"), first_date)


# Reference SQL (DuckDB, tables as views under their names) for the reports
# above that need no JSON parsing.
FEED_KEY_SKEW_REPORT_SQL = r"""
SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text,
       count(*) AS records,
       count(*) / (SELECT count(*) FROM nav_feed) AS share,
       count(DISTINCT "partition") AS partitions
FROM nav_feed GROUP BY key"""

DUPLICATE_MESSAGE_REPORT_SQL = r"""
SELECT arg_min("partition", (timestamp, "partition", "offset")) AS first_partition,
       arg_min("offset", (timestamp, "partition", "offset")) AS first_offset,
       count(*) AS copies, max(timestamp) AS last_timestamp
FROM nav_feed WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"""
