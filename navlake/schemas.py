"""Wire formats and table layout of the NAV feed.

A *record* is one message of the input topic, a *message* is the JSON text in
its value, and a *quote* is one element of the message's payload array.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a streaming topic source; the offline file copy of a topic uses
# the same seven columns.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The keys a message may hold at each level; anything else is an unknown field.
ROOT_KEYS = ("metadata", "body")
METADATA_KEYS = ("time", "source")
BODY_KEYS = ("payload",)

# The eleven keys of a quote, in wire order.
QUOTE_KEYS = (
    "Scheme Code",
    "Scheme Name",
    "ISIN Div Payout/ISIN Growth",
    "ISIN Div Reinvestment",
    "Net Asset Value",
    "Scheme Type",
    "Scheme Category",
    "Repurchase Price",
    "Sale Price",
    "Date",
    "Mutual Fund Family",
)

# Table column for each quote key: runs of non-word characters become "_".
QUOTE_COLUMNS = (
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

PARTITION_COLUMNS = ("Mutual_Fund_Family", "Year", "Month", "Day")

# The NAV table: the eleven quote fields (Date parsed) plus the date parts.
TABLE_SCHEMA = T.StructType(
    [T.StructField("Scheme_Code", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in QUOTE_COLUMNS[1:9]]
    + [
        T.StructField("Date", T.DateType()),
        T.StructField("Mutual_Fund_Family", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
    ]
)
TABLE_COLUMNS = tuple(f.name for f in TABLE_SCHEMA.fields)

# Identity of a quote within the feed, kept by the replay-safe ingest.
QUOTE_IDENTITY_SCHEMA = T.StructType(
    [
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("quote_pos", T.IntegerType()),
    ]
)

# Reason codes of rejected records, in the order they are tested.
REASONS = (
    "null_value",
    "malformed_json",
    "unknown_field",
    "type_mismatch",
    "missing_payload",
    "null_element",
)

INPUT_TOPIC = "mf_nav_in"
ERROR_TOPIC = "mf_nav_errors"
DEFAULT_SOURCE_TAG = "nav-ingest"
QUOTE_DATE_FORMAT = "dd-MMM-yyyy"
ENVELOPE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
