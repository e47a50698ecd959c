"""Classification of feed records and the split into quotes and rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.decode import decode_utf8
from navlake.functions.message import ParsedMessage
from navlake.schemas import QUOTE_COLUMNS

RECORD_ID_COLUMNS = ("key", "topic", "partition", "offset", "timestamp", "timestampType")


def classify_records(
    records: DataFrame,
    extra_quote_keys: Sequence[str] = (),
    text_col: str | None = None,
    text_fields: Sequence[str] = (),
) -> DataFrame:
    """Decode and validate every record in one narrow projection.

    Adds ``text`` (the decoded value), ``reason`` (NULL when accepted),
    ``n_quotes`` (payload length when accepted), ``quotes`` (the typed quote
    structs when accepted, with their 0-based ``pos``) and ``source``
    (``metadata.source`` when it is text).  The message is parsed once;
    the result has one row per input record and no shuffle.

    ``text_col`` names an existing text column to validate instead of the
    record's binary ``value``.  ``text_fields`` are optional text keys that quotes
    have gained; they are bound as well, under their table-safe names.
    """
    pm = ParsedMessage("text", extra_quote_keys, text_fields=text_fields)
    keep = [c for c in records.columns if c not in ("value", "text")]
    text = F.col(text_col) if text_col else decode_utf8("value")
    df = records.select(*keep, text.alias("text"))
    for stage in pm.stages():
        df = df.withColumns(stage)
    df = df.withColumn("reason", pm.reason())
    df = df.withColumns(
        {"n_quotes": pm.n_quotes(), "quotes": pm.bound_quotes(), "source": pm.metadata_source()}
    )
    return parse_once(df.drop(*pm.stage_names()))


def parse_once(df: DataFrame) -> DataFrame:
    """Keep the optimizer from copying the columns' expressions into filters.

    Catalyst pushes a filter on a derived column below the projection that
    derives it by substituting the expression, so a filter on ``reason``
    would re-parse the message once per reference.  Re-emitting the row
    through a one-element generator makes the columns generator output,
    which no predicate can be pushed beneath: every consumer filters and
    groups on the parsed values, and the parse runs once per record.
    """
    return df.select(F.inline_outer(F.array(F.struct(*df.columns))))


def accepted_quotes(classified: DataFrame, id_columns: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per quote of every accepted record, in the 11 typed fields and any further ones that were bound.

    Rejected records carry no quote array, so the generator alone drops
    them; there is no filter for the optimizer to push into the parse.
    """
    gained = [c for c in classified.schema["quotes"].dataType.elementType.names if c not in ("pos", *QUOTE_COLUMNS)]
    return classified.select(*id_columns, F.inline("quotes")).select(
        *id_columns, F.col("pos").cast("int").alias("pos"), *QUOTE_COLUMNS, *gained
    )


def rejected_records(classified: DataFrame, id_columns: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per rejected record with its raw text and reason code."""
    return classified.where(F.col("reason").isNotNull()).select(
        *id_columns, F.col("text").alias("raw"), "reason"
    )


def quote_objects(records: DataFrame) -> DataFrame:
    """Per record, its parsed JSON levels as key lists, accepted or not.

    Adds ``root_keys`` (NULL unless the text is a JSON object),
    ``metadata_keys`` (when metadata is an object), ``body_keys`` (when body
    is an object) and ``quote_keys``: one key array per quote object of an
    array payload.
    """
    pm = ParsedMessage("text")
    keep = [c for c in records.columns if c not in ("value", "text")]
    df = records.select(*keep, decode_utf8("value").alias("text"))
    for stage in pm.stages():
        df = df.withColumns(stage)
    df = df.withColumns(
        {
            "root_keys": F.map_keys(pm.c("root").strip("`")),
            "metadata_keys": F.map_keys(pm.c("md_obj").strip("`")),
            "body_keys": F.map_keys(pm.c("body_obj").strip("`")),
            "quote_keys": F.expr(f"filter(transform({pm.c('quotes')}, q -> map_keys(q)), k -> k IS NOT NULL)"),
        }
    )
    return parse_once(df.drop(*pm.stage_names()))
