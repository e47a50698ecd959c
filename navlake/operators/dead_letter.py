"""The error path: envelopes for rejected records, and reading them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.decode import decode_utf8
from navlake.functions.envelope import build_envelope, envelope_fields, envelope_stages
from navlake.operators.validate import parse_once
from navlake.schemas import DEFAULT_SOURCE_TAG, ERROR_TOPIC


def error_records(
    rejected: DataFrame,
    clock: dt.datetime | None = None,
    source: str = DEFAULT_SOURCE_TAG,
    topic: str = ERROR_TOPIC,
    id_columns=("partition", "offset"),
) -> DataFrame:
    """Rejected records (``raw``, ``reason``) as error-topic records (``value``, ``topic``)."""
    return rejected.select(
        *id_columns,
        build_envelope("raw", "reason", clock=clock, source=source).alias("value"),
        F.lit(topic).alias("topic"),
    )


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Error-topic records with the envelope's parts as columns.

    Adds ``parseable``, ``time``, ``source``, ``data`` and ``reason``; the
    envelope is parsed once per record.
    """
    keep = [c for c in records.columns if c != "value"]
    df = records.select(*keep, decode_utf8("value").alias("_e_text"))
    for stage in envelope_stages("_e_text"):
        df = df.withColumns(stage)
    df = df.withColumns(envelope_fields())
    return parse_once(df.drop("_e_text", "_e_v", "_e_root", "_e_md", "_e_body"))
