"""Error envelopes: building them for the error topic and reading them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from navlake.schemas import DEFAULT_SOURCE_TAG


def format_clock(instant: dt.datetime) -> str:
    """An instant as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` in UTC, the envelope's time text."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return instant.strftime("%Y-%m-%dT%H:%M:%S.") + f"{instant.microsecond // 1000:03d}"


def build_envelope(
    data: str | Column,
    reason: str | Column,
    clock: dt.datetime | None = None,
    source: str = DEFAULT_SOURCE_TAG,
) -> Column:
    """Compact envelope JSON: ``{"metaData":{"time","source"},"body":{"data","exception"}}``.

    Keys keep this order and null members are written as ``null``.  The time
    is one instant per call (the batch's clock), so every envelope of a batch
    carries the same stamp and a test can pin it.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc)
    d = F.col(data) if isinstance(data, str) else data
    r = F.col(reason) if isinstance(reason, str) else reason
    envelope = F.struct(
        F.struct(F.lit(format_clock(clock)).alias("time"), F.lit(source).cast("string").alias("source")).alias(
            "metaData"
        ),
        F.struct(d.cast("string").alias("data"), r.cast("string").alias("exception")).alias("body"),
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"})


# An envelope whose first key is the lower-case spelling written by older job instances.
_LEGACY_FIRST_KEY = r'^\s*\{\s*"metadata"\s*:'


def envelope_stages(text_col: str = "text", prefix: str = "_e_") -> list[dict[str, Column]]:
    """Staged columns that unwrap an envelope; see :func:`envelope_fields`."""
    p = prefix
    return [
        {f"{p}v": F.expr(f"try_parse_json(`{text_col}`)")},
        {f"{p}root": F.expr(f"try_variant_get(`{p}v`, '$', 'map<string,variant>')")},
        {
            f"{p}md": F.when(
                F.col(text_col).rlike(_LEGACY_FIRST_KEY), F.expr(f"try_element_at(`{p}root`, 'metadata')")
            ).otherwise(F.expr(f"try_element_at(`{p}root`, 'metaData')")),
            f"{p}body": F.expr(f"try_element_at(`{p}root`, 'body')"),
        },
    ]


def envelope_fields(prefix: str = "_e_") -> dict[str, Column]:
    """``parseable``, ``time``, ``source``, ``data`` and ``reason`` of an envelope.

    Parseable means the text is a JSON object.  Members that are absent give
    NULL; all are NULL for an unparseable envelope.
    """
    p = prefix
    return {
        "parseable": F.col(f"{p}root").isNotNull(),
        "time": F.expr(f"try_variant_get(`{p}md`, '$.time', 'string')"),
        "source": F.expr(f"try_variant_get(`{p}md`, '$.source', 'string')"),
        "data": F.expr(f"try_variant_get(`{p}body`, '$.data', 'string')"),
        "reason": F.expr(f"try_variant_get(`{p}body`, '$.exception', 'string')"),
    }
