"""Web archives (WARC 1.1) written and read with Spark.

A capture is a transaction of three records: the request, the response or a
revisit of an equal payload, and metadata.  Request and metadata name the
response record in WARC-Concurrent-To, and reading joins the three again into one
nested row.  Archives are gzip-compressed text files whose line separator is the
blank line that ends a record, so any store that Spark reaches will do.  A
compressed file is read in order by one task, a record at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.joining import join_facts

BREAK = "\r\n\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: str) -> Column:
    """Base32 SHA-1 of a string column's UTF-8 bytes: 20 bits at a time, from hexadecimal to base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture to new files under ``path``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, that with the
    largest page_id is stored as a response and the others as revisits of it.  A null
    html is an empty payload; a null url leaves out the address.  Line breaks in
    an address are percent-encoded.  Rows with the same page_id, url and html are one
    capture.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1("payload"), "bytes": F.octet_length("payload")})
    alike = rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
    stored = alike.agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
    rows = join_facts(rows, stored.checkpoint(), ["digest"], "left", 80)
    revisit = ~F.col("page_id").eqNullSafe(F.col("stored")) & F.col("stored").isNotNull()
    key = F.sha1(F.concat_ws("\x01", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.coalesce("url", F.lit("")), "digest"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), address, F.lit("\r\n")), F.lit(""))

    def record(kind: str | Column, identity: str, extra: list, media: str, block: Column) -> Column:
        head = ["WARC/1.1\r\nWARC-Type: ", kind, "\r\nWARC-Record-ID: <urn:sha1:", key, f":{identity}>\r\nWARC-Date: {date}\r\n"]
        tail = [target, *extra, f"Content-Type: {media}\r\nContent-Length: ", F.octet_length(block).cast("string"), BREAK, block]
        return F.concat(*[F.lit(x) if isinstance(x, str) else x for x in head + tail])

    together = ["WARC-Concurrent-To: <urn:sha1:", key, ":response>\r\n"]
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{BREAK}"), F.when(revisit, "").otherwise(F.col("payload")))
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    digest = ["WARC-Payload-Digest: sha1:", F.col("digest"), "\r\n", F.when(revisit, profile).otherwise("")]
    fact = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    facts = [fact("page-id", F.col("page_id")), fact("payload-bytes", F.col("bytes"))]
    facts.append(fact("refers-to", F.when(revisit, F.col("stored"))))
    records = F.array(
        record("request", "request", together, "application/http", F.lit(f"GET / HTTP/1.1{BREAK}")),
        record(F.when(revisit, "revisit").otherwise("response"), "response", digest, "application/http", answer),
        record("metadata", "metadata", together, "application/warc-fields", F.concat(*facts)),
    )
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


RECORD = (
    "record_id string, concurrent_to string, record_type string, uri string, payload_digest string,"
    " digest_holds boolean, fields map<string,string>, payload binary"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with RECORD's columns.

    payload is the block without the HTTP head; fields holds the entries of a
    metadata record; digest_holds says whether a response's payload matches its digest.
    """
    lines = spark.read.option("lineSep", BREAK).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(_parse, RECORD)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture: capture (an identifier), request, response and metadata.

    Without ``payloads`` only what describes them is kept.  A record that an archive lacks is null.
    """
    records = read_records(spark, path)
    records = records if payloads else records.drop("payload")
    whole = F.struct(*[F.col(c) for c in records.columns if c != "concurrent_to"])
    pick = lambda *kinds: F.max_by(F.when(F.col("record_type").isin(*kinds), whole), F.when(F.col("record_type").isin(*kinds), 1))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        pick("request").alias("request"), pick("response", "revisit").alias("response"), pick("metadata").alias("metadata")
    )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces between blank lines together again and cut them into records by Content-Length."""
    schema = pa.schema(
        [(c, pa.string()) for c in ("record_id", "concurrent_to", "record_type", "uri", "payload_digest")]
        + [("digest_holds", pa.bool_()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )
    head, pieces, size, found, held = b"", [], 0, [], 0
    for batch in batches:
        for piece in batch.column("value"):
            piece = piece.as_py()
            if not head:
                head = piece.lstrip(b"\r\n")
                continue
            pieces.append(piece)
            size += len(piece) + (4 if len(pieces) > 1 else 0)
            length = int(_fields(head)["content-length"])
            if size >= length:
                data = b"\r\n\r\n".join(pieces)
                found.append(_record(_fields(head), data[:length]))
                held += length
                head, pieces, size = data[length:].lstrip(b"\r\n"), [], 0
            if held > 8 << 20:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, held = [], 0
    yield pa.RecordBatch.from_pylist(found, schema)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(head: dict[str, str], block: bytes) -> dict:
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
    payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
    holds = base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest if kind == "response" else None
    return {
        "record_id": head.get("warc-record-id"),
        "concurrent_to": head.get("warc-concurrent-to"),
        "record_type": kind,
        "uri": head.get("warc-target-uri"),
        "payload_digest": digest or None,
        "digest_holds": holds,
        "fields": list(_fields(block).items()) if kind == "metadata" else [],
        "payload": payload,
    }
