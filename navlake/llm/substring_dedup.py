"""Passages that repeat word for word in an earlier document.

A difference cover picks a few positions out of every period such that any two
places in any two documents have a common offset at which both stand on picked
positions.  So two documents that share a long enough passage share an anchor:
a shorter run of words that starts on a picked position in both.  Copies of whole
texts are set aside first.  Of the rest, only anchors are compared across the whole
corpus.  Around shared anchors the match is then extended to whole windows, and each
window's first document is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.llm.batches import small_batches
from navlake.llm.joining import join_facts, ordered_id, plain_id
from navlake.llm.words import Words, prefix_sums, span_hash, word_blocks, word_count

#: Period: positions whose differences give every remainder of the period.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}


def cover_period(window: int) -> int:
    """The longest period that leaves anchors at least a third of the window long."""
    fitting = [period for period in COVERS if 3 * period <= 2 * window]
    if not fitting:
        raise ValueError("a window needs at least 5 words")
    return max(fitting)


def repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """(id, print, ranges): for each document, the word ranges that repeat an earlier one.

    A word counts as repeated when it lies in ``window`` consecutive words that
    also stand in a document with a smaller doc_id.  ``ranges`` lists start and
    end of each range in turn; documents without any are left out.  ``id`` and
    ``print`` are the keys of ``_keyed``.  Words and windows are compared by
    64-bit hashes.
    """
    with small_batches(documents.sparkSession):  # the result is complete when this ends
        return _found_passages(documents, window)


def _found_passages(documents: DataFrame, window: int) -> DataFrame:
    period = cover_period(window)
    copies = _whole_copies(documents, window)
    texts = join_facts(_keyed(documents).select("id", "print", "text"), copies, ["id", "print"], "left_anti")
    anchors = texts.mapInArrow(_per_block(_anchors, window, period), "id long, print long, anchor long, place int")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("anchor", "first")
        .checkpoint()
    )
    places = (
        anchors.join(shared, "anchor")
        .groupBy("id", "print")
        .agg(F.collect_set("place").alias("places"), F.bool_or(F.col("first") < F.col("id")).alias("follows"))
        .checkpoint()
    )
    near = join_facts(texts, places, ["id", "print"], "inner", 32 + 4 * F.size("places"))
    extend = _per_block(_windows, window, period)
    schema = "id long, print long, window long, start int"
    firsts = (
        near.mapInArrow(extend, schema)
        .groupBy("window")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("window", "first")
        .checkpoint()
    )
    repeats = near.where("follows").mapInArrow(extend, schema).join(firsts, "window").where("first < id")
    starts = repeats.groupBy("id", "print").agg(F.collect_list("start").alias("starts"))
    return starts.mapInArrow(lambda b: _merge(b, window), "id long, print long, ranges array<int>").union(copies).checkpoint()


def _whole_copies(documents: DataFrame, window: int) -> DataFrame:
    """(id, print, ranges) of texts that stand as a whole in an earlier document; they repeat from end to end."""
    sizes = _keyed(documents).select("id", "print", word_count()("text").cast("int").alias("n")).where(F.col("n") >= window)
    sizes = sizes.checkpoint()
    firsts = sizes.groupBy("print").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = join_facts(sizes, firsts.select("print", "first").checkpoint(), ["print"], "inner").where("first < id")
    return later.select("id", "print", F.array(F.lit(0), "n").alias("ranges")).distinct().checkpoint()


def passage_report(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``documents`` (doc_id, text).

    kept_sha256 is the digest of the words that do not repeat an earlier
    document, joined by one space.  Null and blank texts have no words.  Rows
    that repeat a doc_id are judged one by one and never against each other; a
    null doc_id ranks after all others.  Other columns are ignored.
    """
    joined = _with_ranges(documents, window).select("id", "text", "ranges")
    schema = "id long, n_words long, n_removed long, kept_sha256 string"
    return joined.mapInArrow(_report, schema).select(plain_id("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; all columns and other rows stay as they are.

    Spacing between kept words stays.  A document of which nothing is left is dropped.
    """
    joined = _with_ranges(documents, window)
    cut = F.when(F.col("ranges").isNull(), F.col("text")).otherwise(_cut_udf()("text", "ranges"))
    rows = joined.withColumn("text", cut).where("ranges is null or text != ''")
    return rows.select("row.*", "text").select(*[F.col(f"`{c}`") for c in documents.columns])


def _keyed(documents: DataFrame) -> DataFrame:
    """Each row with keys that find it again: its doc_id, never null, and a fingerprint of its text."""
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    return documents.select(ordered_id().alias("id"), F.xxhash64("text").alias("print"), "text", F.struct(*rest).alias("row"))


def _with_ranges(documents: DataFrame, window: int) -> DataFrame:
    ranges = repeated_passages(documents, window)
    return join_facts(_keyed(documents), ranges, ["id", "print"], "left", 32 + 4 * F.size("ranges"))


def _per_block(find: Callable, window: int, period: int) -> Callable:
    """Apply ``find`` to each block of texts; it gives the document, hash and word position of each run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ["id", "print", "anchor" if find is _anchors else "window", "place" if find is _anchors else "start"]
            for block in word_blocks(batch.column("text")):
                rows = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
                owner, value, place = find(block, rows, window, period)
                keys = [pa.array(rows.column(k).to_numpy()[owner]) for k in names[:2]]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(value.view(np.int64)), pa.array(place.astype(np.int32))], names)

    return run


def _anchors(block: Words, rows: pa.RecordBatch, window: int, period: int) -> tuple:
    length = window - period + 1
    picked = np.zeros(period, bool)
    picked[list(COVERS[period])] = True
    owner = block.document()
    place = np.arange(len(owner)) - block.first[owner]
    begin = np.flatnonzero(picked[place % period] & (place + length <= block.counts[owner]) & (block.counts[owner] >= window))
    return owner[begin], span_hash(prefix_sums(block.hashes()), begin, begin + length), place[begin]


def _windows(block: Words, rows: pa.RecordBatch, window: int, period: int) -> tuple:
    """Every window that holds a shared anchor."""
    places = rows.column("places")
    owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    anchor = places.flatten().to_numpy() + block.first[owner]
    edge = np.zeros(len(block.start) + 1, np.int64)
    np.add.at(edge, np.maximum(anchor - (period - 1), block.first[owner]), 1)
    np.add.at(edge, anchor + 1, -1)
    begin = block.windows(window)
    begin = begin[np.cumsum(edge)[begin] > 0]
    owner = np.searchsorted(block.first, begin, "right") - 1
    return owner, span_hash(prefix_sums(block.hashes()), begin, begin + window), begin - block.first[owner]


def _merge(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Turn the starts of repeated windows into the word ranges that they cover."""
    for batch in batches:
        ranges = []
        for starts in batch.column("starts"):
            start = np.unique(starts.values.to_numpy())
            new = np.flatnonzero(np.diff(start) > window) + 1
            low, high = start[np.concatenate([[0], new])], start[np.concatenate([new - 1, [len(start) - 1]])] + window
            ranges.append(np.column_stack([low, high]).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("print"), pa.array(ranges, pa.list_(pa.int32()))], ["id", "print", "ranges"]
        )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, digest = [], [], []
        for text, ranges in zip(batch.column("text").cast(pa.large_binary()), batch.column("ranges")):
            words = (text.as_py() or b"").split()
            total.append(len(words))
            flat = ranges.as_py() or []
            for low, high in reversed(list(zip(flat[::2], flat[1::2]))):
                del words[low:high]
            removed.append(total[-1] - len(words))
            digest.append(hashlib.sha256(b" ".join(words)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
            ["id", "n_words", "n_removed", "kept_sha256"],
        )


def _cut_udf() -> Callable:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept: list[str] = []
        for block in word_blocks(texts):
            for k, row in enumerate(range(block.rows.start, block.rows.stop)):
                text, flat, at = block.data[block.bounds[k] : block.bounds[k + 1]].tobytes(), ranges[row].as_py() or [], 0
                starts = np.append(block.start[block.first[k] : block.first[k + 1]] - block.bounds[k], len(text))
                parts = []
                for low, high in zip(flat[::2], flat[1::2]):
                    parts.append(text[at : starts[low]])
                    at = starts[high]
                kept.append(b"".join([*parts, text[at:]]).decode().strip(" \t\n\v\f\r") if flat else text.decode())
        return pa.array(kept, pa.string())

    return cut
