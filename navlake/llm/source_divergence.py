"""How the vocabulary of each source differs from that of its language and of the other sources.

Texts that repeat cost their length only once: equal texts of a language are grouped with the
number of copies in each source, one of them is split into terms, and its counts are added to
every source with that weight.  Sources are then compared by the terms they hold:
a source without a term has the same share for all such terms, so only terms that occur are
looked at, and the others enter as one product.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.llm.joining import join_facts, ordered_id
from navlake.llm.words import LOWER

#: Shares are in units of one in this many, and every term counts this much more than it occurs.
UNITS, EXTRA = 1_000_000_000, 5
_BLOCK_BYTES = 8 << 20
#: Bytes of the terms: letters A to Z in either case, and all that is not ASCII.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_GROUP = ["lang", "source"]
_TEXT = ["lang", "print", "check"]


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    ``documents`` has doc_id, text, lang and source; a null text, lang or source counts as empty.
    Terms are runs of letters A to Z, in lower case, and of characters beyond ASCII; those in at least
    ``least_documents`` documents of a language count.  A term's share in a source or language is
    its smoothed part of all terms there.  Part ``pair`` has every other source of
    the language as item and the sum of the differences in share as value; part ``term`` has the
    ``top`` terms that the source uses more than its language does, with the difference.  Ranks fall with the
    value, ties go by item.

    Repeated rows count each.  A source whose texts have no terms is compared like any other; without any
    term that counts the values are 0.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = documents.select(
        ordered_id().alias("id"), *[F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")]
    ).withColumns({"print": F.xxhash64("text"), "check": F.xxhash64(F.lit("check"), "text")})
    copies = rows.groupBy("id", "source", *_TEXT).agg(F.count("*").alias("rows"))
    by_source = copies.groupBy("source", *_TEXT).agg(
        F.sum("rows").alias("n"), F.min(F.struct("id", "source", "rows")).alias("one")
    ).checkpoint()
    groups = by_source.select(*_GROUP).distinct().checkpoint()
    kept = _term_counts(rows, by_source, least_documents).checkpoint()

    usual = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).checkpoint()
    terms = usual.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total")).checkpoint()
    sizes = groups.join(kept.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
    sizes = join_facts(sizes, terms.select("lang", "terms"), ["lang"], "left").na.fill(0, ["total", "terms"])
    sizes = sizes.withColumn("without", F.when(F.col("terms") > 0, _share(F.lit(0)))).na.fill(0, ["without"]).checkpoint()

    used = join_facts(kept, sizes, _GROUP, "inner").select(*_GROUP, "term", _share(F.col("n")).alias("share"), "without").checkpoint()
    usual = join_facts(usual, terms, ["lang"], "inner").select("lang", "term", _share(F.col("n")).alias("usual"))
    more = used.join(usual, ["lang", "term"]).withColumn("value", F.col("share") - F.col("usual")).where("value > 0")
    ranked = _ranked(more.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    return _ranked(_pairs(used, sizes)).unionByName(ranked.where(F.col("rank") <= top))


def _share(n: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total`` in units, in decimals since the product outgrows a long."""
    scaled = F.lit(UNITS).cast("decimal(10,0)") * (n + EXTRA).cast("decimal(20,0)")
    whole = F.call_function("div", scaled, (F.col("total") + EXTRA * F.col("terms")).cast("decimal(20,0)"))
    return whole.cast("long") + 1


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(used: DataFrame, sizes: DataFrame) -> DataFrame:
    """The summed difference in share between any two sources of a language.

    Starts from the difference that terms absent from both have, and corrects it for the terms
    of either source and for those they share.
    """
    other = sizes.select("lang", F.col("source").alias("item"), F.col("without").alias("item_without"))
    apart = F.abs(F.col("without") - F.col("item_without"))
    base = join_facts(sizes, other, ["lang"], "inner").select(*_GROUP, "item", (F.col("terms") * apart).alias("value"))
    to_absent = F.abs(F.col("share") - F.col("item_without"))
    single = join_facts(used, other, ["lang"], "inner").groupBy(*_GROUP, "item").agg(F.sum(to_absent - apart).alias("value"))
    theirs = used.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item_share"), F.col("without").alias("item_without"))
    change = F.abs(F.col("share") - F.col("item_share")) - to_absent - F.abs(F.col("item_share") - F.col("without")) + apart
    both = used.join(theirs, ["lang", "term"]).groupBy(*_GROUP, "item").agg(F.sum(change).alias("value"))
    turned = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = base.union(single).union(turned).union(both).where("source != item")
    return parts.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value")).select(
        *_GROUP, F.lit("pair").alias("part"), "item", "value"
    )


def _term_counts(rows: DataFrame, by_source: DataFrame, least_documents: int) -> DataFrame:
    """(lang, source, term, n) of the terms that count: each distinct text is split once and counts for all its copies.

    The counts of a term meet in one place, so that rare terms go before anything else is done with them.
    """
    copies = F.collect_list(F.struct("source", "n")).alias("copies")
    texts = by_source.groupBy(*_TEXT).agg(F.min("one").alias("one"), copies).select("one.*", *_TEXT, "copies").checkpoint()
    keys = ["id", "source", *_TEXT]
    size = 60 + 30 * F.size("copies")
    one_of = lambda facts: join_facts(rows, facts.select(*keys, "copies"), keys, "inner", size)
    chosen = one_of(texts.where("rows = 1"))
    repeated = texts.where("rows > 1")
    if not repeated.isEmpty():  # rows that are equal in everything
        chosen = chosen.union(one_of(repeated).dropDuplicates(keys))
    split = chosen.select("lang", "text", "copies").mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long"
    )
    by_term = split.repartition("lang", "term").groupBy("lang", "term", "source")
    sums = by_term.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).groupBy("lang", "term")
    found = sums.agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return found.where(F.col("documents") >= least_documents).select("lang", "term", F.inline("sources")).select(*_GROUP, "term", "n")


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a large_string array without nulls, in order, and the row of each."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = _IN_TERM[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    begin[starts] = inside[starts]
    at = np.flatnonzero(begin)
    kept = np.concatenate([[0], np.cumsum(inside)])
    ends = np.append(kept[at], kept[-1]).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]]))
    return terms, np.searchsorted(bounds, at, "right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        ends, low = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _BLOCK_BYTES, "right")))
            yield from _counted(batch.slice(low, high - low), texts.slice(low, high - low))
            low = high


def _counted(rows: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    terms, row = split_terms(texts)
    coded = terms.dictionary_encode()
    per_text = pa.table({"row": row, "term": coded.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    copies = pa.table({"row": pc.list_parent_indices(rows.column("copies")), "copy": pc.list_flatten(rows.column("copies"))})
    first = np.searchsorted(copies["row"].to_numpy(), np.arange(len(rows) + 1))
    at = per_text["row"].to_numpy()
    times = np.diff(first)[at]
    entry = np.repeat(np.arange(len(at)), times)
    copy = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times) + first[at][entry]
    source, n = (copies["copy"].combine_chunks().field(k) for k in (0, 1))
    weight = n.to_numpy()[copy]
    spread = pa.table(
        {
            "lang": rows.column("lang").dictionary_encode().indices.take(pa.array(at[entry])),
            "source": source.dictionary_encode().indices.take(pa.array(copy)),
            "term": per_text["term"].to_numpy()[entry],
            "n": per_text["count_all"].to_numpy()[entry] * weight,
            "documents": weight,
        }
    )
    sums = spread.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")]).combine_chunks()
    names = rows.column("lang").dictionary_encode().dictionary, source.dictionary_encode().dictionary, coded.dictionary.cast(pa.string())
    columns = [name.take(sums[key].combine_chunks()) for name, key in zip(names, ("lang", "source", "term"))]
    columns += [sums[key].combine_chunks() for key in ("n_sum", "documents_sum")]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
