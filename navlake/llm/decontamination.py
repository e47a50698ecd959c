"""Benchmark items inside training documents, by shingle containment.

A test item is short and may sit anywhere in a long document, so the search is
for containment and not for likeness.  Items are partitioned by size.  The
MinHash sketch of an item is its k smallest shingle hashes, with k set by its
partition so that a document holding enough of the item must hold one of them.
Documents with a sketch hash are candidates and are then compared exactly.
Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.llm.joining import join_facts, ordered_id, plain_id


def shingle_hashes(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words of the array column ``words``, in order."""
    run = F.transform(words, lambda first, k: F.xxhash64(first, *[F.get(words, k + j) for j in range(1, size)]))
    return F.slice(run, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))


def _words() -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _runs(words: str, sizes: list[int]) -> Column:
    return F.concat(*[shingle_hashes(words, k) for k in sizes])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared) for each item of which a document holds ``percent`` per cent.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Words are
    runs of letters and digits in lower case; an item counts by its n_shingles
    distinct runs of ``size`` words, of which n_shared stand in the document.
    An item with fewer words is one run of its own length; one without words is never found, nor is anything in a
    null or empty text.  Repeated rows give one result; a null doc_id or item_id
    is reported as null.  Other columns are ignored.
    """
    found = _leaks(documents, benchmark, size, percent).drop("print").distinct()
    return found.select(plain_id("id").alias("doc_id"), "item_id", "n_shingles", "n_shared")


def _leaks(documents: DataFrame, benchmark: DataFrame, size: int, percent: int) -> DataFrame:
    """The leaks with the id and fingerprint of the text that holds them."""
    item = benchmark.select("item_id", _words().alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    sizes = [size, *(r.n for r in item.select(length.alias("n")).distinct().collect() if 0 < r.n < size)]
    own = F.coalesce(*[F.when(length == k, shingle_hashes("words", k)) for k in sizes], F.array().cast("array<long>"))
    item = item.select("item_id", F.array_sort(F.array_distinct(own)).alias("shingles"))
    items = item.where("size(shingles) > 0").distinct().withColumn("item", F.xxhash64("item_id", "shingles")).checkpoint()
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))  # of the item's size partition
    keep = (largest - F.ceil(largest * percent / 100) + 1).cast("int")
    sketch = items.select("item", F.explode(F.slice("shingles", 1, keep)).alias("shingle")).checkpoint()

    texts = documents.select(ordered_id().alias("id"), F.xxhash64("text").alias("print"), "text")
    worded = texts.select("id", "print", _words().alias("words"))
    runs = worded.select("id", "print", F.explode(_runs("words", sizes)).alias("shingle"))
    candidates = join_facts(runs, sketch, ["shingle"], "inner").select("id", "print", "item").distinct().checkpoint()
    suspects = join_facts(texts, candidates.select("id", "print").distinct().checkpoint(), ["id", "print"], "left_semi")
    held = suspects.select("id", "print", _words().alias("words")).select(
        "id", "print", F.array_distinct(_runs("words", sizes)).alias("held")
    )
    pairs = held.join(candidates, ["id", "print"]).join(items, "item")
    shared = F.size(F.array_intersect("held", "shingles"))
    found = pairs.select("id", "print", "item_id", F.size("shingles").alias("n_shingles"), shared.alias("n_shared"))
    return found.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)


def without_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    keys = ["id", "print"]
    leaks = _leaks(documents, benchmark, size, percent).select(*keys).distinct().checkpoint()
    rows = documents.select(ordered_id().alias("id"), F.xxhash64("text").alias("print"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    return join_facts(rows, leaks, keys, "left_anti").select("doc.*")
