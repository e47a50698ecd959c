"""Mixing sources to target weights.

Targets come from capped water-filling: the words to take are shared among the
sources by weight, a source stops at a maximum number of passes over its text,
and what it cannot take is shared among the rest, until no source is above its
maximum.  A source is then repeated as a whole as often as its target allows,
and the fraction that is left is filled with documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.llm.words import word_count

#: Parts of the random order in which a source's documents are summed before any are sorted, and parts of each part.
_PARTS = 4096


def fill_targets(sizes: list[float], weights: list[float], total: float, most_passes: float) -> list[float]:
    """Share ``total`` by weight, each source taking at most ``most_passes`` times its size."""
    targets: dict[int, float] = {}
    while len(targets) < len(sizes):
        open_ = [k for k in range(len(sizes)) if k not in targets]
        left, weight = total - sum(targets.values()), sum(weights[k] for k in open_)
        shares = {k: left * weights[k] / weight if weight else 0.0 for k in open_}
        full = [k for k in open_ if shares[k] > most_passes * sizes[k]]
        targets.update({k: most_passes * sizes[k] for k in full} if full else shares)
    return [targets[k] for k in range(len(sizes))]


def _end(sums: DataFrame, part: str) -> DataFrame:
    """(source, part, missing): the part in which a source has all its ``missing`` words, and those still missing where it begins."""
    up_to = Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, 0)
    left = sums.select("source", part, (F.col("missing") - F.sum("words").over(up_to) + F.col("words")).alias("missing"))
    return left.where("missing > 0").groupBy("source").agg(F.max_by(F.struct(part, "missing"), part).alias("end")).select("source", "end.*")


def _of_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that has one row for each source, null included."""
    named = sources.withColumnRenamed("source", "s")
    return rows.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("s")), how).drop("s")


def mix_plan(
    documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_passes: float = 2.0, seed: int = 7
) -> DataFrame:
    """(doc, size, source_size, target, copies) for every row of ``documents`` (doc_id, text, source).

    ``doc`` holds the row as it came, size its words, and copies how often the
    mix takes it.  ``weights`` go to the sources by code point order, a null
    source last, and start again when they run out; targets add up to ``share``
    of all words where the maximum allows it.  Words taken from a source end
    within half a document of its target, and reruns choose the same documents.

    Repeated rows are separate documents.  Texts without words have size 0 and
    are taken like others of their source.  The table of sources, one row each,
    passes through Spark's driver as the weights do.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
        F.col("source").cast("string").alias("source"),
        word_count()("text").alias("size"),
        order.alias("order"),
        F.pmod(order, F.lit(_PARTS)).cast("int").alias("part"),
        F.pmod(F.shiftright(order, 32), F.lit(_PARTS)).cast("int").alias("inner_part"),
    )
    keys = rows.select("source", "part", "inner_part", "size").checkpoint()
    parts = keys.groupBy("source", "part").agg(F.sum("size").alias("words")).checkpoint()
    sources = sorted(parts.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in sources]
    cycle = [weights[k % len(weights)] for k in range(len(sizes))]
    targets = fill_targets(sizes, cycle, share * sum(sizes), most_passes)
    table = [(r[0], r[1], t, int(t // r[1]) if r[1] else 0) for r, t in zip(sources, targets)]
    goals = documents.sparkSession.createDataFrame(table, "source string, source_size long, target double, whole int")

    # The fraction of a source ends in one part of the order, and there in one inner part; only the documents of that are sorted.
    fractions = goals.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("missing"))
    outer = _end(_of_source(parts, fractions), "part").withColumnRenamed("part", "end").checkpoint()
    within = _of_source(keys, outer).where(F.col("part") == F.col("end"))
    inner = _end(within.groupBy("source", "inner_part", "missing").agg(F.sum("size").alias("words")), "inner_part")
    ends = _of_source(outer.drop("missing"), inner.withColumnRenamed("inner_part", "inner_end"))
    placed = _of_source(_of_source(rows, goals), ends, "left")
    place, end = F.struct("part", "inner_part"), F.struct(F.col("end").alias("part"), F.col("inner_end").alias("inner_part"))
    at_end = F.col("end").isNotNull() & (place == end)
    clear = placed.where(~at_end).withColumn("extra", F.col("end").isNotNull() & (place < end))
    before = Window.partitionBy("source").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.sum("size").over(before) - F.col("size") / 2
    last = placed.where(at_end).withColumn("extra", filled <= F.col("missing"))
    copies = F.col("whole") + F.col("extra").cast("int")
    return clear.unionByName(last).select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(documents: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: every document as often as ``mix_plan`` takes it, with the columns it came with."""
    return mix_plan(documents, **settings).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
