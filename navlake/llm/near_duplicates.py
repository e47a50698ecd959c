"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and makes no list of all pairs:

1. Every document becomes a set of shingle hashes.  Equal sets count once.
2. Sets fall into bands by size.  Two sets that are similar enough differ in at
   most d shingles, with d known from the band.  The shingles are dealt into more
   than d buckets, so that one holds the same shingles in both, and not none if
   either set fills more than d.  Sets that equal buckets connect form a cluster.  Buckets with only one or two shingles may be
   equal by chance and connect nothing; sets that share one without being in one
   cluster already form a cluster apart.
3. The sets of a cluster meet in a tile, first as hashed bitmaps only: the bits in
   which two bitmaps differ are at most the shingles in which the sets differ, which
   bounds the overlap from above.  Sets that this bound leaves without a partner go.
   Only the others send their shingles, which are compared exactly.
   Large clusters are cut into blocks and every two blocks make a tile, so no
   task needs more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.llm.batches import small_batches
from navlake.llm.joining import join_facts, ordered_id, plain_id
from navlake.llm.words import Words, mix, prefix_sums, span_hash, word_blocks
from navlake.operators.components import connected_components

#: Shingles of one block of a tile.
BLOCK_SHINGLES = 250_000
_BITMAP_WORDS = 16


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Letters A to Z are compared in lower case.  A document's set holds its
    distinct runs of ``words`` words, or its whole text as one run if it has
    fewer; two documents are linked when their sets share at least ``percent``
    per cent of their union.  component_id is the smallest doc_id reachable
    over links, the document itself included.

    A null or blank text has an empty set and is linked with nothing, so it is
    its own group.  Repeated rows are kept and belong together.  A null doc_id
    ranks last: a group of such rows only has a null component_id.  Other
    columns are ignored.
    """
    return _grouped(documents, words, percent).select(
        plain_id("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), plain_id("smallest").alias("component_id")
    )


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays.

    A row that repeats both doc_id and text of the one that stays goes too.  Blank
    texts are no duplicates and stay.  All columns are kept.
    """
    groups = _grouped(documents, words, percent).where("n > 0").checkpoint()
    keys = ["id", "print"]
    later = groups.where("id != smallest").select(*keys).distinct().checkpoint()
    twice = groups.where("id = smallest").groupBy(*keys).count().where("count > 1").select(*keys).checkpoint()
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    rows = join_facts(documents.select(ordered_id().alias("id"), F.xxhash64("text").alias("print"), whole), later, keys, "left_anti")
    if not twice.isEmpty():
        once = join_facts(rows, twice, keys, "left_semi").dropDuplicates(keys)
        rows = join_facts(rows, twice, keys, "left_anti").unionByName(once)
    return rows.select("doc.*")


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, print, n, smallest) of every row: its keys, the size of its set and the smallest id of its group."""
    with small_batches(documents.sparkSession):  # all work on texts ends in here
        return _found_groups(documents, words, percent)


def _found_groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    texts = documents.select(ordered_id().alias("id"), F.xxhash64("text").alias("print"), "text")
    schema = "id long, print long, n int, set_id long, bits array<long>"
    sets = texts.mapInArrow(lambda batches: _describe(batches, words), schema).checkpoint()
    equal = F.first("n").alias("n"), F.first("bits").alias("bits")  # the same for all rows of a set
    rows = sets.where("n > 0").groupBy("set_id", "id", "print").agg(F.count("*").alias("copies"), *equal)
    unique = rows.groupBy("set_id").agg(F.min(F.struct("id", "print", "copies")).alias("one"), *equal)
    unique = unique.select("set_id", "one.*", "n", "bits").checkpoint()
    links = _links(texts, unique, words, percent).checkpoint()
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    labelled = unique.select("set_id", "id").join(groups, "set_id", "left")
    smallest = labelled.groupBy(F.coalesce("component", "set_id").alias("component")).agg(F.min("id").alias("smallest")).checkpoint()
    labels = (
        labelled.select("set_id", F.coalesce("component", "set_id").alias("component"))
        .join(smallest, "component")
        .select("set_id", "smallest")
        .checkpoint()
    )
    own = F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")
    joined = sets.select("id", "print", "n", own).join(labels, "set_id", "left")
    return joined.select("id", "print", "n", F.coalesce("smallest", "id").alias("smallest"))


def _texts_of(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """One text for each row of ``sets``, a checkpointed table."""
    keys = ["id", "print"]
    found = join_facts(texts, sets.where("copies = 1").select(*keys), keys, "left_semi")
    repeated = sets.where("copies > 1").select(*keys)
    if not repeated.isEmpty():
        found = found.union(join_facts(texts, repeated, keys, "left_semi").dropDuplicates(keys))
    return found.select("text")


def _links(texts: DataFrame, unique: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between different sets, enough to connect all sets that belong together."""
    clusters = _clusters(texts, unique, words, percent)
    members = clusters.join(unique.select("set_id", "n"), "set_id").checkpoint()
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")).checkpoint()
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tiles = (
        members.join(blocks, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("t", F.struct("cluster", F.least("block", "other"), F.greatest("block", "other")))
        .select(F.xxhash64("t").alias("tile"), "block", "set_id", "n")
        .join(unique.select("set_id", "bits"), "set_id")
    )
    near = _by_tile(tiles, lambda rows: _possible(rows, percent), "tile long, block int, set_id long").checkpoint()
    wanted = unique.join(near.select("set_id").distinct(), "set_id", "left_semi").select("id", "print", "copies").checkpoint()
    shingles = _texts_of(texts, wanted).mapInArrow(lambda b: _shingle_rows(b, words), "set_id long, shingles array<long>")
    dealt = join_facts(shingles, near, ["set_id"], "inner").select("tile", "block", "set_id", "shingles")
    return _by_tile(dealt, lambda rows: _tile_links(rows, percent), "a long, b long")


def _clusters(texts: DataFrame, unique: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_id, cluster): any two sets that are similar enough share a cluster."""
    buckets = _texts_of(texts, unique).mapInArrow(
        lambda batches: _bucket_rows(batches, words, percent), "bucket long, set_id long"
    )
    # Few buckets repeat within a task, so they are dealt out without being grouped there first.
    meeting = (
        buckets.repartition("bucket")
        .groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor("set_id").alias("who"),
            F.min("set_id").alias("least"),
            F.max("set_id").alias("greatest"),
        )
        .where("members > 1")
        .groupBy("members", "who", "least", "greatest", F.col("bucket").bitwiseAND(1).alias("full"))
        .agg(F.min("bucket").alias("bucket"))  # the same sets need to meet but once
        .checkpoint()
    )
    columns = ["bucket", "full", "least", "set_id"]
    pairs = meeting.where("members = 2").withColumn("set_id", F.explode(F.array("least", "greatest")))
    larger = join_facts(buckets, meeting.where("members > 2").select(*columns[:3]), ["bucket"], "inner")
    met = pairs.select(*columns).union(larger.select(*columns)).checkpoint()
    clusters = connected_components(met.where("full = 1"), "set_id", "least").select(
        F.col("node").alias("set_id"), F.col("component").alias("cluster")
    )
    clusters = clusters.checkpoint()
    scant = met.where("full = 0").join(clusters, "set_id", "left").withColumn("in", F.coalesce("cluster", "set_id"))
    new = scant.groupBy("bucket").agg(F.min("in").alias("low"), F.max("in").alias("high")).where("low != high")
    apart = scant.join(new, "bucket", "left_semi").select("set_id", F.xxhash64("bucket", "full").alias("cluster"))
    return clusters.union(apart)


def _by_tile(rows: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Apply ``find`` to the rows of each tile."""
    dealt = rows.repartition("tile").sortWithinPartitions("tile")
    return dealt.mapInArrow(lambda batches: _each_tile(batches, find), schema)


def _sets(block: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document of a block, sorted, and where each document's begin."""
    sums = prefix_sums(block.hashes())
    begin = block.windows(words)
    short = np.flatnonzero((block.counts > 0) & (block.counts < words))
    owner = np.concatenate([np.searchsorted(block.first, begin, "right") - 1, short])
    begin, end = np.concatenate([begin, block.first[short]]), np.concatenate([begin + words, block.first[short + 1]])
    value = span_hash(sums, begin, end)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(len(block.counts) + 1))


def _set_ids(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(mix(value ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64, out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower ends of the size bands; a set's partners lie in its own band or the next.

    The list closes the band after that of ``largest``.  No end depends on
    ``largest``, so sets read apart from each other agree on their bands.
    """
    ends = [1, 2]
    while ends[-2] <= largest:
        ends.append(max(ends[-1] + 1, -(-ends[-1] * max(140, -(-10_000 // percent)) // 100)))
    return np.array(ends)


def _bucket_keys(value: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, a key for every bucket of its shingles, and where each set's keys begin.

    Empty buckets have a key only in sets that fill too few to be sure of sharing a filled one.
    Keys of buckets with three shingles or more are odd.
    """
    size = np.diff(first)
    bands = size_bands(percent, int(size.max(initial=1)))
    own = np.searchsorted(bands, size, "right") - 1
    keys, owners = [], []
    for up in (0, 1):
        band = np.clip(own + up, 0, len(bands) - 2)
        most = (2 * (bands[band + 1] - 1) * (100 - percent)) // (100 + percent)
        takes = (size > 0) & (most > 0) & ((up == 0) | (100 * size >= percent * bands[band]))
        count = np.where(takes, most + 2 + most // 7, 0)
        at = np.concatenate([[0], np.cumsum(count)])
        owner = np.repeat(np.arange(len(size)), np.where(takes, size, 0))
        chosen = value[np.repeat(takes, size)]
        bucket = (mix(chosen + np.uint64(17)) % count[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(at[-1], np.uint64)
        np.add.at(sums, at[owner] + bucket, mix(chosen ^ np.uint64(0x2545F4914F6CDD1D)))
        of = np.repeat(np.arange(len(size)), count)
        place = (np.arange(at[-1]) - at[of]).astype(np.uint64) * np.uint64(4096) + band[of].astype(np.uint64)
        held = np.bincount(at[owner] + bucket, minlength=at[-1])
        key = mix(sums ^ mix(place + np.uint64(1))) & ~np.uint64(1) | (held > 2).astype(np.uint64)
        few = np.bincount(of[held > 0], minlength=len(size)) <= most
        needed = (held > 0) | few[of]
        keys.append(key[needed])
        owners.append(of[needed])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(size) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def _bitmaps(value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap for each set, and where each begins: a bit tells if an odd number of shingles hash to it.

    A set of n shingles has at least n bits, a power of two; folding a bitmap gives that of half the width.
    """
    size = np.diff(first)
    width = 1 << np.ceil(np.log2(np.maximum(size / 64, 1))).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(width)])
    owner = np.repeat(np.arange(len(size)), size)
    word = (value & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
    maps = np.zeros(at[-1], np.uint64)
    np.bitwise_xor.at(maps, at[owner] + word, np.uint64(1) << (value >> np.uint64(58)))
    return maps, at


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            value, first = _sets(block, words)
            rows = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    rows.column("print"),
                    pa.array(np.diff(first).astype(np.int32)),
                    pa.array(_set_ids(value, first).view(np.int64)),
                    _lists(*_bitmaps(value, first)),
                ],
                ["id", "print", "n", "set_id", "bits"],
            )


def _bucket_rows(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            value, first = _sets(block, words)
            keys, at = _bucket_keys(value, first, percent)
            ids = np.repeat(_set_ids(value, first), np.diff(at))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids.view(np.int64))], ["bucket", "set_id"])


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            value, first = _sets(block, words)
            ids = pa.array(_set_ids(value, first).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, _lists(value, first)], ["set_id", "shingles"])


def _each_tile(batches: Iterator[pa.RecordBatch], find: Callable) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by tile, which may go on in the next batch."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tile)]
        if rest and len(tile) and rest[0].column("tile")[0].as_py() != tile[0]:
            yield from _found(rest, find)
            rest = []
        for low, high in zip(cuts, cuts[1:]):
            rest.append(batch.slice(low, high - low))
            if high < len(tile):
                yield from _found(rest, find)
                rest = []
    yield from _found(rest, find)


def _found(parts: list[pa.RecordBatch], find: Callable) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(parts) if parts else None
    if rows is not None and rows.num_rows > 1:
        yield from find(rows)


def _possible(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """The sets of a tile that may have a partner there."""
    maps = [x.values.to_numpy().view(np.uint64) for x in rows.column("bits").combine_chunks()]
    stay = possible_sets(rows.column("n").to_numpy(), maps, rows.column("block").to_numpy(), percent)
    yield from rows.select(["tile", "block", "set_id"]).filter(pa.array(stay)).to_batches()


def possible_sets(size: np.ndarray, maps: list[np.ndarray], block: np.ndarray, percent: int) -> np.ndarray:
    """For each set, whether the bitmaps allow that another one is similar enough.

    With two blocks present only pairs across them count.
    """
    order = np.argsort(size, kind="stable")
    size, maps, block = size[order].astype(np.int64), [maps[k] for k in order], block[order]
    width = np.array([len(m) for m in maps])
    across = block.min() != block.max()
    stay = np.zeros(len(size), bool)
    for wide in np.unique(width):
        begin, end = np.searchsorted(width, [wide, wide + 1])
        last = np.searchsorted(size, size[end - 1] * 100 // percent, "right")
        folded = np.stack([np.bitwise_xor.reduce(m.reshape(-1, wide)) for m in maps[begin:last]])
        for k in range(begin, end):
            near = np.arange(k + 1, np.searchsorted(size, size[k] * 100 // percent, "right"))
            near = near[~(stay[k] & stay[near]) & (not across or block[near] != block[k])]
            apart = np.bitwise_count(folded[near - begin] ^ folded[k - begin]).sum(axis=1, dtype=np.int64)
            near = near[apart * (100 + percent) <= (size[near] + size[k]) * (100 - percent)]
            stay[near] = True
            stay[k] |= len(near) > 0
    result = np.zeros(len(size), bool)
    result[order] = stay
    return result


def _tile_links(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    sets = [x.values.to_numpy().view(np.uint64) for x in rows.column("shingles").combine_chunks()]
    pairs = linked_sets(sets, rows.column("block").to_numpy(), percent)
    if len(pairs):
        ids = rows.column("set_id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def linked_sets(sets: list[np.ndarray], block: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of similar sets (sorted arrays) that connect all sets which similarity connects.

    With two blocks present only pairs across them are looked at.  Pairs
    already connected by others are left out.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, sets, block = size[order], [sets[k] for k in order], block[order]
    across = block.min() != block.max()
    value = np.concatenate(sets)
    bit = value % np.uint64(64 * _BITMAP_WORDS)
    maps = np.zeros(len(sets) * _BITMAP_WORDS, np.uint64)
    word = np.repeat(np.arange(len(sets)), size) * _BITMAP_WORDS + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_or.at(maps, word, np.uint64(1) << (bit & np.uint64(63)))
    maps = maps.reshape(len(sets), _BITMAP_WORDS)
    group, found = np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        high = np.searchsorted(size, size[k] * 100 // percent, "right")
        near = np.arange(k + 1, high)
        near = near[(group[near] != group[k]) & (not across or block[near] != block[k])]
        apart = np.bitwise_count(maps[near] ^ maps[k]).sum(axis=1, dtype=np.int64)
        near = near[apart * (100 + percent) <= (size[near] + size[k]) * (100 - percent)]
        for other in near:
            if group[other] != group[k]:
                at = np.minimum(np.searchsorted(sets[k], sets[other]), size[k] - 1)
                common = int((sets[k][at] == sets[other]).sum())
                if 100 * common >= percent * (size[k] + size[other] - common):
                    found.append((order[k], order[other]))
                    group[group == group[other]] = group[k]
    return np.array(found, np.int64).reshape(-1, 2)
