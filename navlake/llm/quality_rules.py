"""Document quality: text statistics and a decision list learned from labelled ones.

Statistics are counted for every document.  From those of labelled documents a
short list of readable rules is learned by sequential covering: a rule grows by
the threshold that best separates poor documents from good ones, is pruned on
rows it has not seen, and leaves the rows it covers out of the next search.  The
list is applied as one ordered conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.llm.joining import join_facts
from navlake.llm.words import Words, mix, prefix_sums, span_hash, word_blocks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct_words"]

#: What rules may test: a name for each rate, and the expression over COUNTS.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
    "words": "n_words",
}


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters.encode(), np.uint8)] = True
    return table


_SYMBOL = _bytes("#*$%&|<>")
_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _bytes("!?#*$%&|<>=+~^_@{}[]\\/")


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, print and COUNTS for every row of ``documents`` (doc_id, text); null texts count 0.

    All are long; print is a fingerprint of the text.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts words in runs of five that the text holds more than
    once.  Repeated rows and null doc_ids stay; other columns are ignored.
    """
    fields = ", ".join(f"{c} long" for c in COUNTS)
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("print"), "text")
    return texts.mapInArrow(_count_all, f"doc_id long, print long, {fields}")


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            rows = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
            counts = [pa.array(c.astype(np.int64)) for c in _counts(block)]
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *counts], ["doc_id", "print", *COUNTS])


def _counts(block: Words) -> list[np.ndarray]:
    def per_document(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[block.bounds[1:]] - sums[block.bounds[:-1]]

    data, n = block.data, len(block.counts)
    owner, words = block.document(), block.hashes()
    blanks = np.isin(data, [9, 10, 11, 12, 13, 32])
    salt = mix(np.arange(n).astype(np.uint64) + np.uint64(99))
    runs = block.windows(5)
    _, which, times = np.unique(
        span_hash(prefix_sums(words), runs, runs + 5) ^ salt[owner[runs]], return_inverse=True, return_counts=True
    )
    again = runs[times[which] > 1]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + 5, -1)
    repeated = np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=n)
    _, first_seen = np.unique(words ^ salt[owner], return_index=True)
    return [
        block.counts,
        per_document(~blanks & ((data & 0xC0) != 0x80)),
        per_document(_SYMBOL[data]),
        _repeated_lines(block, salt),
        repeated,
        per_document(_CAPITAL[data]),
        per_document(_MARK[data]),
        np.bincount(owner[first_seen], minlength=n),
    ]


def _repeated_lines(block: Words, salt: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(block.data == 10)
    begin = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    begin = begin[begin < len(block.data)]
    end = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, begin)], len(block.data))
    owner = np.searchsorted(block.bounds, begin, "right") - 1
    end = np.minimum(end, block.bounds[owner + 1])
    filled = np.searchsorted(block.start, end) > np.searchsorted(block.start, begin)
    begin, end, owner = begin[filled], end[filled], owner[filled]
    line = span_hash(prefix_sums(block.data.astype(np.uint64) + np.uint64(1)), begin, end) ^ salt[owner]
    _, first_seen = np.unique(line, return_index=True)
    n = len(block.counts)
    return np.bincount(owner, minlength=n) - np.bincount(owner[first_seen], minlength=n)


@dataclass(frozen=True)
class Rule:
    """All conditions (feature, ">=" or "<=", threshold) must hold; ``precision`` is from unseen rows."""

    conditions: tuple[tuple[str, str, float], ...]
    precision: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        holds = np.ones(len(rows), bool)
        for feature, side, threshold in self.conditions:
            holds &= (rows[feature] >= threshold) if side == ">=" else (rows[feature] <= threshold)
        return holds

    def expression(self) -> Column:
        return F.expr(" and ".join(f"({FEATURES[f]}) {side} {threshold!r}D" for f, side, threshold in self.conditions))


def learn_rules(
    statistics: DataFrame, labels: DataFrame, most_rows: int = 20_000, precision: float = 0.9, most_rules: int = 12
) -> list[Rule]:
    """Rules that tell poor documents, from ``statistics`` and ``labels`` (doc_id, quality 0 or 1).

    They are learned from at most about ``most_rows`` labelled documents, an even sample
    by the hash of doc_id.  Rows with a null label are left out; of several
    labels of a document the lowest counts.  Without poor documents there are no rules.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = most_rows / max(most_rows, known.count())
    part = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    features = [F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()]
    rows = statistics.join(part, "doc_id").select("doc_id", "quality", *features).orderBy("doc_id").toPandas()
    return cover_poor(rows, precision, most_rules)


def cover_poor(rows: pd.DataFrame, precision: float, most_rules: int) -> list[Rule]:
    """Sequential covering: one rule after the other, each from the rows that no earlier rule covers."""
    held = (np.arange(len(rows)) % 3) == 2
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = ~np.any([r.holds(rows) for r in rules], axis=0) if rules else np.ones(len(rows), bool)
        rule = _prune(_grow(rows[left & ~held]), rows[left & held])
        if rule is None or rule.precision < precision:
            return rules
        rules.append(rule)
    return rules


def _grow(rows: pd.DataFrame) -> tuple:
    """Add the threshold with the largest information gain until only poor rows are left or nothing gains."""
    conditions: list = []
    poor = rows["quality"].to_numpy() == 0
    while poor.any() and not poor.all() and len(conditions) < 4:
        before, best = np.log2(poor.mean()), (0.0, None)
        for feature in FEATURES:
            value = rows[feature].to_numpy()
            for threshold in np.unique(np.quantile(value, np.linspace(0, 1, 65))):
                for side, inside in ((">=", value >= threshold), ("<=", value <= threshold)):
                    hits = int((poor & inside).sum())
                    gain = hits * (np.log2(hits / inside.sum()) - before) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (feature, side, float(threshold), inside))
        if best[1] is None:
            break
        *condition, inside = best[1]
        conditions.append(tuple(condition))
        rows, poor = rows[inside], poor[inside]
    return tuple(conditions)


def _prune(conditions: tuple, rows: pd.DataFrame) -> Rule | None:
    """Drop final conditions as long as the rule does no worse on unseen rows."""
    best: tuple[float, Rule] | None = None
    for length in range(1, len(conditions) + 1):
        rule = Rule(conditions[:length], 0.0)
        inside = rule.holds(rows)
        poor = int((rows["quality"].to_numpy()[inside] == 0).sum())
        worth = (2 * poor - inside.sum()) / max(inside.sum(), 1)
        if poor >= 2 and (best is None or worth > best[0]):
            best = (worth, Rule(rule.conditions, poor / inside.sum()))
    return best[1] if best else None


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that holds rejects, and what no rule covers stays."""
    decided = F.lit(True)
    for rule in reversed(rules):
        decided = F.when(rule.expression(), False).otherwise(decided)
    return decided


def judged_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, print, COUNTS, base_failed and kept for every row of ``documents``.

    base_failed marks texts under ten words or with more than a fifth of their
    words in repeated runs; kept is false for these, else the learned verdict.
    """
    statistics = text_statistics(documents).checkpoint()
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    kept = ~failed & verdict(learn_rules(statistics, labels))
    return statistics.withColumns({"base_failed": failed, "kept": kept})


def kept_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judged_documents`` keeps, with all their columns."""
    poor = judged_documents(documents, labels).where("not kept").select("print").distinct().checkpoint()
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    return join_facts(documents.select(F.xxhash64("text").alias("print"), whole), poor, ["print"], "left_anti").select("doc.*")
