"""Text likelihood under a hidden Markov language model.

Every word belongs to a class: frequent words have one each, the others share one
with the words of the same ending.  Hidden states emit classes and follow each
other; a class emits its words in proportion to their counts in the corpus.  States
are trained by incremental Baum-Welch: the texts fall into slices, tasks compute expected counts for
the documents of one slice, Spark adds them up, and the sums of all slices are the next model.  So the
model improves several times in one pass over the texts.  The likelihood of a text is exact,
by the scaled forward recursion over the whole text.

Word counts live in a Spark table and meet the texts in a join, since the
vocabulary grows with the corpus.  Only frequent words, a fixed number of them,
travel with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.llm.chains import Chains
from navlake.llm.joining import ordered_id, plain_id
from navlake.llm.sampling import even_sample
from navlake.llm.words import Words, mix, word_blocks
from navlake.workspace import fresh_dir

#: Frequent words sent with the model, and how many of them have a class of their own.
FREQUENT, OWN_CLASSES = 65_536, 1_500
_ENDINGS = 512
_BLOCK = 4 << 20
#: Training follows a text in pieces of this many tokens; scoring never cuts it.
_PIECE = 256
#: Stands for the end of a text, which counts as a token.
_END = mix(np.array([0x454E44], np.uint64))[0]


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``words`` are the hashes of frequent words in order, with their ``counts`` and ``classes``."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_mass: np.ndarray
    tokens: int
    distinct: int
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token and its place among the frequent words, -1 for others."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.where(self.words[at] == words, at, -1)
        return np.where(at >= 0, self.classes[at], endings), at


def _tokens(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each token, every text closed by its end, and where each text's tokens begin."""
    last = block.data[block.end - 1].astype(np.int64)
    before = np.where(block.end - 1 > block.start, block.data[block.end - 2], 0).astype(np.int64)
    endings = (last * 31 + before) * 0x9E3779B1 % (1 << 32) * _ENDINGS >> 32
    words = np.insert(block.hashes(), block.first[1:], _END)
    return words, np.insert(endings, block.first[1:], 0), block.first + np.arange(len(block.first))


def _blocks(batch: pa.RecordBatch) -> Iterator[Words]:
    return word_blocks(batch.column("text"), lower=True, size=_BLOCK)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            words, endings, _ = _tokens(block)
            word, at, count = np.unique(words, return_index=True, return_counts=True)
            columns = [pa.array(word.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "count"])


def _expected(model: HiddenMarkovModel, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected counts of starts, moves and emissions over some texts, and their log-likelihood, as one flat array."""
    pieces = np.unique(np.concatenate([first, *(np.arange(a, b, _PIECE) for a, b in zip(first, first[1:]))]).astype(int))
    fits, chains = model.emits.T[classes], Chains(pieces)
    seen, scale = chains.forward(fits, model.start, model.moves)
    ahead = chains.backward(fits, model.moves, scale)
    posterior = seen * ahead
    inside = np.ones(len(classes), bool)
    inside[pieces[:-1]] = False
    inside = np.flatnonzero(inside)
    moved = model.moves * (seen[inside - 1].T @ (fits * ahead / scale[:, None])[inside])
    emitted = [np.bincount(classes, weights=p, minlength=model.emits.shape[1]) for p in posterior.T]
    return np.concatenate([posterior[pieces[:-1]].sum(axis=0), moved.ravel(), *emitted, [np.log(scale).sum()]])


def _updated(model: HiddenMarkovModel, counts: np.ndarray) -> HiddenMarkovModel:
    states = len(model.start)
    start, moves, emits, _ = np.split(counts, [states, states + states * states, -1])
    share = lambda x, extra: (x + extra) / (x + extra).sum(axis=-1, keepdims=True)
    parts = share(start, 0.1), share(moves.reshape(states, states), 0.1), share(emits.reshape(states, -1), 0.01)
    return HiddenMarkovModel(**{**vars(model), **dict(zip(("start", "moves", "emits"), parts))})


def train(
    texts: DataFrame, vocabulary: DataFrame, states: int = 8, passes: int = 3, slices: int = 20, first_texts: int = 400
) -> HiddenMarkovModel:
    """Train on ``texts`` (doc_id, text) with their ``vocabulary`` (word, ending, count).

    The states start from a few rounds over about ``first_texts`` texts.  Then all texts
    are read ``passes`` times, in ``slices`` by the hash of doc_id.  After every slice the model is made anew
    from the latest expected counts of each slice.
    """
    total = vocabulary.agg(F.sum("count"), F.count("*")).first()
    top = vocabulary.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    own = np.arange(len(top)) < OWN_CLASSES
    classes = np.where(own, _ENDINGS + np.arange(len(top)), top["ending"].to_numpy(int))
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    # Mass of each shared class: its tokens and half a token for every distinct word and an unseen one.
    mass = np.full(_ENDINGS, 0.5)
    for ending, tokens, distinct in vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect():
        mass[ending] += tokens + 0.5 * distinct
    np.add.at(mass, top["ending"].to_numpy(int)[own], -(top["count"].to_numpy(float)[own] + 0.5))
    rng = np.random.default_rng(5)
    emits = rng.dirichlet(np.full(_ENDINGS + OWN_CLASSES, 1.0), states)
    model = HiddenMarkovModel(
        words[order], top["count"].to_numpy(np.int64)[order], classes[order], mass, int(total[0] or 0), int(total[1]),
        np.full(states, 1 / states), rng.dirichlet(np.ones(states), states), emits,
    )
    if not model.tokens:
        return model
    sample = even_sample(texts, first_texts).select("text").mapInArrow(_samples, "words binary, endings binary").collect()
    if sample:
        pieces = [(np.frombuffer(r.words, np.uint64), np.frombuffer(r.endings, np.int64)) for r in sample]
        first = np.cumsum([0, *(len(w) for w, _ in pieces)])
        classes, _ = model.look_up(*(np.concatenate(x) for x in zip(*pieces)))
        for _ in range(25):
            model = _updated(model, _expected(model, classes, first))
    path = fresh_dir(texts.sparkSession, "hidden-markov")
    sliced = texts.select("text", F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(slices)).cast("int").alias("slice"))
    encoded = sliced.mapInArrow(_class_task(model), "slice int, classes binary, first binary")
    encoded.write.partitionBy("slice").parquet(path)
    encoded = texts.sparkSession.read.schema(encoded.schema).parquet(path)
    latest = np.zeros((slices, states + states * states + states * emits.shape[1] + 1))
    for turn in range(passes * slices):
        own = encoded.where(F.col("slice") == turn % slices).select("classes", "first")
        cells = own.mapInArrow(_count_task(model), "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
        latest[turn % slices] = 0
        for cell, value in cells:
            latest[turn % slices, cell] = value
        model = _updated(model, latest.sum(axis=0))
    return model


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to four pieces from all over each text."""
    for batch in batches:
        for block in _blocks(batch):
            words, endings, first = _tokens(block)
            at = [
                (int(k), int(min(k + _PIECE, high)))
                for low, high in zip(first, first[1:])
                for k in np.unique(np.linspace(low, max(low, high - _PIECE), 4).astype(int))
            ]
            columns = [pa.array([x[a:b].tobytes() for a, b in at], pa.binary()) for x in (words, endings)]
            yield pa.RecordBatch.from_arrays(columns, ["words", "endings"])


def _class_task(model: HiddenMarkovModel):
    """For the texts of each slice the class of every token, which stays the same throughout, and where each text's tokens begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                words, endings, first = _tokens(block)
                classes, lengths = model.look_up(words, endings)[0].astype(np.int16), np.diff(first)
                of = batch.column("slice").to_numpy()[block.rows]
                for k in np.unique(of):
                    parts = classes[np.repeat(of == k, lengths)], np.append(0, np.cumsum(lengths[of == k])).astype(np.int64)
                    columns = [pa.array([k], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)]
                    yield pa.RecordBatch.from_arrays(columns, ["slice", "classes", "first"])

    return run


def _count_task(model: HiddenMarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: np.ndarray | float = 0.0
        for batch in batches:
            for classes, first in zip(*(batch.column(k).to_pylist() for k in ("classes", "first"))):
                sums = sums + _expected(model, np.frombuffer(classes, np.int16), np.frombuffer(first, np.int64))
        cells = np.flatnonzero(sums)
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(sums[cells])], ["cell", "value"])

    return run


def text_likelihood(documents: DataFrame, training: DataFrame, states: int = 8, passes: int = 3) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents`` (doc_id, text).

    The model learns from all texts of ``training``, which has the same columns, in
    ``passes`` over them.
    score is the model's log10 probability of the whole text with its end,
    base_score that of the words taken one by one by their smoothed counts; n_known
    counts tokens that training has.  Null and empty texts consist of their end.
    Letters A to Z count as lower case.  Repeated rows and null doc_ids stay; other
    columns are ignored.  Without any training text base_score uses the smoothing alone, and score
    comes from untrained states.
    """
    vocabulary = training.select("text").mapInArrow(_vocabulary, "word long, ending int, count long").groupBy("word")
    vocabulary = vocabulary.agg(F.min("ending").alias("ending"), F.sum("count").alias("count")).checkpoint()
    model = train(training.select("doc_id", "text"), vocabulary, states, passes)
    keyed = documents.select(ordered_id().alias("id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    own = keyed.mapInArrow(_score_task(model), "id long, key long, n_tokens long, known long, worth double, rest double")
    own = own.checkpoint()
    rare = keyed.select("key", "text").mapInArrow(_rare_task(model), "key long, word long, n int").join(vocabulary, "word")
    log = F.log10(F.col("count") + 0.5) - F.log10(F.lit(0.5))
    rare = rare.groupBy("key").agg(F.sum("n").alias("rare"), F.sum(F.col("n") * log).alias("more"))
    copies = own.groupBy("key").agg(F.count("*").alias("copies"))  # equal rows have counted into each other
    rare = rare.join(copies, "key").select("key", F.expr("rare div copies").alias("rare"), (F.col("more") / F.col("copies")).alias("more"))
    worth = F.col("worth") + F.coalesce("more", F.lit(0.0))
    share = F.lit(float(np.log10(model.tokens + 0.5 * (model.distinct + 1))))
    return own.join(rare, "key", "left").select(
        plain_id("id").alias("doc_id"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (worth - F.col("n_tokens") * share).alias("base_score"),
        (worth + F.col("rest")).alias("score"),
    )


def _score_task(model: HiddenMarkovModel):
    """Per text: worth, the sum of log10(count + 0.5) as far as known here, and rest, all else of the score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth_of = np.log10(np.append(model.counts, 0) + 0.5)  # the last stands for words not among the frequent
        for batch in batches:
            for block in _blocks(batch):
                words, endings, first = _tokens(block)
                chains, (classes, at) = Chains(first), model.look_up(words, endings) if len(model.words) else (endings, endings * 0 - 1)
                _, scale = chains.forward(model.emits.T[classes], model.start, model.moves)
                shared = np.log10(model.class_mass)[np.minimum(classes, _ENDINGS - 1)]
                rest = np.log10(scale) - np.where(classes < _ENDINGS, shared, worth_of[at])
                sums = chains.totals(np.column_stack([at >= 0, worth_of[at], rest]))
                rows = batch.slice(block.rows.start, len(first) - 1)
                columns = [rows.column("id"), rows.column("key"), pa.array(np.diff(first)), pa.array(sums[:, 0].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sums[:, 1]), pa.array(sums[:, 2])], ["id", "key", "n_tokens", "known", "worth", "rest"]
                )

    return run


def _rare_task(model: HiddenMarkovModel):
    """Every text's words that are not among the frequent, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                words, endings, first = _tokens(block)
                at = model.look_up(words, endings)[1] if len(model.words) else endings * 0 - 1
                rare = np.flatnonzero(at < 0)
                owner, word = np.searchsorted(first, rare, "right") - 1, words[rare]
                order = np.lexsort((word, owner))
                owner, word = owner[order], word[order]
                new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])))[: len(word)]
                keys = batch.column("key").slice(block.rows.start, len(first) - 1).to_numpy()
                count = np.diff(np.append(new, len(word))).astype(np.int32)
                columns = [pa.array(keys[owner[new]]), pa.array(word[new].view(np.int64)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n"])

    return run
