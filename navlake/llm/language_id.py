"""Languages of words and documents by a linear-chain conditional random field.

Each word is described by its beginnings and endings, a run of letters from its
middle and its identity in a learned lexicon.  The field adds learned transitions
between neighbouring words, so that a text may switch languages.  Forward-backward
gives each word's language probabilities, and their mean is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.llm.chains import Chains
from navlake.llm.sampling import even_sample
from navlake.llm.words import Words, prefix_sums, span_hash, word_blocks

UNKNOWN = "und"
_KINDS, _BUCKETS = 7, 1 << 16
#: Words of a training segment; a training sequence joins two.
_SEGMENT = 12
_BLOCK = 4 << 20
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each feature for each language, and of each language after another."""

    languages: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray

    def probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word's probability of each language, by forward-backward over its document."""
        fits = np.zeros((len(features), len(self.languages)), np.float32)
        for kind in range(_KINDS):
            fits += self.weights[kind][features[:, kind]]
        fits = np.exp(fits - fits.max(axis=1, keepdims=True)).astype(float) + 1e-30
        chains, moves = Chains(first), np.exp(self.moves)
        seen, scale = chains.forward(fits, np.ones(len(moves)), moves)
        return seen * chains.backward(fits, moves, scale)


def word_features(block: Words) -> np.ndarray:
    """For each word a bucket per kind of feature; 0 for words without a letter.  Marks around a word are ignored."""
    data = block.data.copy()
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 32  # capitals like É
    place = np.arange(len(data))
    letter = _LETTER[data]
    last = np.maximum.accumulate(np.where(letter, place, -1))[block.end - 1] + 1
    begin = np.minimum.accumulate(np.where(letter, place, len(data))[::-1])[::-1][block.start]
    worded = (last > block.start) & (begin < block.end)
    begin, end = np.where(worded, begin, block.start), np.where(worded, last, block.end)
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint64)
    size = end - begin

    def letters(start: np.ndarray, count: int) -> np.ndarray:
        code = np.full(len(start), count, np.uint64)
        for k in range(count):
            code = code * np.uint64(257) + np.where(start + k < end, padded[start + k], 0)
        return code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)

    tail = lambda n: letters(np.maximum(end - n, begin), n)
    whole = span_hash(prefix_sums(padded[:-4] + np.uint64(1)), begin, end) >> np.uint64(48)
    middle = letters(begin + np.maximum(size - 3, 0) // 2, 3)
    features = np.column_stack([letters(begin, 2), letters(begin, 4), tail(2), tail(3), tail(4), middle, whole])
    return np.where(worded[:, None], np.maximum(features, 1), 0).astype(np.int32)


def learn_languages(documents: DataFrame, most_documents: int = 4_000, segments: int = 8, rounds: int = 3) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang), each word taking its document's language.

    At most about ``most_documents`` documents are used, an even sample by the
    hash of doc_id; each gives up to ``segments`` runs of words spread over its whole
    text.  A text that is shorter than a run fills it by repetition.  Two runs make a training sequence, so that switches occur.  Rows without
    text or language are left out.
    """
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    chosen = even_sample(known, most_documents).select("text", "lang")
    rows = chosen.mapInArrow(lambda b: _segments(b, segments), "lang string, features binary").collect()
    languages = tuple(sorted({r.lang for r in rows})) or (UNKNOWN,)
    weights = np.zeros((_KINDS, _BUCKETS, len(languages)), np.float32)
    moves = np.zeros((len(languages), len(languages)))
    rows.sort(key=lambda r: (r.lang, bytes(r.features)))
    features = np.array([np.frombuffer(r.features, np.int32) for r in rows], np.int32).reshape(-1, _SEGMENT, _KINDS)
    labels = np.repeat([[languages.index(r.lang)] for r in rows] or np.zeros((0, 1), int), _SEGMENT, axis=1)
    model, rng, length = LanguageModel(languages, weights, moves), np.random.default_rng(1), 2 * _SEGMENT
    for turn in range(rounds if len(languages) > 1 else 0):
        order = rng.permutation(len(rows))[: len(rows) // 2 * 2]
        for part in np.array_split(order, max(1, len(order) // 256)):
            part = part[: len(part) // 2 * 2]
            if len(part):
                _learn(model, features[part].reshape(-1, _KINDS), labels[part].ravel(), length, 0.3 / (1 + turn))
    weights[:, 0] = 0
    return model


def _learn(model: LanguageModel, features: np.ndarray, labels: np.ndarray, length: int, rate: float) -> None:
    """One step up the likelihood: observed minus expected counts."""
    first = np.arange(0, len(labels) + 1, length)
    wrong = np.eye(len(model.languages))[labels] - model.probabilities(features, first)
    for kind in range(_KINDS):
        np.add.at(model.weights[kind], features[:, kind], (rate * wrong).astype(np.float32))
    inside = np.flatnonzero(np.arange(len(labels)) % length)
    fits = sum(model.weights[kind][features[:, kind]] for kind in range(_KINDS))
    fits = np.exp(fits - fits.max(axis=1, keepdims=True)).astype(float) + 1e-30
    chains, moves = Chains(first), np.exp(model.moves)
    seen, scale = chains.forward(fits, np.ones(len(moves)), moves)
    ahead = fits * chains.backward(fits, moves, scale) / scale[:, None]
    seen_moves = np.zeros_like(moves)
    np.add.at(seen_moves, (labels[inside - 1], labels[inside]), 1)
    model.moves[:] += rate * 10 * (seen_moves - moves * (seen[inside - 1].T @ ahead[inside])) / len(inside)


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True, size=_BLOCK):
            features, found = word_features(block), []
            for k, (low, high) in enumerate(zip(block.first, block.first[1:])):
                runs = max((high - low) // _SEGMENT, int(high > low))
                for run in np.unique(np.linspace(0, runs - 1, min(most, runs)).astype(int)) if runs else ():
                    at = np.resize(np.arange(low, high)[run * _SEGMENT :], _SEGMENT)
                    lang = batch.column("lang")[block.rows.start + k].as_py()
                    found.append({"lang": lang, "features": features[at].tobytes()})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("lang", pa.string()), ("features", pa.binary())]))


def document_languages(documents: DataFrame, model: LanguageModel, spans: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text), and with ``spans`` its parts.

    score is the mean probability of lang_pred over the document's words.  A
    text that is null or has no letter is "und" with score 0.  spans lists, from the start
    of the text, the number of the first word of each stretch in one language and
    that language.  Repeated rows and null doc_ids stay; other columns are ignored.
    """
    fields = "doc_id long, lang_pred string, score double" + ", spans array<struct<word:int,lang:string>>" * spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for block in word_blocks(texts, lower=True, size=_BLOCK):
                yield _judge(block, batch.column("doc_id"), texts, model, spans)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields)


def _judge(block: Words, ids: pa.Array, texts: pa.Array, model: LanguageModel, spans: bool) -> pa.RecordBatch:
    features = word_features(block)
    words = model.probabilities(features, block.first) * (features[:, :1] > 0)
    shares = Chains(block.first).totals(np.column_stack([words, features[:, 0] > 0]))
    mean = shares[:, :-1] / np.maximum(shares[:, -1:], 1)
    best = mean.argmax(axis=1)
    ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[block.data] & (block.data < 128))])
    lettered = ascii_letters[block.bounds[1:]] > ascii_letters[block.bounds[:-1]]
    for k in np.flatnonzero(~lettered & (shares[:, -1] > 0)):  # other scripts, or only signs beyond ASCII
        lettered[k] = any(map(str.isalpha, texts[block.rows.start + int(k)].as_py()))
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
    score = np.where(lettered, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0)
    columns = [ids.slice(block.rows.start, len(best)), pa.array(names, pa.string()), pa.array(score)]
    if spans:
        tag, parts = words.argmax(axis=1), []
        for low, high in zip(block.first, block.first[1:]):
            turns = [k for k in range(low, high) if k == low or tag[k] != tag[k - 1]]
            parts.append([{"word": int(k - low), "lang": model.languages[tag[k]]} for k in turns])
        columns.append(pa.array(parts, pa.list_(pa.struct([("word", pa.int32()), ("lang", pa.string())]))))
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"][: len(columns)])
