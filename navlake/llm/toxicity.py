"""Toxicity scores from a learned lexicon, misspelling-tolerant matching and context.

The lexicon holds words and word beginnings that labelled toxic documents use far
more often than clean ones.  Its terms form a trie.  Words are matched by a
Levenshtein automaton that walks the trie, so one pass over a word finds every
term within one edit.  Each hit is weighed by its context: a term in quotation
marks, or near a word that reports speech, counts for less.  The weighed hits of
a document give its score through a small logistic model.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.llm.sampling import even_sample

_TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
_QUOTES = frozenset('"“”„«»')
#: Words that announce someone else's words, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote called quote quoted word term sagte schrieb nannte wort dit écrit appelé mot dijo escribió llamó palabra".split()
)
WINDOW = 12
QUOTED_WEIGHT, REPORTED_WEIGHT, MISSPELLED_WEIGHT = 0.15, 0.6, 0.8
_MEMO_WORDS = 200_000


@dataclass
class Lexicon:
    """Terms in a trie, and the automaton that finds them with at most one edit.

    ``terms`` maps a term to whether it also matches as the beginning of a longer
    word.  Terms under five letters match exactly.  ``known`` are ordinary words
    that are near a term but no misspelling of it.
    """

    terms: dict[str, bool]
    known: frozenset[str] = frozenset()
    _children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    _ends: dict[int, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.terms:
            node = 0
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            self._ends[node] = term
        self._steps: list[dict[str, int]] = []
        self._results: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._start = self._state({0: 0})
        self._memo: dict[str, tuple | None] = {}

    def _state(self, places: dict[int, int]) -> int:
        """Number of the automaton's state for trie nodes with the edits used to reach them."""
        for node, edits in list(places.items()):
            if edits == 0:  # a letter of the term is missing in the word
                for child in self._children[node].values():
                    places.setdefault(child, 1)
        key = tuple(sorted(places.items()))
        if key not in self._numbers:
            self._numbers[key] = len(self._steps)
            self._steps.append({})
            ends = [(e, self._ends[n]) for n, e in key if n in self._ends and (e == 0 or len(self._ends[n]) >= 5)]
            self._results.append((min(ends, default=None), min((x for x in ends if self.terms[x[1]]), default=None), key))
        return self._numbers[key]

    def _step(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}
        for node, edits in self._results[state][2]:
            children = self._children[node]
            if letter in children:
                places[children[letter]] = min(edits, places.get(children[letter], 2))
            if edits == 0:
                for other in (node, *children.values()):  # a letter too many, or another letter
                    places.setdefault(other, 1)
        target = self._steps[state][letter] = self._state(places) if places else -1
        return target

    def find(self, word: str) -> tuple[int, str] | None:
        """Edits and term of the best match of a lower-case word."""
        if word in self._memo:
            return self._memo[word]
        state, best = self._start, None
        for letter in word:
            step = self._steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if state < 0:
                break
            if (begun := self._results[state][1]) and (best is None or begun < best):
                best = begun
        if state >= 0 and (whole := self._results[state][0]) and (best is None or whole < best):
            best = whole
        if best and best[0] and word in self.known:
            best = None
        if len(self._memo) >= _MEMO_WORDS:
            self._memo.clear()
        self._memo[word] = best
        return best

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms, self.known)


def context_weight(tokens: list[str], at: int) -> float:
    """How much a hit at a token counts as abuse, from the tokens around it."""
    before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
    quoted = sum(t in _QUOTES for t in before) % 2 == 1 and any(t in _QUOTES for t in after)
    reported = not REPORTING.isdisjoint(before[-4:])
    return (QUOTED_WEIGHT if quoted else 1.0) * (REPORTED_WEIGHT if reported else 1.0)


def evidence(text: str | None, lexicon: Lexicon) -> tuple[list[float], list[str]]:
    """What the logistic model sees of a text, and the terms found."""
    tokens = _TOKEN.findall((text or "").lower())
    find = lexicon.find
    hits = [(k, hit) for k, word in enumerate(tokens) if (hit := find(word))]
    weights = [context_weight(tokens, k) * (MISSPELLED_WEIGHT if edits else 1.0) for k, (edits, _) in hits]
    abuse, terms = sum(weights), {term for _, (_, term) in hits}
    return [math.log1p(abuse), min(abuse, 1.0), 100 * abuse / (len(tokens) + 20)], sorted(terms)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...]

    def score(self, features: list[float]) -> float:
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], features))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def learn_toxicity(documents: DataFrame, labels: DataFrame, most_documents: int = 20_000) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) with a label in ``labels`` (doc_id, toxic 0 or 1).

    At most about ``most_documents`` labelled documents are used, an even sample
    by the hash of doc_id, with their whole texts.  Null labels are left out; of
    several labels the highest counts.  Without toxic documents all scores are low.
    The lexicon takes every word, and beginning of words, that stands in one of 200 toxic documents or
    more and far more often there than in clean ones.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic") > 0).cast("int").alias("toxic"))
    chosen = F.broadcast(even_sample(known.join(documents.select("doc_id"), "doc_id", "left_semi"), most_documents).checkpoint())
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    totals = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = rows.mapInArrow(_word_use, "word string, toxic long, clean long").groupBy("word")
    words = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    begun = words.select(F.explode(F.sequence(F.lit(4), F.greatest(F.length("word") - 1, F.lit(4)))).alias("n"), "*")
    begun = begun.where("n < length(word)").select(F.left("word", F.col("n")).alias("word"), "toxic", "clean", F.lit(True).alias("begins"))
    use = words.where("length(word) > 2").withColumn("begins", F.lit(False)).union(begun.union(
        words.where("length(word) > 3").withColumn("begins", F.lit(True))
    ).groupBy("word", "begins").agg(F.sum("toxic"), F.sum("clean")).select("word", "sum(toxic)", "sum(clean)", "begins"))
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1) * (clean + 1) / (F.col("clean") + 0.5))
    strong = use.where(F.col("toxic") >= max(4, toxic // 200)).withColumn("odds", odds).where("odds > 3")
    terms: dict[str, bool] = {}
    for r in strong.orderBy(F.desc(F.col("toxic") * F.col("odds")), F.desc(F.length("word")), "word", "begins").collect():
        # A chosen beginning covers the words that it begins, and a longer chosen term is surer than its own beginning.
        covered = any((begins and r.word.startswith(t)) or (r.begins and t.startswith(r.word)) for t, begins in terms.items())
        if not covered and r.word not in terms:
            terms[r.word] = r.begins
    near = words.where("clean > 0").select("word").mapInArrow(_near_words(Lexicon(terms)), "word string")
    lexicon = Lexicon(terms, frozenset(r.word for r in near.collect()))
    sample = rows.mapInArrow(_evidence_rows(lexicon), "toxic int, features array<double>").collect()
    return ToxicityModel(lexicon, _fit(np.array([r.features for r in sample]).reshape(-1, 3), np.array([r.toxic for r in sample])))


def _word_use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a batch each word stands."""
    for batch in batches:
        use = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            use[toxic.as_py()].update({w for w in _TOKEN.findall((text.as_py() or "").lower()) if w not in _QUOTES})
        words = list(use[0] | use[1])
        counts = [pa.array([u[w] for w in words], pa.int64()) for u in (use[1], use[0])]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts], ["word", "toxic", "clean"])


def _near_words(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [w for w in batch.column("word").to_pylist() if (hit := lexicon.find(w)) and hit[0]]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    return run


def _evidence_rows(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [evidence(t.as_py(), lexicon)[0] for t in batch.column("text")]
            features = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), features], ["toxic", "features"])

    return run


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a light pull towards zero."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, pull = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - pull @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
    return tuple(map(float, weights)) if len(features) else (-5.0, 0.0, 0.0, 0.0)


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, terms) for every row of ``documents`` (doc_id, text).

    score lies between 0 and 1; terms lists the lexicon terms found.  A null or
    empty text has the score of a text without hits.  Repeated rows and null
    doc_ids stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [evidence(t.as_py(), model.lexicon) for t in batch.column("text")]
            scores = pa.array([model.score(features) for features, _ in found], pa.float64())
            terms = pa.array([terms for _, terms in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, terms], ["doc_id", "score", "terms"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, terms array<string>")
