"""Base scores against direct counts, a proper distribution, and held-out likelihood."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from navlake.llm import hidden_markov
from navlake.llm.hidden_markov import text_likelihood
from navlake.llm.sampling import even_sample


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent", [65_536, 300])
def test_held_out_texts(spark, small_dir, monkeypatch, frequent):
    monkeypatch.setattr(hidden_markov, "FREQUENT", frequent)
    monkeypatch.setattr(hidden_markov, "OWN_CLASSES", 200)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows += [(5001, None), (5001, None), (5002, ""), (5004, "The unseenword of THE"), (5004, "The unseenword of THE"), (None, "the")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")
    got = text_likelihood(docs, docs.where("doc_id % 5 != 1")).collect()
    count = Counter(w for i, t in rows if i is not None and i % 5 != 1 for w in _words(t))
    total, size = sum(count.values()), len(count)
    expected = []
    for i, t in rows:
        words = _words(t)
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words)
        expected.append((i or 0, len(words), sum(count[w] > 0 for w in words), total, round(base, 5)))
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == sorted(expected)
    held = [r for r in got if r.doc_id and r.doc_id % 5 == 1 and r.doc_id < 5000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_all_one_word_texts_add_up(spark):
    words = ["a", "b", "c", "aa", "ba", "ca"]
    texts = [" ".join(words[(i * k) % 6] for k in range(i % 4)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tries = spark.createDataFrame([(0, "")] + [(1, w) for w in words], "doc_id long, text string")
    scores = [10**r.score for r in text_likelihood(tries, docs).collect()]
    assert 0 < sum(scores) < 1 and np.isfinite(scores).all()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "x y"), (2, None)], "doc_id long, text string")
    assert [r.n_known for r in text_likelihood(docs, docs.limit(0)).collect()] == [0, 0]
    assert text_likelihood(docs.limit(0), docs).collect() == []
    long = spark.createDataFrame([(1, "q r " * 100_000)], "doc_id long, text string")
    assert math.isfinite(text_likelihood(long, docs).first().score)


def test_learns_texts_that_the_start_lacks(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "even_sample", lambda texts, _: texts.where("doc_id < 100"))
    rng = np.random.default_rng(3)
    plain = [" ".join(f"p{k}" for k in rng.integers(0, 40, 60)) for _ in range(100)]
    # In these every other word is of another kind, which is worth log10(2) a word.
    turns = [" ".join(f"{'xy'[k % 2]}{n}" for k, n in enumerate(rng.integers(0, 40, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(plain + turns)), "doc_id long, text string")
    later = [r for r in text_likelihood(docs, docs).collect() if r.doc_id >= 100]
    assert sum(r.score - r.base_score for r in later) > 0.25 * sum(r.n_tokens for r in later)


def test_sample_of_a_huge_table_is_not_empty(spark):
    assert even_sample(spark.range(8_000_000).withColumnRenamed("id", "doc_id"), 4).count() > 0
