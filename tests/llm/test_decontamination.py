"""Benchmark items in documents against a direct comparison of shingles."""

import random
import re

from navlake.llm.decontamination import benchmark_leaks, without_leaks


def _words(text):
    return re.findall(r"\w+", (text or "").lower())


def _runs(text, size):
    words = _words(text)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def _shared(item, text):
    """Shingles of an item, or its whole run if it is short, and how many of them the text has."""
    size = min(5, len(_words(item)))
    return len(_runs(item, size)), len(_runs(item, size) & _runs(text, size))


def test_matches_a_direct_comparison(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 5, 6, 14, 40])))) for i in range(30)]
    items += [(99, None), (98, ""), (items[3][0], items[3][1]), (None, items[9][1])]
    docs = [(1000, None), (1001, ""), (None, "start " + items[9][1])]
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randrange(300)))]
        for _ in range(rng.randrange(3)):
            held = rng.choice(items)[1] or ""
            words = held.split()
            if len(words) > 20 and rng.random() < 0.6:
                words[rng.randrange(len(words))] = "changed"
            parts += [", ".join(words).upper(), word()]
        docs.append((i, "\n".join(parts)))
    docs.append(docs[-1])
    expected = {(d, i, *_shared(q, t)) for d, t in docs for i, q in items}
    expected = {x for x in expected if x[2] and 100 * x[3] >= 80 * x[2]}
    assert {n for *_, n, _ in expected} >= {1, 2, 10}
    documents = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in benchmark_leaks(documents, benchmark).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, *_ in expected}
    assert benchmark_leaks(documents.limit(0), benchmark).collect() == []
    assert benchmark_leaks(documents, benchmark.limit(0)).collect() == []


def test_clean_texts_stay_beside_a_leak_with_the_same_id(spark):
    leak, clean = "one two three four five six", "a text without any leak in it"
    documents = spark.createDataFrame([(None, leak), (None, clean), (1, leak), (1, clean), (1, None)], "doc_id long, text string")
    kept = without_leaks(documents, spark.createDataFrame([(7, leak)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, clean), (1, clean), (1, None)], key=str)
