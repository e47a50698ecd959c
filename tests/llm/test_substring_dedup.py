"""Repeated passages against a comparison of every window, and the cover property."""

import hashlib
import random

import pytest

from navlake.llm.substring_dedup import COVERS, passage_report, without_repeats

SCHEMA = "doc_id long, text string, print string, row int, id string"


def test_covers_align_any_two_places():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def _brute(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "p", 1, "x") for i, t in rows], SCHEMA)


def _rows(seed, window):
    rng = random.Random(seed)
    passages = [[f"p{rng.randrange(50)}" for _ in range(rng.choice([window - 1, window, window + 7, 4 * window]))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            words += [f"w{rng.randrange(9999)}" for _ in range(rng.randrange(window))] + rng.choice(passages)
        rows.append((i * 2 + 10, rng.choice([" ", "\n"]).join(words)))
    return [*rows, rows[-1], (rows[5][0], rows[7][1]), (1, None), (2, ""), (3, " \t"), (4, " ".join(["same"] * (3 * window)))]


@pytest.mark.parametrize("window", [5, 12, 50])
def test_matches_every_window(spark, window):
    rows = _rows(window, window)
    got = passage_report(_documents(spark, rows), window).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows, window)


def test_cut_texts_keep_the_other_words_columns_and_spacing(spark):
    a, b = " ".join(f"a{k}" for k in range(60)), "\n".join(f"é{k}" for k in range(30))
    rows = [(1, a), (2, b + "\n" + a + "  tail  x"), (3, a), (4, " kept \n as it is "), (5, None), (None, "end " + a)]
    got = without_repeats(_documents(spark, rows), 50)
    assert got.columns == ["doc_id", "text", "print", "row", "id"]
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: a, 2: b + "\ntail  x", 4: " kept \n as it is ", 5: None, None: "end"
    }


def test_no_rows(spark):
    assert passage_report(_documents(spark, []).limit(0), 50).collect() == []
