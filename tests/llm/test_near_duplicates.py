"""Near-duplicate groups against a comparison of every pair of documents."""

import random
import re

import pytest

from navlake.llm.near_duplicates import near_duplicate_groups, one_of_each_group, size_bands

SCHEMA = "doc_id long, text string, set_id string, id string"


def _set(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())


def _brute(rows, words, percent):
    sets = {i: _set(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def _run(spark, rows, words, percent):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words, percent).collect())


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 60)])
def test_matches_every_pair(spark, words, percent):
    rng = random.Random(words)
    rows = []
    for base in range(12):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 12, 30, 80, 300]))]
        for _ in range(9):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
            rows.append((len(rows) * 3 + 5, rng.choice([" ", "\n", " \t"]).join(copy).replace("w1", "W1")))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one two"), (900, "One  two"), (901, "Ünique word é"), (902, "ünique word é")]
    expected = _brute(rows, words, percent)
    assert _run(spark, rows, words, percent) == sorted((i, *v) for i, v in expected.items())


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("navlake.llm.near_duplicates.BLOCK_SHINGLES", 900)
    rng = random.Random(5)
    text = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(70):
        copy = list(text)
        copy[rng.randrange(60)] = f"x{i}"
        copy[rng.randrange(60)] = f"y{i}"
        rows.append((i, " ".join(copy)))
    expected = _brute(rows, 3, 90)
    assert _run(spark, rows, 3, 90) == sorted((i, *v) for i, v in expected.items())


@pytest.mark.parametrize("percent", [90, 60])
def test_copies_on_both_sides_of_a_band_end_meet_across_partitions(spark, percent):
    rows = []
    for end in size_bands(percent, 1500)[6:-2].tolist():
        text = [f"t{end}w{k}" for k in range(end + 2)]  # as many shingles as the band's end
        rows += [(len(rows), " ".join(text[:-1])), (len(rows) + 1, " ".join(text))]
    apart = spark.sparkContext.parallelize([(i, t, "x", "y") for i, t in rows], len(rows))
    got = near_duplicate_groups(spark.createDataFrame(apart, SCHEMA), 3, percent).collect()
    expected = _brute(rows, 3, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert len({group for _, group in expected.values()}) == len(rows) // 2


def test_odd_rows(spark):
    long = " ".join(f"v{k}" for k in range(60_000))
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, "z z z z"), (8, long), (9, long + " end")]
    got = near_duplicate_groups(spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (9, "A b c d e f"), (None, "a b c d e f"), (None, "z z z z z"), (None, "z z z z z")]
    rows += [(3, None), (4, ""), (5, "other text of seven words stays here")]
    kept = one_of_each_group(spark.createDataFrame([(i, t, "s", "i") for i, t in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "set_id", "id"]
    expected = [(None, "z z z z z"), (3, None), (4, ""), (5, rows[-1][1]), (7, "a b c d e f")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
