"""Matching against plain edit distance, context, and held-out accuracy."""

import pickle
import random

from pyspark.sql import functions as F

from navlake.llm.toxicity import Lexicon, context_weight, evidence, learn_toxicity, toxicity_scores


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    terms = {word(rng.randrange(3, 8)): rng.random() < 0.4 for _ in range(25)}
    lexicon = pickle.loads(pickle.dumps(Lexicon(terms)))
    for w in {word(rng.randrange(0, 11)) for _ in range(3000)}:
        found = []
        for term, begins in terms.items():
            edits = min(_distance(w[:n], term) for n in range(len(w) + 1)) if begins else _distance(w, term)
            if edits == 0 or (edits == 1 and len(term) >= 5):
                found.append((edits, term))
        assert (lexicon.find(w) or (9,))[0] == min(found, default=(9,))[0], w


def test_quotation_counts_for_less_than_abuse():
    # Sentences made up for the test.
    lexicon = Lexicon({"grumbler": False}, frozenset({"grumble"}))
    score = lambda text: evidence(text, lexicon)[0][0]
    assert score("you are a GRUMBLER!") > score("you are a grumblr!") > score('he said "grumbler" once') > 0
    assert score("they grumble") == score("") == score(None) == 0
    assert context_weight(["a", '"', "x", '"'], 2) < context_weight(["a", "x", "b"], 1) == 1


def test_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = learn_toxicity(docs.where("doc_id % 3 != 1"), labels)
    rows = toxicity_scores(docs.where("doc_id % 3 = 1"), model).join(labels.where("toxic is not null"), "doc_id").toPandas()
    hit = rows.score >= 0.7
    assert (rows.toxic[hit] == 1).mean() > 0.95
    assert hit[rows.toxic == 1].mean() > 0.8


def test_a_short_term_is_learned_beside_a_longer_one(spark):
    """Texts with made-up terms of abuse, of which one is the beginning of the other."""
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choice(["river", "stone", "window", "paper", "garden", "letter"]) for _ in range(20))
    kinds = ["grum"] * 60 + ["grumbozo"] * 90 + [""] * 300
    rows = [(k, f"{plain()} {term} {plain()}", int(bool(term))) for k, term in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, learn_toxicity(docs, docs)).collect()}
    assert min(s for k, s in scores.items() if k < 150) > 0.7 > 0.3 > max(s for k, s in scores.items() if k >= 150)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "word", 3)], "doc_id long, text string, toxic int")
    model = learn_toxicity(docs, docs.limit(0))
    assert [r.score < 0.1 for r in toxicity_scores(docs.withColumn("score", F.lit(1)), model).collect()] == [True] * 3
    assert toxicity_scores(docs.limit(0), learn_toxicity(docs, docs)).collect() == []
