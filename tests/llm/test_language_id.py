"""Recursions against full enumeration, held-out accuracy and code-switched text."""

import itertools

import numpy as np

from navlake.llm.chains import Chains
from navlake.llm.language_id import document_languages, learn_languages


def test_recursions_match_the_sum_over_all_paths():
    rng = np.random.default_rng(3)
    first, start, moves = np.array([0, 4, 4, 5, 10]), rng.random(3), rng.random((3, 3))
    fits = rng.random((10, 3))
    chains = Chains(first)
    seen, scale = chains.forward(fits, start, moves)
    posterior = seen * chains.backward(fits, moves, scale)
    for chain, (low, high) in enumerate(zip(first, first[1:])):
        total, expected = 0.0, np.zeros((high - low, 3))
        for path in itertools.product(range(3), repeat=high - low):
            p = np.prod([(start[s] if k == 0 else moves[path[k - 1], s]) * fits[low + k, s] for k, s in enumerate(path)])
            total += p
            for k, s in enumerate(path):
                expected[k, s] += p
        if high > low:
            assert np.isclose(np.exp(chains.totals(np.log(scale))[chain]), total)
            assert np.allclose(posterior[low:high], expected / total)


def test_held_out_documents_and_switches(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = learn_languages(docs.where("doc_id % 4 != 2"))
    held = docs.where("doc_id % 4 = 2")
    rows = document_languages(held, model).join(held.select("doc_id", "lang"), "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97 and rows.score.between(0, 1).all()
    parts = {r.lang: " ".join(r.text.split()[:30]) for r in held.where("length(text) between 800 and 3000").collect()}
    mixed = spark.createDataFrame([(1, parts["en"] + " " + parts["de"])], "doc_id long, text string")
    spans = document_languages(mixed, model, spans=True).first().spans
    assert spans[0].lang == "en" and spans[-1].lang == "de" and any(27 <= s.word <= 33 for s in spans)


def test_learns_a_language_of_short_texts_only(spark):
    long = [(k, "the river runs past the old stone house and then on to the sea " * 2, "en") for k in range(60)]
    short = [(100 + k, f"stara kuća {'uz reku' if k % 2 else 'kraj mora'}", "sr") for k in range(60)]
    docs = spark.createDataFrame(long + short, "doc_id long, text string, lang string")
    got = document_languages(docs, learn_languages(docs)).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_odd_tables(spark):
    texts = [None, "", "12 34 !", "€ — …", "Ж", "a", "word " * 50_000]
    docs = spark.createDataFrame([(None, t, "en", 0) for t in texts], "doc_id long, text string, lang string, score int")
    got = [r.lang_pred for r in document_languages(docs, learn_languages(docs)).collect()]
    assert got == ["und"] * 4 + ["en"] * 3
    assert document_languages(docs.limit(0), learn_languages(docs.limit(0))).collect() == []
