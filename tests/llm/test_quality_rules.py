"""Text statistics against direct counting, and learned rules on held-out rows."""

import re

import numpy as np
import pandas as pd

from navlake.llm.quality_rules import FEATURES, cover_poor, judged_documents, text_statistics

ODD = [
    None, "", " \n\t", "one", "a\nb\na\n\na \na", "a b c d e f a b c d e\n" * 3, "x " * 40, "é|ü #<> $%&*\r\nÀB\r\nÀB\r",
    "no break\n", "  non breaking   q", "w " + " ".join(map(str, range(300_000))),
]


def _direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen: dict = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    repeated = {i + j for i, r in enumerate(runs) if seen[r] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_direct_counts(spark, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[2:7] for r in text_statistics(docs).collect()}
    assert got == {i: _direct(t) for i, t in enumerate(texts)}


def test_rules_separate_made_up_rows():
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({f: rng.random(3000) for f in FEATURES})
    rows["quality"] = (~((rows.symbols_per_word > 0.8) | ((rows.capital_share > 0.6) & (rows.words < 0.3)))).astype(int)
    rules = cover_poor(rows, 0.9, 12)
    caught = np.any([r.holds(rows) for r in rules], axis=0)
    assert (caught == (rows.quality == 0)).mean() > 0.97


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    assert [(r.base_failed, r.kept) for r in judged_documents(docs, labels).collect()] == [(True, False)] * 3
    assert judged_documents(docs.limit(0), labels.limit(0)).collect() == []


def test_good_documents_stay_and_poor_ones_go(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = judged_documents(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    rows = judged.where("not base_failed").toPandas()
    good, poor = rows[rows.quality == 1], rows[rows.quality == 0]
    assert good.kept.mean() > 0.97 and poor.kept.mean() < 0.5
