"""The audit of sources against a plain count over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

from navlake.llm.source_divergence import source_divergence

_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {k: k + 32 for k in range(65, 91)}
_SCHEMA = "doc_id long, text string, lang string, source string, n long"


def _plain(documents, least, top):
    terms, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in documents:
        lang, source, found = lang or "", source or "", [t.translate(_LOWER) for t in _TERM.findall(text or "")]
        groups.add((lang, source))
        terms[lang, source].update(found)
        seen[lang].update(set(found))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        counts = {s: Counter({t: terms[lang, s][t] for t in kept}) for k, s in groups if k == lang}
        all_of = sum(counts.values(), Counter())

        def shares(count):
            total = sum(count.values())
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, own = shares(all_of), {s: shares(c) for s, c in counts.items()}
        for s in own:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in own if o != s]
            more = [(t, own[s][t] - usual[t]) for t in kept if counts[s][t] and own[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", more, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[:most])]
    return sorted(out)


def _made_up_documents():
    """Texts of a few words with many copies, made up for the test."""
    draw = random.Random(5)
    words = ["The", "the", "ÉTÉ", "été", "don't", "x1y", "日本", "a_b", "\n", "42", "😀", *"bcdefgh"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(12))) for _ in range(60)] + [None, "", "B" * 3000]
    rows = [
        (k, draw.choice(texts), draw.choice(["en", "en", "fr", None]), draw.choice(["s1", "s2", "s2", "s3", None, ""]), 0)
        for k in range(700)
    ]
    rows += [rows[3]] * 40 + [(None, "the été", "en", "s1", 1)] * 3
    return rows + [(900, "rare words", "de", "only", 0), (901, "42", "de", "none", 0), (902, "the", "en", "silent", 0), (903, None, "fr", "silent", 0)]


def test_equals_a_plain_count(spark):
    documents = _made_up_documents()
    rows = spark.createDataFrame(documents, _SCHEMA)
    for least, top in ((30, 50), (5, 3)):
        want = _plain(documents, least, top)
        assert sorted(map(tuple, source_divergence(rows, least, top).collect())) == want
        assert {x[2] for x in want} == {"pair", "term"}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], _SCHEMA)).count() == 0
