"""Capped water-filling and the seeded choice of documents."""

from hypothesis import given
from hypothesis import strategies as st

from navlake.llm.mixing import fill_targets, mix_plan, mixed_documents


@given(st.lists(st.tuples(st.integers(0, 10**9), st.sampled_from([1, 2, 3])), min_size=1, max_size=20))
def test_targets_fill_up_to_the_maximum(rows):
    sizes, weights = zip(*rows)
    total = 1.5 * sum(sizes)
    targets = fill_targets(list(sizes), list(weights), total, 2.0)
    assert abs(sum(targets) - total) <= 1e-6 * max(total, 1)
    free = {round(t / w, 3) for s, w, t in zip(sizes, weights, targets) if t < 2 * s * (1 - 1e-9)}
    level = max(free, default=float("inf"))
    assert all(t <= 2 * s * (1 + 1e-9) for s, t in zip(sizes, targets))
    assert not free or max(free) - min(free) <= 1e-6 * level + 0.002
    assert all(t / w <= level * (1 + 1e-6) + 0.002 for w, t in zip(weights, targets))


def _documents(spark):
    rows = [(i, "w " * (i * 37 % 90), ["b", "a", None, "é", "b", "b"][i % 6], -1) for i in range(900)]
    rows += [(5, None, "a", 0), (None, "x y z", "only", 0), (7, "", None, 0), (8, "q q", "b", 0), (8, "q q", "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_sources_end_near_their_targets_and_reruns_agree(spark):
    docs = _documents(spark)
    rows = mix_plan(docs).collect()
    assert len(rows) == docs.count() and {r.copies for r in rows} <= {0, 1, 2}
    assert sorted(map(str, rows)) == sorted(map(str, mix_plan(docs.repartition(7)).collect()))
    taken, goal = {}, {}
    for r in rows:
        taken[r.doc.source] = taken.get(r.doc.source, 0) + r.copies * r.size
        goal[r.doc.source] = (r.target, r.source_size)
    assert {s: size for s, (_, size) in goal.items()}[None] == sum(i * 37 % 90 for i in range(900) if i % 6 == 2)
    assert all(abs(taken[s] - t) <= 45 or s == "only" for s, (t, _) in goal.items())


def test_mix_repeats_rows_with_their_columns(spark):
    docs = _documents(spark)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs).count() == sum(r.copies for r in mix_plan(docs).collect())
    assert mixed_documents(docs.limit(0)).collect() == []
