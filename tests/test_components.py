"""Connected components: long chains, hubs, repeats and odd rows."""

import random

from navlake.operators.components import connected_components, min_label_components


def _brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in list(parent)}


def _components(spark, pairs):
    links = spark.createDataFrame(pairs, "a int, b int")
    return {r.node: r.component for r in connected_components(links, "a", "b").collect()}


def test_random_graphs_hubs_and_repeats(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    pairs += [(500, n) for n in range(501, 560)] + pairs[:10] + [(7, 7), (999, 999)]
    assert _components(spark, pairs) == _brute(pairs)


def test_a_chain_of_150_codes_is_one_component(spark):
    shared = [(code, f"isin{code}") for code in range(1, 151)] + [(code, f"isin{code - 1}") for code in range(2, 151)]
    edges = spark.createDataFrame(shared, "code int, isin string")
    got = {r.code: r.component for r in min_label_components(edges, "code", "isin").collect()}
    assert got == {code: 1 for code in range(1, 151)}


def test_nulls_and_no_rows(spark):
    assert _components(spark, [(None, 1), (2, None)]) == {}
    assert _components(spark, []) == {}
