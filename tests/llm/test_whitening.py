"""Eigenpairs against a full decomposition, and whitening against plain numpy on small made-up vectors."""

import numpy as np
import pytest

from navlake.llm.spectrum import eigenvalues_above, leading_eigenpairs
from navlake.llm.whitening import whitened_components

_SCHEMA = "vec_id long, embedding array<float>, label int"


def _symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [np.geomspace(1e6, 1e-3, 40), np.linspace(5, 4.999, 12), np.array([3.0, 3, 3, 1, 1, 0, 0]), np.ones(6), np.array([2.0])],
)
def test_eigenpairs_are_those_of_a_full_decomposition(values):
    matrix = _symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 32)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    np.testing.assert_allclose(found, want[: len(found)], rtol=0, atol=1e-13 * values.max() * len(values))
    assert len(found) == min(32, int((values > 0).sum()))
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * values.max() * len(values))


def test_counts_of_matrices_without_usable_diagonal():
    swap = np.array([[0.0, 1], [1, 0]])
    assert [eigenvalues_above(swap, s) for s in (-2, -0.5, 0, 0.5, 2)] == [2, 1, 1, 1, 0]
    assert eigenvalues_above(np.zeros((3, 3)), 0) == 0
    assert leading_eigenpairs(np.zeros((3, 3)), 3)[0].size == 0


def _made_up_vectors():
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 0.5] + [0, 50_000, 0, -7, 1, 0]
    return [(k, [float(x) for x in v], 0) for k, v in enumerate(vectors.astype(np.float32))]


def test_whitened_vectors_match_numpy(spark):
    good = _made_up_vectors()
    good += [good[0], (None, good[1][1], 1)]
    odd = [(900, None, 0), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] * 6, 0), (904, [], 0), (905, [1.0], 0)]
    rows = whitened_components(spark.createDataFrame(good + odd, _SCHEMA), components=4).collect()
    levels = np.array([np.floor(64 * np.array(v)) + 1_000_000 for _, v, _ in good]).astype(np.int64)
    n, sums = len(levels), levels.sum(axis=0)
    assert len(rows) == 4 * n and {r.n for r in rows} == {n}
    centred = levels - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    for component in range(1, 5):
        own = [r for r in rows if r.component == component]
        got = sorted((abs(r.whitened), r.deviation) for r in own)
        exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in levels]
        plain = sorted(zip(np.abs(want[:, component - 1]), exact))
        np.testing.assert_allclose(np.array(got, float), np.array(plain, float), rtol=1e-7, atol=1e-9)
        assert sorted(r.deviation for r in own) == sorted(exact)
        assert own[0].explained == pytest.approx(values[::-1][component - 1] / values.sum(), rel=1e-9)
        assert own[0].identity_error < 1e-9


def test_tables_without_components(spark):
    for rows in ([], [(1, None, 0)], [(1, [1.0, 2.0], 0)] * 3):
        assert whitened_components(spark.createDataFrame(rows, _SCHEMA)).collect() == []
    huge = whitened_components(spark.createDataFrame([(k, [1e30 * k, 1.0 * k], 0) for k in range(4)], _SCHEMA)).collect()
    assert {r.component for r in huge} == {1} and all(np.isfinite(r.whitened) for r in huge)
