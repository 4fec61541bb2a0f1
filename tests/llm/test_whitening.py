"""Whitening against a plain computation in one process."""

import math

import numpy as np
import pytest

from assetweave.llm import whitening as W


def plain(rows):
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    distinct = np.array(sorted({tuple(x) for _, x in kept}))
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return kept, distinct, values[::-1], vectors[:, ::-1]


def test_matches_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32).tolist()
    rows = list(enumerate(vectors)) + [(1000 + k, vectors[3]) for k in range(200)] + [(1000, vectors[3]), (None, vectors[4])]
    bad = [(2000, None), (2001, []), (2002, [float("nan")] + vectors[0][1:]), (2003, [None] + vectors[0][1:]), (2004, [float("inf")] * 12)]
    kept, distinct, values, axes = plain(rows)
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + bad + [(2005, [1.0, 2.0])]], "vec_id long, embedding array<float>, n int")
    got = W.whitened_components(frame).collect()
    assert len(got) == 4 * len(kept)
    n, sums = len(distinct), distinct.sum(axis=0)
    by_row = {(r.vec_id, r.component): r for r in got}
    for vec_id, x in kept:
        for k in range(4):
            r = by_row[vec_id, k + 1]
            assert (r.n, r.deviation) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)))
            assert abs(r.whitened) == pytest.approx(abs((np.array(x) - sums / n) @ axes[:, k]) / math.sqrt(values[k]), abs=1e-9)
            assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0], [3, 3, 3, 1, 1, 0], [1, 1 + 1e-9, 1 + 2e-9, 1e-6, 0, 0], [1] * 6, [1e12, 1e3, 1e3, 1, 1e-3, 1e-3]])
def test_eigenvectors_of_close_and_equal_values(values):
    axes = np.linalg.qr(np.random.default_rng(7).normal(size=(6, 6)))[0]
    matrix = axes * np.array(values, float) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = W.eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * 10 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-14 * 10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * 10 * max(values)


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = W.whitened_components(frame).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in got) == [
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)]
    assert W.whitened_components(frame.limit(0)).count() == 0
