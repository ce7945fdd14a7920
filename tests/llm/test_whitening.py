"""Whitened embeddings against a dense eigenvalue decomposition."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from sparkyard.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, n int, vectors string"


def _frame(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v, 1, 2, "x") for i, v in enumerate(vectors)], SCHEMA)


def _vectors(n=400, dims=24):
    random = np.random.default_rng(5)
    mixing = random.standard_normal((dims, dims)) * np.linspace(1, 0.2, dims)
    return (random.standard_normal((n, dims)) @ mixing.T / 8).astype(np.float32).astype(float).tolist()


def _check(rows, used, components):
    """Compare with numpy's decomposition of the whole covariance; ``used`` has the vectors by id."""
    x = np.floor(1024 * np.array(list(used.values()))) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    whole = [[int(v) for v in row] for row in x]
    totals = [sum(column) for column in zip(*whole)]
    deviation = {i: sum((len(x) * v - t) ** 2 for v, t in zip(row, totals)) for i, row in zip(used, whole)}
    found = defaultdict(dict)
    for r in rows:
        found[r.component][r.vec_id] = r.whitened
        assert r.n == len(x)
        assert int(r.deviation) == deviation[r.vec_id]
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    assert set(found) == set(range(1, components + 1))
    for component, scores in found.items():
        want = centred @ directions[:, component - 1] / math.sqrt(values[component - 1])
        got = np.array([scores[i] for i in used])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6


def test_whitening_matches_a_dense_decomposition(spark):
    vectors = _vectors()
    odd = [None, [], [None] * 24, [math.nan] * 24, [math.inf] + [0.0] * 23, [0.5] * 23 + [None], [3e38] * 24]
    docs = _frame(spark, odd + vectors).repartition(7)
    _check(whiten(docs, components=3).collect(), dict(enumerate(vectors, len(odd))), 3)


def test_few_dimensions_and_repeated_vectors(spark):
    # The third dimension never changes, so two components remain.
    vectors = [[0.1 * (i % 7), 0.3 * (i % 3), 0.25] for i in range(50)]
    _check(whiten(_frame(spark, vectors)).collect(), dict(enumerate(vectors)), 2)


def test_nothing_to_whiten(spark):
    assert whiten(_frame(spark, [])).collect() == []
    assert whiten(_frame(spark, [None, []])).collect() == []
    assert whiten(_frame(spark, [[0.5, 0.25]] * 3)).collect() == []


def test_large_deviations_are_exact(spark):
    vectors = [[float(i * 10**9), 1.0] for i in range(5)]
    got = {r.vec_id: int(r.deviation) for r in whiten(_frame(spark, vectors), components=1).collect()}
    x = [[math.floor(1024 * float(np.float32(v))) + 100_000 for v in row] for row in vectors]
    totals = [sum(column) for column in zip(*x)]
    assert got == {i: sum((5 * v - t) ** 2 for v, t in zip(row, totals)) for i, row in enumerate(x)}


def test_close_eigenvalues_are_certified():
    random = np.random.default_rng(2)
    basis = np.linalg.qr(random.standard_normal((60, 60)))[0]
    true = np.concatenate([[5, 2.01, 2.0, 2.0, 1.99], np.linspace(1.98, 1, 55)])
    matrix = basis * true @ basis.T
    calls = []
    values, directions = leading_eigenvectors(lambda q: calls.append(q) or matrix @ q, 60, 4)
    assert np.allclose(values, true[:4], rtol=1e-12)
    assert np.abs(matrix @ directions - directions * values).max() < 1e-11
    assert len(calls) > 1


def test_mixed_lengths_are_refused(spark):
    with pytest.raises(Exception, match="different lengths"):
        whiten(_frame(spark, [[1.0, 2.0], [1.0]]).repartition(1)).collect()
