"""Whitening against covariances computed with fractions and numpy."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from dayfold.llm import whitening


def expected(vectors: list[list[float]]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Exact covariances, deviations and centred entries."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    away = [[n * c - s for c, s in zip(row, sums, strict=True)] for row in x]
    d = range(len(sums))
    cov = np.array([[float(Fraction(sum(r[i] * r[j] for r in away), n**3)) for j in d] for i in d])
    return cov, [sum(c * c for c in r) for r in away], np.array([[float(Fraction(c, n)) for c in r] for r in away])


def check(spark, rows: list[tuple], kept: dict[int, list[float]], most: int = 32):
    cov, deviations, centred = expected(list(kept.values()))
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3), most).collect()
    k = min(most, len(cov))
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c + 1) for i in kept for c in range(k))
    assert {r.vec_id: r.deviation for r in got} == {i: d if d < 2**63 else None for i, d in zip(kept, deviations, strict=True)}
    assert {r.n for r in got} == {len(kept)}
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1], axes[:, ::-1]
    at = {i: p for p, i in enumerate(kept)}
    w = np.zeros((len(kept), k))
    for r in got:
        w[at[r.vec_id], r.component - 1] = r.whitened
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-6)
    want = centred @ axes[:, :k] / np.sqrt(values[:k])
    signs = np.sign((w * want).sum(axis=0))
    assert np.allclose(w, want * signs, atol=1e-6)
    error = np.abs(w.T @ w / len(w) - np.eye(k)).max()
    assert error < 1e-9 and {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9


def test_whitening_with_odd_vectors(spark):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    kept = {i: [float(c) for c in v] for i, v in enumerate(mixed)}
    kept[300] = kept[7]
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] + [0.0] * 5, [float("-inf")] + [0.0] * 5, [1e30] + [0.0] * 5]
    rows = [(i, v, "x") for i, v in kept.items()] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    check(spark, rows, kept)
    check(spark, rows, kept, most=2)


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(4)
    kept = {i: [float(c) for c in v] for i, v in enumerate(rng.normal(size=(40, 3)) * [1e15, 1e14, 1e15])}
    check(spark, [(i, v, "x") for i, v in kept.items()], kept)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []


def test_a_dimension_without_variance_gives_no_component(spark):
    rows = [(i, [float(i), 1.0, float(i % 3)]) for i in range(9)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.component for r in got} == {1, 2}
