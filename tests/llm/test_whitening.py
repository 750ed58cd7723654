"""Whitening against numpy's eigenvalues and a covariance taken from the results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adspark.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from adspark.llm.whitening import whitened, whitened_embeddings


def covariances():
    rng = np.random.default_rng(5)
    points = rng.standard_normal((200, 12)) * np.geomspace(1e-4, 1e3, 12)
    turn, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    yield "spread", np.cov((points @ turn).T)
    yield "tied", turn @ np.diag([5.0] * 4 + [2.0] * 3 + [1e-3] * 5) @ turn.T
    yield "close", turn @ np.diag(3 + np.arange(12) * 1e-9) @ turn.T
    yield "flat", turn @ np.diag([4.0, 1.0] + [0.0] * 10) @ turn.T
    yield "diagonal", np.diag(np.arange(12.0))
    yield "nothing", np.zeros((3, 3))
    yield "one", np.array([[2.5]])


@pytest.mark.parametrize("name,matrix", list(covariances()), ids=lambda v: v if isinstance(v, str) else "")
def test_eigenpairs_match_numpy(name, matrix):
    matrix = (matrix + matrix.T) / 2
    want = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = leading_eigenpairs(matrix, 10)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert len(values) == min(10, (want > 1e-13 * scale * len(matrix)).sum())
    assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-13 * scale * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * scale * len(matrix))
    for shift in (want[:-1] + want[1:]) / 2:
        if np.abs(want - shift).min() > 1e-10 * scale:
            assert count_above(*tridiagonal(matrix), shift) == (want > shift).sum()


def vectors(spark, rows):
    columns = {c: F.lit("extra") for c in ("component", "n", "id", "steps", "vector")}
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumns(columns)


def test_components_of_all_embeddings(spark, sf0001):
    from adspark.llm.shared import table

    given = {r.vec_id: r.embedding for r in table(spark, sf0001, "embeddings").collect()}
    rows = whitened_embeddings(spark, sf0001).orderBy("vec_id", "component").collect()
    ids = sorted(given)
    steps = np.array([[math.floor(64 * c) + 1_000_000 for c in given[i]] for i in ids])
    fit = np.unique(steps, axis=0)
    n = len(fit)
    assert [(r.vec_id, r.component) for r in rows] == [(i, k) for i in ids for k in range(1, 17)]
    assert {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::16]] == ((steps * n - fit.sum(0)) ** 2).sum(1).tolist()
    covariance = np.cov((fit - 1_000_000).T, bias=True)
    want = np.linalg.eigvalsh(covariance)[::-1][:16]
    assert np.allclose([r.explained for r in rows[:16]], want / covariance.trace(), rtol=1e-9)
    places = np.array([r.whitened for r in rows]).reshape(-1, 16)
    _, first = np.unique(steps, axis=0, return_index=True)
    error = np.abs(np.cov(places[first].T, bias=True) - np.eye(16)).max()
    assert error < 1e-9 and rows[0].identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [0.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (7, []), (8, [1.0])]
    found = whitened(vectors(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, k) for i in (0, 1, 2, 2) for k in (1, 2))
    assert {r.n for r in found} == {3}
    assert {r.deviation for r in found if r.vec_id == 1} == {2 * 64**2}
    assert sum(r.explained for r in found if r.vec_id == 1) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0, 4.0]), (2, [3.0, 4.0])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whitened(vectors(spark, rows)).collect() == []


def test_huge_entries_stay_exact(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (3, [5.0, 2.0])]
    found = {r.vec_id: r for r in whitened(vectors(spark, rows)).filter("component = 1").collect()}
    steps = np.array([[math.floor(64 * np.float32(c)) for c in v] for _, v in rows], object)
    want = ((steps * 3 - steps.sum(0)) ** 2).sum(1)
    assert [found[i].deviation for i in (1, 2, 3)] == [w if w < 2**63 else None for w in want]
