"""Whitening against an eigendecomposition of the whole table, and its eigenvector steps by themselves."""

from __future__ import annotations

import math

import numpy as np
import pytest

from verdelake.llm.whitening import count_below, largest_eigenvalues, leading_eigenvectors, tridiagonal, whiten

FIELDS = "vec_id long, embedding array<double>, vector string, rows int"


def symmetric(name: str) -> np.ndarray:
    draw = np.random.default_rng(3)
    q = np.linalg.qr(draw.standard_normal((30, 30)))[0]
    values = {
        "random": draw.uniform(0, 9, 30),
        "equal": np.repeat([5.0, 2.0, 0.0], 10),
        "close": 1 + np.arange(30) * 1e-13,
        "steep": 10.0 ** -np.arange(30),
    }
    if name == "diagonal":
        return np.diag(np.arange(30.0))
    return (q * values[name]) @ q.T


@pytest.mark.parametrize("name", ["random", "equal", "close", "steep", "diagonal"])
def test_leading_eigenvectors(name):
    matrix = symmetric(name)
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenvectors(matrix, 12)
    size = np.abs(matrix).max()
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], rtol=0, atol=1e-13 * size * 30)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12


def test_small_matrices():
    for n in (1, 2, 3):
        matrix = np.diag(np.arange(1.0, n + 1)) + 0.1
        values, vectors = leading_eigenvectors(matrix, n)
        assert np.allclose((vectors * values) @ vectors.T, matrix, atol=1e-13)


def test_sturm_counts():
    diagonal, off, _ = tridiagonal(symmetric("random"))
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1))
    shifts = np.linspace(-1, 10, 50)
    assert (count_below(diagonal, off, shifts) == (values[None] < shifts[:, None]).sum(axis=1)).all()
    assert np.allclose(largest_eigenvalues(diagonal, off, 30), values[::-1])


def rows() -> list[tuple]:
    draw = np.random.default_rng(5)
    mixed = draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6)) + 3
    found = [(i, v.tolist(), "clash", 1) for i, v in enumerate(mixed)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    return found + found[:40] + [(None, [0.25] * 6, None, None)] + [(900 + i, v, None, None) for i, v in enumerate(odd)]


def test_whitened_rows(spark):
    found = whiten(spark.createDataFrame(rows(), FIELDS).repartition(5)).collect()
    used = [r for r in rows() if r[1] and len(r[1]) == 6 and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.floor(64 * np.array([r[1] for r in used])).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes / np.sqrt(values)

    assert len(found) == n * 6
    assert {r.rows for r in found} == {n}
    got = sorted((r.vector.vec_id if r.vector.vec_id is not None else -1, r.component, int(r.deviation)) for r in found)
    deviations = [sum(int(d) ** 2 for d in n * row - total) for row in x]
    assert got == sorted((-1 if r[0] is None else r[0], c, d) for r, d in zip(used, deviations, strict=True) for c in range(1, 7))
    place = {r[0]: i for i, r in enumerate(used)}
    for c in range(6):
        part = [r for r in found if r.component == c + 1]
        sign = np.sign(part[0].whitened * expected[place[part[0].vector.vec_id], c])
        assert all(abs(sign * r.whitened - expected[place[r.vector.vec_id], c]) < 1e-6 for r in part)
        assert all(abs(r.explained / (values[c] / values.sum()) - 1) < 1e-9 for r in part)
    assert {r.identity_error < 1e-9 for r in found} == {True}


def test_tables_without_spread(spark):
    table = spark.createDataFrame(rows(), FIELDS)
    assert whiten(table.where("false")).count() == 0
    assert whiten(table.where("vec_id = 7")).count() == 0
    assert whiten(table.where("vec_id >= 900")).columns == whiten(table).columns
    flat = spark.createDataFrame([(i, [1.0, float(i), 2.0 * i], "", 0) for i in range(20)], FIELDS)
    assert {r.component for r in whiten(flat).collect()} == {1}
