"""Whiten embedding vectors: leading principal components, each scaled to unit variance.

Entries are first put on an integer grid, so sums over any number of rows are
exact. Each task centres its vectors and adds up their products; Spark sums the
tasks' matrices. Only a matrix as wide as a vector reaches the driver, where its
leading eigenvectors are found: Householder reflections bring it to tridiagonal
form, bisection on Sturm counts finds the eigenvalues, and inverse iteration the
vectors. The projection travels to the tasks, being at most width x components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 64
LIFT = 1_000_000
COMPONENTS = 32
#: Components whose variance is this small a part of the largest one's are rounding noise.
NOISE = 1e-10
#: Eigenvalues closer than this part of the matrix norm have their vectors made orthogonal.
CLUSTER = 1e-3
ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix.

    Reflection i acts on the coordinates from i + 1 on.
    """
    a = np.array(matrix, float)
    reflections = []
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[i + 1 :, i + 1 :]
            p = rest @ v
            w = p - (v @ p) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            edge = a[i + 1 :, i] - 2 * v * (v @ a[i + 1 :, i])
            a[i + 1 :, i] = a[i, i + 1 :] = edge
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: the negative pivots of T - shift."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - shifts - e * e / pivot
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The `many` largest eigenvalues, falling, each bisected until its bounds are neighbouring numbers."""
    radius = np.zeros(len(diagonal))
    radius[:-1] += np.abs(off)
    radius[1:] += np.abs(off)
    low = np.full(many, (diagonal - radius).min())
    high = np.full(many, (diagonal + radius).max())
    above = len(diagonal) - 1 - np.arange(many)  # eigenvalues below the wanted one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        is_high = count_below(diagonal, off, middle) > above
        low, high = np.where(is_high, low, middle), np.where(is_high, middle, high)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) z = right for all shifts at once; a column each, by elimination with row exchange."""
    n = len(diagonal)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    zero = np.zeros(len(shifts))
    upper = np.zeros((n, 3, len(shifts)))  # each row's entries from the diagonal on
    z = right.copy()
    row = [diagonal[0] - shifts, zero + (off[0] if n > 1 else 0), zero]
    for i in range(n - 1):
        below = [zero + off[i], diagonal[i + 1] - shifts, zero + (off[i + 1] if i + 2 < n else 0)]
        swap = np.abs(below[0]) > np.abs(row[0])
        top = [np.where(swap, b, r) for b, r in zip(below, row, strict=True)]
        low = [np.where(swap, r, b) for b, r in zip(below, row, strict=True)]
        z[i], z[i + 1] = np.where(swap, z[i + 1], z[i]), np.where(swap, z[i], z[i + 1])
        top[0] = np.where(np.abs(top[0]) < tiny, tiny, top[0])
        factor = low[0] / top[0]
        z[i + 1] -= factor * z[i]
        upper[i] = top
        row = [low[1] - factor * top[1], low[2] - factor * top[2], zero]
    upper[n - 1, 0] = np.where(np.abs(row[0]) < tiny, tiny, row[0])
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            z[i] -= upper[i, 1] * z[i + 1]
        if i + 2 < n:
            z[i] -= upper[i, 2] * z[i + 2]
        z[i] /= upper[i, 0]
    return z


def leading_eigenvectors(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The `many` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, many)
    near = CLUSTER * max(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0), np.finfo(float).tiny)
    first = np.zeros(many, int)  # of the cluster that a value belongs to
    for i in range(1, many):
        first[i] = first[i - 1] if values[i - 1] - values[i] < near else i
    z = np.random.default_rng(0).standard_normal((len(diagonal), many))
    for _ in range(4):
        z = _solve_shifted(diagonal, off, values, z / np.linalg.norm(z, axis=0))
        for i in range(many):
            z[:, i] /= np.linalg.norm(z[:, i])
            others = z[:, first[i] : i]
            for _ in range(2):
                z[:, i] -= others @ (others.T @ z[:, i])
                z[:, i] /= np.linalg.norm(z[:, i])
    for i, v in reversed(list(enumerate(reflections))):
        z[i + 1 :] -= 2 * np.outer(v, v @ z[i + 1 :])
    return values, z


@dataclass
class Grid:
    """The integer vectors x of a table: how many there are, and their sum for each dimension."""

    rows: int
    sums: list[int]

    def __post_init__(self) -> None:
        self.base = np.array([s // self.rows for s in self.sums], np.int64)
        self.rest = np.array([s % self.rows for s in self.sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean. The whole part is taken off exactly, before anything is rounded."""
        return (x - self.base) - self.rest / self.rows

    def deviation(self, x: np.ndarray) -> list[int]:
        """Sum of (rows * x - sums)**2 over the dimensions, exact at any size."""
        apart = x - self.base
        if (int(np.abs(apart).max(initial=0)) + 1) ** 2 * self.rows**2 * len(self.sums) >= 2**63:
            apart = apart.astype(object)
        return ((apart * self.rows - self.rest) ** 2).sum(axis=1).tolist()


def on_grid(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(GRID * values).astype(np.int64).reshape(-1, width) + LIFT


def _total(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the numbers that `measure` gives for some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total = total + measure(on_grid(batch.column("vector")[at : at + ROWS], width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    parts = rows.select("vector").mapInArrow(run, f"place long, part {kind}")
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).collect()
    return np.array([r["total"] for r in sorted(found, key=lambda r: r["place"])])


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def whiten(vectors: DataFrame, vector: str = "embedding", carry: list[str] | None = None, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading principal components of all, scaled to variance 1.

    `vectors` has the array column `vector` and `vec_id`. An entry c counts as
    floor(64 * c) + 1,000,000. Vectors that are null, empty or hold a null, NaN
    or infinite entry are left out, and so are those of another length than
    most have (of equally common lengths the longest counts). Repeated rows
    count each. Returns a row per vector and component: `vector` (a struct of
    the `carry` columns, by default `vec_id`), `component` from 1 by falling
    variance, `rows`, `deviation` (sum of squares of rows * x - sums, exact),
    `whitened`, `explained` (the component's part of the whole variance) and
    `identity_error` (how far the covariance of all `whitened` is from the
    identity, at its worst place). Components without variance have no row, so
    a table of equal vectors gives an empty result, as does an empty one.
    """
    rows = vectors.select(F.struct(*(carry or ["vec_id"])).alias("kept"), F.col(vector).alias("vector"))
    rows = rows.where(_usable(F.col("vector")) & (F.size("vector") > 0))
    fields = "component int, rows long, deviation decimal(38,0), whitened double, explained double"
    result = f"vector {rows.schema['kept'].dataType.simpleString()}, {fields}"

    def none() -> DataFrame:
        return rows.sparkSession.createDataFrame([], result).withColumn("identity_error", F.lit(0.0))

    sizes = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if sizes is None:
        return none()
    width, many = sizes["width"], sizes["count"]
    rows = rows.where(F.size("vector") == width)
    grid = Grid(many, [int(s) for s in _total(rows, width, lambda x: x.sum(axis=0), "long")])

    def products(values: np.ndarray) -> np.ndarray:
        return (values.T @ values).ravel()

    covariance = _total(rows, width, lambda x: products(grid.centred(x)), "double").reshape(width, width) / many
    if not covariance.any():
        return none()
    variances, axes = leading_eigenvectors((covariance + covariance.T) / 2, min(components, width))
    real = variances > NOISE * variances[0]
    explained = variances[real] / np.trace(covariance)
    projection = axes[:, real] / np.sqrt(variances[real])
    found = len(explained)

    def with_one(values: np.ndarray) -> np.ndarray:
        return np.column_stack([values, np.ones(len(values))])

    moments = _total(rows, width, lambda x: products(with_one(grid.centred(x) @ projection)), "double")
    moments = moments.reshape(found + 1, found + 1) / many
    means = moments[-1, :-1]
    error = np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(found)).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = on_grid(part.column("vector"), width)
                row = np.repeat(np.arange(len(x)), found)
                columns = [
                    part.column("kept").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), many)),
                    pa.array(grid.deviation(x), pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array((grid.centred(x) @ projection).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ]
                names = ["vector", "component", "rows", "deviation", "whitened", "explained"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(project, result).withColumn("identity_error", F.lit(float(error)))
