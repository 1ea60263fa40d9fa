"""Whitening: vectors along their principal components, scaled to variance one.

The covariance is summed over all vectors in Spark. Its components are found on the
driver, where only a matrix of the vectors' dimensions is held, by spectral divide and
conquer: the polar factor of the covariance less a shift has the eigenvalues 1 and -1,
and so gives the projector onto the components above the shift. They and the rest are
divided again, each in its own subspace, until every component stands alone. The polar
factor comes from QR-based dynamically weighted Halley steps (QDWH).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

COMPONENTS = 32
#: Steps that bring every singular value above 1e-16 of the largest to one.
HALLEY_STEPS = 7


def finite(vector: Column, limit: float = math.inf) -> Column:
    """Whether a vector has components, none of them null, NaN or as large as ``limit``."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < limit))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors, with eigenvalues 1 and -1."""
    n, low = len(a), 1e-16  # ``low`` is a lower bound of the singular values
    x = a / np.linalg.norm(a)
    for _ in range(HALLEY_STEPS):
        d = math.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = math.sqrt(1 + d)
        weight = root + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(n)]))[0]
        x = b / c * x + (weight - b / c) / math.sqrt(c) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * low ** 2) / (1 + c * low ** 2))
    return x


def components_of(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    Subspaces whose eigenvalues are equal to rounding keep any orthonormal basis.
    """
    scale, draw = np.linalg.norm(a), np.random.default_rng(0)
    open_parts, parts = [np.eye(len(a))], []
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        n, mean = len(part), np.trace(part) / len(part)
        one = np.eye(n)
        spread = np.linalg.norm(part - mean * one) / math.sqrt(n)
        if n == 1 or spread <= n * np.finfo(float).eps * scale:
            parts.append(basis)
            continue
        # The mean lies between the eigenvalues. If it is one of them, a shift close by is none.
        for step in range(n + 1):
            factor = polar_factor(part - (mean + spread * step / (n * (n + 2))) * one)
            size = round((np.trace(factor) + n) / 2)
            if 0 < size < n and np.linalg.norm(factor @ factor - one) < 1e-8:
                break
        projector = (factor + one) / 2
        above = np.linalg.qr(projector @ draw.normal(size=(n, size)))[0]
        both = np.linalg.qr(projector @ above, mode="complete")[0]
        open_parts += [basis @ both[:, :size], basis @ both[:, size:]]
    vectors = np.concatenate(parts, axis=1)
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with ``sums`` per dimension, and the columns of ``axes`` that whiten them.

    ``values`` are the components' variances, ``total`` is that of all dimensions.
    """

    n: int
    sums: list
    values: np.ndarray
    axes: np.ndarray
    total: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _products(centre: np.ndarray, axes: np.ndarray | None):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Row 0 has the sums of the task's centred vectors, the others those of their products."""
        size = len(centre) if axes is None else axes.shape[1]
        total = np.zeros((size + 1, size))
        for batch in batches:
            x = _matrix(batch.column(0)) - centre
            x = x if axes is None else x @ axes
            total += np.vstack([x.sum(axis=0), x.T @ x])
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(list(total))], names=["row", "sums"])
    return products


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the vectors, along ``axes`` if given. ``centre`` is their mean, but for rounding."""
    size = len(centre) if axes is None else axes.shape[1]
    cells = (vectors.mapInArrow(_products(centre, axes), "row int, sums array<double>")
             .select("row", F.posexplode("sums").alias("column", "x")).groupBy("row", "column").agg(F.sum("x").alias("x")).collect())
    found = np.zeros((size + 1, size))
    for c in cells:
        found[c["row"], c["column"]] = c["x"]
    return found[1:] / n - np.outer(found[0] / n, found[0] / n)


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The ``components`` directions in which all the vectors vary most.

    Vectors that aren't finite() take no part, nor do those of another length than
    most (at equal counts the longest). Fewer components are found if the vectors vary in
    fewer directions, and none if all are equal or there is none.
    """
    usable = vectors.filter(finite(F.col(vector))).select(F.col(vector).alias("v"))
    sums = (usable.select(F.size("v").alias("size"), F.posexplode("v").alias("place", "x"))
            .groupBy("size", "place").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).collect())
    if not sums:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    n, size = max((r["n"], r["size"]) for r in sums)
    totals = [r["sum"] for r in sorted((r for r in sums if r["size"] == size), key=lambda r: r["place"])]
    centre = np.array([s / n for s in totals])
    covariance = _covariance(usable.filter(F.size("v") == size), n, centre)
    values, axes = components_of(covariance)
    varies = values[:components] > size * np.finfo(float).eps * max(values[0], 0.0)
    values, axes = values[:components][varies], axes[:, :components][:, varies]
    return Whitening(n, totals, values, axes / np.sqrt(values), float(np.trace(covariance)))


def _same_length(vectors: DataFrame, model: Whitening, vector: str) -> DataFrame:
    return vectors.filter(finite(F.col(vector)) & (F.size(vector) == len(model.sums)))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, vector, whitened) of the vectors that can take part in fit() and have the model's length.

    Repeated rows stay repeated; other columns are ignored.
    """
    centre, axes = model.centre, model.axes

    @F.arrow_udf(ArrayType(DoubleType()))
    def along(v: pa.Array) -> pa.Array:
        x = (_matrix(v) - centre) @ axes if len(v) else np.zeros((0, axes.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1]), pa.array(x.ravel()))
    return _same_length(vectors, model, vector).select(key, vector, along(F.col(vector)).alias("whitened"))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    if not len(model.values):
        return 0.0
    usable = _same_length(vectors, model, vector).select(vector)
    return float(np.abs(_covariance(usable, model.n, model.centre, model.axes) - np.eye(len(model.values))).max())
