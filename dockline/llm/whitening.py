"""Whitened embeddings: uncorrelated components of unit variance, by shifted Cholesky QR.

Each pass over the rows adds up the Gram matrix of the centred vectors as far as they are
orthogonalised, and its Cholesky factor orthogonalises them further. The product of the factors is the
R of a QR decomposition, whose singular vectors are the principal axes. Squaring the rows only once
they are nearly orthogonal keeps small components precise beside large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.vectors import matrix, summed

PASSES = 3


@dataclass
class Whitening:
    """``count`` vectors of whole numbers with ``sums`` per dimension, and their main ``axes`` (as columns).

    ``variance`` holds the variance along each axis, 0 where it is lost in rounding, and
    ``explained`` its share in the total, NaN when all vectors are equal.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def whiten(self, values: np.ndarray) -> np.ndarray:
        """Coordinates of the rows of ``values`` on the axes, with unit variance; NaN on axes without any."""
        scale = np.where(self.variance > 0, self.variance, np.nan) ** -0.5
        return centred(values, self.count, self.sums) @ self.axes * scale


def centred(values: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``values`` less their means; whole parts are subtracted first, so that large means cost no digits."""
    middle = sums // count
    return (values - middle) - (sums - middle * count) / count


def solve_upper(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows X with ``X @ upper == rows``, for an upper triangular matrix."""
    solved = np.empty_like(rows)
    for j in range(len(upper)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ upper[:j, j]) / upper[j, j]
    return solved


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of ``vectors`` (``values``, arrays of whole numbers of one length); None without rows."""
    total = summed(vectors, lambda v: np.append(v.sum(axis=0, dtype="i8"), len(v)), "long")
    if not len(total):
        return None
    sums, count = total[:-1], int(total[-1])
    width = len(sums)
    factors: list[np.ndarray] = []

    def gram(values: np.ndarray) -> np.ndarray:
        rows = centred(values, count, sums)
        for upper in factors:
            rows = solve_upper(rows, upper)
        return (rows.T @ rows).ravel()

    composed = np.eye(width)
    for _ in range(PASSES):
        square = summed(vectors, gram, "double").reshape(width, width)
        if not square.any():
            composed = np.zeros((width, width))
            break
        # The shift keeps the matrix positive when vectors fill fewer dimensions than they have.
        shift = (width if factors else 11 * width * (width + 1)) * np.finfo(float).eps * np.trace(square) / width
        upper = np.linalg.cholesky(square + shift * np.eye(width)).T
        factors.append(upper)
        composed = upper @ composed
    _, lengths, axes = np.linalg.svd(composed)
    variance = np.where(lengths > 1e-11 * lengths[:1], lengths, 0) ** 2 / count
    with np.errstate(invalid="ignore"):
        explained = variance / variance.sum()
    kept = slice(0, components)
    return Whitening(count, sums, axes[kept].T, variance[kept], explained[kept])


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity in any entry."""

    def products(values: np.ndarray) -> np.ndarray:
        rows = found.whiten(values)
        return (rows.T @ rows).ravel()

    size = len(found.variance)
    sure = found.variance > 0
    covariance = summed(vectors, products, "double").reshape(size, size) / found.count
    return float(np.abs(covariance - np.eye(size))[np.ix_(sure, sure)].max(initial=0))


def whiten_vectors(vectors: DataFrame, found: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of ``vectors`` (``vec_id``, ``values``).

    ``deviation`` is the exact squared length of ``count * values - sums``; NULL where it doesn't fit a long.
    Entries of ``whitened`` are NULL on axes along which the vectors don't vary.
    """
    count, middle = found.count, found.sums // found.count
    rest = found.sums - middle * count
    rest_squared = sum(r * r for r in rest.tolist())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column(1)).astype("i8")
                apart = values - middle
                # The square of (count * apart - rest), multiplied out so that Python's integers hold it.
                parts = zip((apart * apart).sum(axis=1).tolist(), (apart @ rest).tolist())
                squares = [count * count * a - 2 * count * b + rest_squared for a, b in parts]
                whitened = pa.array(found.whiten(values).ravel(), from_pandas=True)
                offsets = np.arange(len(values) + 1, dtype="i4") * len(found.variance)
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column(0),
                        "deviation": pa.array([s if s < 2**63 else None for s in squares], pa.int64()),
                        "whitened": pa.ListArray.from_arrays(offsets, whitened),
                    }
                )

    return vectors.select("vec_id", "values").mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")
