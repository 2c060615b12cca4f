"""Clusters of vectors around centroids, with exact assignments by Orchard's search.

For each centroid the others are listed by their distance from it. A vector walks down the list
of the nearest centroid it knows, moves to the list of a closer one as soon as it meets one, and
stops where the listed centroids are more than twice as far from its own as it is itself: none
of them can be as near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.vectors import matrix, summed, whole_vectors


def squared(apart: np.ndarray) -> np.ndarray:
    """Squared lengths of the last axis of ``apart``, whole numbers."""
    return np.einsum("...i,...i->...", apart, apart)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``points`` the nearest of ``centroids`` (ties: the smallest number) and its squared distance."""
    between = np.array([squared(centroids - c) for c in centroids])
    np.fill_diagonal(between, -1)  # each list would start with the centroid itself
    lists = np.argsort(between, axis=1, kind="stable")[:, 1:]
    own = np.zeros(len(points), int)
    best = squared(points - centroids[0])
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    at = np.zeros(len(points), int)
    walking = np.arange(len(points))
    while True:
        walking = walking[at[walking] < lists.shape[1]]
        other = lists[own[walking], at[walking]]
        reachable = between[own[walking], other] <= 4 * best[walking]
        walking, other = walking[reachable], other[reachable]
        if not len(walking):
            return own, best
        at[walking] += 1
        new = ~seen[walking, other]
        asked, other = walking[new], other[new]
        seen[asked, other] = True
        away = squared(points[asked] - centroids[other])
        closer = (away < best[asked]) | ((away == best[asked]) & (other < own[asked]))
        moved = asked[closer]
        own[moved], best[moved], at[moved] = other[closer], away[closer], 0


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, width: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """The cluster of each of ``vectors`` (``vec_id``, ``embedding``), and the centroids.

    Components count as whole multiples of ``1 / scale``, rounded down; ``whole_vectors`` says which
    vectors are left out. The first centroids are the vectors whose ids have the smallest SHA-256
    together with ``seed``. Each round moves every centroid to the rounded-down mean of its vectors;
    one without vectors stays. With fewer vectors than ``clusters`` each starts a cluster; without any,
    both results are empty. Rows that repeat an id are clustered each by its own vector.

    The first result has ``vec_id``, ``cluster`` and ``distance`` (squared, in whole multiples).
    """
    rows = whole_vectors(vectors, scale, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "values").limit(clusters).collect()
    centroids = np.array([r["values"] for r in first], dtype="i8").reshape(len(first), width)

    def totals(points: np.ndarray) -> np.ndarray:
        """Per centroid the sums of its vectors, and behind them their number."""
        points = points.astype("i8")
        own, _ = nearest_centroids(points, centroids)
        total = np.zeros((len(centroids), width + 1), "i8")
        for c in np.unique(own):
            total[c] = [*points[own == c].sum(axis=0), (own == c).sum()]
        return total.ravel()

    for _ in range(rounds if len(centroids) else 0):
        total = summed(rows, totals, "long").reshape(len(centroids), width + 1)
        filled = total[:, -1:] > 0
        centroids = np.where(filled, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, best = nearest_centroids(matrix(batch.column(1)).astype("i8"), centroids)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "cluster": own.astype("i4"), "distance": best})

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids
