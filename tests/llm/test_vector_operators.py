"""Search, clustering and whitening of embeddings made up for the tests, against plain numpy."""

import hashlib

import numpy as np
import pytest

from dockline.llm import centroids, search, whitening
from dockline.llm.vectors import common_width, whole_vectors

#: Extra columns carry names that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, row int, values string, cluster int, cell int, shard int, floor int"
ODD = [None, [], [float("nan")] * 6, [None] * 6, [float("inf"), *[1.0] * 5], [1e30] * 6]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 1, "v", 2, 3, 4, 5) for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors, the last 40 of them equal."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(7, 6))
    rows = np.float32([centres[i % 7] + rng.normal(size=6) * 0.2 for i in range(260)])
    rows[220:] = rows[220]
    return rows


def with_odd_rows(vectors):
    return [*enumerate(vectors.tolist()), *((1000 + i, v) for i, v in enumerate(ODD))]


@pytest.mark.parametrize("shard, batch", [(search.SHARD, search.BATCH), (40, 20)])
def test_search_against_all_scores(spark, vectors, monkeypatch, shard, batch):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "BATCH", batch)
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 260, 4):
        others = sorted((-int(whole[q] @ whole[i]), i) for i in range(260) if i != q)[:5]
        want |= {(q, n, i, -score) for n, (score, i) in enumerate(others, 1)}
    found = search.top_matches(table(spark, with_odd_rows(vectors)), search.F.col("vec_id") % 4 == 0).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_search_with_few_or_no_rows(spark):
    few = table(spark, [(0, [1.0, 2.0]), (1, [1.0]), (2, [-1.0, 0.0]), (None, [9.0, 9.0])])
    every = search.F.lit(True)
    found = search.top_matches(few, every, scale=1).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1), (0, 2, 2, -1), (1, 1, 0, 1), (1, 2, 2, -1), (2, 1, 0, -1), (2, 2, 1, -1)]
    assert search.top_matches(few.limit(1), every).count() == 0 and search.top_matches(few.limit(0), every).count() == 0
    assert search.top_matches(few, search.F.lit(False)).count() == 0
    twice = table(spark, [(0, [1.0]), (0, [2.0]), (1, [3.0])])
    assert sorted(tuple(r) for r in search.top_matches(twice, search.F.col("vec_id") == 0, scale=1).collect()) == [(0, 1, 1, 3), (0, 1, 1, 6)]


def test_nearest_centroid_is_exact_with_ties():
    rng = np.random.default_rng(1)
    points, centres = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (40, 3))
    apart = np.array([[((p - c) ** 2).sum() for c in centres] for p in points])
    own, best = centroids.nearest_centroids(points, centres)
    assert (own == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()


def test_clusters_against_plain_rounds(spark, vectors):
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    picked = sorted(range(260), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:9]
    centres = whole[picked]
    for _ in range(4):
        own = np.array([((centres - p) ** 2).sum(axis=1).argmin() for p in whole])
        centres = np.array([whole[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(9)])
    apart = np.array([((centres - p) ** 2).sum(axis=1) for p in whole])
    assigned, found = centroids.cluster_vectors(table(spark, with_odd_rows(vectors)), clusters=9, rounds=4, width=6)
    assert (found == centres).all()
    assert [tuple(r) for r in assigned.orderBy("vec_id").collect()] == list(zip(range(260), apart.argmin(axis=1), apart.min(axis=1)))


def test_clusters_of_few_or_no_rows(spark):
    rows = table(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [5.0, 5.0]), (4, [1.0])])
    assigned, found = centroids.cluster_vectors(rows, width=2)
    assert len(found) == 4 and sorted((r.vec_id, r.distance) for r in assigned.collect()) == [(1, 0), (2, 0), (2, 0), (3, 0)]
    assigned, found = centroids.cluster_vectors(rows.limit(0), width=2)
    assert found.shape == (0, 2) and assigned.count() == 0


def test_whitening_against_eigenvectors(spark, vectors):
    docs = table(spark, with_odd_rows(vectors))
    rows = whole_vectors(docs, 64, common_width(docs), offset=1_000_000)
    found = whitening.fit_whitening(rows, components=4)
    assert whitening.identity_error(rows, found) < 1e-9
    whole = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    apart = 260 * whole - whole.sum(axis=0)
    variances, axes = np.linalg.eigh((apart / 260).T @ (apart / 260) / 260)
    assert np.allclose(found.explained, (variances / variances.sum())[::-1][:4], rtol=1e-9)
    got = whitening.whiten_vectors(rows, found).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(260)) and [r.deviation for r in got] == (apart**2).sum(axis=1).tolist()
    want = apart / 260 @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-9)


def test_whitening_without_variance_along_some_axes(spark):
    flat = table(spark, [(i, [float(x) for x in (i % 5, i % 7, i % 5 + i % 7, 3)]) for i in range(50)])  # fills two of four dimensions
    rows = whole_vectors(flat, 64)
    found = whitening.fit_whitening(rows)
    assert (found.variance > 0).tolist() == [True, True, False, False] and whitening.identity_error(rows, found) < 1e-9
    assert all(r.whitened[2:] == [None, None] for r in whitening.whiten_vectors(rows, found).collect())
    equal = whole_vectors(table(spark, [(1, [2.0, 3.0]), (2, [2.0, 3.0])]), 64)
    found = whitening.fit_whitening(equal)
    assert sorted(tuple(r) for r in whitening.whiten_vectors(equal, found).collect()) == [(1, 0, [None, None]), (2, 0, [None, None])]
    assert whitening.fit_whitening(whole_vectors(flat.limit(0), 64)) is None
