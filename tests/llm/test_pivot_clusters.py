"""Clustering of vectors against plain k-means over all distances."""

from __future__ import annotations

import hashlib

import numpy as np

from stockflow.llm.pivot_clusters import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int, to_pivots string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", 1, "y") for k, v in vectors], SCHEMA)


def plain_k_means(vectors: dict, clusters: int, rounds: int) -> dict:
    order = sorted(vectors, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    points = np.array([np.floor(1024 * np.array(vectors[k], np.float32).astype(float)) for k in order], np.int64)
    centroids = points[:clusters].copy()
    for turn in range(rounds + 1):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        found = distances.argmin(axis=1)
        for k in set(found.tolist()) if turn < rounds else ():
            centroids[k] = points[found == k].sum(axis=0) // (found == k).sum()
    return {k: (int(c), int(d)) for k, c, d in zip(order, found, distances.min(axis=1), strict=True)}


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(5, 6))
    vectors = {k: (centers[k % 5] + rng.normal(size=6) / 4).tolist() for k in range(400)}
    vectors |= {k: [0.5] * 6 for k in range(400, 500)}
    rows = cluster_vectors(table(spark, vectors.items()), 6, clusters=8, rounds=4).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == plain_k_means(vectors, 8, 4)
    for k in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == k]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}
        assert len({r.centroid_sha256 for r in own}) == 1
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}


def test_pivots_spare_distances_and_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-5000, 5000, (10, 4))
    centroids[7] = centroids[2]
    vectors = np.concatenate([centroids[rng.integers(0, 10, 3000)] + rng.integers(-50, 50, (3000, 4)), centroids])
    pivots = centroids[:6]
    to_pivots = np.sqrt(np.square(vectors[:, None] - pivots).sum(axis=2))
    cluster, distance, measured = nearest(vectors, to_pivots, centroids, pivots)
    every = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert np.array_equal(cluster, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))
    assert measured < every.size / 4


def test_odd_vectors(spark):
    good = [1.0, -2.0]
    odd = [(1, good), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
           (7, [1e30, 1.0]), (8, []), (None, good), (1, good)]
    rows = cluster_vectors(table(spark, odd), 2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in rows) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert {r.cluster for r in rows} == {0}
    assert cluster_vectors(table(spark, odd[1:3]), 2).collect() == []
