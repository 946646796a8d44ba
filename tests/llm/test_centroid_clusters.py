"""Clustering over approximations against plain K-means in whole numbers, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from ledgerlens.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, centroid string"


def plain(ids, points, k, rounds):
    draw = lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest()
    centroids = points[sorted(range(len(ids)), key=draw)[:k]]
    for step in range(rounds + 1):
        distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        label = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.stack([points[label == c].sum(0) // (label == c).sum() if (label == c).any() else centroids[c] for c in range(len(centroids))])
    return label, distances.min(axis=1), centroids


@pytest.mark.parametrize("spread", [0.05, 3000.0])
def test_equals_plain_kmeans(spark, spread):
    rng = np.random.default_rng(7)
    points = np.repeat(rng.normal(size=(9, 6)), 60, axis=0) * spread + rng.normal(size=(540, 6)) * 0.3 * spread
    points[100:140] = points[100]  # repeated vectors: equal distances and empty clusters
    odd = [None, [], [0.5] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [0.0] * 5, [1e30] * 6]
    rows = [(i, v, "clash", "clash") for i, v in enumerate(points.tolist() + odd)]
    got = centroid_clusters.with_inertia(centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k=12, dims=6)).collect()
    label, distance, centroids = plain(range(540), np.floor(points * 256).astype(np.int64), 12, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == dict(enumerate(zip(label.tolist(), distance.tolist())))
    for r in got:
        assert r["centroid"] == centroids[r["cluster"]].tolist()
        assert r["inertia"] == distance.sum() and r["cluster_inertia"] == distance[label == r["cluster"]].sum()


def test_cells_rule_out_most_centroids_but_never_the_nearest():
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(3000, 64)) * 60).astype(np.int32)
    centroids = points[:20].astype(np.int64)
    cells, middles = np.empty((64, 3000), np.uint8), np.empty((64, 64), np.int32)
    for d, column in enumerate(points.T):
        edges = np.linspace(column.min(), column.max() + 1, 65)
        cells[d], middles[d] = np.searchsorted(edges, column, side="right") - 1, (edges[1:] + edges[:-1]) // 2
    lost = ((points - middles[np.arange(64), cells.T]) ** 2).sum(axis=1)
    possible = centroid_clusters.possible_centroids(middles, cells, lost, centroids)
    nearest = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1).argmin(axis=1)
    assert possible[np.arange(3000), nearest].all() and possible.mean() < 0.2


def test_few_vectors_and_missing_ids(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0], "", ""), (1, [0.0, 1.0], "", ""), (None, [9.0, 9.0], "", "")], SCHEMA)
    got = centroid_clusters.cluster_vectors(few, dims=2).collect()
    # Both first centroids are the repeated vector; the mean of all three moves the first one away.
    assert sorted((r["cluster"], r["vec_id"], r["distance"]) for r in got) == [(0, None, 0), (1, 1, 0), (1, 1, 0)]
    assert centroid_clusters.with_inertia(centroid_clusters.cluster_vectors(few.filter("false"), dims=2)).count() == 0
