"""Clusters against rounds that compare every vector with every centroid."""

import hashlib
import math
import random

import numpy as np

from reachlab.llm import clustering


def plain_rounds(rows, clusters, rounds, size):
    kept = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = tuple(sum(c) // len(vs) for c in zip(*vs))
    return sorted((i, *nearest(v)[::-1]) for i, v in kept), centroids


def test_clusters_equal_full_comparisons(spark):
    r = random.Random(12)
    middles = [[r.uniform(-1, 1) for _ in range(4)] for _ in range(7)]
    rows = [(k, [x + r.gauss(0, 0.2) for x in r.choice(middles)]) for k in range(500)]
    rows += [(500, None), (501, []), (502, [1.0]), (503, [1.0, None, 0.0, 0.0]), (504, [float("nan"), 0.0, 0.0, 0.0]),
             (505, [float("inf"), 0.0, 0.0, 0.0]), (506, [0.0] * 4), (507, [0.0] * 4), (507, [0.0] * 4), (508, [90000.0, -90000.0, 0.5, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    assigned, centroids = clustering.cluster_vectors(vectors, clusters=9, rounds=5, components=4)
    expected, last = plain_rounds(rows, 9, 5, 4)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert centroids.tolist() == [list(c) for c in last]


def test_fewer_vectors_than_clusters_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.0, 0.5]), (None, [3.0, 3.0])], "vec_id long, embedding array<float>")
    assigned, centroids = clustering.cluster_vectors(vectors, clusters=9, components=2)
    assert len(centroids) == 3 and {r.distance for r in assigned.collect()} == {0}
    assigned, centroids = clustering.cluster_vectors(vectors.limit(0), clusters=9, components=2)
    assert assigned.count() == 0 and assigned.columns == ["vec_id", "cluster", "distance"] and len(centroids) == 0


def test_loosening_bounds_every_point_of_the_sphere_by_less_than_the_drift():
    r = np.random.default_rng(3)
    tighter = 0
    for _ in range(200):
        old = r.normal(size=(6, 5)) * 10
        new, radius = old + r.normal(size=(6, 5)) * r.choice([0.1, 1, 5]), r.uniform(0, 6, 6)
        near, drift = clustering.loosening(old, new, radius), np.linalg.norm(new - old, axis=1)
        for k in range(6):
            way = r.normal(size=(300, 5))
            x = old[k] + way / np.linalg.norm(way, axis=1, keepdims=True) * radius[k] * r.uniform(0, 1, (300, 1)) ** 0.2
            others = np.arange(6) != k
            came = np.linalg.norm(x[:, None] - old[others], axis=2) - np.linalg.norm(x[:, None] - new[others], axis=2)
            assert came.max() <= near[k] + 1e-9
            assert near[k] <= drift[others].max() * (1 + 1e-6)
            tighter += near[k] < 0.8 * drift[others].max()
    assert tighter > 300


def test_settled_clusters_need_few_full_comparisons():
    r = np.random.default_rng(4)
    middles = r.integers(-5000, 5000, (8, 16))
    v = middles[r.integers(0, 8, 4000)] + r.integers(-300, 300, (4000, 16))
    cluster, distance, bound, unclear = clustering.reassign(v, np.zeros(4000, int), np.full(4000, -np.inf), middles)
    assert len(unclear) == 4000
    moved = middles + r.integers(-20, 20, middles.shape)
    radius = np.array([np.sqrt(distance[cluster == k].max(initial=0)) for k in range(8)])
    again = clustering.reassign(v, cluster, bound - clustering.loosening(middles, moved, radius)[cluster], moved)
    assert len(again[3]) < 40
    assert (again[0] == clustering.compare(v, moved)[0]).all()
