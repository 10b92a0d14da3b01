import hashlib
import math
import random

import numpy as np
import pytest

from barloom.llm.centroids import SortedCentroids, cluster_vectors


def plain_clusters(rows, k, rounds):
    """Every vector against every centroid, in Python's own integers."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in first[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, p in points:
            members.setdefault(nearest(p)[1], []).append(p)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *reversed(nearest(p))) for i, p in points], centroids


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_as_comparing_everything(spark, spread):
    rng = random.Random(4)
    rows = [(i, [float(np.float32(rng.gauss(0, spread))) for _ in range(8)]) for i in range(300)]
    rows += rows[:5]  # repeated rows
    odd = [(900, None), (901, [0.1] * 7), (902, [0.1] * 7 + [None]), (903, [0.1] * 7 + [math.nan]),
           (904, [math.inf] + [0.1] * 7), (905, [])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd],
                                  "vec_id long, embedding array<float>, cluster int, point int")
    got = cluster_vectors(table, k=5, rounds=3, dimensions=8).collect()
    expected, centroids = plain_clusters(rows, 5, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(expected)
    total = sum(d for _, _, d in expected)
    for r in got:
        assert r.inertia == total
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.centroid_sha256 == digest


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (None, [3e38] * 64)], schema)
    # The far vector draws the first of two equal centroids away, and the others go to the second.
    assert {r.vec_id: (r.cluster, r.distance) for r in cluster_vectors(few).collect() if r.vec_id} \
        == {1: (1, 0), 2: (1, 0)}


def test_walk_stops_early_and_keeps_ties():
    rng = np.random.default_rng(3)
    centroids = np.concatenate([rng.integers(-3, 3, (20, 3)), rng.integers(900, 999, (20, 3))])
    points = rng.integers(-4, 4, (5000, 3))
    cluster, distance = SortedCentroids(centroids).nearest(points)
    every = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
