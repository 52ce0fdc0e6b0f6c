"""Centroid clustering against a version that measures every distance with Python's own integers."""

import hashlib
import math
import random

from caixaforte.llm.centroid_clusters import cluster_vectors


def plain_clusters(rows, clusters, rounds, size, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = {n: sum(d for _, d, m in found if m == n) for n in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, total[n], sum(total.values()), digests[n]) for i, d, n in found), key=str)


def test_equals_full_comparison(spark):
    """Overlapping groups, so that vectors change clusters in every round."""
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [c + draw.gauss(0, 0.5) for c in centres[i % 6]]) for i in range(600)]
    rows += [(1, rows[1][1]), (None, [0.1] * 4), (700, [0.1] * 3), (701, None), (702, [0.1, None, 0.0, 0.0]), (703, [math.nan] * 4),
             (704, [math.inf, 0.0, 0.0, 0.0]), (705, []), (706, [-1e-9, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = cluster_vectors(table, clusters=7, rounds=4, size=4, seed=2)
    assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(rows, 7, 4, 4, 2)


def test_few_or_no_vectors(spark):
    schema = "cluster string, vec_id long, embedding array<float>"  # a column that clashes with the result's
    two = spark.createDataFrame([("x", 1, [0.5, 0.5]), ("y", 2, [0.5, 0.5])], schema)
    found = cluster_vectors(two, clusters=3, size=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0), (0, 0, 0)]
    assert cluster_vectors(two.limit(0), clusters=3, size=2).collect() == []


def test_long_distances_stay_exact(spark):
    rows = [(1, [400_000.25, 3.0]), (2, [-400_000.5, 7.0]), (3, [399_999.75, 3.0])]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=2, rounds=2, size=2)
    assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(rows, 2, 2, 2, 2)
