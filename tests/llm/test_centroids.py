import hashlib
import math

import numpy as np

from orbweave.llm.centroids import Clustering, Pivots, _distances, cluster, nearest


def plain_clusters(rows, clusters, rounds, dimensions, scale, draw):
    """Assignments with Python's integers, comparing every vector with every centroid."""
    points = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{draw}{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), number) for number, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = assigned()
        for number in range(len(centroids)):
            own = [points[i] for i, (_, c) in found.items() if c == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (number, distance) for i, (distance, number) in assigned().items()}, centroids


def test_clusters_equal_plain_computation(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(9, 8))[random.integers(0, 9, 400)] + 0.4 * random.normal(size=(400, 8))
    vectors[50:120] = vectors[50]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] + [1.0] * 7), (905, [float("-inf")] + [1.0] * 7)]
    rows += [(906, [1000.0] * 8), (907, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    for clusters in (12, 1000):
        settings = Clustering(clusters=clusters, rounds=3, dimensions=8, draw="7:")
        assigned, places = cluster(table, settings)
        want, centroids = plain_clusters(rows, clusters, 3, 8, 256, "7:")
        assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == want
        got = {r.cluster: (r.centroid, r.inertia) for r in places.collect()}
        assert got == {n: (c, sum(d for number, d in want.values() if number == n)) for n, c in enumerate(centroids)}


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assigned, places = cluster(table, Clustering(clusters=3, rounds=2, dimensions=4))
    assert assigned.count() == places.count() == 0


def test_bounds_spare_comparisons_but_no_nearest_centroid():
    random = np.random.default_rng(1)
    centroids = (random.normal(size=(30, 16)) * 300).astype(np.int64)
    points = centroids[random.integers(0, 30, 3000)] + random.integers(-40, 40, (3000, 16))
    pivots = Pivots.among(centroids)
    best, distance = nearest(points, _distances(points, pivots.points), centroids, pivots)
    every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
