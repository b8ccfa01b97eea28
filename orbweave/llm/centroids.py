"""Clustering of vectors around centroids, with most exact distances spared by bounds from pivots.

Ptolemy's inequality holds for any four points: |x - c| * |s - t| >= | |x - s| * |t - c| - |x - t| * |s - c| |. With the
distances of each vector x to fixed pivots s and t at hand, it bounds the distance to any centroid c from below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orbweave.sinks.work import save

#: Fixed pivots: as many distances are kept with each vector.
PIVOTS = 4
#: Part of a bound that is given up for rounding; doubles are off by less than a thousandth of it.
SLACK = 1e-12
#: Vectors looked at together, and the largest size of a scaled component: squared distances then fit 64 bits.
BLOCK, LARGEST = 1024, 1 << 27


@dataclass(frozen=True)
class Clustering:
    """`clusters` centroids, `rounds` updates, over vectors of `dimensions` components in steps of 1 / `scale`.

    `draw` is put before each vec_id when the starting centroids are drawn by hash.
    """

    clusters: int
    rounds: int
    dimensions: int
    scale: int = 256
    draw: str = "0:"


@dataclass(frozen=True)
class Pivots:
    """Pivot points, and the pairs of different ones."""

    points: np.ndarray
    pairs: list[tuple[int, int, float]]

    @classmethod
    def among(cls, points: np.ndarray) -> Pivots:
        """Points far from each other: each next one is the farthest from those chosen."""
        chosen = [0]
        while len(chosen) < min(PIVOTS, len(points)):
            chosen.append(int(_distances(points, points[chosen]).min(axis=1).argmax()))
        found = points[chosen]
        apart = _distances(found, found)
        return cls(found, [(s, t, apart[s, t]) for s, t in combinations(range(len(found)), 2) if apart[s, t]])


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((points - other) ** 2).sum(axis=1).astype(np.float64)) for other in others], axis=1)


def nearest(points: np.ndarray, kept: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each point, the smaller one of equals, and the exact squared distance.

    `kept` has the points' distances to the pivots. Only centroids whose bound allows it are compared in full.
    """
    away = _distances(centroids, pivots.points)
    bound = np.zeros((len(points), len(centroids)))
    for s, t, apart in pivots.pairs:
        one, other = kept[:, s, None] * away[None, :, t], kept[:, t, None] * away[None, :, s]
        np.maximum(bound, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bound)
    guess = centroids[bound.argmin(axis=1)]
    limit = ((points - guess) ** 2).sum(axis=1)
    row, centroid = np.nonzero(bound**2 * (1 - SLACK) <= limit[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    for start in range(0, len(row), 1 << 14):
        r, c = row[start : start + (1 << 14)], centroid[start : start + (1 << 14)]
        exact[r, c] = ((points[r] - centroids[c]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(points)), best]


def _scaled(values: np.ndarray, settings: Clustering) -> np.ndarray:
    found = np.floor(settings.scale * values.astype(np.float64)).reshape(-1, settings.dimensions)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"vectors with components beyond {LARGEST // settings.scale} can't be clustered with exact distances")
    return found.astype(np.int64)


def _whole(settings: Clustering) -> Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size("embedding") == settings.dimensions) & finite


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            points = np.frombuffer(b"".join(part.column("point").to_pylist()), np.int32).reshape(-1, dimensions)
            kept = np.frombuffer(b"".join(part.column("kept").to_pylist()), np.float64).reshape(len(points), -1)
            yield part, points.astype(np.int64), kept


def cluster(vectors: DataFrame, settings: Clustering) -> tuple[DataFrame, DataFrame]:
    """Assign each vector (vec_id, embedding) to a centroid after a fixed number of updates.

    Returns (vec_id, cluster, distance), a row for each vector that takes part, and (cluster, centroid, inertia) for
    each centroid: its components and the sum of its vectors' distances. Distances are squared and exact, in steps of
    1 / scale. Vectors of another length, null ones and those with null, NaN or infinite components take no part; larger
    components than 64-bit distances allow raise an error. Centroids start as the vectors whose draw + vec_id has the
    smallest SHA-256, all of them if they are fewer; repeated vectors are repeated centroids, of which the first gets
    all. A centroid moves to the mean of its vectors, rounded down, and stays where it is without any.

    Each update sends one row of sums for each centroid and task; the few centroids go back with the next one.
    """
    taking_part = vectors.select("vec_id", "embedding").where(_whole(settings))
    drawn = F.sha2(F.concat(F.lit(settings.draw), F.col("vec_id").cast("string")).cast("binary"), 256)
    starts = taking_part.orderBy(drawn.asc_nulls_last(), "embedding").limit(settings.clusters).select("embedding").collect()
    centroids = _scaled(np.array([row.embedding for row in starts], dtype=np.float64), settings)
    pivots = Pivots.among(centroids) if len(centroids) else None

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _scaled(batch.column("embedding").flatten().to_numpy(zero_copy_only=False), settings)
            kept = _distances(points, pivots.points) if len(points) else points
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (points.astype(np.int32), kept)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *packed], ["vec_id", "point", "kept"])

    prepared = save(taking_part.mapInArrow(prepare, "vec_id long, point binary, kept binary"), "points")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, points, kept in _blocks(batches, settings.dimensions):
            best, _ = nearest(points, kept, centroids, pivots)
            counts += np.bincount(best, minlength=len(counts))
            np.add.at(totals, best, points)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(totals), pa.list_(pa.int64()))], ["cluster", "n", "totals"]
        )

    exact = [F.sum(F.col("totals")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(settings.dimensions)]
    for _ in range(settings.rounds if len(centroids) else 0):
        rows = prepared.mapInArrow(sums, "cluster long, n long, totals array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *exact)
        moved = centroids.copy()
        for number, n, *totals in rows.where("n > 0").collect():
            moved[number] = [int(total) // n for total in totals]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, points, kept in _blocks(batches, settings.dimensions):
            best, distance = nearest(points, kept, centroids, pivots)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = save(prepared.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    places = assigned.sparkSession.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return assigned, places.join(inertia, "cluster", "left").withColumn("inertia", F.coalesce("inertia", F.lit(0)))
