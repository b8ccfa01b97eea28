"""Lloyd's k-means over 2-D points with integer-rounded centroids.

One update assigns every point to its nearest centroid (Euclidean distance,
lowest ``cid`` on ties, no distance limit) and moves each centroid that got
points to the per-axis mean of its points, rounded half up
(``floor(mean + 0.5)``) or truncated toward zero. Centroids without points are
dropped and never return; ``cid`` is stable from the seed order.

Execution: the centroids (k rows) live on the driver and enter each round's
plan as literals, so the nearest-centroid search is a projection inside
whole-stage code generation with no shuffle and no join. Each round is one
aggregation by ``cid`` whose map-side partial sums leave at most k rows per
task, so a huge cluster causes no skew; sums are exact 64-bit integers and the
k result rows are collected. The points are persisted once for the loop, and
the plan of every round has the same size, so lineage never grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweave.functions import half_up_div, trunc_div, uniform_int

HALF_UP = "half_up"
TRUNCATE = "truncate"
DEFAULT_THRESHOLD = 30.0
DEFAULT_MAX_UPDATES = 20


@dataclass(frozen=True)
class Centroid:
    cid: int
    x: float
    y: float
    old_x: float | None = None
    old_y: float | None = None
    n: int | None = None
    text: str | None = None

    def shift(self) -> float | None:
        if self.old_x is None or self.old_y is None:
            return None
        return math.sqrt((self.x - self.old_x) ** 2 + (self.y - self.old_y) ** 2)


def seeds_from_rows(rows: Iterable) -> list[Centroid]:
    """Centroids from parsed centroid-line rows (``cid, cx, cy, old_cx, old_cy[, text]``)."""
    out = []
    for r in rows:
        d = r.asDict()
        out.append(Centroid(int(d["cid"]), float(d["cx"]), float(d["cy"]), d.get("old_cx"), d.get("old_cy"), None, d.get("text")))
    return sorted(out, key=lambda c: c.cid)


def check_seeds(seeds: list[Centroid]) -> None:
    if not seeds:
        raise ValueError("the seed set is empty: k-means needs at least one centroid")
    for c in seeds:
        if c.x is None or c.y is None or math.isnan(c.x) or math.isnan(c.y):
            raise ValueError(f"seed {c.cid} has a missing coordinate")


def is_converged(centroids: list[Centroid], threshold: float) -> bool:
    """True when every centroid has a previous position at most ``threshold`` away (inclusive)."""
    for c in centroids:
        s = c.shift()
        if s is None or s > threshold:
            return False
    return True


def _double(v: float) -> str:
    """A SQL double literal that round-trips the Python float exactly."""
    return f"CAST({float(v)!r} AS DOUBLE)" if "e" in repr(float(v)) else f"{float(v)!r}D"


def with_nearest(points: DataFrame, centroid_sets: list[list[Centroid]]) -> DataFrame:
    """The points and, for each set i, the nearest centroid's place in it from 1 (``at_i``) and squared distance (``d2_i``).

    Ties go to the first of a set. All distances are plain doubles of one projection, and the next one finds the
    least, so generated code builds no rows or structs, however many centroids there are. The expressions are SQL
    text, parsed in a single call.
    """
    distances, found = [], []
    for i, centroids in enumerate(centroid_sets):
        names = [f"d_{i}_{j}" for j in range(len(centroids))]
        for name, c in zip(names, centroids):
            dx, dy = f"(CAST(x AS DOUBLE) - {_double(c.x)})", f"(CAST(y AS DOUBLE) - {_double(c.y)})"
            distances.append(f"{dx} * {dx} + {dy} * {dy} AS {name}")
        least = f"least({', '.join(names)})" if len(names) > 1 else names[0]
        found += [f"CAST(array_position(array({', '.join(names)}), {least}) AS INT) AS at_{i}", f"{least} AS d2_{i}"]
    return points.selectExpr("*", *distances).selectExpr(*points.columns, *found)


def pick(values: list[str], at: str) -> Column:
    return F.expr(f"element_at(array({', '.join(values)}), {at})")


def assign(points: DataFrame, centroids: list[Centroid], with_distance: bool = False) -> DataFrame:
    """Every point with ``cid, cx, cy`` of its nearest centroid, the lowest cid on ties; a pure projection, no shuffle."""
    centroids = sorted(centroids, key=lambda c: c.cid)
    cols = [
        *points.columns,
        pick([str(int(c.cid)) for c in centroids], "at_0").alias("cid"),
        pick([_double(c.x) for c in centroids], "at_0").alias("cx"),
        pick([_double(c.y) for c in centroids], "at_0").alias("cy"),
    ]
    if with_distance:
        cols.append(F.col("d2_0").alias("d2"))
    return with_nearest(points, [centroids]).select(*cols)


def _mean(total: str, rounding: str) -> Column:
    if rounding == HALF_UP:
        return half_up_div(F.col(total), F.col("n"))
    if rounding == TRUNCATE:
        return trunc_div(F.col(total), F.col("n"))
    raise ValueError(f"unknown rounding {rounding!r}; use {HALF_UP!r} or {TRUNCATE!r}")


def cluster_sums(points: DataFrame, centroid_sets: dict[str, list[Centroid]], rounding: str = HALF_UP) -> DataFrame:
    """One pass: per centroid set and nearest ``cid``, the point count, exact sums and new means.

    Output: ``centroid_set, cid, n, sum_x, sum_y, cx, cy, n_bad`` where ``n_bad``
    counts points with a missing coordinate. Several sets share one scan.
    """
    names = [name for name, cents in centroid_sets.items() if cents]
    sets = [sorted(centroid_sets[name], key=lambda c: c.cid) for name in names]
    # Label once per set in a plain projection, then emit one (set, place) row per set; both numbers are turned
    # into the set's name and the centroid's cid on the few result rows.
    pairs = F.array(*[F.struct(F.lit(i).alias("set_no"), F.col(f"at_{i}").alias("at")) for i in range(len(names))])
    labelled = with_nearest(points, sets).select(F.inline(pairs), "x", "y")
    bad = (F.col("x").isNull() | F.col("y").isNull()).cast("int")
    sums = labelled.groupBy("set_no", "at").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sum_x"),
        F.sum("y").alias("sum_y"),
        F.sum(bad).alias("n_bad"),
    )
    cids = F.array(*[F.array(*[F.lit(int(c.cid)) for c in cents]) for cents in sets])
    return sums.select(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("set_no") + 1).alias("centroid_set"),
        F.element_at(F.element_at(cids, F.col("set_no") + 1), F.col("at")).alias("cid"), "n", "sum_x", "sum_y",
        _mean("sum_x", rounding).alias("cx"), _mean("sum_y", rounding).alias("cy"), "n_bad",
    )


def update_many(points: DataFrame, centroid_sets: dict[str, list[Centroid]], rounding: str = HALF_UP) -> dict[str, list[Centroid]]:
    """One Lloyd update of every set in one job; returns the surviving centroids with their old positions."""
    if not any(centroid_sets.values()):
        return {name: [] for name in centroid_sets}
    rows = cluster_sums(points, centroid_sets, rounding).collect()
    if any(r["n_bad"] for r in rows):
        raise ValueError("points with a missing x or y coordinate cannot be clustered")
    by_cid = {name: {c.cid: c for c in cents} for name, cents in centroid_sets.items()}
    out: dict[str, list[Centroid]] = {name: [] for name in centroid_sets}
    for r in rows:
        old = by_cid[r["centroid_set"]][r["cid"]]
        out[r["centroid_set"]].append(Centroid(int(r["cid"]), float(r["cx"]), float(r["cy"]), old.x, old.y, int(r["n"])))
    for name in out:
        out[name].sort(key=lambda c: c.cid)
    return out


def spread(points: DataFrame) -> DataFrame:
    """Give an iterated input at least one partition per core.

    Large inputs already have many splits and are left as they are; a small
    file read as one split would otherwise run every round in a single task.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        return points.repartition(cores)
    return points


@dataclass
class KMeansRun:
    """Outcome of one fitting loop for one seed set."""

    centroids: list[Centroid]
    history: list[tuple[int, Centroid]] = field(default_factory=list)
    iterations: int = 0
    converged: bool | None = None

    def labels(self, points: DataFrame, with_distance: bool = False) -> DataFrame:
        """Lazily label every point with the final centroids."""
        if not self.centroids:
            raise ValueError("no centroid is left to label points with")
        return assign(points, self.centroids, with_distance)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("cid", T.IntegerType()),
        T.StructField("cx", T.LongType()),
        T.StructField("cy", T.LongType()),
        T.StructField("old_cx", T.DoubleType()),
        T.StructField("old_cy", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def history_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    """The centroids of every update: ``iteration, cid, cx, cy, old_cx, old_cy, n`` (R x k rows)."""
    rows = [(i, c.cid, int(c.x), int(c.y), c.old_x, c.old_y, c.n) for i, c in run.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def fit_many(
    points: DataFrame,
    seeds: dict[str, list[Centroid]],
    max_updates: int,
    threshold: float | None = None,
    rounding: str = HALF_UP,
    on_update: Callable[[str, int, list[Centroid]], None] | None = None,
) -> dict[str, KMeansRun]:
    """Run the update loop for several seed sets in lockstep, one scan of the points per round.

    With ``threshold=None`` exactly ``max_updates`` updates run. Otherwise each
    set is tested before every update (seeds without a previous position fail
    the test) and after each one, and stops once the test holds or
    ``max_updates`` updates are done.
    """
    if max_updates < 1:
        raise ValueError("the number of updates must be at least 1")
    for cents in seeds.values():
        check_seeds(cents)
    runs = {name: KMeansRun(list(cents)) for name, cents in seeds.items()}
    for run in runs.values():
        run.converged = None if threshold is None else is_converged(run.centroids, threshold)
    cached = spread(points.select("x", "y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            active = {
                name: run.centroids
                for name, run in runs.items()
                if run.iterations < max_updates and not run.converged
            }
            if not active:
                break
            updated = update_many(cached, active, rounding)
            for name, cents in updated.items():
                run = runs[name]
                run.history.extend((run.iterations, c) for c in cents)
                run.centroids = cents
                run.iterations += 1
                if threshold is not None:
                    run.converged = is_converged(cents, threshold)
                if on_update:
                    on_update(name, run.iterations - 1, cents)
    finally:
        cached.unpersist()
    return runs


def fit(
    points: DataFrame,
    seeds: list[Centroid],
    max_updates: int,
    threshold: float | None = None,
    rounding: str = HALF_UP,
    on_update: Callable[[int, list[Centroid]], None] | None = None,
) -> KMeansRun:
    """Run the update loop for one seed set; see :func:`fit_many`."""
    hook = (lambda _name, i, cents: on_update(i, cents)) if on_update else None
    return fit_many(points, {"": seeds}, max_updates, threshold, rounding, hook)[""]


def step_frame(spark: SparkSession, cents_by_set: dict[str, list[Centroid]]) -> DataFrame:
    """``centroid_set, cid, cx, cy, old_cx, old_cy, n`` rows of one update per set."""
    schema = T.StructType(
        [T.StructField("centroid_set", T.StringType())] + [f for f in HISTORY_SCHEMA.fields if f.name != "iteration"]
    )
    rows = [(name, c.cid, int(c.x), int(c.y), c.old_x, c.old_y, c.n) for name, cents in cents_by_set.items() for c in cents]
    return spark.createDataFrame(rows, schema)


def random_centroids(spark: SparkSession, k: int, seed: int, low: int = 0, span: int = 5000) -> DataFrame:
    """k integer seeds drawn uniformly from ``[low, low + span)``, independent of the data.

    Each coordinate is a hash of ``(seed, axis, cid)``, so equal seeds give equal
    centroids on any cluster.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return spark.range(k).select(
        F.col("id").cast("int").alias("cid"),
        (uniform_int(seed, "x", "id", span) + low).cast("double").alias("cx"),
        (uniform_int(seed, "y", "id", span) + low).cast("double").alias("cy"),
    )


def random_points(spark: SparkSession, n: int, seed: int, high: int = 5000, partitions: int | None = None) -> DataFrame:
    """n points with integer coordinates drawn uniformly from ``[0, high]``, generated in parallel."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return ids.select(
        F.col("id").alias("point_id"),
        uniform_int(seed, "px", "id", high + 1).alias("x"),
        uniform_int(seed, "py", "id", high + 1).alias("y"),
    )


def cluster_stats(labelled: DataFrame) -> DataFrame:
    """Per centroid that labels points: size, squared error and largest distance."""
    return labelled.groupBy("cid", "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("d2").alias("sse"),
        F.sqrt(F.max("d2")).alias("max_dist"),
    )

