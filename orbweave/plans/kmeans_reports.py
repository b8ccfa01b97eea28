"""K-means reports and jobs over the ``points`` and ``centroid_lines`` tables.

Seed sets are read from ``centroid_lines`` and collected: a seed file holds k
lines, the only data that ever reaches the driver besides k rows per round.
Labelled points are returned as lazy DataFrames.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweave.functions import int_text
from orbweave.operators import kmeans as km
from orbweave.operators.dense_regions import dense_regions
from orbweave.operators.representatives import point_representatives
from orbweave.session import new_work_dir
from orbweave.sinks import read_latest_report, write_lines, write_report_lines
from orbweave.sources.centroid_files import parse_centroid_lines, read_centroid_files
from orbweave.sources.tables import read_points_text, read_table
from orbweave.streaming.io import path_exists

SEED_SET = "k3"
ASSIGN_SET = "k12"
RESUME_SET = "k3_resume"
FIXED_UPDATES = 3


def seed_sets(lines: DataFrame, names: list[str] | None = None) -> dict[str, list[km.Centroid]]:
    """Parse and collect the named centroid sets (all sets when ``names`` is None), keeping set order."""
    if names is not None:
        lines = lines.where(F.col("centroid_set").isin(names))
    grouped: dict[str, list] = defaultdict(list)
    for r in parse_centroid_lines(lines, keep_text=True).collect():
        grouped[r["centroid_set"]].append(r)
    order = names if names is not None else sorted(grouped)
    return {name: km.seeds_from_rows(grouped.get(name, [])) for name in order}


def load_seeds(spark: SparkSession, root: str, centroid_set: str, table: str = "centroid_lines") -> list[km.Centroid]:
    seeds = seed_sets(read_table(spark, root, table), [centroid_set])[centroid_set]
    km.check_seeds(seeds)
    return seeds


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "points")


def _integer_labels(run: km.KMeansRun, points: DataFrame) -> DataFrame:
    return run.labels(points).select(*points.columns, "cid", F.col("cx").cast("bigint").alias("cx"), F.col("cy").cast("bigint").alias("cy"))


def _old_position(seeds: list[km.Centroid], axis: str) -> F.Column:
    pairs = []
    for c in seeds:
        pairs += [F.lit(c.cid), F.lit(float(c.x if axis == "x" else c.y))]
    return F.element_at(F.create_map(*pairs), F.col("cid"))


def one_update(points: DataFrame, seeds: list[km.Centroid], rounding: str) -> DataFrame:
    """One update as a lazy plan: ``cid, cx, cy, old_cx, old_cy, n, sum_x, sum_y``."""
    km.check_seeds(seeds)
    sums = km.cluster_sums(points, {"": seeds}, rounding)
    guard = F.when(F.col("n_bad") == 0, F.col("n")).otherwise(
        F.raise_error(F.lit("points with a missing x or y coordinate cannot be clustered"))
    )
    return sums.select(
        "cid",
        F.col("cx").cast("bigint").alias("cx"),
        F.col("cy").cast("bigint").alias("cy"),
        _old_position(seeds, "x").alias("old_cx"),
        _old_position(seeds, "y").alias("old_cy"),
        guard.cast("bigint").alias("n"),
        F.col("sum_x").cast("bigint").alias("sum_x"),
        F.col("sum_y").cast("bigint").alias("sum_y"),
    )


def kmeans_assign_report(spark: SparkSession, root: str, centroid_set: str = ASSIGN_SET) -> DataFrame:
    """Every point labelled with its nearest centroid of one stored set."""
    return km.assign(_points(spark, root), load_seeds(spark, root, centroid_set))


def kmeans_single_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET) -> DataFrame:
    """One half-up update from the seeds, then every point labelled with the updated centroids."""
    points = _points(spark, root)
    return _integer_labels(km.fit(points, load_seeds(spark, root, centroid_set), 1), points)


def kmeans_fixed_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET, iterations: int = FIXED_UPDATES) -> DataFrame:
    """Exactly ``iterations`` updates without early stop, then every point labelled."""
    points = _points(spark, root)
    return _integer_labels(km.fit(points, load_seeds(spark, root, centroid_set), iterations), points)


def converged_labels(
    points: DataFrame, seeds: list[km.Centroid],
    threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES,
) -> DataFrame:
    """Every point, with its other columns, labelled after updates to convergence or to the cap."""
    run = km.fit(points, seeds, max_updates, threshold)
    return _integer_labels(run, points).select(
        "*", F.lit(run.iterations).cast("int").alias("iterations"), F.lit(bool(run.converged)).alias("converged")
    )


def kmeans_converge_report(
    spark: SparkSession, root: str, centroid_set: str = SEED_SET,
    threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES,
) -> DataFrame:
    """Updates until every centroid moves at most the threshold or the cap is reached, then labels."""
    return converged_labels(_points(spark, root), load_seeds(spark, root, centroid_set), threshold, max_updates)


def kmeans_resume_report(
    spark: SparkSession, root: str, centroid_set: str = RESUME_SET,
    threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES,
) -> DataFrame:
    """Continue a convergence run from centroid lines written by an earlier round."""
    return converged_labels(_points(spark, root), load_seeds(spark, root, centroid_set), threshold, max_updates)


def kmeans_partial_sums_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET) -> DataFrame:
    """One update from per-centroid sums and counts; no labelling pass."""
    return one_update(_points(spark, root), load_seeds(spark, root, centroid_set), km.HALF_UP)


def kmeans_truncated_step_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET) -> DataFrame:
    """One update whose means are truncated toward zero."""
    return one_update(_points(spark, root), load_seeds(spark, root, centroid_set), km.TRUNCATE).drop("sum_x", "sum_y")


def kmeans_step_report(spark: SparkSession, root: str) -> DataFrame:
    """One half-up update of every stored seed set, all sets in one scan of the points."""
    sets = {name: cents for name, cents in seed_sets(read_table(spark, root, "centroid_lines")).items() if cents}
    sums = km.cluster_sums(_points(spark, root), sets, km.HALF_UP)
    seeds = spark.createDataFrame(
        [(name, c.cid, c.x, c.y) for name, cents in sets.items() for c in cents],
        "centroid_set string, cid int, old_cx double, old_cy double",
    )
    return sums.join(F.broadcast(seeds), ["centroid_set", "cid"]).select(
        "centroid_set", "cid",
        F.col("cx").cast("bigint").alias("cx"), F.col("cy").cast("bigint").alias("cy"),
        "old_cx", "old_cy", F.col("n").cast("bigint").alias("n"),
    )


def seed_from_clock() -> int:
    """A seed for runs that were given none, so repeated runs differ."""
    return time.time_ns() & 0x7FFFFFFF


def kmeans_random_init_report(spark: SparkSession, root: str, k: int = 3, seed: int | None = None) -> DataFrame:
    """Random integer seeds in [0, 4999], one update with truncated means."""
    seeds = km.seeds_from_rows(km.random_centroids(spark, k, seed_from_clock() if seed is None else seed).collect())
    return one_update(_points(spark, root), seeds, km.TRUNCATE).drop("sum_x", "sum_y")


def kmeans_random_rounds_report(spark: SparkSession, root: str, k: int = 3, iterations: int = FIXED_UPDATES, seed: int | None = None) -> DataFrame:
    """Several truncated-mean updates from random integer seeds, one row per update and centroid."""
    seeds = km.seeds_from_rows(km.random_centroids(spark, k, seed_from_clock() if seed is None else seed).collect())
    run = km.fit(_points(spark, root), seeds, iterations, rounding=km.TRUNCATE)
    return km.history_frame(spark, run)


def kmeans_history_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET, iterations: int = FIXED_UPDATES) -> DataFrame:
    """The centroids after every update of a fixed-round run, with previous positions and counts."""
    run = km.fit(_points(spark, root), load_seeds(spark, root, centroid_set), iterations)
    return km.history_frame(spark, run)


def parse_centroid_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored centroid set as numbered centroids with optional previous positions."""
    return parse_centroid_lines(read_table(spark, root, "centroid_lines"))


def centroid_convergence(lines: DataFrame, threshold: float = km.DEFAULT_THRESHOLD) -> DataFrame:
    """Per centroid set: lines read, largest shift and whether every centroid moved at most the threshold."""
    parsed = parse_centroid_lines(lines)
    shift = F.sqrt((F.col("cx") - F.col("old_cx")) ** 2 + (F.col("cy") - F.col("old_cy")) ** 2)
    per_set = parsed.groupBy("centroid_set").agg(
        F.count(F.lit(1)).alias("n_centroids"),
        F.when(F.count("old_cx") == F.count(F.lit(1)), F.max(shift)).alias("max_shift"),
        F.bool_and(F.coalesce(shift <= F.lit(float(threshold)), F.lit(False))).alias("all_close"),
    )
    names = lines.select("centroid_set").distinct()
    return names.join(per_set, "centroid_set", "left").select(
        "centroid_set",
        F.coalesce("n_centroids", F.lit(0)).cast("int").alias("n_centroids"),
        "max_shift",
        F.coalesce("all_close", F.lit(True)).alias("converged"),
    )


def kmeans_convergence_report(spark: SparkSession, root: str, threshold: float = km.DEFAULT_THRESHOLD) -> DataFrame:
    return centroid_convergence(read_table(spark, root, "centroid_lines"), threshold)


def num_text(v: float) -> str:
    """Coordinates as centroid-file text: integers without a decimal point."""
    return str(int(v)) if float(v).is_integer() else repr(float(v))


def centroid_line_rows(run: km.KMeansRun, seeds: list[km.Centroid]) -> list[tuple[int, int, str]]:
    """``(iteration, cid, 'cx,cy<TAB>old')`` for every update; old is the previous text of that centroid."""
    text = {c.cid: (c.text if c.text is not None else f"{num_text(c.x)},{num_text(c.y)}") for c in seeds}
    rows = []
    by_iter: dict[int, list[km.Centroid]] = defaultdict(list)
    for i, c in run.history:
        by_iter[i].append(c)
    for i in sorted(by_iter):
        new_text = {}
        for c in by_iter[i]:
            new_text[c.cid] = f"{int(c.x)},{int(c.y)}"
            rows.append((i, c.cid, f"{new_text[c.cid]}\t{text[c.cid]}"))
        text.update(new_text)
    return rows


def kmeans_centroid_lines_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET, iterations: int = FIXED_UPDATES) -> DataFrame:
    """Every update of a fixed-round run as centroid-file lines that a later run can read as seeds."""
    seeds = load_seeds(spark, root, centroid_set)
    run = km.fit(_points(spark, root), seeds, iterations)
    return spark.createDataFrame(centroid_line_rows(run, seeds), "iteration int, cid int, line string")


def assignment_lines(labels: DataFrame) -> DataFrame:
    """``cx,cy<TAB>x,y`` for every labelled point, all as plain integers."""
    return labels.select(
        F.concat(int_text("cx"), F.lit(","), int_text("cy"), F.lit("\t"), int_text("x"), F.lit(","), int_text("y")).alias("line")
    )


def kmeans_assignment_lines_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET, iterations: int = FIXED_UPDATES) -> DataFrame:
    """The final labelling of a fixed-round run as one text line per point."""
    return assignment_lines(kmeans_fixed_report(spark, root, centroid_set, iterations))


def report_lines(update: DataFrame) -> DataFrame:
    """``cx, cy<TAB>, Old centroid: ox, oy`` per updated centroid."""
    return update.select(
        "cid",
        F.concat(
            int_text("cx"), F.lit(", "), int_text("cy"), F.lit("\t, Old centroid: "),
            int_text("old_cx"), F.lit(", "), int_text("old_cy"),
        ).alias("line"),
    )


def kmeans_report_lines_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET) -> DataFrame:
    """A truncated-mean update rendered as report lines."""
    return report_lines(kmeans_truncated_step_report(spark, root, centroid_set))


def kmeans_cluster_stats_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET, iterations: int = FIXED_UPDATES) -> DataFrame:
    """Size, squared error and largest distance of each final cluster of a fixed-round run."""
    points = _points(spark, root)
    run = km.fit(points, load_seeds(spark, root, centroid_set), iterations)
    stats = km.cluster_stats(run.labels(points, with_distance=True))
    return stats.select(
        "cid", F.col("cx").cast("bigint").alias("cx"), F.col("cy").cast("bigint").alias("cy"),
        F.col("n").cast("bigint").alias("n"), "sse", "max_dist",
    )


def cluster_split(points: DataFrame, coarse: list[km.Centroid], fine: list[km.Centroid], iterations: int = FIXED_UPDATES) -> DataFrame:
    """How the clusters of a coarse run split up in a fine one: shared points and their squared errors in both.

    Both runs share each scan of the points, and so does the final labelling.
    """
    runs = km.fit_many(points, {"coarse": coarse, "fine": fine}, iterations)
    sets = [runs["coarse"].centroids, runs["fine"].centroids]
    pairs = km.with_nearest(points, sets).groupBy("at_0", "at_1").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("d2_0").alias("coarse_sse"), F.sum("d2_1").alias("fine_sse")
    )
    cids = [km.pick([str(c.cid) for c in cents], f"at_{i}") for i, cents in enumerate(sets)]
    return pairs.select(cids[0].alias("coarse_cid"), cids[1].alias("fine_cid"), "n_points", "coarse_sse", "fine_sse")


def kmeans_cluster_split_report(spark: SparkSession, root: str, coarse_set: str = "k6", fine_set: str = "k100") -> DataFrame:
    """How the clusters of a coarse run split up in a run with a hundred clusters, and the squared error that saves."""
    fine = load_seeds(spark, root, fine_set, "large_centroid_lines")
    return cluster_split(_points(spark, root), load_seeds(spark, root, coarse_set), fine)


def run_rolling_report(points: DataFrame, seeds: list[km.Centroid], report_dir: str, iterations: int = FIXED_UPDATES) -> DataFrame:
    """Truncated-mean updates that each replace the report in ``report_dir``; returns the lines found there at the end."""
    spark = points.sparkSession

    def publish(iteration: int, centroids: list[km.Centroid]) -> None:
        rows = [(c.cid, int(c.x), int(c.y), c.old_x, c.old_y) for c in centroids]
        update = spark.createDataFrame(rows, "cid int, cx long, cy long, old_cx double, old_cy double")
        write_report_lines(report_lines(update), report_dir)

    km.fit(points, seeds, iterations, rounding=km.TRUNCATE, on_update=publish)
    return read_latest_report(spark, report_dir)


def kmeans_rolling_report(spark: SparkSession, root: str, centroid_set: str = SEED_SET) -> DataFrame:
    """The one current report after several updates, each of which replaced the report before it."""
    return run_rolling_report(_points(spark, root), load_seeds(spark, root, centroid_set), new_work_dir(spark, "rolling-report"))


def point_representatives_report(spark: SparkSession, root: str, k: int = 5000, seed: int = 0) -> DataFrame:
    """A few thousand points of the table that stand for all, to try clusterings out on."""
    return point_representatives(_points(spark, root), k, seed)


def point_dense_regions_report(spark: SparkSession, root: str, near: int = 50, share: int = 2000) -> DataFrame:
    """The regions where points lie close together, with scattered points set aside; no number of clusters is given."""
    return dense_regions(_points(spark, root), near, share)


def kmeans_multi_seed_report(
    spark: SparkSession, root: str, threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES
) -> DataFrame:
    """Run to convergence once per stored seed set, all sets sharing each scan of the points."""
    points = _points(spark, root)
    sets = seed_sets(read_table(spark, root, "centroid_lines"))
    runnable = {name: cents for name, cents in sets.items() if cents}
    runs = km.fit_many(points, runnable, max_updates, threshold)
    finals = {name: run.centroids for name, run in runs.items()}
    counts = {(r["centroid_set"], r["cid"]): r["n"] for r in km.cluster_sums(points, finals).collect()}
    rows = [
        (name, c.cid, float(c.x), float(c.y), int(counts.get((name, c.cid), 0)), run.iterations, bool(run.converged))
        for name, run in runs.items()
        for c in run.centroids
    ]
    schema = "centroid_set string, cid int, cx double, cy double, n bigint, iterations int, converged boolean"
    return spark.createDataFrame(rows, schema)


def kmeans_seed_quality_report(
    spark: SparkSession, root: str, threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES
) -> DataFrame:
    """Compare stored seed sets: per set, the converged run's clusters, updates and squared error.

    Every set is fitted in lockstep and the final labelling of all sets is
    scored in one more scan of the points, so the points are read once per
    round whatever the number of sets.
    """
    points = _points(spark, root)
    sets = {name: cents for name, cents in seed_sets(read_table(spark, root, "centroid_lines")).items() if cents}
    runs = km.fit_many(points, sets, max_updates, threshold)
    names = list(runs)
    labels = [F.struct(F.lit(i).alias("set_no"), F.col(f"d2_{i}").alias("d2")) for i, name in enumerate(names)]
    scores = (
        km.with_nearest(points, [runs[name].centroids for name in names])
        .select(F.inline(F.array(*labels)))
        .groupBy("set_no")
        .agg(F.sum("d2").alias("sse"), F.sqrt(F.max("d2")).alias("max_dist"), F.count(F.lit(1)).alias("n_points"))
        .select(F.element_at(F.array(*[F.lit(n) for n in names]), F.col("set_no") + 1).alias("centroid_set"), "sse", "max_dist", "n_points")
    )
    summary = spark.createDataFrame(
        [(name, len(run.centroids), run.iterations, bool(run.converged)) for name, run in runs.items()],
        "centroid_set string, n_clusters int, iterations int, converged boolean",
    )
    return F.broadcast(summary).join(scores, "centroid_set").select(
        "centroid_set", "n_clusters", "iterations", "converged", "sse",
        (F.col("sse") / F.col("n_points")).alias("mean_sq_dist"), "max_dist",
    )


# Jobs: read text inputs, run, write text outputs.

CENTROID_LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def _write_round(spark: SparkSession, out_dir: str, iteration: int, lines: list[str]) -> None:
    df = spark.createDataFrame([(line,) for line in lines], CENTROID_LINE_SCHEMA).coalesce(1)
    write_lines(df, f"{out_dir}/centroids/iteration={iteration}")


def _read_seed_file(spark: SparkSession, path: str) -> list[km.Centroid]:
    rows = parse_centroid_lines(read_centroid_files(spark, path), keep_text=True).collect()
    seeds = km.seeds_from_rows(rows)
    km.check_seeds(seeds)
    return seeds


def _run_with_files(
    spark: SparkSession, points: DataFrame, seeds: list[km.Centroid], out_dir: str,
    max_updates: int, threshold: float | None, first_iteration: int = 0,
) -> km.KMeansRun:
    text = {c.cid: (c.text if c.text is not None else f"{num_text(c.x)},{num_text(c.y)}") for c in seeds}

    def on_update(i: int, cents: list[km.Centroid]) -> None:
        lines = []
        for c in cents:
            new = f"{int(c.x)},{int(c.y)}"
            lines.append(f"{new}\t{text[c.cid]}")
            text[c.cid] = new
        _write_round(spark, out_dir, first_iteration + i, lines)

    run = km.fit(points, seeds, max_updates, threshold, on_update=on_update)
    target = f"{out_dir}/assignments/after={first_iteration + run.iterations - 1}"
    if path_exists(spark, target):
        # No new round (already converged): name this labelling apart from the earlier one.
        target = f"{target}-again-{uuid.uuid4().hex[:8]}"
    write_lines(assignment_lines(_integer_labels(run, points)), target)
    return run


def run_kmeans(spark: SparkSession, points_path: str, seeds_path: str, out_dir: str, iterations: int = 1) -> km.KMeansRun:
    """Fixed number of updates from a seed file; writes each round's centroid lines and the assignment lines."""
    return _run_with_files(spark, read_points_text(spark, points_path), _read_seed_file(spark, seeds_path), out_dir, iterations, None)


def run_kmeans_converge(
    spark: SparkSession, points_path: str, seeds_path: str, out_dir: str,
    threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES,
) -> km.KMeansRun:
    """Update until converged or the cap, writing every round and the final assignments."""
    return _run_with_files(
        spark, read_points_text(spark, points_path), _read_seed_file(spark, seeds_path), out_dir, max_updates, threshold
    )


def last_written_round(spark: SparkSession, out_dir: str) -> int:
    """Highest round number under ``{out_dir}/centroids``, found through the partition column."""
    rounds = spark.read.text(f"{out_dir}/centroids").agg(F.max("iteration")).first()[0]
    if rounds is None:
        raise ValueError(f"no centroid round has been written under {out_dir}")
    return int(rounds)


def run_kmeans_resume(
    spark: SparkSession, points_path: str, out_dir: str,
    threshold: float = km.DEFAULT_THRESHOLD, max_updates: int = km.DEFAULT_MAX_UPDATES,
) -> km.KMeansRun:
    """Restart from the last round written under ``out_dir`` and continue its numbering.

    The continued run writes its assignment lines next to the earlier ones, in
    a folder named after its own last round; nothing written before is changed.
    """
    last = last_written_round(spark, out_dir)
    seeds = _read_seed_file(spark, f"{out_dir}/centroids/iteration={last}")
    return _run_with_files(
        spark, read_points_text(spark, points_path), seeds, out_dir, max_updates, threshold, first_iteration=last + 1
    )


def run_kmeans_partial_sums(spark: SparkSession, points_path: str, seeds_path: str, out_dir: str) -> DataFrame:
    """Default entry point: one update from per-centroid sums; writes ``cx,cy<TAB>old_x,old_y`` lines."""
    seeds = _read_seed_file(spark, seeds_path)
    update = one_update(read_points_text(spark, points_path), seeds, km.HALF_UP).cache()
    text = {c.cid: c.text for c in seeds}
    rows = update.select("cid", "cx", "cy").collect()
    lines = [f"{r['cx']},{r['cy']}\t{text[r['cid']]}" for r in sorted(rows, key=lambda r: r["cid"])]
    _write_round(spark, out_dir, 0, lines)
    return update


def run_kmeans_random_init(spark: SparkSession, points_path: str, report_dir: str, k: int = 3, seed: int | None = None) -> DataFrame:
    """Random seeds, one truncated update; publishes a report superseding earlier ones and prints the elapsed seconds."""
    started = time.time()
    seeds = km.seeds_from_rows(km.random_centroids(spark, k, seed_from_clock() if seed is None else seed).collect())
    update = one_update(read_points_text(spark, points_path), seeds, km.TRUNCATE).drop("sum_x", "sum_y")
    write_report_lines(report_lines(update).orderBy("cid").coalesce(1), report_dir)
    print(f"elapsed seconds: {time.time() - started:.3f}", file=sys.stdout)
    return update


# Reference SQL (DuckDB) for the deterministic k-means reports. Rounds are
# unrolled as one CTE per update; points are matched back by coordinates.

def _parsed_lines_sql() -> str:
    from orbweave.sources.centroid_files import PARSE_CENTROID_LINES_SQL

    return PARSE_CENTROID_LINES_SQL.strip()


def _lloyd_ctes(centroid_set: str | None, updates: int, mean: str = "half_up") -> str:
    """CTEs ``s0 .. s{updates}`` (centroids) and ``a0 .. a{updates}`` (labels of distinct points)."""
    keep = f"WHERE centroid_set = '{centroid_set}'" if centroid_set else ""
    parts = [
        f"parsed AS ({_parsed_lines_sql()})",
        f"s0 AS (SELECT centroid_set, cid, cx, cy, old_cx AS ocx, old_cy AS ocy, NULL::BIGINT AS n FROM parsed {keep})",
        "dp AS (SELECT DISTINCT x, y FROM points)",
    ]
    mean_x = "floor(sx / n + 0.5)::BIGINT" if mean == "half_up" else "trunc(sx::DOUBLE / n)::BIGINT"
    mean_y = mean_x.replace("sx", "sy")
    for i in range(updates + 1):
        parts.append(
            f"""a{i} AS (
  SELECT centroid_set, x, y, cid, cx, cy, d2 FROM (
    SELECT s.centroid_set, d.x, d.y, s.cid, s.cx, s.cy,
           (d.x - s.cx) * (d.x - s.cx) + (d.y - s.cy) * (d.y - s.cy) AS d2,
           row_number() OVER (PARTITION BY s.centroid_set, d.x, d.y
                              ORDER BY (d.x - s.cx) * (d.x - s.cx) + (d.y - s.cy) * (d.y - s.cy), s.cid) AS rn
    FROM dp d CROSS JOIN s{i} s) WHERE rn = 1)"""
        )
        if i < updates:
            parts.append(
                f"""u{i} AS (
  SELECT a.centroid_set, a.cid, count(*) AS n, sum(p.x) AS sx, sum(p.y) AS sy,
         any_value(a.cx) AS ocx, any_value(a.cy) AS ocy
  FROM points p JOIN a{i} a ON p.x = a.x AND p.y = a.y GROUP BY a.centroid_set, a.cid)"""
            )
            parts.append(
                f"s{i + 1} AS (SELECT centroid_set, cid, {mean_x} AS cx, {mean_y} AS cy, ocx, ocy, n FROM u{i})"
            )
    return "WITH " + ",\n".join(parts)


def _labels_sql(centroid_set: str, updates: int) -> str:
    return (
        _lloyd_ctes(centroid_set, updates)
        + f"\nSELECT p.x, p.y, a.cid, a.cx::BIGINT AS cx, a.cy::BIGINT AS cy FROM points p JOIN a{updates} a ON p.x = a.x AND p.y = a.y"
    )


KMEANS_ASSIGN_SQL = (
    _lloyd_ctes(ASSIGN_SET, 0)
    + "\nSELECT p.x, p.y, a.cid, a.cx::DOUBLE AS cx, a.cy::DOUBLE AS cy FROM points p JOIN a0 a ON p.x = a.x AND p.y = a.y"
)
KMEANS_SINGLE_SQL = _labels_sql(SEED_SET, 1)
KMEANS_FIXED_SQL = _labels_sql(SEED_SET, FIXED_UPDATES)
KMEANS_HISTORY_SQL = _lloyd_ctes(SEED_SET, FIXED_UPDATES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i}::INTEGER AS iteration, cid, cx, cy, ocx::DOUBLE AS old_cx, ocy::DOUBLE AS old_cy, n FROM s{i + 1}"
    for i in range(FIXED_UPDATES)
)
KMEANS_PARTIAL_SUMS_SQL = _lloyd_ctes(SEED_SET, 1) + """
SELECT s1.cid, s1.cx, s1.cy, s1.ocx::DOUBLE AS old_cx, s1.ocy::DOUBLE AS old_cy, s1.n,
       u0.sx::BIGINT AS sum_x, u0.sy::BIGINT AS sum_y
FROM s1 JOIN u0 ON s1.cid = u0.cid"""
KMEANS_TRUNCATED_STEP_SQL = _lloyd_ctes(SEED_SET, 1, mean="truncate") + """
SELECT cid, cx, cy, ocx::DOUBLE AS old_cx, ocy::DOUBLE AS old_cy, n FROM s1"""
KMEANS_STEP_SQL = _lloyd_ctes(None, 1) + """
SELECT centroid_set, cid, cx, cy, ocx::DOUBLE AS old_cx, ocy::DOUBLE AS old_cy, n FROM s1"""
KMEANS_REPORT_LINES_SQL = _lloyd_ctes(SEED_SET, 1, mean="truncate") + """
SELECT cid, cx::VARCHAR || ', ' || cy::VARCHAR || chr(9) || ', Old centroid: '
       || ocx::BIGINT::VARCHAR || ', ' || ocy::BIGINT::VARCHAR AS line FROM s1"""
KMEANS_ASSIGNMENT_LINES_SQL = _lloyd_ctes(SEED_SET, FIXED_UPDATES) + f"""
SELECT a.cx::BIGINT::VARCHAR || ',' || a.cy::BIGINT::VARCHAR || chr(9) || p.x::VARCHAR || ',' || p.y::VARCHAR AS line
FROM points p JOIN a{FIXED_UPDATES} a ON p.x = a.x AND p.y = a.y"""
KMEANS_CLUSTER_STATS_SQL = _lloyd_ctes(SEED_SET, FIXED_UPDATES) + f"""
SELECT a.cid, any_value(a.cx)::BIGINT AS cx, any_value(a.cy)::BIGINT AS cy, count(*) AS n,
       sum(a.d2)::DOUBLE AS sse, sqrt(max(a.d2))::DOUBLE AS max_dist
FROM points p JOIN a{FIXED_UPDATES} a ON p.x = a.x AND p.y = a.y GROUP BY a.cid"""
KMEANS_CENTROID_LINES_SQL = _lloyd_ctes(SEED_SET, FIXED_UPDATES) + """,
seed_text AS (
  SELECT cid, split_part(line, chr(9), 1) AS txt FROM (
    SELECT line, (row_number() OVER (ORDER BY line_no) - 1)::INTEGER AS cid
    FROM centroid_lines WHERE centroid_set = '""" + SEED_SET + """')
),
rounds AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT {i}::INTEGER AS iteration, cid, cx::VARCHAR || ',' || cy::VARCHAR AS txt FROM s{i + 1}"
    for i in range(FIXED_UPDATES)
) + """
)
SELECT r.iteration, r.cid,
       r.txt || chr(9) || coalesce(prev.txt, st.txt) AS line
FROM rounds r
LEFT JOIN rounds prev ON prev.cid = r.cid AND prev.iteration = r.iteration - 1
LEFT JOIN seed_text st ON st.cid = r.cid"""
KMEANS_CONVERGENCE_SQL = """
WITH parsed AS (""" + _parsed_lines_sql() + """),
per_set AS (
  SELECT centroid_set, count(*) AS n,
         CASE WHEN count(old_cx) = count(*) THEN max(sqrt((cx - old_cx) ^ 2 + (cy - old_cy) ^ 2)) END AS max_shift,
         bool_and(coalesce(sqrt((cx - old_cx) ^ 2 + (cy - old_cy) ^ 2) <= 30, false)) AS all_close
  FROM parsed GROUP BY centroid_set
)
SELECT s.centroid_set, coalesce(p.n, 0)::INTEGER AS n_centroids, p.max_shift, coalesce(p.all_close, true) AS converged
FROM (SELECT DISTINCT centroid_set FROM centroid_lines) s LEFT JOIN per_set p USING (centroid_set)
"""

STREAM_POINT_LABELS_SQL = (
    _lloyd_ctes("k6", 0)
    + "\nSELECT p.x, p.y, a.cid, a.cx::DOUBLE AS cx, a.cy::DOUBLE AS cy FROM points p JOIN a0 a ON p.x = a.x AND p.y = a.y"
)


def run_kmeans_random_rounds(
    spark: SparkSession, points_path: str, k: int = 3, iterations: int = FIXED_UPDATES, seed: int | None = None
) -> DataFrame:
    """Random seeds, several truncated-mean updates; prints the elapsed seconds and returns every round."""
    started = time.time()
    seeds = km.seeds_from_rows(km.random_centroids(spark, k, seed_from_clock() if seed is None else seed).collect())
    run = km.fit(read_points_text(spark, points_path), seeds, iterations, rounding=km.TRUNCATE)
    print(f"elapsed seconds: {time.time() - started:.3f}", file=sys.stdout)
    return km.history_frame(spark, run)


def run_kmeans_report(spark: SparkSession, points_path: str, seeds_path: str, report_dir: str) -> DataFrame:
    """One truncated update from a seed file, published as report lines superseding earlier reports."""
    update = one_update(read_points_text(spark, points_path), _read_seed_file(spark, seeds_path), km.TRUNCATE)
    lines = report_lines(update.drop("sum_x", "sum_y"))
    write_report_lines(lines.orderBy("cid").coalesce(1), report_dir)
    return lines
