"""K-means: ties, rounding, empty clusters, convergence, seed parsing and invariants."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from orbweave.operators import kmeans as km
from orbweave.plans import kmeans_reports as K
from orbweave.schemas import CENTROID_LINES, POINTS
from orbweave.sources.centroid_files import parse_centroid_lines
from orbweave.sources.tables import read_table


def pts(spark, rows, parts=1):
    return spark.createDataFrame(rows, POINTS).repartition(parts)


def C(cid, x, y, ox=None, oy=None):
    return km.Centroid(cid, float(x), float(y), ox, oy)


def test_tie_goes_to_lowest_cid(spark):
    out = km.assign(pts(spark, [(5, 0)]), [C(0, 0, 0), C(1, 10, 0)]).collect()
    assert out[0]["cid"] == 0
    out = km.assign(pts(spark, [(5, 0)]), [C(3, 10, 0), C(7, 0, 0)]).collect()
    assert out[0]["cid"] == 3


def test_far_point_is_assigned_normally(spark):
    out = km.assign(pts(spark, [(300000, 300000)]), [C(0, 0, 0), C(1, 5000, 5000)]).collect()
    assert out[0]["cid"] == 1


def test_half_up_and_truncated_means(spark):
    # Cluster of 0 holds -2 and -3 (mean -2.5); cluster of 1 holds 2 and 3 (mean 2.5).
    points = pts(spark, [(-2, 0), (-3, 0), (2, 0), (3, 0)])
    seeds = {"s": [C(0, -100, 0), C(1, 100, 0)]}
    half = {r["cid"]: r["cx"] for r in km.cluster_sums(points, seeds, km.HALF_UP).collect()}
    trunc = {r["cid"]: r["cx"] for r in km.cluster_sums(points, seeds, km.TRUNCATE).collect()}
    assert half == {0: -2, 1: 3}
    assert trunc == {0: -2, 1: 2}


def test_duplicate_and_empty_seeds_shrink_k(spark):
    points = pts(spark, [(0, 0), (1, 1), (10, 10)])
    run = km.fit(points, [C(0, 0, 0), C(1, 0, 0), C(2, 10, 10), C(3, -9e4, -9e4)], 1)
    assert [c.cid for c in run.centroids] == [0, 2]
    assert sum(c.n for c in run.centroids) == 3


def test_sums_above_32_bits_do_not_depend_on_partitions(spark):
    rows = [(2_000_000_000 + i, 3_000_000_000 - i) for i in range(400)]
    one = km.cluster_sums(pts(spark, rows, 1), {"s": [C(0, 0, 0)]}).collect()[0]
    many = km.cluster_sums(pts(spark, rows, 7), {"s": [C(0, 0, 0)]}).collect()[0]
    assert one.asDict() == many.asDict()
    assert one["sum_x"] == sum(r[0] for r in rows)


def test_converged_when_shift_equals_threshold():
    assert km.is_converged([C(0, 30, 0, 0.0, 0.0)], 30.0)
    assert not km.is_converged([C(0, 30.001, 0, 0.0, 0.0)], 30.0)
    assert not km.is_converged([C(0, 1, 1)], 30.0)
    assert km.is_converged([], 30.0)


def test_cap_reached_keeps_last_round(spark):
    points = pts(spark, [(0, 0), (100, 0), (200, 0), (1000, 0)])
    run = km.fit(points, [C(0, 0, 0), C(1, 1, 0)], 2, threshold=0.0)
    assert run.iterations == 2
    assert run.converged is False
    assert run.centroids == [c for i, c in run.history if i == 1]


def test_seeds_already_converged_run_no_update(spark):
    points = pts(spark, [(0, 0), (10, 0)])
    run = km.fit(points, [C(0, 5, 0, 4.0, 0.0)], 20, threshold=30.0)
    assert run.iterations == 0 and run.converged is True


def test_invalid_inputs_are_rejected(spark):
    points = pts(spark, [(0, 0)])
    with pytest.raises(ValueError):
        km.fit(points, [C(0, 0, 0)], 0)
    with pytest.raises(ValueError):
        km.fit(points, [], 1)
    bad = spark.createDataFrame([(1, None), (2, 3)], POINTS)
    with pytest.raises(ValueError):
        km.fit(bad, [C(0, 0, 0)], 1)


def test_large_k_matches_unrolled_form(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in rng.integers(0, 5000, size=(500, 2))]
    cents = [C(i, int(a), int(b)) for i, (a, b) in enumerate(rng.integers(0, 5000, size=(70, 2)))]
    big = km.assign(pts(spark, rows), cents).collect()
    small = []
    for x, y in rows:
        d = [((x - c.x) ** 2 + (y - c.y) ** 2, c.cid) for c in cents]
        small.append(min(d)[1])
    assert sorted((r["x"], r["y"], r["cid"]) for r in big) == sorted((x, y, c) for (x, y), c in zip(rows, small))


def lines_df(spark, sets):
    rows = [(name, i + 1, line) for name, lines in sets.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CENTROID_LINES)


def test_centroid_lines_stop_at_first_blank_and_keep_old_pairs(spark):
    lines = lines_df(spark, {"a": ["1,2", "", "3,4"], "b": ["5.5,6\t7,8", "9,10\t11,12"], "c": [""]})
    got = sorted(tuple(r) for r in parse_centroid_lines(lines).collect())
    assert got == [("a", 0, 1.0, 2.0, None, None), ("b", 0, 5.5, 6.0, 7.0, 8.0), ("b", 1, 9.0, 10.0, 11.0, 12.0)]
    conv = {r["centroid_set"]: (r["n_centroids"], r["converged"]) for r in K.centroid_convergence(lines).collect()}
    assert conv == {"a": (1, False), "b": (2, True), "c": (0, True)}


def test_malformed_centroid_line_fails(spark):
    with pytest.raises(Exception, match="malformed centroid line"):
        parse_centroid_lines(lines_df(spark, {"a": ["1;2"]})).collect()


def brute_force(points: np.ndarray, seeds: list[tuple[float, float]], max_updates: int, threshold: float | None, old=None):
    """Plain numpy Lloyd's loop with half-up means, as an independent check."""
    cents = {i: (float(x), float(y)) for i, (x, y) in enumerate(seeds)}
    olds = dict(old) if old else {}

    def converged():
        if threshold is None:
            return False
        return all(i in olds and math.dist(cents[i], olds[i]) <= threshold for i in cents)

    done = 0
    while done < max_updates and not converged():
        ids = sorted(cents)
        arr = np.array([cents[i] for i in ids])
        d2 = ((points[:, None, :] - arr[None, :, :]) ** 2).sum(axis=2)
        lab = np.array(ids)[d2.argmin(axis=1)]
        new = {}
        for i in ids:
            members = points[lab == i]
            if len(members):
                s, n = members.sum(axis=0), len(members)
                new[i] = (float(math.floor(s[0] / n + 0.5)), float(math.floor(s[1] / n + 0.5)))
        olds = {i: cents[i] for i in new}
        cents = new
        done += 1
    return cents, done, converged()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_convergence_run_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    points = read_table(spark, root, "points")
    arr = np.array([(r["x"], r["y"]) for r in points.collect()], dtype=np.int64)
    for name in ["k3", "k3_resume", "k5_dup"]:
        seeds = K.load_seeds(spark, root, name)
        old = {c.cid: (c.old_x, c.old_y) for c in seeds if c.old_x is not None}
        run = km.fit(points, seeds, 20, 30.0)
        cents, done, conv = brute_force(arr, [(c.x, c.y) for c in seeds], 20, 30.0, old)
        assert run.iterations == done and run.converged == conv
        assert {c.cid: (c.x, c.y) for c in run.centroids} == cents


def test_single_update_equals_fixed_run_of_one(spark, data_root):
    root = f"{data_root}/sf0.001"
    a = K.kmeans_single_report(spark, root).groupBy("cid", "cx", "cy").count().collect()
    b = K.kmeans_fixed_report(spark, root, iterations=1).groupBy("cid", "cx", "cy").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_partial_sums_give_the_plain_update(spark, data_root):
    root = f"{data_root}/sf0.001"
    sums = {r["cid"]: r for r in K.kmeans_partial_sums_report(spark, root).collect()}
    hist = {r["cid"]: r for r in K.kmeans_history_report(spark, root, iterations=1).collect()}
    assert set(sums) == set(hist)
    for cid, r in sums.items():
        assert (r["cx"], r["cy"], r["n"]) == (hist[cid]["cx"], hist[cid]["cy"], hist[cid]["n"])
        assert r["cx"] == math.floor(r["sum_x"] / r["n"] + 0.5)


def test_random_seeds_are_repeatable_and_in_range(spark):
    a = km.random_centroids(spark, 50, seed=11).collect()
    b = km.random_centroids(spark, 50, seed=11).repartition(5).orderBy("cid").collect()
    assert a == b
    assert all(0 <= r["cx"] <= 4999 and 0 <= r["cy"] <= 4999 for r in a)
    assert a != km.random_centroids(spark, 50, seed=12).collect()


def test_random_points_do_not_depend_on_partitioning(spark):
    a = km.random_points(spark, 1000, seed=5, partitions=1).collect()
    b = km.random_points(spark, 1000, seed=5, partitions=9).orderBy("point_id").collect()
    assert a == b
    assert all(0 <= r["x"] <= 5000 and 0 <= r["y"] <= 5000 for r in a)


def test_random_rounds_laws(spark, data_root):
    root = f"{data_root}/sf0.001"
    hist = K.kmeans_random_rounds_report(spark, root, seed=3).collect()
    n_points = read_table(spark, root, "points").count()
    by_iter = {}
    for r in hist:
        by_iter.setdefault(r["iteration"], []).append(r)
    assert sorted(by_iter) == [0, 1, 2]
    for i, rows in by_iter.items():
        assert sum(r["n"] for r in rows) == n_points
        if i:
            prev = {r["cid"]: (r["cx"], r["cy"]) for r in by_iter[i - 1]}
            assert all((r["old_cx"], r["old_cy"]) == prev[r["cid"]] for r in rows)
    assert all(0 <= r["old_cx"] <= 4999 and float(r["old_cx"]).is_integer() for r in by_iter[0])


def test_cluster_stats_sizes_sum_to_points(spark, data_root):
    root = f"{data_root}/odd"
    stats = K.kmeans_cluster_stats_report(spark, root).collect()
    assert sum(r["n"] for r in stats) == read_table(spark, root, "points").count()


def test_multi_seed_matches_separate_runs(spark, data_root):
    root = f"{data_root}/sf0.001"
    multi = {(r["centroid_set"], r["cid"]): r for r in K.kmeans_multi_seed_report(spark, root).collect()}
    points = read_table(spark, root, "points")
    for name in ["k3", "k3_float", "k4_far", "k3_blank"]:
        run = km.fit(points, K.load_seeds(spark, root, name), 20, 30.0)
        counts = dict(run.labels(points).groupBy("cid").count().collect())
        for c in run.centroids:
            r = multi[(name, c.cid)]
            assert (r["cx"], r["cy"], r["iterations"], r["converged"]) == (c.x, c.y, run.iterations, run.converged)
            assert r["n"] == counts.get(c.cid, 0)


def test_assignment_has_no_exchange(spark, data_root):
    plan = K.kmeans_assign_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_seed_quality_scores_each_converged_run(spark, data_root):
    root = f"{data_root}/sf0.001"
    quality = {r["centroid_set"]: r for r in K.kmeans_seed_quality_report(spark, root).collect()}
    points = read_table(spark, root, "points")
    arr = np.array([(r["x"], r["y"]) for r in points.collect()], dtype=np.float64)
    for name in ["k3", "k6", "k4_far"]:
        seeds = K.load_seeds(spark, root, name)
        cents, done, conv = brute_force(arr.astype(np.int64), [(c.x, c.y) for c in seeds], 20, 30.0)
        ids = sorted(cents)
        centre = np.array([cents[i] for i in ids])
        d2 = ((arr[:, None, :] - centre[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        r = quality[name]
        assert (r["n_clusters"], r["iterations"], r["converged"]) == (len(cents), done, conv)
        assert r["sse"] == pytest.approx(d2.sum())
        assert r["max_dist"] == pytest.approx(math.sqrt(d2.max()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_random_init_laws_hold_from_the_rows(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = K.kmeans_random_init_report(spark, root, seed=21).collect()
    arr = np.array([(r["x"], r["y"]) for r in read_table(spark, root, "points").collect()], dtype=np.int64)
    assert 1 <= len(rows) <= 3
    assert all(float(r["old_cx"]).is_integer() and 0 <= r["old_cx"] <= 4999 for r in rows)
    olds = sorted((r["cid"], r["old_cx"], r["old_cy"]) for r in rows)
    centre = np.array([(x, y) for _, x, y in olds])
    d2 = ((arr[:, None, :] - centre[None, :, :]) ** 2).sum(axis=2)
    label = np.array([cid for cid, _, _ in olds])[d2.argmin(axis=1)]
    by_cid = {r["cid"]: r for r in rows}
    for cid in by_cid:
        members = arr[label == cid]
        r = by_cid[cid]
        assert r["n"] == len(members)
        sx, sy = int(members[:, 0].sum()), int(members[:, 1].sum())
        assert r["cx"] == (abs(sx) // len(members)) * (1 if sx >= 0 else -1)
        assert r["cy"] == (abs(sy) // len(members)) * (1 if sy >= 0 else -1)
    assert sum(r["n"] for r in rows) == len(arr)


def test_cluster_split_counts_every_point_in_both_runs(spark):
    points = pts(spark, [(0, 0), (0, 0), (2, 0), (10, 0), (12, 0), (100, 0)], 3)
    found = K.cluster_split(points, [C(0, 0, 0), C(3, 100, 0)], [C(5, 0, 0), C(7, 11, 0), C(9, 100, 0)], iterations=1)
    # coarse means: 24 / 5 = 4.8, so 5, and 100; fine means: 2 / 3, so 1, then 11 and 100
    assert {tuple(r) for r in found.collect()} == {(0, 5, 3, 59.0, 3.0), (0, 7, 2, 74.0, 2.0), (3, 9, 1, 0.0, 0.0)}


def test_rolling_report_holds_only_the_last_update(spark, tmp_dir):
    points = pts(spark, [(-3, 0), (-4, 0), (10, 1), (13, 2)])
    found = K.run_rolling_report(points, [C(0, 0, 0), C(1, 9, 0)], f"{tmp_dir}/report", iterations=2)
    assert {r["line"] for r in found.collect()} == {"-3, 0\t, Old centroid: -3, 0", "11, 1\t, Old centroid: 11, 1"}
    again = K.run_rolling_report(points, [C(0, 0, 0), C(1, 9, 0)], f"{tmp_dir}/report", iterations=2)
    assert again.count() == 2 and len(os.listdir(f"{tmp_dir}/report")) == 1


def test_labels_keep_the_other_columns_of_points(spark):
    found = K.converged_labels(km.random_points(spark, 50, seed=3), [C(0, 0, 0), C(1, 4000, 4000)])
    assert found.columns == ["point_id", "x", "y", "cid", "cx", "cy", "iterations", "converged"]
    assert found.select("point_id").distinct().count() == 50
