"""Sinks read back through their scans, and the k-means jobs' files restart a run."""

from __future__ import annotations

import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from orbweave.operators import kmeans as km
from orbweave.plans import kmeans_reports as K
from orbweave.plans import social_reports as S
from orbweave.schemas import PROFILES
from orbweave.sinks import print_rows, read_latest_report, write_delimited, write_id_lines, write_report_lines
from orbweave.sources.centroid_files import parse_centroid_lines, read_centroid_files
from orbweave.sources.tables import read_delimited, read_points_text


def test_delimited_round_trip_keeps_spaces_and_nulls(spark, tmp_dir):
    # Made-up profiles with padded and empty text.
    rows = [(1, " Ann ", None, 7, ""), (2, "Bo", "X", None, "Golf")]
    df = spark.createDataFrame(rows, PROFILES)
    path = os.path.join(tmp_dir, "p")
    write_delimited(df, path)
    back = read_delimited(spark, path, PROFILES, header=False).collect()
    assert sorted(map(tuple, back)) == [(1, " Ann ", None, 7, None), (2, "Bo", "X", None, "Golf")]


def test_short_schema_and_bad_integers_become_null(spark, tmp_dir):
    path = os.path.join(tmp_dir, "f.csv")
    # Made-up file with a long line, text in the id and a short line.
    with open(path, "w") as f:
        f.write("id,name\n1,a,extra\nx,b\n3\n")
    back = read_delimited(spark, path, "id bigint, name string").collect()
    assert sorted(map(tuple, back), key=str) == sorted([(1, "a"), (None, "b"), (3, None)], key=str)


def test_id_lines_write_null_as_empty_line(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ids")
    write_id_lines(spark.createDataFrame([(5,), (None,)], "person_id bigint"), path)
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ["", "5"]


def test_print_rows_prints_every_row(spark, data_root):
    out = io.StringIO()
    df = S.connectedness_report(spark, f"{data_root}/sf0.001")
    assert print_rows(df, out) == df.count()
    assert len(out.getvalue().splitlines()) == df.count()


def _write_inputs(spark, tmp_dir, data_root):
    points_path = os.path.join(tmp_dir, "points")
    spark.read.parquet(f"{data_root}/sf0.001/points.parquet").write.csv(points_path)
    seeds_path = os.path.join(tmp_dir, "seeds.txt")
    with open(seeds_path, "w") as f:
        f.write("800,900\n4200,1200\n2500,3800\n")
    return points_path, seeds_path


def test_kmeans_job_files_round_trip_and_resume(spark, tmp_dir, data_root):
    points_path, seeds_path = _write_inputs(spark, tmp_dir, data_root)
    out = os.path.join(tmp_dir, "run")
    run = K.run_kmeans(spark, points_path, seeds_path, out, iterations=2)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/centroids/iteration=*")) == ["iteration=0", "iteration=1"]
    round1 = parse_centroid_lines(read_centroid_files(spark, f"{out}/centroids/iteration=1")).collect()
    assert [(r["cx"], r["cy"]) for r in round1] == [(c.x, c.y) for c in run.centroids]
    first = spark.read.text(f"{out}/centroids/iteration=0").collect()
    assert all(r["value"].split("\t")[1] in {"800,900", "4200,1200", "2500,3800"} for r in first)
    lines = spark.read.text(f"{out}/assignments/after=1")
    assert lines.count() == read_points_text(spark, points_path).count()
    resumed = K.run_kmeans_resume(spark, points_path, out)
    expected = km.fit(read_points_text(spark, points_path), km.seeds_from_rows(
        parse_centroid_lines(read_centroid_files(spark, seeds_path)).collect()), 20, 30.0)
    assert resumed.centroids[-1].x == expected.centroids[-1].x
    last = K.last_written_round(spark, out)
    assert last == 1 + resumed.iterations
    assert len(os.listdir(f"{out}/assignments")) == 2


def test_report_sink_replaces_earlier_report(spark, tmp_dir, data_root):
    points_path, _ = _write_inputs(spark, tmp_dir, data_root)
    report = os.path.join(tmp_dir, "report")
    K.run_kmeans_random_init(spark, points_path, report, seed=1)
    K.run_kmeans_random_init(spark, points_path, report, seed=2)
    lines = [r["line"] for r in read_latest_report(spark, report).collect()]
    assert 1 <= len(lines) <= 3
    assert all(", Old centroid: " in line and "\t" in line for line in lines)
    assert len(os.listdir(report)) == 1


def test_report_sink_leaves_other_files_alone(spark, tmp_dir):
    report = os.path.join(tmp_dir, "report")
    os.makedirs(f"{report}/run=20200101000000-0-earlier")
    lines = spark.createDataFrame([("a",)], "line string")
    write_report_lines(lines, report)
    write_report_lines(lines, report)
    assert len(os.listdir(report)) == 2 and "run=20200101000000-0-earlier" in os.listdir(report)
    with open(f"{report}/notes.txt", "w") as notes:
        notes.write("mine")
    before = sorted(os.listdir(report))
    with pytest.raises(ValueError, match="notes.txt"):
        write_report_lines(lines, report)
    assert sorted(os.listdir(report)) == before


def test_partial_sums_job_writes_centroid_lines(spark, tmp_dir, data_root):
    points_path, seeds_path = _write_inputs(spark, tmp_dir, data_root)
    out = os.path.join(tmp_dir, "d")
    update = K.run_kmeans_partial_sums(spark, points_path, seeds_path, out)
    lines = spark.read.text(f"{out}/centroids/iteration=0").collect()
    assert len(lines) == update.count()
    assert update.agg(F.sum("n")).first()[0] == read_points_text(spark, points_path).count()


def test_report_lines_job_and_random_rounds_job(spark, tmp_dir, data_root, capsys):
    points_path, seeds_path = _write_inputs(spark, tmp_dir, data_root)
    report = os.path.join(tmp_dir, "rep")
    K.run_kmeans_report(spark, points_path, seeds_path, report)
    K.run_kmeans_report(spark, points_path, seeds_path, report)
    lines = [r["line"] for r in read_latest_report(spark, report).collect()]
    assert len(lines) == 3 and all("\t, Old centroid: " in line for line in lines)
    hist = K.run_kmeans_random_rounds(spark, points_path, seed=4)
    assert "elapsed seconds" in capsys.readouterr().out
    assert sorted({r["iteration"] for r in hist.collect()}) == [0, 1, 2]


def test_command_line_default_job_runs_partial_sums(spark, tmp_dir, data_root):
    from orbweave.__main__ import main

    points_path, seeds_path = _write_inputs(spark, tmp_dir, data_root)
    out = os.path.join(tmp_dir, "cli")
    assert main([points_path, seeds_path, out]) == 0
    assert spark.read.text(f"{out}/centroids/iteration=0").count() == 3


def test_point_scan_ignores_extra_fields_and_rejects_bad_lines(spark, tmp_dir):
    good = os.path.join(tmp_dir, "good.txt")
    with open(good, "w") as f:
        f.write("1,2\n3,4,5\n-6,7\n")
    assert sorted(map(tuple, read_points_text(spark, good).collect())) == [(-6, 7), (1, 2), (3, 4)]
    bad = os.path.join(tmp_dir, "bad.txt")
    # Made-up point file whose second line is corrupted on purpose.
    with open(bad, "w") as f:
        f.write("1,2\nx,4\n")
    import pytest

    with pytest.raises(Exception, match="two integers"):
        read_points_text(spark, bad).collect()


def test_generated_points_round_trip_through_the_point_sink(spark, tmp_dir):
    from orbweave.sinks import write_points

    pts = km.random_points(spark, 500, seed=9)
    path = os.path.join(tmp_dir, "gen")
    write_points(pts, path)
    back = read_points_text(spark, path).collect()
    assert sorted(map(tuple, back)) == sorted((r["x"], r["y"]) for r in pts.collect())


def test_command_line_report_stores_and_prints(spark, tmp_dir, data_root, capsys):
    from orbweave.__main__ import main

    root = f"{data_root}/sf0.001"
    out = os.path.join(tmp_dir, "conn")
    assert main(["report", "connectedness", "--tables", root, "--out", out]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    stored = read_delimited(spark, out, "person_id bigint, name string, friend_count bigint", header=False)
    assert len(printed) == stored.count() == S.connectedness_report(spark, root).count()
    ids = os.path.join(tmp_dir, "ids")
    assert main(["report", "popular_people", "--tables", root, "--out", ids]) == 0
    assert spark.read.text(ids).count() == S.popular_people_report(spark, root).count()
