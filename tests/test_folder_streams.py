"""Streams over tables stored as folders of part files, and batches replayed after a failure."""

import os

import pytest
from pyspark.sql import functions as F

from orbweave.functions import strict_bigint, strict_date
from orbweave.operators import kmeans as km
from orbweave.operators.activity import top_pages_by_year
from orbweave.plans import activity_reports, social_reports, stream_reports
from orbweave.sources.centroid_files import parse_centroid_lines
from orbweave.streaming.io import read_batches, write_batch
from tests.conftest import assert_same_rows


@pytest.fixture()
def folder_tables(spark, data_root, tmp_dir):
    for name in ("access_logs", "profiles", "friends"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(4).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    return tmp_dir


def test_streams_read_folder_tables(spark, folder_tables):
    assert_same_rows(stream_reports.stream_top_pages_report(spark, folder_tables), social_reports.top_pages_report(spark, folder_tables))
    assert_same_rows(stream_reports.stream_popular_people_report(spark, folder_tables), social_reports.popular_people_report(spark, folder_tables))
    assert_same_rows(stream_reports.stream_dedup_access_report(spark, folder_tables), activity_reports.distinct_access_logs_report(spark, folder_tables))


def test_replayed_batch_is_written_once(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    assert read_batches(spark, out, "n long").count() == 0
    for _ in range(2):
        write_batch(spark.range(10).withColumnRenamed("id", "n"), out, 0)
    # what a broken attempt left behind is not read
    spark.range(5).write.parquet(os.path.join(out, "_attempts", "broken"))
    assert sorted(r.n for r in read_batches(spark, out, "n long").collect()) == list(range(10))


def test_unreadable_batch_is_an_error(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "batch_id=0"))
    with open(os.path.join(tmp_dir, "batch_id=0", "part-0.parquet"), "w") as f:
        f.write("no parquet")  # deliberately corrupted for the test
    with pytest.raises(Exception):
        read_batches(spark, tmp_dir, "n long").collect()


def test_fields_that_end_in_a_line_terminator_are_no_values(spark):
    rows = spark.createDataFrame([("12\r", "2020-01-02\n"), ("12", "2020-01-02")], "a string, b string")
    got = rows.select(strict_bigint("a").alias("a"), strict_date("b").cast("string").alias("b")).collect()
    assert [tuple(r) for r in got] == [(None, None), (12, "2020-01-02")]


def test_centroid_lines_with_spaces_are_errors(spark):
    lines = spark.createDataFrame([("s", 1, "1, 2")], "centroid_set string, line_no int, line string")
    with pytest.raises(Exception, match="malformed centroid line"):
        parse_centroid_lines(lines).collect()


def test_nearest_of_one_of_ties_and_of_gaps(spark):
    points = spark.createDataFrame([(0, 0), (10, 0), (5, 0)], "x long, y long")
    one = km.assign(points, [km.Centroid(4, 1.0, 1.0)]).collect()
    assert {r.cid for r in one} == {4}
    two = km.assign(points, [km.Centroid(7, 10.0, 0.0), km.Centroid(2, 0.0, 0.0)], with_distance=True).collect()
    assert {(r.x, r.cid, r.d2) for r in two} == {(0, 2, 0.0), (10, 7, 0.0), (5, 2, 25.0)}


def test_top_pages_by_year_keeps_pages_without_profile(spark):
    log = spark.createDataFrame([(1, "2020-01-01"), (1, "2020-05-01"), (2, "2020-01-01"), (None, "2020-01-01"), (2, None)], "what_page long, t string")
    log = log.withColumn("access_time", F.col("t").cast("timestamp_ntz"))
    profiles = spark.createDataFrame([(1, "Ann"), (3, "Bo")], "person_id long, name string")
    got = sorted(tuple(r) for r in top_pages_by_year(log, profiles).collect())
    assert got == [(2020, 1, 1, 2, "Ann"), (2020, 2, 2, 1, None)]
