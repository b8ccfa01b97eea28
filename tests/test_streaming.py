"""Streams fed in several landings with a restart in between end with the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orbweave.operators import activity, social
from orbweave.operators import kmeans as km
from orbweave.plans.kmeans_reports import load_seeds
from orbweave.sources import friend_lines as fl
from orbweave.sources.tables import read_table
from orbweave.streaming import access_streams as acc
from orbweave.streaming import friend_streams as fr
from orbweave.streaming import point_streams as pts
from orbweave.streaming.io import run_to_end, stream_table_folder
from tests.conftest import assert_same_rows

ONE_FILE = {"availableNow": True}


def land(df, landing, part, n_files):
    """Write one landing of rows as ``n_files`` Parquet files under ``landing/part``."""
    df.repartition(n_files).write.parquet(os.path.join(landing, f"part-{part}"))


def split_by_id(df, key, fraction=0.5):
    """Arrival order follows the id; the last rows arrive in a second landing."""
    cut = df.approxQuantile(key, [fraction], 0.0)[0]
    return df.where(F.col(key) <= cut), df.where(F.col(key) > cut)


def run_in_two_landings(spark, tmp_dir, table, first, second, start_fn, max_files=2):
    landing = os.path.join(tmp_dir, "landing")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    land(first, landing, 0, 3)
    run_to_end(start_fn(stream_table_folder(spark, f"{landing}/*", table, max_files), out, ckpt))
    land(second, landing, 1, 3)
    run_to_end(start_fn(stream_table_folder(spark, f"{landing}/*", table, max_files), out, ckpt))
    return out


@pytest.fixture()
def tables(spark, data_root):
    root = f"{data_root}/odd"
    return {name: read_table(spark, root, name) for name in ["access_logs", "profiles", "friends", "points", "friend_lines"]}


@pytest.fixture()
def access_split(tables):
    # Shuffle arrival a little: late rows land in the second batch as well.
    return split_by_id(tables["access_logs"], "access_id")


def test_page_counts_survive_restart(spark, tmp_dir, tables, access_split):
    out = run_in_two_landings(spark, tmp_dir, "access_logs", *access_split, acc.start_page_counts)
    batch = tables["access_logs"].groupBy("what_page").agg(
        F.count(F.lit(1)).alias("n_accesses"), F.max("access_time").alias("last_access")
    )
    assert_same_rows(acc.page_counts_result(spark, out), batch)


def test_top_pages_refresh_matches_batch(spark, tmp_dir, tables, access_split):
    out = run_in_two_landings(
        spark, tmp_dir, "access_logs", *access_split,
        lambda s, o, c: acc.start_top_pages(s, tables["profiles"], o, c),
    )
    assert_same_rows(acc.top_pages_result(spark, out), social.top_pages(tables["access_logs"], tables["profiles"]))


def test_dedup_emits_each_access_once(spark, tmp_dir, tables, access_split):
    out = run_in_two_landings(spark, tmp_dir, "access_logs", *access_split, acc.start_dedup_access)
    result = acc.dedup_access_result(spark, out)
    assert_same_rows(result, activity.distinct_access_logs(tables["access_logs"]))
    assert result.count() == result.select("access_id").distinct().count()


def test_daily_visits_update_past_days(spark, tmp_dir, tables, access_split):
    out = run_in_two_landings(spark, tmp_dir, "access_logs", *access_split, acc.start_daily_page_visits)
    a = tables["access_logs"].where("access_time IS NOT NULL AND what_page IS NOT NULL")
    expected = a.groupBy(F.to_date("access_time").alias("day"), "what_page").agg(
        F.count(F.lit(1)).alias("n_accesses"), F.count_distinct("by_who").alias("n_visitors")
    )
    assert_same_rows(acc.daily_page_visits_result(spark, out), expected)


def test_access_counts_and_last_access(spark, tmp_dir, tables, access_split):
    out = run_in_two_landings(spark, tmp_dir, "access_logs", *access_split, acc.start_access_counts)
    assert_same_rows(
        acc.access_counts_result(spark, tables["profiles"], out), social.access_counts(tables["access_logs"], tables["profiles"])
    )
    out2 = run_in_two_landings(spark, os.path.join(tmp_dir, "b"), "access_logs", *access_split, acc.start_last_access)
    expected = tables["access_logs"].where("by_who IS NOT NULL").groupBy("by_who").agg(
        F.max("access_time").alias("last_access"), F.count(F.lit(1)).alias("n_accesses")
    )
    assert_same_rows(acc.last_access_result(spark, out2), expected)


def test_inactive_profiles_stream(spark, tmp_dir, tables, access_split):
    out = run_in_two_landings(spark, tmp_dir, "access_logs", *access_split, acc.start_active_visitors)
    assert_same_rows(
        acc.inactive_profiles_result(spark, tables["profiles"], out),
        social.inactive_profiles(tables["profiles"], tables["access_logs"]),
    )


def test_popular_people_stream_follows_rising_average(spark, tmp_dir, tables):
    first, second = split_by_id(tables["friends"], "friend_rel", 0.3)
    out = run_in_two_landings(
        spark, tmp_dir, "friends", first, second, lambda s, o, c: fr.start_popular_people(s, tables["profiles"], o, c)
    )
    assert_same_rows(fr.popular_people_result(spark, out), social.popular_people(tables["friends"], tables["profiles"]))


def test_friend_line_ingest_stream(spark, tmp_dir, tables):
    lines = tables["friend_lines"]
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    first = lines.where(F.col("file").isin(files[: len(files) // 2]))
    second = lines.where(~F.col("file").isin(files[: len(files) // 2]))
    out = run_in_two_landings(spark, tmp_dir, "friend_lines", first, second, fr.start_friend_line_ingest)
    assert_same_rows(fr.ingested_friends_result(spark, out), fl.parse_friend_lines(lines))
    assert_same_rows(fr.rejected_lines_result(spark, out), fl.validate_friend_lines(lines))


def test_point_labels_stream(spark, tmp_dir, tables, data_root):
    cents = load_seeds(spark, f"{data_root}/odd", "k6")
    first, second = tables["points"].randomSplit([0.5, 0.5], seed=1)
    out = run_in_two_landings(spark, tmp_dir, "points", first, second, lambda s, o, c: pts.start_point_labels(s, cents, o, c))
    assert_same_rows(pts.point_labels_result(spark, out), km.assign(tables["points"], cents))


def test_windowed_counts_drop_rows_behind_the_watermark(spark, tmp_dir):
    import datetime as dt

    from orbweave.schemas import ACCESS_LOGS

    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    first = spark.createDataFrame(
        [(1, 1, 7, "Reacted", t), (2, 1, 7, "Reacted", t + dt.timedelta(minutes=5)), (3, 2, 8, "Reacted", t + dt.timedelta(hours=5))],
        ACCESS_LOGS,
    )
    # Made-up late rows: one far behind the watermark, one inside an open window.
    second = spark.createDataFrame(
        [(4, 3, 7, "Reacted", t + dt.timedelta(minutes=10)), (5, 3, 8, "Reacted", t + dt.timedelta(hours=5, minutes=1))],
        ACCESS_LOGS,
    )
    out = run_in_two_landings(spark, tmp_dir, "access_logs", first, second, acc.start_windowed_page_visits)
    land(spark.createDataFrame([(6, 1, 9, "Reacted", t + dt.timedelta(hours=9))], ACCESS_LOGS), os.path.join(tmp_dir, "landing"), 2, 1)
    run_to_end(acc.start_windowed_page_visits(
        stream_table_folder(spark, f"{tmp_dir}/landing/*", "access_logs"), out, os.path.join(tmp_dir, "ckpt")))
    got = {(r["window_start"], r["what_page"]): r["n_accesses"] for r in acc.windowed_page_visits_result(spark, out).collect()}
    assert got[(t, 7)] == 2
    assert got[(t + dt.timedelta(hours=5), 8)] == 2


def test_upsert_log_compaction_keeps_the_latest_rows(spark, tmp_dir, tables):
    first, second = split_by_id(tables["access_logs"], "access_id", 0.4)
    landing = os.path.join(tmp_dir, "landing")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    land(first, landing, 0, 4)
    land(second, landing, 1, 4)
    # One file per batch and a snapshot every third batch: reads mix a snapshot and later batches.
    run_to_end(acc.start_page_counts(stream_table_folder(spark, f"{landing}/*", "access_logs", 1), out, ckpt, compact_every=3))
    assert any(name.startswith("upto=") for name in os.listdir(os.path.join(out, "snapshots")))
    batch = tables["access_logs"].groupBy("what_page").agg(
        F.count(F.lit(1)).alias("n_accesses"), F.max("access_time").alias("last_access")
    )
    assert_same_rows(acc.page_counts_result(spark, out), batch)


def test_replayed_batch_is_skipped_not_rewritten(spark, tmp_dir):
    from orbweave.streaming.io import read_batches, write_batch

    path = os.path.join(tmp_dir, "log")
    write_batch(spark.createDataFrame([(1,), (2,)], "v int"), path, 0)
    write_batch(spark.createDataFrame([(9,)], "v int"), path, 0)
    write_batch(spark.createDataFrame([(3,)], "v int"), path, 1)
    got = sorted(tuple(r) for r in read_batches(spark, path, "v int").collect())
    assert got == [(1, 0), (2, 0), (3, 1)]


def test_export_files_stream_once_each_across_restarts(spark, tmp_dir):
    from orbweave.sources.friend_lines import parse_friend_lines, read_export_files

    landing = os.path.join(tmp_dir, "exports")
    os.makedirs(landing)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    header = "friend_rel,person_id,my_friend,since,description"
    # Made-up export files; the second has a bad id and a Windows line ending.
    files = {
        "a.csv": [header, "1,10,20,2020-01-02,Friend", "2,10,21,2020-01-03,Colleague"],
        "b.csv": [header, "3,x,22,2020-01-04,Friend", "4,11,23,2020-01-05,Friend\r"],
        "c.csv": [header, "5,12,24,,Friend", ""],
    }

    def drop(name):
        with open(os.path.join(landing, name), "w", newline="") as f:
            f.write("\n".join(files[name]) + "\n")

    drop("a.csv")
    drop("b.csv")
    run_to_end(fr.start_friend_line_ingest(fr.export_file_stream(spark, landing), out, ckpt))
    drop("c.csv")
    run_to_end(fr.start_friend_line_ingest(fr.export_file_stream(spark, landing), out, ckpt))
    expected = parse_friend_lines(read_export_files(spark, landing))
    assert_same_rows(fr.ingested_friends_result(spark, out), expected)
    assert [tuple(r)[:2] for r in fr.rejected_lines_result(spark, out).collect()] == [("b.csv", 2)]


def test_windows_fall_on_wall_clock_hours_in_any_session_zone(spark, tmp_dir):
    import datetime as dt

    from orbweave.schemas import ACCESS_LOGS

    t = dt.datetime(2024, 1, 1, 10, 15, 0)
    rows = spark.createDataFrame([(1, 1, 7, "Reacted", t), (2, 1, 7, "Reacted", t + dt.timedelta(hours=3))], ACCESS_LOGS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        out = run_in_two_landings(spark, tmp_dir, "access_logs", rows, rows.limit(0), acc.start_windowed_page_visits)
        got = [(r["window_start"], r["window_end"]) for r in acc.windowed_page_visits_result(spark, out).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 11, 0))]
