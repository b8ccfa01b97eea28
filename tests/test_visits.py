"""Hand-made cases: friendships by date, subtotals with nulls, sessions with late rows, visits to new friends."""

from datetime import date, datetime

from orbweave.operators import visits
from orbweave.schemas import TABLES
from orbweave.streaming import access_streams as acc
from orbweave.streaming import friend_streams as fr
from orbweave.streaming.io import run_to_end, stream_table_folder

ACCESS, FRIENDS, PROFILES = TABLES["access_logs"], TABLES["friends"], TABLES["profiles"]


def at(day, hour=12):
    return datetime(2020, 1, day, hour)


def test_latest_friendship_by_the_day_of_the_visit(spark):
    friends = [
        (1, 7, 8, date(2020, 1, 2), "old"), (2, 7, 8, date(2020, 1, 5), "tie"), (3, 7, 8, date(2020, 1, 5), "wins"),
        (4, 7, 8, date(2020, 1, 9), "later"), (5, 7, 8, None, "undated"), (6, 8, 7, date(2020, 1, 1), "reverse"), (7, None, 8, date(2020, 1, 1), "?"),
    ]
    log = [(10, 7, 8, "a", at(1)), (11, 7, 8, "a", at(2, 0)), (12, 7, 8, "a", at(6)), (12, 7, 8, "a", at(6)), (13, 7, 8, "a", None), (14, None, 8, "a", at(6)), (15, 7, 9, "a", at(6))]
    got = visits.visit_relationships(spark.createDataFrame(log, ACCESS), spark.createDataFrame(friends, FRIENDS)).collect()
    assert {r.access_id: (r.friend_rel, r.description) for r in got} == {10: (None, None), 11: (1, "old"), 12: (3, "wins"), **{i: (None, None) for i in (13, 14, 15)}}
    assert len(got) == 6


def test_subtotals_differ_from_null_values(spark):
    log = [(1, 7, 1, " Read ", at(1)), (2, 7, 1, "read", at(1)), (3, 8, 1, None, None), (4, None, 1, "read", at(1))]
    people = [(7, "n", "X", 1, "h")]
    got = visits.access_subtotals(spark.createDataFrame(log, ACCESS), spark.createDataFrame(people, PROFILES)).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in got}
    assert found[None, None, None, True, True, True] == (4, 2)
    assert found[None, None, None, False, False, False] == (1, 1)
    assert found[2020, "read", "X", False, False, False] == (2, 1)
    assert found[2020, None, None, False, True, True] == (3, 1)
    assert all(sum(r.n_accesses for r in got if tuple(r)[3:6] == flags) == 4 for flags in {tuple(r)[3:6] for r in got})


def test_subtotals_do_not_spread_visitors_over_all_groupings(spark):
    log = [(i, i % 50, 1, f"kind {i % 3}", at(1 + i % 9)) for i in range(300)] + [(300 + i, None, 1, None, None) for i in range(5)]
    found = visits.access_subtotals(spark.createDataFrame(log, ACCESS), spark.createDataFrame([(i, "n", "XY"[i % 2], 1, "h") for i in range(40)], PROFILES))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    total = found.where("all_years and all_types and all_nationalities").first()
    assert (total.n_accesses, total.n_visitors) == (305, 50)


def test_late_rows_join_sessions_across_restarts(spark, tmp_dir):
    landings = [
        [(1, 7, 1, "a", at(1)), (2, 7, 2, "a", at(3)), (3, None, 1, "a", at(1))],
        [(4, 7, 2, "a", at(2)), (4, 7, 2, "a", at(2)), (5, 7, None, "a", at(5, 13)), (6, 8, 1, "a", None)],
    ]
    results = []
    for rows in landings:
        spark.createDataFrame(rows, ACCESS).write.mode("append").parquet(f"{tmp_dir}/in")
        run_to_end(acc.start_visitor_sessions(stream_table_folder(spark, f"{tmp_dir}/in", "access_logs"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
        results.append(sorted(tuple(r) for r in acc.visitor_sessions_result(spark, f"{tmp_dir}/out").collect()))
    assert results[0] == [(7, at(1), at(1), 1, 1), (7, at(3), at(3), 1, 1)]
    assert results[1] == [(7, at(1), at(3), 4, 2), (7, at(5, 13), at(5, 13), 1, 0)]
    batch = visits.visitor_sessions(visits.daily_visits(spark.read.parquet(f"{tmp_dir}/in")))
    assert sorted(tuple(r) for r in batch.collect()) == results[1]


def test_new_friend_visits_whichever_side_is_late(spark, tmp_dir):
    friendships = [[(1, 7, 8, date(2020, 1, 2), "x")], [(2, 7, 9, date(2020, 1, 2), "x"), (3, 7, 8, date(2020, 1, 3), "x")]]
    accesses = [[(10, 7, 9, "a", at(2)), (11, 7, 8, "a", at(1))], [(12, 7, 8, "a", at(30)), (10, 7, 9, "a", at(2)), (13, 7, 8, "a", datetime(2020, 2, 2))]]
    for friends, log in zip(friendships, accesses):
        spark.createDataFrame(friends, FRIENDS).write.mode("append").parquet(f"{tmp_dir}/friends")
        spark.createDataFrame(log, ACCESS).write.mode("append").parquet(f"{tmp_dir}/log")
        sides = [stream_table_folder(spark, f"{tmp_dir}/{folder}", name) for folder, name in (("friends", "friends"), ("log", "access_logs"))]
        run_to_end(fr.start_new_friend_visits(*sides, f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
    got = sorted((r.friend_rel, r.access_id, r.days_after) for r in fr.new_friend_visits_result(spark, f"{tmp_dir}/out").collect())
    assert got == [(1, 12, 28), (2, 10, 0), (3, 12, 27), (3, 13, 30)]


def test_new_friend_visits_keep_no_rows_in_stream_state(spark, tmp_dir):
    spark.createDataFrame([(1, 7, 8, date(2020, 1, 2), "x")], FRIENDS).write.parquet(f"{tmp_dir}/friends")
    for rows in ([(10, 7, 8, "a", at(2)), (10, 7, 8, "a", at(2)), (11, None, 8, "a", at(2))], [(10, 7, 8, "a", at(2))], [(12, 7, 8, "a", at(9))]):
        spark.createDataFrame(rows, ACCESS).write.mode("append").parquet(f"{tmp_dir}/log")
        sides = [stream_table_folder(spark, f"{tmp_dir}/{folder}", name) for folder, name in (("friends", "friends"), ("log", "access_logs"))]
        query = run_to_end(fr.start_new_friend_visits(*sides, f"{tmp_dir}/out", f"{tmp_dir}/ckpt"))
        assert not query.lastProgress["stateOperators"]
    assert sorted(r.access_id for r in fr.new_friend_visits_result(spark, f"{tmp_dir}/out").collect()) == [10, 12]
