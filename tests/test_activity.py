"""Activity, graph and data-quality reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from orbweave.operators import activity
from orbweave.schemas import ACCESS_LOGS, FRIENDS, PROFILES
from tests.conftest import assert_same_rows

T0 = dt.datetime(2023, 5, 1, 12, 0, 0)


def people(spark, ids):
    return spark.createDataFrame([(i, f"p{i}", "X", 1, None) for i in ids], PROFILES)


def edges(spark, pairs, since=None):
    return spark.createDataFrame([(i, p, f, since, "Friend") for i, (p, f) in enumerate(pairs)], FRIENDS)


def visits(spark, rows):
    """rows: (access_id, by_who, what_page, access_type, access_time)."""
    return spark.createDataFrame(rows, ACCESS_LOGS)


def test_orphan_references_always_has_four_rows(spark):
    out = activity.orphan_references(people(spark, []), edges(spark, []), visits(spark, []))
    assert_same_rows(out, [(s, 0, 0, 0, 0) for s, _, _ in activity.REFERENCE_COLUMNS])


def test_orphan_references_counts_rows_and_ids(spark):
    out = activity.orphan_references(
        people(spark, [1, 2]),
        edges(spark, [(1, 9), (1, 9), (None, 2), (8, None)]),
        visits(spark, [(1, 1, 7, "a", T0), (1, 1, 7, "a", T0), (2, None, 2, "a", T0)]),
    )
    assert_same_rows(
        out,
        [
            ("friends.person_id", 4, 1, 1, 1),
            ("friends.my_friend", 4, 1, 2, 1),
            ("access_logs.by_who", 3, 1, 0, 0),
            ("access_logs.what_page", 3, 0, 2, 1),
        ],
    )


def test_access_types_are_normalised_and_ranked(spark):
    rows = [(i, 1, 10, " Opened\tPage ", T0) for i in range(3)]
    rows += [(10 + i, 1, 11, "opened  page", T0) for i in range(3)]
    rows += [(20, 1, 12, "OPENED PAGE", T0), (21, 1, None, "opened page", T0), (22, 1, 13, None, T0)]
    out = activity.top_pages_per_access_type(visits(spark, rows), k=2)
    assert_same_rows(out, [("opened page", 10, 3, 1), ("opened page", 11, 3, 2), (None, 13, 1, 1)])


def test_reciprocal_pairs_ignore_self_edges_nulls_and_repeats(spark):
    out = activity.reciprocal_friends(edges(spark, [(1, 2), (2, 1), (2, 1), (3, 3), (4, None), (5, 6), (7, 5), (5, 7)]))
    assert_same_rows(out, [(1, 2), (5, 7)])


def test_degree_distribution_counts_every_profile_once_per_direction(spark):
    out = activity.degree_distribution(people(spark, [1, 2, 3]), edges(spark, [(1, 2), (1, 2), (1, 1), (9, 3), (None, 1)]))
    assert_same_rows(out, [("in", 2, 2), ("in", 1, 1), ("out", 3, 1), ("out", 0, 2)])


def test_person_summary_defaults_to_zero(spark):
    out = activity.person_activity_summary(
        people(spark, [1, 2]), edges(spark, [(1, 2), (1, 2)]), visits(spark, [(1, 1, 2, "a", T0), (2, 1, None, "a", None)])
    ).collect()
    got = {r["person_id"]: tuple(r)[2:] for r in out}
    assert got[1] == (0, 2, 2, 1, T0, True, True)
    assert got[2] == (2, 0, 0, 0, None, True, False)


def test_friendship_growth_running_total(spark):
    rows = [(1, 1, 2, dt.date(2010, 1, 1), "x"), (2, 1, 3, dt.date(2010, 6, 1), "x"), (3, 2, 3, dt.date(2012, 1, 1), "x"), (4, 2, 1, None, "x")]
    out = activity.friendship_growth(spark.createDataFrame(rows, FRIENDS))
    assert_same_rows(out, [(2010, 2, 1, 2), (2012, 1, 1, 3)])


def test_monthly_visitors_count_late_rows_in_their_own_month(spark):
    late = dt.datetime(2023, 1, 31, 23, 59, 59)
    rows = [(1, 1, 5, "a", T0), (2, 2, 5, "a", late), (3, None, 5, "a", late), (4, 2, 5, "a", None)]
    out = activity.monthly_active_visitors(visits(spark, rows))
    assert_same_rows(out, [(dt.date(2023, 5, 1), 1, 1), (dt.date(2023, 1, 1), 2, 1)])
