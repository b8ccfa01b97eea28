"""Social reports on small hand-built tables, including the awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest

from orbweave.operators import social
from orbweave.schemas import ACCESS_LOGS, FRIENDS, PROFILES
from tests.conftest import assert_same_rows

T0 = dt.datetime(2024, 2, 17, 0, 0, 0)


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, PROFILES)


def friends_df(spark, rows):
    return spark.createDataFrame([(i, p, f, None, None) for i, (p, f) in enumerate(rows)], FRIENDS)


def access_df(spark, rows):
    """rows: (access_id, by_who, what_page, access_time)."""
    return spark.createDataFrame([(a, b, w, "Opened Page", t) for a, b, w, t in rows], ACCESS_LOGS)


@pytest.fixture()
def people(spark):
    # Made-up profiles: spelling variants of one nationality, blank and missing names.
    return profiles_df(
        spark,
        [
            (1, "Ann", "United States", 1, "Chess"),
            (2, "Bo ", "united states", 1, "Golf"),
            (3, "", " United States", 44, None),
            (4, None, None, None, "Chess"),
            (5, "Ann", "United States", 1, "Chess"),
        ],
    )


def test_profiles_by_nationality_matches_exactly(spark, people):
    out = social.profiles_by_nationality(people, "United States")
    assert_same_rows(out, [("Ann", "Chess"), ("Ann", "Chess")])


def test_profiles_per_country_keeps_null_code(spark, people):
    assert_same_rows(social.profiles_per_country(people), [(1, 3), (44, 1), (None, 1)])


def test_top_pages_counts_before_joining_owners(spark, people):
    # Page 99 has no profile but is the most visited: it takes a slot and is then dropped.
    rows = [(i, 1, 99, T0) for i in range(5)] + [(10 + i, 1, 2, T0) for i in range(3)]
    rows += [(20, 1, 3, T0), (21, 1, 4, T0), (22, 1, None, T0), (23, None, None, None)]
    out = social.top_pages(access_df(spark, rows), people, k=3)
    # Ranks: 99 (5), 2 (3), the null page (2); pages 3 and 4 (1 each) miss the cut.
    assert_same_rows(out, [(2, "Bo ", "united states", 3)])
    out4 = social.top_pages(access_df(spark, rows), people, k=4)
    assert_same_rows(out4, [(2, "Bo ", "united states", 3), (3, "", " United States", 1)])


def test_top_pages_null_page_ranks_last_among_equals(spark, people):
    rows = [(1, 1, None, T0), (2, 1, None, T0), (3, 1, 5, T0), (4, 1, 5, T0)]
    out = social.top_pages(access_df(spark, rows), people, k=1)
    assert_same_rows(out, [(5, "Ann", "United States", 2)])


def test_connectedness_counts_incoming_edges_with_zero_default(spark, people):
    edges = friends_df(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (None, 2), (2, None), (2, 77), (77, 1)])
    out = social.connectedness(people, edges)
    assert_same_rows(out, [(1, "Ann", 1), (2, "Bo ", 5), (3, "", 0), (4, None, 0), (5, "Ann", 0)])


def test_access_counts_distinct_records_differ_from_total_on_copies(spark, people):
    rows = [(1, 1, 2, T0), (1, 1, 2, T0), (2, 1, 2, T0), (3, 1, None, T0), (4, 2, None, T0), (5, 99, 1, T0)]
    out = social.access_counts(access_df(spark, rows), people)
    assert_same_rows(out, [(1, "Ann", 4, 3, 1), (2, "Bo ", 1, 1, 0)])


def test_unvisited_friends_is_directed_and_needs_one_miss(spark, people):
    edges = friends_df(spark, [(1, 2), (1, 3), (2, 1), (2, 3), (3, None), (None, 4), (99, 1)])
    visits = access_df(spark, [(1, 1, 2, T0), (2, 1, 3, T0), (3, 2, 1, T0), (4, 3, 2, T0)])
    # 1 visited both friends; 2 missed 3; 3 has a null friend, which is always unvisited.
    assert_same_rows(social.unvisited_friends(edges, visits, people), [(2, "Bo "), (3, "")])


def test_unvisited_friends_reverse_visit_does_not_count(spark, people):
    edges = friends_df(spark, [(1, 2)])
    visits = access_df(spark, [(1, 2, 1, T0)])
    assert_same_rows(social.unvisited_friends(edges, visits, people), [(1, "Ann")])


def test_inactive_profiles_cutoff_is_inclusive(spark, people):
    rows = [
        (1, 1, 9, T0),
        (2, 2, 9, T0 - dt.timedelta(seconds=1)),
        (3, 3, 9, None),
        (4, None, 9, T0 + dt.timedelta(days=3)),
    ]
    out = social.inactive_profiles(people, access_df(spark, rows), "2024-02-17 00:00:00")
    assert_same_rows(out, [(2, "Bo "), (3, ""), (4, None), (5, "Ann")])


def test_popular_people_strictly_above_average(spark, people):
    # 10 rows over 5 profiles: average 2. Id 1 has 3 rows, id 2 has exactly 2.
    edges = friends_df(spark, [(1, 2), (1, 3), (1, 1), (2, 3), (2, 1), (None, 1), (None, 2), (None, 3), (88, 1), (4, None)])
    assert_same_rows(social.popular_people(edges, people), [(1,), (None,)])


def test_popular_people_empty_profiles_is_empty(spark):
    edges = friends_df(spark, [(1, 2)])
    assert social.popular_people(edges, profiles_df(spark, [])).count() == 0
