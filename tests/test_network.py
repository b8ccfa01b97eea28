"""Friendship circles, influence and suggestions against small brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orbweave.operators import network
from orbweave.schemas import TABLES
from orbweave.sinks.work import save_by
from orbweave.sources.tables import read_table
from tests.test_activity import edges, people


def circles_by_hand(profiles, links):
    group = {i: {i} for i in profiles} | {i: {i} for pair in links for i in pair}
    for a, b in links:
        if group[a] is not group[b]:
            merged = group[a] | group[b]
            for member in merged:
                group[member] = merged
    members = {i: sorted(group[i] & set(profiles)) for i in profiles}
    return {(i, found[0], len(found)) for i, found in members.items()}


def test_circles_join_through_people_without_profile(spark):
    pairs = [(5, 99), (2, 99), (2, 2), (7, 8), (8, 7), (None, 1), (1, None)]
    found = network.friend_circles(people(spark, [1, 2, 5, 7, 8]), edges(spark, pairs))
    assert set(map(tuple, found.collect())) == {(1, 1, 1), (2, 2, 2), (5, 2, 2), (7, 7, 2), (8, 7, 2)}


def test_a_long_chain_is_one_circle(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    found = network.friend_circles(people(spark, range(1, 61)), edges(spark, chain)).collect()
    assert {(r.circle_id, r.circle_size) for r in found} == {(1, 60)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_circles_equal_union_find(spark, data_root, scale):
    profiles, friends = (read_table(spark, f"{data_root}/{scale}", t) for t in ("profiles", "friends"))
    links = [(r.person_id, r.my_friend) for r in friends.collect() if r.person_id is not None and r.my_friend is not None]
    found = network.friend_circles(profiles, friends).collect()
    assert set(map(tuple, found)) == circles_by_hand([r.person_id for r in profiles.collect()], links)


def influence_by_hand(ids, pairs):
    place = {p: i for i, p in enumerate(ids)}
    passed = np.zeros((len(ids), len(ids)))
    for a, b in {(a, b) for a, b in pairs if a in place and b in place and a != b}:
        passed[place[b], place[a]] = 1
    sums = passed.sum(axis=0)
    passed = np.where(sums > 0, passed / np.maximum(sums, 1), 1 / len(ids))
    solved = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, solved))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, data_root, scale):
    profiles, friends = (read_table(spark, f"{data_root}/{scale}", t) for t in ("profiles", "friends"))
    want = influence_by_hand([r.person_id for r in profiles.collect()], [(r.person_id, r.my_friend) for r in friends.collect()])
    found = {r.person_id: r.influence for r in network.friend_influence(profiles, friends).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[i] / want[i] - 1) < 1e-3 for i in want)


def test_a_ring_with_a_slow_balance_ends_within_tolerance(spark):
    pairs = [(i, i % 9 + 1) for i in range(1, 10)] + [(10, 1)]
    want = influence_by_hand(list(range(1, 11)), pairs)
    found = network.friend_influence(people(spark, range(1, 11)), edges(spark, pairs)).collect()
    assert all(abs(r.influence / want[r.person_id] - 1) < 1e-3 for r in found)


def test_empty_tables_give_no_rows(spark):
    for report in (network.friend_circles, network.friend_influence, network.friend_suggestions):
        assert report(people(spark, []), edges(spark, [])).count() == 0


def test_suggestions_rank_by_shared_friends(spark):
    pairs = [(1, 2), (1, 3), (1, 99), (2, 4), (3, 4), (99, 5), (2, 3), (2, 1), (3, 98), (2, 4)]
    found = network.friend_suggestions(people(spark, [1, 2, 3, 4, 5]), edges(spark, pairs))
    own = [tuple(r) for r in found.collect() if r.person_id == 1]
    assert sorted(own, key=lambda r: r[-1]) == [(1, 4, "p4", 2, 1), (1, 5, "p5", 1, 2)]


def plain_cores(people, pairs):
    """Remove people with too few links, one by one, for each k."""
    links = {p: set() for p in people}
    for a, b in pairs:
        if a != b and a in links and b in links:
            links[a].add(b)
            links[b].add(a)
    cores, k = dict.fromkeys(people, 0), 0
    while links:
        k += 1
        while low := [p for p, near in links.items() if len(near) < k]:
            for p in low:
                for q in links.pop(p):
                    if q in links:
                        links[q].discard(p)
        cores.update(dict.fromkeys(links, k))
    return cores


def test_cores_equal_plain_peeling(spark):
    rng = random.Random(12)
    people = list(range(120))
    pairs = [(rng.randrange(40) if rng.random() < 0.6 else rng.randrange(130), rng.randrange(130)) for _ in range(500)]
    pairs += [(200 + i, 201 + i) for i in range(12)] + [(5, 5), (None, 3), (3, None)]
    people += list(range(200, 213))
    profiles = spark.createDataFrame([(p, f"n{p}", None, None, None) for p in people], TABLES["profiles"])
    friends = spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(pairs)], TABLES["friends"])
    got = network.friend_cores(profiles, friends).collect()
    assert {r.person_id: r.core for r in got} == plain_cores(people, [(a, b) for a, b in pairs if a is not None and b is not None])
    assert network.friend_cores(profiles.limit(2), friends.limit(0)).agg({"core": "sum"}).first()[0] == 0


def test_tables_kept_by_person_meet_without_a_shuffle(spark):
    links, people_ = (save_by(spark.range(50).selectExpr("id AS a", f"id * 2 AS {c}"), "a", "kept")[0] for c in ("b", "core"))
    totals = links.join(people_.hint("merge"), "a").groupBy("a").sum("core")
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
    assert totals.count() == 50 and not spark.catalog.listTables()


@pytest.mark.parametrize("report, columns", [(network.friend_cores, "a"), (network.friend_influence, "person_id")])
def test_links_are_kept_by_person_for_all_rounds(spark, monkeypatch, report, columns):
    kept = []
    monkeypatch.setattr(network, "save_by", lambda df, key, purpose: kept.append((key, purpose)) or save_by(df, key, purpose))
    report(people(spark, range(1, 9)), edges(spark, [(i, i + 1) for i in range(1, 8)])).collect()
    assert {key for key, _ in kept} == {columns}
    assert sum(purpose in ("linked", "declared") for _, purpose in kept) == 1
