import numpy as np

from orbweave.llm.linking import _outer_groups, _possible, _with_first_keys, colliding, connect, parity
from orbweave.sinks.work import save


def test_postings_of_shared_keys(spark):
    rows = [(1, 10, [5, 6, 7]), (1, 10, [5, 6, 7]), (2, 20, [6, 8]), (3, 30, []), (None, None, None), (4, 40, [9, 8, -1])]
    lists = save(spark.createDataFrame(rows, "id long, size long, keys array<long>"), "lists")
    got = colliding(lists, "id").select("key", "id", "size").collect()
    assert sorted(map(tuple, got)) == [(6, 1, 10), (6, 2, 20), (8, 2, 20), (8, 4, 40)]


def test_pairs_below_the_threshold_are_dropped_within_their_group(spark):
    rng = np.random.default_rng(3)
    shared = rng.integers(1 << 62, size=70)
    # made up for the test: forms of one template that share 70 of 100 members, and two copies of the first form
    sets = [np.append(shared, rng.integers(1 << 62, size=30)).astype(np.uint64) for _ in range(60)]
    sets += [np.append(sets[0][1:], np.uint64(5 + i)) for i in range(2)]
    rows = [(1, i, len(s), parity(s).tolist()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "key long, id long, size long, parity array<long>")
    contents = save(members.selectExpr("id", "id as content"), "contents")
    seen = []

    def similar(pairs):
        seen.extend((r.a, r.b) for r in pairs.collect())
        return pairs.selectExpr("a", "b", "true as linked")

    found = connect(members, lambda ids: contents, similar, percent=80)
    assert {r.id: r.root for r in found.collect()} == {60: 0, 61: 0}
    assert set(seen) <= {(0, 60), (0, 61), (60, 61)}


def test_large_sets_that_share_little_are_not_compared(spark):
    rng = np.random.default_rng(5)
    # made up for the test: unrelated large sets, and a near copy of the first
    sets = [rng.integers(1 << 62, size=3000).astype(np.uint64) for _ in range(12)]
    sets.append(np.append(sets[0][200:], rng.integers(1 << 62, size=150).astype(np.uint64)))
    rows = [(1, i, len(s), parity(s).tolist()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "key long, id long, size long, parity array<long>")
    contents = save(members.selectExpr("id", "id as content"), "contents")
    seen = []

    def similar(pairs):
        seen.extend((r.a, r.b) for r in pairs.collect())
        return pairs.selectExpr("a", "b", "true as linked")

    assert {r.id: r.root for r in connect(members, lambda ids: contents, similar, percent=85).collect()} == {12: 0}
    assert set(seen) == {(0, 12)}


def test_items_of_many_groups_meet_anchors_in_two(spark):
    rows = [(i, 10 * k + i, k, 0, i, 5, [0]) for i in range(3) for k in range(1, 9)]
    items = spark.createDataFrame(rows, "id long, key long, n long, main long, part long, size long, parity array<long>")
    got = _outer_groups(items).select("id", "key", "n", "size").collect()
    assert sorted(map(tuple, got)) == [(i, 10 * k + i, k, 5) for i in range(3) for k in (1, 8)]


def test_pairs_that_share_many_keys_leave_the_join_once(spark):
    bits = parity(np.arange(100, dtype=np.uint64)).tolist()
    # items 0 to 5 share 40 keys, of which each lacks some; 6 and 7 share one key with each other and none with the rest
    rows = [(7 * key - 100, i, i, 0, 100, bits) for key in range(40) for i in range(6) if key % 7 != i] + [(999, i, i, 6, 100, bits) for i in (6, 7)]
    items = _with_first_keys(spark.createDataFrame(rows, "key long, id long, part long, main long, size long, parity array<long>"))
    got = _possible(items.where("part <> main"), items, percent=85).collect()
    assert sorted(map(tuple, got)) == [(a, b) for a in range(6) for b in range(a + 1, 6)] + [(6, 7)]


def test_pairs_with_no_first_key_in_common_are_kept(spark):
    # each item has 30 smaller keys of its own before the one that both share
    rows = [(100 * i + k, i, i, 1, 5, [0] * 8) for i in (1, 2) for k in range(30)] + [(999, i, i, 1, 5, [0] * 8) for i in (1, 2)]
    items = _with_first_keys(spark.createDataFrame(rows, "key long, id long, part long, main long, size long, parity array<long>"))
    assert [tuple(r) for r in _possible(items.where("part <> main"), items, percent=85).collect()] == [(1, 2)]
