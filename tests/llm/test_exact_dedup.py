import hashlib
import random

import numpy as np

from orbweave.llm import exact_dedup


def test_groups_of_equal_texts(spark):
    rows = [(1, "a"), (4, "a"), (4, "a"), (2, "A"), (3, None), (9, ""), (None, "a"), (None, "x"), (None, "x"), (7, "a "), (-5, "neg")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, digest string").repartition(4)
    got = exact_dedup.exact_groups(docs).collect()
    assert len(got) == len(rows)
    by_digest = {}
    for r in got:
        by_digest.setdefault(r.text_sha256, []).append(r)
    for text, ids in {"a": [1, 4, 4, None], "A": [2], "": [3, 9], "x": [None, None], "a ": [7], "neg": [-5]}.items():
        group = by_digest.pop(hashlib.sha256(text.encode()).hexdigest())
        newest = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in group)
        assert {(r.keep_id, r.group_size) for r in group} == {(newest, len(ids))}
        assert [r.doc_id for r in group if r.kept] == [newest]
    assert not by_digest
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_filter_holds_what_was_inserted_until_deletion():
    keys = np.random.default_rng(3).integers(0, 2**63, 4000).astype(np.uint64)
    found = exact_dedup.CuckooFilter(2048)
    assert found.insert(keys[:3000]) and found.insert(keys[3000:])
    assert found.contains(keys).all()
    found.delete(keys[:2000])
    assert found.contains(keys[2000:]).all() and found.contains(keys[:2000]).mean() < 0.01
    assert not exact_dedup.CuckooFilter(64).insert(keys)


def test_index_takes_insertions_and_deletions(spark):
    def changes(names, n):
        return spark.createDataFrame([(hashlib.sha256(x.encode()).digest(), i, n) for i, x in enumerate(names)], "digest binary, newest long, n long")

    names = [str(i) for i in random.Random(1).sample(range(10**6), 1500)]
    index = exact_dedup.update(spark.createDataFrame([], exact_dedup.INDEX), changes(names, 2), shards=3)
    index = exact_dedup.update(index, changes(names[:500], -2), shards=3)
    index = exact_dedup.update(index, changes(names[400:600], 1), shards=3)
    got = {bytes(r.digest): r.group_size for r in exact_dedup.entries(index).collect()}
    assert got == {hashlib.sha256(x.encode()).digest(): 1 if i < 500 else 3 if i < 600 else 2 for i, x in enumerate(names) if i >= 400}


def test_copies_in_several_batches_are_merged_by_the_index(spark):
    names = [str(i % 7000) for i in range(20_000)]
    rows = [(hashlib.sha256(x.encode()).digest(), i, 1) for i, x in enumerate(names)]
    changes = spark.createDataFrame(rows, "digest binary, newest long, n long")
    index = exact_dedup.update(spark.createDataFrame([], exact_dedup.INDEX), changes, shards=1)
    got = {bytes(r.digest): (r.keep_id, r.group_size) for r in exact_dedup.entries(index).collect()}
    assert got == {hashlib.sha256(str(i).encode()).digest(): (i + 14_000 if i < 6000 else i + 7000, 3 if i < 6000 else 2) for i in range(7000)}
