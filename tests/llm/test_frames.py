import numpy as np

from orbweave.llm.frames import id_filter, may_contain, nearly_only


def test_filter_of_ids_is_as_large_as_they_need(spark):
    ids = spark.range(3000).selectExpr("xxhash64(id) as id")
    own = np.array([r.id for r in ids.collect()])
    bitmap = id_filter(ids)
    assert len(bitmap) <= 1 << 16
    assert may_contain(bitmap, own).all()
    others = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, size=10_000)
    assert may_contain(bitmap, others).mean() < 0.03
    assert not may_contain(id_filter(ids.limit(0)), own).any()


def test_rows_of_other_ids_are_dropped(spark):
    rows = spark.range(5000).selectExpr("xxhash64(id) as key", "id as n")
    left = nearly_only(rows, "key", rows.where("n < 50").selectExpr("key as id"))
    found = {r.n for r in left.collect()}
    assert set(range(50)) <= found and len(found) < 250
