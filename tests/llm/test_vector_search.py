import numpy as np

from orbweave.llm import vector_search


def test_recall_against_all_candidates(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 900)
    random = np.random.default_rng(2)
    centres = random.normal(size=(30, 24))
    vectors = (centres[random.integers(0, 30, 3000)] + 0.6 * random.normal(size=(3000, 24))) * random.uniform(0.5, 2, (3000, 1))
    vectors[100:700] = vectors[100]  # one very common vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [(9000, None, 0), (9020, [0.0] * 24, 0), (9040, [float("nan")] + [1.0] * 23, 0), (9060, [None] + [1.0] * 23, 0), (None, [1.0] * 24, 0)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, score int")
    got = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:10]
        found.sort()
        assert [rank for rank, *_ in found] == list(range(1, 11))
        assert all(abs(scores[i] - score) < 1e-9 for _, i, score in found)
        hits += len({i for _, i, _ in found} & set(order))
    assert hits >= 0.95 * 10 * len(got)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (20, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 20, 1.0), (0, 2, 1, 0.0), (20, 1, 0, 1.0), (20, 2, 1, 0.0)]
    assert vector_search.nearest(table.limit(0), table.limit(0), k=5).count() == 0
