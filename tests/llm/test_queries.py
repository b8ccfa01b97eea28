"""Values of the queries over stored tables, against plain computations on the smallest and the odd tables."""

import base64
import hashlib
import math

import pyarrow.parquet as pq
import pytest

from orbweave.llm import queries
from tests.llm.test_centroids import plain_clusters


def rows_of(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_archive_round_trip(spark, root):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in rows_of(root, "pages")}
    largest = {}
    for page_id, payload in pages.items():
        largest[payload] = max(largest.get(payload, page_id), page_id)
    want = {}
    for page_id, payload in pages.items():
        original = largest[payload]
        kind = ("response", None) if original == page_id else ("revisit", original)
        want[page_id] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)
    got = queries.archive_round_trip(spark, root).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def test_vector_clusters(spark, root):
    vectors = [(r["vec_id"], r["embedding"]) for r in rows_of(root, "embeddings")]
    found, places = plain_clusters(vectors, 40, 5, 64, 256, "2:")
    inertia = [sum(d for number, d in found.values() if number == i) for i in range(len(places))]
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places]
    want = {i: (c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in found.items()}
    got = queries.vector_clusters(spark, root).collect()
    assert len(got) == len(want) and {r.vec_id: tuple(r)[1:] for r in got} == want
    assert all(math.isfinite(r.distance) for r in got)
