import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbweave.llm import ngram_join
from tests.llm.corpora import component_roots, families, prose


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("row_id", F.monotonically_increasing_id())


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, width, percent):
    rng = random.Random(3)
    shared = " ".join(prose(rng, 55))
    # made up for the test: families around the threshold, a passage that many texts share, short and empty texts
    texts = families() + [f"{shared} {' '.join(prose(rng, k))}" for k in range(1, 25)]
    texts += ["One two", "one  TWO", "one", "", None, " \t\n", "É è x", "é è x", shared.upper()]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    sets = {i: shingle_set(t, width) for i, t in rows}

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common > 0 and 100 * common >= percent * len(sets[a] | sets[b])

    expected = component_roots(sorted(sets), linked)
    got = ngram_join.similar_documents(frame(spark, rows), ngram_join.Overlap(width, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert len(got) == len(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(prose(random.Random(1), 30))
    rows = [(5, text), (5, text), (3, text), (None, text), (None, None), (8, "")]
    got = ngram_join.similar_documents(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles > 0, str(r.component_id)) for r in got) == sorted(
        [("5", True, "3"), ("5", True, "3"), ("3", True, "3"), ("None", True, "3"), ("None", False, "None"), ("8", False, "8")]
    )


def test_one_document_of_each_group_stays(spark):
    text = " ".join(prose(random.Random(1), 30))
    rows = [(5, text, "a"), (5, text, "a"), (3, text + " more", "b"), (3, text, "c"), (9, "other words", "d"), (7, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string")
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]


def test_no_rows(spark):
    assert ngram_join.similar_documents(frame(spark, [])).count() == 0


def test_packed_shingles_keep_order_and_differences():
    members = np.sort(np.array([0, 1 << 16, 3 << 40, (1 << 64) - 1], dtype=np.uint64))
    packed = ngram_join._packed(members)
    assert len(packed) == 24
    assert ngram_join._unpacked(pa.scalar(packed, pa.binary())).tolist() == [0, 1 << 16, 3 << 40, (1 << 64) - (1 << 16)]
