import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from orbweave.llm import quality, toxicity
from tests.llm.corpora import prose


def corpus(spark, spoil):
    rng = random.Random(8)
    rows = []
    for i in range(700):
        words = prose(rng, rng.randint(20, 300))
        rows.append((i, " ".join(spoil(rng, words) if i % 4 == 0 else words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)


def accuracy(method, docs, bad):
    learn, rest = docs.where("doc_id % 3 <> 0"), docs.where("doc_id % 3 = 0")
    model = method.train(docs.select("doc_id", "text"), learn.select("doc_id", F.abs(F.col("label") - 1 + bad).alias("label")))
    scored = method.score(rest.withColumn("words", F.lit(1)), model)
    assert scored.columns == ["doc_id", "text", "label", "words", "score"]
    rows = scored.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    odd = spark_rows(docs.sparkSession)
    assert [0 <= r.score <= 1 for r in method.score(odd, model).collect()] == [True] * 4
    return sum((r.score >= 0.5) == (abs(r.label - 1 + bad) == 1) for r in rows) / len(rows)


def spark_rows(spark):
    return spark.createDataFrame([(None, None), (1, ""), (1, "   "), (2, "word " * 200_000)], "doc_id long, text string")


def test_toxicity_on_held_out_documents(spark):
    def insult(rng, words):  # made up for the test: forms of one invented insult, and an insulting pair of plain words
        words[rng.randrange(len(words))] = "grumblod" + rng.choice(["", "s", "ish", "ing"])
        return words

    assert accuracy(toxicity, corpus(spark, insult), bad=1) > 0.93


def test_quality_on_held_out_documents(spark):
    def junk(rng, words):  # made up for the test: one passage of symbols within otherwise plain text
        at = rng.randrange(len(words))
        return words[:at] + ["***", "$$", "%%%"] * 30 + words[at:]

    assert accuracy(quality, corpus(spark, junk), bad=0) > 0.93


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, label int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).count() == 1
    assert quality.score(docs, quality.train(docs, labels)).count() == 1


def peak_of(fit):
    tracemalloc.start()
    fit()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_of_fitting_follows_the_examples():
    rng = np.random.default_rng(4)
    examples = [np.unique(rng.integers(1 << toxicity.FEATURE_BITS, size=500)).astype(np.int32) for _ in range(100)]
    assert peak_of(lambda: toxicity.fit(examples, [i % 2 for i in range(100)])) < 20e6
    passages, firsts = rng.random((30_000, quality.WIDTH), dtype=np.float32), np.arange(0, 30_000, 6)
    assert peak_of(lambda: quality.Model().fit(passages, firsts, firsts % 4 // 2, steps=2)) < 2.5 * passages.nbytes


def test_fitting_toxicity_needs_little_more_than_its_two_tables():
    rng = np.random.default_rng(2)
    examples = [np.unique(rng.integers(1 << toxicity.FEATURE_BITS, size=2000)).astype(np.int32) for _ in range(200)]
    examples = [np.append(e, 7 + i % 2).astype(np.int32) for i, e in enumerate(examples)]
    tracemalloc.start()
    weights = toxicity.fit(examples, [i % 2 for i in range(200)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights[7] < 0 < weights[8]
    assert peak < 100e6
