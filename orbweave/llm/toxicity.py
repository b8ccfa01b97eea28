"""Toxicity scores: logistic regression fitted by FTRL-proximal steps on hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from orbweave.llm.frames import slices
from orbweave.llm.labels import labelled_sample
from orbweave.llm.minhash import distinct, mix
from orbweave.llm.words import LETTERS, hash_words

FEATURE_BITS = 22
#: Bytes of word beginnings that are features as well, so that the forms of one word share a weight.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Labelled documents to learn from, at most.
SAMPLE = 4000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their texts' numbers: words, their beginnings, neighbouring pairs and pairs around a word."""
    words = hash_words(column, LETTERS, BEGINNINGS)
    found, texts = [words.hashes, *(h for _, h in words.beginnings)], [words.text, *(words.text[at] for at, _ in words.beginnings)]
    for gap in (1, 2):
        first, second = words.hashes[:-gap], words.hashes[gap:]
        whole = words.text[:-gap] == words.text[gap:]
        found.append(mix(first * np.uint64(2 * gap + 1) + (second ^ np.uint64(gap)))[whole])
        texts.append(words.text[:-gap][whole])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(texts)


def fit(examples: list[np.ndarray], labels: list[int], rate: float = 0.3, l1: float = 4.0, l2: float = 1.0, epochs: int = 4, seed: int = 1) -> dict[int, float]:
    """Weights by feature number, only those that aren't zero; -1 is the bias, which has no penalty.

    The tables have a place for each feature that occurs, not for all possible ones.
    """
    seen = np.zeros(1 << FEATURE_BITS, dtype=bool)
    for example in examples:
        seen[example] = True
    known = np.flatnonzero(seen).astype(np.int32)
    del seen
    examples, size = [np.searchsorted(known, example).astype(np.int32) for example in examples], len(known)
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size, 0.0, l1)
        free = np.abs(z[at]) - penalty
        return np.where(free > 0, -np.sign(z[at]) * free / ((1 + np.sqrt(n[at])) / rate + l2), 0.0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            step = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / rate
            z[at] += gradient - step * w
            n[at] += gradient * gradient
    found = np.append(np.flatnonzero((z[:size] > l1) | (z[:size] < -l1)), size)  # all others have no weight
    return {-1 if i == size else int(known[i]): float(w) for i, w in zip(found, weights(found)) if w}


def train(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Weights learned from at most `SAMPLE` documents with a row (doc_id, label) in `labels`."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, texts = features(batch.column("text"))
            own = [distinct(found[texts == t]).astype(np.int32).tobytes() for t in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(own, pa.binary())], ["label", "features"])

    rows = labelled_sample(docs, labels, SAMPLE).mapInArrow(extract, "label int, features binary").collect()
    return fit([np.frombuffer(r.features, np.int32) for r in rows], [r.label for r in rows])


def score(docs: DataFrame, weights: dict[int, float], into: str = "score") -> DataFrame:
    """The documents with the probability of being toxic in a column `into`; a null or empty text gets the bias alone."""
    sent = docs.sparkSession.sparkContext.broadcast(
        (np.fromiter(weights.keys(), np.int64, len(weights)), np.fromiter(weights.values(), np.float64, len(weights)))
    )
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((1 << FEATURE_BITS) + 1)
        dense[sent.value[0]] = sent.value[1]
        bias, dense[-1] = dense[-1], 0.0
        for batch in slices(batches, "text"):
            found, texts = features(batch.column("text"))
            known = dense[found] != 0
            pairs = distinct((texts[known].astype(np.int64) << FEATURE_BITS) | found[known])
            sums = np.bincount(pairs >> FEATURE_BITS, weights=dense[pairs & ((1 << FEATURE_BITS) - 1)], minlength=batch.num_rows)
            values = 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=schema.names)

    return docs.mapInArrow(apply, schema)
