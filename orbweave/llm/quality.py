"""Document quality by attention-based multiple-instance learning: passages are encoded, weighed and scored together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from orbweave.llm.frames import slices
from orbweave.llm.labels import labelled_sample
from orbweave.llm.minhash import distinct
from orbweave.llm.words import hash_words, text_bytes

PASSAGE_BYTES = 512
#: Byte classes: each ASCII character has its own, all bytes of other characters share one; two more features follow.
CLASSES, WIDTH = 129, 131
#: Labelled documents to learn from, at most.
SAMPLE = 6000
#: Documents whose slopes are computed together.
BLOCK = 256


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of each text, and the first passage of each text; an empty text has one passage.

    Features are the shares of byte classes, the mean word length and the share of words that are new in the passage.
    """
    content, offsets = text_bytes(column)
    counts = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
    firsts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    passage = firsts[text] + (np.arange(len(content)) - offsets[text]) // PASSAGE_BYTES
    total = int(counts.sum())
    shares = np.bincount(passage * CLASSES + np.minimum(content, 128), minlength=total * CLASSES).reshape(total, CLASSES)
    size = np.maximum(shares.sum(axis=1), 1)
    words = hash_words(column)
    number = np.arange(len(words.text)) - (np.cumsum(words.counts) - words.counts)[words.text]
    # words are dealt out evenly to the passages of their text
    place = firsts[words.text] + number * counts[words.text] // np.maximum(words.counts[words.text], 1)
    all_words = np.maximum(np.bincount(place, minlength=total), 1)
    keys = distinct((place.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    new = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=total)
    extra = np.stack([size / all_words / 10, new / all_words], axis=1)
    return np.concatenate([shares / size[:, None], extra], axis=1).astype(np.float32), firsts


class Model:
    """A hidden layer encodes a passage; a gated attention weighs a document's passages; their mean is scored."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        layers = {"encode": (WIDTH, hidden), "value": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "out": (hidden,)}
        self.weights = {k: random.normal(0, shape[0] ** -0.5, shape) for k, shape in layers.items()}
        self.weights |= {"encode_bias": np.zeros(hidden), "out_bias": np.zeros(1)}
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)

    def _forward(self, x: np.ndarray, firsts: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = (value * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, firsts)[bag])
        share /= np.add.reduceat(share, firsts)[bag]
        pooled = np.add.reduceat(share[:, None] * hidden, firsts)
        return hidden, value, gate, share, pooled, 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))

    def score(self, x: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        bag = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(x))))
        return self._forward((x - self.mean) / self.scale, firsts, bag)[-1]

    def _slopes(self, x: np.ndarray, firsts: np.ndarray, bag: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the logistic loss by weight; it goes back through the attention."""
        w = self.weights
        hidden, value, gate, share, pooled, p = self._forward(x, firsts, bag)
        error = (p - labels) / len(labels)
        back = (error[:, None] * w["out"])[bag]
        of_share = (hidden * back).sum(axis=1)
        energy = share * (of_share - np.add.reduceat(share * of_share, firsts)[bag])
        of_value = energy[:, None] * w["attend"] * gate * (1 - value**2)
        of_gate = energy[:, None] * w["attend"] * value * gate * (1 - gate)
        of_hidden = (share[:, None] * back + of_value @ w["value"].T + of_gate @ w["gate"].T) * (1 - hidden**2)
        return {
            "encode": x.T @ of_hidden, "encode_bias": of_hidden.sum(axis=0), "value": hidden.T @ of_value, "gate": hidden.T @ of_gate,
            "attend": (value * gate).T @ energy, "out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.01, decay: float = 1e-4) -> Model:
        """Adam steps on all documents; slopes are summed over blocks of documents, so that a step's arrays stay small."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-2
        x = x - self.mean
        x /= self.scale
        ends = np.append(firsts, len(x))
        blocks = []
        for start in range(0, len(firsts), BLOCK):
            own = ends[start : start + BLOCK + 1]
            blocks.append((x[own[0] : own[-1]], own[:-1] - own[0], np.repeat(np.arange(len(own) - 1), np.diff(own)), labels[start : start + BLOCK]))
        w = self.weights
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            slopes = {k: decay * v for k, v in w.items()}
            for block in blocks:
                for k, slope in self._slopes(*block).items():
                    slopes[k] += slope * (len(block[-1]) / len(labels))
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                w[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learned from at most `SAMPLE` documents with a row (doc_id, label) in `labels`."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, firsts = passages(batch.column("text"))
            own = [part.tobytes() for part in np.split(found, firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(own, pa.binary())], ["label", "passages"])

    rows = labelled_sample(docs, labels, SAMPLE).mapInArrow(extract, "label int, passages binary").collect()
    if not rows:
        return Model()
    counts = [len(r.passages) // (4 * WIDTH) for r in rows]
    found, labels = np.concatenate([np.frombuffer(r.passages, np.float32) for r in rows]).reshape(-1, WIDTH), np.array([r.label for r in rows])
    del rows  # the copy above is enough
    return Model().fit(found, np.cumsum([0, *counts[:-1]]), labels)


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """The documents with the probability of good quality in a column `into`; a null or empty text is one empty passage."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = sent.value.score(*passages(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=schema.names)

    return docs.mapInArrow(apply, schema)
