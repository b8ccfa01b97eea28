"""SentencePiece encoding as the model's own encoder does it, and decoding; giant texts are encoded by many tasks at once.

A BPE model merges neighbours only into pieces of its vocabulary. Between two characters that stand next to each other in no
piece, such as a letter and the space after it, nothing is ever merged. A text cut there gives the same ids in parts as whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from orbweave.llm.frames import slices
from orbweave.sinks.work import save

CHUNK = 2048
#: Texts of more characters are dealt out by chunks.
GIANT = 32_768
#: Appended to a serialised model, this changes one of its settings: no space is put before a text, as parts begin within one.
_NO_PREFIX = b"\x1a\x02\x18\x00"


class Pieces:
    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = p = SentencePieceProcessor(model_proto=model)
        self._inner = SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        names = [p.id_to_piece(i) for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self._known = set("".join(names))
        self._neighbours = {a + b for name in names for a, b in zip(name, name[1:])}

    def chunks(self, text: str, chunk: int = CHUNK) -> list[str]:
        """The text in parts of `chunk` characters or some more, cut where no piece can span and no run of unknown characters goes on."""
        marked, found, start, cut = text.replace(" ", "▁"), [], 0, chunk
        while cut < len(text):
            if marked[cut] in self._known and marked[cut - 1 : cut + 1] not in self._neighbours:
                found.append(text[start:cut])
                start, cut = cut, cut + chunk
            else:
                cut += 1
        return [*found, text[start:]]

    def encode(self, texts: list[str], inner: bool = False) -> list[bytes]:
        """The packed ids of whole texts (or their first parts), or of `inner` parts."""
        encoded = (self._inner if inner else self._processor).encode(texts, num_threads=1)
        return [np.array(ids, dtype=np.int32).tobytes() for ids in encoded]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self._processor.decode([i.tolist() for i in ids], num_threads=1)


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode(docs: DataFrame, model: bytes, chunk: int = CHUNK, giant: int = GIANT) -> DataFrame:
    """doc_id and the piece ids (little-endian signed 32-bit numbers) of each text; null or empty text has none.

    `docs` has doc_id and text, `model` is the content of a SentencePiece BPE model file that takes texts as they are, without
    normalising them. Texts of more than `giant` characters are dealt out in parts of about `chunk` characters.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value)
        for batch in slices(batches, "text"):
            ids = pieces.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value)
        for batch in slices(batches, "text"):
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                parts = pieces.chunks(text, chunk)
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())], ["row", "part", "text"])

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(sent.value)
        for batch in slices(batches, "text"):
            first = pc.equal(batch.column("part"), 0)
            for side, inner in ((batch.filter(first), False), (batch.filter(pc.invert(first)), True)):
                ids = pa.array(pieces.encode(side.column("text").to_pylist(), inner), pa.binary())
                yield pa.RecordBatch.from_arrays([side.column("row"), side.column("part"), ids], ["row", "part", "ids"])

    long = F.length("text") > giant
    encoded = docs.where(F.coalesce(~long, F.lit(True))).select("doc_id", "text").mapInArrow(short, "doc_id long, ids binary")
    giants = save(docs.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "giants")
    parts = giants.select("row", "text").mapInArrow(cut, "row long, part int, text string")
    found = parts.repartition("row", "part").mapInArrow(encode_parts, "row long, part int, ids binary")
    whole = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    joined = whole.select("row", F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"))
    return encoded.unionByName(giants.join(joined, "row").select("doc_id", "ids"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of `encoded` (doc_id, ids) with their text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            ids = [np.frombuffer(packed, np.int32) for packed in batch.column("ids").to_pylist()]
            columns = [batch.column("doc_id"), batch.column("ids"), pa.array(_pieces(sent.value).decode(ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, "doc_id long, ids binary, text string")
