"""Packing of tokenised documents into full sequences: concatenate everything, cut at fixed places."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import Struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from orbweave.llm.frames import slices
from orbweave.sinks.work import save

#: Words whose ids a worker remembers, about 120 MB.
CACHED_WORDS = 600_000
#: Lower-case letters up to U+00FF.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c.islower())


class WordIds(dict):
    """Packed ids by word, found when a word is first asked for.

    Most new words are plain letters, with a full stop or comma behind some. Tokenizers that leave such letters as they are
    and part them from what follows need no normalising and splitting there: their model alone gives the same ids.
    """

    def __init__(self, tokenizer, dtype: np.dtype):
        self._encode, self._model = tokenizer.encode, tokenizer.model
        self._pack = Struct(f"<{dtype.char}").pack

        def pieces(text: str) -> list[str]:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []

        # how the model spells each letter
        self._spelling = {ord(c): "".join(pieces(c)) for c in LETTERS}
        self._plain = all(pieces(LETTERS + mark) == [LETTERS.translate(self._spelling), *mark] for mark in ("", ".", ","))
        # words used before the last call of `age`
        self._before: dict[str, bytes] = {}

    def age(self) -> None:
        """Forget the words that were not used since the last call."""
        self._before = dict(self)
        self.clear()

    def __missing__(self, word: str) -> bytes:
        found = self._before.get(word)
        if found is None:
            if self._plain and word.isalpha() and word.islower() and (word.isascii() or max(word) <= "\xff"):
                found = b"".join([self._pack(token.id) for token in self._model.tokenize(word.translate(self._spelling))])
            elif self._plain and word[-1] in ".," and word[:-1].isalpha():
                found = self[word[:-1]] + self[word[-1]]
            else:
                found = b"".join(map(self._pack, self._encode(word, add_special_tokens=False).ids))
        self[word] = found
        return found


class WordEncoder:
    """Ids of a tokenizer that drops white space and never joins words across it, so that each word is encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._lowers = '"Lowercase"' in definition
        self._known = WordIds(self._tokenizer, self.dtype)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        if len(self._known) > CACHED_WORDS // 2:
            self._known.age()
        if self._lowers:  # so that both spellings of a word are one; bytes.lower() changes A-Z only
            texts = [text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for text in texts]
        packed = [b"".join(map(self._known.__getitem__, text.split())) for text in texts]
        # str.split() also cuts at these four control characters, which are no white space to tokenizers
        odd = [i for i, text in enumerate(texts) if any(c in text for c in "\x1c\x1d\x1e\x1f")]
        for i, found in zip(odd, self._tokenizer.encode_batch_fast([texts[i] for i in odd], add_special_tokens=False)):
            packed[i] = np.array(found.ids, dtype=self.dtype).tobytes()
        return packed


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def pack(docs: DataFrame, definition: str, end_id: int, window: int = 4096) -> DataFrame:
    """All documents' ids, each closed by `end_id`, laid end to end and cut into sequences of `window` ids.

    `definition` is the JSON text of a tokenizer whose words are independent. Only the last sequence can be shorter.
    Returns a row for each piece of a document within one sequence: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset (place in the sequence) and ids (little-endian unsigned 32-bit numbers).
    A null or empty text is just `end_id`; repeated rows are packed each.

    The first pass tokenises and notes where each document starts within its partition. The partitions' totals, one
    row for each task, are summed up to global offsets, and the second pass cuts. Token ids are never shuffled.
    """
    text = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(text.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in slices(batches, "text"):
            packed = [ids + end for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
            sizes = np.array([len(ids) // encoder.dtype.itemsize for ids in packed], dtype=np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sizes), part), pa.int32()), pa.array(starts), batch.column("doc_id"), pa.array(sizes), pa.array(packed, pa.binary())],
                ["part", "at", "doc_id", "doc_tokens", "ids"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch.column(c) for c in ("position", "doc_tokens", "ids"))
            for row, (position, size, packed) in enumerate(zip(*(c.to_pylist() for c in columns))):
                ids = np.frombuffer(packed, dtype=f"<u{len(packed) // size}").astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(position + start, window)
                    length = min(window - offset, size - start)
                    rows.append((row, start, length, sequence, offset, ids[start : start + length].tobytes()))
                    start += length
            row, start, length, sequence, offset, ids = zip(*rows) if rows else [()] * 6
            places = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(places), pa.array(start, pa.int64()), pa.array(length, pa.int64()), batch.column("doc_tokens").take(places), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    tokens = save(
        docs.select("doc_id", "text").mapInArrow(tokenise, "part int, at long, doc_id long, doc_tokens long, ids binary"), "tokens"
    )
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", "doc_tokens", "ids", (F.col("base") + F.col("at")).alias("position"))
    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
