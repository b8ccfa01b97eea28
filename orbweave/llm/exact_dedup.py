"""Exact duplicates through an index of live digests that takes insertions and deletions.

Each shard of the index has a cuckoo filter of its digests. The filter tells at once that most new texts are new; a hit is
checked against the stored digests of its bucket. A filter that overflows is rebuilt at twice its size from these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orbweave.llm.minhash import mix
from orbweave.sinks.work import save

#: Digests that a shard holds on average.
SHARD_DIGESTS = 50_000
#: Rows that a task counts at once before they are shuffled, and changes that a shard takes at once.
COUNTED, TAKEN = 50_000, 8192
INDEX = "shard long, slots binary, digests binary, newest binary, counts binary"


class CuckooFilter:
    """16-bit marks in buckets of four; each digest has two possible buckets, and marks can be removed again."""

    SLOTS, ROUNDS = 4, 200

    def __init__(self, buckets: int, slots: bytes | None = None):
        self.slots = np.zeros((buckets, self.SLOTS), np.uint16) if slots is None else np.frombuffer(slots, np.uint16).reshape(-1, self.SLOTS).copy()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return marks, (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Never false for a key that was inserted."""
        marks, first = self._places(keys)
        return (self.slots[first] == marks[:, None]).any(axis=1) | (self.slots[self._other(marks, first)] == marks[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Put a mark for each key; false if some found no place, which leaves the filter unfit for use."""
        marks, buckets = self._places(keys)
        random = np.random.default_rng(len(keys))
        for turn in range(self.ROUNDS):
            order = np.argsort(buckets, kind="stable")
            marks, buckets = marks[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = np.argsort(self.slots[buckets] != 0, axis=1, kind="stable")
            fits = rank < (self.slots[buckets] == 0).sum(axis=1)
            self.slots[buckets[fits], free[fits, rank[fits]]] = marks[fits]
            marks, buckets, rank = marks[~fits], buckets[~fits], rank[~fits]
            if not len(marks):
                return True
            if turn:  # one mark of each full bucket makes room and moves to its other bucket
                lead = np.flatnonzero(np.diff(buckets, prepend=-1))
                slot = random.integers(0, self.SLOTS, len(lead))
                evicted = self.slots[buckets[lead], slot]
                self.slots[buckets[lead], slot] = marks[lead]
                marks[lead] = evicted
            buckets = self._other(marks, buckets)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out one mark for each key; only keys that were inserted may be given."""
        marks, first = self._places(keys)
        for mark, one, two in zip(marks, first, self._other(marks, first)):
            bucket = one if mark in self.slots[one] else two
            self.slots[bucket, np.argmax(self.slots[bucket] == mark)] = 0


class Shard:
    """Live digests with the largest document id and the number of documents of each."""

    def __init__(self, slots: bytes = b"", digests: bytes = b"", newest: bytes = b"", counts: bytes = b""):
        found = [digests[i : i + 32] for i in range(0, len(digests), 32)]
        self.live = {d: [int(i), int(n)] for d, i, n in zip(found, np.frombuffer(newest, np.int64), np.frombuffer(counts, np.int64))}
        self.filter = CuckooFilter(64, slots or None)

    @staticmethod
    def _keys(digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(digests), np.uint64)[::4]

    def change(self, digests: list[bytes], newest: list[int], counts: list[int]) -> None:
        """Add documents to their digests (counts above 0) or take them away; a digest without documents goes.

        A digest may come several times if its counts have the same sign.
        """
        if not digests:
            return
        new, gone = {}, []
        for digest, row, n, maybe in zip(digests, newest, counts, self.filter.contains(self._keys(digests))):
            entry = self.live.get(digest) if maybe or digest in new else None
            if entry:
                entry[:] = max(entry[0], row) if n > 0 else entry[0], entry[1] + n
                if entry[1] <= 0:
                    del self.live[digest]
                    gone.append(digest)
            elif n > 0:
                self.live[digest] = new[digest] = [row, n]
        if gone:
            self.filter.delete(self._keys(gone))
        if new and (len(self.live) > 0.9 * self.filter.slots.size or not self.filter.insert(self._keys(list(new)))):
            self._resize()

    def _resize(self) -> None:
        buckets = len(self.filter.slots)
        keys = self._keys(list(self.live))
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if len(keys) <= 0.9 * self.filter.slots.size and self.filter.insert(keys):
                return

    def row(self) -> tuple[bytes, ...]:
        values = np.array(list(self.live.values()), dtype=np.int64).reshape(-1, 2)
        return self.filter.slots.tobytes(), b"".join(self.live), values[:, 0].tobytes(), values[:, 1].tobytes()


def update(index: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """The index after `changes` (digest, newest, n): n documents more, or fewer if negative, with this SHA-256 digest.

    `changes` may have a digest several times if its n have the same sign; a shard takes them in batches, and what the filter
    finds again is merged with its stored digest. The number of shards must be the one that the index was made with.
    """

    def apply(key: tuple, old: pa.Table, new: pa.Table) -> pa.Table:
        shard = Shard(*(old.column(c)[0].as_py() for c in old.column_names[1:])) if old.num_rows else Shard()
        for batch in new.to_batches(max_chunksize=TAKEN):
            shard.change(*(batch.column(c).to_pylist() for c in ("digest", "newest", "n")))
        columns = [pa.array([key[0].as_py()], pa.int64()), *(pa.array([part], pa.binary()) for part in shard.row())]
        return pa.Table.from_arrays(columns, names=["shard", "slots", "digests", "newest", "counts"])

    dealt = changes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    return index.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(apply, INDEX)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal digests among the next rows of a task as one row: digest, newest, n."""

    def merged() -> list[pa.RecordBatch]:
        found = pa.Table.from_batches(held).group_by("digest").aggregate([("newest", "max"), ("newest", "count")])
        return found.select(["digest", "newest_max", "newest_count"]).rename_columns(["digest", "newest", "n"]).to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= COUNTED:
            yield from merged()
            held, rows = [], 0
    if rows:
        yield from merged()


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digests, newest, counts in zip(*(batch.column(c).to_pylist() for c in ("digests", "newest", "counts"))):
            found = [digests[i : i + 32] for i in range(0, len(digests), 32)]
            columns = [pa.array(found, pa.binary()), pa.array(np.frombuffer(newest, np.int64)), pa.array(np.frombuffer(counts, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "keep_id", "group_size"])


def entries(index: DataFrame) -> DataFrame:
    """The live digests of an index with the largest document id and the number of documents: digest, keep_id, group_size."""
    return index.select("digests", "newest", "counts").mapInArrow(_entries, "digest binary, keep_id long, group_size long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept and text_sha256, the hex digest of its text.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row with the largest doc_id stays,
    and one of them if rows repeat it. Without any doc_id in a group, one of its rows stays and keep_id is null.
    Each task counts equal texts among its own rows before they are shuffled, so a huge group of copies is a few rows for each
    task; the index brings together the copies of different tasks.
    """
    spark = docs.sparkSession
    missing = -(1 << 63)
    rows = save(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )
    order = F.coalesce("doc_id", F.lit(missing))
    changes = rows.select("digest", order.alias("newest")).mapInArrow(_counted, "digest binary, newest long, n long")
    index = save(update(spark.createDataFrame([], INDEX), changes, 1 + rows.count() // SHARD_DIGESTS), "digest-index")
    found = rows.join(entries(index), "digest")
    # rows that repeat the id that stays are told apart by their number
    last = found.where(order == F.col("keep_id")).groupBy("digest").agg(F.max("row").alias("last"))
    return found.join(last, "digest").select(
        "doc_id",
        F.when(F.col("keep_id") != missing, F.col("keep_id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
