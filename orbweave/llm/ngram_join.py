"""Documents whose sets of word n-grams overlap: an exact Jaccard join by grouped prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orbweave.llm.frames import id_filter, may_contain, nearly_only, slices
from orbweave.llm.linking import colliding, connect, one_of_each, parity
from orbweave.llm.minhash import mix
from orbweave.llm.words import distinct_by_text, hash_words, shingles
from orbweave.sinks.work import save

#: Counters of the frequency sketch: 2^20, so 4 MB, whatever the size of the corpus.
COUNTER_BITS, PART = 20, 1 << 14


@dataclass(frozen=True)
class Overlap:
    """Shingles of `width` words; two sets link at a Jaccard similarity of at least `percent` / 100."""

    width: int = 5
    percent: int = 80


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return distinct_by_text(*shingles(hash_words(batch.column("text")), width), batch.num_rows)


def _set_id(members: np.ndarray) -> int:
    return int(mix(np.array([members.sum(dtype=np.uint64) ^ np.uint64(len(members))])).view(np.int64)[0])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums.setdefault(part, np.zeros(PART, dtype=np.uint64))[:] += np.frombuffer(counts, dtype=np.uint32)
    for part, counts in sums.items():
        packed = np.minimum(counts, 0xFFFFFFFF).astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "counts"])


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are in the whole corpus: a level from 0 to 255 for each counter of a hashed sketch.

    Levels only order the shingles, rare ones first; any order gives the same result, a good one gives fewer
    candidates. Each task sends its counters once, whatever the texts hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in slices(batches, "text"):
            hashes, _ = shingles(hash_words(batch.column("text")), width)
            np.add.at(counts, (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), np.uint32(1))
        for part in np.flatnonzero(counts.reshape(-1, PART).any(axis=1)):
            packed = counts[part * PART : (part + 1) * PART].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(16).mapInArrow(_merge, schema).repartition(1).mapInArrow(_merge, schema)
    total = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
    for part, counts in rows.collect():
        total[part * PART : (part + 1) * PART] = np.frombuffer(bytes(counts), dtype=np.uint32)
    return np.minimum(8 * np.log2(total + 1.0), 255).astype(np.uint8)


def _index(docs: DataFrame, overlap: Overlap) -> DataFrame:
    """Each document's set: its size, id and parity bits, and the prefix that any similar set must share a shingle with."""
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, overlap.width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, ids, groups, bits, prefixes = [], [], [], [], []
            for members in _sets(batch, overlap.width):
                size = len(members)
                length = size + overlap.percent * size // -100 + 1 if size else 0
                common = levels.value[(members >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                prefix = members[np.argsort(common, kind="stable")[:length]]
                sizes.append(size)
                ids.append(_set_id(members) if size else None)
                groups.append(_set_id(np.append(np.sort(prefix), np.uint64(size))) if size else None)
                bits.append(parity(members) if size else None)
                prefixes.append(prefix.view(np.int64))
            offsets = np.cumsum([0, *map(len, prefixes)])
            keys = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(prefixes), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(groups, pa.int64()), pa.array(bits, pa.list_(pa.int64())), keys],
                ["row_id", "doc_id", "n_shingles", "set_id", "group_id", "parity", "prefix"],
            )

    schema = "row_id long, doc_id long, n_shingles long, set_id long, group_id long, parity array<long>, prefix array<long>"
    return save(docs.select("row_id", "doc_id", "text").mapInArrow(index, schema), "prefixes")


def _contents(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The sorted shingles of each set id, from a second scan that passes on only the sets that the ids may name."""
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = {_set_id(members): members for members in _sets(batch, width) if len(members)}
            found = np.array(list(sets), dtype=np.int64)
            hit = found[may_contain(wanted.value, found)]
            picked = [sets[i] for i in hit.tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hit, pa.int64()),
                    pa.array([_packed(members) for members in picked], pa.binary()),
                ],
                ["id", "content"],
            )

    return save(one_of_each(docs.select("text").mapInArrow(pick, "id long, content binary")), "contents")


def _packed(members: np.ndarray) -> bytes:
    """Sorted shingles by their upper 48 bits, which tell them apart within two documents."""
    return members.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(content: pa.BinaryScalar) -> np.ndarray:
    upper = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(upper, ((0, 0), (2, 0))).view(np.uint64).ravel()


def _group_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Keys that groups (group_id, size, keys) share with groups of a size that allows a link: (key, group_id).

    Sizes are put into steps, so wide that two similar sets lie in the same or in neighbouring ones, and a group meets
    only these. Of keys that the same groups share, one is kept: near copies share hundreds.
    """
    shared = save(colliding(index, "group_id"), "shared")
    step = F.floor(F.log("size") / max(math.log(100 / percent) * (1 + 1e-9), 1e-9))
    sized = shared.select(F.explode(F.array(F.xxhash64("key", step), F.xxhash64("key", step + 1))).alias("key"), "group_id")
    same = [F.bit_xor(F.xxhash64("group_id", F.lit(i))).alias(f"same_{i}") for i in (0, 1)]
    keys = sized.groupBy("key").agg(F.count("*").alias("n"), *same).where("n > 1")
    keys = save(keys.groupBy("n", "same_0", "same_1").agg(F.min("key").alias("key")).select("key"), "keys")
    return nearly_only(sized, "key", keys.withColumnRenamed("key", "id")).join(keys, "key")


def similar_documents(docs: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """One row for each document: row_id, doc_id, n_shingles and component_id.

    `docs` has doc_id, text and row_id, a number that no two rows share. Words are runs of characters other than
    ASCII white space, with A-Z lower-cased. A text with fewer words than a shingle is one shingle; a null text or
    one without words has an empty set, which is linked with nothing. component_id is the smallest doc_id that links
    reach, the document itself included; a null doc_id counts as none.

    Two similar sets share a shingle within their prefixes, the rarest part of each. Documents with the same prefix
    and size form one group, so the index holds each prefix once. Groups that share a shingle and fit in size are
    expanded to their distinct sets; pairs of these that parity bits allow are checked on all their shingles.
    """
    index = _index(docs, overlap)
    sets = index.where("set_id is not null").groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("group_id", "n_shingles", "parity")))
    sets = save(sets.withColumnsRenamed({"set_id": "id", "n_shingles": "size"}), "sets")
    groups = index.where("group_id is not null").select("group_id", F.col("n_shingles").alias("size"), F.col("prefix").alias("keys"))
    inside = sets.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("group_id").alias("key"), "group_id")
    together = _group_pairs(groups, overlap.percent).unionByName(inside)
    members = together.join(sets, "group_id").select("key", "id", "size", "parity")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                both = np.sort(np.concatenate((_unpacked(a), _unpacked(b))), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= overlap.percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], ["a", "b", "linked"])

    found = connect(
        members, lambda ids: _contents(docs, ids, overlap.width), lambda pairs: pairs.mapInArrow(similar, "a long, b long, linked boolean"), overlap.percent
    )
    placed = index.drop("prefix", "parity", "group_id").join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "set_id"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root", "left").select(
        "row_id", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """The documents without near copies: of each component, the row with the smallest doc_id stays.

    Of rows that share that doc_id, one stays. Documents without words are in no component and all stay; so do
    rows without a doc_id in a component of such rows only. Columns stay as they are.
    """
    tagged = save(docs.withColumn("__row", F.monotonically_increasing_id()), "tagged")
    found = similar_documents(tagged.select(F.col("__row").alias("row_id"), "doc_id", "text"), overlap)
    linked = found.where("n_shingles > 0 and component_id is not null")
    keepers = linked.where("doc_id = component_id").groupBy("component_id").agg(F.min("row_id").alias("keep"))
    gone = linked.join(keepers, "component_id").where("row_id <> keep").select(F.col("row_id").alias("__row"))
    return tagged.join(gone, "__row", "left_anti").select(*docs.columns)
