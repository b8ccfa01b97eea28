"""Small helpers that the corpus operators share: bounded batches and id filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Text bytes that one step of array work takes, so that its arrays stay in a core's cache; a longer single text is
#: taken alone and whole.
SLICE_BYTES = 1 << 18
#: Bits of an id filter for each id, and the power of two that it has at most: 16 MB on the driver and in each worker.
BITS_PER_ID, FILTER_BITS = 64, 27


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about `limit` bytes of `column`."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap that has a bit set for each hashed 64-bit `id`; other ids may share a set bit.

    It grows with the number of ids up to a fixed size, so that few ids take little of the driver's memory.
    """
    size = min(max((BITS_PER_ID * ids.count()).bit_length(), 15), FILTER_BITS)
    position = F.col("id").bitwiseAND(F.lit((1 << size) - 1)) + 1
    rows = (
        ids.select(position.alias("p"))
        .groupBy(F.bitmap_bucket_number("p").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((1 << size) // 8, dtype=np.uint8)
    for bucket, bits in rows:
        part = np.frombuffer(bytes(bits), dtype=np.uint8)
        bitmap[(bucket - 1) * 4096 : (bucket - 1) * 4096 + len(part)] = part
    return bitmap


def may_contain(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    position = ids & (8 * len(bitmap) - 1)
    return (bitmap[position >> 3] >> (position & 7).astype(np.uint8)) & 1 == 1


def nearly_only(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose hashed 64-bit `column` is one of the ids, and few others: the rest is dropped before any shuffle."""
    wanted = rows.sparkSession.sparkContext.broadcast(id_filter(ids))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(wanted.value, batch.column(column).to_numpy(zero_copy_only=False))))

    return rows.mapInArrow(pick, rows.schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """An inner join of rows with a saved table of their groups: `key`, n (its number of rows) and further columns.

    A group with a thousandth of all grouped rows or more would fill one task. There are at most a thousand of these, so
    they are sent to all tasks and their rows stay where they are; the rest is joined by a shuffle.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") * 1000 >= total
    first = F.broadcast(groups.where(large))
    rest = rows.join(first.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(first, key).unionByName(rest)
