"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def remainder(parts: int) -> Column:
    """A stable split of documents by their id: the CRC-32 of the id's decimal text, modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Text and label of documents that `labels` (doc_id, label) covers: `limit` at most, picked by a hash of the id.

    The bounded sample is broadcast, so texts are not shuffled. Rows without an id or label are left out, and an id
    with several labels has the largest.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
