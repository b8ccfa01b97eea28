"""Each corpus operator over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from orbweave.llm import (
    centroids,
    exact_dedup,
    html_text,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    quality,
    sentence_pieces,
    toxicity,
    vector_search,
    warc,
)
from orbweave.llm.labels import remainder
from orbweave.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _numbered(spark: SparkSession, root: str) -> DataFrame:
    """The documents with a number for each row: a hash of the whole row would not tell repeated rows apart."""
    return _table(spark, root, "documents").select("doc_id", "text").withColumn("row_id", F.monotonically_increasing_id())


def line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document, with the line that stays for its group of near copies."""
    return line_dedup.duplicate_lines(_numbered(spark, root))


def ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by 85 % or more of their 4-word shingles, as components."""
    found = ngram_join.similar_documents(_numbered(spark, root), ngram_join.Overlap(width=4, percent=85))
    return found.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4096 ids, with a checksum of each piece's ids.

    `tokenizers` is the folder of the vocabulary files; the environment variable TOKENIZER_DIR names it by default.
    """
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    pieces = packing.pack(_table(spark, root, "documents"), definition, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _scored(spark: SparkSession, root: str, method, label: str, parts: int, held: int) -> DataFrame:
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(parts) == held, F.lit(False))
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    scored = method.score(docs, method.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    return _scored(spark, root, toxicity, "toxic", parts=5, held=0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out."""
    return _scored(spark, root, quality, "quality", parts=3, held=1)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, root, "pages"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.license_scan(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_dedup.exact_groups(_table(spark, root, "documents"))


def sentence_piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded: number and checksum of its ids, and the digest of the text that they give."""
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    decoded = sentence_pieces.decode(sentence_pieces.encode(_table(spark, root, "documents"), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every web page written to new web archives, and what the captures read back from them say about it."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder)
    found = warc.assemble(warc.read_records(spark, folder, payloads=False))
    return found.select(
        F.col("metadata.fields")["page_id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("metadata.fields")["original_page_id"].cast("long").alias("refers_to"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 40 after 5 updates, with squared distances and a digest of the centroid."""
    settings = centroids.Clustering(clusters=40, rounds=5, dimensions=64, scale=256, draw="2:")
    assigned, places = centroids.cluster(_table(spark, root, "embeddings"), settings)
    total = places.agg(F.sum("inertia").alias("inertia"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary"), 256)
    described = places.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256")).crossJoin(F.broadcast(total))
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
