"""From raw documents to packed training sequences, one saved table for each stage.

Stages: quality classifier, toxicity filter, line deduplication, near-duplicate documents, packing.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from orbweave.llm import line_dedup, ngram_join, packing, quality, toxicity
from orbweave.sinks.work import save


def _labels(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, _labels(spark, sf_dir, "quality"))
    return quality.score(docs, model, into="__score").where("__score >= 0.5").drop("__score")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    weights = toxicity.train(docs, _labels(spark, sf_dir, "toxic"))
    return toxicity.score(docs, weights, into="__score").where("__score < 0.5").drop("__score")


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere already; those with no line left go."""
    return line_dedup.without_duplicate_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its 5-word shingles."""
    return ngram_join.one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 token ids, with the ids."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return packing.pack(docs, definition, end_id=2)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("line_dedup", unique_lines),
    ("ngram_join", unique_documents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each reads what the one before it has saved."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
