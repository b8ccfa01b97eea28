"""Intermediate tables in the cluster's shared work folder, and removal of what this process has written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orbweave.session import new_work_dir

#: Folders that this process has made and not removed.
_made: list[str] = []


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared work folder and read it back.

    This cuts the lineage, so a lost executor costs one read and not a recomputation.
    """
    return save_at(df, purpose)[0]


def save_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Like :func:`save`, with the folder, so that it can be removed once nothing reads the table any more."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    made(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def save_by(df: DataFrame, key: str, purpose: str) -> tuple[DataFrame, str]:
    """Like :func:`save_at`, in buckets of ``key``: tables saved by the same key are joined and grouped by it without a shuffle.

    Buckets need a table in the catalog. It is dropped at once, which leaves its files and the returned table in place.
    """
    spark = df.sparkSession
    path, name = new_work_dir(spark, purpose), f"orbweave_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).sortBy(key).option("compression", "zstd").option("path", path).saveAsTable(name)
    made(path)
    saved = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return saved, path


def made(path: str) -> None:
    """Note a folder that did not exist before this process wrote it."""
    _made.append(path)


def made_under(folder: str) -> list[str]:
    """The folders directly under ``folder`` that this process has made and not removed."""
    return [path for path in _made if path.rpartition("/")[0] == folder.rstrip("/")]


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has made; any other path is an error and stays as it is."""
    _made.remove(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
