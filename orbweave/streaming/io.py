"""Stream sources, idempotent per-batch sinks and readers of the latest state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orbweave.schemas import TABLES

AVAILABLE_NOW = {"availableNow": True}


def stream_files(spark: SparkSession, path: str, schema: T.StructType, file_name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only files named ``file_name``) as they land."""
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``{root}/{name}.parquet``, one file or a folder of part files, with its declared schema.

    A stream source needs a folder or a pattern, so the name is written as a pattern that only it matches.
    """
    return stream_files(spark, f"{root}/{name}.parque[t]", TABLES[name], None, max_files_per_trigger)


def stream_table_folder(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in a folder that holds rows of table ``name``."""
    return stream_files(spark, path, TABLES[name], None, max_files_per_trigger)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def write_once(df: DataFrame, path: str) -> bool:
    """Write a Parquet folder unless an earlier attempt already published it; nothing is ever deleted.

    The rows are first written to a hidden folder of this attempt, which is renamed when complete. So the folder
    exists with all rows or not at all, a replay after a failure skips work that already landed, and what a broken
    attempt left behind is never read. Returns whether this call wrote the folder.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    parent = path.rstrip("/").rsplit("/", 1)[0]
    attempt = f"{parent}/_attempts/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(attempt), jvm.org.apache.hadoop.fs.Path(path)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise RuntimeError(f"could not publish {attempt} as {path}")
    return True


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id=N`` folder, once; a replay of the batch is skipped."""
    write_once(df, f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All batches written under ``path`` with their ``batch_id``; empty before the first batch."""
    empty = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    if not any(name.startswith("batch_id=") for name in _child_names(spark, path)):
        return empty
    return spark.read.schema(empty.schema).parquet(path)


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The most recently written row of every key (null keys form one group)."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    return batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v")).select(*keys, "v.*")


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    foreach_batch=None,
    path: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query with its checkpoint; either a per-batch function or a Parquet file sink."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").start(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` on any Hadoop file system; empty when it is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class UpsertLog:
    """Per-key upserts written batch by batch, compacted into snapshots so reads stay bounded.

    Layout under ``path``: ``log/batch_id=N`` holds the rows each micro-batch
    changed; ``snapshots/upto=N`` holds the latest row of every key as of
    batch N. A read takes the newest snapshot plus the log batches after it;
    older log partitions are pruned by the partition filter and never read.
    A batch or a snapshot is written once into its own folder and skipped
    when replayed after a failure, so nothing is ever deleted.
    """

    def __init__(self, path: str, keys: list[str], schema: str, compact_every: int = 64):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = max(1, int(compact_every))

    @property
    def log_dir(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_dir(self) -> str:
        return f"{self.path}/snapshots"

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.log_dir, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def _snapshot_before(self, spark: SparkSession, upto: int | None) -> int | None:
        marks = []
        for name in _child_names(spark, self.snapshot_dir):
            if name.startswith("upto="):
                n = int(name.split("=", 1)[1])
                if upto is None or n <= upto:
                    marks.append(n)
        return max(marks) if marks else None

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest row of every key, as of batch ``upto`` (the newest batch when None)."""
        snap = self._snapshot_before(spark, upto)
        log = read_batches(spark, self.log_dir, self.schema)
        if snap is not None:
            log = log.where(F.col("batch_id") > snap)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        if snap is not None:
            base = spark.read.parquet(f"{self.snapshot_dir}/upto={snap}").withColumn("batch_id", F.lit(-1).cast("long"))
            log = base.unionByName(log.select(*base.columns))
        return latest_rows(log, self.keys)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the state as of batch ``upto`` as a snapshot."""
        write_once(self.read(spark, upto), f"{self.snapshot_dir}/upto={upto}")


def read_last_batch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest ``batch_id`` partition (below ``before`` when given), found by listing the folder.

    Only that one partition is read, however many batches have been written.
    """
    ids = []
    for name in _child_names(spark, path):
        if name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            if before is None or n < before:
                ids.append(n)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch_id={max(ids)}")
