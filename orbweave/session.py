"""Session helpers: a session with sensible defaults and a shared work folder.

Streaming checkpoints and intermediate tables must live on storage that every
executor and a restarted driver can reach. The folder is taken from the
session's ``spark.checkpoint.dir``, or lies in its warehouse folder where that
setting is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # stream state with many keys lies on disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orbweave", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and a fixed session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared root, one per run."""
    return f"{shared_root(spark)}/orbweave/{purpose}-{uuid.uuid4().hex[:12]}"
