"""Labelling points with a fixed centroid set as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orbweave.operators import kmeans as km
from orbweave.streaming.io import start


def start_point_labels(
    points: DataFrame, centroids: list[km.Centroid], out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving point with its nearest centroid; a stateless projection, no shuffle."""
    km.check_seeds(centroids)
    return start(km.assign(points, centroids), checkpoint, "append", path=out_dir, trigger=trigger)


def point_labels_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
