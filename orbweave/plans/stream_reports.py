"""Streaming reports run to the end of the stored tables.

Each report streams a table of the folder with an available-now trigger into a
fresh work folder under the shared checkpoint root and returns the result read
back from that folder. The same ``start_*`` functions run continuously on a
landing folder with any other trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbweave.operators.social import DEFAULT_CUTOFF, DEFAULT_TOP_K
from orbweave.plans.kmeans_reports import load_seeds
from orbweave.session import new_work_dir
from orbweave.sources.tables import read_table
from orbweave.streaming import access_streams as acc
from orbweave.streaming import friend_streams as fr
from orbweave.streaming import point_streams as pts
from orbweave.streaming.io import run_to_end, stream_table

LABEL_SET = "k6"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return f"{work}/out", f"{work}/checkpoint"


def stream_page_counts_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_page_counts")
    run_to_end(acc.start_page_counts(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.page_counts_result(spark, out)


def stream_top_pages_report(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_top_pages")
    run_to_end(acc.start_top_pages(stream_table(spark, root, "access_logs"), read_table(spark, root, "profiles"), out, ckpt, k))
    return acc.top_pages_result(spark, out)


def stream_last_access_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_last_access")
    run_to_end(acc.start_last_access(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.last_access_result(spark, out)


def stream_inactive_profiles_report(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_inactive_profiles")
    run_to_end(acc.start_active_visitors(stream_table(spark, root, "access_logs"), out, ckpt, cutoff))
    return acc.inactive_profiles_result(spark, read_table(spark, root, "profiles"), out)


def stream_dedup_access_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_dedup_access")
    run_to_end(acc.start_dedup_access(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.dedup_access_result(spark, out)


def stream_daily_page_visits_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_daily_page_visits")
    run_to_end(acc.start_daily_page_visits(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.daily_page_visits_result(spark, out)


def stream_access_counts_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_access_counts")
    run_to_end(acc.start_access_counts(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.access_counts_result(spark, read_table(spark, root, "profiles"), out)


def stream_windowed_page_visits_watermark_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_windowed_page_visits")
    run_to_end(acc.start_windowed_page_visits(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.windowed_page_visits_result(spark, out)


def stream_point_labels_report(spark: SparkSession, root: str, centroid_set: str = LABEL_SET) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_point_labels")
    run_to_end(pts.start_point_labels(stream_table(spark, root, "points"), load_seeds(spark, root, centroid_set), out, ckpt))
    return pts.point_labels_result(spark, out)


def stream_parse_friend_lines_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_parse_friend_lines")
    run_to_end(fr.start_friend_line_ingest(stream_table(spark, root, "friend_lines"), out, ckpt))
    return fr.ingested_friends_result(spark, out)


def stream_popular_people_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_popular_people")
    run_to_end(fr.start_popular_people(stream_table(spark, root, "friends"), read_table(spark, root, "profiles"), out, ckpt))
    return fr.popular_people_result(spark, out)


def stream_visitor_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_visitor_sessions")
    run_to_end(acc.start_visitor_sessions(stream_table(spark, root, "access_logs"), out, ckpt))
    return acc.visitor_sessions_result(spark, out)


def stream_new_friend_visits_report(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_new_friend_visits")
    run_to_end(fr.start_new_friend_visits(stream_table(spark, root, "friends"), stream_table(spark, root, "access_logs"), out, ckpt))
    return fr.new_friend_visits_result(spark, out)
