"""Friendship export reports over the ``friend_lines`` table, and the export ingestion job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbweave.session import new_work_dir
from orbweave.sinks import write_table
from orbweave.sources import friend_lines as fl
from orbweave.sources.tables import read_table


def parse_friend_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return fl.parse_friend_lines(read_table(spark, root, "friend_lines"))


def friend_lines_prefix_scan_report(spark: SparkSession, root: str) -> DataFrame:
    return fl.friend_lines_prefix_scan(read_table(spark, root, "friend_lines"))


def validate_friend_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return fl.validate_friend_lines(read_table(spark, root, "friend_lines"))


def run_friend_export_ingest(spark: SparkSession, export_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type raw export files into ``{out}/friends`` and quarantine bad lines into ``{out}/rejected``."""
    return run_friend_line_validation(spark, fl.read_export_files(spark, export_path), out_dir)


def run_friend_lines_table_validation(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the stored ``friend_lines`` table into an accepted table and a quarantine table."""
    return run_friend_line_validation(spark, read_table(spark, root, "friend_lines"), out_dir)


def run_friend_line_validation(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines, typed, to ``{out}/friends`` and rejected ones with their reason to ``{out}/rejected``.

    Both outputs come from one classified DataFrame, cached so the lines are
    read and split once.
    """
    classified = fl.classify_friend_lines(lines).cache()
    try:
        accepted = fl.parse_friend_lines(classified.where("reason IS NULL").select("file", "line_no", "line"))
        rejected = classified.where("reason IS NOT NULL").select("file", "line_no", "line", "reason")
        write_table(accepted, f"{out_dir}/friends")
        write_table(rejected, f"{out_dir}/rejected")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/friends"), spark.read.parquet(f"{out_dir}/rejected")


def run_friend_export_load(friends: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load export lines into the friendship table: the merged table goes to ``{out}/merged``, which is returned.

    Accepted and rejected lines are kept as :func:`run_friend_line_validation` writes them.
    """
    accepted, _ = run_friend_line_validation(friends.sparkSession, lines, out_dir)
    write_table(fl.merge_friend_lines(friends, accepted), f"{out_dir}/merged")
    return friends.sparkSession.read.schema(friends.schema).parquet(f"{out_dir}/merged")


def load_friend_exports_report(spark: SparkSession, root: str) -> DataFrame:
    """The friendship table after the stored export lines were loaded into it."""
    friends, lines = read_table(spark, root, "friends"), read_table(spark, root, "friend_lines")
    return run_friend_export_load(friends, lines, new_work_dir(spark, "friend-load"))
