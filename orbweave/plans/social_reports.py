"""The social reports over the tables stored under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbweave.operators import social
from orbweave.sinks import print_rows, write_delimited, write_id_lines
from orbweave.sources.tables import read_table


def profiles_by_nationality_report(spark: SparkSession, root: str, nationality: str = social.DEFAULT_NATIONALITY) -> DataFrame:
    return social.profiles_by_nationality(read_table(spark, root, "profiles"), nationality)


def top_pages_report(spark: SparkSession, root: str, k: int = social.DEFAULT_TOP_K) -> DataFrame:
    return social.top_pages(read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"), k)


def profiles_per_country_report(spark: SparkSession, root: str) -> DataFrame:
    return social.profiles_per_country(read_table(spark, root, "profiles"))


def connectedness_report(spark: SparkSession, root: str) -> DataFrame:
    return social.connectedness(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))


def access_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return social.access_counts(read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"))


def unvisited_friends_report(spark: SparkSession, root: str) -> DataFrame:
    return social.unvisited_friends(
        read_table(spark, root, "friends"), read_table(spark, root, "access_logs"), read_table(spark, root, "profiles")
    )


def inactive_profiles_report(spark: SparkSession, root: str, cutoff: str = social.DEFAULT_CUTOFF) -> DataFrame:
    return social.inactive_profiles(read_table(spark, root, "profiles"), read_table(spark, root, "access_logs"), cutoff)


def popular_people_report(spark: SparkSession, root: str) -> DataFrame:
    return social.popular_people(read_table(spark, root, "friends"), read_table(spark, root, "profiles"))


def run_printed(df: DataFrame, out_dir: str | None = None, id_lines: bool = False) -> int:
    """Store the rows (delimited text, or one id per line) when a folder is given, then print them."""
    if out_dir:
        if id_lines:
            write_id_lines(df, out_dir)
        else:
            write_delimited(df, out_dir)
    return print_rows(df)
