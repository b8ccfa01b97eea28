"""Reports on the friendship network over the tables stored under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbweave.operators import network
from orbweave.sources.tables import read_table


def friend_circles_report(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_circles(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))


def friend_influence_report(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_influence(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))


def friend_suggestions_report(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_suggestions(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))


def friend_triangles_report(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_triangles(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))


def friend_cores_report(spark: SparkSession, root: str) -> DataFrame:
    return network.friend_cores(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))
