"""Activity, graph-shape and data-quality reports over the tables stored under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbweave.operators import activity, approx, visits
from orbweave.operators.social import DEFAULT_CUTOFF, DEFAULT_NATIONALITY, DEFAULT_TOP_K
from orbweave.sinks import write_table
from orbweave.sources.tables import read_table


def distinct_access_logs_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_access_logs(read_table(spark, root, "access_logs"))


def run_distinct_access_logs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the de-duplicated access log as a Parquet table and return it read back."""
    write_table(distinct_access_logs_report(spark, root), out_dir)
    return spark.read.parquet(out_dir)


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.orphan_references(
        read_table(spark, root, "profiles"), read_table(spark, root, "friends"), read_table(spark, root, "access_logs")
    )


def top_pages_per_access_type_report(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return activity.top_pages_per_access_type(read_table(spark, root, "access_logs"), k)


def top_pages_by_year_report(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return activity.top_pages_by_year(read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"), k)


def top_pages_for_nationality_report(
    spark: SparkSession, root: str, nationality: str = DEFAULT_NATIONALITY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    return activity.top_pages_for_nationality(
        read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"), nationality, k
    )


def nationality_activity_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.nationality_activity(read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"))


def friends_visit_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.friends_visit_coverage(
        read_table(spark, root, "friends"), read_table(spark, root, "access_logs"), read_table(spark, root, "profiles")
    )


def unvisited_friend_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.unvisited_friend_pairs(read_table(spark, root, "friends"), read_table(spark, root, "access_logs"))


def inactive_popular_people_report(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return activity.inactive_popular_people(
        read_table(spark, root, "profiles"), read_table(spark, root, "friends"), read_table(spark, root, "access_logs"), cutoff
    )


def page_reach_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.page_reach(read_table(spark, root, "access_logs"))


def degree_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.degree_distribution(read_table(spark, root, "profiles"), read_table(spark, root, "friends"))


def monthly_active_visitors_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_visitors(read_table(spark, root, "access_logs"))


def person_activity_summary_report(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return activity.person_activity_summary(
        read_table(spark, root, "profiles"), read_table(spark, root, "friends"), read_table(spark, root, "access_logs"), cutoff
    )


def reciprocal_friends_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.reciprocal_friends(read_table(spark, root, "friends"))


def approx_access_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_access_counts(read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"))


def approx_page_reach_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_page_reach(read_table(spark, root, "access_logs"))


def approx_top_pages_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_pages(read_table(spark, root, "access_logs"))


def approx_monthly_active_visitors_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_visitors(read_table(spark, root, "access_logs"))


def approx_profiles_per_country_report(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_profiles_per_country(read_table(spark, root, "profiles"))


def friendship_growth_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.friendship_growth(read_table(spark, root, "friends"))


def visitor_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_retention(read_table(spark, root, "access_logs"))


def visit_relationships_report(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_relationships(read_table(spark, root, "access_logs"), read_table(spark, root, "friends"))


def access_subtotals_report(spark: SparkSession, root: str) -> DataFrame:
    return visits.access_subtotals(read_table(spark, root, "access_logs"), read_table(spark, root, "profiles"))
