"""Every report with reference SQL agrees with DuckDB on the smallest tables and the odd ones."""

from __future__ import annotations

import pytest

from orbweave.operators import activity, network, social, visits
from orbweave.plans import activity_reports as A
from orbweave.plans import kmeans_reports as K
from orbweave.plans import line_reports as L
from orbweave.plans import network_reports as N
from orbweave.plans import social_reports as S
from orbweave.plans import stream_reports as T
from orbweave.sources import centroid_files, friend_lines
from tests.conftest import assert_same_rows, oracle_rows

CASES = {
    "profiles_by_nationality": (S.profiles_by_nationality_report, social.PROFILES_BY_NATIONALITY_SQL),
    "top_pages": (S.top_pages_report, social.TOP_PAGES_SQL),
    "profiles_per_country": (S.profiles_per_country_report, social.PROFILES_PER_COUNTRY_SQL),
    "connectedness": (S.connectedness_report, social.CONNECTEDNESS_SQL),
    "access_counts": (S.access_counts_report, social.ACCESS_COUNTS_SQL),
    "unvisited_friends": (S.unvisited_friends_report, social.UNVISITED_FRIENDS_SQL),
    "inactive_profiles": (S.inactive_profiles_report, social.INACTIVE_PROFILES_SQL),
    "popular_people": (S.popular_people_report, social.POPULAR_PEOPLE_SQL),
    "distinct_access_logs": (A.distinct_access_logs_report, activity.DISTINCT_ACCESS_LOGS_SQL),
    "orphan_references": (A.orphan_references_report, activity.ORPHAN_REFERENCES_SQL),
    "top_pages_per_access_type": (A.top_pages_per_access_type_report, activity.TOP_PAGES_PER_ACCESS_TYPE_SQL),
    "top_pages_by_year": (A.top_pages_by_year_report, activity.TOP_PAGES_BY_YEAR_SQL),
    "top_pages_for_nationality": (A.top_pages_for_nationality_report, activity.TOP_PAGES_FOR_NATIONALITY_SQL),
    "nationality_activity": (A.nationality_activity_report, activity.NATIONALITY_ACTIVITY_SQL),
    "friends_visit_coverage": (A.friends_visit_coverage_report, activity.FRIENDS_VISIT_COVERAGE_SQL),
    "unvisited_friend_pairs": (A.unvisited_friend_pairs_report, activity.UNVISITED_FRIEND_PAIRS_SQL),
    "inactive_popular_people": (A.inactive_popular_people_report, activity.INACTIVE_POPULAR_PEOPLE_SQL),
    "page_reach": (A.page_reach_report, activity.PAGE_REACH_SQL),
    "degree_distribution": (A.degree_distribution_report, activity.DEGREE_DISTRIBUTION_SQL),
    "monthly_active_visitors": (A.monthly_active_visitors_report, activity.MONTHLY_ACTIVE_VISITORS_SQL),
    "person_activity_summary": (A.person_activity_summary_report, activity.PERSON_ACTIVITY_SUMMARY_SQL),
    "reciprocal_friends": (A.reciprocal_friends_report, activity.RECIPROCAL_FRIENDS_SQL),
    "friendship_growth": (A.friendship_growth_report, activity.FRIENDSHIP_GROWTH_SQL),
    "visitor_retention": (A.visitor_retention_report, activity.VISITOR_RETENTION_SQL),
    "friend_suggestions": (N.friend_suggestions_report, network.FRIEND_SUGGESTIONS_SQL),
    "friend_triangles": (N.friend_triangles_report, network.FRIEND_TRIANGLES_SQL),
    "visit_relationships": (A.visit_relationships_report, visits.VISIT_RELATIONSHIPS_SQL),
    "access_subtotals": (A.access_subtotals_report, visits.ACCESS_SUBTOTALS_SQL),
    "stream_visitor_sessions": (T.stream_visitor_sessions_report, visits.VISITOR_SESSIONS_SQL),
    "stream_new_friend_visits": (T.stream_new_friend_visits_report, visits.NEW_FRIEND_VISITS_SQL),
    "load_friend_exports": (L.load_friend_exports_report, friend_lines.LOAD_FRIEND_EXPORTS_SQL),
    "parse_friend_lines": (L.parse_friend_lines_report, friend_lines.PARSE_FRIEND_LINES_SQL),
    "friend_lines_prefix_scan": (L.friend_lines_prefix_scan_report, friend_lines.FRIEND_LINES_PREFIX_SCAN_SQL),
    "validate_friend_lines": (L.validate_friend_lines_report, friend_lines.VALIDATE_FRIEND_LINES_SQL),
    "parse_centroid_lines": (K.parse_centroid_lines_report, centroid_files.PARSE_CENTROID_LINES_SQL),
    "kmeans_assign": (K.kmeans_assign_report, K.KMEANS_ASSIGN_SQL),
    "kmeans_single": (K.kmeans_single_report, K.KMEANS_SINGLE_SQL),
    "kmeans_fixed": (K.kmeans_fixed_report, K.KMEANS_FIXED_SQL),
    "kmeans_history": (K.kmeans_history_report, K.KMEANS_HISTORY_SQL),
    "kmeans_partial_sums": (K.kmeans_partial_sums_report, K.KMEANS_PARTIAL_SUMS_SQL),
    "kmeans_truncated_step": (K.kmeans_truncated_step_report, K.KMEANS_TRUNCATED_STEP_SQL),
    "kmeans_step": (K.kmeans_step_report, K.KMEANS_STEP_SQL),
    "kmeans_report_lines": (K.kmeans_report_lines_report, K.KMEANS_REPORT_LINES_SQL),
    "kmeans_assignment_lines": (K.kmeans_assignment_lines_report, K.KMEANS_ASSIGNMENT_LINES_SQL),
    "kmeans_cluster_stats": (K.kmeans_cluster_stats_report, K.KMEANS_CLUSTER_STATS_SQL),
    "kmeans_centroid_lines": (K.kmeans_centroid_lines_report, K.KMEANS_CENTROID_LINES_SQL),
    "kmeans_convergence": (K.kmeans_convergence_report, K.KMEANS_CONVERGENCE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, scale, name):
    report, sql = CASES[name]
    root = f"{data_root}/{scale}"
    assert_same_rows(report(spark, root), oracle_rows(root, sql))
