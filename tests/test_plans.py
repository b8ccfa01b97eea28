"""Plan shapes: pushdown and pruning at the scan, bounded top-k, no Python in the JVM-side reports."""

from __future__ import annotations

import pytest

from orbweave.plans import activity_reports as A
from orbweave.plans import kmeans_reports as K
from orbweave.plans import social_reports as S


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    S.top_pages_report, S.connectedness_report, S.access_counts_report, S.unvisited_friends_report,
    S.inactive_profiles_report, S.popular_people_report, A.page_reach_report, A.person_activity_summary_report,
    A.top_pages_per_access_type_report, A.approx_page_reach_report, K.kmeans_partial_sums_report,
]


@pytest.mark.parametrize("report", JVM_ONLY, ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm(spark, data_root, report):
    text = plan_text(report(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filter_and_columns_reach_the_scan(spark, data_root):
    df = S.inactive_profiles_report(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    pushed = [part.split("]", 1)[0] for part in text.split("PushedFilters: [")[1:]]
    assert any("GreaterThanOrEqual(access_time" in p and "IsNotNull(by_who)" in p for p in pushed)
    assert "ReadSchema: struct<by_who:bigint,access_time:timestamp_ntz>" in text


def test_top_pages_uses_bounded_top_k(spark, data_root):
    df = S.top_pages_report(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    df = A.top_pages_per_access_type_report(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
