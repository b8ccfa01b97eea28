"""Approximate reports stay inside their error budgets; heavy hitters keep their guarantees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orbweave.operators import approx
from orbweave.schemas import ACCESS_LOGS
from orbweave.sources.tables import read_table


def rel_errors(est, exact):
    out = []
    for key, true in exact.items():
        e = est[key]
        out.append(0.0 if true == e == 0 else abs(e - true) / true)
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_estimates_within_budget(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    access = read_table(spark, root, "access_logs")
    profiles = read_table(spark, root, "profiles")

    est = {r["what_page"]: r["n_visitors_est"] for r in approx.approx_page_reach(access).collect()}
    exact = dict(access.where("what_page IS NOT NULL").groupBy("what_page").agg(F.count_distinct("by_who")).collect())
    errs = rel_errors(est, exact)
    assert errs[int(0.99 * (len(errs) - 1))] <= 0.05 and errs[-1] <= 0.15

    est = {r["person_id"]: r["distinct_pages_est"] for r in approx.approx_access_counts(access, profiles).collect()}
    exact = dict(
        access.join(profiles, F.col("by_who") == F.col("person_id")).groupBy("person_id")
        .agg(F.count_distinct("what_page")).collect()
    )
    errs = rel_errors(est, exact)
    assert errs[int(0.99 * (len(errs) - 1))] <= 0.05 and errs[-1] <= 0.15

    est = {r["month"]: r["n_visitors_est"] for r in approx.approx_monthly_active_visitors(access).collect()}
    exact = dict(
        access.where("access_time IS NOT NULL")
        .groupBy(F.trunc(F.to_date("access_time"), "month")).agg(F.count_distinct("by_who")).collect()
    )
    assert rel_errors(est, exact)[-1] <= 0.03


def test_all_null_group_is_estimated_as_zero(spark):
    rows = [(1, None, 5, "x", None), (2, None, 5, "x", None), (3, 4, 6, "x", None)]
    got = {r["what_page"]: r["n_visitors_est"] for r in approx.approx_page_reach(spark.createDataFrame(rows, ACCESS_LOGS)).collect()}
    assert got == {5: 0, 6: 1}


def test_heavy_hitters_guarantees_over_many_partitions(spark):
    # Made-up skewed log: page 1 holds 30%, page 2 holds 1.2%, page 3 holds 0.4%; the rest is spread thin.
    n = 50_000
    ids = spark.range(n).select(
        F.col("id").alias("access_id"),
        F.lit(1).cast("bigint").alias("by_who"),
        F.when(F.col("id") % 1000 < 300, F.lit(1))
        .when(F.col("id") % 1000 < 312, F.lit(2))
        .when(F.col("id") % 1000 < 316, F.lit(3))
        .otherwise(F.col("id") + 1000)
        .cast("bigint").alias("what_page"),
        F.lit("Reacted").alias("access_type"),
        F.lit(None).cast("timestamp_ntz").alias("access_time"),
    ).repartition(13)
    got = {r["what_page"]: r["n_accesses_est"] for r in approx.approx_top_pages(ids).collect()}
    exact = dict(ids.groupBy("what_page").count().collect())
    assert set(got) >= {1, 2}
    assert 3 not in got
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_missing_pages_are_no_heavy_hitter(spark):
    # made up for the test: half of the rows have no page
    rows = [(i, 1, None if i % 2 else i % 8, "x", None) for i in range(800)]
    got = approx.approx_top_pages(spark.createDataFrame(rows, ACCESS_LOGS)).collect()
    assert {r["what_page"]: r["n_accesses_est"] for r in got} == {0: 100, 2: 100, 4: 100, 6: 100}


def test_heavy_hitters_of_a_log_with_missing_pages(spark, data_root):
    access = read_table(spark, f"{data_root}/odd", "access_logs")
    got = {r["what_page"]: r["n_accesses_est"] for r in approx.approx_top_pages(access).collect()}
    exact = dict(access.where("what_page IS NOT NULL").groupBy("what_page").count().collect())
    n = sum(exact.values())
    assert {p for p, k in exact.items() if k >= 0.01 * n} <= set(got) <= {p for p, k in exact.items() if k >= 0.005 * n}
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
