"""Approximate reports: distinct counts from HyperLogLog sketches and heavy-hitter pages.

Distinct estimates use the DataSketches HLL aggregate (``hll_sketch_agg``):
partial sketches are merged across tasks, so no distinct value is shuffled.
A sketch stores exact hash coupons while a group is small and switches to
HyperLogLog registers as it grows, so small groups (most visitors, most
pages) are counted essentially exactly and large ones within the relative
standard error set by ``lgConfigK`` (about 1.04 / sqrt(2^lgConfigK)).

Heavy hitters come from a frequent-items sketch (``approx_top_k``), which is
merged across tasks and has a fixed size, however many pages exist.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbweave.operators.activity import month_of

# Sketch sizes (log2 of the register count): per-key estimates must be within
# 5% for 99% of keys and 15% for all (lgK 13, error about 1.1%); per-month
# estimates within 3% for every month (lgK 16, error about 0.4%).
PER_KEY_LGK = 13
PER_MONTH_LGK = 16
PER_CODE_LGK = 12


def distinct_estimate(c: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values of a column within each group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_access_counts(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per visitor with a profile: exact accesses and an estimated number of distinct pages."""
    per_visitor = (
        access_logs.where(F.col("by_who").isNotNull())
        .groupBy("by_who")
        .agg(
            F.count(F.lit(1)).alias("total_accesses"),
            distinct_estimate("what_page", PER_KEY_LGK).alias("distinct_pages_est"),
        )
    )
    return profiles.select("person_id", "name").join(per_visitor, F.col("person_id") == F.col("by_who"), "inner").select(
        "person_id", "name",
        F.col("total_accesses").cast("bigint").alias("total_accesses"),
        F.col("distinct_pages_est").cast("bigint").alias("distinct_pages_est"),
    )


def approx_page_reach(access_logs: DataFrame) -> DataFrame:
    """Per visited page: exact accesses and an estimated number of distinct visitors."""
    return (
        access_logs.where(F.col("what_page").isNotNull())
        .groupBy("what_page")
        .agg(
            F.count(F.lit(1)).alias("n_accesses"),
            distinct_estimate("by_who", PER_KEY_LGK).cast("bigint").alias("n_visitors_est"),
        )
    )


def approx_monthly_active_visitors(access_logs: DataFrame) -> DataFrame:
    """Per calendar month: exact accesses and an estimated number of distinct visitors."""
    return (
        access_logs.where(F.col("access_time").isNotNull())
        .groupBy(month_of("access_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_accesses"),
            distinct_estimate("by_who", PER_MONTH_LGK).cast("bigint").alias("n_visitors_est"),
        )
    )


def approx_profiles_per_country(profiles: DataFrame) -> DataFrame:
    """Per country code: exact profiles and an estimated number of distinct nationality spellings."""
    return profiles.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        distinct_estimate("nationality", PER_CODE_LGK).cast("bigint").alias("n_nationalities_est"),
    )


def approx_top_pages(access_logs: DataFrame, share: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Pages holding at least ``share`` of all rows with a non-null page, with estimated counts.

    Guarantees: every page at or above ``share * N`` is reported, none below
    ``share / 2 * N``, and each estimate is at most ``eps * N`` off the true
    count (``eps`` must be below ``share / 4``). One pass with a mergeable
    frequent-items sketch, whose size depends on ``eps`` only.
    """
    if not 0 < eps < share / 4:
        raise ValueError("eps must be positive and below a quarter of share")
    summary = access_logs.where(F.col("what_page").isNotNull()).agg(  # the sketch counts null as an item
        F.expr(f"approx_top_k(what_page, {math.ceil(2 / share)}, {math.ceil(10 / eps)})").alias("top"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return (
        summary.select(F.inline("top"), "n_total")
        .where(F.col("count") >= F.col("n_total") * F.lit(0.75 * share))
        .select(F.col("item").alias("what_page"), F.col("count").cast("bigint").alias("n_accesses_est"))
    )
