"""The eight social-network reports over profiles, friendships and page visits.

A profile is also a page: ``access_logs.what_page`` and ``friends.my_friend``
hold a ``person_id``. Ids without a profile are normal and never fail a join.
Every report is one lazy plan; aggregations run before joins so that hot keys
(a celebrity page, a crawler account) are collapsed by map-side partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NATIONALITY = "United States"
DEFAULT_CUTOFF = "2024-02-17 00:00:00"
DEFAULT_TOP_K = 10


def cutoff_literal(cutoff: str) -> F.Column:
    """A zone-free timestamp literal, compared with ``access_time`` as stored."""
    return F.lit(cutoff).cast(T.TimestampNTZType())


def profiles_by_nationality(profiles: DataFrame, nationality: str = DEFAULT_NATIONALITY) -> DataFrame:
    """Name and hobby of every profile whose nationality equals the text exactly."""
    return profiles.where(F.col("nationality") == F.lit(nationality)).select("name", "hobby")


PROFILES_BY_NATIONALITY_SQL = """
SELECT name, hobby FROM profiles WHERE nationality = 'United States'
"""


def page_counts(access_logs: DataFrame) -> DataFrame:
    """Rows per ``what_page``, every row counted; null pages form one group."""
    return access_logs.groupBy("what_page").agg(F.count(F.lit(1)).alias("n_accesses"))


def top_pages(access_logs: DataFrame, profiles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k most visited pages, then joined to their owners.

    The top-k is taken before the join, so a page without a profile (or the
    null page) keeps its slot and the result can be shorter than k. Ties break
    by ascending page id, the null page last. The top-k side has at most k
    rows, so it is broadcast and the profiles are only streamed past it.
    """
    top = page_counts(access_logs).orderBy(F.desc("n_accesses"), F.asc_nulls_last("what_page")).limit(k)
    owners = profiles.select("person_id", "name", "nationality")
    return (
        F.broadcast(top)
        .join(owners, F.col("what_page") == F.col("person_id"), "inner")
        .select("what_page", "name", "nationality", "n_accesses")
    )


TOP_PAGES_SQL = """
WITH counts AS (
  SELECT what_page, count(*) AS n_accesses FROM access_logs GROUP BY what_page
), top AS (
  SELECT * FROM counts ORDER BY n_accesses DESC, what_page ASC NULLS LAST LIMIT 10
)
SELECT t.what_page, p.name, p.nationality, t.n_accesses
FROM top t JOIN profiles p ON t.what_page = p.person_id
"""


def profiles_per_country(profiles: DataFrame) -> DataFrame:
    """Profiles per country code; a null code forms one group."""
    return profiles.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_profiles"))


PROFILES_PER_COUNTRY_SQL = """
SELECT country_code, count(*) AS n_profiles FROM profiles GROUP BY country_code
"""


def in_degrees(friends: DataFrame) -> DataFrame:
    """Friendship rows naming each id as the friend: ``my_friend, in_degree``."""
    return (
        friends.where(F.col("my_friend").isNotNull())
        .groupBy("my_friend")
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def out_degrees(friends: DataFrame) -> DataFrame:
    """Friendship rows declared by each id, null ids as one group: ``person_id, out_degree``."""
    return friends.groupBy("person_id").agg(F.count(F.lit(1)).alias("out_degree"))


def connectedness(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """In-degree of every profile, 0 when nobody names it as a friend."""
    counts = in_degrees(friends)
    return (
        profiles.select("person_id", "name")
        .join(counts, F.col("person_id") == F.col("my_friend"), "left")
        .select("person_id", "name", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("friend_count"))
    )


CONNECTEDNESS_SQL = """
SELECT p.person_id, p.name, coalesce(c.n, 0)::BIGINT AS friend_count
FROM profiles p
LEFT JOIN (SELECT my_friend, count(*) AS n FROM friends WHERE my_friend IS NOT NULL GROUP BY my_friend) c
  ON p.person_id = c.my_friend
"""


def visitor_totals(access_logs: DataFrame) -> DataFrame:
    """Per non-null visitor: total rows, distinct (access_id, page) records, distinct pages.

    The first aggregation keys on ``(by_who, what_page)`` so a crawler's rows
    are spread over many groups; the second sees at most one row per page the
    visitor reached.
    """
    per_page = (
        access_logs.where(F.col("by_who").isNotNull())
        .groupBy("by_who", "what_page")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("access_id").alias("n_records"),
            F.max("access_time").alias("last_access"),
        )
    )
    return per_page.groupBy("by_who").agg(
        F.sum("n_rows").alias("total_accesses"),
        F.sum("n_records").alias("distinct_records"),
        F.count("what_page").alias("distinct_pages"),
        F.max("last_access").alias("last_access"),
    )


def access_counts(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Total accesses, distinct access records and distinct pages per visitor with a profile."""
    totals = visitor_totals(access_logs)
    return profiles.select("person_id", "name").join(
        totals, F.col("person_id") == F.col("by_who"), "inner"
    ).select(
        "person_id",
        "name",
        F.col("total_accesses").cast("bigint").alias("total_accesses"),
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        F.col("distinct_pages").cast("bigint").alias("distinct_pages"),
    )


ACCESS_COUNTS_SQL = """
SELECT p.person_id, p.name,
       count(*) AS total_accesses,
       count(DISTINCT (a.access_id, a.what_page)) AS distinct_records,
       count(DISTINCT a.what_page) AS distinct_pages
FROM access_logs a JOIN profiles p ON a.by_who = p.person_id
GROUP BY p.person_id, p.name
"""


def distinct_visits(access_logs: DataFrame) -> DataFrame:
    """Distinct ``(by_who, what_page)`` pairs with both ids present."""
    return (
        access_logs.where(F.col("by_who").isNotNull() & F.col("what_page").isNotNull())
        .select("by_who", "what_page")
        .distinct()
    )


def unvisited_friends(friends: DataFrame, access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles with at least one declared friend whose page they never visited.

    Edges are directed; a row with a null friend is always unvisited. Edges
    and visits are both de-duplicated before the anti join, which collapses a
    repeated edge or repeated visits of a hot page map-side.
    """
    edges = friends.where(F.col("person_id").isNotNull()).select("person_id", "my_friend").distinct()
    visits = distinct_visits(access_logs)
    unvisited = edges.join(
        visits,
        (F.col("person_id") == F.col("by_who")) & (F.col("my_friend") == F.col("what_page")),
        "left_anti",
    ).select("person_id")
    return profiles.select("person_id", "name").join(unvisited, "person_id", "left_semi")


UNVISITED_FRIENDS_SQL = """
SELECT p.person_id, p.name FROM profiles p
WHERE EXISTS (
  SELECT 1 FROM friends f
  WHERE f.person_id = p.person_id
    AND NOT EXISTS (SELECT 1 FROM access_logs a WHERE a.by_who = f.person_id AND a.what_page = f.my_friend)
)
"""


def active_visitors(access_logs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct visitors with an access at or after the cutoff."""
    return (
        access_logs.where(F.col("by_who").isNotNull() & (F.col("access_time") >= cutoff_literal(cutoff)))
        .select("by_who")
        .distinct()
    )


def inactive_profiles(profiles: DataFrame, access_logs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Profiles with no access at or after the cutoff, including those that never made one."""
    return (
        profiles.select("person_id", "name")
        .join(active_visitors(access_logs, cutoff), F.col("person_id") == F.col("by_who"), "left_anti")
    )


INACTIVE_PROFILES_SQL = """
SELECT p.person_id, p.name FROM profiles p
WHERE NOT EXISTS (
  SELECT 1 FROM access_logs a
  WHERE a.by_who = p.person_id AND a.access_time >= TIMESTAMP '2024-02-17 00:00:00'
)
"""


def popularity_threshold(friends_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: ``threshold`` = friendship rows div profiles, null when there are no profiles.

    ``n > rows / profiles`` holds exactly when ``n > rows div profiles`` for an
    integer n, so the comparison stays in integers.
    """
    edges = friends_rows.agg(F.coalesce(F.sum("out_degree"), F.lit(0)).alias("n_edges"))
    people = profiles.agg(F.count(F.lit(1)).alias("n_profiles"))
    return edges.crossJoin(people).select(
        F.when(F.col("n_profiles") > 0, F.call_function("div", F.col("n_edges"), F.col("n_profiles"))).alias("threshold")
    )


def popular_people(friends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids whose out-degree is strictly above the number of friendship rows per profile.

    The edge total is derived from the same degree counts, so friends is read
    once; the one-row threshold is broadcast. Ids without a profile and the
    null id can appear; no profiles means an empty result.
    """
    degrees = out_degrees(friends)
    threshold = popularity_threshold(degrees, profiles)
    return (
        degrees.crossJoin(F.broadcast(threshold))
        .where(F.col("out_degree") > F.col("threshold"))
        .select("person_id")
    )


POPULAR_PEOPLE_SQL = """
WITH deg AS (SELECT person_id, count(*) AS n FROM friends GROUP BY person_id),
     stats AS (SELECT (SELECT count(*) FROM friends) AS n_edges, (SELECT count(*) FROM profiles) AS n_profiles)
SELECT person_id FROM deg, stats
WHERE stats.n_profiles > 0 AND deg.n * stats.n_profiles > stats.n_edges
"""
