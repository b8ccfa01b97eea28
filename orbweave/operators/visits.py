"""Visits in the light of friendships, subtotals and sessions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbweave.functions import normalize_kind

#: A longer pause than this ends a session. A day's accesses always belong together, which the plan below relies on.
PAUSE_SECONDS = 24 * 3600


def visit_relationships(access_logs: DataFrame, friends: DataFrame) -> DataFrame:
    """Every access once, with the latest friendship that the visitor had declared with the page's owner by that day.

    Of friendships with the same date the one with the highest ``friend_rel`` counts; all three columns of it are null
    where none applies. Each pair of people brings one row to the join, with at most one friendship for each date, so no
    access is multiplied and adaptive execution can split the accesses of a busy pair.
    """
    dated = friends.where("person_id is not null and my_friend is not null and since is not null")
    by_day = dated.groupBy("person_id", "my_friend", "since").agg(F.max(F.struct("friend_rel", "description")).alias("f"))
    pairs = by_day.groupBy(F.col("person_id").alias("by_who"), F.col("my_friend").alias("what_page")).agg(
        F.collect_list(F.struct("since", "f.friend_rel", "f.description")).alias("declared")
    )
    visits = access_logs.select("access_id", "by_who", "what_page", "access_time").distinct()
    latest = F.array_max(F.filter("declared", lambda f: f["since"] <= F.to_date("access_time")))
    return visits.join(pairs, ["by_who", "what_page"], "left").withColumn("f", latest).select(
        "access_id", "by_who", "what_page", "access_time", "f.friend_rel", "f.since", "f.description"
    )


VISIT_RELATIONSHIPS_SQL = """
WITH a AS (
  SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs
), m AS (
  SELECT a.access_id, f.friend_rel, f.since, f.description,
         row_number() OVER (PARTITION BY a.access_id ORDER BY f.since DESC, f.friend_rel DESC) AS nth
  FROM a JOIN friends f ON f.person_id = a.by_who AND f.my_friend = a.what_page AND f.since <= CAST(a.access_time AS DATE)
)
SELECT a.access_id, a.by_who, a.what_page, a.access_time, m.friend_rel, m.since, m.description
FROM a LEFT JOIN m ON m.access_id = a.access_id AND m.nth = 1
"""


def access_subtotals(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accesses and distinct visitors by year, kind and visitor nationality, with every subtotal and the grand total.

    ``all_years``, ``all_types`` and ``all_nationalities`` tell a subtotal from a group whose value is null. The accesses of
    a visitor are first brought together. So each visitor is counted once in each group that it belongs to, and a task
    holds totals of groups, not the visitors of all eight groupings.
    """
    per_visitor = access_logs.groupBy(
        F.year("access_time").alias("year"), normalize_kind("access_type").alias("access_type"), "by_who"
    ).agg(F.count(F.lit(1)).alias("n"))
    known = profiles.select(F.col("person_id").alias("by_who"), "nationality")
    visitors = per_visitor.join(known, "by_who", "left").groupBy("by_who").agg(F.collect_list(F.struct("year", "access_type", "nationality", "n")).alias("visits"))
    parts = (("year", "all_years"), ("access_type", "all_types"), ("nationality", "all_nationalities"))

    def totals(together: tuple[bool, ...]) -> Column:
        """A visitor's accesses by group, and each of its groups once with the visitor."""

        def group(visit: Column) -> Column:
            told = [F.when(F.lit(not over), visit[c]).alias(c) for (c, _), over in zip(parts, together)]
            return F.struct(*told, *(F.lit(over).alias(flag) for (_, flag), over in zip(parts, together)))

        accesses = F.transform("visits", lambda v: F.struct(group(v).alias("g"), v["n"].alias("n"), F.lit(0).alias("visitor")))
        once = F.array_distinct(F.transform("visits", group))
        return F.concat(accesses, F.transform(once, lambda g: F.struct(g.alias("g"), F.lit(0).cast("long").alias("n"), F.col("by_who").isNotNull().cast("int").alias("visitor"))))

    rows = visitors.select(F.inline(F.concat(*(totals(together) for together in product((False, True), repeat=3)))))
    columns = [c for c, _ in parts] + [flag for _, flag in parts]
    return rows.groupBy(*(F.col(f"g.{c}").alias(c) for c in columns)).agg(F.sum("n").alias("n_accesses"), F.sum("visitor").alias("n_visitors"))


ACCESS_SUBTOTALS_SQL = r"""
WITH a AS (
  SELECT year(access_time)::INTEGER AS year, by_who, p.nationality,
         lower(regexp_replace(regexp_replace(access_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS access_type
  FROM access_logs LEFT JOIN profiles p ON p.person_id = by_who
)
SELECT year, access_type, nationality, grouping(year) = 1, grouping(access_type) = 1, grouping(nationality) = 1,
       count(*), count(DISTINCT by_who)
FROM a GROUP BY CUBE (year, access_type, nationality)
"""


def daily_visits(access_logs: DataFrame) -> DataFrame:
    """Per visitor, day and page: first and last access time and number of accesses; also of a stream."""
    timed = access_logs.where("by_who is not null and access_time is not null")
    return timed.groupBy("by_who", F.to_date("access_time").alias("day"), "what_page").agg(
        F.min("access_time").alias("first"), F.max("access_time").alias("last"), F.count(F.lit(1)).alias("n")
    )


def visitor_sessions(daily: DataFrame) -> DataFrame:
    """Sessions from :func:`daily_visits`: ``by_who, session_start, session_end, n_accesses, n_pages``.

    A session is a run of accesses with pauses of at most 24 hours. So a day's accesses are in one session, and only days
    are put in order: a visitor with a third of all accesses brings one row for each day.
    """
    days = daily.groupBy("by_who", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("by_who").orderBy("day")
    pause = F.unix_timestamp("first") - F.unix_timestamp(F.lag("last").over(in_order))
    started = days.withColumn("start", F.when(pause.isNull() | (pause > PAUSE_SECONDS), F.col("first")))
    sessions = started.select("by_who", "day", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    per_page = daily.join(sessions, ["by_who", "day"]).groupBy("by_who", "session_start", "what_page").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    return per_page.groupBy("by_who", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("n_accesses"), F.count("what_page").alias("n_pages")
    )


VISITOR_SESSIONS_SQL = """
WITH a AS (
  SELECT by_who, access_time, what_page,
         lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time) AS before
  FROM access_logs WHERE by_who IS NOT NULL AND access_time IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR access_time > before + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY by_who ORDER BY access_time RANGE UNBOUNDED PRECEDING) AS nth
  FROM a
)
SELECT by_who, min(access_time), max(access_time), count(*), count(DISTINCT what_page) FROM s GROUP BY by_who, nth
"""


def new_friend_visits(friends: DataFrame, visits: DataFrame, days: int = 30) -> DataFrame:
    """Visits to a friend's page within ``days`` days of declaring the friendship, for tables and streams alike.

    ``visits`` has each access once. Friendships declared again under another id count again.
    """
    after = F.date_diff(F.to_date("access_time"), "since")
    same = (F.col("person_id") == F.col("by_who")) & (F.col("my_friend") == F.col("what_page")) & after.between(0, days)
    return friends.join(visits, same).select(
        "friend_rel", "access_id", "person_id", "my_friend", "since", "access_time", after.alias("days_after")
    )


NEW_FRIEND_VISITS_SQL = """
SELECT f.friend_rel, a.access_id, f.person_id, f.my_friend, f.since, a.access_time,
       (CAST(a.access_time AS DATE) - f.since)::INTEGER AS days_after
FROM friends f JOIN (SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs) a
  ON f.person_id = a.by_who AND f.my_friend = a.what_page AND CAST(a.access_time AS DATE) - f.since BETWEEN 0 AND 30
"""
