"""Activity, graph-shape and data-quality reports over the social tables.

Top-k per group uses ``row_number`` over a window partitioned by the group
with a ``rank_no <= k`` filter; Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so each task ships at most k rows per
group however many pages a group holds. Distinct counts are planned as
two-level aggregations whose first level keys on the counted column, which
spreads hot groups over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbweave.functions import normalize_kind
from orbweave.operators.social import (
    DEFAULT_CUTOFF,
    DEFAULT_NATIONALITY,
    DEFAULT_TOP_K,
    cutoff_literal,
    distinct_visits,
    in_degrees,
    out_degrees,
    popularity_threshold,
    visitor_totals,
)


def top_k_per_group(counts: DataFrame, group: list[str], k: int, count_col: str = "n_accesses", key: str = "what_page") -> DataFrame:
    """Keep ranks 1..k per group, ranked by count descending then key ascending; adds ``rank_no``."""
    order = Window.partitionBy(*group).orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return counts.select("*", F.row_number().over(order).cast("int").alias("rank_no")).where(F.col("rank_no") <= k)


def distinct_access_logs(access_logs: DataFrame) -> DataFrame:
    """One row per distinct access row: re-delivered copies removed, late rows kept."""
    return access_logs.distinct()


DISTINCT_ACCESS_LOGS_SQL = """
SELECT DISTINCT access_id, by_who, what_page, access_type, access_time FROM access_logs
"""

REFERENCE_COLUMNS = [
    ("friends.person_id", "friends", "person_id"),
    ("friends.my_friend", "friends", "my_friend"),
    ("access_logs.by_who", "access_logs", "by_who"),
    ("access_logs.what_page", "access_logs", "what_page"),
]


def orphan_references(profiles: DataFrame, friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Per reference column: rows, nulls, rows naming an id without profile, and distinct such ids.

    Each table is scanned once; references are first counted per distinct id,
    which collapses hot ids, and only then matched against the profiles.
    """
    def refs(df: DataFrame, table: str) -> DataFrame:
        cols = [(src, c) for src, t, c in REFERENCE_COLUMNS if t == table]
        pairs = F.array(*[F.struct(F.lit(src).alias("source"), F.col(c).alias("ref")) for src, c in cols])
        return df.select(F.explode(pairs).alias("r")).select("r.source", "r.ref")

    per_id = (
        refs(friends, "friends").unionByName(refs(access_logs, "access_logs"))
        .groupBy("source", "ref")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ids = profiles.select(F.col("person_id").alias("pid"))
    matched = per_id.join(ids, F.col("ref") == F.col("pid"), "left")
    orphan = F.col("ref").isNotNull() & F.col("pid").isNull()
    counted = matched.select(
        "source",
        F.col("n").alias("n_rows"),
        F.when(F.col("ref").isNull(), F.col("n")).otherwise(0).alias("n_null"),
        F.when(orphan, F.col("n")).otherwise(0).alias("n_orphan_rows"),
        F.when(orphan, 1).otherwise(0).cast("bigint").alias("n_orphan_ids"),
    )
    # A zero row per source keeps all four sources present when a table is empty.
    zeros = profiles.sparkSession.createDataFrame(
        [(src, 0, 0, 0, 0) for src, _, _ in REFERENCE_COLUMNS],
        "source string, n_rows bigint, n_null bigint, n_orphan_rows bigint, n_orphan_ids bigint",
    )
    cols = ["n_rows", "n_null", "n_orphan_rows", "n_orphan_ids"]
    return counted.unionByName(zeros).groupBy("source").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'friends.person_id' AS source, person_id AS ref FROM friends
  UNION ALL SELECT 'friends.my_friend', my_friend FROM friends
  UNION ALL SELECT 'access_logs.by_who', by_who FROM access_logs
  UNION ALL SELECT 'access_logs.what_page', what_page FROM access_logs
), m AS (
  SELECT r.source, r.ref, p.person_id AS pid FROM refs r LEFT JOIN profiles p ON r.ref = p.person_id
)
SELECT source, count(*) AS n_rows,
       count(*) FILTER (WHERE ref IS NULL) AS n_null,
       count(*) FILTER (WHERE ref IS NOT NULL AND pid IS NULL) AS n_orphan_rows,
       count(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND pid IS NULL) AS n_orphan_ids
FROM m GROUP BY source
"""


def top_pages_per_access_type(access_logs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per normalised access type (case and spacing ignored), the k pages accessed most that way."""
    counts = (
        access_logs.where(F.col("what_page").isNotNull())
        .select(normalize_kind("access_type").alias("access_type"), "what_page")
        .groupBy("access_type", "what_page")
        .agg(F.count(F.lit(1)).alias("n_accesses"))
    )
    return top_k_per_group(counts, ["access_type"], k).select("access_type", "what_page", "n_accesses", "rank_no")


TOP_PAGES_PER_ACCESS_TYPE_SQL = r"""
WITH c AS (
  SELECT lower(regexp_replace(regexp_replace(access_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS access_type,
         what_page, count(*) AS n_accesses
  FROM access_logs WHERE what_page IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY access_type ORDER BY n_accesses DESC, what_page)::INTEGER AS rank_no FROM c
)
SELECT access_type, what_page, n_accesses, rank_no FROM r WHERE rank_no <= 10
"""


def top_pages_by_year(access_logs: DataFrame, profiles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per calendar year of access, the k most visited pages with their owners' names (null without profile).

    The ranked side holds at most k rows per year. Broadcast, it picks the few profiles that are named, so the
    profiles are never shuffled.
    """
    counts = (
        access_logs.where(F.col("what_page").isNotNull() & F.col("access_time").isNotNull())
        .select(F.year("access_time").alias("year"), "what_page")
        .groupBy("year", "what_page")
        .agg(F.count(F.lit(1)).alias("n_accesses"))
    )
    ranked = top_k_per_group(counts, ["year"], k)
    named = F.broadcast(ranked.select(F.col("what_page").alias("person_id")))
    owners = profiles.select("person_id", "name").join(named, "person_id", "left_semi")
    return (
        ranked.join(F.broadcast(owners), F.col("what_page") == F.col("person_id"), "left")
        .select(F.col("year").cast("int").alias("year"), "rank_no", "what_page", "n_accesses", "name")
    )


TOP_PAGES_BY_YEAR_SQL = """
WITH c AS (
  SELECT year(access_time)::INTEGER AS year, what_page, count(*) AS n_accesses
  FROM access_logs WHERE what_page IS NOT NULL AND access_time IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_accesses DESC, what_page)::INTEGER AS rank_no FROM c
)
SELECT r.year, r.rank_no, r.what_page, r.n_accesses, p.name
FROM r LEFT JOIN profiles p ON r.what_page = p.person_id WHERE r.rank_no <= 10
"""


def top_pages_for_nationality(
    access_logs: DataFrame, profiles: DataFrame, nationality: str = DEFAULT_NATIONALITY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The k pages most visited by people whose nationality equals the text exactly.

    Accesses are counted per ``(visitor, page)`` before the join with the
    nationality's people, so even a crawler holding a large share of all rows
    brings at most one row per page into the join.
    """
    people = profiles.where(F.col("nationality") == F.lit(nationality)).select("person_id")
    pairs = (
        access_logs.where(F.col("what_page").isNotNull() & F.col("by_who").isNotNull())
        .groupBy("by_who", "what_page")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        pairs.join(people, F.col("by_who") == F.col("person_id"), "left_semi")
        .groupBy("what_page")
        .agg(F.sum("n").cast("bigint").alias("n_accesses"))
    )
    top = counts.orderBy(F.desc("n_accesses"), F.asc("what_page")).limit(k)
    order = Window.orderBy(F.desc("n_accesses"), F.asc("what_page"))
    return top.select("what_page", "n_accesses", F.row_number().over(order).cast("int").alias("rank_no"))


TOP_PAGES_FOR_NATIONALITY_SQL = """
WITH c AS (
  SELECT a.what_page, count(*) AS n_accesses
  FROM access_logs a WHERE a.what_page IS NOT NULL
    AND a.by_who IN (SELECT person_id FROM profiles WHERE nationality = 'United States')
  GROUP BY a.what_page
), r AS (
  SELECT *, row_number() OVER (ORDER BY n_accesses DESC, what_page)::INTEGER AS rank_no FROM c
)
SELECT what_page, n_accesses, rank_no FROM r WHERE rank_no <= 10
"""


def nationality_activity(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per visitor nationality (as stored): accesses, distinct visitors and distinct pages reached.

    Accesses are first counted per ``(visitor, page)``, which collapses repeated
    visits before the join; the two distinct counts then share one scan, each
    keyed first on its counted column so a large nationality is spread out.
    """
    pairs = (
        access_logs.where(F.col("by_who").isNotNull())
        .groupBy("by_who", "what_page")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    credited = pairs.join(
        profiles.select("person_id", "nationality"), F.col("by_who") == F.col("person_id"), "inner"
    )
    return credited.groupBy("nationality").agg(
        F.sum("n").cast("bigint").alias("n_accesses"),
        F.count_distinct("by_who").alias("n_visitors"),
        F.count_distinct("what_page").alias("n_pages"),
    )


NATIONALITY_ACTIVITY_SQL = """
SELECT p.nationality, count(*) AS n_accesses, count(DISTINCT a.by_who) AS n_visitors,
       count(DISTINCT a.what_page) AS n_pages
FROM access_logs a JOIN profiles p ON a.by_who = p.person_id
GROUP BY p.nationality
"""


def friends_visit_coverage(friends: DataFrame, access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile with friends: distinct friends, how many of their pages it visited, and whether all."""
    edges = (
        friends.where(F.col("person_id").isNotNull() & F.col("my_friend").isNotNull())
        .select("person_id", "my_friend")
        .distinct()
    )
    visits = distinct_visits(access_logs)
    covered = edges.join(
        visits, (F.col("person_id") == F.col("by_who")) & (F.col("my_friend") == F.col("what_page")), "left"
    ).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_friends"), F.count("what_page").alias("n_visited")
    )
    return covered.join(profiles.select("person_id"), "person_id", "left_semi").select(
        "person_id",
        F.col("n_friends").cast("bigint").alias("n_friends"),
        F.col("n_visited").cast("bigint").alias("n_visited"),
        (F.col("n_visited") == F.col("n_friends")).alias("all_visited"),
    )


FRIENDS_VISIT_COVERAGE_SQL = """
WITH e AS (
  SELECT DISTINCT person_id, my_friend FROM friends WHERE person_id IS NOT NULL AND my_friend IS NOT NULL
), v AS (
  SELECT DISTINCT by_who, what_page FROM access_logs WHERE by_who IS NOT NULL AND what_page IS NOT NULL
), c AS (
  SELECT e.person_id, count(*) AS n_friends, count(v.what_page) AS n_visited
  FROM e LEFT JOIN v ON e.person_id = v.by_who AND e.my_friend = v.what_page
  GROUP BY e.person_id
)
SELECT c.person_id, c.n_friends, c.n_visited, c.n_visited = c.n_friends AS all_visited
FROM c WHERE c.person_id IN (SELECT person_id FROM profiles)
"""


def unvisited_friend_pairs(friends: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Each declared (person, friend) pair whose page the person never visited, with its number of rows."""
    edges = (
        friends.where(F.col("person_id").isNotNull() & F.col("my_friend").isNotNull())
        .groupBy("person_id", "my_friend")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return edges.join(
        distinct_visits(access_logs),
        (F.col("person_id") == F.col("by_who")) & (F.col("my_friend") == F.col("what_page")),
        "left_anti",
    ).select("person_id", "my_friend", F.col("n_edges").cast("bigint").alias("n_edges"))


UNVISITED_FRIEND_PAIRS_SQL = """
SELECT f.person_id, f.my_friend, count(*) AS n_edges
FROM friends f
WHERE f.person_id IS NOT NULL AND f.my_friend IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM access_logs a WHERE a.by_who = f.person_id AND a.what_page = f.my_friend)
GROUP BY f.person_id, f.my_friend
"""


def inactive_popular_people(
    profiles: DataFrame, friends: DataFrame, access_logs: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Profiles above the average out-degree that made no access at or after the cutoff."""
    degrees = out_degrees(friends)
    threshold = popularity_threshold(degrees, profiles)
    last = (
        access_logs.where(F.col("by_who").isNotNull())
        .groupBy("by_who")
        .agg(F.max("access_time").alias("last_access"))
    )
    popular = (
        profiles.select("person_id", "name")
        .join(degrees, "person_id", "inner")
        .crossJoin(F.broadcast(threshold))
        .where(F.col("out_degree") > F.col("threshold"))
    )
    return (
        popular.join(last, F.col("person_id") == F.col("by_who"), "left")
        .where(F.col("last_access").isNull() | (F.col("last_access") < cutoff_literal(cutoff)))
        .select("person_id", "name", F.col("out_degree").cast("bigint").alias("out_degree"), "last_access")
    )


INACTIVE_POPULAR_PEOPLE_SQL = """
WITH deg AS (SELECT person_id, count(*) AS n FROM friends GROUP BY person_id),
     stats AS (SELECT (SELECT count(*) FROM friends) AS n_edges, (SELECT count(*) FROM profiles) AS n_profiles),
     last AS (SELECT by_who, max(access_time) AS last_access FROM access_logs WHERE by_who IS NOT NULL GROUP BY by_who)
SELECT p.person_id, p.name, d.n AS out_degree, l.last_access
FROM profiles p JOIN deg d ON p.person_id = d.person_id CROSS JOIN stats s
LEFT JOIN last l ON l.by_who = p.person_id
WHERE d.n * s.n_profiles > s.n_edges
  AND (l.last_access IS NULL OR l.last_access < TIMESTAMP '2024-02-17 00:00:00')
"""


def page_reach(access_logs: DataFrame) -> DataFrame:
    """Per visited page: accesses, distinct visitors, first and last access time."""
    return (
        access_logs.where(F.col("what_page").isNotNull())
        .groupBy("what_page")
        .agg(
            F.count(F.lit(1)).alias("n_accesses"),
            F.count_distinct("by_who").alias("n_visitors"),
            F.min("access_time").alias("first_access"),
            F.max("access_time").alias("last_access"),
        )
    )


PAGE_REACH_SQL = """
SELECT what_page, count(*) AS n_accesses, count(DISTINCT by_who) AS n_visitors,
       min(access_time) AS first_access, max(access_time) AS last_access
FROM access_logs WHERE what_page IS NOT NULL GROUP BY what_page
"""


def degree_distribution(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """How many profiles have each in-degree and each out-degree (0 for profiles without edges)."""
    ins = in_degrees(friends)
    outs = out_degrees(friends).where(F.col("person_id").isNotNull()).withColumnRenamed("person_id", "src")
    per_profile = (
        profiles.select("person_id")
        .join(ins, F.col("person_id") == F.col("my_friend"), "left")
        .join(outs, F.col("person_id") == F.col("src"), "left")
        .select(
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        )
    )
    both = F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
    )
    return (
        per_profile.select(F.explode(both).alias("d"))
        .groupBy("d.direction", "d.degree")
        .agg(F.count(F.lit(1)).alias("n_profiles"))
    )


DEGREE_DISTRIBUTION_SQL = """
WITH i AS (SELECT my_friend AS id, count(*) AS n FROM friends WHERE my_friend IS NOT NULL GROUP BY 1),
     o AS (SELECT person_id AS id, count(*) AS n FROM friends WHERE person_id IS NOT NULL GROUP BY 1),
     d AS (
       SELECT p.person_id, coalesce(i.n, 0) AS din, coalesce(o.n, 0) AS dout
       FROM profiles p LEFT JOIN i ON p.person_id = i.id LEFT JOIN o ON p.person_id = o.id
     )
SELECT 'in' AS direction, din::BIGINT AS degree, count(*) AS n_profiles FROM d GROUP BY din
UNION ALL
SELECT 'out', dout::BIGINT, count(*) FROM d GROUP BY dout
"""


def month_of(c: str) -> F.Column:
    """First day of the calendar month of a zone-free timestamp."""
    return F.trunc(F.to_date(F.col(c)), "month")


def monthly_active_visitors(access_logs: DataFrame) -> DataFrame:
    """Per calendar month of access time: accesses and distinct non-null visitors."""
    return (
        access_logs.where(F.col("access_time").isNotNull())
        .groupBy(month_of("access_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_accesses"), F.count_distinct("by_who").alias("n_visitors"))
    )


MONTHLY_ACTIVE_VISITORS_SQL = """
SELECT date_trunc('month', access_time)::DATE AS month, count(*) AS n_accesses, count(DISTINCT by_who) AS n_visitors
FROM access_logs WHERE access_time IS NOT NULL GROUP BY 1
"""


def person_activity_summary(
    profiles: DataFrame, friends: DataFrame, access_logs: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """One row per profile: degrees, access totals, last access and the inactive and popular verdicts.

    Each input is aggregated by person first; the joins then meet one row per
    key on each side and reuse the aggregations' hash partitioning.
    """
    ins = in_degrees(friends)
    outs = out_degrees(friends)
    threshold = popularity_threshold(outs, profiles)
    totals = visitor_totals(access_logs)
    joined = (
        profiles.select("person_id", "name")
        .join(ins, F.col("person_id") == F.col("my_friend"), "left")
        .join(outs.withColumnRenamed("person_id", "src"), F.col("person_id") == F.col("src"), "left")
        .join(totals, F.col("person_id") == F.col("by_who"), "left")
        .crossJoin(F.broadcast(threshold))
    )
    out_degree = F.coalesce("out_degree", F.lit(0)).cast("bigint")
    return joined.select(
        "person_id",
        "name",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        out_degree.alias("out_degree"),
        F.coalesce("total_accesses", F.lit(0)).cast("bigint").alias("total_accesses"),
        F.coalesce("distinct_pages", F.lit(0)).cast("bigint").alias("distinct_pages"),
        "last_access",
        (F.col("last_access").isNull() | (F.col("last_access") < cutoff_literal(cutoff))).alias("inactive"),
        F.coalesce(out_degree > F.col("threshold"), F.lit(False)).alias("popular"),
    )


PERSON_ACTIVITY_SUMMARY_SQL = """
WITH i AS (SELECT my_friend AS id, count(*) AS n FROM friends WHERE my_friend IS NOT NULL GROUP BY 1),
     o AS (SELECT person_id AS id, count(*) AS n FROM friends WHERE person_id IS NOT NULL GROUP BY 1),
     a AS (SELECT by_who AS id, count(*) AS n, count(DISTINCT what_page) AS pages, max(access_time) AS last_access
           FROM access_logs WHERE by_who IS NOT NULL GROUP BY 1),
     s AS (SELECT (SELECT count(*) FROM friends) AS n_edges, (SELECT count(*) FROM profiles) AS n_profiles)
SELECT p.person_id, p.name, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(a.n, 0) AS total_accesses, coalesce(a.pages, 0) AS distinct_pages, a.last_access,
       (a.last_access IS NULL OR a.last_access < TIMESTAMP '2024-02-17 00:00:00') AS inactive,
       coalesce(o.n, 0) * s.n_profiles > s.n_edges AS popular
FROM profiles p LEFT JOIN i ON p.person_id = i.id LEFT JOIN o ON p.person_id = o.id
LEFT JOIN a ON p.person_id = a.id CROSS JOIN s
"""


def reciprocal_friends(friends: DataFrame) -> DataFrame:
    """Unordered pairs a < b where each declares the other; one aggregation, no self-join."""
    edges = friends.where(
        F.col("person_id").isNotNull() & F.col("my_friend").isNotNull() & (F.col("person_id") != F.col("my_friend"))
    )
    forward = F.col("person_id") < F.col("my_friend")
    return (
        edges.select(
            F.least("person_id", "my_friend").alias("person_a"),
            F.greatest("person_id", "my_friend").alias("person_b"),
            forward.alias("forward"),
        )
        .groupBy("person_a", "person_b")
        .agg(F.bool_or("forward").alias("ab"), F.bool_or(~F.col("forward")).alias("ba"))
        .where(F.col("ab") & F.col("ba"))
        .select("person_a", "person_b")
    )


RECIPROCAL_FRIENDS_SQL = """
SELECT DISTINCT f.person_id AS person_a, f.my_friend AS person_b
FROM friends f JOIN friends g ON f.person_id = g.my_friend AND f.my_friend = g.person_id
WHERE f.person_id < f.my_friend
"""


STREAM_PAGE_COUNTS_SQL = """
SELECT what_page, count(*) AS n_accesses, max(access_time) AS last_access FROM access_logs GROUP BY what_page
"""

STREAM_LAST_ACCESS_SQL = """
SELECT by_who, max(access_time) AS last_access, count(*) AS n_accesses
FROM access_logs WHERE by_who IS NOT NULL GROUP BY by_who
"""

STREAM_DAILY_PAGE_VISITS_SQL = """
SELECT access_time::DATE AS day, what_page, count(*) AS n_accesses, count(DISTINCT by_who) AS n_visitors
FROM access_logs WHERE access_time IS NOT NULL AND what_page IS NOT NULL GROUP BY 1, 2
"""


def friendship_growth(friends: DataFrame) -> DataFrame:
    """Per calendar year of ``since``: friendship rows declared, distinct declaring people, running total.

    Rows without a date are left out. The running total is a window over the
    yearly rows, one row per year, so it never sees individual friendships.
    """
    yearly = (
        friends.where(F.col("since").isNotNull())
        .groupBy(F.year("since").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_edges"), F.count_distinct("person_id").alias("n_people"))
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select("year", "n_edges", "n_people", F.sum("n_edges").over(running).cast("bigint").alias("edges_to_date"))


FRIENDSHIP_GROWTH_SQL = """
WITH y AS (
  SELECT year(since)::INTEGER AS year, count(*) AS n_edges, count(DISTINCT person_id) AS n_people
  FROM friends WHERE since IS NOT NULL GROUP BY 1
)
SELECT year, n_edges, n_people, (sum(n_edges) OVER (ORDER BY year))::BIGINT AS edges_to_date FROM y
"""


def visitor_retention(access_logs: DataFrame) -> DataFrame:
    """Visitors grouped by the month of their first access, and how many of each group came in every later month.

    A visitor's distinct months are gathered before the only shuffle of the log, so a crawler sends one short list
    per task.
    """
    month = F.trunc(F.col("access_time").cast("date"), "month")
    visitors = (
        access_logs.where(F.col("by_who").isNotNull() & F.col("access_time").isNotNull())
        .groupBy("by_who")
        .agg(F.collect_set(month).alias("months"))
    )
    active = (
        visitors.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
        .groupBy("first_month", "month")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    since = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    first = F.max(F.when(F.col("month") == F.col("first_month"), F.col("n_active"))).over(Window.partitionBy("first_month"))
    return active.select("first_month", since.cast("int").alias("months_since"), "n_active", first.alias("cohort_size"))


VISITOR_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT by_who, date_trunc('month', access_time)::DATE AS month
  FROM access_logs WHERE by_who IS NOT NULL AND access_time IS NOT NULL
), f AS (
  SELECT *, min(month) OVER (PARTITION BY by_who) AS first_month FROM m
), sizes AS (
  SELECT first_month, count(DISTINCT by_who) AS cohort_size FROM f GROUP BY 1
)
SELECT first_month, datediff('month', first_month, month)::INTEGER AS months_since, count(*) AS n_active, cohort_size
FROM f JOIN sizes USING (first_month) GROUP BY 1, 2, 4
"""
