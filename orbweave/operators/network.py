"""Reports that follow friendships over several steps: circles, influence and suggestions.

A celebrity or a circle that holds most people is a hot key in these joins. Its rows are reduced before the shuffle
where they can be, and adaptive execution splits the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbweave.operators.components import components
from orbweave.sinks.work import remove, save, save_by

#: Share of a person's influence that comes from others; the rest is spread evenly over all profiles.
PASSED_ON = 0.85


def declared(friends: DataFrame) -> DataFrame:
    """Distinct directed friendships (person_id, my_friend) between two different people."""
    return friends.where("person_id <> my_friend").select("person_id", "my_friend").distinct()


def friend_circles(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Per profile, the circle of people it is linked with through any chain of friendships.

    ``circle_id`` is the smallest id and ``circle_size`` the number of profiles in the circle. Ids without profile
    link others but are not counted.
    """
    found = components(declared(friends).toDF("a", "b"))
    members = save(
        profiles.select("person_id").join(found.withColumnRenamed("id", "person_id"), "person_id", "left")
        .select("person_id", F.coalesce("root", "person_id").alias("root")),
        "circles",
    )
    circles = members.groupBy("root").agg(F.min("person_id").alias("circle_id"), F.count(F.lit(1)).alias("circle_size"))
    return members.join(circles, "root").select("person_id", "circle_id", "circle_size")


def _gathered(df: DataFrame, key: str) -> DataFrame:
    """The rows of one ``key`` in one partition, as many as :func:`save_by` makes buckets, so that each is one file."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def friend_influence(profiles: DataFrame, friends: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Per profile, its ``influence``: a share of 1 that grows with the influence of the people who declare it.

    People pass on their influence in equal parts to the friends they declare, or to everyone if they declare none.
    ``waiting`` is what a person has received, or lost, and not yet passed on. In each round those with a notable amount
    pass it on. Once nobody's exceeds half the relative ``tolerance`` of the least possible influence, no value is
    further than that from the solution, as what waits is at most that share of what everyone gets from outside.
    Friendships and values are kept by person and meet without a shuffle.
    """
    people = profiles.select("person_id")
    n = people.count()
    if not n:
        return profiles.select("person_id", "name", F.lit(0.0).alias("influence"))
    edges = declared(friends).join(people, "person_id", "left_semi").join(people.withColumnRenamed("person_id", "my_friend"), "my_friend", "left_semi")
    edges, _ = save_by(_gathered(edges.select("person_id", "my_friend"), "person_id"), "person_id", "declared")
    degrees = edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_friends"))
    start = people.join(degrees, "person_id", "left").select(
        "person_id", F.coalesce("n_friends", F.lit(0)).alias("n_friends"), F.lit(0.0).alias("influence"), F.lit(1.0 / n).alias("waiting")
    )
    current, path = save_by(_gathered(start, "person_id"), "person_id", "influence")
    notable = F.abs("waiting") > tolerance / 2 * (1 - PASSED_ON) / n
    outside = -PASSED_ON / n  # everyone gets (1 - PASSED_ON) / n from outside, and has been given 1 / n to start with
    while not current.where(notable).isEmpty():
        passing = current.where(notable)
        idle = passing.where("n_friends = 0").agg(F.coalesce(F.sum("waiting"), F.lit(0.0))).first()[0]
        passed = passing.where("n_friends > 0").select("person_id", (F.col("waiting") / F.col("n_friends")).alias("part"))
        received = edges.join(passed, "person_id").groupBy(F.col("my_friend").alias("person_id")).agg(F.sum("part").alias("parts"))
        kept = F.when(notable, 0.0).otherwise(F.col("waiting"))
        updated = current.join(received, "person_id", "left").select(
            "person_id",
            "n_friends",
            (F.col("influence") + F.col("waiting") - kept).alias("influence"),
            (kept + F.lit(outside + PASSED_ON * idle / n) + PASSED_ON * F.coalesce("parts", F.lit(0.0))).alias("waiting"),
        )
        earlier, outside = path, 0.0
        current, path = save_by(updated, "person_id", "influence")
        remove(current.sparkSession, earlier)
    return profiles.select("person_id", "name").join(current.select("person_id", "influence"), "person_id")


def friend_suggestions(profiles: DataFrame, friends: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` people per profile whom most of its friends declare and it doesn't, with the number of these friends.

    Ties go to the smaller id. Both ends are reduced to people with a profile before friendships meet, and pairs are
    counted before they are shuffled.
    """
    people = profiles.select("person_id")
    edges = declared(friends)
    first = edges.join(people, "person_id", "left_semi").withColumnRenamed("my_friend", "via")
    second = edges.toDF("via", "suggested_id").join(people.toDF("suggested_id"), "suggested_id", "left_semi")
    counted = first.join(second, "via").where("person_id <> suggested_id").groupBy("person_id", "suggested_id").agg(F.count(F.lit(1)).alias("n_via"))
    new = counted.join(edges.toDF("person_id", "suggested_id"), ["person_id", "suggested_id"], "left_anti")
    order = Window.partitionBy("person_id").orderBy(F.desc("n_via"), "suggested_id")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = profiles.select(F.col("person_id").alias("suggested_id"), "name")
    return ranked.join(names, "suggested_id").select("person_id", "suggested_id", "name", "n_via", "rank")


FRIEND_SUGGESTIONS_SQL = """
WITH d AS (
  SELECT DISTINCT person_id AS a, my_friend AS b FROM friends WHERE person_id <> my_friend
), c AS (
  SELECT x.a AS person_id, y.b AS suggested_id, count(DISTINCT x.b) AS n_via
  FROM d x JOIN d y ON x.b = y.a
  WHERE x.a <> y.b AND NOT EXISTS (SELECT 1 FROM d z WHERE z.a = x.a AND z.b = y.b)
    AND x.a IN (SELECT person_id FROM profiles)
  GROUP BY 1, 2
), r AS (
  SELECT c.*, p.name, row_number() OVER (PARTITION BY c.person_id ORDER BY n_via DESC, suggested_id)::INTEGER AS rank
  FROM c JOIN profiles p ON p.person_id = c.suggested_id
)
SELECT person_id, suggested_id, name, n_via, rank FROM r WHERE rank <= 10
"""


def linked(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Pairs (a, b) with a < b of people with profiles, of whom at least one declares the other."""
    people = profiles.select("person_id")
    pairs = friends.where("person_id <> my_friend").select(F.least("person_id", "my_friend").alias("a"), F.greatest("person_id", "my_friend").alias("b")).distinct()
    return pairs.join(people.toDF("a"), "a", "left_semi").join(people.toDF("b"), "b", "left_semi").select("a", "b")


def friend_triangles(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Per profile, how many people it is linked with, how many pairs of these are linked, and their share of all pairs.

    Each link points to the end with more links, so nobody has more than sqrt(2 * links) outgoing ones, however many
    people name a celebrity. Two outgoing links of one person make a triangle if their ends are linked.
    """
    pairs = save(linked(profiles, friends), "linked")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = save(both.groupBy(F.col("a").alias("person_id")).agg(F.count(F.lit(1)).alias("n_linked")), "degrees")
    first, second = (degrees.select(F.col("person_id").alias(c), F.struct("n_linked", "person_id").alias(f"rank_{c}")) for c in "ab")
    ranked = pairs.join(first, "a").join(second, "b")
    turned = F.col("rank_a") < F.col("rank_b")
    links = save(ranked.select(*(F.when(turned, F.col(x)).otherwise(F.col(y)).alias(z) for x, y, z in (("a", "b", "low"), ("b", "a", "high")))), "links")
    one, other = links.toDF("low", "x"), links.toDF("low", "y")
    corners = one.join(other, "low").where("x < y")
    closing = pairs.toDF("x", "y")
    triangles = corners.join(closing, ["x", "y"]).select(F.explode(F.array("low", "x", "y")).alias("person_id"))
    counted = triangles.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_triangles"))
    found = profiles.select("person_id", "name").join(degrees, "person_id", "left").join(counted, "person_id", "left").fillna(0, ["n_linked", "n_triangles"])
    possible = F.col("n_linked") * (F.col("n_linked") - 1) / 2
    return found.withColumn("share_linked", F.when(F.col("n_linked") >= 2, F.col("n_triangles") / possible))


FRIEND_TRIANGLES_SQL = """
WITH d AS (
  SELECT DISTINCT least(person_id, my_friend) AS a, greatest(person_id, my_friend) AS b FROM friends
  WHERE person_id <> my_friend AND person_id IN (SELECT person_id FROM profiles) AND my_friend IN (SELECT person_id FROM profiles)
), e AS (
  SELECT a, b FROM d UNION ALL SELECT b, a FROM d
), n AS (
  SELECT a AS person_id, count(*) AS n_linked FROM e GROUP BY a
), t AS (
  SELECT x.a AS person_id, count(*) AS n_triangles
  FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN d ON d.a = x.b AND d.b = y.b GROUP BY x.a
)
SELECT p.person_id, p.name, coalesce(n_linked, 0), coalesce(n_triangles, 0),
       CASE WHEN n_linked >= 2 THEN coalesce(n_triangles, 0) / (n_linked * (n_linked - 1) / 2) END
FROM profiles p LEFT JOIN n USING (person_id) LEFT JOIN t USING (person_id)
"""


def friend_cores(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Per profile, its ``core``: the largest k for which it is in a group whose members each have k links within it.

    A person starts with the number of its links. In each round it takes the largest h for which h linked people have h
    or more, until nobody changes; these values are the cores. Each person keeps ``seen``, how many of its neighbours have
    which value, so only changed values travel, and links and people are kept by person and meet without a shuffle.
    """
    pairs = linked(profiles, friends)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    links, _ = save_by(_gathered(both, "a"), "a", "linked")
    first = links.groupBy("a").agg(F.count(F.lit(1)).cast("int").alias("core"))
    nothing = F.lit(None).cast("int").alias("before"), F.array().cast("array<struct<value:int,n:long>>").alias("seen")
    current, path = save_by(first.select("a", "core", F.lit(True).alias("changed"), *nothing), "a", "cores")
    while not current.where("changed").isEmpty():
        sent = links.join(current.where("changed").select("a", "core", "before"), "a").select(F.col("b").alias("a"), "core", "before")
        values = F.array(F.struct(F.col("core").alias("value"), F.lit(1).alias("n")), F.struct(F.col("before").alias("value"), F.lit(-1).alias("n")))
        news = _gathered(sent, "a").select("a", F.inline(values)).where("value is not null").groupBy("a", "value").agg(F.sum("n").alias("n"))
        news = news.groupBy("a").agg(F.collect_list(F.struct("value", "n")).alias("news"))
        seen = current.join(news, "a").select("a", "core", F.inline(F.concat("seen", "news")))
        # a neighbour's value counts up to the person's own, which never rises
        seen = seen.groupBy("a", F.least("value", "core").alias("value")).agg(F.sum("n").alias("n")).where("n > 0")
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("value")))
        reached = seen.withColumn("h", F.least("value", at_least).cast("int")).groupBy("a").agg(F.max("h").alias("h"), F.collect_list(F.struct("value", "n")).alias("now"))
        fell = F.coalesce(F.col("h") < F.col("core"), F.lit(False))
        updated = current.join(reached, "a", "left").select(
            "a", F.coalesce("h", "core").alias("core"), fell.alias("changed"), F.when(fell, F.col("core")).alias("before"), F.coalesce("now", "seen").alias("seen")
        )
        earlier = path
        current, path = save_by(updated, "a", "cores")
        remove(current.sparkSession, earlier)
    found = profiles.select("person_id", "name").join(current.select(F.col("a").alias("person_id"), "core"), "person_id", "left")
    return found.fillna(0, ["core"])
