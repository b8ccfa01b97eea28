"""Streaming reports over friendship rows and friendship export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbweave.functions import drop_final_newline
from orbweave.operators.visits import new_friend_visits
from orbweave.sources import friend_lines as fl
from orbweave.streaming.io import read_batches, read_last_batch, start, write_batch

def start_popular_people(
    friends: DataFrame, profiles: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the set of ids whose out-degree is above friendship rows per profile.

    Out-degrees are a stateful count in complete mode, so every batch sees all
    current degrees straight from the state store (one row per person) and
    rewrites the full set: a rise of the average can drop people who did not
    change. Nothing written earlier is read back.
    """
    degrees = friends.groupBy("person_id").agg(F.count(F.lit(1)).alias("out_degree"))
    n_profiles = profiles.count()

    def refresh(current: DataFrame, batch_id: int) -> None:
        current = current.persist()  # it is read twice, and its state must be computed once
        total = current.agg(F.coalesce(F.sum("out_degree"), F.lit(0)).alias("n_edges"))
        if n_profiles > 0:
            threshold = total.select(F.call_function("div", F.col("n_edges"), F.lit(n_profiles)).alias("threshold"))
            popular = current.crossJoin(F.broadcast(threshold)).where(F.col("out_degree") > F.col("threshold"))
        else:
            popular = current.where(F.lit(False))
        try:
            write_batch(popular.select("person_id"), out_dir, batch_id)
        finally:
            current.unpersist()

    return start(degrees, checkpoint, "complete", refresh, trigger=trigger)


def popular_people_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_last_batch(spark, out_dir, "person_id bigint")


def export_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Export files landing in a folder as ``file, line_no, line``; each file is read whole once."""
    raw = spark.readStream.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"), "value"
    )
    body = drop_final_newline("value")
    return raw.select("file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def start_friend_line_ingest(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Type every arriving data line into ``{out}/friends`` and also quarantine bad ones in ``{out}/rejected``.

    The typed table keeps malformed lines with their unparseable fields null,
    so it equals the batch typing; the quarantine says why each one failed.
    """
    friends_dir, rejected_dir = f"{out_dir}/friends", f"{out_dir}/rejected"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = fl.classify_friend_lines(batch).cache()
        try:
            write_batch(fl.parse_friend_lines(classified.select("file", "line_no", "line")), friends_dir, batch_id)
            write_batch(
                classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason"),
                rejected_dir,
                batch_id,
            )
        finally:
            classified.unpersist()

    return start(lines, checkpoint, "append", ingest, trigger=trigger)


FRIEND_ROW_SCHEMA = (
    "file string, line_no int, friend_rel bigint, person_id bigint, my_friend bigint, since date, description string"
)


def ingested_friends_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/friends", FRIEND_ROW_SCHEMA).drop("batch_id")


def rejected_lines_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejected", "file string, line_no int, line string, reason string").drop("batch_id")


NEW_FRIENDS = "friend_rel bigint, person_id bigint, my_friend bigint, since date"
VISITS = "access_id bigint, by_who bigint, what_page bigint, access_time timestamp_ntz"
NEW_FRIEND_VISITS = "friend_rel bigint, access_id bigint, person_id bigint, my_friend bigint, since date, access_time timestamp_ntz, days_after int"


def start_new_friend_visits(
    friends: DataFrame, access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, days: int = 30
) -> StreamingQuery:
    """Append each visit to a new friend's page once, whichever of friendship and visit arrives first, however late.

    As no row is ever too late, both sides are kept, as tables under ``out_dir``. New rows of one side meet all of the
    other; of earlier batches only dates that can match are read. Each table gets a batch once, so a restart repeats nothing.
    """
    sides = {"friend": friends.select("friend_rel", "person_id", "my_friend", "since"), "visit": access.select("access_id", "by_who", "what_page", "access_time")}
    declared, visited = (side.dropna().select(F.struct("*").alias(name)) for name, side in sides.items())

    def match(batch: DataFrame, batch_id: int) -> None:
        def kept(name: str, schema: str, earlier: bool) -> DataFrame:
            stored = read_batches(batch.sparkSession, f"{out_dir}/{name}", schema)
            return stored.where(F.col("batch_id") < batch_id if earlier else F.col("batch_id") == batch_id).drop("batch_id")

        write_batch(batch.where("friend is not null").select("friend.*"), f"{out_dir}/friends", batch_id)
        visits = batch.where("visit is not null").select("visit.*").dropDuplicates(["access_id"])
        if batch_id:
            first, last = visits.agg(F.min("access_time"), F.max("access_time")).first()
            seen = kept("visits", VISITS, True).where(F.col("access_time").between(F.lit(first), F.lit(last)))
            visits = visits.join(seen, "access_id", "left_anti")
        write_batch(visits, f"{out_dir}/visits", batch_id)

        new_friends, new_visits = kept("friends", NEW_FRIENDS, False), kept("visits", VISITS, False)
        matches = new_friend_visits(new_friends, new_visits, days)
        if batch_id:
            since, until = new_friends.agg(F.min("since"), F.date_add(F.max("since"), days + 1)).first()
            old_visits = kept("visits", VISITS, True).where((F.col("access_time") >= F.lit(since)) & (F.col("access_time") < F.lit(until)))
            since, until = new_visits.agg(F.date_sub(F.to_date(F.min("access_time")), days), F.to_date(F.max("access_time"))).first()
            old_friends = kept("friends", NEW_FRIENDS, True).where(F.col("since").between(F.lit(since), F.lit(until)))
            matches = matches.unionByName(new_friend_visits(new_friends, old_visits, days)).unionByName(new_friend_visits(old_friends, new_visits, days))
        write_batch(matches, f"{out_dir}/matches", batch_id)

    return start(declared.unionByName(visited, allowMissingColumns=True), checkpoint, "append", match, trigger=trigger)


def new_friend_visits_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/matches", NEW_FRIEND_VISITS).drop("batch_id")
