"""Streaming reports over an access log that arrives in any order and batch split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbweave.operators.social import DEFAULT_CUTOFF, DEFAULT_TOP_K, cutoff_literal
from orbweave.operators.visits import daily_visits, visitor_sessions
from orbweave.streaming.io import UpsertLog, read_batches, read_last_batch, start, write_batch

PAGE_COUNT_SCHEMA = "what_page bigint, n_accesses bigint, last_access timestamp_ntz"


def page_count_log(out_dir: str, compact_every: int = 64) -> UpsertLog:
    return UpsertLog(out_dir, ["what_page"], PAGE_COUNT_SCHEMA, compact_every)


def start_page_counts(
    access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 64
) -> StreamingQuery:
    """Running accesses and latest access time per page (null page as one group).

    The state store holds one row per page; each batch writes only the pages it
    changed, as an upsert log.
    """
    counts = access.groupBy("what_page").agg(
        F.count(F.lit(1)).alias("n_accesses"), F.max("access_time").alias("last_access")
    )
    return start(counts, checkpoint, "update", page_count_log(out_dir, compact_every).write, trigger=trigger)


def page_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return page_count_log(out_dir).read(spark)


TOP_SCHEMA = "what_page bigint, n_accesses bigint"
TOP_LIST_SCHEMA = "what_page bigint, name string, nationality string, n_accesses bigint"


def _rank_top(candidates: DataFrame, k: int) -> DataFrame:
    return candidates.orderBy(F.desc("n_accesses"), F.asc_nulls_last("what_page")).limit(k)


def start_top_pages(
    access: DataFrame, profiles: DataFrame, out_dir: str, checkpoint: str, k: int = DEFAULT_TOP_K, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the k most visited pages, with owners, refreshed after every batch.

    Counts only grow, so a page outside the previous top k that did not change
    in this batch cannot enter it: the new top k is taken from the pages this
    batch changed plus the previous top k. Each batch therefore touches only
    its own changes and k stored rows, never the whole count table.
    """
    counts = access.groupBy("what_page").agg(F.count(F.lit(1)).alias("n_accesses"))
    owners = profiles.select("person_id", "name", "nationality")
    groups_dir, list_dir = f"{out_dir}/groups", f"{out_dir}/list"

    def refresh(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()  # it is read twice, and its state must be computed once
        previous = read_last_batch(spark, groups_dir, TOP_SCHEMA, before=batch_id)
        kept = previous.join(changed.select("what_page"), previous["what_page"].eqNullSafe(changed["what_page"]), "left_anti")
        top = _rank_top(changed.select("what_page", "n_accesses").unionByName(kept), k).cache()
        try:
            write_batch(top, groups_dir, batch_id)
            joined = F.broadcast(top).join(owners, F.col("what_page") == F.col("person_id")).select(
                "what_page", "name", "nationality", "n_accesses"
            )
            write_batch(joined, list_dir, batch_id)
        finally:
            top.unpersist()
            changed.unpersist()

    return start(counts, checkpoint, "update", refresh, trigger=trigger)


def top_pages_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_last_batch(spark, f"{out_dir}/list", TOP_LIST_SCHEMA)


LAST_ACCESS_SCHEMA = "by_who bigint, last_access timestamp_ntz, n_accesses bigint"


def last_access_log(out_dir: str, compact_every: int = 64) -> UpsertLog:
    return UpsertLog(out_dir, ["by_who"], LAST_ACCESS_SCHEMA, compact_every)


def start_last_access(
    access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 64
) -> StreamingQuery:
    """Upsert each visitor's latest access time and access count after every batch."""
    per_visitor = access.where(F.col("by_who").isNotNull()).groupBy("by_who").agg(
        F.max("access_time").alias("last_access"), F.count(F.lit(1)).alias("n_accesses")
    )
    return start(per_visitor, checkpoint, "update", last_access_log(out_dir, compact_every).write, trigger=trigger)


def last_access_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return last_access_log(out_dir).read(spark)


def start_active_visitors(
    access: DataFrame, out_dir: str, checkpoint: str, cutoff: str = DEFAULT_CUTOFF, trigger: dict | None = None
) -> StreamingQuery:
    """Append each visitor at its first access at or after the cutoff.

    A keyed aggregation (not a de-duplication) so that a hot visitor's rows are
    combined map-side before the shuffle. Each key records the first and last
    micro-batch timestamps it was seen in; a key is written in the batch where
    the two are equal, that is where it first appears.
    """
    active = (
        access.where(F.col("by_who").isNotNull() & (F.col("access_time") >= cutoff_literal(cutoff)))
        .select("by_who", F.current_timestamp().alias("seen"))
        .groupBy("by_who")
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )

    def emit_new(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where(F.col("first_seen") == F.col("last_seen")).select("by_who"), out_dir, batch_id)

    return start(active, checkpoint, "update", emit_new, trigger=trigger)


def inactive_profiles_result(spark: SparkSession, profiles: DataFrame, out_dir: str) -> DataFrame:
    """Profiles not yet seen active; someone once active never returns to the list.

    The anti join ignores a visitor written twice, so the list is exact even if
    two batches ever shared a timestamp.
    """
    active = read_batches(spark, out_dir, "by_who bigint").select("by_who")
    return profiles.select("person_id", "name").join(active, F.col("person_id") == F.col("by_who"), "left_anti")


def start_dedup_access(access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass every access on once: the first row of each ``access_id`` goes to a Parquet table.

    The file sink commits each batch atomically through its own log, so a
    restart never emits a copy twice. Streaming de-duplication shuffles rows by
    key without a map-side combine; that is the price of its exactly-once
    output.
    """
    return start(access.dropDuplicates(["access_id"]), checkpoint, "append", path=out_dir, trigger=trigger)


def dedup_access_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


DAILY_SCHEMA = "day date, what_page bigint, by_who bigint, n bigint"


def daily_visit_log(out_dir: str, compact_every: int = 64) -> UpsertLog:
    return UpsertLog(out_dir, ["day", "what_page", "by_who"], DAILY_SCHEMA, compact_every)


def start_daily_page_visits(
    access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 64
) -> StreamingQuery:
    """Per day of access time, page and visitor: a running row count, late rows updating past days.

    Keeping the visitor in the key makes distinct visitors countable from the
    state without a second stateful step; the per-page totals are derived on read.
    """
    keyed = access.where(F.col("access_time").isNotNull() & F.col("what_page").isNotNull()).select(
        F.to_date("access_time").alias("day"), "what_page", "by_who"
    )
    counts = keyed.groupBy("day", "what_page", "by_who").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, checkpoint, "update", daily_visit_log(out_dir, compact_every).write, trigger=trigger)


def daily_page_visits_result(spark: SparkSession, out_dir: str) -> DataFrame:
    triples = daily_visit_log(out_dir).read(spark)
    return triples.groupBy("day", "what_page").agg(
        F.sum("n").cast("bigint").alias("n_accesses"), F.count("by_who").alias("n_visitors")
    )


ACCESS_KEY_SCHEMA = "by_who bigint, what_page bigint, access_id bigint, n bigint"


def access_key_log(out_dir: str, compact_every: int = 64) -> UpsertLog:
    return UpsertLog(out_dir, ["by_who", "what_page", "access_id"], ACCESS_KEY_SCHEMA, compact_every)


def start_access_counts(
    access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 64
) -> StreamingQuery:
    """Running rows per (visitor, page, access id); totals and distinct counts are derived on read."""
    counts = (
        access.where(F.col("by_who").isNotNull())
        .groupBy("by_who", "what_page", "access_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return start(counts, checkpoint, "update", access_key_log(out_dir, compact_every).write, trigger=trigger)


def access_counts_result(spark: SparkSession, profiles: DataFrame, out_dir: str) -> DataFrame:
    keys = access_key_log(out_dir).read(spark)
    per_page = keys.groupBy("by_who", "what_page").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("records"))
    per_visitor = per_page.groupBy("by_who").agg(
        F.sum("n").cast("bigint").alias("total_accesses"),
        F.sum("records").cast("bigint").alias("distinct_records"),
        F.count("what_page").alias("distinct_pages"),
    )
    return profiles.select("person_id", "name").join(per_visitor, F.col("person_id") == F.col("by_who")).select(
        "person_id", "name", "total_accesses", "distinct_records", "distinct_pages"
    )


def start_windowed_page_visits(
    access: DataFrame,
    out_dir: str,
    checkpoint: str,
    window: str = "1 hour",
    delay: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly visit counts per page, appended once the watermark passes the window's end.

    Rows older than the watermark when they arrive are dropped; state for a
    window is released as soon as it is emitted. Watermarks need a zone-aware
    event time, so the zone-free access time is read as if it were UTC; windows
    therefore fall on wall-clock hours whatever the session time zone, and their
    bounds are turned back into zone-free times exactly.
    """
    epoch = "timestamp_ntz'1970-01-01 00:00:00'"

    def wall(bound: str) -> F.Column:
        return F.expr(f"{epoch} + make_dt_interval(0, 0, 0, unix_seconds({bound}))")

    counts = (
        access.where(F.col("access_time").isNotNull() & F.col("what_page").isNotNull())
        .withColumn("event_time", F.timestamp_seconds(F.unix_timestamp("access_time")))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window), "what_page")
        .agg(F.count(F.lit(1)).alias("n_accesses"))
        .select(
            wall("window.start").alias("window_start"),
            wall("window.end").alias("window_end"),
            "what_page",
            "n_accesses",
        )
    )
    return start(counts, checkpoint, "append", path=out_dir, trigger=trigger)


def windowed_page_visits_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


DAY_SCHEMA = "by_who bigint, day date, what_page bigint, first timestamp_ntz, last timestamp_ntz, n bigint"


def visitor_day_log(out_dir: str, compact_every: int = 64) -> UpsertLog:
    return UpsertLog(out_dir, ["by_who", "day", "what_page"], DAY_SCHEMA, compact_every)


def start_visitor_sessions(
    access: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 64
) -> StreamingQuery:
    """Keep each visitor's days up to date; sessions are put together from them on read.

    A late access changes one day. The sessions that it extends or joins are thereby replaced for every later reader,
    and no row is ever too late.
    """
    return start(daily_visits(access), checkpoint, "update", visitor_day_log(out_dir, compact_every).write, trigger=trigger)


def visitor_sessions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return visitor_sessions(visitor_day_log(out_dir).read(spark))
