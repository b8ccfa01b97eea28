"""Candidate pairs from shared keys, checked without ever listing all pairs of a group.

Items that share a key may be similar. A group of m near copies has m * m / 2 such pairs, but m - 1 verified ones
connect it. So items first meet one anchor in their smallest and their largest group only, then those still apart meet
eight more. All pairs of a key whose members are in different components even then are compared, which keeps the result
equal to that of all pairs. Where groups are small, this last round comes at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from orbweave.llm.frames import id_filter, may_contain
from orbweave.operators.components import components
from orbweave.sinks.work import remove, save, save_at

#: Anchors of a key that its members meet in each round; 0: all members.
ROUNDS = (1, 8, 0)
#: Members of a key, as its members see it on average, up to which all pairs are compared without anchors.
SMALL_GROUP = 4
#: Sets with more members than `LARGE` have further parity bits: in 512 bits, large sets all look alike.
PARITY_WORDS, FINE_WORDS, LARGE = 8, 64, 800
#: Keys of an item, the smallest ones, that tell whether a pair meets at a smaller key as well.
FIRST_KEYS = 16
#: Pairs of ids that are sent to all tasks at most, 16 MB; more are joined by a shuffle.
SENT_PAIRS = 1_000_000


def _odd(members: np.ndarray, words: int) -> np.ndarray:
    counts = np.bincount((members & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def parity(members: np.ndarray) -> np.ndarray:
    """512 bits: how many hashes fall on each, odd or even. Two sets differ in at least as many members as in bits.

    For a large set, 4096 bits of the same kind follow.
    """
    coarse = _odd(members, PARITY_WORDS)
    return np.append(coarse, _odd(members, FINE_WORDS)) if len(members) > LARGE else coarse


def one_of_each(contents: DataFrame) -> DataFrame:
    """One row for each id; rows with the same id are equal."""
    return contents.groupBy("id").agg(*(F.first(c).alias(c) for c in contents.columns if c != "id"))


def colliding(lists: DataFrame, item: str) -> DataFrame:
    """The distinct postings (key and the other columns of `lists`) whose key belongs to more than one `item`.

    `lists` is a saved table with an array column `keys`. Most keys belong to one item only. A filter of fixed size drops
    nearly all of these where they are, so that only keys are shuffled in full, once.
    """
    shared = lists.select(F.explode("keys").alias("key"), item).groupBy("key").agg(F.min(item).alias("least"), F.max(item).alias("most"))
    shared = save(shared.where("least <> most").select("key"), "shared-keys")
    wanted = lists.sparkSession.sparkContext.broadcast(id_filter(shared.withColumnRenamed("key", "id")))
    rest = [field for field in lists.schema.fields if field.name != "keys"]
    names = [field.name for field in rest]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner = batch.column("keys").flatten(), pc.list_parent_indices(batch.column("keys"))
            hit = pa.array(may_contain(wanted.value, keys.to_numpy(zero_copy_only=False)))
            kept = owner.filter(hit)
            yield pa.RecordBatch.from_arrays([keys.filter(hit), *(batch.column(c).take(kept) for c in names)], ["key", *names])

    schema = T.StructType([T.StructField("key", T.LongType()), *rest])
    return lists.mapInArrow(pick, schema).join(shared, "key").distinct()


def _allowed(percent: int) -> Column:
    """Whether sizes and parity bits of two items allow a Jaccard similarity of `percent` / 100: always for similar ones."""
    differing = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)))
    close = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    most = (100 - percent) * (F.col("size") + F.col("other_size"))
    fine = (F.slice(c, PARITY_WORDS + 1, FINE_WORDS) for c in ("parity", "other_parity"))
    in_fine = F.aggregate(F.zip_with(*fine, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), add)
    large = F.least("size", "other_size") > LARGE
    return close & ((100 + percent) * differing <= most) & (~large | ((100 + percent) * in_fine <= most))


def _with_contents(pairs: DataFrame, content: DataFrame) -> DataFrame:
    """Saved pairs as rows (a, b, left, right). Contents are far larger than pairs, so the pairs travel to them while they are few."""
    first = pairs.select("a").distinct()
    if pairs.count() <= SENT_PAIRS:
        pairs, first = F.broadcast(pairs), F.broadcast(first)
    right = content.select(F.col("id").alias("b"), F.col("content").alias("right"))
    left = content.select(F.col("id").alias("a"), F.col("content").alias("left")).join(first, "a", "left_semi")
    return right.join(pairs, "b").join(left, "a").select("a", "b", "left", "right")


def _anchors(apart: DataFrame, count: int, turn: int) -> DataFrame:
    """Up to `count` pseudo-random members of each key's main part, others in each turn."""
    ranks = [F.xxhash64("id", F.lit(turn), F.lit(i)) for i in range(count)]
    inside = apart.where("part = main")
    least = inside.groupBy("key").agg(*(F.min(rank).alias(f"least_{i}") for i, rank in enumerate(ranks)))
    return inside.join(least, "key").where(reduce(or_, (rank == F.col(f"least_{i}") for i, rank in enumerate(ranks))))


def _outer_groups(items: DataFrame) -> DataFrame:
    """Each item in its smallest and its largest group only: one leads to its few near copies, the other joins many at once."""
    group = F.struct("n", "key", "main")
    own = (F.first(c).alias(c) for c in ("part", "size", "parity"))
    found = items.groupBy("id").agg(*own, F.array_distinct(F.array(F.min(group), F.max(group))).alias("groups"))
    return found.select("id", "part", "size", "parity", F.inline("groups"))


def _with_first_keys(items: DataFrame) -> DataFrame:
    """The items (key, id, ...) with the smallest keys of each id as `first_keys`."""
    return items.join(items.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("key")), 1, FIRST_KEYS).alias("first_keys")), "id")


def _possible(asking: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a key's items that lie in different parts and may be similar.

    Near copies share many keys. Where items have first keys, a pair leaves the join only at a key below which these
    have none in common: always at the smallest key that the two share, and rarely at another.
    """
    compared = [c for c in ("id", "part", "size", "parity", "first_keys") if c in others.columns]
    wanted = F.expr("part <> other_part and (other_part = main or id < other_id)") & _allowed(percent)
    if "first_keys" in compared:
        wanted &= F.coalesce(F.array_min(F.array_intersect("first_keys", "other_first_keys")), "key") >= F.col("key")
    met = asking.join(others.select("key", *(F.col(c).alias(f"other_{c}") for c in compared)), "key").where(wanted)
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))


def connect(
    members: DataFrame,
    contents: Callable[[DataFrame], DataFrame],
    similar: Callable[[DataFrame], DataFrame],
    percent: int,
) -> DataFrame:
    """Components (id, root) of the items that are linked within the groups of `members` (key, id, size, parity).

    Only pairs whose size and parity bits allow a link leave the join of a group; the bits are compared within it.
    `contents` gives a saved table (id, content) with at least the ids of a table; `similar` turns rows
    (a, b, left, right), with the contents of a and b, into (a, b, linked).
    """
    spark = members.sparkSession
    members, path = save_at(members, "members")
    tested, found, content = None, None, None
    for turn, anchors in enumerate(ROUNDS):
        labelled = members.withColumn("part", F.col("id"))
        if found is not None:
            labelled = members.join(found, "id", "left").withColumn("part", F.coalesce("root", "id")).drop("root")
        parts = labelled.groupBy("key", "part").agg(F.count("*").alias("n"))
        main = parts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"))
        main = main.where("parts > 1").select("key", "n", F.col("main.part").alias("main"))
        # keys whose members are all connected by now are left out for good
        earlier = path
        apart, path = save_at(labelled.join(main, "key"), "apart")
        remove(spark, earlier)
        members = apart.drop("part", "main", "n")
        rows, met = apart.agg(F.count("*"), F.sum("n")).first()
        if rows == 0 or met <= SMALL_GROUP * rows:
            anchors = 0
        if anchors:
            asking, others = _outer_groups(apart.where("part <> main")), _anchors(apart, anchors, turn)
        else:
            earlier = path
            others, path = save_at(_with_first_keys(apart), "apart")
            remove(spark, earlier)
            asking = others.where("part <> main")
        pairs = _possible(asking, others, percent).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = save(pairs, "possible")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if content is None:
            content = contents(wanted)
        else:
            wanted = save(wanted.join(content, "id", "left_anti"), "wanted")
            if not wanted.isEmpty():
                content = content.unionByName(contents(wanted))
        checked = save(similar(_with_contents(pairs, content)), "pairs")
        links = checked.where("linked").select("a", "b")
        if found is None:
            found = components(links)
        elif not links.isEmpty():
            found = components(links.unionByName(found.select(F.col("root").alias("a"), F.col("id").alias("b"))))
        tested = checked.select("a", "b") if tested is None else tested.unionByName(checked.select("a", "b"))
        if not anchors:
            break
    remove(spark, path)
    return found
