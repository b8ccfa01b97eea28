"""Distributed union-find: connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orbweave.sinks.work import remove, save_at


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the least of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least member `root` of the component of each `id` that the links (a, b) touch.

    Links are undirected; links from a node to itself and repeated ones don't matter. Each step is a grouped
    minimum, which is combined before the shuffle, and a join that adaptive execution can split, so a node with
    a third of all links is no hot spot. The edges are saved after each round, in place of those before.
    """
    edges, path = save_at(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = _state(edges)
    while state[0]:
        earlier = path
        edges, path = save_at(_small_star(_large_star(edges)), "edges")
        remove(edges.sparkSession, earlier)
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
