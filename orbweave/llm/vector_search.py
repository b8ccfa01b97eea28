"""Approximate nearest neighbours: a layered small-world graph for each shard, searched in blocks of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orbweave.sinks.work import save

#: Distinct vectors of a shard on average, and queries that are searched together.
SHARD_VECTORS, BLOCK_QUERIES = 16_000, 2048
#: Links of a node: chosen ones, and at most with those that others chose. Each layer has a sixteenth of the nodes below.
LINKS, MOST_LINKS, LAYER = 16, 32, 16
#: Near nodes from which links are chosen, and best nodes that a search keeps.
CANDIDATES, BEAM = 48, 192


def _neighbours(points: np.ndarray) -> np.ndarray:
    """Links of each point, -1 where it has fewer: near points that aren't nearer to one another than to it."""
    n = len(points)
    sources, targets, nearness = [], [], []
    count = min(CANDIDATES, n - 1)
    for start in range(0, n, 512) if count > 0 else ():
        own = points[start : start + 512]
        near = own @ points.T
        near[np.arange(len(own)), np.arange(start, start + len(own))] = -np.inf
        found = np.argpartition(-near, count - 1, axis=1)[:, :count]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
        to_own = np.take_along_axis(near, found, 1)
        between = np.einsum("ijd,ikd->ijk", points[found], points[found], optimize=True)
        chosen = np.zeros(found.shape, dtype=bool)
        for j in range(count):
            hidden = (chosen[:, :j] & (between[:, j, :j] > to_own[:, j, None])).any(axis=1)
            chosen[:, j] = ~hidden & (chosen.sum(axis=1) < LINKS)
        row, column = np.nonzero(chosen)
        sources.append(row + start)
        targets.append(found[row, column])
        nearness.append(to_own[row, column])
    links = np.full((n, MOST_LINKS), -1, dtype=np.int32)
    if sources:
        a, b, s = map(np.concatenate, (sources, targets, nearness))
        pairs, first = np.unique(np.concatenate((a * n + b, b * n + a)), return_index=True)
        a, b, s = pairs // n, pairs % n, np.concatenate((s, s))[first]
        order = np.lexsort((-s, a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        links[a[rank < MOST_LINKS], rank[rank < MOST_LINKS]] = b[rank < MOST_LINKS]
    return links


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Flat neighbour arrays by layer, the lowest and full one first; a layer holds the first nodes of the one below.

    The largest inner product is the nearest point once an extra coordinate has given all vectors the same length.
    """
    lengths = (vectors**2).sum(axis=1)
    points = np.concatenate((vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]), axis=1).astype(np.float32)
    sizes = [len(points)]
    while sizes[-1] > 4 * LAYER:
        sizes.append(sizes[-1] // LAYER)
    return [_neighbours(points[:size]) for size in sizes]


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The best nodes found for each query, best first, -1 where there are fewer."""
    found = np.broadcast_to(np.arange(len(layers[-1])), (len(queries), len(layers[-1])))
    for level in range(len(layers) - 1, -1, -1):
        found = _descend(vectors, layers[level], queries, found, beam if level == 0 else LAYER)
    return found


def _descend(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), dtype=bool)  # the last column stands for no node
    seen[:, -1] = True
    seen[rows, start] = True

    def nearness(nodes: np.ndarray) -> np.ndarray:
        return np.where(nodes < 0, -np.inf, np.einsum("qnd,qd->qn", vectors[nodes], queries))

    nodes, near = start, nearness(start)
    open_nodes = nodes >= 0
    while True:
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        nodes, near, open_nodes = (np.take_along_axis(x, order, 1) for x in (nodes, near, open_nodes))
        if not open_nodes.any():
            return nodes
        # the four best open nodes of each query are opened at once
        opened = np.argsort(~open_nodes, axis=1, kind="stable")[:, :4]
        at = np.where(np.take_along_axis(open_nodes, opened, 1), np.take_along_axis(nodes, opened, 1), -1)
        np.put_along_axis(open_nodes, opened, False, 1)
        new = np.sort(np.where(at[:, :, None] < 0, -1, links[at]).reshape(len(queries), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new = np.where(seen[rows, new], -1, new)
        seen[rows, new] = True
        nodes, near = np.concatenate((nodes, new), 1), np.concatenate((near, nearness(new)), 1)
        open_nodes = np.concatenate((open_nodes, new >= 0), 1)


def _distinct(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """Each different vector of a batch once, with the smallest ids that have it."""
    for batch in batches:
        groups: dict[bytes, list[int]] = {}
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
            if vec_id is None or values is None or None in values:
                continue
            vector = np.array(values, dtype=np.float64) + 0.0  # no negative zeros, so that equal vectors have equal bytes
            if vector.any() and np.isfinite(vector).all():
                groups.setdefault(vector.tobytes(), []).append(vec_id)
        ids = [sorted(found)[:keep] for found in groups.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(groups), pa.binary()), pa.array(ids, pa.list_(pa.int64()))], ["vector", "ids"])


def index(vectors: DataFrame, k: int) -> DataFrame:
    """The graph of each shard, one row: shard, vectors, ids (of each node) and layers.

    Equal vectors are one node, which keeps the k + 1 smallest of their ids: no result can have more of them.
    """
    nodes = vectors.select("vec_id", "embedding").mapInArrow(lambda batches: _distinct(batches, k + 1), "vector binary, ids array<long>")
    nodes = nodes.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
    nodes = save(nodes, "vectors")
    shards = 1 + nodes.count() // SHARD_VECTORS

    def graph(key: tuple, table: pa.Table) -> pa.Table:
        packed, ids = table.column("vector").to_pylist(), table.column("ids").to_pylist()
        # nodes in the order of a hash-like shuffle, so that each layer is a fair sample
        order = np.random.default_rng(len(packed)).permutation(np.argsort(np.array([i[0] for i in ids])))
        found = np.frombuffer(b"".join(packed[i] for i in order), np.float64).reshape(len(packed), -1)
        layers = [layer.tobytes() for layer in build(found)]
        columns = [pa.array([key[0].as_py()], pa.int64()), pa.array([found.tobytes()], pa.binary()), pa.array([[ids[i] for i in order]], pa.list_(pa.list_(pa.int64()))), pa.array([layers], pa.list_(pa.binary()))]
        return pa.Table.from_arrays(columns, names=["shard", "vectors", "ids", "layers"])

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return save(dealt.groupBy("shard").applyInArrow(graph, "shard long, vectors binary, ids array<array<long>>, layers array<binary>"), "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest found of `vectors` for each row of `queries`: query_id, rank from 1, vec_id and score.

    Both have vec_id and embedding. Nearness is the inner product in double precision; ties go to the smaller vec_id, and a
    row with the query's own id is no candidate. Vectors that are null, zero or hold null, NaN or infinite components take
    no part. Each shard's graph is searched for each block of queries, and the best of all shards stay.
    """
    graphs = index(vectors, k)
    asked = queries.select("vec_id", "embedding").mapInArrow(lambda batches: _distinct(batches, 1 << 62), "vector binary, ids array<long>")
    asked = save(asked.select(F.explode("ids").alias("query_id"), "vector").distinct(), "queries")
    blocks = 1 + asked.count() // BLOCK_QUERIES
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    packed = asked.groupBy(block.alias("block")).agg(F.collect_list(F.struct("query_id", "vector")).alias("asked"))
    tasks = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].as_py() for name in ("vectors", "ids", "layers", "asked")}
                ids = np.array([q["query_id"] for q in part["asked"]])
                wanted = np.frombuffer(b"".join(q["vector"] for q in part["asked"]), np.float64).reshape(len(ids), -1)
                nodes = np.frombuffer(part["vectors"], np.float64).reshape(-1, wanted.shape[1])
                layers = [np.frombuffer(layer, np.int32).reshape(-1, MOST_LINKS) for layer in part["layers"]]
                small = nodes.astype(np.float32)
                for start in range(0, len(ids), 256):
                    own = wanted[start : start + 256]
                    found = search(small, layers, own.astype(np.float32))
                    scores = np.where(found < 0, -np.inf, np.einsum("qnd,qd->qn", nodes[found], own))
                    rows = []
                    for query, members, near in zip(ids[start : start + 256].tolist(), found, scores):
                        order = np.argsort(-near, kind="stable")[: k + 1]
                        best = [(-near[i], vec_id) for i in order if members[i] >= 0 for vec_id in part["ids"][members[i]] if vec_id != query]
                        rows += [(query, vec_id, -score) for score, vec_id in sorted(best)[:k]]
                    columns = list(zip(*rows)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"]
                    )

    found = tasks.join(packed, "block").repartition("shard", "block").select("vectors", "ids", "layers", "asked").mapInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
