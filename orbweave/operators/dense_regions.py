"""Regions where points of the plane lie close together, of any shape and number.

Points have whole coordinates, so the points near one lie in 2 * near + 1 columns, a range of each. Running sums over the places
of a tile, column by column, count such a range in two look-ups however crowded it is. A tile holds each different point once, with its
number of repeats, and those just outside its border; its area bounds their number.

Dense points are joined by small cells, whose points are all near each other. So links run between cells, not between points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbweave.operators.components import components
from orbweave.sinks.work import save

#: Side of a tile; with its border, a tile has at most (TILE + 2 * near) ** 2 different points.
TILE = 512
#: Places of a tile for which running sums are kept, 128 MB at most; in larger ones, for a large `near`, points are searched.
PLACES = 1 << 24


@dataclass
class _Tile:
    """The own points of a tile (x, y), and all its points as sorted codes of column and row, with running sums of ``n``."""

    near: int
    x: np.ndarray
    y: np.ndarray
    left: int
    low: int
    codes: np.ndarray
    sums: np.ndarray
    by_place: bool = False

    @classmethod
    def of(cls, near: int, key: tuple, table: pa.Table, counted: str) -> _Tile:
        """``counted`` is the column to sum; points where it is 0 can't be found, but may be own ones."""
        x, y, n, own = (table.column(c).to_numpy() for c in ("x", "y", counted, "own"))
        tile = cls(near, x[own], y[own], key[0].as_py() * TILE - 2 * near, key[1].as_py() * TILE - 2 * near, x, n)
        held = n > 0
        codes = tile.code(x[held], y[held])
        order = np.argsort(codes)
        tile.codes, tile.sums = codes[order], np.concatenate(([0], np.cumsum(n[held][order])))
        places = (TILE + 4 * near + 1) ** 2
        if places <= PLACES:
            per_place = np.zeros(places + 1, dtype=np.int64)
            per_place[codes + 1] = n[held]
            tile.sums, tile.by_place = np.cumsum(per_place), True
        return tile

    def below(self, code: np.ndarray) -> np.ndarray:
        """The sum over the points with smaller codes."""
        return self.sums[code if self.by_place else np.searchsorted(self.codes, code)]

    def code(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x - self.left) * (TILE + 4 * self.near + 1) + y - self.low

    def between(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The sum over the points of column ``x`` from ``low`` to ``high``."""
        return self.below(self.code(x, high) + 1) - self.below(self.code(x, low))

    def columns(self, first: int) -> list[tuple[int, int]]:
        """Columns from ``first`` on that near points may lie in, and how far up and down."""
        return [(dx, math.isqrt(self.near**2 - dx**2)) for dx in range(first, self.near + 1)]


def _cell(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x << 32) + y


def _by_tile(points: DataFrame, near: int, apply: Callable[[tuple, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function to each tile's points and those up to ``near`` outside it; ``own`` tells them apart."""
    tiles = [F.array_distinct(F.array(*(F.floor((F.col(c) + d) / TILE) for d in (-near, 0, near)))) for c in "xy"]
    spread = points.withColumn("tile_x", F.explode(tiles[0])).withColumn("tile_y", F.explode(tiles[1]))
    own = (F.col("tile_x") == F.floor(F.col("x") / TILE)) & (F.col("tile_y") == F.floor(F.col("y") / TILE))
    return spread.withColumn("own", own).groupBy("tile_x", "tile_y").applyInArrow(apply, schema)


def _with_neighbours(distinct: DataFrame, near: int) -> DataFrame:
    """Each different point with ``around``, the number of rows near it, itself and repeats included."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        tile = _Tile.of(near, key, table, "n")
        around = np.zeros(len(tile.x), dtype=np.int64)
        for dx, reach in tile.columns(-near):
            around += tile.between(tile.x + dx, tile.y - reach, tile.y + reach)
        return pa.table({"x": tile.x, "y": tile.y, "around": around})

    return _by_tile(distinct, near, count, "x long, y long, around long")


def _cell_links(dense: DataFrame, near: int, side: int) -> DataFrame:
    """Pairs (a, b) of cells that hold dense points near each other; a cell is linked with itself."""

    def link(key: tuple, table: pa.Table) -> pa.Table:
        tile = _Tile.of(near, key, table, "is_dense")
        own_x, own_y = tile.x // side, tile.y // side
        cells, own = np.unique(_cell(own_x, own_y), return_inverse=True)
        far = near // side + 1  # linked cells are at most so many columns and rows of cells apart
        linked = np.zeros((len(cells), 2 * far + 1, 2 * far + 1), dtype=bool)
        linked[:, far, far] = True
        for dx, reach in tile.columns(0):
            x, low, high = tile.x + dx, tile.y - reach, tile.y + reach
            for step in range(2 * reach // side + 2):
                row = low // side + step
                start, end = np.maximum(low, row * side), np.minimum(high, (row + 1) * side - 1)
                inside = np.flatnonzero(start <= end)
                hit = inside[tile.between(x[inside], start[inside], end[inside]) > 0]
                linked[own[hit], x[hit] // side - own_x[hit] + far, row[hit] - own_y[hit] + far] = True
        cell, right, up = np.nonzero(linked)
        a = cells[cell]
        b = a + _cell(right - far, up - far)
        return pa.table({"a": a, "b": b})

    return _by_tile(dense, near, link, "a long, b long")


def _nearest_dense(marked: DataFrame, near: int) -> DataFrame:
    """Each point near a dense one with the nearest of these (to_x, to_y), ties to the smaller x, then y."""

    def find(key: tuple, table: pa.Table) -> pa.Table:
        tile = _Tile.of(near, key, table, "is_dense")
        best = np.full(len(tile.x), near**2 + 1)
        to_x, to_y = np.zeros_like(tile.x), np.zeros_like(tile.y)
        for dx, _ in tile.columns(-near) if len(tile.codes) else ():
            column = tile.code(tile.x + dx, tile.y)
            after = np.searchsorted(tile.codes, column)
            for place in (after - 1, after):  # the next one below, then the next one above or level
                distance = tile.codes[np.clip(place, 0, len(tile.codes) - 1)] - column
                # codes further away than `near` lie in another column or too far up or down
                square = np.where((place >= 0) & (place < len(tile.codes)) & (np.abs(distance) <= near), distance**2 + dx**2, near**2 + 1)
                better = square < best
                best[better], to_x[better], to_y[better] = square[better], (tile.x + dx)[better], (tile.y + distance)[better]
        near_one = best <= near**2
        return pa.table({"x": tile.x[near_one], "y": tile.y[near_one], "to_x": to_x[near_one], "to_y": to_y[near_one]})

    return _by_tile(marked, near, find, "x long, y long, to_x long, to_y long")


def dense_regions(points: DataFrame, near: int = 50, share: int = 2000) -> DataFrame:
    """Every row of ``points`` (x, y: whole numbers, never null) with ``dense, region_x, region_y``.

    A point is dense when at least one in ``share`` of all rows lies at most ``near`` away, itself and repeats included. Dense
    points near each other are in one region, and so are those joined by a chain of such pairs. Another point belongs to the
    region of the nearest dense point that is near, ties to the smaller x, then y. The region's name is its dense point with
    the smallest x, then y; it is null for scattered points. Repeated rows are repeated in the result.
    """
    distinct = save(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")), "distinct-points")
    total = distinct.agg(F.sum("n")).first()[0] or 0
    marked = save(_with_neighbours(distinct, near).select("x", "y", (F.col("around") * share >= total).cast("long").alias("is_dense")), "dense-points")
    dense = marked.where("is_dense = 1")
    side = math.isqrt(near**2 // 2) + 1  # points of one cell differ by at most near / sqrt(2) in x and in y
    links = save(_cell_links(dense, near, side).distinct(), "cell-links")
    roots = links.where("a = b").select(F.col("a").alias("id")).join(components(links), "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    cell = F.shiftleft(F.floor(F.col("x") / side), 32) + F.floor(F.col("y") / side)
    rooted = save(dense.withColumn("id", cell).join(roots, "id").select("x", "y", "root"), "rooted")
    names = rooted.groupBy("root").agg(F.min(F.struct("x", "y")).alias("name"))
    regions = rooted.join(names, "root").select(F.col("x").alias("to_x"), F.col("y").alias("to_y"), F.col("name.x").alias("region_x"), F.col("name.y").alias("region_y"))
    placed = _nearest_dense(marked, near).join(regions, ["to_x", "to_y"]).select("x", "y", "region_x", "region_y")
    described = marked.join(placed, ["x", "y"], "left").select("x", "y", (F.col("is_dense") == 1).alias("dense"), "region_x", "region_y")
    return points.select("x", "y").join(described, ["x", "y"])
