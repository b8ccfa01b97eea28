"""Dense regions against a plain search over all pairs of points."""

import numpy as np
import pytest

from orbweave.operators import dense_regions as dr
from orbweave.schemas import POINTS


def plain(points, near, share):
    """(x, y, dense, region_x, region_y) of each point, from all distances."""
    d2 = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    close = d2 <= near**2
    dense = close.sum(axis=1) * share >= len(points)
    name = {}
    for i in np.lexsort((points[:, 1], points[:, 0])):  # the first point met of a region names it
        if not dense[i] or i in name:
            continue
        open_points = [i]
        name[i] = tuple(points[i])
        while open_points:
            for j in np.flatnonzero(close[open_points.pop()] & dense):
                if j not in name:
                    name[j] = tuple(points[i])
                    open_points.append(j)
    rows = []
    for i, (x, y) in enumerate(points.tolist()):
        around = [(d2[i, j], *points[j], j) for j in np.flatnonzero(close[i] & dense)]
        region = name[min(around)[3]] if around else (None, None)
        rows.append((x, y, bool(dense[i]), *region))
    return rows


def order(rows):
    return sorted(tuple(-(10**9) if v is None else int(v) for v in r) for r in rows)


@pytest.mark.parametrize("near, share", [(50, 60), (7, 300), (1, 400)])
def test_equal_to_all_pairs(spark, near, share):
    rng = np.random.default_rng(near)
    angle = rng.uniform(0, 2 * np.pi, 500)
    ring = np.stack((700 * np.cos(angle), 700 * np.sin(angle)), axis=1)  # crosses tiles and zero
    blobs = rng.normal(0, 3 * near, (500, 2)) + rng.integers(0, 3, (500, 1)) * 520
    points = np.concatenate((ring, blobs, rng.integers(-1500, 1500, (300, 2)), [[300_000, -250_000]])).round().astype(np.int64)
    points = np.concatenate((points, np.repeat(points[600:601], 40, axis=0), points[:30]))
    got = dr.dense_regions(spark.createDataFrame(points.tolist(), POINTS).repartition(4), near, share).collect()
    want = plain(points, near, share)
    assert order(got) == order(want)
    assert len({r[2] for r in want}) == 2


def test_chain_at_the_exact_distance_and_ties(spark):
    chain = [(0, 0)] * 5 + [(30, 40)] * 5 + [(60, 80)] * 5 + [(111, 80)] * 6  # steps of 50, 50 and 51
    sides = [(410, 0)] * 4 + [(450, 0)] * 2 + [(550, 0)] * 2 + [(590, 0)] * 4 + [(500, 0)]  # the last is 50 from both sides
    found = dr.dense_regions(spark.createDataFrame(chain + sides, POINTS), near=50, share=6)
    got = {(r.x, r.y): (r.dense, r.region_x, r.region_y) for r in found.collect()}
    assert [got[p] for p in ((0, 0), (30, 40), (60, 80), (111, 80))] == [(True, 0, 0)] * 3 + [(True, 111, 80)]
    assert [got[p] for p in ((450, 0), (550, 0), (500, 0))] == [(True, 410, 0), (True, 550, 0), (False, 410, 0)]


def test_no_points(spark):
    assert dr.dense_regions(spark.createDataFrame([], POINTS)).count() == 0


def test_ranges_are_counted_by_place_or_by_search(monkeypatch):
    rng = np.random.default_rng(3)
    places = np.unique(rng.integers(0, dr.TILE, (4000, 2)), axis=0)
    table = dr.pa.table({"x": places[:, 0], "y": places[:, 1], "n": rng.integers(0, 4, len(places)), "own": np.ones(len(places), dtype=bool)})
    key, found = (dr.pa.scalar(0), dr.pa.scalar(0)), []
    for limit in (dr.PLACES, 0):
        monkeypatch.setattr(dr, "PLACES", limit)
        tile = dr._Tile.of(50, key, table, "n")
        assert tile.by_place == (limit > 0)
        found.append([tile.between(tile.x + dx, tile.y - reach, tile.y + reach) for dx, reach in tile.columns(-50)])
    assert np.array_equal(*found)
