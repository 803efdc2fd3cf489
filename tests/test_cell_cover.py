"""The cells that spare points their boundary tests, against plain geometry."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from conftest import data_dir
from tierline.operators import geocode as G
from tierline.plans import collection
from tierline.sources.tables import Tables

# made up: two squares that share a border, a triangle across both, a far square with a corner cut off
RINGS = {
    1: [(104.0, 12.0), (105.0, 12.0), (105.0, 13.0), (104.0, 13.0), (104.0, 12.0)],
    2: [(105.0, 12.0), (106.0, 12.0), (106.0, 13.0), (105.0, 13.0), (105.0, 12.0)],
    3: [(104.5, 12.2), (105.7, 12.3), (105.1, 12.9), (104.5, 12.2)],
    4: [(107.0, 15.0), (107.9, 15.0), (107.9, 15.6), (107.4, 15.9), (107.0, 15.9), (107.0, 15.0)],
}


def holds(ring, x, y) -> bool:
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def areas(spark):
    rows = [(i, f"P{i}", f"D{i}", f"C{i}", [{"x": x, "y": y} for x, y in ring]) for i, ring in RINGS.items()]
    return spark.createDataFrame(rows, "area_id LONG, province STRING, district STRING, commune STRING, ring ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")


def points() -> list[tuple[float, float]]:
    rng = random.Random(2)
    near = [(12 + rng.randrange(-4, 20) / 16, 104 + rng.randrange(-4, 36) / 16) for _ in range(300)]  # on cell borders
    near += [(rng.uniform(11.8, 13.2), rng.uniform(103.8, 106.2)) for _ in range(700)]
    near += [(rng.uniform(14.9, 16.0), rng.uniform(106.9, 108.0)) for _ in range(300)]
    return sorted(set(near))


def test_cells_of_the_cover_lie_in_the_areas_that_hold_their_points(spark):
    cell = 1 / 16
    cover = {(r.gx, r.gy): (r.area_id, r.n_areas) for r in G.cell_cover(areas(spark).select("area_id", "ring"), cell).collect()}
    settled = 0
    for lat, lon in points():
        around = [i for i, ring in RINGS.items() if holds(ring, lon, lat)]
        known = cover.get((math.floor(lon / cell), math.floor(lat / cell)))
        if known:
            assert known == (min(around), len(around)), (lat, lon)
            settled += 1
    assert settled > 500


def test_containing_area_wins_with_and_without_the_cover(spark):
    pts = spark.createDataFrame(points(), "lat DOUBLE, lon DOUBLE")
    polygon = {(r.lat, r.lon): r.address for r in G.geocode_polygon(pts, areas(spark)).collect()}
    nearest = {(r.lat, r.lon): r.address for r in G.geocode_nearest(pts, areas(spark), max_distance=9.0).collect()}
    centres = {r.area_id: (r.cx, r.cy) for r in G.boundary_dim(areas(spark)).collect()}
    assert len(polygon) == len(nearest) == len(points())
    for lat, lon in points():
        around = [i for i, ring in RINGS.items() if holds(ring, lon, lat)]
        if around:
            assert polygon[lat, lon] == f"D{min(around)}, P{min(around)}"
        by_distance = sorted(centres, key=lambda i: (math.hypot(lon - centres[i][0], lat - centres[i][1]), i))
        best = next((i for i in by_distance if i in around), by_distance[0])
        assert nearest[lat, lon] == f"C{best}, D{best}, P{best}"


def test_most_points_need_no_boundary(spark, root):
    t = Tables(spark, root)
    pts = G.distinct_points(t.geo_points).where(G.in_box(F.col("lat"), F.col("lon")))
    placed = G._covered(pts, t.admin_areas.select("area_id", "ring"), G.DEFAULT_CELL)
    assert placed.where("area_id is not null").count() > 0.6 * placed.count()


def test_range_collection_reads_each_log_once(spark, tmp_path, monkeypatch):
    reads = []
    checkpointed = collection.checkpointed
    monkeypatch.setattr(collection, "checkpointed", lambda df: reads.append(df) or checkpointed(df))
    written = {}
    monkeypatch.setattr(collection, "write_date_partitions",
                        lambda df, path, *a, **k: written.update({path.rsplit("/", 1)[1]: df}))
    monkeypatch.setattr(collection, "extracts_from_store", lambda *a: None)
    collection.collect_extracts(spark, data_dir("sf0.001"), "2026-03-26", "2026-03-28", str(tmp_path))
    # what is written comes from the four checkpoints, so no log is scanned by the writes
    assert len(reads) == 4 and len(written) == 11
    assert all("parquet" not in df._jdf.queryExecution().optimizedPlan().toString().lower() for df in written.values())
