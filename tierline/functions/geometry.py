"""Planar polygon expressions over rings stored as ``array<struct<x, y>>``.

Rings are closed (the last vertex repeats the first); x is longitude and y
latitude, distances are planar degrees.  Per-ring measures (area, centroid,
bounds) are higher-order functions over the small boundary table; the
per-point tests work on one edge per row (the boundary table exploded to
edges), so they compile to plain generated code on the large side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges(ring: Column) -> Column:
    """Array of edges ``struct(ax, ay, bx, by)`` of a closed ring."""
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.struct(
            F.element_at(ring, i)["x"].alias("ax"), F.element_at(ring, i)["y"].alias("ay"),
            F.element_at(ring, i + 1)["x"].alias("bx"), F.element_at(ring, i + 1)["y"].alias("by")))


def _safe_edges(ring: Column) -> Column:
    return F.when(F.size(ring) >= 2, _edges(ring)).otherwise(
        F.array().cast("array<struct<ax:double,ay:double,bx:double,by:double>>"))


def ring_area_centroid(ring: Column) -> Column:
    """``struct(signed_area, cx, cy)`` by the shoelace formula."""
    edges = _safe_edges(ring)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def step(acc, e):
        cross = e["ax"] * e["by"] - e["bx"] * e["ay"]
        return F.struct((acc["a"] + cross).alias("a"),
                        (acc["sx"] + (e["ax"] + e["bx"]) * cross).alias("sx"),
                        (acc["sy"] + (e["ay"] + e["by"]) * cross).alias("sy"))

    s = F.aggregate(edges, zero, step)
    area = s["a"] / 2
    return F.struct(area.alias("signed_area"),
                    F.try_divide(s["sx"], 6 * area).alias("cx"),
                    F.try_divide(s["sy"], 6 * area).alias("cy"))


def ring_bounds(ring: Column) -> Column:
    """``struct(min_x, max_x, min_y, max_y)`` of the vertices."""
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                    F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))


def ring_edge_rows(ring: Column) -> Column:
    """Array of the ring's edges ``struct(ax, ay, bx, by)``, for exploding to rows."""
    return _safe_edges(ring)


def edge_on(px: Column, py: Column) -> Column:
    """Point lies on the edge ``(ax, ay)-(bx, by)`` held in columns of the same row."""
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return ((cross == 0) & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))


def edge_crosses(px: Column, py: Column) -> Column:
    """The rightward horizontal ray from the point crosses the edge (crossing number)."""
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    straddles = (ay > py) != (by > py)
    x_at = ax + F.try_divide((py - ay) * (bx - ax), by - ay)
    return straddles & (px < x_at)


def edge_distance(px: Column, py: Column) -> Column:
    """Planar distance from the point to the edge segment."""
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), F.try_divide((px - ax) * dx + (py - ay) * dy, len2)))).otherwise(F.lit(0.0))
    qx = ax + t * dx
    qy = ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def point_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))
