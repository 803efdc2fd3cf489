"""Reverse geocoding of device coordinates against administrative boundaries.

Spatial joins are expressed as equi-joins on grid cells:

* every boundary ring is assigned to all cells of size ``cell`` that its
  bounding box, padded by the search radius, touches;
* every point is assigned to its one cell and joined on the cell id;
* candidates are filtered by the padded box, then the exact planar tests run
  as higher-order-function expressions (crossing number, edge distance).

A ring within the search radius of a point always shares the point's cell,
so the candidate set is complete and the result exact.  Points are rounded and
deduplicated before any geometry.

Most points need no geometry at all: ``cell_cover`` lists the small cells that no
boundary runs through, with the area around them.  Only points in the other cells
are tested against edges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.config import (ABROAD, COORD_DECIMALS, LAT_RANGE, LON_RANGE, NEAREST_K,
                             NEAREST_MAX_DISTANCE, POLYGON_MAX_DISTANCE,
                             PROVINCE_MAX_DISTANCE)
from tierline.functions.geometry import (edge_crosses, edge_distance, edge_on, point_distance,
                                         ring_area_centroid, ring_bounds, ring_edge_rows)
from tierline.session import checkpointed

DEFAULT_CELL = 0.25
#: Small cells along the side of a grid cell; a power of two keeps their borders exact.
COVER_PARTS = 8
TOWN_PREFIX_DEFAULT = "thị xã "


# ---------------------------------------------------------------- names

def normalize_name(col: Column) -> Column:
    """Lower-case; ``" - "`` -> ``"-"``; all hyphens to spaces in the one Huế name."""
    step = F.replace(F.lower(col), F.lit(" - "), F.lit("-"))
    return F.when(step.contains("thừa thiên-huế"), F.replace(step, F.lit("-"), F.lit(" "))
                  ).otherwise(step)


def default_place_aliases(areas: DataFrame) -> DataFrame:
    """``tỉnh <n>`` -> ``<n>`` for every normalised name ``n`` lacking the prefix."""
    names = (areas.select(normalize_name(F.col("province")).alias("n"))
             .union(areas.select(normalize_name(F.col("district")).alias("n"))).distinct())
    return names.where(~F.startswith(F.col("n"), F.lit("tỉnh "))).select(
        F.concat(F.lit("tỉnh "), F.col("n")).alias("alias"), F.col("n").alias("canonical"))


def normalize_places(areas: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Add ``province_norm`` and ``district_norm`` (lower-case, fixed spellings, aliases)."""
    aliases = default_place_aliases(areas) if aliases is None else aliases
    al = (aliases.select("alias", "canonical").dropDuplicates(["alias"]))
    out = areas
    for src, dst in (("province", "province_norm"), ("district", "district_norm")):
        a = al.select(F.col("alias").alias(f"_{dst}_a"), F.col("canonical").alias(f"_{dst}_c"))
        out = (out.withColumn(f"_{dst}", normalize_name(F.col(src)))
               .join(a, F.col(f"_{dst}") == F.col(f"_{dst}_a"), "left")
               .withColumn(dst, F.coalesce(F.col(f"_{dst}_c"), F.col(f"_{dst}")))
               .drop(f"_{dst}", f"_{dst}_a", f"_{dst}_c"))
    return out


# ---------------------------------------------------------------- boundaries

def level_label(level: int) -> Column:
    if level == 0:
        return F.concat_ws(", ", "commune", "district", "province")
    if level == 1:
        return F.concat_ws(", ", "district", "province")
    return F.col("province")


def boundary_dim(areas: DataFrame, level: int = 0) -> DataFrame:
    """Per ring: label at ``level``, absolute area, area centroid and bounding box."""
    geo = areas.select("area_id", level_label(level).alias("label"),
                       ring_area_centroid(F.col("ring")).alias("ac"),
                       ring_bounds(F.col("ring")).alias("bb"))
    return geo.select("area_id", "label", F.abs(F.col("ac.signed_area")).alias("area"),
                      F.col("ac.cx").alias("cx"), F.col("ac.cy").alias("cy"),
                      F.col("bb.min_x").alias("min_x"), F.col("bb.max_x").alias("max_x"),
                      F.col("bb.min_y").alias("min_y"), F.col("bb.max_y").alias("max_y"))


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


# ---------------------------------------------------------------- points

def in_box(lat: Column, lon: Column, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> Column:
    """Inside the national bounding box; edges count as inside."""
    return lat.between(*lat_range) & lon.between(*lon_range)


def flag_out_of_bounds(points: DataFrame) -> DataFrame:
    """Distinct stored (lat, lon) with the abroad flag (no rounding)."""
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "lat", "lon").distinct()
    return pts.withColumn("abroad", ~in_box(F.col("lat"), F.col("lon")))


def rounded(points: DataFrame, decimals: int = COORD_DECIMALS) -> DataFrame:
    """Rows with both coordinates, rounded half-to-even; other columns kept."""
    return (points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .withColumn("lat", F.bround("lat", decimals))
            .withColumn("lon", F.bround("lon", decimals)))


def distinct_points(points: DataFrame, decimals: int = COORD_DECIMALS) -> DataFrame:
    return rounded(points, decimals).select("lat", "lon").distinct()


def ring_edges(rings: DataFrame) -> DataFrame:
    """One row per ring edge: ``area_id, ax, ay, bx, by`` (a fixed-size dimension)."""
    return rings.select("area_id", F.explode(ring_edge_rows(F.col("ring"))).alias("e")).select(
        "area_id", "e.ax", "e.ay", "e.bx", "e.by")


def ring_tests(pairs: DataFrame, edges: DataFrame, keys: list[str],
               with_distance: bool) -> DataFrame:
    """Containment (boundary inside) and, optionally, edge distance per candidate pair.

    ``pairs`` holds ``lat, lon, area_id`` and the ``keys`` to keep; every pair
    is joined to its ring's edges (broadcast) and folded back per pair.
    """
    e = edges
    px, py = F.col("lon"), F.col("lat")
    j = pairs.join(e, "area_id")
    aggs = [F.max(edge_on(px, py)).alias("_on"),
            F.sum(edge_crosses(px, py).cast("int")).alias("_cross")]
    if with_distance:
        aggs.append(F.min(edge_distance(px, py)).alias("dist"))
    out = j.groupBy(*keys).agg(*aggs)
    return out.withColumn("inside", F.col("_on") | (F.col("_cross") % 2 == 1)).drop(
        "_on", "_cross")


def _spread(rows: DataFrame, x: tuple[Column, Column], y: tuple[Column, Column], cell: float) -> DataFrame:
    """A row for each cell (``gx``, ``gy``) that the box from ``x`` and ``y`` reaches."""
    return (rows.withColumn("gx", F.explode(F.sequence(_cell(x[0], cell), _cell(x[1], cell))))
            .withColumn("gy", F.explode(F.sequence(_cell(y[0], cell), _cell(y[1], cell)))))


def cell_cover(rings: DataFrame, cell: float) -> DataFrame:
    """Cells that lie wholly inside an area and on no boundary.

    Returns ``gx``, ``gy``, the smallest ``area_id`` around the cell, and in how many
    areas it lies (``n_areas``; more than one where areas overlap).  A cell has its
    lower borders, not its upper ones.
    """
    edges = ring_edges(rings)
    ax, ay, bx, by = (F.col(c) for c in ("ax", "ay", "bx", "by"))
    west, south = F.col("gx") * cell, F.col("gy") * cell
    side = lambda x, y: (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    corners = [side(west + dx, south + dy) for dx in (0, cell) for dy in (0, cell)]
    crossed = (_spread(edges, (F.least(ax, bx), F.greatest(ax, bx)), (F.least(ay, by), F.greatest(ay, by)), cell)
               .where((F.least(*corners) <= 1e-12) & (F.greatest(*corners) >= -1e-12)).select("gx", "gy").distinct())
    box = rings.select("area_id", ring_bounds(F.col("ring")).alias("b"))
    inner = (_spread(box, (F.col("b.min_x"), F.col("b.max_x")), (F.col("b.min_y"), F.col("b.max_y")), cell).drop("b")
             .join(crossed, ["gx", "gy"], "left_anti")
             .withColumns({"lon": west + cell / 2, "lat": south + cell / 2}))
    # no boundary runs through such a cell, so its centre speaks for all of it
    return (ring_tests(inner, edges, ["gx", "gy", "area_id"], with_distance=False).where("inside")
            .groupBy("gx", "gy").agg(F.min("area_id").alias("area_id"), F.count("*").alias("n_areas")))


def _covered(points: DataFrame, rings: DataFrame, cell: float) -> DataFrame:
    """``points`` with the area that ``cell_cover`` knows for them (``area_id``, ``n_areas``; null near boundaries)."""
    small = cell / COVER_PARTS
    return checkpointed(
        points.withColumns({"gx": _cell(F.col("lon"), small), "gy": _cell(F.col("lat"), small)})
        .join(cell_cover(rings, small), ["gx", "gy"], "left").drop("gx", "gy"))


def _candidates(points: DataFrame, rings: DataFrame, pad: float, cell: float) -> DataFrame:
    """Point x ring pairs whose ring box padded by ``pad`` holds the point."""
    dim = rings.select("area_id", ring_bounds(F.col("ring")).alias("_bb"),
                       *[c for c in rings.columns if c not in ("area_id", "ring")])
    cells = (dim
             .withColumn("gx", F.explode(F.sequence(_cell(F.col("_bb.min_x") - pad, cell),
                                                    _cell(F.col("_bb.max_x") + pad, cell))))
             .withColumn("gy", F.explode(F.sequence(_cell(F.col("_bb.min_y") - pad, cell),
                                                    _cell(F.col("_bb.max_y") + pad, cell)))))
    pts = points.withColumn("gx", _cell(F.col("lon"), cell)).withColumn(
        "gy", _cell(F.col("lat"), cell))
    joined = pts.join(cells, ["gx", "gy"])
    return joined.where(
        F.col("lon").between(F.col("_bb.min_x") - pad, F.col("_bb.max_x") + pad)
        & F.col("lat").between(F.col("_bb.min_y") - pad, F.col("_bb.max_y") + pad)).drop(
        "gx", "gy", "_bb")


def _best_ring(points: DataFrame, rings: DataFrame, pad: float, cell: float,
               payload: list[str]) -> DataFrame:
    """Per point: the containing ring with the smallest id, else the nearest ring.

    Points in cells that lie wholly inside an area take that area.  For the others,
    containment is tested first against rings whose own box holds the point
    (one or two per point); only points no ring contains search the rings
    within ``pad`` by edge distance.  Returns ``lat, lon, best`` with
    ``best = struct(outside, dist, area_id, payload...)``, null without
    candidates.
    """
    placed = _covered(points, rings, cell)
    settled = placed.where("area_id is not null").join(rings.select("area_id", *payload), "area_id").select(
        "lat", "lon", F.struct(F.lit(0).alias("outside"), F.lit(0.0).alias("dist"), "area_id", *payload).alias("best"))
    points = placed.where("area_id is null").select("lat", "lon")
    edges = ring_edges(rings)
    keys = ["lat", "lon", "area_id"] + payload
    tight = ring_tests(_candidates(points, rings, 0.0, cell), edges, keys, with_distance=False)
    contained = tight.where("inside").groupBy("lat", "lon").agg(F.min(F.struct(
        F.lit(0).alias("outside"), F.lit(0.0).alias("dist"), "area_id", *payload)).alias("best"))
    rest = points.join(contained.select("lat", "lon"), ["lat", "lon"], "left_anti")
    near = ring_tests(_candidates(rest, rings, pad, cell), edges, keys, with_distance=True)
    nearest = near.groupBy("lat", "lon").agg(F.min(F.struct(
        F.when(F.col("inside"), 0).otherwise(1).alias("outside"),
        F.when(F.col("inside"), F.lit(0.0)).otherwise(F.col("dist")).alias("dist"),
        "area_id", *payload)).alias("best"))
    found = contained.unionByName(nearest)
    return settled.unionByName(points.join(found, ["lat", "lon"], "left"))


def geocode_hierarchy(points: DataFrame, areas: DataFrame, aliases: DataFrame | None = None,
                      max_distance: float = PROVINCE_MAX_DISTANCE,
                      cell: float = DEFAULT_CELL) -> DataFrame:
    """``district, province`` (normalised) of each distinct ``(lat, lon)``.

    Province: a containing ring's province, else the nearest ring's, or
    ``abroad`` beyond ``max_distance``; district: the containing or nearest
    district of that province.  Because the province is chosen through its
    containing (or nearest) ring, that same ring also gives the district.
    Ties go to the smallest area id.
    """
    pts = points.select("lat", "lon").distinct()
    box = in_box(F.col("lat"), F.col("lon"))
    rings = normalize_places(areas, aliases).select("area_id", "ring", "province_norm",
                                                    "district_norm")
    best = _best_ring(pts.where(box), rings, max_distance, cell,
                      ["district_norm", "province_norm"])
    found = (F.col("best").isNotNull()
             & ((F.col("best.outside") == 0) | (F.col("best.dist") <= max_distance)))
    inside = best.select("lat", "lon", F.when(found, F.concat_ws(
        ", ", F.col("best.district_norm"), F.col("best.province_norm"))).otherwise(
        F.lit(ABROAD)).alias("address"))
    outside = pts.where(~box).select("lat", "lon", F.lit(ABROAD).alias("address"))
    return inside.unionByName(outside)


def geocode_polygon(points: DataFrame, areas: DataFrame,
                    max_distance: float = POLYGON_MAX_DISTANCE,
                    cell: float = DEFAULT_CELL) -> DataFrame:
    """Containing (smallest id) or nearest commune ring within ``max_distance`` (strict).

    Returns the stored ``district, province`` of that ring, else ``abroad``.
    """
    pts = points.select("lat", "lon").distinct()
    box = in_box(F.col("lat"), F.col("lon"))
    rings = areas.select("area_id", "ring",
                         F.concat_ws(", ", "district", "province").alias("label"))
    best = _best_ring(pts.where(box), rings, max_distance, cell, ["label"])
    found = (F.col("best").isNotNull()
             & ((F.col("best.outside") == 0) | (F.col("best.dist") < max_distance)))
    inside = best.select("lat", "lon", F.when(found, F.col("best.label")).otherwise(
        F.lit(ABROAD)).alias("address"))
    outside = pts.where(~box).select("lat", "lon", F.lit(ABROAD).alias("address"))
    return inside.unionByName(outside)


def _centroid_cells(centroids: DataFrame, pad: float, cell: float) -> DataFrame:
    return (centroids
            .withColumn("gx", F.explode(F.sequence(_cell(F.col("cx") - pad, cell),
                                                   _cell(F.col("cx") + pad, cell))))
            .withColumn("gy", F.explode(F.sequence(_cell(F.col("cy") - pad, cell),
                                                   _cell(F.col("cy") + pad, cell)))))


def geocode_nearest(points: DataFrame, areas: DataFrame, k: int = NEAREST_K,
                    max_distance: float = NEAREST_MAX_DISTANCE, radius: float = 0.6,
                    cell: float = DEFAULT_CELL) -> DataFrame:
    """Commune label from the ``k`` nearest commune centroids.

    Among the ``k`` nearest centroids (ties by area id) the first whose ring
    contains the point wins, else the nearest; ``abroad`` when the nearest is
    farther than ``max_distance``.  Candidates come from a grid join within
    ``radius``; points with fewer than ``k`` candidates there (and a nearest
    centroid close enough to matter) are retried with a radius spanning every
    centroid, so the top ``k`` is always exact.  Only the top ``k`` rings of
    a point get the containment test.
    """
    from pyspark.sql import Window
    pts = points.select("lat", "lon").distinct()
    box = in_box(F.col("lat"), F.col("lon"))
    dim = boundary_dim(areas, 0)
    centroids = dim.select("area_id", "label", "cx", "cy").where(F.col("cx").isNotNull())
    edges = ring_edges(areas.select("area_id", "ring"))
    ext = centroids.agg(F.min("cx").alias("a"), F.max("cx").alias("b"), F.min("cy").alias("c"),
                        F.max("cy").alias("d")).first()
    if ext["a"] is None:
        return pts.select("lat", "lon", F.lit(ABROAD).alias("address"))
    lo_x, hi_x = min(ext["a"], LON_RANGE[0]), max(ext["b"], LON_RANGE[1])
    lo_y, hi_y = min(ext["c"], LAT_RANGE[0]), max(ext["d"], LAT_RANGE[1])
    full = math.hypot(hi_x - lo_x, hi_y - lo_y) + 1e-9
    radius = max(radius, max_distance)

    todo = _covered(pts.where(box), areas.select("area_id", "ring"), cell).withColumnRenamed("area_id", "own")
    results = []
    # Two passes: the grid radius resolves almost every point; the rest (fewer
    # than k centroids within the radius) are matched against every centroid.
    for r in (radius, max(full, radius)):
        last = r >= full
        c = max(cell, r / 2)
        cells = _centroid_cells(centroids, r, c)
        cand = (todo.withColumn("gx", _cell(F.col("lon"), c)).withColumn("gy", _cell(F.col("lat"), c))
                .join(cells, ["gx", "gy"])
                .withColumn("d", point_distance(F.col("lon"), F.col("lat"), F.col("cx"), F.col("cy")))
                .where(F.col("d") <= r))
        # with the rank alone, Spark keeps the k nearest of each task before it shuffles
        nearest_first = Window.partitionBy("lat", "lon").orderBy("d", "area_id")
        top = cand.select("lat", "lon", "own", "n_areas", "area_id", "label", "d",
                          F.row_number().over(nearest_first).alias("rank")).where(F.col("rank") <= k)
        keys = ["lat", "lon", "area_id", "label", "d", "rank"]
        known = F.coalesce(F.col("n_areas") == 1, F.lit(False))  # in one area only, so in no other
        tested = ring_tests(top.where(~known), edges, keys, with_distance=False).unionByName(
            top.where(known).select(*keys, (F.col("area_id") == F.col("own")).alias("inside")))
        pick = tested.groupBy("lat", "lon").agg(
            F.min(F.struct(F.when(F.col("inside"), 0).otherwise(1).alias("o"),
                           "rank", "label")).alias("pick"),
            F.min(F.struct("rank", "d")).alias("first"),
            F.max("rank").alias("n"))
        per = todo.join(pick, ["lat", "lon"], "left")
        far = F.col("first").isNull() | (F.col("first.d") > max_distance)
        resolved = far | (F.col("n") >= k) | F.lit(last)
        address = F.when(far, F.lit(ABROAD)).otherwise(F.col("pick.label"))
        results.append(per.where(resolved).select("lat", "lon", address.alias("address")))
        if last:
            break
        todo = per.where(~resolved).select("lat", "lon", "own", "n_areas")
    out = pts.where(~box).select("lat", "lon", F.lit(ABROAD).alias("address"))
    for part in results:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- per-user places

def province_of(address: Column) -> Column:
    """Text after the last comma, leading blanks removed (the whole text without one)."""
    return F.ltrim(F.substring_index(address, ",", -1))


def user_places(user_addresses: DataFrame) -> DataFrame:
    """Sorted distinct addresses and provinces per user (bounded by the place count)."""
    return user_addresses.groupBy("user_key").agg(
        F.array_sort(F.collect_set("address")).alias("addresses"),
        F.array_sort(F.collect_set(province_of(F.col("address")))).alias("provinces"))


def place_score(address: Column, major_cities, town_prefix: str = TOWN_PREFIX_DEFAULT,
                towns: list[str] | None = None) -> Column:
    """Abroad 1.5; a major-city province 5; a town 3.5; anything else 1."""
    from tierline.config import (ABROAD_SCORE, MAJOR_CITY_SCORE, OTHER_PLACE_SCORE,
                                 TOWN_SCORE)
    district = F.substring_index(address, ",", 1)
    town = (address.isin(*towns) if towns is not None
            else F.startswith(district, F.lit(town_prefix)))
    return (F.when(address == ABROAD, F.lit(ABROAD_SCORE))
            .when(province_of(address).isin(*major_cities), F.lit(MAJOR_CITY_SCORE))
            .when(town, F.lit(TOWN_SCORE))
            .otherwise(F.lit(OTHER_PLACE_SCORE)))
