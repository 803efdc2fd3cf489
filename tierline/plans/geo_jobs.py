"""Geocoding jobs: boundaries, reverse geocoding, address cache and place scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.config import (CATEGORIES, DEFAULT_END, RANGE_DAYS,
                             TRAVELLER_MIN_PROVINCES, TRAVELLER_SCORE, Scorecard)
from tierline.operators import geocode as G
from tierline.operators import tiers as TI
from tierline.plans import feature_jobs as FJ
from tierline.session import checkpointed, dataset_path
from tierline.sources.sinks import write_csv, write_table
from tierline.sources.tables import Tables

FLAG_OUT_OF_BOUNDS_SQL = """SELECT DISTINCT lat, lon,
  NOT (lat BETWEEN 8.33 AND 23.4 AND lon BETWEEN 102.074 AND 110.001) AS abroad
FROM geo_points WHERE lat IS NOT NULL AND lon IS NOT NULL"""


def flag_out_of_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored coordinates flagged when outside the national box."""
    return G.flag_out_of_bounds(Tables(spark, root).geo_points)


def normalize_places(spark: SparkSession, root: str) -> DataFrame:
    """Canonical lower-case province and district names of the boundary table."""
    areas = Tables(spark, root).admin_areas
    return (G.normalize_places(areas).select("province", "district", "province_norm",
                                             "district_norm").distinct())


def _norm_sql(c: str) -> str:
    step = f"replace(lower({c}), ' - ', '-')"
    return f"CASE WHEN contains({step}, 'thừa thiên-huế') THEN replace({step}, '-', ' ') ELSE {step} END"


NORMALIZE_PLACES_SQL = f"""WITH n AS (
  SELECT DISTINCT province, district, {_norm_sql('province')} AS p, {_norm_sql('district')} AS d FROM admin_areas),
names AS (SELECT p AS n FROM n UNION SELECT d FROM n),
al AS (SELECT 'tỉnh ' || n AS alias, n AS canonical FROM names WHERE NOT starts_with(n, 'tỉnh '))
SELECT province, district, coalesce(a1.canonical, p) AS province_norm, coalesce(a2.canonical, d) AS district_norm
FROM n LEFT JOIN al a1 ON a1.alias = n.p LEFT JOIN al a2 ON a2.alias = n.d"""


def build_boundary_dim(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Per ring: label at the chosen level, area, area centroid and bounding box."""
    return G.boundary_dim(Tables(spark, root).admin_areas, level)


BUILD_BOUNDARY_DIM_SQL = """WITH e AS (
  SELECT area_id, commune || ', ' || district || ', ' || province AS label, ring,
    unnest(range(1, len(ring))) AS i FROM admin_areas),
s AS (SELECT area_id, label, ring,
    sum(ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y) AS a2,
    sum((ring[i].x + ring[i + 1].x) * (ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y)) AS sx,
    sum((ring[i].y + ring[i + 1].y) * (ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y)) AS sy
  FROM e GROUP BY area_id, label, ring)
SELECT area_id, label, abs(a2 / 2) AS area, sx / (6 * a2 / 2) AS cx, sy / (6 * a2 / 2) AS cy,
  list_min(list_transform(ring, lambda p: p.x)) AS min_x, list_max(list_transform(ring, lambda p: p.x)) AS max_x,
  list_min(list_transform(ring, lambda p: p.y)) AS min_y, list_max(list_transform(ring, lambda p: p.y)) AS max_y
FROM s"""


def _points(spark, root) -> DataFrame:
    return G.distinct_points(Tables(spark, root).geo_points)


def geocode_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """``district, province`` of every distinct rounded point (province first)."""
    return G.geocode_hierarchy(_points(spark, root), Tables(spark, root).admin_areas)


def geocode_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Commune label of every distinct rounded point from the ten nearest centroids."""
    return G.geocode_nearest(_points(spark, root), Tables(spark, root).admin_areas)


def geocode_polygon(spark: SparkSession, root: str) -> DataFrame:
    """``district, province`` of the containing or nearest commune ring (exact search)."""
    return G.geocode_polygon(_points(spark, root), Tables(spark, root).admin_areas)


def _user_points(spark, root) -> DataFrame:
    from tierline.operators.extracts import pseudonymize
    return G.rounded(pseudonymize(Tables(spark, root).geo_points)).select("user_key", "lat", "lon")


def user_addresses(spark: SparkSession, root: str, how: str = "hierarchy") -> DataFrame:
    """``(user_key, lat, lon, address)`` for every distinct user point with both coordinates.

    Repeated rows are folded first (partial aggregation, so a user reporting
    one place millions of times costs one row); distinct points are geocoded
    once and joined back on the rounded point.
    """
    pts = _user_points(spark, root).distinct()
    areas = Tables(spark, root).admin_areas
    distinct = pts.select("lat", "lon").distinct()
    coder = {"hierarchy": G.geocode_hierarchy, "nearest": G.geocode_nearest,
             "polygon": G.geocode_polygon}[how]
    return pts.join(coder(distinct, areas), ["lat", "lon"])


def geocode_user_places(spark: SparkSession, root: str, out: str | None = None,
                        shards: int = 8) -> DataFrame:
    """Each user's sorted distinct addresses and provinces; also written as CSV files.

    The lists are written as JSON text, in ``shards`` files.
    """
    places = checkpointed(G.user_places(user_addresses(spark, root).select("user_key", "address")))
    out = f"{out.rstrip('/')}/user_places" if out else dataset_path(spark, root, "user_places")
    write_csv(places.select("user_key", F.to_json("addresses").alias("addresses"),
                            F.to_json("provinces").alias("provinces")), out, shards=shards)
    return places


def best_place_score(spark: SparkSession, root: str, card: Scorecard = Scorecard(),
                     addresses: DataFrame | None = None) -> DataFrame:
    """Highest place score per user over the user's geocoded addresses."""
    addr = user_addresses(spark, root) if addresses is None else addresses
    return addr.groupBy("user_key").agg(
        F.max(G.place_score(F.col("address"), card.major_cities)).cast("double")
        .alias("place_score"))


def traveller_score(spark: SparkSession, root: str, addresses: DataFrame | None = None) -> DataFrame:
    """5 when a user's geocoded points fall in more than two provinces, else 0."""
    addr = user_addresses(spark, root) if addresses is None else addresses
    per = addr.groupBy("user_key").agg(
        F.count_distinct(G.province_of(F.col("address"))).cast("int").alias("n_provinces"))
    return per.withColumn("traveller_score", F.when(
        F.col("n_provinces") >= TRAVELLER_MIN_PROVINCES, F.lit(TRAVELLER_SCORE)
    ).otherwise(F.lit(0.0)))


def geocode_review_sample(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One point per user and commune address (smallest lat, then lon), for review."""
    addr = user_addresses(spark, root, how="nearest").where(F.col("address") != "abroad")
    sample = checkpointed(addr.groupBy("user_key", "address").agg(
        F.min(F.struct("lat", "lon")).alias("p")).select(
        "user_key", "address", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon")))
    write_csv(sample, f"{out.rstrip('/')}/geocode_review" if out
              else dataset_path(spark, root, "geocode_review"))
    return sample


def build_geocode_cache(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Address cache of every distinct rounded point that is not abroad, written by key."""
    cache = cache_from_points(Tables(spark, root).geo_points, Tables(spark, root).admin_areas)
    path = f"{out.rstrip('/')}/geocode_cache" if out else dataset_path(spark, root, "geocode_cache")
    write_table(cache.repartition("lat", "lon").sortWithinPartitions("lat", "lon"), path)
    return spark.read.parquet(path).transform(checkpointed)


def cache_from_points(points: DataFrame, areas: DataFrame) -> DataFrame:
    coded = G.geocode_hierarchy(G.distinct_points(points), areas)
    return coded.where(F.col("address") != "abroad")


def geocode_through_cache(points: DataFrame, cache: DataFrame, areas: DataFrame,
                          cache_path: str | None = None) -> DataFrame:
    """Addresses of all distinct rounded points, geocoding only cache misses.

    The result is checkpointed before new non-abroad addresses are appended to
    ``cache_path`` (when given), so it never sees its own appends.
    """
    pts = G.distinct_points(points)
    c = cache.select("lat", "lon", "address")
    hits = pts.join(c, ["lat", "lon"]).withColumn("_new", F.lit(False))
    misses = pts.join(c, ["lat", "lon"], "left_anti")
    computed = G.geocode_hierarchy(misses, areas).withColumn("_new", F.lit(True))
    result = hits.unionByName(computed).transform(checkpointed)
    if cache_path:
        (result.where(F.col("_new") & (F.col("address") != "abroad"))
         .select("lat", "lon", "address").write.mode("append").parquet(cache_path))
    return result.drop("_new")


def rank_users_geocoded(spark: SparkSession, root: str, end=DEFAULT_END, days: int = RANGE_DAYS,
                        card: Scorecard = Scorecard(), out: str | None = None) -> DataFrame:
    """Notebook ranking: place, traveller, demography, device and activity scores, totalled."""
    addresses = checkpointed(user_addresses(spark, root))
    place = best_place_score(spark, root, card, addresses).select(
        "user_key", F.col("place_score").alias("address_score"))
    trav = traveller_score(spark, root, addresses).select("user_key", "traveller_score")
    demo = FJ.score_demography(spark, root, end, card)
    dev = FJ.device_scores(spark, root, end, days)
    act = FJ._pivot_activity(FJ.category_activity(spark, root, end, days))
    cols = ("address_score", "traveller_score", "gender_score", "age_score", "device_score") + tuple(
        f"{c}_score" for c in CATEGORIES)
    merged = TI.merge_features([place, trav, demo, dev, act], columns=cols, flags=())
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c)
    result = merged.withColumn("total_score", F.round(total, 6))
    path = (f"{out.rstrip('/')}/geocoded_scores" if out
            else dataset_path(spark, root, "geocoded_scores"))
    write_table(result, path)
    return spark.read.parquet(path).transform(checkpointed)



# ---------------------------------------------------------------- brute-force reference SQL
# Every in-box point is tested against every ring edge (no spatial index), so
# these statements check that the grid join misses no candidate.

_POINTS_CTE = """pts AS (SELECT DISTINCT round_even(lat::VARCHAR::DECIMAL(18,8), 5)::DOUBLE AS lat,
    round_even(lon::VARCHAR::DECIMAL(18,8), 5)::DOUBLE AS lon
  FROM geo_points WHERE lat IS NOT NULL AND lon IS NOT NULL),
inb AS (SELECT * FROM pts WHERE lat BETWEEN 8.33 AND 23.4 AND lon BETWEEN 102.074 AND 110.001),
e0 AS (SELECT area_id, unnest(range(1, len(ring))) AS i, ring FROM admin_areas),
edges AS (SELECT area_id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2 FROM e0),
pe AS (SELECT p.lat, p.lon, g.area_id,
    bool_or(((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)) = 0
      AND lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
    sum(CASE WHEN ((y1 > lat) <> (y2 > lat)) AND lon < x1 + ((lat - y1) * (x2 - x1)) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings,
    min(sqrt((lon - (x1 + tt * (x2 - x1))) * (lon - (x1 + tt * (x2 - x1)))
           + (lat - (y1 + tt * (y2 - y1))) * (lat - (y1 + tt * (y2 - y1))))) AS edge_dist
  FROM inb p, (SELECT *, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) AS len2 FROM edges) g,
    LATERAL (SELECT CASE WHEN g.len2 > 0 THEN least(1.0, greatest(0.0,
      ((p.lon - g.x1) * (g.x2 - g.x1) + (p.lat - g.y1) * (g.y2 - g.y1)) / g.len2)) ELSE 0.0 END AS tt) t
  GROUP BY p.lat, p.lon, g.area_id),
pr AS (SELECT lat, lon, area_id, on_edge OR crossings % 2 = 1 AS inside,
    CASE WHEN on_edge OR crossings % 2 = 1 THEN 0.0 ELSE edge_dist END AS dist FROM pe)"""

GEOCODE_POLYGON_SQL = f"""WITH {_POINTS_CTE},
best AS (SELECT lat, lon, area_id, inside, dist FROM (SELECT *, row_number() OVER (
    PARTITION BY lat, lon ORDER BY (NOT inside), dist, area_id) AS rn FROM pr) WHERE rn = 1)
SELECT p.lat, p.lon, CASE WHEN b.area_id IS NOT NULL AND (b.inside OR b.dist < 0.5)
    THEN a.district || ', ' || a.province ELSE 'abroad' END AS address
FROM pts p LEFT JOIN best b USING (lat, lon) LEFT JOIN admin_areas a ON a.area_id = b.area_id"""

GEOCODE_HIERARCHY_SQL = f"""WITH {_POINTS_CTE},
best AS (SELECT lat, lon, area_id, inside, dist FROM (SELECT *, row_number() OVER (
    PARTITION BY lat, lon ORDER BY (NOT inside), dist, area_id) AS rn FROM pr) WHERE rn = 1),
nn AS (SELECT area_id, {_norm_sql('province')} AS p, {_norm_sql('district')} AS d FROM admin_areas),
names AS (SELECT p AS n FROM nn UNION SELECT d FROM nn),
al AS (SELECT 'tỉnh ' || n AS alias, n AS canonical FROM names WHERE NOT starts_with(n, 'tỉnh ')),
norm AS (SELECT area_id, coalesce(a1.canonical, p) AS pn, coalesce(a2.canonical, d) AS dn
  FROM nn LEFT JOIN al a1 ON a1.alias = nn.p LEFT JOIN al a2 ON a2.alias = nn.d)
SELECT p.lat, p.lon, CASE WHEN b.area_id IS NOT NULL AND (b.inside OR b.dist <= 0.5)
    THEN n.dn || ', ' || n.pn ELSE 'abroad' END AS address
FROM pts p LEFT JOIN best b USING (lat, lon) LEFT JOIN norm n ON n.area_id = b.area_id"""

GEOCODE_NEAREST_SQL = f"""WITH {_POINTS_CTE},
dim AS ({BUILD_BOUNDARY_DIM_SQL}),
rk AS (SELECT p.lat, p.lon, d.area_id, d.label,
    sqrt((p.lon - d.cx) * (p.lon - d.cx) + (p.lat - d.cy) * (p.lat - d.cy)) AS dc,
    row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY
      sqrt((p.lon - d.cx) * (p.lon - d.cx) + (p.lat - d.cy) * (p.lat - d.cy)), d.area_id) AS rn
  FROM inb p, dim d WHERE d.cx IS NOT NULL),
top AS (SELECT r.*, pr.inside FROM rk r JOIN pr USING (lat, lon, area_id) WHERE rn <= 10),
pick AS (SELECT lat, lon, max(CASE WHEN rn = 1 THEN dc END) AS d1,
    coalesce(arg_min(label, rn) FILTER (WHERE inside), arg_min(label, rn)) AS label FROM top GROUP BY lat, lon)
SELECT p.lat, p.lon, CASE WHEN k.d1 IS NULL OR k.d1 > 0.3 THEN 'abroad' ELSE k.label END AS address
FROM pts p LEFT JOIN pick k USING (lat, lon)"""


def _user_addresses_sql(geocode_sql: str, with_keys: bool = True) -> str:
    from tierline.plans.duckdb_sql import user_keys_cte
    keys = user_keys_cte('SELECT user_id FROM geo_points') + ",\n" if with_keys else ""
    return f"""{keys}g AS ({geocode_sql}),
ua AS (SELECT k.user_key, g.address, g.lat, g.lon FROM geo_points p JOIN user_keys k USING (user_id)
  JOIN g ON g.lat = round_even(p.lat::VARCHAR::DECIMAL(18,8), 5)::DOUBLE
        AND g.lon = round_even(p.lon::VARCHAR::DECIMAL(18,8), 5)::DOUBLE
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL)"""


_PLACE_SCORE_CASE = """CASE WHEN address = 'abroad' THEN 1.5
  WHEN ltrim(string_split(address, ',')[-1]) IN ('bảo long', 'ngọc sơn', 'vĩnh hà', 'an khánh', 'phú giang') THEN 5.0
  WHEN starts_with(string_split(address, ',')[1], 'thị xã ') THEN 3.5 ELSE 1.0 END"""

BEST_PLACE_SCORE_SQL = (f"WITH {_user_addresses_sql(GEOCODE_HIERARCHY_SQL)}\n"
                        f"SELECT user_key, max({_PLACE_SCORE_CASE})::DOUBLE AS place_score FROM ua GROUP BY user_key")

TRAVELLER_SCORE_SQL = (f"WITH {_user_addresses_sql(GEOCODE_HIERARCHY_SQL)}\n"
                       """SELECT user_key, count(DISTINCT ltrim(string_split(address, ',')[-1]))::INT AS n_provinces,
  CASE WHEN count(DISTINCT ltrim(string_split(address, ',')[-1])) > 2 THEN 5.0 ELSE 0.0 END AS traveller_score
FROM ua GROUP BY user_key""")

GEOCODE_USER_PLACES_SQL = (f"WITH {_user_addresses_sql(GEOCODE_HIERARCHY_SQL)}\n"
                           """SELECT user_key, list_sort(list(DISTINCT address)) AS addresses,
  list_sort(list(DISTINCT ltrim(string_split(address, ',')[-1]))) AS provinces FROM ua GROUP BY user_key""")

GEOCODE_REVIEW_SAMPLE_SQL = (f"WITH {_user_addresses_sql(GEOCODE_NEAREST_SQL)}\n"
                             """SELECT user_key, address, arg_min(lat, (lat, lon)) AS lat, arg_min(lon, (lat, lon)) AS lon
FROM ua WHERE address <> 'abroad' GROUP BY user_key, address""")

BUILD_GEOCODE_CACHE_SQL = f"SELECT * FROM ({GEOCODE_HIERARCHY_SQL}) WHERE address <> 'abroad'"


def _rank_sql() -> str:
    from tierline.plans import duckdb_sql as Q
    from tierline.plans.feature_jobs import _ACTIVITY_CTE, _W14
    cats = CATEGORIES
    users = Q.RAW_USERS + " UNION SELECT user_id FROM geo_points"
    return ("WITH " + Q.window_extract_ctes(*_W14, users_sql=users) + ",\n"
            + Q.feature_ctes(DEFAULT_END) + ",\n"
            + _user_addresses_sql(GEOCODE_HIERARCHY_SQL, with_keys=False) + f""",
{_ACTIVITY_CTE},
place AS (SELECT user_key, max({_PLACE_SCORE_CASE}) AS address_score FROM ua GROUP BY user_key),
trav AS (SELECT user_key, CASE WHEN count(DISTINCT ltrim(string_split(address, ',')[-1])) > 2 THEN 5.0 ELSE 0.0 END
  AS traveller_score FROM ua GROUP BY user_key),
act AS (SELECT user_key, {", ".join(f"max(CASE WHEN category = '{c}' THEN CASE WHEN active THEN 2.0 ELSE 1.0 END END) AS {c}_score" for c in cats)}
  FROM activity GROUP BY user_key),
u AS (SELECT user_key FROM place UNION SELECT user_key FROM trav UNION SELECT user_key FROM demo
  UNION SELECT user_key FROM dev UNION SELECT user_key FROM act),
w AS (SELECT u.user_key, coalesce(address_score, 0.0)::DOUBLE AS address_score,
  coalesce(traveller_score, 0.0)::DOUBLE AS traveller_score, coalesce(gender_score, 0.0)::DOUBLE AS gender_score,
  coalesce(age_score, 0.0)::DOUBLE AS age_score, coalesce(device_score, 0.0)::DOUBLE AS device_score,
  {", ".join(f"coalesce({c}_score, 0.0)::DOUBLE AS {c}_score" for c in cats)}
  FROM u LEFT JOIN place USING (user_key) LEFT JOIN trav USING (user_key) LEFT JOIN demo USING (user_key)
  LEFT JOIN dev USING (user_key) LEFT JOIN act USING (user_key))
SELECT *, round(address_score + traveller_score + gender_score + age_score + device_score
  + {" + ".join(f"{c}_score" for c in cats)}, 6) AS total_score FROM w""")


RANK_USERS_GEOCODED_SQL = _rank_sql()
