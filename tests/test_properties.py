"""Properties of the scoring and geocoding jobs, and streams against batch."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from tierline.operators import geocode as G
from tierline.plans import collection, segmentation
from tierline.plans.inputs import EXTRACT_SCHEMAS
from tierline.plans.scoring import score_window
from tierline.sources.tables import SCHEMAS, Tables
from tierline.streaming import jobs as stream_jobs
from tierline.streaming.daily_counts import PartialStore, read_stream_dir


def test_one_row_per_user(spark, root):
    df = segmentation.segment_users(spark, root)
    assert df.count() == df.select("user_key").distinct().count()


def test_tiers_monotone_among_eligible(spark, root):
    rows = (score_window(spark, root, keep_eligible=True).where("eligible")
            .select("total_score", "income").orderBy("total_score").collect())
    incomes = [r.income for r in rows]
    assert incomes == sorted(incomes)
    assert set(incomes) == {0, 1, 2, 3}


def test_result_independent_of_partitioning(spark, root):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(spark_rows(segmentation.segment_users(spark, root)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(spark_rows(segmentation.segment_users(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def _square(area_id, x0, y0, size=0.25, district="D", province="P"):
    ring = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return (area_id, province, district, f"C{area_id}", [{"x": x, "y": y} for x, y in ring])


def test_geocode_borders_gaps_and_ties(spark):
    # Boundaries and points made up for the test: two squares side by side,
    # a gap, and a triangle.
    areas = spark.createDataFrame(
        [_square(2, 105.0, 10.0, district="West", province="Tỉnh A"),
         _square(1, 105.25, 10.0, district="East", province="A"),
         (3, "B", "Tri", "T", [{"x": 106.0, "y": 10.0}, {"x": 106.25, "y": 10.0},
                                {"x": 106.0, "y": 10.25}, {"x": 106.0, "y": 10.0}])],
        SCHEMAS["admin_areas"])
    pts = spark.createDataFrame(
        [(10.1, 105.25), (10.1, 105.1), (10.1, 105.6), (10.1, 105.9), (10.05, 106.05),
         (10.2, 106.2), (30.0, 105.0)], "lat DOUBLE, lon DOUBLE")
    poly = {(r.lat, r.lon): r.address for r in G.geocode_polygon(pts, areas).collect()}
    assert poly[(10.1, 105.25)] == "East, A"          # shared edge: smallest area id
    assert poly[(10.1, 105.1)] == "West, Tỉnh A"
    assert poly[(10.1, 105.6)] == "East, A"           # 0.1 from the east square
    assert poly[(10.1, 105.9)] == "Tri, B"            # 0.1 from the triangle
    assert poly[(10.05, 106.05)] == "Tri, B"
    assert poly[(10.2, 106.2)] == "Tri, B"            # outside the triangle, near it
    assert poly[(30.0, 105.0)] == "abroad"
    hier = {(r.lat, r.lon): r.address for r in G.geocode_hierarchy(pts, areas).collect()}
    assert hier[(10.1, 105.1)] == "west, a"           # "tỉnh a" aliased to "a"


def test_geocode_matches_brute_force_on_odd_points(spark):
    t = Tables(spark, data_dir("odd"))
    pts = G.distinct_points(t.geo_points)
    grid = {(r.lat, r.lon): r.address for r in G.geocode_polygon(pts, t.admin_areas).collect()}
    # Brute force: every point against every ring, with no grid.
    areas = t.admin_areas
    edges = G.ring_edges(areas)
    pairs = (pts.where(G.in_box(F.col("lat"), F.col("lon")))
             .crossJoin(areas.select("area_id", F.concat_ws(", ", "district", "province")
                                     .alias("label"))))
    tested = G.ring_tests(pairs, edges, ["lat", "lon", "area_id", "label"], with_distance=True)
    best = tested.groupBy("lat", "lon").agg(F.min(F.struct(
        F.when(F.col("inside"), 0).otherwise(1).alias("o"),
        F.when(F.col("inside"), 0.0).otherwise(F.col("dist")).alias("d"),
        "area_id", "label")).alias("b")).collect()
    brute = {(r.lat, r.lon): (r.b.label if (r.b.o == 0 or r.b.d < 0.5) else "abroad")
             for r in best}
    for k, v in brute.items():
        assert grid[k] == v, k


def _arrival_folder(spark, tmp_path, root):
    """Write click rows as files in arrival order: up to two days after their day."""
    clicks = Tables(spark, root).click_log
    lag = F.pmod(F.xxhash64("user_id", "event_time"), F.lit(3)).cast("int")
    arriving = clicks.withColumn("arrival", F.date_add("event_date", lag))
    days = sorted(r[0] for r in arriving.select("arrival").distinct().collect())
    folder = tmp_path / "arrivals"
    for i, d in enumerate(days):
        (arriving.where(F.col("arrival") == d).drop("arrival").coalesce(1)
         .write.mode("overwrite").parquet(str(folder / f"part-{i:03d}")))
    return folder, len(days)


def _batch_long(spark, root):
    cats = collection.daily_category_visits(spark, root).select(
        F.col("category").alias("extract_name"), "user_key", "event_date",
        F.lit(None).cast("int").alias("hour"), "count")
    pay = collection.payment_counts(spark, root).select(
        F.lit("payment").alias("extract_name"), "user_key", "event_date",
        F.lit(None).cast("int").alias("hour"), "count")
    hist = collection.hourly_histogram(spark, root).select(
        F.lit("histogram").alias("extract_name"), "user_key", "event_date", "hour", "count")
    return sorted(spark_rows(cats.unionByName(pay).unionByName(hist)),
                  key=lambda r: tuple(str(x) for x in r))


def test_stream_extracts_equal_batch_with_late_rows_and_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    folder, n_files = _arrival_folder(spark, tmp_path, root)
    out = str(tmp_path / "stream")
    parts = sorted(p.name for p in folder.iterdir())
    half = tmp_path / "half"
    half.mkdir()
    # First run sees only the first half of the arrival files.
    for name in parts[: len(parts) // 2]:
        shutil.copytree(folder / name, half / name)
    src = read_stream_dir(spark, str(half) + "/*", "click_log", max_files_per_trigger=2)
    stream_jobs.stream_daily_extracts(spark, root, out=out, sources={"click_log": src})
    for name in parts[len(parts) // 2:]:
        shutil.copytree(folder / name, half / name)
    src = read_stream_dir(spark, str(half) + "/*", "click_log", max_files_per_trigger=2)
    got = stream_jobs.stream_daily_extracts(spark, root, out=out, sources={"click_log": src})
    got_rows = sorted(spark_rows(got), key=lambda r: tuple(str(x) for x in r))
    assert got_rows == _batch_long(spark, root)
    # Complete days were compacted into the daily extract layout.
    assert (tmp_path / "stream" / "extracts" / "histogram").exists()


def _mtimes(folder):
    import os
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            out[os.path.join(dirpath, n)] = os.path.getmtime(os.path.join(dirpath, n))
    return out


def test_stream_income_tiers_equal_batch_and_keep_finished_days(spark, tmp_path):
    root = data_dir("sf0.001")
    out = tmp_path / "tiers"
    got = stream_jobs.stream_income_tiers(spark, root, out=str(out))
    want = segmentation.segment_users(spark, root).select("user_key", "total_score", "income")
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))
    scored = sorted(p.name for p in (out / "scores").iterdir())
    assert scored and scored[-1] == "as_of=2026-03-25"
    day = segmentation.segment_users(spark, root, end="2026-03-20").select(
        "user_key", "total_score", "income")
    written = spark.read.parquet(str(out / "scores" / "as_of=2026-03-20")).select(
        "user_key", "total_score", "income")
    assert sorted(spark_rows(written)) == sorted(spark_rows(day))
    before = _mtimes(out / "scores")
    again = stream_jobs.stream_income_tiers(spark, root, out=str(out))
    assert sorted(spark_rows(again)) == sorted(spark_rows(want))
    assert _mtimes(out / "scores") == before


def test_windows_share_merged_partials(spark, tmp_path):
    store, day = PartialStore(spark, str(tmp_path)), dt.date(2026, 3, 1)
    phone, mac = ((7, os, 2048, "m", "", 800, 600, day) for os in ("android", "macos"))
    for batch, rows in enumerate(([phone, mac], [phone])):
        store.write_batch("device_metrics", spark.createDataFrame(rows, EXTRACT_SCHEMAS["hardware"]), batch)
    catalog = spark.createDataFrame([], "model STRING, raw_cate INT, class_score DOUBLE")
    merged = stream_jobs.merged_extracts(store, catalog)
    assert [tuple(r) for r in merged.hardware.collect()] == [(7, day, 5.0)]
    # no window goes back to the partials, which grow with every batch
    assert not any("/partials/" in f for frame in vars(merged).values() for f in frame.inputFiles())


def test_stream_geocode_cache_rerun_adds_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "geo")
    first = stream_jobs.stream_geocode_cache(spark, root, out=out).count()
    again = stream_jobs.stream_geocode_cache(spark, root, out=out)
    assert again.count() == first
    assert again.select("lat", "lon").distinct().count() == first
    # points abroad are remembered too, so no point is ever looked up again
    kept = spark.read.parquet(f"{out}/cache").select("lat", "lon")
    points = G.distinct_points(spark.read.parquet(f"{root}/geo_points.parquet"))
    assert kept.count() == kept.distinct().count() == points.count() > first


@pytest.mark.parametrize("day", [dt.date(2026, 3, 28)])
def test_click_extracts_long_equals_separate_extracts(spark, day):
    from tierline.operators import extracts as X
    from tierline.plans.inputs import split_click_extracts
    t = Tables(spark, data_dir("sf0.001"))
    rules = X.clean_rule_lists(t.url_lists)
    clicks = t.click_log.where(F.col("event_date") == day)
    cats, pay, hist = split_click_extracts(X.click_extracts_long(clicks, rules))
    assert sorted(spark_rows(cats)) == sorted(spark_rows(
        X.daily_category_visits(clicks, X.category_domains(rules))))
    assert sorted(spark_rows(pay)) == sorted(spark_rows(
        X.payment_counts(clicks, X.payment_patterns(rules))))
    assert sorted(spark_rows(hist)) == sorted(spark_rows(
        X.hourly_histogram(clicks, X.blocked_hosts(rules))))
