"""Golden cases for the scoring rules, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tierline.config import Campaign
from tierline.functions.cpus import cpu_key, strip_cpu_word
from tierline.functions.scoring import tier_ties_down, tier_ties_up
from tierline.functions.stats import chi2_survival, erfc
from tierline.operators import devices as D
from tierline.operators import extracts as X
from tierline.operators import features as FE
from tierline.operators import geocode as G
from tierline.operators import locations as L
from tierline.operators import tiers as TI
from tierline.operators.percentiles import exact_cuts, exact_cuts_by_rank
from tierline.plans.daily import active_campaigns
from tierline.plans.diagnostics import chi_square_of


def test_cpu_family_scores(spark):
    cases = [("i3-8130U", 3.5), ("G5500", 1.0), ("i9-9960X", 5.0), ("i7-9700K", 5.0),
             ("i5-8500", 3.5), ("i3-7350K", 2.0), ("J3060", 2.0), ("M3-8100Y", 3.5),
             ("N5000", 2.0), ("E-2176M", 5.0)]
    rows = [(f"intel {m} (4M Cache, 2.40 GHz)", s) for m, s in cases]
    df = spark.createDataFrame(rows, "cpu STRING, want DOUBLE")
    got = df.select("want", D.cpu_family_score(F.col("cpu")).alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_cpu_family_needs_intel(spark):
    df = spark.createDataFrame([("AMD Ryzen 5 3600",), ("Intel Atom Z3735F",)], "cpu STRING")
    got = [r[0] for r in df.select(D.cpu_family_score(F.col("cpu"))).collect()]
    assert got == [None, None]


def test_device_score_rules(spark):
    devices = spark.createDataFrame(
        [(1, "ios", "intel i9-9900K", None), (2, "linux", "AMD A8", "Model X"),
         (3, "chromeos", "intel i9-9900K", None), (4, "Windows", "intel i9-9900K", None),
         (5, "windows", None, None)],
        "user_key BIGINT, os_name STRING, cpu STRING, hw_class STRING")
    catalog = spark.createDataFrame([("Model X", 14118, 3.5)],
                                    "model STRING, raw_cate INT, class_score DOUBLE")
    got = {r.user_key: r.device_score for r in D.score_devices(devices, catalog).collect()}
    assert got == {1: 4.0, 2: 3.5, 3: 0.0, 4: 0.0, 5: 0.0}


def test_device_catalog_keeps_best_class(spark):
    mc = spark.createDataFrame([("A", 14115), ("A", 14119), ("A", 14119), ("B ", 14118),
                                ("B", 14115)], "model STRING, raw_cate INT")
    got = {r.model: (r.raw_cate, r.class_score) for r in D.device_catalog(mc).collect()}
    assert got == {"A": (14119, 4.5), "B ": (14118, 3.5), "B": (14115, 2.0)}


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "v DOUBLE")
    row = exact_cuts(df, "v", [0.35, 0.80, 0.92, 0.995], n_col=None).collect()[0]
    assert [round(x, 6) for x in row] == [4.15, 8.2, 9.28, 9.955]


def test_rank_percentiles_match_exact(spark):
    import random
    rnd = random.Random(7)
    vals = [(rnd.random(),) for _ in range(5000)] + [(0.5,)] * 300
    df = spark.createDataFrame(vals, "v DOUBLE")
    want = exact_cuts(df, "v", [0.0, 0.3, 0.7, 1.0], n_col=None).collect()[0]
    got = exact_cuts_by_rank(df, "v", [0.0, 0.3, 0.7, 1.0], buckets=16).collect()[0]
    assert got["n"] == len(vals)
    for i in range(4):
        assert math.isclose(got[f"cut{i + 1}"], want[i], rel_tol=1e-12)


def test_category_affinity_tiers(spark):
    totals = spark.createDataFrame([(i, "airline", i) for i in range(1, 11)],
                                   "user_key BIGINT, category STRING, total BIGINT")
    got = {r.total: r.score for r in FE.category_affinity(totals).collect()}
    assert [got[t] for t in range(1, 11)] == [1, 1, 1, 1, 2, 2, 2, 2, 3.8, 5]
    demoted = {r.total: (r.tier, r.score, r.outlier)
               for r in FE.category_affinity(totals, demote_outliers=True).collect()}
    assert demoted[10] == (0, 1.0, True) and demoted[9] == (2, 3.8, False)


def test_tie_rules(spark):
    df = spark.createDataFrame([(13.0,), (12.9,)], "x DOUBLE")
    cuts = [9.5, 13.0, 15.5]
    got = df.select(tier_ties_down(F.col("x"), cuts).alias("down"),
                    tier_ties_up(F.col("x"), cuts).alias("up")).collect()
    assert (got[0].down, got[0].up) == (1, 2)
    assert (got[1].down, got[1].up) == (1, 1)


def test_region_path_location(spark):
    log = spark.createDataFrame(
        [("u", dt.date(2026, 3, 1), [2, 1041000000, 1041005000, 1041005007]),
         ("u", dt.date(2026, 3, 1), [2]), ("u", dt.date(2026, 3, 1), []),
         ("u", dt.date(2026, 3, 1), None), ("u", dt.date(2026, 3, 1), [2, 1041000000])],
        "user_id STRING, event_date DATE, regions ARRAY<BIGINT>")
    got = sorted((r.location, r.province) for r in X.user_regions(log).collect())
    assert got == [(2, ""), (1041005000, "041")]


def test_activity_never_sums_days(spark):
    visits = spark.createDataFrame(
        [(1, dt.date(2026, 3, 1), "airline", 14), (1, dt.date(2026, 3, 2), "airline", 14),
         (2, dt.date(2026, 3, 1), "airline", 15)],
        "user_key BIGINT, event_date DATE, category STRING, count BIGINT")
    got = {r.user_key: (r.active, r.score) for r in FE.category_activity(visits).collect()}
    assert got == {1: (False, 1.0), 2: (True, 2.0)}


def test_location_scores(spark):
    dim = spark.createDataFrame([(1001001000, "X", 1001000000, " Bảo Long ")],
                                "district_id BIGINT, district_name STRING, province_id BIGINT, "
                                "province_name STRING")
    regions = spark.createDataFrame(
        [(7, dt.date(2026, 3, 2), 1001001000, "001"), (7, dt.date(2026, 3, 2), 1002009000, "002")],
        "user_key BIGINT, event_date DATE, location BIGINT, province STRING")
    row = L.location_scores(regions, L.build_region_dim(dim)).collect()[0]
    assert (row.address_score, row.n_provinces, row.travel_score) == (3.0, 2, 4.0)


def test_first_location_per_province_prefers_latest_then_smallest(spark):
    regions = spark.createDataFrame(
        [(1, dt.date(2026, 3, 1), 5, "001"), (1, dt.date(2026, 3, 3), 9, "001"),
         (1, dt.date(2026, 3, 3), 8, "001")],
        "user_key BIGINT, event_date DATE, location BIGINT, province STRING")
    row = L.first_location_per_province(regions).collect()[0]
    assert (row.event_date, row.location) == (dt.date(2026, 3, 3), 8)


def test_workstation_threshold(spark):
    hist = spark.createDataFrame(
        [(1, 19, 97), (1, 20, 3), (2, 19, 95), (2, 20, 5)],
        "user_key BIGINT, hour INT, count BIGINT")
    got = {r.user_key: r.work_station for r in FE.workstation_flag(hist).collect()}
    assert got == {1: True, 2: False}


def test_hour_shares_sum_to_one(spark):
    hist = spark.createDataFrame([(1, h, h + 1) for h in range(0, 24, 3)],
                                 "user_key BIGINT, hour INT, count BIGINT")
    row = FE.hour_distribution(hist).collect()[0]
    assert math.isclose(sum(row[f"h_{h}"] for h in range(24)), 1.0)


def test_ineligible_workstation_is_tier_zero(spark):
    cols = TI.SCORE_COLUMNS
    base = {c: 0.0 for c in cols}
    rows = []
    for i, total in enumerate([1.0, 2.0, 3.0, 4.0, 5.0]):
        r = dict(base, user_key=i, work_station=False, age_score=total)
        rows.append(r)
    rows.append(dict(base, user_key=99, work_station=True, hotel_score=1.0, age_score=30.0))
    df = spark.createDataFrame(rows).select("user_key", "work_station", *cols)
    out = {r.user_key: r.income for r in TI.classify_income(df).collect()}
    assert out[99] == 0
    assert out[4] == 3


def test_nobody_eligible_gives_tier_zero(spark):
    cols = TI.SCORE_COLUMNS
    rows = [dict({c: 0.0 for c in cols}, user_key=1, work_station=False)]
    df = spark.createDataFrame(rows).select("user_key", "work_station", *cols)
    assert [r.income for r in TI.classify_income(df).collect()] == [0]


def test_campaign_gate():
    today = dt.date(2026, 3, 28)
    c = [Campaign(0, 1, today - dt.timedelta(days=2), "keep"),
         Campaign(0, 2, today - dt.timedelta(days=3), "drop")]
    assert [x.name for x in active_campaigns(c, today)] == ["keep"]


def test_box_edges(spark):
    pts = spark.createDataFrame([(8.33, 105.0), (8.32, 105.0), (23.4, 110.001), (None, 105.0)],
                                "lat DOUBLE, lon DOUBLE")
    got = {(r.lat, r.lon): r.abroad for r in G.flag_out_of_bounds(pts).collect()}
    assert got == {(8.33, 105.0): False, (8.32, 105.0): True, (23.4, 110.001): False}


def test_place_name_normalisation(spark):
    # Place names made up for the test.
    areas = spark.createDataFrame(
        [("Huế, Thừa Thiên - Huế", "Quận A - B"), ("Tỉnh Hòa Bình", "X"), ("Hòa Bình", "Y")],
        "province STRING, district STRING")
    got = {r.province: (r.province_norm, r.district_norm)
           for r in G.normalize_places(areas).collect()}
    assert got["Huế, Thừa Thiên - Huế"] == ("huế, thừa thiên huế", "quận a-b")
    assert got["Tỉnh Hòa Bình"][0] == "hòa bình"


def test_cpu_keys(spark):
    df = spark.createDataFrame(
        [("Intel(R) Core(TM) i3-4005U CPU @ 1.70GHz", "i3-4005U @ 1.70GHz"),
         ("i3-8130U (4M cache, 2.20 GHz)", "i3-8130U @ 2.20GHz"),
         ("i3-2506K (3M Cache, up to 2.03GHz)", "to @ 2.03GHz"),
         ("Intel Pentium N3700", None)], "name STRING, want STRING")
    got = df.select("want", cpu_key(strip_cpu_word(F.col("name"))).alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_url_parts(spark):
    # Host names made up for the test.
    df = spark.createDataFrame(
        [("https://www.shop.com.test/a?b",), ("WWW.A.TEST/x",), ("m.news.vn.test:8080/p",),
         ("single",), ("http://x.co.test",), (None,)], "request STRING")
    got = [(r.host, r.host_nowww, r.domain) for r in X.enrich_domains(df).collect()]
    assert got == [("www.shop.com.test", "shop.com.test", "shop.com.test"),
                   ("WWW.A.TEST", "WWW.A.TEST", "A.TEST"),
                   ("m.news.vn.test", "m.news.vn.test", "vn.test"),
                   ("single", "single", "single"),
                   ("x.co.test", "x.co.test", "x.co.test"),
                   (None, None, None)]


def test_payment_like_is_literal(spark):
    clicks = spark.createDataFrame(
        [("u", dt.date(2026, 3, 1), "https://pay.test/r?status=ok", None),
         ("u", dt.date(2026, 3, 1), "https://pay.test/rXstatus=ok", None),
         ("u", dt.date(2026, 3, 1), None, "https://pay.test/r?status=ok&x")],
        "user_id STRING, event_date DATE, request STRING, redirect STRING")
    patterns = spark.createDataFrame([("%pay.test/r?status=ok%",)], "pattern STRING")
    rows = X.payment_counts(clicks, patterns).collect()
    assert [r["count"] for r in rows] == [2]


def test_chi_square_golden(spark):
    table = [[11, 5, 1], [8, 6, 8], [3, 10, 12]]
    rows = [(f"r{i}", j, float(v)) for i, r in enumerate(table) for j, v in enumerate(r)]
    df = spark.createDataFrame(rows, "r STRING, c INT, o DOUBLE")
    got = chi_square_of(df, "r", "c", "o", n_rows=3, max_cols=3).collect()[0]
    assert round(got.statistic, 6) == 14.474605 and got.dof == 4
    assert round(got.p_value, 6) == 0.005925


@pytest.mark.parametrize("dof", [1, 2, 3, 4, 5, 7])
def test_chi2_survival_matches_series(spark, dof):
    xs = [0.5, 1.0, 3.0, 7.5, 15.0]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    got = [r[0] for r in df.select(chi2_survival(F.col("x"), dof)).collect()]

    def survival(x, k):
        if k % 2 == 0:
            return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
        term, total = 1.0, 1.0
        for i in range(2, (k - 1) // 2 + 1):
            term *= x / (2 * i - 1)
            total += term
        tail = math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * total if k > 1 else 0.0
        return math.erfc(math.sqrt(x / 2)) + tail

    for x, g in zip(xs, got):
        assert math.isclose(g, survival(x, dof), rel_tol=1e-6, abs_tol=1e-9)


def test_erfc_accuracy(spark):
    xs = [-2.0, -0.3, 0.0, 0.1, 0.9, 1.99, 2.0, 2.5, 4.0, 6.0]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert math.isclose(g, math.erfc(x), rel_tol=1e-12)


def test_apply_scorecard(spark):
    from tierline.config import AGE_SCORES, INTEL_FAMILY_SCORES, RAM_SCORE_BANDS
    from tierline.functions.scoring import (BandRule, ColumnRule, LookupRule, PatternRule,
                                            apply_scorecard)
    df = spark.createDataFrame([(3, 3000, "intel i7-8700", 2), (9, None, "amd", 0)],
                               "age INT, ram INT, cpu STRING, n INT")
    rules = [LookupRule("age", "age", AGE_SCORES), BandRule("ram", "ram", RAM_SCORE_BANDS, 5.0),
             PatternRule("cpu", "cpu", INTEL_FAMILY_SCORES),
             ColumnRule("twice", lambda: F.col("n") * 2)]
    rows = apply_scorecard(df, rules).collect()
    assert [(r.age_score, r.ram_score, r.cpu_score, r.twice_score) for r in rows] == [
        (4.5, 2.5, 5.0, 4.0), (0.0, None, None, 0.0)]


def test_missing_csv_extract_is_empty(spark, tmp_path):
    from pyspark.sql import types as T

    from tierline.sources.sinks import read_csv_extract, write_csv
    schema = T.StructType([T.StructField("browser_id", T.StringType()),
                           T.StructField("income", T.IntegerType())])
    assert read_csv_extract(spark, str(tmp_path / "never_written"), schema).count() == 0
    df = spark.createDataFrame([("a", 1), ("", 0), (None, 3)], schema)
    write_csv(df, str(tmp_path / "p"), shards=2)
    back = read_csv_extract(spark, str(tmp_path / "p"), schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_rank_percentiles_edge_cases(spark):
    empty = spark.createDataFrame([], "v DOUBLE")
    row = exact_cuts_by_rank(empty, "v", [0.7]).collect()[0]
    assert row["n"] == 0 and row["cut1"] is None
    one = spark.createDataFrame([(0.25,), (None,)], "v DOUBLE")
    row = exact_cuts_by_rank(one, "v", [0.0, 0.7, 1.0]).collect()[0]
    assert (row["n"], row["cut1"], row["cut2"], row["cut3"]) == (1, 0.25, 0.25, 0.25)
    same = spark.createDataFrame([(0.5,)] * 50, "v DOUBLE")
    row = exact_cuts_by_rank(same, "v", [0.35, 0.92], buckets=8).collect()[0]
    assert (row["n"], row["cut1"], row["cut2"]) == (50, 0.5, 0.5)
