"""Reviews on small made-up rows, with expected values written out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tierline.config import CATEGORIES, Campaign
from tierline.plans import diagnostics, reviews

DAY = dt.date(2026, 3, 10)
NEXT = DAY + dt.timedelta(days=1)


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_category_pairs(spark):
    totals = spark.createDataFrame([(1, "airline"), (1, "hotel"), (2, "airline"), (2, "airline"), (3, "tour")],
                                   "user_key LONG, category STRING")
    out = {(r.category_a, r.category_b): (r.users_a, r.users_b, r.users_both, r.overlap)
           for r in reviews.category_cooccurrence_of(totals).collect()}
    assert len(out) == 15
    assert out["airline", "hotel"] == (2, 1, 1, 0.5)
    assert out["airline", "tour"] == (2, 1, 0, 0.0)
    assert out["luxury", "resort"] == (0, 0, 0, None)
    assert reviews.category_cooccurrence_of(totals.limit(0)).where("users_a = 0 AND overlap IS NULL").count() == 15


def test_suggested_domains(spark):
    category = CATEGORIES[0]
    visits = [("a", "listed.com"), ("a", "new.com"), ("a", "new.com"), ("b", "listed.com"), ("b", "new.com"),
              ("c", "new.com"), ("c", "rare.com"), ("d", None), ("a", "rare.com")]
    clicks = spark.createDataFrame([(u, d and f"https://www.{d}/x") for u, d in visits], "user_id STRING, request STRING")
    lists = spark.createDataFrame([(category, "listed.com")], "list_name STRING, entry STRING")
    out = reviews.suggest_list_domains_of(clicks, lists, min_members=2)
    # both members visit new.com, and 3 of 4 users do
    assert _rows(out, "category", "domain", "members", "visitors") == [(category, "new.com", 2, 3)]
    assert out.first().lift == pytest.approx((2 / 2) / (3 / 4))


def test_lookup_gaps(spark):
    metrics = spark.createDataFrame(
        [("a", DAY, 1, 0, 7), ("a", DAY, 1, 0, 7), ("b", NEXT, 2, 0, None), ("b", NEXT, 3, 5, 7)],
        "user_id STRING, event_date DATE, hw_class LONG, cpu LONG, screen LONG")
    codes = spark.createDataFrame([("model", 1, "Phone "), ("model", 2, "Phone"), ("cpu", 5, "x"), ("screen", 7, None)],
                                  "kind STRING, code LONG, label STRING")
    regions = spark.createDataFrame([("a", DAY, [2, 10]), ("a", DAY, [9, 30, 10]), ("b", DAY, [4])],
                                    "user_id STRING, event_date DATE, regions ARRAY<LONG>")
    out = reviews.lookup_gaps_of(metrics, regions, codes, spark.createDataFrame([("Phone",)], "model STRING"),
                                 spark.createDataFrame([(30,)], "district_id LONG"))
    assert _rows(out, "kind", "value", "users", "last_seen") == [
        ("cpu", "0", 2, NEXT), ("district", "2", 1, DAY), ("model", "3", 1, NEXT), ("model_class", "Phone ", 1, DAY)]


def test_cache_hit_rate(spark):
    square = [(106.0, 10.0), (106.2, 10.0), (106.2, 10.2), (106.0, 10.2), (106.0, 10.0)]
    areas = spark.createDataFrame([(1, "P", "D", "C", square)], "area_id LONG, province STRING, district STRING, "
                                  "commune STRING, ring ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")
    home, far, new = (10.1, 106.1), (50.0, 50.0), (10.15, 106.1)
    points = spark.createDataFrame(
        [(DAY, *home), (DAY, *home), (DAY, *far), (NEXT, *home), (NEXT, *far), (NEXT, *new), (NEXT, *new), (NEXT, None, 1.0)],
        "event_date DATE, lat DOUBLE, lon DOUBLE")
    out = reviews.geocode_cache_hit_rate_of(points, areas)
    assert _rows(out, "event_date", "points", "hits", "hit_rate", "to_geocode") == [(DAY, 3, 0, 0.0, 2), (NEXT, 4, 1, 0.25, 2)]


def test_audience_churn(spark):
    schema = "browser_id STRING, income INT"
    before = spark.createDataFrame([("a", 3), ("a", 3), ("b", 3), ("", 3), ("c", 0)], schema)
    after = spark.createDataFrame([("a", 3), ("c", 3), ("b", 0)], schema)
    campaigns = [Campaign(3, 11, NEXT, "top"), Campaign(0, 12, DAY - dt.timedelta(days=2), "ends"),
                 Campaign(1, 13, NEXT, "nobody"), Campaign(0, 14, DAY - dt.timedelta(days=9), "over")]
    out = reviews.audience_churn_of(before, after, campaigns, DAY, NEXT)
    assert _rows(out, "campaign", "category_id", "size_before", "size_after", "entered", "exited", "stayed") == [
        ("ends", 12, 1, 0, 0, 1, 0), ("nobody", 13, 0, 0, 0, 0, 0), ("top", 11, 3, 2, 1, 2, 1)]


def test_separation_counts_ties_as_half(spark):
    scored = spark.createDataFrame([(True, 3.0, 1.0), (True, 1.0, 1.0), (False, 1.0, 1.0), (False, 0.0, 1.0)],
                                   "buys BOOLEAN, good DOUBLE, flat DOUBLE")
    # pairs of good: 3>1, 3>0, 1=1, 1>0
    assert _rows(reviews.separation_of(scored, ("good", "flat")), "column_name", "buyers", "others", "auc") == [
        ("flat", 2, 2, 0.5), ("good", 2, 2, 3.5 / 4)]
    assert _rows(reviews.separation_of(scored.where("buys"), ("good",)), "buyers", "others", "auc") == [(2, 0, None)]
    assert _rows(reviews.separation_of(scored.limit(0), ("good",)), "buyers", "others", "auc") == [(0, 0, None)]


def test_propensity_is_the_penalised_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 6, (80, 2)).astype(float)
    y = (x[:, 0] + rng.normal(0, 2, 80) > 3).astype(float)
    design, w = np.c_[np.ones(80), x], np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01])
    for _ in range(30):  # Newton steps on the mean log loss plus 0.005 times the squared weights
        p = 1 / (1 + np.exp(-design @ w))
        w -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) / 80 + penalty,
                             design.T @ (p - y) / 80 + penalty @ w)
    rows = spark.createDataFrame([(i, bool(b), *map(float, v)) for i, (b, v) in enumerate(zip(y, x))],
                                 "user_key LONG, buys BOOLEAN, s DOUBLE, t DOUBLE")
    got = [r.probability for r in reviews.propensity_of(rows, rows, ("s", "t")).orderBy("user_key").collect()]
    np.testing.assert_allclose(got, 1 / (1 + np.exp(-design @ w)), rtol=1e-3)
    for training, want in ((rows.where("buys"), 1.0), (rows.where("NOT buys"), 0.0), (rows.limit(0), None)):
        assert {r.probability for r in reviews.propensity_of(training, rows, ("s", "t")).collect()} == {want}


def test_score_spread(spark):
    scores = spark.createDataFrame([tuple([1.0] * 12 + [t]) for t in (2.0, 4.0)],
                                   ", ".join(f"{c} DOUBLE" for c in reviews.REVIEWED_SCORES))
    out = {r.column_name: (r.users, r.mean_score, r.sd_score) for r in reviews.score_spread(scores).collect()}
    assert len(out) == 13 and out["total_score"] == (2, 3.0, 1.0) and out["age_score"] == (2, 1.0, 0.0)
    assert reviews.score_spread(scores.limit(0)).count() == 0


def test_tier_comparison(spark):
    dist = spark.createDataFrame(
        [("daily", 0, 10, 0.5, 0.5), ("daily", 1, 10, 0.5, 1.0), ("month", 0, 20, 1.0, 1.0), ("month", 1, 0, 0.0, 1.0)],
        "period_name STRING, income INT, users LONG, share DOUBLE, cum_share DOUBLE")
    out = {(r.section, r.label): r.value for r in diagnostics.compare_tiers(dist, ["daily", "month"]).collect()}
    assert out["tier_share_daily", "1"] == 0.5
    # expected 15 and 5 in each period: 4 cells of 25/15 and 25/5
    assert out["chi_square", "statistic"] == pytest.approx(2 * 25 / 15 + 2 * 25 / 5)
    assert out["chi_square", "dof"] == 1 and out["chi_square", "p_value"] < 0.001
    assert out["kolmogorov_smirnov", "d"] == 0.5
