"""Queries without a SQL statement, checked against exact or direct computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tierline.plans import collection, diagnostics, feature_jobs, segmentation
from tierline.plans.scoring import score_window

FRACTIONS = (0.35, 0.80, 0.92)


def _within_rank(sorted_vals, q, cut):
    n = len(sorted_vals)
    tol = max(1.0, 0.01 * n)
    return any(v == cut and abs((i + 1) - q * n) <= tol for i, v in enumerate(sorted_vals))


def test_approx_category_cuts_rank_error(spark, root):
    totals = feature_jobs.category_totals(spark, root).collect()
    by_cat = {}
    for r in totals:
        by_cat.setdefault(r.category, []).append(float(r.total))
    rows = feature_jobs.approx_category_cuts(spark, root).collect()
    assert {r.category for r in rows} == set(by_cat)
    for r in rows:
        vals = sorted(by_cat[r.category])
        assert r.n_users == len(vals)
        assert r.cut1 <= r.cut2 <= r.cut3
        for q, cut in zip(FRACTIONS, (r.cut1, r.cut2, r.cut3)):
            assert _within_rank(vals, q, cut), (r.category, q, cut)


def test_approx_income_cuts_rank_error(spark, root):
    vals = sorted(r.total_score for r in score_window(spark, root, keep_eligible=True)
                  .where("eligible").collect())
    row = segmentation.approx_income_cuts(spark, root).collect()[0]
    assert row.n_eligible == len(vals)
    for q, cut in zip(FRACTIONS, (row.cut1, row.cut2, row.cut3)):
        assert _within_rank(vals, q, cut)


def test_approx_user_counts_error_bound(spark, root):
    from tierline.plans.collection import _extract_user_rows, _raw_extracts
    ex = _raw_extracts(spark, root, "1900-01-01", "2999-12-31")
    exact = {(r.extract_name, r.event_date): (r.n, r.u) for r in _extract_user_rows(ex)
             .groupBy("extract_name", "event_date")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_key").alias("u"))
             .collect()}
    got = collection.approx_user_counts(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n, u = exact[(r.extract_name, r.event_date)]
        assert r.n_rows == n
        if u < 100:
            assert r.approx_users == u
        else:
            assert abs(r.approx_users - u) <= 0.05 * u


def test_period_chi_square_direct(spark, root):
    shares = diagnostics.period_tier_shares(spark, root, periods=diagnostics.COMPARED_PERIODS)
    table = {}
    for r in shares.collect():
        table.setdefault(r.period_name, {})[r.income] = r.users
    cols = [t for t in range(4) if any(table[p].get(t, 0) for p in table)]
    rows = [[table[p].get(t, 0) for t in cols] for p in sorted(table)]
    n = sum(map(sum, rows))
    stat = 0.0
    for i, row in enumerate(rows):
        for j, o in enumerate(row):
            e = sum(row) * sum(r[j] for r in rows) / n
            stat += (o - e) ** 2 / e
    dof = (len(rows) - 1) * (len(cols) - 1)
    got = diagnostics.period_chi_square(spark, root).collect()[0]
    assert got.dof == dof and got.n == n
    assert math.isclose(got.statistic, stat, rel_tol=1e-9)
    assert 0.0 <= got.p_value <= 1.0


def test_score_diagnostics_sections(spark, root):
    rows = diagnostics.score_diagnostics(spark, root).collect()
    sections = {r.section for r in rows}
    assert sections == {"summary", "tier_share", "tier_share_daily", "tier_share_two_weeks", "chi_square",
                        "kolmogorov_smirnov", "histogram_from_5", "share_above"}
    tier_sum = sum(r.value for r in rows if r.section == "tier_share")
    assert math.isclose(tier_sum, 1.0)
    for period in ("daily", "two_weeks"):
        assert math.isclose(sum(r.value for r in rows if r.section == f"tier_share_{period}"), 1.0)
    tests = {(r.section, r.label): r.value for r in rows}
    assert 0.0 <= tests["chi_square", "p_value"] <= 1.0 and 0.0 <= tests["kolmogorov_smirnov", "d"] <= 1.0
