"""Per-user features over a look-back window of daily extracts.

Inputs are the daily extracts of ``operators.extracts`` already restricted to
the window; outputs have one row per user (or per user and category).  Every
feature is one hash aggregation keyed by ``user_key`` with map-side partial
aggregation, and cuts are joined back as a tiny broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.config import (AGE_SCORES, CATEGORY_TIER_SCORES, DAILY_THRESHOLDS,
                             GENDER_SCORES, OUTLIER_FRACTION, PAYMENT_SCORE,
                             TIER_FRACTIONS, WORK_HOURS, WORKSTATION_THRESHOLD)
from tierline.functions.scoring import lookup, tier_ties_down
from tierline.operators.percentiles import exact_cuts


# ---------------------------------------------------------------- categories

def category_totals(daily_visits: DataFrame) -> DataFrame:
    """Visits per user and category summed over the window."""
    return (daily_visits.groupBy("user_key", "category")
            .agg(F.sum("count").cast("long").alias("total")))


def category_cuts(totals: DataFrame, fractions=TIER_FRACTIONS) -> DataFrame:
    """Exact interpolated percentile cuts of each category's user totals."""
    return exact_cuts(totals, "total", fractions, by=("category",))


def category_affinity(totals: DataFrame, fractions=TIER_FRACTIONS,
                      tier_scores=CATEGORY_TIER_SCORES, demote_outliers: bool = False,
                      outlier_fraction: float = OUTLIER_FRACTION) -> DataFrame:
    """Population-relative tier (ties go down) and score per user and category.

    With ``demote_outliers`` a total at or above the category's
    ``outlier_fraction`` percentile is flagged and placed in tier 0.
    """
    fr = list(fractions) + ([outlier_fraction] if demote_outliers else [])
    cuts = exact_cuts(totals, "total", fr, by=("category",), n_col=None)
    # One row per category: bounded by the number of category lists.
    joined = totals.join(F.broadcast(cuts), "category")
    tier = tier_ties_down(F.col("total"), [F.col(f"cut{i + 1}") for i in range(len(fractions))])
    cols = [F.col("user_key"), F.col("category"), F.col("total")]
    if demote_outliers:
        outlier = F.coalesce(F.col("total") >= F.col(f"cut{len(fr)}"), F.lit(False))
        tier = F.when(outlier, F.lit(0)).otherwise(tier)
        out = joined.select(*cols, tier.alias("tier"), outlier.alias("outlier"))
    else:
        out = joined.select(*cols, tier.alias("tier"))
    out = out.withColumn("score", lookup(F.col("tier"), tier_scores).cast("double"))
    order = ["user_key", "category", "total", "tier", "score"] + (
        ["outlier"] if demote_outliers else [])
    return out.select(*order)


def category_activity(daily_visits: DataFrame, thresholds=DAILY_THRESHOLDS,
                      active_score: float = 2.0, inactive_score: float = 1.0) -> DataFrame:
    """Active when any single day's count reaches the category threshold."""
    per = daily_visits.groupBy("user_key", "category").agg(
        F.max("count").cast("long").alias("max_daily"))
    threshold = lookup(F.col("category"), thresholds)
    active = F.coalesce(F.col("max_daily") >= threshold, F.lit(False))
    return per.select("user_key", "category", "max_daily", active.alias("active"),
                      F.when(active, F.lit(float(active_score)))
                      .otherwise(F.lit(float(inactive_score))).alias("score"))


# ---------------------------------------------------------------- demography

def demography_scores(snapshot: DataFrame, gender_scores=GENDER_SCORES,
                      age_scores=AGE_SCORES) -> DataFrame:
    """Gender and age scores per user: the maximum over the given rows."""
    return snapshot.groupBy("user_key").agg(
        F.max(lookup(F.col("gender"), gender_scores, 0.0)).cast("double").alias("gender_score"),
        F.max(lookup(F.col("age"), age_scores, 0.0)).cast("double").alias("age_score"))


# ---------------------------------------------------------------- payment

def payment_score(payments: DataFrame, score: float = PAYMENT_SCORE) -> DataFrame:
    """A fixed score for every user with a checkout success, whatever the count."""
    return payments.select("user_key").distinct().withColumn("payment_score", F.lit(float(score)))


# ---------------------------------------------------------------- hours

def hour_distribution(histogram: DataFrame) -> DataFrame:
    """Share of each user's requests in each UTC hour, ``h_0`` .. ``h_23``."""
    sums = [F.sum(F.when(F.col("hour") == h, F.col("count")).otherwise(0)).alias(f"c{h}")
            for h in range(24)]
    per = histogram.groupBy("user_key").agg(F.sum("count").alias("_total"), *sums)
    return per.where(F.col("_total") > 0).select(
        "user_key", *[(F.col(f"c{h}") / F.col("_total")).alias(f"h_{h}") for h in range(24)])


def workstation_flag(histogram: DataFrame, work_hours=WORK_HOURS,
                     threshold: float = WORKSTATION_THRESHOLD) -> DataFrame:
    """Working-hours share per user and the office-workstation flag (share > threshold)."""
    lo, hi = work_hours
    in_hours = F.col("hour").between(lo, hi)
    per = histogram.groupBy("user_key").agg(
        F.sum("count").alias("_total"),
        F.sum(F.when(in_hours, F.col("count")).otherwise(0)).alias("_work"))
    share = F.col("_work") / F.col("_total")
    return per.where(F.col("_total") > 0).select(
        "user_key", share.alias("work_share"), (share > F.lit(threshold)).alias("work_station"))
