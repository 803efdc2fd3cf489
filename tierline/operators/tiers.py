"""Merging user features and placing users in income tiers.

``merge_features`` replaces a chain of full outer joins by one union and one
aggregation keyed by ``user_key``: each feature frame is projected to the wide
score schema (nulls elsewhere), all are unioned, and ``max`` per user merges
them.  That is one shuffle for any number of features, it tolerates duplicate
users (conflicting rows resolve to the maximum), and skewed users are
absorbed by partial aggregation.

``classify_income`` totals the scores, decides eligibility, computes the
population cuts over eligible users with one global aggregate (a one-row
table joined back by broadcast) and assigns tiers where ties go down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.config import CATEGORIES, TIER_FRACTIONS
from tierline.functions.scoring import tier_ties_down
from tierline.operators.percentiles import exact_cuts

SCORE_COLUMNS = ("payment_score", "gender_score", "age_score", "device_score",
                 "address_score", "travel_score") + tuple(f"{c}_score" for c in CATEGORIES)
BOOKING_CATEGORIES = ("airline", "resort", "hotel", "tour")
SCORE_TABLE_COLUMNS = ("user_key", "work_station") + SCORE_COLUMNS + (
    "booking", "total_score", "income")


def category_columns(affinity: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Long ``(user_key, category, score)`` rows projected to one score column per category.

    No aggregation here: ``merge_features`` folds the rows per user.
    """
    return affinity.select("user_key", *[
        F.when(F.col("category") == c, F.col("score")).alias(f"{c}_score") for c in categories])


def merge_features(frames: list[DataFrame], columns=SCORE_COLUMNS,
                   flags=("work_station",)) -> DataFrame:
    """Outer merge of per-user feature frames: one row per user, missing scores 0."""
    wanted = ("user_key",) + tuple(flags) + tuple(columns)
    parts = [f.select(*[c for c in f.columns if c in wanted]) for f in frames]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    for c in wanted:
        if c not in union.columns:
            union = union.withColumn(c, F.lit(None).cast("boolean" if c in flags else "double"))
    merged = union.groupBy("user_key").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in flags],
        *[F.coalesce(F.max(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    return merged


def total_and_eligibility(scores: DataFrame, columns=SCORE_COLUMNS) -> DataFrame:
    """Add ``booking``, ``total_score`` (rounded to 6 places) and ``eligible``."""
    total = F.lit(0.0)
    for c in columns:
        total = total + F.col(c)
    booking = (F.col("airline_score") + F.col("resort_score") + F.col("hotel_score")
               + F.col("tour_score")) > 0
    out = scores.withColumn("booking", booking).withColumn("total_score", F.round(total, 6))
    eligible = (F.col("total_score") > 0) & ~(
        F.col("work_station") & F.col("booking") & (F.col("payment_score") == 0))
    return out.withColumn("eligible", eligible)


def income_cuts(scored: DataFrame, fractions=TIER_FRACTIONS) -> DataFrame:
    """One row: exact interpolated cuts of eligible totals, rounded to 6 places."""
    cuts = exact_cuts(scored.where("eligible"), "total_score", fractions, n_col=None)
    return cuts.select(*[F.round(F.col(f"cut{i + 1}"), 6).alias(f"cut{i + 1}")
                         for i in range(len(fractions))])


def classify_income(scores: DataFrame, fractions=TIER_FRACTIONS,
                    keep_eligible: bool = False) -> DataFrame:
    """Score table with ``booking``, ``total_score`` and ``income`` tier 0..3."""
    scored = total_and_eligibility(scores)
    cuts = income_cuts(scored, fractions)
    # A global aggregate is exactly one row: a bounded broadcast.
    joined = scored.crossJoin(F.broadcast(cuts))
    tier = tier_ties_down(F.col("total_score"),
                          [F.col(f"cut{i + 1}") for i in range(len(fractions))])
    out = joined.withColumn("income", F.when(F.col("eligible"), tier).otherwise(F.lit(0)))
    cols = list(SCORE_TABLE_COLUMNS) + (["eligible"] if keep_eligible else [])
    return out.select(*cols)
