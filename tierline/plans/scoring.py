"""Daily income scoring over a look-back window (the flagship job's core).

From the window's extracts: category affinity, payment, workstation flag,
demography (end day only), best device and location scores are computed as
one-row-per-user frames, merged with a single union + aggregation, totalled,
and tiered against the eligible population's percentile cuts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.config import DEFAULT_DAYS, DEFAULT_END, Scorecard
from tierline.operators import devices as D
from tierline.operators import features as FE
from tierline.operators import locations as L
from tierline.operators import tiers as TI
from tierline.plans.inputs import Extracts, extracts_from_raw, window_start
from tierline.session import checkpointed
from tierline.sources.tables import Tables, as_date, scan_day, scan_range


@dataclass
class Features:
    """The per-user feature frames of one window."""

    affinity: DataFrame      # user_key, category, total, tier, score
    payment: DataFrame       # user_key, payment_score
    workstation: DataFrame   # user_key, work_share, work_station
    demography: DataFrame    # user_key, gender_score, age_score
    devices: DataFrame       # user_key, device_score
    locations: DataFrame     # user_key, address_score, n_provinces, travel_score


def compute_features(ex: Extracts, end, catalog: DataFrame | None, region_dim: DataFrame,
                     card: Scorecard = Scorecard()) -> Features:
    """All feature frames from extracts already restricted to the window.

    Without ``catalog``, the rows of the hardware extract already have their ``device_score``.
    """
    totals = FE.category_totals(ex.category_visits)
    return Features(
        affinity=FE.category_affinity(totals, card.tier_fractions, card.category_tier_scores,
                                      demote_outliers=card.demote_outliers),
        payment=FE.payment_score(ex.payment, card.payment_score),
        workstation=FE.workstation_flag(ex.histogram, card.work_hours,
                                        card.workstation_threshold),
        demography=FE.demography_scores(scan_day(ex.demography, end), card.gender_scores,
                                        card.age_scores),
        devices=(D.best_score(ex.hardware) if catalog is None
                 else D.best_device_score(ex.hardware, catalog)),
        locations=L.location_scores(ex.location, region_dim, card.major_cities),
    )


def merge_scores(f: Features) -> DataFrame:
    """One row per user with all twelve scores and the workstation flag."""
    return TI.merge_features([
        f.payment, f.workstation.select("user_key", "work_station"), f.demography, f.devices,
        f.locations.select("user_key", "address_score", "travel_score"),
        TI.category_columns(f.affinity)])


def score_extracts(ex: Extracts, end, catalog: DataFrame | None, region_dim: DataFrame,
                   card: Scorecard = Scorecard(), keep_eligible: bool = False) -> DataFrame:
    """The score table: features, total, eligibility and income tier per user."""
    feats = compute_features(ex, end, catalog, region_dim, card)
    return TI.classify_income(merge_scores(feats), card.tier_fractions,
                              keep_eligible=keep_eligible)


def lookups(spark: SparkSession, root: str, card: Scorecard = Scorecard()):
    """The device catalog and region dimension of a data folder."""
    t = Tables(spark, root)
    return D.device_catalog(t.model_classes), L.build_region_dim(t.districts, card.major_cities)


def score_window(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                 card: Scorecard = Scorecard(), keep_eligible: bool = False) -> DataFrame:
    """Score table for the ``days`` days ending on ``end``, straight from the raw logs."""
    end = as_date(end)
    ex = extracts_from_raw(spark, root, window_start(end, days), end)
    catalog, region_dim = lookups(spark, root, card)
    return score_extracts(ex, end, catalog, region_dim, card, keep_eligible)


def features_window(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                    card: Scorecard = Scorecard()) -> Features:
    end = as_date(end)
    ex = extracts_from_raw(spark, root, window_start(end, days), end)
    catalog, region_dim = lookups(spark, root, card)
    return compute_features(ex, end, catalog, region_dim, card)


def resolve_identities(scores: DataFrame, browser_map: DataFrame) -> DataFrame:
    """Scored users with their browser id; users without a mapping are dropped.

    Both sides are keyed by the user hash and grow with the data, so this is a
    plain shuffle join on the key (no broadcast).
    """
    ids = browser_map.select(F.col("hash_id").alias("user_key"),
                             F.substring_index("value", "|", 1).alias("browser_id"))
    return scores.select("user_key", "income").join(ids, "user_key").select(
        "user_key", "browser_id", "income")


def feature_windows(spark: SparkSession, root: str, windows,
                    card: Scorecard = Scorecard()) -> list[Features]:
    """Feature frames of several ``(end, days)`` windows from one extract computation.

    Daily extracts are additive and carry their day, so the extracts of the
    union of the windows are computed once and each window selects its days.
    """
    windows = [(as_date(e), d) for e, d in windows]
    ex = extracts_from_raw(spark, root, min(window_start(e, d) for e, d in windows),
                           max(e for e, _ in windows))
    # every window reads these again, so the logs are scanned once for all
    ex = replace(ex, demography=checkpointed(ex.demography), hardware=checkpointed(ex.hardware),
                 location=checkpointed(ex.location))
    catalog, region_dim = lookups(spark, root, card)
    out = []
    for end, days in windows:
        start = window_start(end, days)
        sub = Extracts(**{k: scan_range(getattr(ex, k), start, end) for k in (
            "demography", "hardware", "location", "category_visits", "payment", "histogram")})
        out.append(compute_features(sub, end, catalog, region_dim, card))
    return out


def score_windows(spark: SparkSession, root: str, windows, card: Scorecard = Scorecard(),
                  keep_eligible: bool = False) -> list[DataFrame]:
    """Score tables of several ``(end, days)`` windows from one extract computation."""
    return [TI.classify_income(merge_scores(f), card.tier_fractions, keep_eligible=keep_eligible)
            for f in feature_windows(spark, root, windows, card)]
