"""Location features from the coarse-to-fine region log.

``build_region_dim`` turns the district dimension into the address label the
score uses; ``location_scores`` keeps one location per user and province over
the window (latest day, then smallest code), scores its address and counts
provinces for the travel score.  The per-(user, province) choice is an
aggregate (``min`` of a struct) rather than a window, so it gets map-side
partial aggregation and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.config import (MAJOR_CITIES, MAJOR_CITY_SCORE, OTHER_PLACE_SCORE,
                             TRAVEL_SCORE_MANY, TRAVEL_SCORES)

# Surrounding white space (Unicode-aware) of a name.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_name(col):
    """Lower-case (Unicode) and trim surrounding white space."""
    return F.regexp_replace(F.lower(col), _EDGE_SPACE, "")


def build_region_dim(districts: DataFrame, major_cities=MAJOR_CITIES) -> DataFrame:
    """District code -> address: the province for a major city, else the district."""
    d = districts.select("district_id", clean_name(F.col("district_name")).alias("district_name"),
                         clean_name(F.col("province_name")).alias("province_name"))
    address = F.when(F.col("province_name").isin(*major_cities), F.col("province_name")
                     ).otherwise(F.col("district_name"))
    return d.withColumn("address", address)


def first_location_per_province(regions: DataFrame) -> DataFrame:
    """One row per (user, province): the latest day, then the smallest location."""
    best = regions.groupBy("user_key", "province").agg(
        F.min(F.struct((-F.unix_date("event_date")).alias("d"), F.col("location").alias("l"),
                       F.col("event_date").alias("e"))).alias("k"))
    return best.select("user_key", "province", F.col("k.e").alias("event_date"),
                       F.col("k.l").alias("location"))


def location_scores(regions: DataFrame, region_dim: DataFrame, major_cities=MAJOR_CITIES,
                    travel_scores=TRAVEL_SCORES) -> DataFrame:
    """Mean address score and travel score per user over kept locations."""
    kept = first_location_per_province(regions)
    dim = (region_dim.select(F.col("district_id"), "address"))
    scored = kept.join(dim, kept["location"] == dim["district_id"], "left").select(
        "user_key", F.when(F.col("address").isin(*major_cities), F.lit(MAJOR_CITY_SCORE))
        .otherwise(F.lit(OTHER_PLACE_SCORE)).alias("s"))
    per = scored.groupBy("user_key").agg(F.avg("s").alias("address_score"),
                                          F.count(F.lit(1)).alias("n_provinces"))
    travel = None
    for n, score in travel_scores:
        cond = F.col("n_provinces") == n
        travel = F.when(cond, F.lit(score)) if travel is None else travel.when(cond, F.lit(score))
    travel = travel.otherwise(F.lit(TRAVEL_SCORE_MANY))
    return per.select("user_key", F.col("address_score").cast("double"),
                      F.col("n_provinces").cast("long"), travel.cast("double").alias("travel_score"))
