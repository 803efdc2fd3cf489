"""Device scoring: CPU families, hardware classes, OS, RAM/screen bands, prices.

Devices are the decoded, distinct tuples of the hardware extract.  Every rule
is an ordered CASE expression from ``config``; the model-class catalog and the
CPU price list are small lookups joined by size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.config import (CPU_SCORED_OS, DEVICE_OS_SCORES, HARDWARE_CLASS_SCORES,
                             INTEL_FAMILY_SCORES, OS_SCORES, RAM_PRICE_BANDS,
                             RAM_PRICE_ELSE, RAM_SCORE_BANDS, RAM_SCORE_ELSE,
                             SCREEN_PRICE_BANDS, SCREEN_PRICE_ELSE, SCREEN_SCORE_BANDS,
                             SCREEN_SCORE_ELSE)
from tierline.functions.scoring import (box_bands, first_matching_pattern, lookup,
                                        upper_bound_bands)


def cpu_family_score(cpu, families=INTEL_FAMILY_SCORES):
    """Score of the first Intel family pattern found in the CPU string; null otherwise."""
    is_intel = F.lower(cpu).contains("intel")
    return F.when(is_intel, first_matching_pattern(cpu, families, ignore_case=True))


def device_catalog(model_classes: DataFrame, class_scores=HARDWARE_CLASS_SCORES) -> DataFrame:
    """One row per distinct model: the raw class with the highest class score."""
    scored = model_classes.select(
        "model", "raw_cate", lookup(F.col("raw_cate"), class_scores).cast("double").alias("class_score"))
    best = scored.groupBy("model").agg(
        F.max_by(F.struct("raw_cate", "class_score"),
                 F.struct(F.coalesce("class_score", F.lit(float("-inf"))), "raw_cate")).alias("b"))
    return best.select("model", F.col("b.raw_cate").alias("raw_cate"),
                       F.col("b.class_score").alias("class_score"))


def score_devices(devices: DataFrame, catalog: DataFrame,
                  os_scores=DEVICE_OS_SCORES, cpu_os=CPU_SCORED_OS) -> DataFrame:
    """Per device row: phones and Macs by OS; Windows/Linux by CPU, else class; else 0."""
    cat = (catalog.select(F.col("model").alias("_model"), "class_score"))
    joined = devices.join(cat, devices["hw_class"] == cat["_model"], "left")
    by_hw = F.coalesce(cpu_family_score(F.col("cpu")), F.col("class_score"), F.lit(0.0))
    score = (F.when(F.col("os_name").isin(*os_scores.keys()), lookup(F.col("os_name"), os_scores))
             .when(F.col("os_name").isin(*cpu_os), by_hw)
             .otherwise(F.lit(0.0)))
    return joined.withColumn("device_score", score.cast("double")).drop("_model", "class_score")


def best_device_score(devices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Highest device score per user."""
    return best_score(score_devices(devices, catalog))


def best_score(scored: DataFrame) -> DataFrame:
    """Highest ``device_score`` per user of devices that are scored already."""
    return scored.groupBy("user_key").agg(F.max("device_score").alias("device_score"))


def os_score(metrics: DataFrame, scores=OS_SCORES) -> DataFrame:
    """Stand-alone OS score per user: maximum over the user's rows."""
    return metrics.groupBy("user_key").agg(
        F.max(lookup(F.col("os_name"), scores, 0.0)).cast("double").alias("os_score"))


def hardware_band_scores(devices: DataFrame) -> DataFrame:
    """RAM band and screen band scores per user (maximum over devices)."""
    ram = upper_bound_bands(F.col("sys_ram_mb"), RAM_SCORE_BANDS, RAM_SCORE_ELSE)
    screen = box_bands(F.col("screen_width"), F.col("screen_height"), SCREEN_SCORE_BANDS,
                       SCREEN_SCORE_ELSE)
    return devices.groupBy("user_key").agg(
        F.max(ram).cast("double").alias("ram_score"),
        F.max(screen).cast("double").alias("screen_score"))


def estimate_device_price(devices: DataFrame, cpu_prices: DataFrame) -> DataFrame:
    """CPU list price + RAM band price + screen band price; null when any is unknown."""
    prices = (cpu_prices.where(F.col("price_vnd").isNotNull())
                               .groupBy("cpu_model").agg(F.max("price_vnd").alias("cpu_price")))
    joined = devices.join(prices, devices["cpu"] == prices["cpu_model"], "left")
    ram = upper_bound_bands(F.col("sys_ram_mb"), RAM_PRICE_BANDS, RAM_PRICE_ELSE)
    screen = box_bands(F.col("screen_width"), F.col("screen_height"), SCREEN_PRICE_BANDS,
                       SCREEN_PRICE_ELSE)
    return joined.select("user_key", "cpu", "sys_ram_mb", "screen_width", "screen_height",
                         (F.col("cpu_price") + ram + screen).cast("long").alias("price"))
