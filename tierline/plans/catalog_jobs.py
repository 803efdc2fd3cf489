"""CPU catalog jobs: canonical keys, vendor price list cleaning and catalog matching.

Catalogs are small lookup tables; device CPU strings come from the hardware
dictionary.  Matching is an equi-join on the canonical key; set sizes and
overlaps are plain aggregates and a null-safe ``intersect``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.cpus import cpu_key, strip_cpu_word
from tierline.sources.tables import Tables

_KEY_SQL = """CASE WHEN contains(lower({s}), 'ghz') THEN
  CASE WHEN lower(regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-1]) = 'ghz'
         THEN regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[1] || ' @ ' || regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-2]
              || regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-1]
       WHEN contains(lower(regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-1]), 'ghz')
         THEN regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-2] || ' @ ' || regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-1]
       ELSE regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[1] || ' @ ' || regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-3]
              || regexp_extract_all({s}, '[a-zA-Z0-9.\\-]+')[-2] END END"""


def _key_sql(expr: str) -> str:
    return _KEY_SQL.format(s=expr)


def price_list_keys(cpu_prices: DataFrame) -> DataFrame:
    """Price-list rows with their canonical key (``CPU `` removed first)."""
    return cpu_prices.withColumn("cpu_key", cpu_key(strip_cpu_word(F.col("cpu_model"))))


def clean_vendor_list(vendor_cpus: DataFrame) -> DataFrame:
    """Complete vendor rows without repeated headers, keyed (no ``CPU `` removal)."""
    full = vendor_cpus.where(F.col("cpu_model").isNotNull() & F.col("status").isNotNull()
                             & F.col("price").isNotNull())
    return full.where(F.col("price") != "Price").select(
        "cpu_model", "price", cpu_key(F.col("cpu_model")).alias("cpu_key"))


def canonicalize_cpus(spark: SparkSession, root: str) -> DataFrame:
    """Canonical ``model @ clock`` key of every price-list CPU name."""
    return price_list_keys(Tables(spark, root).cpu_prices).select("cpu_model", "cpu_key")


CANONICALIZE_CPUS_SQL = ("SELECT cpu_model, " + _key_sql("replace(cpu_model, 'CPU ', '')")
                         + " AS cpu_key FROM cpu_prices")


def clean_price_list(spark: SparkSession, root: str) -> DataFrame:
    """The scraped vendor list without incomplete rows, the filler column or headers."""
    return clean_vendor_list(Tables(spark, root).vendor_cpus)


CLEAN_PRICE_LIST_SQL = ("SELECT cpu_model, price, " + _key_sql("cpu_model") + """ AS cpu_key
FROM vendor_cpus WHERE cpu_model IS NOT NULL AND status IS NOT NULL AND price IS NOT NULL
  AND price <> 'Price'""")


def cpu_catalog_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by the price list and the vendor list, with both set sizes."""
    t = Tables(spark, root)
    a = price_list_keys(t.cpu_prices).select("cpu_key").distinct()
    b = clean_vendor_list(t.vendor_cpus).select("cpu_key").distinct()
    sizes = a.agg(F.count(F.lit(1)).alias("n_a")).crossJoin(
        b.agg(F.count(F.lit(1)).alias("n_b")))
    # ``intersect`` treats nulls as equal, so a null key shared by both is kept.
    # The sizes table is one row: a bounded broadcast.
    return a.intersect(b).crossJoin(F.broadcast(sizes)).select(
        "cpu_key", F.col("n_a").cast("long"), F.col("n_b").cast("long"))


CPU_CATALOG_OVERLAP_SQL = f"""WITH a AS (SELECT DISTINCT {_key_sql("replace(cpu_model, 'CPU ', '')")} AS k FROM cpu_prices),
b AS (SELECT DISTINCT {_key_sql("cpu_model")} AS k FROM vendor_cpus
  WHERE cpu_model IS NOT NULL AND status IS NOT NULL AND price IS NOT NULL AND price <> 'Price')
SELECT k AS cpu_key, (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b
FROM (SELECT k FROM a INTERSECT SELECT k FROM b)"""


def cpu_catalog_matching(spark: SparkSession, root: str) -> DataFrame:
    """Each device CPU key with its presence in both catalogs and its list price."""
    t = Tables(spark, root)
    dev = (t.hw_codes.where(F.col("kind") == "cpu")
           .select(cpu_key(strip_cpu_word(F.col("label"))).alias("cpu_key"))
           .where(F.col("cpu_key").isNotNull()).distinct())
    prices = price_list_keys(t.cpu_prices).groupBy("cpu_key").agg(
        F.max("price_vnd").alias("price_vnd"))
    vendor = clean_vendor_list(t.vendor_cpus).select("cpu_key").distinct().withColumn(
        "in_vendor_list", F.lit(True))
    return (dev.join(prices.withColumn("in_price_list", F.lit(True)), "cpu_key", "left")
            .join(vendor, "cpu_key", "left")
            .select("cpu_key", F.coalesce("in_price_list", F.lit(False)).alias("in_price_list"),
                    F.coalesce("in_vendor_list", F.lit(False)).alias("in_vendor_list"),
                    F.col("price_vnd").cast("long")))


CPU_CATALOG_MATCHING_SQL = f"""WITH d AS (SELECT DISTINCT {_key_sql("replace(label, 'CPU ', '')")} AS k
  FROM hw_codes WHERE kind = 'cpu'),
p AS (SELECT {_key_sql("replace(cpu_model, 'CPU ', '')")} AS k, price_vnd FROM cpu_prices),
v AS (SELECT DISTINCT {_key_sql("cpu_model")} AS k FROM vendor_cpus
  WHERE cpu_model IS NOT NULL AND status IS NOT NULL AND price IS NOT NULL AND price <> 'Price')
SELECT d.k AS cpu_key, EXISTS (SELECT 1 FROM p WHERE p.k = d.k) AS in_price_list,
  EXISTS (SELECT 1 FROM v WHERE v.k = d.k) AS in_vendor_list,
  (SELECT max(price_vnd) FROM p WHERE p.k = d.k) AS price_vnd
FROM d WHERE d.k IS NOT NULL"""
