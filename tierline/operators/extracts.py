"""Per-day extracts: the partial aggregates the daily scoring is built on.

Each extract keeps ``event_date`` so the same code serves one day, a date
range or a stream micro-batch; counts are additive over days, so a look-back
total is a plain sum of daily extracts (partial then final aggregation).
All grouping is by ``user_key`` plus a few low-cardinality columns, so Spark's
map-side partial aggregation absorbs hot users (crawlers) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.config import (BLOCKED_HOSTS_LIST, CATEGORIES, PAYMENT_PATTERNS_LIST,
                             SECOND_LEVEL_SUFFIXES)
from tierline.functions.ids import user_key
from tierline.functions.timeutil import utc_hour
from tierline.functions.urls import host, host_without_www, registered_domain


# ---------------------------------------------------------------- rule lists

def clean_rule_lists(url_lists: DataFrame) -> DataFrame:
    """Distinct non-empty ``(list_name, entry)`` lines, kept exactly as read."""
    return (url_lists.where(F.col("entry").isNotNull() & (F.col("entry") != ""))
            .select("list_name", "entry").distinct())


def category_domains(rules: DataFrame, categories=CATEGORIES) -> DataFrame:
    """``(category, domain)`` pairs of the interest-category lists."""
    return (rules.where(F.col("list_name").isin(*categories))
            .select(F.col("list_name").alias("category"), F.col("entry").alias("domain")))


def blocked_hosts(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("list_name") == BLOCKED_HOSTS_LIST).select(F.col("entry").alias("host"))


def payment_patterns(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("list_name") == PAYMENT_PATTERNS_LIST).select(
        F.col("entry").alias("pattern"))


# ---------------------------------------------------------------- row enrichments

def pseudonymize(df: DataFrame) -> DataFrame:
    """Add the signed 64-bit ``user_key`` of the raw ``user_id``."""
    return df.withColumn("user_key", user_key(F.col("user_id")))


def enrich_domains(clicks: DataFrame, suffixes=SECOND_LEVEL_SUFFIXES) -> DataFrame:
    """Add ``host``, ``host_nowww`` and registered ``domain`` of the request URL."""
    with_host = clicks.withColumn("host", host(F.col("request")))
    return (with_host.withColumn("host_nowww", host_without_www(F.col("host")))
            .withColumn("domain", registered_domain(F.col("host"), suffixes)))


# ---------------------------------------------------------------- extracts

def demography_snapshot(demography: DataFrame) -> DataFrame:
    """Distinct ``(user_key, event_date, gender, age)``; null labels kept as values."""
    return pseudonymize(demography).select("user_key", "event_date", "gender", "age").distinct()


def decode_hardware(metrics: DataFrame, hw_codes: DataFrame) -> DataFrame:
    """Replace model, CPU and screen codes by their dictionary labels (null if unknown)."""
    codes = (hw_codes.select("kind", "code", "label", "width", "height"))
    models = codes.where(F.col("kind") == "model").select(
        F.col("code").alias("m_code"), F.col("label").alias("model_label"))
    cpus = codes.where(F.col("kind") == "cpu").select(
        F.col("code").alias("c_code"), F.col("label").alias("cpu_label"))
    screens = codes.where(F.col("kind") == "screen").select(
        F.col("code").alias("s_code"), F.col("width").alias("screen_width"),
        F.col("height").alias("screen_height"))
    return (metrics
            .join(models, metrics["hw_class"] == models["m_code"], "left")
            .join(cpus, metrics["cpu"] == cpus["c_code"], "left")
            .join(screens, metrics["screen"] == screens["s_code"], "left")
            .select(*[c for c in metrics.columns if c not in ("hw_class", "cpu", "screen")],
                    F.col("model_label").alias("hw_class"), F.col("cpu_label").alias("cpu"),
                    "screen_width", "screen_height"))


DEVICE_COLUMNS = ("user_key", "os_name", "sys_ram_mb", "hw_class", "cpu",
                  "screen_width", "screen_height")


def user_devices(metrics: DataFrame, hw_codes: DataFrame) -> DataFrame:
    """Distinct decoded device tuples per user and day."""
    decoded = decode_hardware(pseudonymize(metrics), hw_codes)
    return decoded.select("event_date", *DEVICE_COLUMNS).distinct()


def user_regions(region_log: DataFrame) -> DataFrame:
    """Per distinct ``(user, day, path)`` of two or more codes: location and province.

    The location is the second-last code of the coarse-to-fine path; the
    province is characters 2-4 of its decimal text (empty when shorter).
    """
    paths = (pseudonymize(region_log)
             .where(F.size("regions") >= 2)
             .select("user_key", "event_date", "regions").distinct())
    location = F.element_at("regions", -2)
    return paths.select("user_key", "event_date", location.alias("location"),
                        F.substring(location.cast("string"), 2, 3).alias("province"))


def daily_category_visits(clicks: DataFrame, domains: DataFrame) -> DataFrame:
    """Requests per user, day and category, matched exactly on the registered domain."""
    enriched = enrich_domains(pseudonymize(clicks)).where(F.col("domain").isNotNull())
    dims = (domains.select("category", "domain").distinct())
    return (enriched.select("user_key", "event_date", "domain")
            .join(dims, "domain")
            .groupBy("user_key", "event_date", "category").agg(F.count(F.lit(1)).alias("count")))


def like_regex(patterns: list[str]) -> str:
    """One regular expression for strings that are LIKE any of the patterns."""
    def part(pattern: str) -> str:
        return "".join({"%": ".*", "_": "."}.get(c) or (c if c.isalnum() else "\\" + c if c.isascii() else c)
                       for c in pattern)
    return rf"(?s)\A(?:{'|'.join(map(part, patterns))})\z"


def payment_match(patterns: list[str]):
    """Predicate: request or redirect LIKE any of the patterns (case-sensitive)."""
    if not patterns:
        return F.lit(False)
    regex = like_regex(patterns)
    return (F.coalesce(F.col("request").rlike(regex), F.lit(False))
            | F.coalesce(F.col("redirect").rlike(regex), F.lit(False)))


def _pattern_list(patterns: DataFrame) -> list[str]:
    """The lines of a rule file that people keep by hand."""
    return sorted(r["pattern"] for r in patterns.select("pattern").distinct().collect() if r["pattern"])


def payment_counts(clicks: DataFrame, patterns: DataFrame) -> DataFrame:
    """Checkout-success requests per user and day; a row counts once.

    The pattern list is compiled into one regular expression, which is applied
    once to each of the two URLs.
    """
    plist = _pattern_list(patterns)
    return (pseudonymize(clicks).where(payment_match(plist))
            .groupBy("user_key", "event_date").agg(F.count(F.lit(1)).alias("count")))


def hourly_histogram(clicks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Foreground requests per user, day and UTC hour, without blocked hosts."""
    enriched = (enrich_domains(pseudonymize(clicks))
                .where((F.col("transition") != 255) & F.col("request").isNotNull())
                .select("user_key", "event_date", "event_time", "host_nowww"))
    hosts = (blocked.select("host").distinct())
    kept = enriched.join(hosts, enriched["host_nowww"] == hosts["host"], "left_anti")
    return (kept.select("user_key", "event_date", utc_hour(F.col("event_time")).alias("hour"))
            .groupBy("user_key", "event_date", "hour").agg(F.count(F.lit(1)).alias("count")))


# ---------------------------------------------------------------- one pass over clicks

def click_extracts_long(clicks: DataFrame, rules: DataFrame,
                        categories=CATEGORIES) -> DataFrame:
    """All eight click extracts from one scan and one aggregation, in long form.

    Rows: ``(extract_name, user_key, event_date, hour, count)`` where
    ``extract_name`` is a category (hour null), ``payment`` (hour null) or
    ``histogram`` (hour set).  Category and blocked-host lookups are attached
    by broadcast hash joins, the payment patterns as one literal predicate,
    then each click row emits its keys and a single ``groupBy`` counts them.
    """
    enriched = enrich_domains(pseudonymize(clicks))
    doms = (
        category_domains(rules, categories).groupBy("domain")
        .agg(F.array_sort(F.collect_set("category")).alias("_cats")))
    hosts = (blocked_hosts(rules).distinct()
                              .select(F.col("host").alias("_bhost"), F.lit(True).alias("_blocked")))
    plist = _pattern_list(payment_patterns(rules))
    tagged = (enriched
              .join(doms, "domain", "left")
              .join(hosts, enriched["host_nowww"] == hosts["_bhost"], "left"))
    null_hour = F.lit(None).cast("int")
    keys = F.concat(
        F.transform(F.coalesce(F.col("_cats"), F.array().cast("array<string>")),
                    lambda c: F.struct(c.alias("extract_name"), null_hour.alias("hour"))),
        F.when(payment_match(plist),
               F.array(F.struct(F.lit("payment").alias("extract_name"), null_hour.alias("hour"))))
        .otherwise(F.array().cast("array<struct<extract_name:string,hour:int>>")),
        F.when((F.col("transition") != 255) & F.col("request").isNotNull()
               & F.col("_blocked").isNull(),
               F.array(F.struct(F.lit("histogram").alias("extract_name"),
                                utc_hour(F.col("event_time")).alias("hour"))))
        .otherwise(F.array().cast("array<struct<extract_name:string,hour:int>>")))
    exploded = tagged.select("user_key", "event_date", F.explode(keys).alias("k"))
    return (exploded.groupBy(F.col("k.extract_name").alias("extract_name"), "user_key",
                             "event_date", F.col("k.hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))
