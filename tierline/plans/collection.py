"""Collection jobs: raw logs -> pseudonymised daily extracts.

Single-extract reports (``daily_category_visits``, ``payment_counts`` ...)
return one extract over the requested days.  ``collect_daily_extracts`` and
``collect_range_extracts`` are the production jobs: they scan each raw table
once for the whole range, compute the eight click extracts in one
aggregation, write every extract under its own name partitioned by
``event_date`` (a rerun replaces exactly the range's days) and report row and
user counts read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.config import DEFAULT_DAYS, DEFAULT_END
from tierline.operators import extracts as X
from tierline.plans import duckdb_sql as Q
from tierline.plans.inputs import (EXTRACT_NAMES, Extracts, extracts_from_store,
                                   split_click_extracts, window_start)
from tierline.session import checkpointed, dataset_path
from tierline.sources.sinks import write_date_partitions
from tierline.sources.tables import Tables, as_date, require_columns, scan_day, scan_range

_ALL_IDS = """SELECT user_id FROM click_log UNION SELECT user_id FROM device_metrics
  UNION SELECT user_id FROM region_log UNION SELECT user_id FROM demography
  UNION SELECT user_id FROM geo_points"""


def pseudonymize_users(spark: SparkSession, root: str) -> DataFrame:
    """Every raw browser id seen in the five logs with its 64-bit user key."""
    t = Tables(spark, root)
    ids = (t.click_log.select("user_id").union(t.device_metrics.select("user_id"))
           .union(t.region_log.select("user_id")).union(t.demography.select("user_id"))
           .union(t.geo_points.select("user_id")).distinct())
    return X.pseudonymize(ids)


PSEUDONYMIZE_USERS_SQL = f"WITH {Q.user_keys_cte(_ALL_IDS)} SELECT user_id, user_key FROM user_keys"


def enrich_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every click row with host, host without ``www.`` and registered domain."""
    return X.enrich_domains(Tables(spark, root).click_log)


ENRICH_DOMAINS_SQL = f"""WITH {Q.CLICKS_ENRICHED_CTE}
SELECT user_id, event_date, event_time, request, redirect, transition, host, host_nowww, domain
FROM clicks_e"""


def read_rule_lists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty ``(list_name, entry)`` pairs of the rule files."""
    return X.clean_rule_lists(Tables(spark, root).url_lists)


READ_RULE_LISTS_SQL = f"WITH {Q.RULES_CTE} SELECT list_name, entry FROM rules"


def demography_snapshot(spark: SparkSession, root: str, day=DEFAULT_END) -> DataFrame:
    """Distinct demographic labels per user for one day."""
    t = Tables(spark, root)
    return X.demography_snapshot(scan_day(t.demography, day)).select("user_key", "gender", "age")


DEMOGRAPHY_SNAPSHOT_SQL = f"""WITH {Q.user_keys_cte('SELECT user_id FROM demography')}
SELECT DISTINCT k.user_key, d.gender, d.age FROM demography d JOIN user_keys k USING (user_id)
WHERE d.event_date = DATE '2026-03-28'"""


def user_devices(spark: SparkSession, root: str, day=DEFAULT_END) -> DataFrame:
    """Distinct decoded device tuples per user for one day."""
    t = Tables(spark, root)
    return X.user_devices(scan_day(t.device_metrics, day), t.hw_codes).select(*X.DEVICE_COLUMNS)


USER_DEVICES_SQL = ("WITH " + Q.window_extract_ctes(DEFAULT_END, DEFAULT_END) + """
SELECT user_key, os_name, sys_ram_mb, hw_class, cpu, screen_width, screen_height FROM devices""")


def user_regions(spark: SparkSession, root: str, day=DEFAULT_END) -> DataFrame:
    """Location code and province of each distinct region path of a day."""
    t = Tables(spark, root)
    return X.user_regions(scan_day(t.region_log, day))


USER_REGIONS_SQL = ("WITH " + Q.window_extract_ctes(DEFAULT_END, DEFAULT_END) + """
SELECT user_key, event_date, location, province FROM regions""")


def daily_category_visits(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Requests per user, day and interest category (all days unless a range is given)."""
    t = Tables(spark, root)
    clicks = t.click_log if start is None else scan_range(t.click_log, start, end)
    rules = X.clean_rule_lists(t.url_lists)
    return X.daily_category_visits(clicks, X.category_domains(rules))


_ALL_DAYS = (as_date("1900-01-01"), as_date("2999-12-31"))

DAILY_CATEGORY_VISITS_SQL = ("WITH " + Q.window_extract_ctes(*_ALL_DAYS)
                             + "\nSELECT user_key, event_date, category, count FROM visits")


def payment_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Checkout-success requests per user and day."""
    t = Tables(spark, root)
    clicks = t.click_log if start is None else scan_range(t.click_log, start, end)
    rules = X.clean_rule_lists(t.url_lists)
    return X.payment_counts(clicks, X.payment_patterns(rules))


PAYMENT_COUNTS_SQL = ("WITH " + Q.window_extract_ctes(*_ALL_DAYS)
                      + "\nSELECT user_key, event_date, count FROM pay_rows")


def hourly_histogram(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Foreground requests per user, day and UTC hour, blocked hosts excluded."""
    t = Tables(spark, root)
    clicks = t.click_log if start is None else scan_range(t.click_log, start, end)
    rules = X.clean_rule_lists(t.url_lists)
    return X.hourly_histogram(clicks, X.blocked_hosts(rules))


HOURLY_HISTOGRAM_SQL = ("WITH " + Q.window_extract_ctes(*_ALL_DAYS)
                        + "\nSELECT user_key, event_date, hour, count FROM hist")


# ---------------------------------------------------------------- production jobs

def collect_extracts(spark: SparkSession, root: str, start, end, store: str) -> Extracts:
    """Compute and write the eleven extracts of ``[start, end]`` under ``store``.

    Each raw table is scanned once: what comes from it is checkpointed to the
    shared folder first, and the writes, which also look for the days that have
    rows, read the checkpoint.
    """
    require_columns(spark, root)
    t = Tables(spark, root)
    start, end = as_date(start), as_date(end)
    rules = X.clean_rule_lists(t.url_lists)
    long = X.click_extracts_long(scan_range(t.click_log, start, end), rules).transform(checkpointed)
    cats, pay, hist = split_click_extracts(long)
    ex = Extracts(
        demography=checkpointed(X.demography_snapshot(scan_range(t.demography, start, end))),
        hardware=checkpointed(X.user_devices(scan_range(t.device_metrics, start, end), t.hw_codes)),
        location=checkpointed(X.user_regions(scan_range(t.region_log, start, end))),
        category_visits=cats, payment=pay, histogram=hist)
    for name, df in ex.named().items():
        write_date_partitions(df, f"{store}/{name}", start, end)
    return extracts_from_store(spark, store, start, end)


def extract_counts(ex: Extracts, by_day: bool) -> DataFrame:
    """Rows and distinct users per extract (and day)."""
    keys = ["event_date"] if by_day else []
    parts = []
    for name, df in ex.named().items():
        parts.append(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count_distinct("user_key").alias("users"))
                     .select(F.lit(name).alias("extract_name"), *keys, "n_rows", "users"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collect_daily_extracts(spark: SparkSession, root: str, day=DEFAULT_END,
                           store: str | None = None) -> DataFrame:
    """Daily collection job: write the day's eleven extracts, report their sizes."""
    store = store or dataset_path(spark, root, "extracts")
    ex = collect_extracts(spark, root, day, day, store)
    counts = extract_counts(ex, by_day=False)
    names = spark.createDataFrame([(n,) for n in EXTRACT_NAMES], "extract_name STRING")
    # Checkpointed so the report stays valid when a rerun replaces the files.
    return F.broadcast(names).join(counts, "extract_name", "left").select(
        "extract_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users")).transform(checkpointed)


def _extract_rows_sql(start, end) -> str:
    """SQL CTEs ending in ``ext(extract_name, user_key, event_date)`` for a range."""
    return ("WITH " + Q.window_extract_ctes(start, end) + """,
ext AS (
  SELECT 'demography' AS extract_name, user_key, event_date FROM demo_rows
  UNION ALL SELECT 'hardware', user_key, event_date FROM devices
  UNION ALL SELECT 'location', user_key, event_date FROM regions
  UNION ALL SELECT category, user_key, event_date FROM visits
  UNION ALL SELECT 'payment', user_key, event_date FROM pay_rows
  UNION ALL SELECT 'histogram', user_key, event_date FROM hist)""")


COLLECT_DAILY_EXTRACTS_SQL = (_extract_rows_sql(DEFAULT_END, DEFAULT_END) + """,
names AS (SELECT unnest(['demography', 'hardware', 'location', 'airline', 'luxury', 'resort',
  'hotel', 'tour', 'shopping', 'payment', 'histogram']) AS extract_name)
SELECT n.extract_name, count(e.user_key) AS n_rows, count(DISTINCT e.user_key) AS users
FROM names n LEFT JOIN ext e USING (extract_name) GROUP BY n.extract_name""")


def collect_range_extracts(spark: SparkSession, root: str, start="2026-03-15",
                           end=DEFAULT_END, store: str | None = None) -> DataFrame:
    """Range collection job: every day's extracts in one run, sizes per extract and day."""
    store = store or dataset_path(spark, root, "extracts")
    ex = collect_extracts(spark, root, start, end, store)
    return extract_counts(ex, by_day=True).where(F.col("n_rows") > 0).select(
        "extract_name", "event_date", F.col("n_rows").cast("long"),
        F.col("users").cast("long")).transform(checkpointed)


COLLECT_RANGE_EXTRACTS_SQL = (_extract_rows_sql(as_date("2026-03-15"), DEFAULT_END) + """
SELECT extract_name, event_date, count(*) AS n_rows, count(DISTINCT user_key) AS users
FROM ext GROUP BY ALL""")


def _extract_user_rows(ex: Extracts) -> DataFrame:
    parts = [df.select(F.lit(name).alias("extract_name"), "user_key", "event_date")
             for name, df in ex.named().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw_extracts(spark: SparkSession, root: str, start, end) -> Extracts:
    from tierline.plans.inputs import extracts_from_raw
    return extracts_from_raw(spark, root, start, end)


def user_universe(spark: SparkSession, root: str, end=DEFAULT_END,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Distinct users of the window's extracts and how many extracts hold each."""
    ex = _raw_extracts(spark, root, window_start(end, days), end)
    rows = _extract_user_rows(ex)
    # At most eleven names per user: a bounded set per group.
    return rows.groupBy("user_key").agg(
        F.size(F.collect_set("extract_name")).cast("int").alias("n_extracts"))


USER_UNIVERSE_SQL = (_extract_rows_sql(window_start(DEFAULT_END, DEFAULT_DAYS), DEFAULT_END) + """
SELECT user_key, count(DISTINCT extract_name)::INT AS n_extracts FROM ext GROUP BY user_key""")


def approx_user_counts(spark: SparkSession, root: str, start=None, end=None,
                       rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Rows and approximate distinct users per extract and day, for monitoring.

    Users are counted with a HyperLogLog++ sketch (``rsd`` relative standard
    deviation).  Groups whose estimate is below ``exact_below`` are recounted
    exactly in a second, cheap pass restricted to those groups, so small
    counts are exact while large ones never need a full distinct shuffle.
    """
    ex = _raw_extracts(spark, root, start or _ALL_DAYS[0], end or _ALL_DAYS[1])
    rows = _extract_user_rows(ex)
    keys = ["extract_name", "event_date"]
    approx = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.approx_count_distinct("user_key", rsd).alias("a"))
    small = (approx.where(F.col("a") < exact_below).select(*keys))
    exact = (rows.join(small, keys, "left_semi").groupBy(*keys)
             .agg(F.count_distinct("user_key").alias("e")))
    return approx.join(exact, keys, "left").select(
        *keys, F.col("n_rows").cast("long"),
        F.coalesce(F.col("e"), F.col("a")).cast("long").alias("approx_users"))
