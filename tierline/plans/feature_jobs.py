"""Feature reports: each per-user feature of the scoring model on its own.

These are the building blocks of the daily score, exposed as jobs so each can
be inspected, tuned or reused: category totals, cuts and affinity, the
older activity flag, demography, device, OS, hardware bands and price,
location and travel, payment, hour shares and the workstation flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.config import (CATEGORIES, DAILY_THRESHOLDS, DEFAULT_DAYS, DEFAULT_END,
                             EARLIER_ACTIVE_SCORES, EARLIER_AGE_SCORES,
                             EARLIER_GENDER_SCORES, EARLIER_OS_SCORES, RANGE_DAYS,
                             TIER_FRACTIONS, Scorecard)
from tierline.functions.scoring import lookup
from tierline.operators import devices as D
from tierline.operators import extracts as X
from tierline.operators import features as FE
from tierline.operators import locations as L
from tierline.operators import tiers as TI
from tierline.operators.percentiles import approx_cuts, exact_cuts, exact_cuts_by_rank
from tierline.plans import duckdb_sql as Q
from tierline.plans.inputs import extracts_from_raw, window_start
from tierline.session import checkpointed, dataset_path
from tierline.sources.sinks import write_table
from tierline.sources.tables import Tables, as_date, read_lookback, scan_day

_W13 = (window_start(DEFAULT_END, DEFAULT_DAYS), DEFAULT_END)
_W14 = (window_start(DEFAULT_END, RANGE_DAYS), DEFAULT_END)


def _with(window, body: str, end=DEFAULT_END) -> str:
    return ("WITH " + Q.window_extract_ctes(*window) + ",\n" + Q.feature_ctes(end) + "\n" + body)


def _clicks_window(spark, root, end, days):
    t = Tables(spark, root)
    return read_lookback(t.click_log, end, days), X.clean_rule_lists(t.url_lists)


def _visits(spark, root, end, days) -> DataFrame:
    clicks, rules = _clicks_window(spark, root, end, days)
    return X.daily_category_visits(clicks, X.category_domains(rules))


def _histogram(spark, root, end, days) -> DataFrame:
    clicks, rules = _clicks_window(spark, root, end, days)
    return X.hourly_histogram(clicks, X.blocked_hosts(rules))


# ---------------------------------------------------------------- categories

def category_totals(spark: SparkSession, root: str, end=DEFAULT_END,
                    days: int = DEFAULT_DAYS) -> DataFrame:
    """Visits per user and category over the window."""
    return FE.category_totals(_visits(spark, root, end, days))


CATEGORY_TOTALS_SQL = _with(_W13, "SELECT user_key, category, total FROM totals")


def percentile_cuts(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                    fractions=TIER_FRACTIONS) -> DataFrame:
    """Exact interpolated 35th/80th/92nd percentiles of each category's user totals."""
    totals = FE.category_totals(_visits(spark, root, end, days))
    return exact_cuts(totals, "total", fractions, by=("category",)).select(
        "category", F.col("n_users").cast("long"), "cut1", "cut2", "cut3")


PERCENTILE_CUTS_SQL = _with(_W13, """SELECT c.category, n.n_users, c1 AS cut1, c2 AS cut2, c3 AS cut3
FROM ccuts c JOIN (SELECT category, count(*) AS n_users FROM totals GROUP BY category) n USING (category)""")


def approx_category_cuts(spark: SparkSession, root: str, end=DEFAULT_END,
                         days: int = DEFAULT_DAYS, fractions=TIER_FRACTIONS,
                         accuracy: int = 10_000) -> DataFrame:
    """Per-category cuts from a quantile sketch (rank error at most n / accuracy)."""
    totals = FE.category_totals(_visits(spark, root, end, days))
    return approx_cuts(totals, "total", fractions, by=("category",), accuracy=accuracy).select(
        "category", F.col("n_users").cast("long"), "cut1", "cut2", "cut3")


def category_affinity(spark: SparkSession, root: str, end=DEFAULT_END,
                      days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Population-relative tier and score per user and category."""
    totals = FE.category_totals(_visits(spark, root, end, days))
    return FE.category_affinity(totals, card.tier_fractions, card.category_tier_scores)


CATEGORY_AFFINITY_SQL = _with(_W13, "SELECT user_key, category, total, tier, score FROM affinity_s")


def demote_outliers(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                    card: Scorecard = Scorecard()) -> DataFrame:
    """Category affinity with totals at or above the 99.5th percentile demoted to tier 0."""
    totals = FE.category_totals(_visits(spark, root, end, days))
    return FE.category_affinity(totals, card.tier_fractions, card.category_tier_scores,
                                demote_outliers=True)


DEMOTE_OUTLIERS_SQL = _with(_W13, """, o AS (SELECT category, quantile_cont(total::DOUBLE, 0.995) AS p FROM totals GROUP BY category)
SELECT a.user_key, a.category, a.total,
  CASE WHEN a.total >= o.p THEN 0 ELSE a.tier END AS tier,
  (CASE WHEN a.total >= o.p THEN 1.0 ELSE a.score END)::DOUBLE AS score,
  a.total >= o.p AS outlier
FROM affinity_s a JOIN o USING (category)""")


def category_activity(spark: SparkSession, root: str, end=DEFAULT_END, days: int = RANGE_DAYS,
                      thresholds=DAILY_THRESHOLDS) -> DataFrame:
    """Older scoring path: active when one day reaches the category threshold."""
    return FE.category_activity(_visits(spark, root, end, days), thresholds)


_ACTIVITY_CTE = """activity AS (SELECT user_key, category, max(count) AS max_daily,
  max(count) >= CASE category WHEN 'airline' THEN 15 WHEN 'luxury' THEN 10 WHEN 'resort' THEN 8
    WHEN 'hotel' THEN 10 WHEN 'tour' THEN 8 WHEN 'shopping' THEN 20 END AS active
  FROM visits GROUP BY user_key, category)"""

CATEGORY_ACTIVITY_SQL = _with(_W14, f""", {_ACTIVITY_CTE}
SELECT user_key, category, max_daily, active, CASE WHEN active THEN 2.0 ELSE 1.0 END AS score
FROM activity""", end=DEFAULT_END)


def daily_visit_shares(spark: SparkSession, root: str, end=DEFAULT_END, days: int = RANGE_DAYS,
                       limit: int = 10) -> DataFrame:
    """Per category, the share of user-days with fewer visits than ``limit``."""
    visits = _visits(spark, root, end, days)
    per = visits.groupBy("category").agg(
        F.count(F.lit(1)).alias("user_days"),
        F.count_if(F.col("count") < limit).alias("below"))
    return per.select("category", F.col("user_days").cast("long"), F.col("below").cast("long"),
                      (F.col("below") / F.col("user_days")).alias("share"))


DAILY_VISIT_SHARES_SQL = _with(_W14, """SELECT category, count(*) AS user_days,
  count(*) FILTER (WHERE count < 10) AS below,
  (count(*) FILTER (WHERE count < 10)) / count(*) AS share FROM visits GROUP BY category""")


# ---------------------------------------------------------------- demography

def score_demography(spark: SparkSession, root: str, end=DEFAULT_END,
                     card: Scorecard = Scorecard()) -> DataFrame:
    """Gender and age scores from the end date's demographic predictions."""
    t = Tables(spark, root)
    snap = X.demography_snapshot(scan_day(t.demography, end))
    return FE.demography_scores(snap, card.gender_scores, card.age_scores)


SCORE_DEMOGRAPHY_SQL = _with(_W13, "SELECT user_key, gender_score, age_score FROM demo")


# ---------------------------------------------------------------- devices

def _devices(spark, root, end, days):
    t = Tables(spark, root)
    return X.user_devices(read_lookback(t.device_metrics, end, days), t.hw_codes)


def read_device_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated model classes with their class score."""
    return D.device_catalog(Tables(spark, root).model_classes)


READ_DEVICE_CATALOGS_SQL = """SELECT model, arg_max(raw_cate, s) AS raw_cate, max(s) AS class_score FROM (
  SELECT model, raw_cate, CASE raw_cate WHEN 14115 THEN 2.0 WHEN 14118 THEN 3.5 WHEN 14119 THEN 4.5 END AS s
  FROM model_classes) GROUP BY model"""


def score_cpu_families(spark: SparkSession, root: str) -> DataFrame:
    """Score of every CPU string of the dictionary by its Intel family (null if none)."""
    codes = Tables(spark, root).hw_codes.where(F.col("kind") == "cpu")
    return codes.select("code", "label", D.cpu_family_score(F.col("label")).cast("double")
                        .alias("score"))


SCORE_CPU_FAMILIES_SQL = ("SELECT code, label, " + Q.INTEL_FAMILY_CASE.replace("cpu", "label")
                          + " AS score FROM hw_codes WHERE kind = 'cpu'")


def device_scores(spark: SparkSession, root: str, end=DEFAULT_END,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Best device score per user over the window."""
    t = Tables(spark, root)
    return D.best_device_score(_devices(spark, root, end, days), D.device_catalog(t.model_classes))


DEVICE_SCORES_SQL = _with(_W13, "SELECT user_key, device_score FROM dev")


def score_os(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """Stand-alone operating-system score per user (maximum over the window's reports)."""
    t = Tables(spark, root)
    return D.os_score(X.pseudonymize(read_lookback(t.device_metrics, end, days)))


_OS_ROWS = """os_rows AS (SELECT k.user_key, d.os_name FROM device_metrics d JOIN user_keys k USING (user_id)
  WHERE d.event_date BETWEEN DATE '{s}' AND DATE '{e}')"""

SCORE_OS_SQL = _with(_W13, ", " + _OS_ROWS.format(s=_W13[0], e=_W13[1]) + """
SELECT user_key, max(CASE os_name WHEN 'unknown' THEN 0.0 WHEN 'ios' THEN 4.5 WHEN 'android' THEN 3.5
  WHEN 'winphone' THEN 3.0 WHEN 'macos' THEN 5.0 WHEN 'windows' THEN 3.2 WHEN 'linux' THEN 4.0
  ELSE 0.0 END)::DOUBLE AS os_score FROM os_rows GROUP BY user_key""")


def score_hardware_bands(spark: SparkSession, root: str, end=DEFAULT_END,
                         days: int = DEFAULT_DAYS) -> DataFrame:
    """RAM band and screen band scores per user."""
    return D.hardware_band_scores(_devices(spark, root, end, days))


SCORE_HARDWARE_BANDS_SQL = _with(_W13, """SELECT user_key,
  max(CASE WHEN sys_ram_mb IS NULL THEN NULL WHEN sys_ram_mb <= 512 THEN 1.0 WHEN sys_ram_mb <= 1024 THEN 1.5
    WHEN sys_ram_mb <= 2048 THEN 2.0 WHEN sys_ram_mb <= 3072 THEN 2.5 WHEN sys_ram_mb <= 4096 THEN 3.0
    WHEN sys_ram_mb <= 8192 THEN 4.0 ELSE 5.0 END) AS ram_score,
  max(CASE WHEN screen_width IS NULL OR screen_height IS NULL THEN NULL
    WHEN screen_width <= 1024 AND screen_height <= 768 THEN 1.0
    WHEN screen_width <= 1280 AND screen_height <= 1024 THEN 2.0
    WHEN screen_width <= 1366 AND screen_height <= 768 THEN 3.0
    WHEN screen_width <= 1600 AND screen_height <= 900 THEN 3.5 ELSE 4.5 END) AS screen_score
FROM devices GROUP BY user_key""")


def estimate_device_price(spark: SparkSession, root: str, end=DEFAULT_END,
                          days: int = DEFAULT_DAYS) -> DataFrame:
    """Estimated device price per distinct device tuple of the window."""
    t = Tables(spark, root)
    devices = _devices(spark, root, end, days).select(*X.DEVICE_COLUMNS).distinct()
    return D.estimate_device_price(devices, t.cpu_prices)


ESTIMATE_DEVICE_PRICE_SQL = _with(_W13, """, dd AS (SELECT DISTINCT user_key, os_name, sys_ram_mb, hw_class, cpu,
  screen_width, screen_height FROM devices),
cp AS (SELECT cpu_model, max(price_vnd) AS p FROM cpu_prices WHERE price_vnd IS NOT NULL GROUP BY cpu_model)
SELECT user_key, cpu, sys_ram_mb, screen_width, screen_height,
  (cp.p + CASE WHEN sys_ram_mb IS NULL THEN NULL WHEN sys_ram_mb <= 512 THEN 100000 WHEN sys_ram_mb <= 1024 THEN 200000
    WHEN sys_ram_mb <= 2048 THEN 410000 WHEN sys_ram_mb <= 3072 THEN 500000 WHEN sys_ram_mb <= 4096 THEN 790000
    WHEN sys_ram_mb <= 8192 THEN 1450000 ELSE 3250000 END
  + CASE WHEN screen_width IS NULL OR screen_height IS NULL THEN NULL
    WHEN screen_width <= 1024 AND screen_height <= 768 THEN 10000
    WHEN screen_width <= 1280 AND screen_height <= 1024 THEN 1460000
    WHEN screen_width <= 1366 AND screen_height <= 768 THEN 1750000
    WHEN screen_width <= 1600 AND screen_height <= 900 THEN 1990000 ELSE 2650000 END)::BIGINT AS price
FROM dd LEFT JOIN cp ON cp.cpu_model = dd.cpu""")


# ---------------------------------------------------------------- places

def build_region_dim(spark: SparkSession, root: str, card: Scorecard = Scorecard()) -> DataFrame:
    """District code -> cleaned names and the address label the location score uses."""
    return L.build_region_dim(Tables(spark, root).districts, card.major_cities)


BUILD_REGION_DIM_SQL = ("WITH " + Q.REGION_DIM_CTE
                        + "\nSELECT district_id, district_name, province_name, address FROM region_addr")


def location_scores(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                    card: Scorecard = Scorecard()) -> DataFrame:
    """Address score and travel score per user from region paths of the window."""
    t = Tables(spark, root)
    regions = X.user_regions(read_lookback(t.region_log, end, days))
    return L.location_scores(regions, L.build_region_dim(t.districts, card.major_cities),
                             card.major_cities)


LOCATION_SCORES_SQL = _with(_W13, "SELECT user_key, address_score, n_provinces, travel_score FROM locs")


# ---------------------------------------------------------------- payment and hours

def payment_score(spark: SparkSession, root: str, end=DEFAULT_END,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """5 for every user with a checkout success in the window."""
    clicks, rules = _clicks_window(spark, root, end, days)
    return FE.payment_score(X.payment_counts(clicks, X.payment_patterns(rules)))


PAYMENT_SCORE_SQL = _with(_W13, "SELECT user_key, payment_score FROM pay")


def hour_distribution(spark: SparkSession, root: str, end=DEFAULT_END,
                      days: int = DEFAULT_DAYS) -> DataFrame:
    """Share of each user's foreground requests per UTC hour, h_0 .. h_23."""
    return FE.hour_distribution(_histogram(spark, root, end, days))


HOUR_DISTRIBUTION_SQL = _with(_W13, "SELECT user_key, " + ", ".join(
    f"sum(CASE WHEN hour = {h} THEN count ELSE 0 END) / sum(count) AS h_{h}" for h in range(24))
    + " FROM hist GROUP BY user_key HAVING sum(count) > 0")


def workstation_flag(spark: SparkSession, root: str, end=DEFAULT_END, days: int = DEFAULT_DAYS,
                     card: Scorecard = Scorecard()) -> DataFrame:
    """Working-hours share per user and the office-workstation flag."""
    return FE.workstation_flag(_histogram(spark, root, end, days), card.work_hours,
                               card.workstation_threshold)


WORKSTATION_FLAG_SQL = _with(_W13, "SELECT user_key, work_share, work_station FROM workf")


def calibrate_workstation(spark: SparkSession, root: str, end=DEFAULT_END,
                          days: int = DEFAULT_DAYS, card: Scorecard = Scorecard()) -> DataFrame:
    """Percent of users flagged and the exact 70th percentile of the working share.

    The share is continuous, so the percentile uses the rank-based exact
    method (bounded memory per task) rather than a per-value counter map.
    """
    flags = workstation_flag(spark, root, end, days, card)
    counts = flags.agg(F.count(F.lit(1)).alias("users"),
                       F.count_if("work_station").alias("_flagged"))
    p70 = exact_cuts_by_rank(flags, "work_share", [0.70], prefix="p", n_col="_n")
    return counts.crossJoin(p70).select(
        F.col("users").cast("long"),
        F.when(F.col("users") > 0, 100.0 * F.col("_flagged") / F.col("users")).alias("pct_flagged"),
        F.col("p1").alias("p70"))


CALIBRATE_WORKSTATION_SQL = _with(_W13, """SELECT count(*) AS users,
  100.0 * count(*) FILTER (WHERE work_station) / count(*) AS pct_flagged,
  quantile_cont(work_share, 0.70) AS p70 FROM workf""")


# ---------------------------------------------------------------- older scoring paths

def _pivot_activity(activity: DataFrame, scores: dict | None = None) -> DataFrame:
    """Long activity rows -> one ``<category>_score`` column per category."""
    value = (F.col("score") if scores is None else
             F.when(F.col("active"), lookup(F.col("category"), scores)).otherwise(F.lit(0.0)))
    return activity.select("user_key", *[
        F.when(F.col("category") == c, value).alias(f"{c}_score") for c in CATEGORIES])


def score_range(spark: SparkSession, root: str, end=DEFAULT_END, days: int = RANGE_DAYS,
                card: Scorecard = Scorecard(), out: str | None = None) -> DataFrame:
    """Older range scoring: demography, device, location and activity scores, no tiers.

    The score table is written to ``<out>/range_scores/as_of=<end>`` (by
    default under the shared folder) and returned as written.
    """
    end = as_date(end)
    ex = extracts_from_raw(spark, root, window_start(end, days), end)
    t = Tables(spark, root)
    demo = FE.demography_scores(scan_day(ex.demography, end), card.gender_scores, card.age_scores)
    dev = D.best_device_score(ex.hardware, D.device_catalog(t.model_classes))
    loc = L.location_scores(ex.location, L.build_region_dim(t.districts, card.major_cities),
                            card.major_cities)
    act = _pivot_activity(FE.category_activity(ex.category_visits))
    cols = ("gender_score", "age_score", "device_score", "address_score", "travel_score") + tuple(
        f"{c}_score" for c in CATEGORIES)
    scores = TI.merge_features([demo, dev, loc.select("user_key", "address_score", "travel_score"),
                                act], columns=cols, flags=())
    base = out.rstrip("/") if out else dataset_path(spark, root)
    path = f"{base}/range_scores/as_of={end.isoformat()}"
    write_table(scores, path)
    return checkpointed(spark.read.parquet(path))


SCORE_RANGE_SQL = _with(_W14, f""", {_ACTIVITY_CTE},
act AS (SELECT user_key, {", ".join(f"max(CASE WHEN category = '{c}' THEN CASE WHEN active THEN 2.0 ELSE 1.0 END END) AS {c}_score" for c in CATEGORIES)}
  FROM activity GROUP BY user_key),
u AS (SELECT user_key FROM demo UNION SELECT user_key FROM dev UNION SELECT user_key FROM locs
  UNION SELECT user_key FROM act)
SELECT u.user_key, coalesce(gender_score, 0.0) AS gender_score, coalesce(age_score, 0.0) AS age_score,
  coalesce(device_score, 0.0) AS device_score, coalesce(address_score, 0.0)::DOUBLE AS address_score,
  coalesce(travel_score, 0.0) AS travel_score,
  {", ".join(f"coalesce({c}_score, 0.0) AS {c}_score" for c in CATEGORIES)}
FROM u LEFT JOIN demo USING (user_key) LEFT JOIN dev USING (user_key) LEFT JOIN locs USING (user_key)
  LEFT JOIN act USING (user_key)""")


def earlier_scorecard(spark: SparkSession, root: str, end=DEFAULT_END,
                      days: int = RANGE_DAYS) -> DataFrame:
    """Users scored with the earlier scorecard: binary activity, older label maps, total."""
    end = as_date(end)
    t = Tables(spark, root)
    snap = X.demography_snapshot(scan_day(t.demography, end))
    demo = FE.demography_scores(snap, EARLIER_GENDER_SCORES, EARLIER_AGE_SCORES)
    osd = D.os_score(X.pseudonymize(read_lookback(t.device_metrics, end, days)),
                     EARLIER_OS_SCORES)
    act = _pivot_activity(FE.category_activity(_visits(spark, root, end, days)),
                          EARLIER_ACTIVE_SCORES)
    cols = ("age_score", "gender_score", "os_score") + tuple(f"{c}_score" for c in CATEGORIES)
    merged = TI.merge_features([demo, osd, act], columns=cols, flags=())
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c)
    return merged.withColumn("total", F.round(total, 6))


EARLIER_SCORECARD_SQL = _with(_W14, f""", {_ACTIVITY_CTE},
edemo AS (SELECT user_key,
    max(CASE gender WHEN -1 THEN 0.0 WHEN 0 THEN 5.0 WHEN 1 THEN 4.0 ELSE 0.0 END) AS gender_score,
    max(CASE age WHEN -1 THEN 0.0 WHEN 0 THEN 1.0 WHEN 1 THEN 1.0 WHEN 2 THEN 2.0 WHEN 3 THEN 5.0
        WHEN 4 THEN 5.0 WHEN 5 THEN 5.0 WHEN 6 THEN 1.0 ELSE 0.0 END) AS age_score
  FROM demo_rows WHERE event_date = DATE '{DEFAULT_END}' GROUP BY user_key),
{_OS_ROWS.format(s=_W14[0], e=_W14[1])},
eos AS (SELECT user_key, max(CASE os_name WHEN 'macos' THEN 5.0 WHEN 'ios' THEN 4.5 WHEN 'android' THEN 4.0
  WHEN 'windows' THEN 3.5 ELSE 0.0 END) AS os_score FROM os_rows GROUP BY user_key),
act AS (SELECT user_key, {", ".join(f"max(CASE WHEN category = '{c}' THEN CASE WHEN active THEN {EARLIER_ACTIVE_SCORES[c]} ELSE 0.0 END END) AS {c}_score" for c in CATEGORIES)}
  FROM activity GROUP BY user_key),
u AS (SELECT user_key FROM edemo UNION SELECT user_key FROM eos UNION SELECT user_key FROM act),
w AS (SELECT u.user_key, coalesce(age_score, 0.0) AS age_score, coalesce(gender_score, 0.0) AS gender_score,
  coalesce(os_score, 0.0) AS os_score,
  {", ".join(f"coalesce({c}_score, 0.0) AS {c}_score" for c in CATEGORIES)}
  FROM u LEFT JOIN edemo USING (user_key) LEFT JOIN eos USING (user_key) LEFT JOIN act USING (user_key))
SELECT *, round(age_score + gender_score + os_score + {" + ".join(f"{c}_score" for c in CATEGORIES)}, 6) AS total
FROM w""")
